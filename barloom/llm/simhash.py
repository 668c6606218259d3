"""Near-duplicate detection using SimHash and pigeonring filtering (Qin and Xiao, 2018).

The 64 bits form a ring of ``m`` segments. If two fingerprints are within Hamming distance ``d``, there is a start
segment from which every chain of ``l`` consecutive segments has at most ``l * d / m`` differing bits. This leaves
only a few possibilities for which segments of the chain match exactly, and each such set is used as a join key.
Candidate pairs that share a bucket are checked against the chain's error budgets before their full Hamming
distance is computed. The search is exact: the chain length trades off the number of keys against the number of
candidates, and never changes the result.
"""

from dataclasses import dataclass
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from barloom.llm.batches import with_text_columns
from barloom.llm.columns import attach, attach_by_shuffle
from barloom.llm.components import component_roots
from barloom.llm.tiles import TILE_ROWS, Verifier, link_members
from barloom.scratch import materialize, temporary_tables

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class Pigeonring:
    """A ring of ``2 * max_distance + 1`` segments, so that every chain starts with two exactly matching segments."""

    max_distance: int
    chain_length: int

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> "Pigeonring":
        """Choose the shortest chain whose keys are wide enough that most unrelated fingerprints do not collide."""
        for length in range(2, 2 * max_distance + 1, 2):
            ring = cls(max_distance, length)
            if (
                1 << min(mask.bit_count() for _, mask in ring.keys())
                >= 2 * n_fingerprints
            ):
                return ring
        return cls(max_distance, max(2 * max_distance, 1))

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    def chain(self, start: int) -> list[int]:
        """Return the bit mask of each segment in the chain beginning at ``start``."""
        bounds = [1 << (BITS * k // self.segments) for k in range(self.segments + 1)]
        masks = [high - low for low, high in zip(bounds, bounds[1:])]
        return [
            masks[(start + offset) % self.segments]
            for offset in range(self.chain_length)
        ]

    def budgets(self) -> list[int]:
        """Return the maximum number of differing bits allowed in the first 1, 2, ... segments of a chain."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.chain_length + 1)
        ]

    def keys(self) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` for each allowed mismatch pattern; the mask covers the segments that must match."""
        budgets = self.budgets()
        positions = [
            range(budgets.index(bit), self.chain_length)
            for bit in range(1, budgets[-1] + 1)
        ]
        patterns = sorted(
            {
                tuple(sorted(combo))
                for combo in product(*positions)
                if len(set(combo)) == len(positions)
            }
        )
        return [
            (
                start,
                sum(
                    mask
                    for offset, mask in enumerate(self.chain(start))
                    if offset not in mismatched
                ),
            )
            for start in range(self.segments)
            for mismatched in patterns
        ]

    def verifier(self, batch: pa.RecordBatch) -> Verifier:
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        starts = batch["start"].to_numpy()
        prefix_masks = np.cumsum(
            np.array([self.chain(start) for start in range(self.segments)], np.uint64),
            axis=1,
        )
        budgets = np.array(self.budgets(), np.uint8)[:, None, None]

        def find_matching_pairs(
            left: slice, right: slice
        ) -> tuple[np.ndarray, np.ndarray]:
            diff_bits = fingerprints[left, None] ^ fingerprints[right]
            prefix_distances = np.bitwise_count(
                diff_bits & prefix_masks[starts[left]].T[:, :, None]
            )
            rows, columns = (prefix_distances <= budgets).all(axis=0).nonzero()
            is_match = np.bitwise_count(diff_bits[rows, columns]) <= self.max_distance
            return rows[is_match], columns[is_match]

        return find_matching_pairs


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def with_simhash(
    docs: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in over half of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles are counted each time. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    simhash(value, shingle_words)
                    for value in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )
        ]

    return with_text_columns(docs, text, "fingerprint long", lambda: kernel)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    chain_length: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id``, the connected component's smallest id, to materialized ``(doc_id, fingerprint)`` rows.

    Fingerprints within Hamming distance ``max_distance`` are connected. Identical fingerprints are deduplicated
    for the search, but all input rows are preserved, including duplicates. Rows with a null id are connected like
    any other, but are ignored when choosing the component id.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "64-bit fingerprints can be searched at a distance of 0 to 8 bits"
        )
    with temporary_tables(fingerprints.sparkSession) as store:
        nodes = store(
            fingerprints.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("first_id")
            )
        )
        ring = Pigeonring(
            max_distance,
            chain_length
            or Pigeonring.sized_for(nodes.count(), max_distance).chain_length,
        )
        members = _bucket_members(nodes, ring)
        bucket_sizes = store(
            members.groupBy("bucket")
            .agg(count("*").alias("bucket_size"))
            .where("bucket_size > 1")
        )
        members = attach_by_shuffle(
            members, col("bucket"), bucket_sizes, col("node"), frequency="bucket_size"
        )
        members = members.where("bucket_size > 1").selectExpr(
            "*", "1 AS weight", "false AS has_met", "0 AS met_size"
        )
        edges = link_members(members, ring.verifier, tile_rows)
        node_roots = nodes.join(
            component_roots(edges.select("node", "anchor")), "node", "left"
        )
        node_roots = store(node_roots.withColumn("root", coalesce("root", "node")))
        component_ids = store(
            node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        node_components = attach_by_shuffle(
            node_roots, col("root"), component_ids, spread_by=col("node")
        )
        node_components = materialize(
            node_components.select("node", "component_id"), "simhash_groups"
        )
    return attach_by_shuffle(
        fingerprints, col("fingerprint"), node_components, spread_by=col("doc_id")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row. Input may be empty."""
    fingerprints = with_simhash(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return group_fingerprints(materialize(fingerprints, "simhashes"), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    A row with a null id is kept only if every id in its group is null. Ties on id are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    fingerprints = with_simhash(
        docs.select(key.alias("doc_id"), "text"), shingle_words
    ).drop("text")
    groups = group_fingerprints(materialize(fingerprints, "simhashes"), max_distance)
    key_counts = groups.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.where("NOT stays OR count > 1").drop("count"), "near_duplicates"
    )

    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    flagged = attach(keyed, col("key"), duplicate_keys, spread_by=spark_partition_id())
    deduplicated = flagged.where("stays IS NULL")
    if not duplicate_keys.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _bucket_members(nodes: DataFrame, ring: Pigeonring) -> DataFrame:
    def build_bucket_key(key_index: int, start: int, mask: int) -> Column:
        signed_mask = lit(mask - (mask >> (BITS - 1) << BITS)).cast("long")
        bucket = xxhash64(lit(key_index), col("node").bitwiseAND(signed_mask))
        return struct(bucket.alias("bucket"), lit(start).alias("start"))

    keys = array(
        *(
            build_bucket_key(key_index, *key_spec)
            for key_index, key_spec in enumerate(ring.keys())
        )
    )
    return nodes.select("node", inline(keys))
