"""Verify candidate pairs in hash buckets without emitting the pairs or sending a skewed bucket to one task.

A bucket with more than ``tile_rows`` members is split into blocks, and each pair of blocks is compared in its
own tile. A tile emits one row per member with at least one match, regardless of how many matches it has.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barloom.llm.batches import slice_by_size, rebatch_by_group
from barloom.llm.components import local_component_roots

TILE_ROWS = 512
_PAIR_BATCH_SIZE = 1 << 20
_TILE_KEYS = ("bucket", "_first_block", "_second_block")

# Takes two row slices of a batch and returns the matching pairs, as indices relative to each slice.
Verifier = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]


def link_members(
    members: DataFrame,
    verifier_factory: Callable[[pa.RecordBatch], Verifier],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Verify the candidate pairs in each bucket and return ``(node, anchor, links)`` rows.

    The ``(node, anchor)`` edges have the same connected components as the verified pairs, and ``links`` is the
    total weight of the node's matches in a tile.

    ``members`` has one row per bucket and node, with integer columns ``bucket``, ``bucket_size``, ``node`` and
    ``weight``, plus any columns the verifier reads. ``has_met`` flags members that are all compared with each
    other in another bucket, and ``met_size`` counts them. Their blocks are not paired with each other.
    """
    is_split = col("bucket_size") > tile_rows
    is_compared = is_split & col("has_met")
    num_compared = when(is_split, col("met_size")).otherwise(0)
    pending_blocks = ceil((col("bucket_size") - num_compared) / tile_rows)
    compared_blocks = ceil(num_compared / tile_rows)
    node_hash = xxhash64("node")
    other_block = col("_other_block")
    own_block = when(
        is_compared, pending_blocks + pmod(node_hash, compared_blocks)
    ).otherwise(pmod(node_hash, pending_blocks))
    paired_blocks = sequence(
        lit(0),
        when(is_compared, pending_blocks).otherwise(pending_blocks + compared_blocks)
        - 1,
    )
    tiles = members.where("met_size < bucket_size").withColumn(
        "_other_block", explode(paired_blocks)
    )
    tiles = tiles.select(
        *members.columns,
        least(own_block, other_block).alias("_first_block"),
        greatest(own_block, other_block).alias("_second_block"),
        (own_block > other_block).cast("int").alias("_is_second"),
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in rebatch_by_group(batches, _TILE_KEYS):
            ends = np.append(starts[1:], len(batch))
            splits = ends - np.add.reduceat(batch["_is_second"].to_numpy(), starts)
            is_diagonal = (
                batch["_first_block"].to_numpy()[starts]
                == batch["_second_block"].to_numpy()[starts]
            )
            verifier, bounds = verifier_factory(batch), np.stack(
                [starts, splits, ends, is_diagonal], axis=1
            )
            for chunk in slice_by_size((ends - starts) ** 2, _PAIR_BATCH_SIZE):
                pairs = [
                    _tile_links(verifier, *tile) for tile in bounds[chunk].tolist()
                ]
                yield _summarise_links(batch, *map(np.concatenate, zip(*pairs)))

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "_is_second", "node"
    )
    return sorted_tiles.mapInArrow(
        verify_partition, "node long, anchor long, links long"
    )


def _tile_links(
    verifier: Verifier, start: int, split: int, end: int, is_diagonal: int
) -> tuple[np.ndarray, np.ndarray]:
    if is_diagonal:
        left, right = verifier(slice(start, end), slice(start, end))
        upper_triangle = left < right
        return start + left[upper_triangle], start + right[upper_triangle]
    left, right = verifier(slice(start, split), slice(split, end))
    return start + left, split + right


def _summarise_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    weights = batch["weight"].to_numpy()
    link_weights = np.zeros(len(nodes), np.int64)
    np.add.at(link_weights, left, weights[right])
    np.add.at(link_weights, right, weights[left])
    roots = nodes[local_component_roots(len(nodes), left, right)]
    has_links = link_weights > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "anchor": roots[has_links],
            "links": link_weights[has_links],
        }
    )
