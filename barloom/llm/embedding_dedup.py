"""Near-duplicate detection for embeddings: join on shared spherical-cap filters, then verify cosine similarity.

Exact duplicates are first collapsed into one weighted node. The filter join uses only numeric ids. Vectors
are shuffled only to filters shared with another vector, and filters with identical members form one bucket.
A dense cluster is compared pairwise in its largest bucket, and elsewhere only against nodes outside it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barloom.llm.batches import offsets, splitmix64
from barloom.llm.columns import attach_by_shuffle
from barloom.llm.components import component_roots
from barloom.llm.spherical_caps import CapFilters
from barloom.llm.tiles import TILE_ROWS, Verifier, link_members
from barloom.scratch import materialize, temporary_tables

_VECTOR_BATCH_SIZE = 2048

Store = Callable[[DataFrame], DataFrame]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Pairs below it
    are never linked. A pair exactly at the threshold is found with probability ``recall`` regardless of table
    size, and more similar pairs with higher probability. ``n_links`` counts a row's direct links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` marks the row with that id.
    Repeated rows are exact duplicates and are linked to each other.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Rows with a null id are linked normally but never kept. Other columns
    are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    keyed = vectors.select(
        "vec_id", "embedding", _content_key(col("embedding")).alias("content")
    )
    distinct = keyed.where(col("content").isNotNull()).groupBy("content", "embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("weight")
    )

    with temporary_tables(vectors.sparkSession) as store:
        nodes = store(distinct.withColumn("node", monotonically_increasing_id()))
        node_filters = store(_assign_filters(nodes, threshold, recall, seed))
        members = _bucket_members(
            _build_bucket_lists(node_filters, store), nodes, store
        )
        links = store(
            link_members(
                members, lambda batch: _cosine_verifier(batch, threshold), tile_rows
            )
        )

        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        roots = component_roots(links.select("node", "anchor"))
        with_roots = nodes.join(degrees, "node", "left").join(roots, "node", "left")
        n_links = (col("weight") - 1 + coalesce("links", lit(0))).alias("n_links")
        with_roots = store(
            with_roots.select(
                "content", "first_id", n_links, coalesce("root", "node").alias("root")
            )
        )
        component_ids = store(
            with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        labeled = attach_by_shuffle(
            with_roots, col("root"), component_ids, spread_by=col("content")
        )
        labeled = materialize(
            labeled.select("content", "n_links", "component_id"), "vector_groups"
        )

    component_id = coalesce("component_id", "vec_id").cast("long")
    return attach_by_shuffle(
        keyed, col("content"), labeled, spread_by=col("vec_id")
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _content_key(vector: Column) -> Column:
    """Return a 128-bit content hash for a finite, non-zero vector, and null otherwise."""
    is_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    key = struct(
        xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
    )
    return when(is_finite & exists(vector, lambda x: x != 0), key)


def _assign_filters(
    nodes: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    num_nodes = nodes.count()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters_by_dim = {}
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims).tolist():
                if dim not in filters_by_dim:
                    filters = CapFilters.design(dim, num_nodes, threshold, recall, seed)
                    filters_by_dim[dim] = filters, [
                        filters.codebook(code) for code in range(filters.codes)
                    ]
                dim_batch = batch.filter(dims == dim)
                for start in range(0, len(dim_batch), _VECTOR_BATCH_SIZE):
                    yield from _decode_batch(
                        dim_batch.slice(start, _VECTOR_BATCH_SIZE), *filters_by_dim[dim]
                    )

    return nodes.select("node", "embedding").mapInArrow(
        decode_partition, "node long, filter long"
    )


def _decode_batch(
    batch: pa.RecordBatch, filters: CapFilters, codebooks: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    values, _, norms = _scale_vectors(batch["embedding"])
    unit_vectors = values.reshape(len(batch), -1) / norms[:, None]
    nodes = batch["node"].to_numpy()
    for codebook, salt in zip(
        codebooks, splitmix64(np.arange(filters.codes) + (filters.dimensions << 32))
    ):
        rows, filter_ids = filters.decode(unit_vectors, codebook)
        yield pa.record_batch(
            {"node": nodes[rows], "filter": filter_ids ^ salt.view(np.int64)}
        )


def _build_bucket_lists(node_filters: DataFrame, store: Store) -> DataFrame:
    """Return each node's ``buckets``, largest first. A bucket is a set of two or more nodes that share a filter."""
    buckets = node_filters.groupBy("filter").agg(
        bit_xor(xxhash64("node")).alias("members"), count("*").alias("size")
    )
    joined = attach_by_shuffle(
        node_filters,
        col("filter"),
        store(buckets.where("size > 1")),
        col("node"),
        "size",
    )
    bucket = struct(
        (-col("size")).alias("smallness"), xxhash64("members", "size").alias("bucket")
    )
    return store(
        joined.where("size > 1")
        .groupBy("node")
        .agg(sort_array(collect_set(bucket)).alias("buckets"))
    )


def _bucket_members(
    bucket_lists: DataFrame, nodes: DataFrame, store: Store
) -> DataFrame:
    """Return one row per node and bucket, with the node's preceding buckets in ``earlier``.

    Nodes with the same first (primary) bucket are compared there, so later buckets can skip those pairs.
    """
    exploded = bucket_lists.select(
        "*", posexplode("buckets").alias("place", "entry")
    ).selectExpr(
        "node",
        "entry.bucket",
        "-entry.smallness AS bucket_size",
        "IF(place > 0, buckets[0].bucket, NULL) AS home",
        "slice(buckets.bucket, 1, place) AS earlier",
    )
    primary_counts = exploded.groupBy("bucket", "bucket_size", "home").agg(
        count("home").alias("size")
    )
    top_primary = store(
        primary_counts.groupBy("bucket", "bucket_size").agg(
            F.max(struct("size", "home")).alias("usual")
        )
    )
    members = attach_by_shuffle(
        exploded, col("bucket"), top_primary, col("node"), "bucket_size"
    ).selectExpr(
        *exploded.drop("home").columns,
        "(home = usual.home) IS TRUE AS has_met",
        "usual.size AS met_size"
    )
    return members.join(nodes.select("node", "weight", "embedding"), "node")


def _cosine_verifier(batch: pa.RecordBatch, threshold: float) -> Verifier:
    """Build a cosine verifier that links a pair only in its first shared bucket, to avoid double counting."""
    values, bounds, norms = _scale_vectors(batch["embedding"])
    earlier_counts = pc.list_value_length(batch["earlier"]).to_numpy()
    earlier_buckets = batch["earlier"].flatten().to_numpy()
    earlier_bounds = offsets(earlier_counts)

    def get_matrix(rows: slice) -> np.ndarray:
        return values[bounds[rows.start] : bounds[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    def shares_earlier_bucket(left: slice, right: slice) -> np.ndarray:
        counts = earlier_counts[left.start : right.stop]
        entries = slice(*earlier_bounds[[left.start, right.stop]])
        bucket_ids, columns = np.unique(earlier_buckets[entries], return_inverse=True)
        incidence = np.zeros((len(counts), len(bucket_ids)), np.float32)
        incidence[np.repeat(np.arange(len(counts)), counts), columns] = 1
        return (
            incidence[: left.stop - left.start]
            @ incidence[right.start - left.start :].T
            > 0
        )

    def find_links(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        if left.start == left.stop or right.start == right.stop:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        is_similar = (
            get_matrix(left) @ get_matrix(right).T / (norms[left, None] * norms[right])
            >= threshold
        )
        if left == right:
            np.fill_diagonal(is_similar, False)
        return (
            is_similar & ~shares_earlier_bucket(left, right)
            if is_similar.any()
            else is_similar
        ).nonzero()

    return find_links


def _scale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat values, offsets and norms, scaling each vector by a power of two so squaring cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    bounds = offsets(lengths)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return values, bounds, np.sqrt(np.add.reduceat(values**2, bounds[:-1]))
