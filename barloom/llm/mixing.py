"""Resample sources to target mixture weights, using only DataFrame functions.

Sizes are summed per source and converted to a sampling rate. Each document then appears ``floor(rate)``
times, plus once more if a hash of its id falls below the rate's fractional part. Documents are not shuffled
as long as the sources table is small, and no step gathers all sources, or all of one source's rows, in one place.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    get,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from barloom.llm.columns import attach, find_matches
from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets
from barloom.scratch import materialize

Weights = Mapping[str, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace; return 0 for a null text."""
    return F.size(find_matches(text)).cast("long")


def build_mix_plan(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    source: str = "source",
) -> DataFrame:
    """Materialize one row per source: ``source``, ``source_size``, ``weight``, ``target`` and ``rate``.

    ``budget`` times the total document size is allocated to the sources by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until no source exceeds its cap.

    ``weights`` either maps source names to weights, defaulting to 0, or is a sequence cycled over the sources in
    code point order. Null counts as a source and sorts last. Null sizes count as 0, and a source of size 0 has rate 0.
    """
    if (
        min(
            [
                budget,
                max_rate,
                *(weights.values() if isinstance(weights, Mapping) else weights),
            ]
        )
        < 0
        or not weights
    ):
        raise ValueError(
            "a mix needs weights, and no weight, budget or rate may be negative"
        )
    source_size = coalesce(F.sum(size), lit(0)).alias("source_size")
    sources = materialize(
        docs.groupBy(col(source).alias("source")).agg(source_size), "sources"
    )
    sources = materialize(_with_weights(sources, weights), "weighted_sources")

    cap = col("source_size") * float(max_rate)
    allocation = col("weight") * _size_per_weight(sources, budget, cap)
    targets = sources.withColumn("target", least(allocation, cap))
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return materialize(targets.withColumn("rate", rate), "mix_plan")


def with_copies(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add the plan's columns and ``copies``: how many times the row is sampled, or 0 if its source is not in the plan.

    The random draw depends only on ``seed`` and the id, so it is deterministic across runs, and rows with equal
    ids (including null) get the same draw.
    """
    joined = attach(docs, col(source), plan, spread_by=col(doc_id))
    rate = coalesce("rate", lit(0.0))
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), doc_id), 11) / float(1 << 53)
    return joined.withColumn(
        "copies", floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")
    )


def apply_mix_plan(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Repeat each row of ``docs`` unchanged, ``copies`` times (see ``with_copies``). Empty input yields no rows."""
    wrapped = docs.select(
        col(doc_id).alias("doc_id"),
        col(source).alias("source"),
        struct("*").alias("row"),
    )
    repeats = array_repeat(lit(True), col("copies").cast("int"))
    return (
        with_copies(wrapped, plan, seed).select("row", explode(repeats)).select("row.*")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = create_map(
            *chain.from_iterable(
                (lit(name), lit(float(w))) for name, w in weights.items()
            )
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(0.0))
        )

    sort_keys = ["is_unnamed", "source"]
    bucketed = with_range_buckets(
        sources.withColumn("is_unnamed", col("source").isNull()), sort_keys
    )
    offset = F.sum("count").over(Window.orderBy(BUCKET_COLUMN)) - col("count")
    bucket_offsets = (
        bucketed.groupBy(BUCKET_COLUMN)
        .count()
        .select(BUCKET_COLUMN, offset.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy(BUCKET_COLUMN).orderBy(*sort_keys))
        - 1
    )
    weight = get(lit([float(w) for w in weights]), (rank % len(weights)).cast("int"))
    return bucketed.join(bucket_offsets, BUCKET_COLUMN).select(
        "source", "source_size", weight.alias("weight")
    )


def _size_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Find the size per unit weight by water-filling: raise it until uncapped sources absorb the remaining budget."""
    level, prev_uncapped = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (col("weight") * level < cap)
        stats = sources.agg(
            count_if(is_uncapped).alias("open"),
            F.sum(when(is_uncapped, col("weight"))).alias("open_weight"),
            F.sum(when(~is_uncapped & (col("weight") > 0), cap).otherwise(0.0)).alias(
                "settled"
            ),
            F.sum("source_size").alias("size"),
        ).first()
        if stats.open in (0, prev_uncapped):
            return level
        level = max(level, (budget * stats.size - stats.settled) / stats.open_weight)
        prev_uncapped = stats.open
