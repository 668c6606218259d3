"""Joins between a large table and a much smaller derived table whose size grows with it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

MAX_BROADCAST_KEYS = 100_000
BROADCAST_BYTES = 32 << 20
_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, using a broadcast or salted join depending on the lookup's size.

    The lookup grows with key cardinality, so it is measured first. Spark cannot estimate an aggregate's size
    in advance and would shuffle ``df`` by key, skewing downstream stages. A small lookup is broadcast to avoid
    that shuffle. Otherwise, the join keys are salted and the lookup is replicated for each salt value.
    """
    arrow_table = lookup_df.limit(broadcast_keys + 1).toArrow()
    if arrow_table.num_rows <= broadcast_keys and arrow_table.nbytes <= BROADCAST_BYTES:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)),
            list(keys),
            "left",
        )
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), _SALT_BUCKETS))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def join_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``df`` to its per-group summaries. Assumes small groups, such as slices, buckets or days.

    A shuffle hash join builds a small hash table of summaries per partition, avoiding both a sort and a
    broadcast. If ``df`` is already partitioned by ``keys``, it is not shuffled again.
    """
    return df.join(summaries.hint("shuffle_hash"), list(keys))
