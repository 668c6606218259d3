"""Streaming state persisted between micro-batches, so that a batch's cost scales with the data it affects.

State is a regular table that each batch appends to. A batch reads the previous state of its own symbols
and writes only the rows that changed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, timestamp_micros, unix_micros

from barloom.operators.lookup import join_lookup
from barloom.schemas import POLL_SCHEMA
from barloom.sources.batch_table import DELETED, BatchTable
from barloom.sources.polls import POLL_ORDER, deduplicate_polls

MAX_PUSHDOWN_SYMBOLS = 1_000


def build_symbol_filter(
    batch_df: DataFrame, max_pushdown_symbols: int = MAX_PUSHDOWN_SYMBOLS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the batch's symbols.

    A short symbol list is pushed down to the file scan; a longer one falls back to a semi join.
    """
    symbols_df = batch_df.select("symbol").distinct()
    symbols = [
        row.symbol for row in symbols_df.limit(max_pushdown_symbols + 1).collect()
    ]
    if len(symbols) > max_pushdown_symbols:
        return lambda df: df.join(symbols_df, "symbol", "left_semi")
    is_batch_symbol = col("symbol").isin(symbols)
    return lambda df: df.where(is_batch_symbol)


def union_with_state(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union state rows with incoming rows, flagging the latter with ``is_new``."""
    old_df = state_df.withColumn("is_new", lit(False))
    new_df = incoming_df.withColumn("is_new", lit(True))
    return old_df.unionByName(new_df, allowMissingColumns=True)


class State(BatchTable):
    """A state table with symbol as its leading key, so that reading a few symbols avoids a full scan."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        extra_keys: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, ["symbol", *extra_keys])

    def save(
        self, previous_df: DataFrame, updated_df: DataFrame, batch_id: int
    ) -> None:
        """Write the diff from ``previous_df`` (the state the batch read) to ``updated_df`` as upserts and deletes."""
        value_struct = struct(*(name for name in self.columns if name not in self.keys))
        joined_df = previous_df.select(*self.keys, value_struct.alias("_old")).join(
            updated_df.select(*self.keys, value_struct.alias("_new")), self.keys, "full"
        )
        changes_df = joined_df.where(~col("_old").eqNullSafe(col("_new")))
        changes_df = changes_df.select(
            *self.keys, "_new.*", col("_new").isNull().alias(DELETED)
        )
        self.write(changes_df.sortWithinPartitions(*self.keys), batch_id)


class PollLedger:
    """A log of every poll a job has received, used to detect redeliveries by poll id and to store late polls."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._polls = BatchTable(
            spark,
            f"{base_dir}/polls",
            f"{POLL_SCHEMA}, is_late boolean",
            order=POLL_ORDER,
        )

    def unseen(
        self,
        batch_df: DataFrame,
        batch_id: int,
        is_too_late: Callable[[Column], Column],
    ) -> DataFrame:
        """Return the polls not seen in any earlier batch, with an ``is_late`` flag.

        ``is_too_late`` applies to out-of-order polls and receives the latest recorded poll for the same symbol.
        The ledger is only read from the batch's earliest poll onward, which is empty while polls arrive in order.
        """
        (earliest_micros,) = batch_df.agg(F.min(unix_micros("polled_at"))).first()
        recent_polls_df = self._polls.read(batch_id).where(
            col("polled_at") >= timestamp_micros(lit(earliest_micros).cast("long"))
        )
        if recent_polls_df.isEmpty():
            return batch_df.withColumn("is_late", lit(False))
        sort_key = struct(*POLL_ORDER)
        newest_poll = col("_newest")
        newest_polls_df = recent_polls_df.groupBy("symbol").agg(
            F.max(sort_key).alias("_newest")
        )
        new_polls_df = join_lookup(
            batch_df.join(recent_polls_df, "poll_id", "left_anti"),
            newest_polls_df,
            ["symbol"],
        )
        return new_polls_df.select(
            *batch_df.columns,
            ((sort_key < newest_poll) & is_too_late(newest_poll))
            .eqNullSafe(True)
            .alias("is_late"),
        )

    def record(self, new_polls_df: DataFrame, batch_id: int) -> None:
        self._polls.write(
            deduplicate_polls(
                new_polls_df.withColumn("results", expr("IF(is_late, results, NULL)"))
            ),
            batch_id,
        )

    def late_polls(self) -> DataFrame:
        return self._polls.read().where("is_late").drop("is_late")
