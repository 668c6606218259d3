"""Streaming jobs over polls that track bar arrivals, revisions and interval aggregates.

A poll only accepts bars within its lookback window, so the change and count jobs evict a bar from state once no
later poll can update it. The watermark is tracked per symbol, so a symbol with a lagging feed loses no data. An
out-of-order poll is processed unless it contains bars older than the watermark, in which case it goes to ``late_rows``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_min, expr, lit, size, unix_micros

from barloom.functions.formulas import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    over,
    with_formulas,
)
from barloom.functions.intervals import LIVE_INTERVALS
from barloom.functions.times import DAY
from barloom.operators.lookup import join_summaries, join_lookup
from barloom.operators.pieces import BUCKET_COLUMN, with_daily_buckets
from barloom.operators.resample import aggregate_bins, has_all_prices
from barloom.operators.selection import first_per_key
from barloom.schemas import (
    BAR_KEY,
    INTERVAL_BAR_KEY,
    INTERVAL_BAR_SCHEMA,
    OHLCV_COLUMNS,
    double_columns_ddl,
)
from barloom.scratch import temporary_tables
from barloom.session import run_concurrently
from barloom.sources import polls
from barloom.sources.batch_table import DELETED, BatchTable
from barloom.sources.polls import ARRIVAL_ORDER, POLLED_BAR_SCHEMA, POLL_ORDER
from barloom.sources.tables import build_date_range_filter
from barloom.streaming.jobs import MicroBatchJob
from barloom.streaming.state import (
    PollLedger,
    State,
    union_with_state,
    build_symbol_filter,
)


class BarChanges(MicroBatchJob):
    """Emits only new bars and corrections that change a value, numbering each bar's revisions from 0.

    Each window partition holds the versions of one bar, so its size is bounded by the number of polls within the
    lookback. A version older than one already emitted is ignored.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.ledger = PollLedger(spark, base_dir)
        self.open_bars = State(
            spark, f"{base_dir}/open_bars", f"{POLLED_BAR_SCHEMA}, revision int", ["ts"]
        )
        schema = f"symbol string, ts timestamp, revision int, poll_id bigint, {double_columns_ddl(OHLCV_COLUMNS)}"
        self.changes = BatchTable(spark, f"{base_dir}/changes", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = build_symbol_filter(batch_df)(self.open_bars.read(batch_id))
        new_polls_df = self.ledger.unseen(batch_df, batch_id, _exceeds_max_lookback)
        versions_df = union_with_state(
            state_df,
            polls.extract_accepted_bars(
                polls.deduplicate_polls(new_polls_df.where("NOT is_late"))
            ),
        )
        ordered_window, cumulative_window, full_window = (
            over(BAR_KEY, ARRIVAL_ORDER, frame)
            for frame in ("", CUMULATIVE_FRAME, UNBOUNDED_FRAME)
        )
        valid_versions_df = with_formulas(
            versions_df,
            _ends_poll=f"lead(poll_id) {ordered_window} IS DISTINCT FROM poll_id",
            _is_overtaken=f"min(is_new) {cumulative_window} != min(is_new) {full_window}",
        ).where("_ends_poll AND NOT _is_overtaken")
        ohlcv_struct = f"struct({', '.join(OHLCV_COLUMNS)})"
        flagged_df = with_formulas(
            valid_versions_df,
            _changed=f"is_new AND {ohlcv_struct} IS DISTINCT FROM lag({ohlcv_struct}) {ordered_window}",
            _is_latest=f"lead(poll_id) {ordered_window} IS NULL",
        )
        revision_expr = f"int(coalesce(first(revision) {cumulative_window}, -1) + count_if(_changed) {cumulative_window})"
        with temporary_tables(self.spark) as materialize:
            revisions_df = materialize(
                with_formulas(flagged_df, revision=revision_expr)
            )
            run_concurrently(
                self.spark,
                lambda: self.changes.write(revisions_df.where("_changed"), batch_id),
                lambda: self.open_bars.save(
                    state_df,
                    _filter_within_lookback(
                        revisions_df.where("_is_latest"), revisions_df
                    ),
                    batch_id,
                ),
                lambda: self.ledger.record(new_polls_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.changes.read()

    def late_rows(self) -> DataFrame:
        return self.ledger.late_polls()


class LateBars(MicroBatchJob):
    """Counts, per symbol, the polls and how many of their results were fresh, late, duplicate or invalid."""

    COUNTS = ("polls", "fresh", "late", "repeats", "too_old", "no_time")

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.ledger = PollLedger(spark, base_dir)
        first_seen_schema = (
            "symbol string, polled_at timestamp, poll_id bigint, ts timestamp"
        )
        self.sightings = State(
            spark, f"{base_dir}/first_sightings", first_seen_schema, ["ts"]
        )
        self.counts = State(
            spark,
            f"{base_dir}/counts",
            "symbol string" + "".join(f", {name} bigint" for name in self.COUNTS),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        filter_symbols = build_symbol_filter(batch_df)
        new_polls_df = self.ledger.unseen(batch_df, batch_id, _exceeds_max_lookback)
        previous_counts_df = filter_symbols(self.counts.read(batch_id))
        state_df = filter_symbols(self.sightings.read(batch_id))
        on_time_polls_df = new_polls_df.where("NOT is_late")
        accepted_df = polls.extract_accepted_bars(on_time_polls_df).select(
            self.sightings.columns
        )
        sum_exprs = [
            expr(f"coalesce(sum({name}), 0) AS {name}") for name in self.COUNTS
        ]
        with temporary_tables(self.spark) as materialize:
            first_seen_df = materialize(
                first_per_key(
                    union_with_state(state_df, accepted_df),
                    BAR_KEY,
                    ["is_new", *POLL_ORDER],
                )
            )
            counts_df = previous_counts_df.unionByName(
                self._poll_tallies(on_time_polls_df), allowMissingColumns=True
            )
            counts_df = counts_df.unionByName(
                self._sighting_tallies(first_seen_df), allowMissingColumns=True
            )
            run_concurrently(
                self.spark,
                lambda: self.counts.write(
                    counts_df.groupBy("symbol").agg(*sum_exprs), batch_id
                ),
                lambda: self.sightings.save(
                    state_df,
                    _filter_within_lookback(first_seen_df, first_seen_df),
                    batch_id,
                ),
                lambda: self.ledger.record(new_polls_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.counts.read()

    def late_rows(self) -> DataFrame:
        return self.ledger.late_polls()

    @staticmethod
    def _poll_tallies(polls_df: DataFrame) -> DataFrame:
        """Return per-poll counts, treating every accepted result as a repeat.

        ``_sighting_tallies`` subtracts one repeat for the first occurrence of each bar.
        """
        timestamps = polls.result_timestamps()
        num_results, num_timestamped, num_accepted = map(
            size,
            (
                timestamps,
                array_compact(timestamps),
                F.filter(timestamps, polls.is_admitted),
            ),
        )
        count_columns = {
            "polls": lit(1),
            "repeats": num_accepted,
            "too_old": num_timestamped - num_accepted,
            "no_time": num_results - num_timestamped,
        }
        return (
            polls_df.withColumns(count_columns)
            .select("symbol", "poll_id", *count_columns)
            .distinct()
        )

    @staticmethod
    def _sighting_tallies(first_seen_df: DataFrame) -> DataFrame:
        """Count each newly seen bar as fresh or late.

        With each poll's bars in time order, a bar is late if and only if a bar with a later timestamp was seen first.
        """
        bucketed_df = with_daily_buckets(first_seen_df, "polled_at")
        day_key = ["symbol", BUCKET_COLUMN]
        max_ts_df = bucketed_df.groupBy(*day_key).agg(F.max("ts").alias("_front"))
        max_ts_df = max_ts_df.selectExpr(
            *day_key,
            f"max(_front) {over(['symbol'], [BUCKET_COLUMN], PRECEDING_FRAME)} AS _earlier_front",
        )
        bucketed_df = with_formulas(
            bucketed_df,
            _day_front=f"max(ts) {over(day_key, [*POLL_ORDER, 'ts'], CUMULATIVE_FRAME)}",
        )
        late_expr = "int(ts < greatest(_earlier_front, _day_front))"
        new_bars_df = join_summaries(bucketed_df, max_ts_df, day_key).where("is_new")
        return new_bars_df.selectExpr(
            "symbol",
            f"1 - {late_expr} AS fresh",
            f"{late_expr} AS late",
            "-1 AS repeats",
        )


class IntervalBars(MicroBatchJob):
    """Incrementally maintains a table of live interval bars, including incomplete ones, from the polls.

    A correction can lower a high, so the affected bins are recomputed from a table of all polled minute bars,
    reading only the surrounding days. The latest poll takes precedence, regardless of delivery order.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.minutes = BatchTable(
            spark, f"{base_dir}/minutes", POLLED_BAR_SCHEMA, BAR_KEY
        )
        self.bars = BatchTable(
            spark, f"{base_dir}/interval_bars", INTERVAL_BAR_SCHEMA, INTERVAL_BAR_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = polls.extract_accepted_bars(batch_df)
        max_width = max(interval.width for interval in LIVE_INTERVALS)
        state_df = build_symbol_filter(batch_df)(self.minutes.read(batch_id)).where(
            build_date_range_filter(accepted_df, max_width // DAY)
        )
        with temporary_tables(self.spark) as materialize:
            minute_bars_df = materialize(
                polls.get_latest_bar_versions(union_with_state(state_df, accepted_df))
            )
            updated_bins_df = aggregate_bins(
                minute_bars_df, LIVE_INTERVALS, flags=["is_new"]
            ).where("is_new")
            run_concurrently(
                self.spark,
                lambda: self.bars.write(
                    updated_bins_df.withColumn(DELETED, ~has_all_prices()), batch_id
                ),
                lambda: self.minutes.write(minute_bars_df.where("is_new"), batch_id),
            )

    def result(self) -> DataFrame:
        return self.bars.read()


def _exceeds_max_lookback(newest_poll: Column) -> Column:
    oldest_bar_ts = array_min(F.filter(polls.result_timestamps(), polls.is_admitted))
    return (
        unix_micros(oldest_bar_ts)
        < unix_micros(newest_poll.polled_at) - polls.LONGEST_LOOKBACK
    )


def _filter_within_lookback(bars_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the bars within the maximum lookback of their symbol's latest poll in ``seen_df``."""
    watermark = F.max(unix_micros("polled_at")) - polls.LONGEST_LOOKBACK
    watermarks_df = seen_df.groupBy("symbol").agg(watermark.alias("_horizon"))
    return (
        join_lookup(bars_df, watermarks_df, ["symbol"])
        .where("unix_micros(ts) >= _horizon")
        .drop("_horizon")
    )
