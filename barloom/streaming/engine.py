"""Live signal engine that generates trade signals from market data polls.

After each poll, the latest bar of each interval configured for the mode is evaluated against the symbol's
cache at that point in time. A batch may contain months of polls for one symbol (e.g. after an outage or
during a replay), so polls are split into chunks of a few days. Each chunk includes its initial cache state,
which lets chunks be replayed in parallel.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    map_from_arrays,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from barloom.functions.formulas import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    over,
    with_formulas,
)
from barloom.functions.intervals import ENGINE_INTERVALS, Interval
from barloom.functions.times import DAY, MINUTE, period_index
from barloom.functions.trading import MIN_LIVE_BARS, should_trade
from barloom.models.trees import TreeModel
from barloom.operators.lookup import join_summaries
from barloom.operators.pieces import with_daily_buckets
from barloom.operators.risk import get_volatility_windows, with_risk_gates
from barloom.operators.selection import last_per_key
from barloom.operators.series import CHUNK
from barloom.operators.signals import DECISION_COLUMNS, classify, with_rules
from barloom.schemas import FEATURES
from barloom.scratch import temporary_tables
from barloom.session import run_concurrently, parallelism
from barloom.sources.batch_table import BatchTable, write_once
from barloom.sources.polls import (
    ARRIVAL_ORDER,
    POLL_ORDER,
    extract_accepted_bars,
    deduplicate_polls,
)
from barloom.sources.settings import Rule, get_configured_intervals
from barloom.sources.signal_log import LIVE, build_log_lines
from barloom.streaming import live_features
from barloom.streaming.cache import CACHE_BARS, BarCache
from barloom.streaming.hysteresis import (
    last_signal_state,
    last_signals,
    resume_hysteresis,
)
from barloom.streaming.jobs import MicroBatchJob
from barloom.streaming.state import PollLedger, union_with_state, build_symbol_filter

CHUNK_BARS = 4_096
VECTORS_AT_ONCE = 64

_DAY_KEY = ("symbol", "_poll_day", "_bar_day")
_DECISION_SCHEMA = """
    poll_id bigint, bar_interval string, mode_name string, symbol string, ts timestamp,
    signal string, prob double, price double, model_version string, emitted boolean
"""
_POLL_FIELDS = "symbol string, mode_name string, polled_at bigint, poll_id bigint"


class LiveEngine(MicroBatchJob):
    """Streaming job that appends all decisions to a table and emitted signals to the JSON Lines logs.

    A new engine on the same folder resumes from the saved state. If ``symbols`` is set, polls for other
    symbols are ignored. A poll that arrives after a newer poll for the same symbol still updates the cache,
    but is too stale to trade on, so it is reported in ``late_rows`` instead of being evaluated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[Rule],
        model: TreeModel,
        run_mode: str = LIVE,
        symbols: Sequence[str] | None = None,
        alert_fields: Mapping[str, Column | str] | None = None,
        cache_size: int = CACHE_BARS,
        chunk_bars: int = CHUNK_BARS,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.model = model
        self.run_mode = run_mode
        self.chunk_bars = chunk_bars
        self.symbols = symbols
        self.alert_fields = alert_fields
        self.intervals = {
            mode: get_configured_intervals(
                [rule for rule in rules if rule.mode_name == mode], ENGINE_INTERVALS
            )
            for mode in {rule.mode_name for rule in rules}
        }
        self.cache = BarCache(spark, folder, cache_size)
        self.ledger = PollLedger(spark, folder)
        self.previous = last_signal_state(spark, folder)
        self.decisions = BatchTable(spark, f"{folder}/decisions", _DECISION_SCHEMA)

    def with_model(self, model: TreeModel) -> "LiveEngine":
        """Return a new engine that uses ``model`` with the same folder and settings."""
        settings = (
            self.run_mode,
            self.symbols,
            self.alert_fields,
            self.cache.size,
            self.chunk_bars,
        )
        return LiveEngine(self.spark, self.folder, self.rules, model, *settings)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.symbols is not None:
            batch_df = batch_df.where(col("symbol").isin(list(self.symbols)))
        filter_symbols, new_polls = run_concurrently(
            self.spark,
            lambda: build_symbol_filter(batch_df),
            lambda: self.ledger.unseen(batch_df, batch_id, lambda _: lit(True)),
        )
        cached_bars = filter_symbols(self.cache.minutes.read(batch_id))
        run_concurrently(
            self.spark,
            lambda: self._send(
                new_polls,
                cached_bars,
                filter_symbols(self.previous.read(batch_id)),
                batch_id,
            ),
            lambda: self.cache.merge(cached_bars, new_polls, batch_id),
            lambda: self.ledger.record(new_polls, batch_id),
        )

    def result(self) -> DataFrame:
        return self.decisions.read().where("emitted").drop("emitted")

    def late_rows(self) -> DataFrame:
        return self.ledger.late_polls()

    def _send(
        self,
        polls: DataFrame,
        cached_bars: DataFrame,
        previous_signals: DataFrame,
        batch_id: int,
    ) -> None:
        initial_bars = cached_bars.unionByName(
            extract_accepted_bars(polls.where("is_late"))
        )
        chunks = _build_poll_chunks(
            initial_bars, polls.where("NOT is_late"), self.cache.size, self.chunk_bars
        )
        vectors = _poll_vectors(
            chunks, self.intervals, get_volatility_windows(self.rules), self.cache.size
        )
        risk_checked_df = with_risk_gates(
            classify(with_rules(self.model.score(vectors, FEATURES), self.rules))
        )
        with temporary_tables(self.spark) as materialize:
            evaluated_df = materialize(
                risk_checked_df.select(*DECISION_COLUMNS, *POLL_ORDER)
            )
            hysteresis_df = materialize(
                resume_hysteresis(
                    previous_signals,
                    with_daily_buckets(evaluated_df, "polled_at"),
                    POLL_ORDER,
                )
            )
            should_emit = col("passes") & should_trade(col("signal"), col("mode_name"))
            decisions = hysteresis_df.where("is_new").withColumn("emitted", should_emit)
            logs = build_log_lines(
                decisions.where("emitted"), self.run_mode, self.alert_fields
            ).items()
            run_concurrently(
                self.spark,
                lambda: self.decisions.write(decisions, batch_id),
                lambda: self.previous.save(
                    previous_signals, last_signals(hysteresis_df, POLL_ORDER), batch_id
                ),
                *(
                    partial(
                        write_once,
                        lines,
                        f"{self.folder}/{name}/batch={batch_id}",
                        "text",
                    )
                    for name, lines in logs
                ),
            )


def _assign_days_to_chunks(
    bars: DataFrame, cache_size: int, chunk_bars: int
) -> DataFrame:
    """Map each (symbol, poll day, bar date) to its chunk (``_home``) and the last that may need it (``_reach``).

    Poll days are packed into chunks by their number of new bars. Once ``cache_size`` distinct minutes from
    later dates have arrived, a date's bars are permanently evicted, regardless of the feed's clock. To avoid
    double counting, each date's minute count comes from the single poll day that delivered the most.
    """
    distinct_minutes = size(
        collect_set(when(col("is_new"), period_index("ts", MINUTE)))
    )
    days = bars.groupBy(*_DAY_KEY).agg(
        count_if("is_new").alias("_bars"), distinct_minutes.alias("_minutes")
    )
    prior_days_window = over(
        ["symbol"], ["_poll_day"], "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    days = with_formulas(
        days, _pack=f"coalesce(sum(_bars) {prior_days_window}, 0) div {chunk_bars}"
    )
    days = with_formulas(days, _home=f"dense_rank() {over(['symbol'], ['_pack'])} - 1")

    date_order = ["_bar_day", "_minutes DESC", "_poll_day"]
    ordered_window, cumulative_window, full_window = (
        over(["symbol"], date_order, frame)
        for frame in ("", CUMULATIVE_FRAME, UNBOUNDED_FRAME)
    )
    days = with_formulas(
        days,
        _counts=f"_minutes > 0 AND _bar_day IS DISTINCT FROM lag(_bar_day) {ordered_window}",
    )
    days = with_formulas(
        days,
        _counted=f"sum(IF(_counts, _minutes, 0)) {cumulative_window}",
        _next=f"coalesce(lead(IF(_counts, _home, NULL)) IGNORE NULLS {ordered_window}, max(_home) {full_window})",
    )
    retention_window = over(
        ["symbol"],
        ["_counted"],
        f"RANGE BETWEEN CURRENT ROW AND {cache_size} FOLLOWING",
    )
    return days.selectExpr(
        *_DAY_KEY, "_home", f"max(_next) {retention_window} AS _reach"
    )


def _build_poll_chunks(
    cached_bars: DataFrame, polls: DataFrame, cache_size: int, chunk_bars: int
) -> DataFrame:
    """Build chunks holding their polls' accepted bars (``_judged``) plus earlier bars that may still be cached.

    Earlier bars are deduplicated to the latest version per poll day.
    """
    bars = union_with_state(
        cached_bars, extract_accepted_bars(deduplicate_polls(polls), "mode_name")
    )
    bars = bars.withColumns(
        {
            "_poll_day": period_index("polled_at", DAY),
            "_bar_day": period_index("ts", DAY),
        }
    )
    latest_versions = last_per_key(bars, [*_DAY_KEY, "ts", "is_new"], ARRIVAL_ORDER)
    chunk_assignments = _assign_days_to_chunks(bars, cache_size, chunk_bars)
    first_chunk = "CASE WHEN _judged THEN _home WHEN is_new THEN _home + 1 ELSE 0 END"
    last_chunk = "CASE WHEN _judged THEN _home ELSE _reach END"
    new_bars = bars.where("is_new").selectExpr("*", "true AS _judged")
    lookback_bars = latest_versions.selectExpr("*", "false AS _judged")
    assigned_bars = join_summaries(
        new_bars.unionByName(lookback_bars), chunk_assignments, _DAY_KEY
    ).where(f"{first_chunk} <= {last_chunk}")
    chunk_id = expr(f"explode(sequence({first_chunk}, {last_chunk})) AS {CHUNK}")
    return assigned_bars.select(
        "symbol",
        chunk_id,
        "_judged",
        "mode_name",
        *ARRIVAL_ORDER,
        *live_features.minute_columns(),
    )


def _poll_vectors(
    chunks: DataFrame,
    intervals: Mapping[str, Sequence[Interval]],
    windows: Sequence[int],
    cache_size: int,
) -> DataFrame:
    """Compute the feature vector and ``close_spreads`` for each poll and interval with enough bars."""

    def replay_group(bars: pd.DataFrame) -> pd.DataFrame:
        return _replay_chunk(bars, intervals, windows, cache_size)

    stddev_columns = [live_features.stddev_column_name(window) for window in windows]
    output_fields = [
        _POLL_FIELDS,
        live_features.VECTOR_FIELDS,
        *(f"{name} double" for name in stddev_columns),
    ]
    vectors = (
        chunks.withColumn("polled_at", unix_micros("polled_at"))
        .repartition(parallelism(chunks.sparkSession), "symbol", CHUNK)
        .groupBy("symbol", CHUNK)
        .applyInPandas(replay_group, ", ".join(output_fields))
    )
    stddev_array = array(*stddev_columns).cast("array<double>")
    return vectors.withColumns(
        {
            "polled_at": timestamp_micros("polled_at"),
            "ts": timestamp_micros("micros"),
            "close_spreads": map_from_arrays(
                lit(windows).cast("array<int>"), stddev_array
            ),
        }
    )


def _replay_chunk(
    bars: pd.DataFrame,
    intervals: Mapping[str, Sequence[Interval]],
    windows: Sequence[int],
    cache_size: int,
) -> pd.DataFrame:
    """Seed a cache with the chunk's lookback bars, then merge each poll in order and compute its feature vectors."""
    bars = bars.sort_values(list(ARRIVAL_ORDER))
    cache = live_features.MinuteCache(
        bars["micros"].to_numpy(), cache_size, max(windows, default=0)
    )
    cache.merge(*live_features.to_minute_arrays(bars[~bars["_judged"]]))
    new_bars = bars[bars["_judged"]].reset_index()
    micros, values = live_features.to_minute_arrays(new_bars)
    polls = new_bars[["symbol", "mode_name", *POLL_ORDER]].drop_duplicates("poll_id")

    def iter_snapshots() -> Iterator[tuple[int, live_features.Snapshot]]:
        for mode, start, end in zip(
            polls["mode_name"], polls.index, [*polls.index[1:], len(new_bars)]
        ):
            cache.merge(micros[start:end], values[:, start:end])
            for interval in intervals.get(mode, ()):
                series = cache.series(interval)
                if len(series) >= MIN_LIVE_BARS:
                    yield start, series.snapshot()

    poll_offsets, vector_batches = [], []
    for snapshot_batch in batched(iter_snapshots(), VECTORS_AT_ONCE):
        offsets, snapshots = zip(*snapshot_batch)
        poll_offsets += offsets
        vector_batches.append(live_features.compute_vector_columns(snapshots, windows))
    if not vector_batches:
        return pd.DataFrame()
    vectors = {
        name: np.concatenate([batch[name] for batch in vector_batches])
        for name in vector_batches[0]
    }
    return pd.DataFrame(
        {
            **{name: new_bars[name].to_numpy()[poll_offsets] for name in polls.columns},
            **vectors,
        }
    )
