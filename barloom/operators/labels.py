"""Triple-barrier labels: whether the price reaches the profit level before the stop level, within the horizon."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.formulas import with_formulas
from barloom.operators.indicators import (
    DEFAULT_FEATURE_SETTINGS,
    FeatureSettings,
    feature_chunks,
    filter_valid_bars,
    with_atr,
)
from barloom.operators.series import (
    BARS_AFTER,
    BY_SYMBOL,
    Chunks,
    ChunkRoutes,
    SeriesSpec,
)
from barloom.schemas import FEATURES, PRICE_COLUMNS, OHLCV_COLUMNS, require_columns

# Volatility-scaled levels are subject to floating-point error, so a price within this tolerance counts as a hit.
LEVEL_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Barriers:
    """Distances from the close to the profit and stop levels, and the maximum holding period in bars."""

    profit: float
    stop: float
    horizon: int = 15


FRACTIONS_OF_CLOSE = Barriers(profit=0.006, stop=0.003)
MULTIPLES_OF_ATR = Barriers(profit=2.0, stop=1.0)


def barrier_labels(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    barriers: Barriers = FRACTIONS_OF_CLOSE,
) -> DataFrame:
    """Label every valid bar. Missing price columns default to the close."""
    require_columns(bars, ["close"], "the bar table")
    bars = with_formulas(
        bars, **{name: "close" for name in PRICE_COLUMNS if name not in bars.columns}
    )
    chunks = series.split(filter_valid_bars(bars), before=0, after=barriers.horizon)
    df = _with_fixed_barriers(chunks, barriers).own_rows()
    return df.select(*series.keys, "ts", "profit_step", "stop_step", "target")


def barrier_outcomes(
    bars: DataFrame,
    first_bar: int,
    series: SeriesSpec = BY_SYMBOL,
    barriers: Barriers = FRACTIONS_OF_CLOSE,
    routes: ChunkRoutes | None = None,
) -> DataFrame:
    """Return each bar's outcome, starting at position ``first_bar``. A series' last ``horizon + 1`` bars are pending.

    Pass the ``routes`` from ``feature_chunks`` on the same bars to scan the input only once.
    """
    chunks = series.split(
        filter_valid_bars(bars), before=0, after=barriers.horizon, routes=routes
    )
    chunks = _with_fixed_barriers(chunks, barriers)
    outcome = f"""CASE WHEN {BARS_AFTER} <= {barriers.horizon} THEN 'pending' WHEN target = 1 THEN 'profit'
                  WHEN stop_step IS NOT NULL THEN 'stop' ELSE 'timeout' END AS outcome"""
    return chunks.own_rows(first_bar).selectExpr(*series.keys, "ts", outcome)


def atr_barrier_labels(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    barriers: Barriers = MULTIPLES_OF_ATR,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Label every bar that has an average true range (ATR), using ATR-scaled barriers."""
    chunks = with_atr(
        series.split(filter_valid_bars(bars), settings.atr_bars, barriers.horizon),
        settings,
    )
    profit_level = f"close + {barriers.profit!r}D * atr - {LEVEL_TOLERANCE}"
    stop_level = f"close - {barriers.stop!r}D * atr + {LEVEL_TOLERANCE}"
    df = _with_outcome(chunks, profit_level, stop_level, barriers.horizon).own_rows(
        settings.atr_bars
    )
    return df.select(*series.keys, "ts", "atr", "profit_step", "stop_step", "target")


def labelled_features(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    barriers: Barriers = FRACTIONS_OF_CLOSE,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Return bars after warm-up with their features, ``target`` and ``bars_after``, all computed from the same chunks."""
    chunks = feature_chunks(bars, series, settings, after=barriers.horizon)
    df = (
        _with_fixed_barriers(chunks, barriers)
        .add(bars_after=BARS_AFTER)
        .own_rows(settings.warm_up())
    )
    return df.select(
        *series.keys, "ts", *OHLCV_COLUMNS, *FEATURES, "target", "bars_after"
    )


def _with_fixed_barriers(chunks: Chunks, barriers: Barriers) -> Chunks:
    profit_level = f"close * {1 + barriers.profit!r}D"
    stop_level = f"close * {1 - barriers.stop!r}D"
    return _with_outcome(chunks, profit_level, stop_level, barriers.horizon)


def _with_outcome(
    chunks: Chunks, profit_level: str, stop_level: str, horizon: int
) -> Chunks:
    """Add barrier labels. A bar that hits both levels counts as a stop; a series' last ``horizon + 1`` bars get target 0."""

    def build_first_hit_expr(prices: str, condition: str) -> str:
        cases = (
            f"WHEN get({prices}, {index}) {condition} THEN {index + 1}"
            for index in range(horizon)
        )
        return f"CASE {' '.join(cases)} END"

    lookahead_window = chunks.over(f"ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING")
    is_win = (
        f"{BARS_AFTER} > {horizon} AND profit_step < coalesce(stop_step, {horizon + 1})"
    )
    return (
        chunks.add(
            _highs=f"collect_list(high) {lookahead_window}",
            _lows=f"collect_list(low) {lookahead_window}",
        )
        .add(_profit=profit_level, _stop=stop_level)
        .add(
            profit_step=build_first_hit_expr("_highs", ">= _profit"),
            stop_step=build_first_hit_expr("_lows", "<= _stop"),
        )
        .add(target=f"CASE WHEN {is_win} THEN 1 ELSE 0 END")
    )
