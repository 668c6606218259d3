"""Wick, volatility, VWAP and momentum indicators.

All indicators are computed per series, use windows measured in bars rather than minutes, have no lookahead
and skip bars with a null or non-finite value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.functions import candles
from barloom.functions.candles import or_epsilon
from barloom.functions.formulas import CUMULATIVE_FRAME, Formulas, over, with_formulas
from barloom.functions.numeric import is_finite
from barloom.functions.times import utc_date
from barloom.operators.rolling import (
    Moments,
    decay_horizon_bars,
    with_decaying_sums,
    with_rolling_moments,
)
from barloom.operators.series import BARS_AFTER, BY_SYMBOL, Chunks, SeriesSpec
from barloom.schemas import FEATURES, PRICE_COLUMNS, OHLCV_COLUMNS, VOLUME_FEATURES

# Running state that depends on a series' full history. When a series is resumed partway through, its first
# bar supplies its own state in a struct column named ``carried``, which is null on all other bars.
RUNNING_VALUES = ("traded_value", "traded_volume", "avg_gain", "avg_loss")

_PRESSURE = {
    "_rise": f"greatest({candles.DELTA}, 0)",
    "_fall": f"least({candles.DELTA}, 0)",
}
_DISTANCE = {"vwap": candles.VWAP, "_distance": f"close - {candles.VWAP}"}
_RSI = f"100 - 100 / (1 + avg_gain / {or_epsilon('avg_loss')})"


@dataclass(frozen=True)
class FeatureSettings:
    """Window lengths, in bars, and the multiplier for the standard deviation of directional pressure."""

    pressure_bars: int = 10
    sensitivity: float = 0.5
    stretch_bars: int = 120
    rsi_bars: int = 13
    atr_bars: int = 14

    def warm_up(self, has_volume: bool = True) -> int:
        """Return the position of the first bar in a series for which all features are defined."""
        return max(2, self.atr_bars, self.stretch_bars if has_volume else 0)

    @property
    def longest_window(self) -> int:
        return max(self.pressure_bars, self.stretch_bars, self.atr_bars)

    @property
    def rsi_decay(self) -> float:
        return 1 - 1 / self.rsi_bars

    @property
    def context_bars(self) -> int:
        """The lookback the features require, in bars, excluding the VWAP's cumulative sums."""
        return max(self.longest_window, decay_horizon_bars(self.rsi_decay))


DEFAULT_FEATURE_SETTINGS = FeatureSettings()


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with finite prices and, if the column is present, finite volume."""
    return bars.where(
        is_finite(*(OHLCV_COLUMNS if "volume" in bars.columns else PRICE_COLUMNS))
    )


def wick_deltas(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Compute each bar's wicks, directional pressure and rejection ratios. Volume is ignored."""
    df = with_formulas(bars.where(is_finite(*PRICE_COLUMNS)), **candles.WICK_MEASURES)
    return df.select(*series.keys, "ts", *candles.WICK_MEASURES)


def rejection_ratios(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Compute rejection ratios and relative range for bars with a non-zero range."""
    measures = {**candles.REJECTION_RATIOS, "range_pct": candles.RANGE_FRACTION}
    return with_formulas(
        filter_valid_bars(bars).where("high != low"), **measures
    ).select(*series.keys, "ts", *measures)


def delta_strength(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Normalize each bar's pressure by the scaled rolling standard deviation of pressure in the same direction."""
    chunks = series.split(filter_valid_bars(bars), before=settings.pressure_bars).add(
        **_PRESSURE
    )
    df = (
        with_rolling_moments(chunks, *_pressure_windows(settings))
        .add(**_strength_formulas(settings))
        .own_rows()
    )
    return df.select(
        *series.keys, "ts", "delta", "pos_std_dev", "neg_std_dev", "strength"
    )


def vwap_zscore(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute the cumulative VWAP of each series and the z-score of the close's distance from it."""
    chunks = series.split(
        filter_valid_bars(bars), before=settings.stretch_bars, totals=candles.TURNOVER
    )
    chunks = with_rolling_moments(chunks.add(**_DISTANCE), _distance_window(settings))
    df = chunks.add(
        typical_price=candles.TYPICAL_PRICE, stretch_z=_vwap_zscore_expr(settings)
    ).own_rows()
    return df.select(*series.keys, "ts", "typical_price", "vwap", "stretch_z")


def daily_vwap(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Compute the cumulative VWAP within each UTC day. The window is bounded by the day, so no chunking is needed."""
    daily_window = over([*series.keys, "trade_date"], ["ts"], CUMULATIVE_FRAME)
    dated_bars = filter_valid_bars(bars).withColumn("trade_date", utc_date("ts"))
    df = with_formulas(
        dated_bars,
        **{
            name: f"sum({term}) {daily_window}"
            for name, term in candles.TURNOVER.items()
        },
    )
    return df.selectExpr(
        *series.keys,
        "ts",
        "trade_date",
        "traded_volume AS day_volume",
        f"{candles.VWAP} AS vwap",
    )


def relative_strength(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute the RSI and its exponentially smoothed gains and losses; null on a series' first bar."""
    chunks = _with_true_range(
        series.split(
            filter_valid_bars(bars), before=decay_horizon_bars(settings.rsi_decay)
        )
    )
    df = _with_average_gain_loss(chunks, settings).add(rsi=_RSI).own_rows()
    return df.select(*series.keys, "ts", "avg_gain", "avg_loss", "rsi")


def average_true_range(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute each bar's true range and its simple moving average, which is null until the window is full."""
    df = with_atr(
        series.split(filter_valid_bars(bars), before=settings.atr_bars), settings
    ).own_rows()
    return df.select(*series.keys, "ts", "prev_close", "true_range", "atr")


def bar_features(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute all features for each bar after warm-up, omitting volume features if there is no volume column."""
    has_volume = "volume" in bars.columns
    excluded = () if has_volume else ("volume", *VOLUME_FEATURES)
    df = feature_chunks(bars, series, settings).own_rows(settings.warm_up(has_volume))
    return df.select(
        *series.keys,
        "ts",
        *(name for name in OHLCV_COLUMNS + FEATURES if name not in excluded),
    )


def price_only_features(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute the features that need no volume. Bars with invalid volume are kept, and warm-up is much shorter."""
    return bar_features(bars.drop("volume"), series, settings).drop(*PRICE_COLUMNS)


def last_bar_features(
    bars: DataFrame,
    min_bars: int,
    series: SeriesSpec = BY_SYMBOL,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute full-history features for the latest bar of each series with at least ``min_bars`` bars."""
    chunks = series.tail(
        filter_valid_bars(bars), 1, settings.context_bars, candles.TURNOVER
    )
    recent = _with_running_values(chunks, settings).where(
        f"{BARS_AFTER} < {settings.longest_window}"
    )
    df = _with_features(recent, settings).own_rows(max(min_bars, settings.warm_up()))
    return df.select(
        *series.keys, "ts", col("series_bars").alias("bar_count"), "close", *FEATURES
    )


def feature_chunks(
    bars: DataFrame,
    series: SeriesSpec,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    before: int = 0,
    after: int = 0,
) -> Chunks:
    """Build chunks with all features, plus overlap so that downstream windows need no additional shuffle."""
    chunks = series.split(
        filter_valid_bars(bars),
        max(before, settings.context_bars),
        after,
        _turnover(bars),
    )
    return _with_features(_with_running_values(chunks, settings), settings)


def with_atr(
    chunks: Chunks, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> Chunks:
    """Add ``prev_close``, ``true_range`` and ``atr``. The chunks need ``settings.atr_bars`` bars of lookback."""
    return _with_mean_range(_with_true_range(chunks), settings)


def _with_running_values(chunks: Chunks, settings: FeatureSettings) -> Chunks:
    """Add the running state and all rolling-window inputs up front, so the rolling windows can be merged."""
    distance = _DISTANCE if "volume" in chunks.rows.columns else {}
    return _with_average_gain_loss(
        _with_true_range(chunks).add(**_PRESSURE, **distance), settings
    )


def _with_features(chunks: Chunks, settings: FeatureSettings) -> Chunks:
    windows = _pressure_windows(settings)
    features = {**candles.WICK_MEASURES, **_strength_formulas(settings), "rsi": _RSI}
    if "volume" in chunks.rows.columns:
        windows.append(_distance_window(settings))
        features["stretch_z"] = _vwap_zscore_expr(settings)
    return with_rolling_moments(_with_mean_range(chunks, settings), *windows).add(
        **features
    )


def _turnover(bars: DataFrame) -> Formulas:
    if "volume" not in bars.columns:
        return {}
    if "carried" not in bars.columns:
        return candles.TURNOVER
    return {
        name: f"coalesce(carried.{name}, {term})"
        for name, term in candles.TURNOVER.items()
    }


def _with_true_range(chunks: Chunks) -> Chunks:
    return chunks.add(prev_close=f"lag(close) {chunks.over()}").add(
        true_range=candles.TRUE_RANGE
    )


def _with_mean_range(chunks: Chunks, settings: FeatureSettings) -> Chunks:
    atr_window = chunks.over(f"ROWS {settings.atr_bars - 1} PRECEDING")
    return chunks.add(
        atr=f"CASE WHEN bar_no >= {settings.atr_bars} THEN avg(true_range) {atr_window} END"
    )


def _pressure_windows(settings: FeatureSettings) -> list[Moments]:
    return [Moments(column, settings.pressure_bars) for column in _PRESSURE]


def _strength_formulas(settings: FeatureSettings) -> Formulas:
    pos_std, neg_std = (
        or_epsilon(f"{window.deviation} * {settings.sensitivity!r}D")
        for window in _pressure_windows(settings)
    )
    strength = f"CASE WHEN _fall < 0 THEN -_fall / {neg_std} ELSE _rise / {pos_std} END"
    return {
        "delta": candles.DELTA,
        "pos_std_dev": pos_std,
        "neg_std_dev": neg_std,
        "strength": strength,
    }


def _distance_window(settings: FeatureSettings) -> Moments:
    return Moments("_distance", settings.stretch_bars)


def _vwap_zscore_expr(settings: FeatureSettings) -> str:
    window = _distance_window(settings)
    return f"(_distance - {window.mean}) / {or_epsilon(window.deviation)}"


def _with_average_gain_loss(chunks: Chunks, settings: FeatureSettings) -> Chunks:
    """Add ``avg_gain`` and ``avg_loss``, seeded from the ``carried`` state if present, else from the first price change."""
    is_resumed = "carried" in chunks.rows.columns
    is_first_change = "bar_no = 2" + (
        f" AND lag(carried.avg_gain) {chunks.over()} IS NULL" if is_resumed else ""
    )
    divisor = f"CASE WHEN {is_first_change} THEN 1 ELSE {settings.rsi_bars} END"
    terms = {}
    for name, price_change in (
        ("avg_gain", "close - prev_close"),
        ("avg_loss", "prev_close - close"),
    ):
        initial_value = f"carried.{name}" if is_resumed else "NULL"
        terms[name] = (
            f"CASE WHEN bar_no = 1 THEN {initial_value} ELSE greatest({price_change}, 0) / {divisor} END"
        )
    return with_decaying_sums(chunks, terms, settings.rsi_decay)
