"""Column names and explicit schemas for the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("symbol", "ts")
BAR_COLUMNS = (*BAR_KEY, *OHLCV_COLUMNS)
INTERVAL_BAR_KEY = ("symbol", "bar_interval", "ts")

# Model input features, in the column order used by every feature table.
FEATURES = (
    "uptop",
    "upbot",
    "dntop",
    "dnbot",
    "up_delta",
    "down_delta",
    "delta",
    "pos_std_dev",
    "neg_std_dev",
    "strength",
    "bear_rejection_ratio",
    "bull_rejection_ratio",
    "vwap",
    "stretch_z",
    "rsi",
    "atr",
)
VOLUME_FEATURES = ("vwap", "stretch_z")


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL string that declares each name as a double column."""
    return ", ".join(f"{name} double" for name in names)


BAR_SCHEMA = f"symbol string, ts timestamp, {double_columns_ddl(OHLCV_COLUMNS)}"
INTERVAL_BAR_SCHEMA = f"symbol string, bar_interval string, ts timestamp, {double_columns_ddl(OHLCV_COLUMNS)}"
FILE_LINE_SCHEMA = "file_path string, line_no bigint, line string"
RESPONSE_SCHEMA = "request_id bigint, symbol string, request_date date, body string"
POLL_SCHEMA = """
    poll_id bigint, polled_at timestamp, mode_name string, symbol string,
    results array<struct<t: bigint, o: double, h: double, l: double, c: double, v: double>>
"""
SCORE_SCHEMA = """
    score_id bigint, symbol string, bar_interval string, ts timestamp, model_version string,
    price double, model_proba double, target int
"""
LOG_LINE_SCHEMA = "line_id bigint, line string"
RUN_METADATA_SCHEMA = "run_id bigint, stage string, body string"
MODE_SCHEMA = """
    mode_name string, enabled boolean, derived_intervals array<string>, poll_seconds int,
    prob_thresholds struct<strong_buy: double, buy: double, sell: double, strong_sell: double>,
    volatility struct<window_bars: int, std_max: double>,
    atr_limits struct<atr_min: double, atr_max: double>, blocked_hours array<int>
"""
WEIGHT_SCHEMA = "bar_interval string, weight double"
REGISTRY_SCHEMA = """
    registry_name string, active_version string, override_version string,
    versions array<struct<
        model_version: string, created_at: timestamp, features: array<string>,
        model_path: string, metrics_path: string>>
"""
TREE_SCHEMA = """
    model_version string, tree_no bigint,
    nodes array<struct<
        feature: string, threshold: double, if_less: int, if_not_less: int, if_missing: int,
        leaf_value: double>>
"""

# Maps each OHLCV column to the provider's one-letter field name.
PROVIDER_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
