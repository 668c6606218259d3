"""Load the signal engine's settings and flatten them into one rule per enabled mode and interval."""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from barloom.functions.intervals import LIVE_INTERVALS, Interval
from barloom.session import collect_bounded
from barloom.sources.files import SharedPath

MAX_SETTINGS_ROWS = 10_000

_RULE_TYPE = """struct<
    mode_name: string, bar_interval: string, weight: double, poll_seconds: int,
    strong_buy: double, buy: double, sell: double, strong_sell: double, flip_buffer: double,
    window_bars: int, std_max: double, atr_min: double, atr_max: double, blocked_hours: array<int>>"""

# Allowed keys in a settings file. "*" is a wildcard that matches any key.
_THRESHOLDS = ("strong_buy", "buy", "sell", "strong_sell")
_MODE_CONFIG_SCHEMA = {
    **dict.fromkeys(["enabled", "poll_seconds", "derived_intervals"]),
    "prob_thresholds": dict.fromkeys(_THRESHOLDS),
    "volatility": dict.fromkeys(["window", "std_max"]),
    "atr": dict.fromkeys(["min", "max"]),
    "time_blocks": dict.fromkeys(["blocked_hours"]),
}
_CONFIG_FILE_SCHEMA = {
    **dict.fromkeys(["symbols", "signal_weights", "hysteresis_buffer"]),
    "model": dict.fromkeys(["registry_path", "active_version"]),
    "modes": {"*": _MODE_CONFIG_SCHEMA},
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """Signal thresholds and risk limits for one mode and interval. A limit of ``None`` is disabled.

    ``flip_buffer`` lets a signal reverse direction immediately if its probability is at least ``sell`` plus the
    buffer, or at most ``buy`` minus it. This requires a buffer of zero or less; if unset, direction never flips.
    """

    mode_name: str
    bar_interval: str
    weight: float = 1.0
    poll_seconds: int = 60
    strong_buy: float = 0.8
    buy: float = 0.6
    sell: float = 0.4
    strong_sell: float = 0.2
    flip_buffer: float | None = None
    window_bars: int = 50
    std_max: float | None = None
    atr_min: float | None = None
    atr_max: float | None = None
    blocked_hours: tuple[int, ...] = ()


@dataclass(frozen=True)
class EngineSettings:
    """Signal engine configuration.

    If ``symbols`` is unset, all symbols are evaluated. ``pinned_version`` replaces the registry's override.
    """

    rules: Sequence[Rule]
    symbols: Sequence[str] | None = None
    registry_path: str | None = None
    pinned_version: str | None = None


def rules_from_tables(modes: DataFrame, weights: DataFrame) -> list[Rule]:
    """Build rules from the mode and interval weight tables. Null values are treated as unset."""
    interval_weights = {
        row.bar_interval: row.weight
        for row in collect_bounded(weights, MAX_SETTINGS_ROWS, "weights")
    }
    rules = []
    for row in sorted(
        collect_bounded(modes.where("enabled"), MAX_SETTINGS_ROWS, "modes"),
        key=lambda r: r.mode_name,
    ):
        mode = row.asDict(recursive=True)
        limits = {**(mode["volatility"] or {}), **(mode["atr_limits"] or {})}
        rules += _build_mode_rules(
            row.mode_name, mode, interval_weights, row.blocked_hours, limits
        )
    return rules


def rules_from_config(config: Mapping[str, Any]) -> list[Rule]:
    """Build rules from a parsed settings file, such as ``examples/engine.yaml``."""
    rules = []
    for name, mode in (config.get("modes") or {}).items():
        if mode.get("enabled"):
            volatility, atr, time_blocks = (
                mode.get(section) or {}
                for section in ("volatility", "atr", "time_blocks")
            )
            limits = {
                "window_bars": volatility.get("window"),
                "std_max": volatility.get("std_max"),
                "atr_min": atr.get("min"),
                "atr_max": atr.get("max"),
                "flip_buffer": config.get("hysteresis_buffer"),
            }
            rules += _build_mode_rules(
                name,
                mode,
                config.get("signal_weights") or {},
                time_blocks.get("blocked_hours"),
                limits,
            )
    return rules


def read_settings(spark: SparkSession, path: str) -> EngineSettings:
    """Read settings from a YAML or JSON file on local or shared storage. Log a warning for unknown keys."""
    shared_path = SharedPath(spark.sparkContext, path)
    text = (
        shared_path.read_text()
        if not Path(path).is_file() and shared_path.exists()
        else Path(path).read_text()
    )
    config = (json.loads(text) if path.endswith(".json") else _parse_yaml(text)) or {}
    if unknown_keys := list(_find_unknown_keys(config, _CONFIG_FILE_SCHEMA)):
        log.warning(
            "unknown settings in %s are ignored: %s", path, ", ".join(unknown_keys)
        )
    symbols = config.get("symbols")
    model = config.get("model") or {}
    if symbols is not None and not (
        isinstance(symbols, list) and all(isinstance(name, str) for name in symbols)
    ):
        raise ValueError(
            f"the symbols in {path} must be a list of strings; quote names such as ON or 7203"
        )
    return EngineSettings(
        rules_from_config(config),
        symbols,
        model.get("registry_path"),
        model.get("active_version"),
    )


def get_configured_intervals(
    rules: Sequence[Rule], supported: Sequence[Interval] = LIVE_INTERVALS
) -> list[Interval]:
    """Return the ``supported`` intervals used by ``rules``. Warn about other intervals, whose rules never apply."""
    configured = {rule.bar_interval for rule in rules}
    if unsupported := configured - {interval.name for interval in supported}:
        log.warning(
            "this job does not judge the intervals %s", ", ".join(sorted(unsupported))
        )
    return [interval for interval in supported if interval.name in configured]


def build_rule_map(rules: Sequence[Rule]) -> Column:
    """Build a constant map column from each interval to its rules, so that rule lookups avoid a join."""
    by_interval: dict[str, list] = {}
    for rule in rules:
        by_interval.setdefault(rule.bar_interval, []).append(asdict(rule))
    return from_json(lit(json.dumps(by_interval)), f"map<string, array<{_RULE_TYPE}>>")


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError("reading YAML settings needs the package PyYAML") from error
    return yaml.safe_load(text)


def _find_unknown_keys(
    config: Mapping[str, Any], schema: Mapping[str, Any], prefix: str = ""
) -> Iterator[str]:
    for key, value in config.items():
        if key not in schema and "*" not in schema:
            yield f"{prefix}{key}"
        elif (nested_schema := schema.get(key, schema.get("*"))) and isinstance(
            value, Mapping
        ):
            yield from _find_unknown_keys(value, nested_schema, f"{prefix}{key}.")


def _build_mode_rules(
    mode_name: str,
    mode: Mapping[str, Any],
    weights: Mapping[str, float | None],
    blocked_hours: Sequence[int | None] | None,
    limits: Mapping[str, Any],
) -> Iterator[Rule]:
    hours = tuple(hour for hour in blocked_hours or () if hour is not None)
    thresholds = {
        name: (mode.get("prob_thresholds") or {}).get(name) for name in _THRESHOLDS
    }
    common_params = {"poll_seconds": mode.get("poll_seconds"), **thresholds, **limits}
    for interval in dict.fromkeys(mode.get("derived_intervals") or ()):
        overrides = {
            key: value
            for key, value in {**common_params, "weight": weights.get(interval)}.items()
            if value is not None
        }
        if interval is not None:
            yield Rule(mode_name, interval, blocked_hours=hours, **overrides)
