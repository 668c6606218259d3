"""Slow but simple row-by-row reference implementations, used to verify the Spark results."""

import datetime
import math
import statistics
from collections import defaultdict
from operator import itemgetter

from barloom.schemas import PRICE_COLUMNS, PROVIDER_FIELDS, OHLCV_COLUMNS
from tests.builders import EPOCH, MINUTE

LIVE_MINUTES = {"2m": 2, "3m": 3, "5m": 5, "10m": 10, "4h": 240, "1d": 1440}
ENGINE_INTERVALS = ("1m", *LIVE_MINUTES, "1w")
OHLCV_AGGREGATIONS = {
    "open": itemgetter(0),
    "high": max,
    "low": min,
    "close": itemgetter(-1),
    "volume": sum,
}
MILLISECOND = datetime.timedelta(milliseconds=1)


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def features(bars: list[dict], first_bar: int = 120) -> list[dict]:
    """Compute features for the valid bars of one series, starting at the 1-based position ``first_bar``."""
    valid_bars = sorted(
        (bar for bar in bars if all(is_finite(bar[name]) for name in OHLCV_COLUMNS)),
        key=lambda bar: bar["ts"],
    )
    rows = []
    deltas = []
    vwap_distances = []
    true_ranges = []
    cum_value = cum_volume = 0.0
    avg_gain = avg_loss = prev_close = None
    for position, bar in enumerate(valid_bars, start=1):
        open_price, high, low, close, volume = (bar[name] for name in OHLCV_COLUMNS)
        up_delta = (open_price - low) - (high - close)
        down_delta = (high - open_price) - (close - low)
        deltas.append(up_delta or down_delta)
        cum_value = cum_value + (high + low + close) / 3 * volume
        cum_volume = cum_volume + volume
        vwap = cum_value / cum_volume if volume and cum_volume else close
        vwap_distances.append(close - vwap)
        true_ranges.append(
            high - low
            if prev_close is None
            else max(high - low, abs(high - prev_close), abs(low - prev_close))
        )
        if prev_close is not None:
            gain = max(close - prev_close, 0)
            loss = max(prev_close - close, 0)
            avg_gain, avg_loss = (
                (gain, loss)
                if avg_gain is None
                else (avg_gain * 12 / 13 + gain / 13, avg_loss * 12 / 13 + loss / 13)
            )
        prev_close = close
        if position < first_bar:
            continue
        pos_std_dev = (
            0.5 * statistics.stdev(max(delta, 0.0) for delta in deltas[-10:]) or 1e-10
        )
        neg_std_dev = (
            0.5 * statistics.stdev(min(delta, 0.0) for delta in deltas[-10:]) or 1e-10
        )
        recent_distances = vwap_distances[-120:]
        rows.append(
            {
                **bar,
                "uptop": high - close,
                "upbot": open_price - low,
                "dntop": high - open_price,
                "dnbot": close - low,
                "up_delta": up_delta,
                "down_delta": down_delta,
                "delta": deltas[-1],
                "pos_std_dev": pos_std_dev,
                "neg_std_dev": neg_std_dev,
                "strength": (
                    deltas[-1] / pos_std_dev
                    if deltas[-1] >= 0
                    else -deltas[-1] / neg_std_dev
                ),
                "bear_rejection_ratio": (high - close) / (high - low or 1e-10),
                "bull_rejection_ratio": (close - low) / (high - low or 1e-10),
                "vwap": vwap,
                "stretch_z": (recent_distances[-1] - statistics.fmean(recent_distances))
                / (statistics.stdev(recent_distances) or 1e-10),
                "rsi": 100 - 100 / (1 + avg_gain / (avg_loss or 1e-10)),
                "atr": statistics.fmean(true_ranges[-14:]),
            }
        )
    return rows


def compute_targets(bars: list[dict]) -> list[int]:
    def compute_target(position: int) -> int:
        close = bars[position]["close"]
        for future_bar in bars[position + 1 : position + 16]:
            if future_bar["low"] <= close * 0.997:
                return 0
            if future_bar["high"] >= close * 1.006:
                return 1
        return 0

    return [
        compute_target(position) if position < len(bars) - 16 else 0
        for position in range(len(bars))
    ]


def resample_live_bars(minute_bars: list[dict], interval: str) -> list[dict]:
    """Resample one symbol's minute bars to a live interval. The input must be sorted by time."""
    if interval == "1m":
        return [
            bar
            for bar in minute_bars
            if all(is_finite(bar[name]) for name in OHLCV_COLUMNS)
        ]
    bins = defaultdict(lambda: defaultdict(list))
    for bar in minute_bars:
        if interval == "1w":
            midnight = bar["ts"].replace(hour=0, minute=0, second=0, microsecond=0)
            label = midnight + datetime.timedelta(days=6 - midnight.weekday())
        else:
            width = (
                LIVE_MINUTES.get(interval) or int(interval.removesuffix("m"))
            ) * MINUTE
            label = bar["ts"] + (EPOCH - bar["ts"]) % width
        values = bins[label]
        for name in OHLCV_COLUMNS:
            if is_finite(bar[name]):
                values[name].append(bar[name])
    return [
        {
            "ts": label,
            **{
                name: aggregate(bin_values[name])
                for name, aggregate in OHLCV_AGGREGATIONS.items()
            },
        }
        for label, bin_values in bins.items()
        if all(bin_values[name] for name in PRICE_COLUMNS)
    ]


def probability(model, feature_vector: dict) -> float:
    log_odds = 0.0
    for tree in model.trees:
        node = tree[0]
        while node.feature is not None:
            value = (
                None
                if node.feature in OHLCV_COLUMNS
                else feature_vector.get(node.feature)
            )
            if value is None:
                node = tree[node.if_missing]
            else:
                node = tree[
                    node.if_less if value < node.threshold else node.if_not_less
                ]
        log_odds += node.leaf_value
    return 1 / (1 + math.exp(-log_odds))


def next_signal(prev_signal: str | None, prob: float, rule) -> str:
    conditions = {
        "STRONG_BUY": prob >= rule.strong_buy,
        "BUY": prob >= rule.buy,
        "STRONG_SELL": prob <= rule.strong_sell,
        "SELL": prob <= rule.sell,
    }
    raw_signal = next(
        (name for name, is_met in conditions.items() if is_met), "NEUTRAL"
    )
    sides = {
        signal.removeprefix("STRONG_")
        for signal in (raw_signal, prev_signal or "NEUTRAL")
    }
    return prev_signal if sides == {"BUY", "SELL"} else raw_signal


def passes(bars: list[dict], atr: float, rule) -> bool:
    if rule.std_max is not None and 2 <= rule.window_bars <= len(bars):
        if (
            statistics.stdev(bar["close"] for bar in bars[-rule.window_bars :])
            > rule.std_max
        ):
            return False
    within_limits = (rule.atr_min is None or atr >= rule.atr_min) and (
        rule.atr_max is None or atr <= rule.atr_max
    )
    return within_limits and bars[-1]["ts"].hour not in rule.blocked_hours


def is_tradable(signal: str, rule) -> bool:
    return signal.startswith("STRONG") or (
        rule.mode_name == "intraday" and signal != "NEUTRAL"
    )


def deduplicate_and_sort_polls(polls: list[dict]) -> list[dict]:
    return sorted(
        {poll["poll_id"]: poll for poll in polls}.values(),
        key=itemgetter("polled_at", "poll_id"),
    )


def upsert_poll(cache: dict, poll: dict, cache_size: int) -> dict:
    """Return a symbol's latest ``cache_size`` bars, keyed by timestamp, after upserting the poll's accepted bars."""
    cutoff_ts = (
        poll["polled_at"] - (800 if poll["mode_name"] == "swing" else 400) * MINUTE
    )
    polled_bars = [
        {
            "ts": EPOCH + result["t"] * MILLISECOND,
            **{name: result[field] for name, field in PROVIDER_FIELDS.items()},
        }
        for result in poll["results"] or ()
        if result and result["t"] is not None
    ]
    accepted_bars = {bar["ts"]: bar for bar in polled_bars if bar["ts"] >= cutoff_ts}
    return dict(sorted({**cache, **accepted_bars}.items())[-cache_size:])


def compute_engine_decisions(
    polls: list[dict], rules, get_model, cache_size: int = 5000
) -> list[dict]:
    """Simulate the live engine one poll at a time. ``get_model`` returns the model used to score a poll."""
    caches = defaultdict(dict)
    prev_signals = {}
    decisions = []
    for poll in deduplicate_and_sort_polls(polls):
        symbol, mode = poll["symbol"], poll["mode_name"]
        caches[symbol] = upsert_poll(caches[symbol], poll, cache_size)
        for rule in rules:
            if (
                not upsert_poll({}, poll, 1)
                or rule.mode_name != mode
                or rule.bar_interval not in ENGINE_INTERVALS
            ):
                continue
            bars = resample_live_bars(list(caches[symbol].values()), rule.bar_interval)
            if len(bars) < 150:
                continue
            (feature_vector,), model, series_key = (
                features(bars, len(bars)),
                get_model(poll),
                (mode, symbol, rule.bar_interval),
            )
            prob = probability(model, feature_vector) * rule.weight
            signal = prev_signals[series_key] = next_signal(
                prev_signals.get(series_key), prob, rule
            )
            metadata = {
                "poll_id": poll["poll_id"],
                "bar_interval": rule.bar_interval,
                "mode_name": mode,
            }
            prediction = {
                "signal": signal,
                "prob": prob,
                "price": feature_vector["close"],
                "model_version": model.version,
            }
            emitted = is_tradable(signal, rule) and passes(
                bars, feature_vector["atr"], rule
            )
            decisions.append(
                {
                    **metadata,
                    "symbol": symbol,
                    "ts": feature_vector["ts"],
                    **prediction,
                    "emitted": emitted,
                }
            )
    return decisions


def compute_engine_signals(
    polls: list[dict], rules, get_model, cache_size: int = 5000
) -> list[dict]:
    return [
        row
        for row in compute_engine_decisions(polls, rules, get_model, cache_size)
        if row.pop("emitted")
    ]
