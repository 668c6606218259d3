"""Builders for synthetic market data used in tests. No symbol, price or log line here is real."""

import datetime
import math
import random

from barloom.models.trees import Node, TreeModel
from barloom.schemas import PROVIDER_FIELDS, OHLCV_COLUMNS

NAN, INF = math.nan, math.inf
MINUTE = datetime.timedelta(minutes=1)
MONDAY = datetime.datetime(2024, 3, 4, tzinfo=datetime.UTC)
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def at(minutes: float) -> datetime.datetime:
    return MONDAY + minutes * MINUTE


def to_epoch_millis(timestamp: datetime.datetime) -> int:
    return (timestamp - EPOCH) // datetime.timedelta(milliseconds=1)


def bar(minute: float, *values: float | None, symbol: str = "AAA") -> dict:
    """Build a bar from five OHLCV values, or a flat bar from a single price."""
    values = values if len(values) == len(OHLCV_COLUMNS) else (*values * 4, 1.0)
    return {"symbol": symbol, "ts": at(minute), **dict(zip(OHLCV_COLUMNS, values))}


def make_random_walk(
    symbol: str,
    num_bars: int,
    start: float = 0,
    gaps: tuple = (1, 1, 1, 1, 2, 7),
    damage: float = 0.02,
) -> list[dict]:
    """Generate a random walk in whole cents, with gaps, flat bars, zero-volume bars and some invalid values."""
    rng = random.Random(symbol)
    bars, minute, close_cents = [], start, 5_000
    for _ in range(num_bars):
        open_cents = close_cents
        close_cents = max(close_cents + rng.randint(-9, 9), 100)
        high_cents = max(open_cents, close_cents) + rng.randint(0, 6)
        low_cents = min(open_cents, close_cents) - rng.randint(0, 6)
        prices = (
            [close_cents] * 4
            if rng.random() < 0.05
            else [open_cents, high_cents, low_cents, close_cents]
        )
        volume = rng.choice([0.0, 0.5, 120.0, 300.0, 950.0, 41_000.0])
        bars.append(
            bar(minute, *(price / 100 for price in prices), volume, symbol=symbol)
        )
        if rng.random() < damage:
            bars[-1][rng.choice(OHLCV_COLUMNS)] = rng.choice([None, NAN, INF, -INF])
        minute += rng.choice(gaps)
    return bars


def result(minute_bar: dict) -> dict:
    """Convert a bar to the provider's response format."""
    return {
        "t": to_epoch_millis(minute_bar["ts"]),
        **{field: minute_bar[name] for name, field in PROVIDER_FIELDS.items()},
    }


def make_poll(
    poll_id: int,
    minute: float,
    bars: list[dict] | None,
    symbol: str = "AAA",
    mode: str = "intraday",
) -> dict:
    results = None if bars is None else [result(minute_bar) for minute_bar in bars]
    return {
        "poll_id": poll_id,
        "polled_at": at(minute),
        "mode_name": mode,
        "symbol": symbol,
        "results": results,
    }


def make_overlapping_polls(
    bars: list[dict], first_id: int, step: int = 12
) -> list[dict]:
    """Generate overlapping polls of ``bars`` with corrections, late arrivals, stale and future bars, and duplicates."""
    rng, polls = random.Random(first_id), []
    for index, end in enumerate(range(step, len(bars), step)):
        polled_bars = [
            minute_bar
            for minute_bar in bars[max(end - 2 * step, 0) : end]
            if rng.random() < 0.85
        ]
        bars_to_correct = rng.sample(polled_bars, 2)
        polled_bars += [
            {**minute_bar, "high": 70.0, "close": rng.choice([None, NAN, 50.0])}
            for minute_bar in bars_to_correct
        ]
        polled_bars.append(rng.choice(bars if rng.random() < 0.03 else bars[:end]))
        mode = rng.choice(["intraday", "intraday", "intraday", "swing", "retired"])
        minute = (bars[end]["ts"] - MONDAY) / MINUTE
        polls.append(
            make_poll(
                first_id + (index ^ 1), minute, polled_bars, bars[0]["symbol"], mode
            )
        )
        edge_case_draw = rng.random()
        if edge_case_draw < 0.05:
            polls[-1]["results"] = rng.choice([None, []])
        elif edge_case_draw < 0.15:
            polls[-1]["results"] += [None, {**result(bars[0]), "t": None}]
        elif edge_case_draw < 0.2:
            polls.append(polls[-1])
    return polls


def score(
    score_id: int,
    proba: float | None,
    target: int | None = 1,
    minute: float | None = None,
    **overrides,
) -> dict:
    minute = score_id if minute is None else minute
    row = {
        "score_id": score_id,
        "symbol": "AAA",
        "bar_interval": "2m",
        "ts": at(minute),
    }
    return {
        **row,
        "model_version": "v1.0",
        "price": 10.0,
        "model_proba": proba,
        "target": target,
        **overrides,
    }


def make_stump(
    feature: str,
    threshold: float,
    if_less: float,
    if_not_less: float,
    missing: float = 0.0,
) -> tuple[Node, ...]:
    return (
        Node(feature, threshold, 1, 2, 3, None),
        *(make_leaf(value) for value in (if_less, if_not_less, missing)),
    )


def make_leaf(value: float | None) -> Node:
    return Node(None, None, None, None, None, value)


# Covers every kind of feature and produces all five signal classes on a random walk.
SMALL_MODEL = TreeModel(
    "v9.0",
    (
        make_stump("rsi", 49.7, -0.7, 0.7),
        make_stump("stretch_z", 0.31, 0.4, -0.4),
        make_stump("strength", 1.93, -0.3, 0.3),
        make_stump("vwap", 50.013, 0.2, -0.2),
        make_stump("atr", 0.1037, -0.15, 0.15),
        make_stump("range_pct", 0.0, 9.0, 9.0, missing=0.05),
    ),
)


def make_tree_rows(model: TreeModel) -> list[dict]:
    return [
        {
            "model_version": model.version,
            "tree_no": tree_no,
            "nodes": [node._asdict() for node in tree],
        }
        for tree_no, tree in enumerate(model.trees)
    ]


def make_registry_row(
    name: str,
    active_version: str | None,
    versions: list | None,
    override_version: str | None = None,
    **fields,
) -> dict:
    entries = versions and [
        {"model_version": version, "model_path": f"trees/{index}", **fields}
        for index, version in enumerate(versions)
    ]
    return {
        "registry_name": name,
        "active_version": active_version,
        "override_version": override_version,
        "versions": entries,
    }


def make_file_lines(path: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first)
    ]


CSV_HEADER = "ticker,volume,open,close,high,low,window_start"


def make_csv_line(ticker: str, minute: float, price: object = 1) -> str:
    return f"{ticker},10,{price},{price},{price},{price},{to_epoch_millis(at(minute)) * 10**6}"
