"""Tests for catalog queries on small synthetic datasets, checked against hand-computed or brute-force results."""

import datetime
import json
import math
import statistics

import pytest
from barloom.queries.catalog import QUERIES
from barloom.queries.inputs import load_engine_rules, served_model
from barloom.schemas import FEATURES
from tests import brute_force
from tests.builders import (
    CSV_HEADER,
    INF,
    NAN,
    at,
    bar,
    make_file_lines,
    make_poll,
    result,
    score,
    make_random_walk,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.odd_tables import make_edge_case_tables, write_tables

HISTORIES = {"AAA": make_random_walk("AAA", 900), "BBB": make_random_walk("BBB", 400)}
MARCH = {day: datetime.date(2024, 3, day) for day in range(1, 9)}


@pytest.fixture
def run(spark, out):
    """Return a function that runs a query on the given tables and returns its sorted rows."""
    return lambda query_name, **tables: to_sorted_tuples(
        QUERIES[query_name](spark, write_tables(spark, f"{out}/{query_name}", tables))
    )


@pytest.fixture(scope="module")
def history_dir(spark, tmp_path_factory) -> str:
    settings = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.startswith(("engine", "interval", "model"))
    }
    tables = {**settings, "minute_bars": sum(HISTORIES.values(), [])}
    return write_tables(spark, str(tmp_path_factory.mktemp("history")), tables)


@pytest.fixture
def check(spark, history_dir):
    """Return a function that compares a query on ``HISTORIES`` with expected rows, ignoring their extra columns."""

    def assert_query_matches(query_name: str, expected: list[dict]) -> None:
        actual_df = QUERIES[query_name](spark, history_dir)
        assert expected
        assert_same_rows(
            actual_df,
            [{column: row[column] for column in actual_df.columns} for row in expected],
        )

    return assert_query_matches


def iter_bars_with_features(rules):
    """Yield ``(rule, bars, feature_rows)`` per live-interval rule and symbol. Features start at the 150th bar."""
    for rule in (
        rule for rule in rules if rule.bar_interval in brute_force.LIVE_MINUTES
    ):
        for symbol, minute_bars in HISTORIES.items():
            bars = brute_force.resample_live_bars(minute_bars, rule.bar_interval)
            series_key = {
                "mode_name": rule.mode_name,
                "symbol": symbol,
                "bar_interval": rule.bar_interval,
            }
            yield rule, bars, [
                {**row, **series_key} for row in brute_force.features(bars, 150)
            ]


def labelled(symbol: str) -> list[dict]:
    rows = brute_force.features(HISTORIES[symbol])
    return [
        {**row, "target": target}
        for row, target in zip(rows, brute_force.compute_targets(rows))
    ][:-15]


def make_response(request_id: int, day: int, body: object) -> dict:
    text = body if isinstance(body, str) else json.dumps({"results": body})
    return {
        "request_id": request_id,
        "symbol": "AAA",
        "request_date": MARCH[day],
        "body": text,
    }


def log(*lines: dict | str) -> list[dict]:
    return [
        {"line_id": n, "line": line if isinstance(line, str) else json.dumps(line)}
        for n, line in enumerate(lines)
    ]


def test_signal_backfill(spark, history_dir, check):
    model = served_model(spark, history_dir)
    expected = []
    for rule, bars, rows in iter_bars_with_features(
        load_engine_rules(spark, history_dir)
    ):
        signal = None
        for bar_count, row in enumerate(rows, 150):
            prob = brute_force.probability(model, row) * rule.weight
            signal = brute_force.next_signal(signal, prob, rule)
            if brute_force.is_tradable(signal, rule) and brute_force.passes(
                bars[:bar_count], row["atr"], rule
            ):
                decision = {
                    "signal": signal,
                    "prob": prob,
                    "price": row["close"],
                    "model_version": model.version,
                }
                expected.append(row | decision)
    check("signal_backfill", expected)


def test_risk_gates(spark, history_dir, check):
    expected = []
    for rule, bars, rows in iter_bars_with_features(
        load_engine_rules(spark, history_dir)
    ):
        for bar_count, row in enumerate(rows, 150):
            closes = [
                bar_row["close"] for bar_row in bars[:bar_count][-rule.window_bars :]
            ]
            close_std = (
                statistics.stdev(closes) if 2 <= rule.window_bars <= bar_count else None
            )
            blocked_flags = {
                "volatility_blocked": None not in (close_std, rule.std_max)
                and close_std > rule.std_max,
                "atr_blocked": not (rule.atr_min or -INF)
                <= row["atr"]
                <= (rule.atr_max or INF),
                "hour_blocked": row["ts"].hour in rule.blocked_hours,
            }
            expected.append(
                {
                    **row,
                    **blocked_flags,
                    "close_std": close_std,
                    "passes": not any(blocked_flags.values()),
                }
            )
    assert {row["passes"] for row in expected} == {True, False}
    check("risk_gates", expected)


def test_latest_features(check):
    expected = []
    for symbol, minute_bars in HISTORIES.items():
        for interval in brute_force.LIVE_MINUTES:
            for latest in brute_force.features(
                brute_force.resample_live_bars(minute_bars, interval), 150
            )[-1:]:
                base_row = {
                    "symbol": symbol,
                    "bar_interval": interval,
                    "ts": latest["ts"],
                    "price": latest["close"],
                }
                for index, name in enumerate(["RSI", *FEATURES[::-1], None, "close"]):
                    value = latest[name] if name in FEATURES else None
                    expected.append(
                        {
                            **base_row,
                            "feature_no": index,
                            "feature": name,
                            "feature_value": value,
                        }
                    )
    check("latest_features", expected)


def test_timeframe_features(check):
    """Emulate left-closed bins with the right-closed resampler: shift bars forward a minute and labels back a bin."""
    expected = []
    for symbol, minute_bars in HISTORIES.items():
        shifted_bars = [
            {**bar_row, "ts": bar_row["ts"] + brute_force.MINUTE}
            for bar_row in minute_bars
        ]
        for bin_minutes in (2, 3, 5, 10, 15):
            for row in brute_force.features(
                brute_force.resample_live_bars(shifted_bars, f"{bin_minutes}m")
            ):
                bin_start = row["ts"] - bin_minutes * brute_force.MINUTE
                expected.append(
                    {
                        **row,
                        "symbol": symbol,
                        "bar_interval": f"{bin_minutes}min",
                        "ts": bin_start,
                    }
                )
    check("timeframe_features", expected)


def test_price_only_features(check):
    unit_volume_histories = (
        [{**bar_row, "volume": 1.0} for bar_row in minute_bars]
        for minute_bars in HISTORIES.values()
    )
    check(
        "price_only_features",
        [
            row
            for minute_bars in unit_volume_histories
            for row in brute_force.features(minute_bars, 14)
        ],
    )


def test_atr_barrier_labels(check):
    expected = []
    for rows in (
        brute_force.features(minute_bars, 14) for minute_bars in HISTORIES.values()
    ):
        for index, row in enumerate(rows):
            lookahead = list(enumerate(rows[index + 1 : index + 16], 1))
            profit_step = next(
                (
                    n
                    for n, future_row in lookahead
                    if future_row["high"] >= row["close"] + 2 * row["atr"] - 1e-9
                ),
                None,
            )
            stop_step = next(
                (
                    n
                    for n, future_row in lookahead
                    if future_row["low"] <= row["close"] - row["atr"] + 1e-9
                ),
                None,
            )
            is_positive = index < len(rows) - 16 and (profit_step or INF) < (
                stop_step or INF
            )
            expected.append(
                {
                    **row,
                    "profit_step": profit_step,
                    "stop_step": stop_step,
                    "target": int(is_positive),
                }
            )
    check("atr_barrier_labels", expected)


def test_class_balance(check):
    targets = {
        symbol: [row["target"] for row in labelled(symbol)] for symbol in HISTORIES
    }
    expected = [
        {
            "is_total": symbol == "ALL",
            "symbol": symbol,
            "negatives": labels.count(0),
            "positives": labels.count(1),
        }
        for symbol, labels in {**targets, "ALL": sum(targets.values(), [])}.items()
    ]
    check(
        "class_balance",
        [
            {**row, "positive_weight": row["negatives"] / row["positives"]}
            for row in expected
        ],
    )


def test_daily_vwap(run):
    bars = [
        bar(0, 2.0, 4.0, 1.0, 1.0, 1.0),
        bar(1, 5.0, 6.0, 6.0, 6.0, 3.0),
        bar(2, 9.0, 9.0, 9.0, 8.0, 0.0),
    ]
    assert run("daily_vwap", minute_bars=[*bars, bar(3, NAN), bar(1440, 7.0)]) == [
        ("AAA", at(0), MARCH[4], 1, 2),
        ("AAA", at(1), MARCH[4], 4, 5),
        ("AAA", at(2), MARCH[4], 4, 8),
        ("AAA", at(1440), MARCH[5], 1, 7),
    ]


def test_rejection_ratios(run):
    bars = [
        bar(0, 7.0, 9.0, 5.0, 8.0, 1.0),
        bar(1, 3.0),
        bar(2, 1.0, 1.0, 3.0, 0.0, 1.0),
    ]
    actual = run(
        "rejection_ratios", minute_bars=[*bars, bar(3, 7.0, 9.0, 5.0, 8.0, None)]
    )
    assert actual == [("AAA", at(0), 0.25, 0.75, 0.5), ("AAA", at(2), -0.5, 1.5, -INF)]


def test_api_response_bars(run):
    results = [{"o": 1}, {**result(bar(5, 2.0)), "h": "high", "v": None}]
    actual = run(
        "api_response_bars",
        api_responses=[
            make_response(1, 4, results),
            make_response(2, 4, '{"results": [{"t": 1}'),
        ],
    )
    assert actual == [(1, 1, MARCH[4], "AAA", at(5), 2, None, 2, 2, None)]


def test_day_bars_with_fallback(run):
    revisions = [result(bar(0, 1.0)), result(bar(0, 2.0))]
    responses = [
        make_response(1, 3, []),
        make_response(2, 4, revisions),
        make_response(3, 5, revisions[:1]),
        make_response(4, 5, "{}"),
    ]
    assert run("day_bars_with_fallback", api_responses=responses) == [
        ("AAA", MARCH[day], at(0), MARCH[4], day == 5, 2, 2, 2, 2, 1) for day in (4, 5)
    ]


def test_poll_checks(run):
    """The first poll is at 01:00 UTC on Monday, which is still Sunday in New York."""
    bars = [bar(minute, 1.0) for minute in (199, 200, 500, 500)]
    polls = [
        make_poll(1, 60, None),
        make_poll(2, 600, bars),
        make_poll(3, 999, bars),
        make_poll(4, 999, bars, mode="swing"),
    ]
    assert run("poll_checks", live_polls=polls * 2) == [
        (1, "AAA", MARCH[3], "future_date", 0, 0, None, None),
        (2, "AAA", MARCH[4], "ok", 4, 3, at(200), at(500)),
        (3, "AAA", MARCH[4], "no_data", 4, 0, None, None),
        (4, "AAA", MARCH[4], "ok", 4, 4, at(199), at(500)),
    ]


def test_poll_backoff(run):
    polls = [
        make_poll(1, 600, []),
        make_poll(2, 601, [bar(600, 1.0)]),
        make_poll(3, 602, []),
        make_poll(4, 603, None),
    ]
    polls += [make_poll(10 + n, 600 + n, [], "DEAD") for n in range(9)] + [
        make_poll(30, 600, [bar(600, 1.0)], "LIVE")
    ]
    assert run("poll_backoff", live_polls=polls) == [
        ("intraday", "AAA", at(603), 2, 60, at(604)),
        ("intraday", "DEAD", at(608), 9, 300, at(613)),
        ("intraday", "LIVE", at(600), 0, 0, at(600)),
    ]


def test_tick_hourly_bars(run):
    ticks = [
        (59, 3.0, '{"k": 2}'),
        (0, 5.0, '{"k": 1.5}'),
        (0, 9.0, '{"k": 4}'),
        (9, NAN, "{}"),
        (60, 1.0, "junk"),
    ]
    events = [
        {
            "event_id": n,
            "ts": at(minute).replace(tzinfo=None),
            "event_type": "x",
            "value": price,
            "props": props,
        }
        for n, (minute, price, props) in enumerate(ticks)
    ]
    hours = [events[1]["ts"], events[-1]["ts"]]
    assert run("tick_hourly_bars", events=events) == [
        ("x", hours[0], 5, 9, 3, 3, 6),
        ("x", hours[1], 1, 1, 1, 1, 0),
    ]


def test_flatfile_header_audit_and_file_inventory(run):
    lines = [
        *make_file_lines(
            "a/1.csv.gz", CSV_HEADER.replace("window_start", "Window-Start"), "é", ""
        ),
        *make_file_lines("a/2.csv.gz", "TICKER,open,close,high,low"),
        *make_file_lines("3.csv.gz", "no header", first=2),
        *make_file_lines("a/4.parquet", "x"),
        *make_file_lines("a/b/5.CSV.GZ", "xy"),
    ]
    assert run("flatfile_header_audit", flatfile_lines=lines) == [
        ("3.csv.gz", False, CSV_HEADER, None, 1),
        ("a/1.csv.gz", True, "", "Window-Start", 2),
        ("a/2.csv.gz", False, "volume,window_start", None, 0),
    ]
    assert run("file_inventory", flatfile_lines=lines) == [
        ("", "raw", 1, 1, 10),
        ("a", "processed", 1, 1, 2),
        ("a", "raw", 2, 4, 47 + 3 + 1 + 27),
        ("a/b", "other", 1, 1, 3),
    ]


def test_bar_store_summary(run):
    bars = [bar(1, 1.0), bar(4, INF), bar(0, 1.0, symbol="OLD")]
    watchlist = [{"symbol": symbol} for symbol in ("AAA", "AAA", "NEW")]
    assert run("bar_store_summary", minute_bars=bars, watchlist=watchlist) == [
        (False, "AAA", True, 2, 1, at(1), at(4)),
        (False, "NEW", True, 0, 0, None, None),
        (False, "OLD", False, 1, 0, at(0), at(0)),
        (True, "ALL", None, 3, 1, at(0), at(4)),
    ]


def test_best_threshold(run):
    outcomes = [(0.9, 1), (0.6, 0), (0.4, 1), (0.29, 0), (NAN, 1), (0.5, None)]
    scores = [score(index, *outcome) for index, outcome in enumerate(outcomes)]
    assert run(
        "best_threshold", scored_bars=[*scores, score(9, 0.5, 0, bar_interval="5m")]
    ) == [
        ("v1.0", "2m", 30, 2 / 3, 1, 0.8),
        ("v1.0", "5m", 10, 0, 0, 0),
    ]


def test_signal_grid(run):
    swing = {
        "mode_name": "swing",
        "enabled": True,
        "derived_intervals": ["4h", "4h", None, "1d"],
    }
    modes = [
        {**swing, "prob_thresholds": {"buy": 0.7}},
        {**swing, "mode_name": "off", "enabled": None},
    ]
    tables = {
        "watchlist": [{"symbol": "AAA"}] * 2,
        "interval_weights": [{"bar_interval": "1d", "weight": 1.5}],
    }
    assert run("signal_grid", engine_modes=modes, **tables) == [
        ("swing", "AAA", interval, weight, 60, 800, 0.8, 0.7, 0.4, 0.2)
        for interval, weight in [("1d", 1.5), ("4h", 1)]
    ]


def test_signal_log_table(run):
    lines = log(
        {
            "timestamp": "2024-03-04T01:05:00+01:00",
            "direction": "buy",
            "confidence_pct": 70,
            "risk_blocked": True,
        },
        {
            "symbol": "AAA",
            "interval": "2m",
            "mode": "swing",
            "signal": "SELL",
            "prob": 0.3,
            "price": 9,
            "version": "v",
        },
        {"timestamp": "noon", "probability": "high", "confidence": 45},
        '{"symbol": "cut',
        "[]",
    )
    assert run("signal_log_table", signal_lines=lines) == [
        (0, "dashboard", at(5), None, None, None, "BUY", 0.7, None, None, True),
        (1, "stream", None, "AAA", "2m", "swing", "SELL", 0.3, 9, "v", False),
        (2, "alert", None, None, None, None, None, 0.45, None, None, False),
    ]


def test_symbol_feeds_and_dashboard_symbol_menu(run):
    buy = {"symbol": "b", "signal": "buy", "confidence": 250}
    sell = {"symbol": "Z", "direction": "sell"}
    lines = log(buy, "junk", buy, sell, buy, {"symbol": "", "signal": "buy"})
    assert run("symbol_feeds", signal_lines=lines) == [
        ("Z", 1, 3, None, None, "SELL", None, False),
        ("b", 1, 4, None, None, "BUY", 100, False),
        ("b", 2, 0, None, None, "BUY", 100, False),
    ]
    assert run("dashboard_symbol_menu", signal_lines=lines) == [
        (0, "ALL", 4, 5),
        (1, "Z", 1, 3),
        (2, "b", 2, 4),
    ]
