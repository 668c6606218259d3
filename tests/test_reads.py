"""Tests that full-history jobs avoid redundant table scans without changing their results."""

import re
from collections import Counter

import pytest

from barloom.functions.intervals import RESEARCH_INTERVALS
from barloom.operators.indicators import bar_features
from barloom.operators.resample import resample_and_materialize
from barloom.operators.series import BY_INTERVAL, CHUNK, SeriesSpec
from barloom.plans.features import build_timeframe_features
from barloom.plans.signals import backfill, backtest
from barloom.queries.catalog import QUERIES
from barloom.sources.settings import Rule
from tests.builders import SMALL_MODEL, bar, make_random_walk
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.test_queries_match_sql import SQL_STATEMENTS

RULE = Rule("intraday", "2m")
BARS = make_random_walk("AAA", 500)
# Synthetic test data: bars with a null symbol, a null timestamp or all-null values, and a short duplicated series.
INVALID_BARS = [
    *({**row, "symbol": None} for row in BARS),
    {**bar(0, 1.0, symbol="BBB"), "ts": None},
    bar(-100, *[None] * 5),
    *make_random_walk("CCC", 20) * 2,
]


@pytest.fixture
def scans(spark, odd_dir, monkeypatch):
    """Provide a function that checks a query against its SQL and counts the write/count/collect actions scanning each table."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df, "formatted")) or action(df)

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    for action in ("count", "collect"):
        monkeypatch.setattr(
            df_class, action, with_plan_capture(getattr(df_class, action))
        )

    def run_query(name: str) -> Counter:
        assert_same_rows(
            QUERIES[name](spark, odd_dir), run_sql(SQL_STATEMENTS[name], odd_dir)
        )
        return Counter(
            table
            for plan in plans
            for table in set(re.findall(r"Location: .*/(\w+)[.\w]*\]", plan))
        )

    return run_query


def test_backtest_reuses_routes_for_signals_and_outcomes(scans):
    scan_counts = scans("signal_backtest")
    assert scan_counts["interval_bars"] == 3
    assert (scan_counts["routes"], scan_counts["outcomes"]) == (3, 1)


def test_backfill_counts_minute_bars_once_and_skips_interval_bar_count(scans):
    scan_counts = scans("signal_backfill")
    assert (scan_counts["minute_bars"], scan_counts["interval_bars"]) == (2, 2)


def test_timeframe_features_count_minute_bars_once_and_skip_interval_bar_count(scans):
    scan_counts = scans("timeframe_features")
    assert (scan_counts["minute_bars"], scan_counts["interval_bars"]) == (2, 2)


@pytest.mark.parametrize("sizes", [(50, 20, 1 << 20), (7, 40, 0)])
def test_split_with_reused_routes_matches_fresh_split(table, sizes):
    spec = SeriesSpec(("symbol",), *sizes)
    bars_df = table("minute_bars", BARS + INVALID_BARS)
    routes = spec.split(bars_df, before=120, totals={"total": "close"}).routes
    fresh_df, reused_df = (
        spec.split(bars_df, before=0, after=15, routes=prior_routes).rows
        for prior_routes in (None, routes)
    )
    columns = ("symbol", CHUNK, "ts", "bar_no", "series_bars", "_own")
    assert reused_df.columns == fresh_df.columns
    assert to_sorted_tuples(reused_df, *columns) == to_sorted_tuples(fresh_df, *columns)
    with pytest.raises(ValueError, match="120 bars of context"):
        spec.split(bars_df, before=120, after=1, routes=routes)


def test_backtest_ignores_invalid_bars_and_counts_duplicate_rule_twice(table, out):
    baseline = records(backtest(table("minute_bars", BARS), [RULE], SMALL_MODEL, out))
    count_columns = ("signals", "profits", "stops", "timeouts", "pending")
    expected = [
        row | {name: 2 * row[name] for name in count_columns} for row in baseline
    ]
    assert baseline
    assert_same_rows(
        backtest(
            table("minute_bars", BARS + INVALID_BARS), [RULE] * 2, SMALL_MODEL, out
        ),
        expected,
    )


def test_backfill_ignores_invalid_bars_and_emits_signals_twice_for_duplicate_rule(
    table, out
):
    baseline = records(backfill(table("minute_bars", BARS), [RULE], SMALL_MODEL, out))
    assert baseline
    assert_same_rows(
        backfill(
            table("minute_bars", BARS + INVALID_BARS), [RULE] * 2, SMALL_MODEL, out
        ),
        baseline * 2,
    )


@pytest.mark.parametrize("job", [backfill, backtest])
@pytest.mark.parametrize(("bars", "rules"), [([], [RULE]), (BARS, [])])
def test_empty_bars_or_rules_produce_no_signals(table, out, job, bars, rules):
    assert job(table("minute_bars", bars), rules, SMALL_MODEL, out).isEmpty()


@pytest.mark.parametrize("rows", [[], BARS + INVALID_BARS])
def test_timeframe_features_match_features_computed_with_exact_bar_count(
    table, out, rows
):
    bars_df = table("minute_bars", rows)
    features_df = build_timeframe_features(bars_df, out)
    expected_df = bar_features(
        resample_and_materialize(bars_df, RESEARCH_INTERVALS), BY_INTERVAL
    )
    assert features_df.isEmpty() == (not rows)
    assert_same_rows(features_df, expected_df.select(*features_df.columns))
