"""Tests for resampling: bin assignment of minute bars and missing-value handling."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions.intervals import (
    ENGINE_INTERVALS,
    LIVE_INTERVALS,
    RESEARCH_INTERVALS,
    WEEKLY,
    Interval,
)
from barloom.operators.resample import resample
from barloom.schemas import OHLCV_COLUMNS
from barloom.streaming.live_features import MinuteCache
from tests import brute_force
from tests.builders import INF, NAN, at, bar, to_epoch_millis
from tests.compare import assert_same_rows, to_sorted_tuples

_VALUE = st.one_of(st.integers(1, 50).map(float), st.sampled_from([None, NAN, INF]))
_POLL = st.lists(st.tuples(st.integers(-20, 20), st.tuples(*[_VALUE] * 5)), min_size=1)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(-40, 40) | st.integers(-(10**8), 10**6),
        st.tuples(*[_VALUE] * 5),
        min_size=30,
    )
)
def test_live_bars_match_brute_force(table, minutes):
    bars = [bar(minute, *values) for minute, values in sorted(minutes.items())]
    expected = [
        {
            "symbol": "AAA",
            "bar_interval": interval.name,
            **row,
            "volume": float(row["volume"]),
        }
        for interval in LIVE_INTERVALS
        for row in brute_force.resample_live_bars(bars, interval.name)
    ]
    assert_same_rows(resample(table("minute_bars", bars), LIVE_INTERVALS), expected)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(_POLL, st.sets(st.sampled_from(ENGINE_INTERVALS))), min_size=4),
    st.integers(1, 25),
)
def test_live_cache_stays_consistent_after_merges_and_evictions(polls, size):
    cache = MinuteCache(
        np.array([to_epoch_millis(at(minute)) * 1000 for minute in range(-20, 21)]),
        size,
    )
    bars_by_ts = {}
    for poll, intervals in polls:
        bars = [bar(minute, *values) for minute, values in poll]
        values = np.array([values for _, values in poll], float).T
        cache.merge(
            np.array([to_epoch_millis(row["ts"]) * 1000 for row in bars]),
            np.where(np.isinf(values), NAN, values),
        )
        bars_by_ts = dict(
            sorted({**bars_by_ts, **{row["ts"]: row for row in bars}}.items())[-size:]
        )
        for interval in intervals:
            labels, ohlcv = cache.series(interval).recent_bars()
            expected = brute_force.resample_live_bars(
                list(bars_by_ts.values()), interval.name
            )
            assert labels.tolist() == [
                to_epoch_millis(row["ts"]) * 1000 for row in expected
            ]
            assert ohlcv.T.tolist() == [
                [row[name] for name in OHLCV_COLUMNS] for row in expected
            ]


def test_boundary_minute_opens_research_bar_and_closes_live_bar(table):
    bars_df = table("minute_bars", [bar(4, 1.0), bar(5, 2.0), bar(6, 3.0)])
    resampled_df = resample(
        bars_df, [Interval.left_closed("5min"), Interval.right_closed("5m")]
    )
    assert to_sorted_tuples(resampled_df, "bar_interval", "ts", "open", "close") == [
        ("5m", at(5), 1.0, 2.0),
        ("5m", at(10), 3.0, 3.0),
        ("5min", at(0), 1.0, 1.0),
        ("5min", at(5), 2.0, 3.0),
    ]


def test_weekly_bar_includes_the_sunday_that_labels_it(table):
    weekly_df = resample(table("minute_bars", [bar(-1, 1.0), bar(0, 2.0)]), [WEEKLY])
    assert to_sorted_tuples(weekly_df, "ts", "close") == [
        (at(-1440), 1.0),
        (at(6 * 1440), 2.0),
    ]


def test_minute_with_missing_values_contributes_to_coarser_bars(table):
    bars_df = table(
        "minute_bars",
        [bar(0, 1.0, 9.0, None, NAN, None), bar(4, 2.0, INF, 0.5, 3.0, None)],
    )
    resampled_df = resample(bars_df, RESEARCH_INTERVALS[:3])
    assert to_sorted_tuples(resampled_df, "bar_interval", *OHLCV_COLUMNS) == [
        ("5min", 1.0, 9.0, 0.5, 3.0, 0.0)
    ]


@pytest.mark.parametrize("name", ["7min", "2d", "0m", "weekly", ""])
def test_interval_must_evenly_divide_a_day(name):
    with pytest.raises(ValueError, match="divides a day"):
        Interval.left_closed(name)
