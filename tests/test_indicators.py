"""Tests that indicator and label formulas are correct and unaffected by series chunking."""

import statistics

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from barloom.operators import indicators, labels
from barloom.operators.indicators import FeatureSettings
from barloom.operators.rolling import Moments, with_rolling_moments
from barloom.operators.series import CHUNK, SeriesSpec
from barloom.operators.summaries import recent_bars
from barloom.schemas import FEATURES
from tests import brute_force
from tests.builders import at, bar, make_random_walk
from tests.compare import assert_same_rows, records, to_sorted_tuples

TINY_CHUNKS = SeriesSpec(chunk_bars=50, slice_bars=20)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    gaps=st.lists(st.sampled_from([1, 1, 2, 30, 500]), min_size=1, max_size=80),
    sizes=st.tuples(st.integers(1, 30), st.integers(1, 60)),
    before=st.integers(1, 25),
    after=st.integers(0, 25),
)
@example(gaps=[1] * 80, sizes=(3, 40), before=2, after=2)
@example(gaps=[500] * 40, sizes=(2, 1), before=25, after=25)
def test_chunking_emits_each_bar_once_with_correct_lag_and_lead(
    table, gaps, sizes, before, after
):
    count = len(gaps)
    bars = [
        bar(sum(gaps[:bar_no]) - 300, float(bar_no)) for bar_no in range(1, count + 1)
    ]
    chunks = SeriesSpec(("symbol",), *sizes).split(
        table("minute_bars", bars), before, after, {"total": "close"}
    )
    windowed_chunks = chunks.add(
        back=f"lag(close, {before}) {chunks.over()}",
        ahead=f"lead(close, {after}) {chunks.over()}",
    )
    assert to_sorted_tuples(
        windowed_chunks.own_rows(), "bar_no", "series_bars", "total", "back", "ahead"
    ) == [
        (
            n,
            count,
            n * (n + 1) / 2,
            n - before if n > before else None,
            n + after if n + after <= count else None,
        )
        for n in range(1, count + 1)
    ]


def test_long_series_splits_into_bounded_chunks(table):
    chunks = TINY_CHUNKS.split(
        table("minute_bars", make_random_walk("HOT", 3000)), before=14
    )
    sizes = [size for _, size in to_sorted_tuples(chunks.rows.groupBy(CHUNK).count())]
    assert len(sizes) >= 59
    assert max(sizes) <= 50 + 14 + 2 * 20


def test_tail_prunes_older_bars(table):
    assert (
        TINY_CHUNKS.tail(
            table("minute_bars", make_random_walk("HOT", 3000)), count=40, before=14
        ).rows.count()
        <= 40 + 14 + 20
    )


def test_chunked_features_and_labels_match_brute_force(table):
    histories = [
        make_random_walk("AAA", 700),
        make_random_walk("BBB", 300, gaps=(1, 5000)),
        make_random_walk("SHORT", 100),
    ]
    expected = []
    for history in histories:
        rows = brute_force.features(history)
        expected += [
            {**row, "target": target}
            for row, target in zip(rows, brute_force.compute_targets(rows))
        ]
    assert {row["target"] for row in expected} == {0, 1}
    labelled_df = labels.labelled_features(
        table("minute_bars", sum(histories, [])), TINY_CHUNKS
    )
    assert_same_rows(labelled_df.drop("bars_after"), expected)


def test_rsi_is_exact_across_blocks_chunks_and_long_trading_halt(table):
    active_bars = make_random_walk("AAA", 30_000, gaps=(1,), damage=0)
    history = [
        bar(minute, 50.0) if 17_000 < minute < 20_000 else row
        for minute, row in enumerate(active_bars)
    ]
    expected = [{"ts": at(0), "avg_gain": None, "avg_loss": None, "rsi": None}]
    for prev_row, row in zip(history, history[1:]):
        change = row["close"] - prev_row["close"]
        prev_state = expected[-1]
        gain, loss = max(change, 0.0), max(-change, 0.0)
        if prev_state["rsi"] is not None:
            gain = prev_state["avg_gain"] * 12 / 13 + gain / 13
            loss = prev_state["avg_loss"] * 12 / 13 + loss / 13
        rsi = 100 - 100 / (1 + gain / (loss or 1e-10))
        expected.append(
            {"ts": row["ts"], "avg_gain": gain, "avg_loss": loss, "rsi": rsi}
        )
    assert 0 < expected[19_999]["avg_gain"] < 1e-100
    actual_df = indicators.relative_strength(
        table("minute_bars", history), SeriesSpec(chunk_bars=4000)
    )
    assert_same_rows(actual_df.drop("symbol"), expected)


def test_last_bar_features_from_tail_match_full_history(table):
    history = make_random_walk("AAA", 14_000, gaps=(1,), damage=0)
    (expected,) = brute_force.features(history, len(history))
    latest_df = indicators.last_bar_features(
        table("minute_bars", history + make_random_walk("SHORT", 149, damage=0)),
        min_bars=150,
    )
    expected["bar_count"] = len(history)
    assert_same_rows(
        latest_df,
        [
            {
                name: expected[name]
                for name in ("symbol", "ts", "bar_count", "close", *FEATURES)
            }
        ],
    )


def test_pooled_moments_match_exact_stddev_across_window_lengths(table):
    closes = [1e9 + row["close"] for row in make_random_walk("AAA", 200, damage=0)] + [
        0.1
    ] * 140
    windows = [Moments("close", length) for length in (2, 7, 49, 50, 131)]
    chunks = TINY_CHUNKS.split(
        table("minute_bars", [bar(n, close) for n, close in enumerate(closes)]),
        before=131,
    )
    stddev_chunks = with_rolling_moments(chunks, *windows).add(
        **{f"of_{window.bars}": window.deviation for window in windows}
    )
    for bar_no, *stddevs in to_sorted_tuples(
        stddev_chunks.own_rows(), "bar_no", *(f"of_{window.bars}" for window in windows)
    ):
        for window, stddev in zip(windows, stddevs):
            if bar_no < window.bars:
                assert stddev is None
            else:
                assert stddev == pytest.approx(
                    statistics.stdev(closes[bar_no - window.bars : bar_no]),
                    rel=1e-5,
                    abs=0,
                )


def test_window_lengths_are_configurable(table):
    feature_settings = FeatureSettings(
        pressure_bars=2, sensitivity=1.0, stretch_bars=3, rsi_bars=2, atr_bars=2
    )
    bars = [
        bar(0, 1.0, 1.0, 0.0, 1.0, 1.0),
        bar(1, 3.0, 3.0, 1.0, 3.0, 1.0),
        bar(2, 2.0, 2.0, -2.0, 2.0, 1.0),
    ]
    (row,) = records(
        indicators.bar_features(table("minute_bars", bars), settings=feature_settings)
    )
    assert (row["pos_std_dev"], row["atr"], row["rsi"]) == pytest.approx(
        (statistics.stdev([2, 4]), 3.5, 200 / 3)
    )


@pytest.mark.parametrize(
    ("ahead", "expected"),
    [
        ([(100.7, 99.9), (100.0, 99.0)], (1, 2, 1)),
        ([(100.0, 99.0), (100.7, 99.9)], (2, 1, 0)),
        ([(100.7, 99.0)], (1, 1, 0)),
        ([(100.0, 100.0)] * 14 + [(100.7, 100.0)], (15, None, 1)),
        ([(100.0, 100.0)] * 15 + [(100.7, 100.0)], (None, None, 0)),
    ],
    ids=["profit first", "stop first", "same bar", "last chance", "too late"],
)
def test_barrier_outcomes(table, ahead, expected):
    price_ranges = [(100.0, 100.0), *ahead, *[(100.0, 100.0)] * 16]
    bars = [
        bar(minute, 100.0, high, low, 100.0, 1.0)
        for minute, (high, low) in enumerate(price_ranges)
    ]
    assert (
        to_sorted_tuples(labels.barrier_labels(table("minute_bars", bars)))[0][2:]
        == expected
    )


def test_barrier_labels_require_only_close_prices(table):
    closes_df = table(
        "minute_bars", [bar(minute, 100.0 + minute) for minute in range(18)]
    ).select("symbol", "ts", "close")
    assert [
        target
        for _, target in to_sorted_tuples(
            labels.barrier_labels(closes_df), "ts", "target"
        )
    ] == [1, 1] + [0] * 16
    with pytest.raises(ValueError, match="close"):
        labels.barrier_labels(closes_df.drop("close"))


def test_recent_bars_counts_rows_regardless_of_time_gaps(table):
    history = make_random_walk("AAA", 90, gaps=(1, 100_000), damage=0.3)
    recent_df = recent_bars(table("minute_bars", history), 40, TINY_CHUNKS)
    assert to_sorted_tuples(recent_df, "bars_back", "ts") == [
        (offset, row["ts"]) for offset, row in enumerate(history[:-41:-1])
    ]
