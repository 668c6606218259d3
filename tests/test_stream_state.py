"""Tests for streaming state: incremental reads and writes, table compaction, and late or out-of-order data.

All polls in these tests are synthetic.
"""

import random
from collections.abc import Callable
from pathlib import Path

import pytest

from barloom.operators.series import CHUNK
from barloom.sources import batch_table
from barloom.sources.batch_table import BatchTable
from barloom.sources.settings import Rule
from barloom.streaming import engine as engine_module
from barloom.streaming.cache import BarCache, LatestVectors
from barloom.streaming.engine import LiveEngine
from barloom.streaming.history import FeatureTable
from barloom.streaming.replay import read_file_stream
from barloom.streaming.revisions import BarChanges, IntervalBars, LateBars
from barloom.streaming.state import State, build_symbol_filter
from tests import brute_force
from tests.builders import (
    SMALL_MODEL,
    at,
    bar,
    make_overlapping_polls,
    make_poll,
    make_random_walk,
)
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_tuples

RULES = [Rule("intraday", "1m"), Rule("intraday", "2m")]


def list_folders(path: str) -> list[str]:
    return sorted(child.name for child in Path(path).iterdir())


def make_daily_polls(days: int, skew_minutes: Callable[[int], int]) -> list[dict]:
    """Build one 100-bar poll per day, with bar timestamps shifted forward by ``skew_minutes(day)``."""
    starts = {day: day * 1440 + skew_minutes(day) for day in range(days)}
    return [
        make_poll(day, day * 1440, make_random_walk("AAA", 100, start, gaps=(1,)))
        for day, start in starts.items()
    ]


CLOCK_SKEW_CASES = {
    "always_ahead": lambda day: 400 * 1440 + 1400,
    "set_right_later": lambda day: 6 * 1440 + 50 if day < 20 else 0,
    "ahead_once": lambda day: 900 * 1440 if day == 3 else 0,
    "erratic": lambda day: random.Random(day).randrange(5) * 1440 + day,
}


@pytest.mark.parametrize("clock", CLOCK_SKEW_CASES)
def test_clock_skew_keeps_chunk_context_bounded_and_decisions_correct(
    spark, table, out, monkeypatch, clock
):
    polls = make_daily_polls(40, CLOCK_SKEW_CASES[clock])
    captured_dfs = []
    original = engine_module._poll_vectors
    monkeypatch.setattr(
        engine_module,
        "_poll_vectors",
        lambda df, *args: captured_dfs.append(df) or original(df, *args),
    )
    engine = LiveEngine(spark, out, RULES, SMALL_MODEL, cache_size=330, chunk_bars=100)
    engine.process(table("live_polls", polls), 0)
    expected = brute_force.compute_engine_decisions(
        polls, RULES, lambda _: SMALL_MODEL, cache_size=330
    )
    assert len(expected) > 40
    assert_same_rows(engine.decisions.read(), expected)
    context_counts = to_sorted_tuples(
        captured_dfs[0].where("NOT _judged").groupBy(CHUNK).count(), "count"
    )
    assert len(context_counts) == 39 and max(context_counts) <= (3 * 330,)


def test_unpolled_symbols_are_neither_rewritten_nor_sent_to_python(
    spark, table, out, monkeypatch
):
    engine = LiveEngine(spark, out, RULES, SMALL_MODEL, cache_size=200)
    seed_polls = [
        make_poll(n, 200, make_random_walk(symbol, 200, gaps=(1,), damage=0), symbol)
        for n, symbol in enumerate(["AAA", "BBB"])
    ]
    engine.process(table("live_polls", seed_polls), 0)

    captured_dfs = []
    original = engine_module._poll_vectors
    monkeypatch.setattr(
        engine_module,
        "_poll_vectors",
        lambda df, *args: captured_dfs.append(df) or original(df, *args),
    )
    engine.process(table("live_polls", [make_poll(9, 201, [bar(200, 50.0)])]), 1)
    assert to_sorted_tuples(captured_dfs[0].select("symbol").distinct()) == [("AAA",)]
    written_df = spark.read.parquet(f"{out}/cache/batch=1")
    assert to_sorted_tuples(written_df, "symbol", "ts", "deleted") == [
        ("AAA", at(0), True),
        ("AAA", at(200), False),
    ]
    assert to_sorted_tuples(engine.cache.result().groupBy("symbol").count()) == [
        ("AAA", 200),
        ("BBB", 200),
    ]


def test_symbol_filter_uses_pushdown_within_limit_and_join_above_it(spark, table, out):
    table(
        "minute_bars", [bar(0, 1.0, symbol=symbol) for symbol in "ABC"]
    ).write.parquet(out)
    batch_df = table("watchlist", [{"symbol": symbol} for symbol in "AAB"])
    pushdown_df, joined_df = (
        build_symbol_filter(batch_df, limit)(spark.read.parquet(out))
        for limit in (2, 1)
    )
    assert (
        to_sorted_tuples(pushdown_df, "symbol")
        == to_sorted_tuples(joined_df, "symbol")
        == [("A",), ("B",)]
    )
    assert "PushedFilters: [In(symbol" in get_physical_plan(
        pushdown_df, "formatted"
    ) and "Join" in get_physical_plan(joined_df)


def test_latest_vectors_match_reference_without_python_udfs(
    spark, table, out, monkeypatch
):
    plans, original_save = [], State.save
    monkeypatch.setattr(
        State,
        "save",
        lambda *args: plans.append(get_physical_plan(args[2])) or original_save(*args),
    )
    polls = make_overlapping_polls(make_random_walk("AAA", 700), 0)
    job = LatestVectors(spark, out, cache_size=400)
    for batch_id, batch in enumerate([polls[:40], polls[40:]]):
        job.process(table("live_polls", batch), batch_id)
    assert len(plans) == 4 and not any(
        "Python" in plan or "Pandas" in plan for plan in plans
    )

    cache, expected = {}, []
    for poll in brute_force.deduplicate_and_sort_polls(polls):
        cache = brute_force.upsert_poll(cache, poll, 400)
    for interval in brute_force.LIVE_MINUTES:
        if (
            len(bars := brute_force.resample_live_bars(list(cache.values()), interval))
            >= 150
        ):
            (latest,) = brute_force.features(bars, len(bars))
            expected.append(
                {
                    **latest,
                    "symbol": "AAA",
                    "bar_interval": interval,
                    "bar_count": len(bars),
                }
            )
    assert len(expected) >= 2
    actual_df = job.result().withColumnRenamed("price", "close")
    assert_same_rows(
        actual_df,
        [{column: row[column] for column in actual_df.columns} for row in expected],
    )


def test_compaction_removes_only_superseded_folders_from_current_run(
    spark, out, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLD_FACTOR", 2)
    previous_run, current_run = (
        BatchTable(spark, out, "key bigint, value bigint", ["key"]) for _ in range(2)
    )
    rng, expected = random.Random(1), {}
    for batch_id in range(15):
        key, deleted, rows_before = (
            rng.randrange(4),
            batch_id % 3 == 2,
            sorted(expected.items()),
        )
        change_df = spark.range(1).selectExpr(
            f"{key}L AS key", f"{batch_id}L AS value", f"{deleted} AS deleted"
        )
        (current_run if batch_id else previous_run).write(change_df, batch_id)
        expected = {
            k: v
            for k, v in (expected | {key: batch_id}).items()
            if k != key or not deleted
        }
        assert (
            to_sorted_tuples(current_run.read(batch_id)),
            to_sorted_tuples(current_run.read()),
        ) == (rows_before, sorted(expected.items()))
    assert list_folders(out) == [
        "batch=0",
        "batch=12",
        "batch=13",
        "batch=14",
        "fold2=13",
        "fold4=11",
        "snapshot=7",
    ]


def test_incomplete_compaction_is_ignored_and_append_retry_is_idempotent(
    spark, out, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLD_FACTOR", 2)
    append_table = BatchTable(spark, out, "id bigint")
    for batch_id in range(7):
        append_table.write(spark.range(batch_id, batch_id + 1), batch_id)
    Path(out, "fold2=5", "_SUCCESS").unlink()
    assert to_sorted_tuples(append_table.read()) == [(row_id,) for row_id in range(7)]
    append_table.write(spark.range(6, 7), 6)
    assert to_sorted_tuples(append_table.read()) == [(row_id,) for row_id in range(7)]
    assert {Path(path).parent.name for path in append_table.read().inputFiles()} == {
        "snapshot=3",
        "fold2=5",
        "batch=6",
    }


@pytest.mark.parametrize("job_class", [LateBars, BarChanges])
def test_every_poll_from_unsorted_files_is_applied_or_reported_as_late(
    spark, table, out, job_class
):
    polls = [
        make_poll(poll_id, 100 * poll_id, [bar(100 * poll_id, 1.0)])
        for poll_id in range(30)
    ]
    for file_polls in (polls[::3], polls[1::3] + polls[:1], polls[2::3] + polls[1:2]):
        table("live_polls", file_polls).coalesce(1).write.mode("append").parquet(
            f"{out}/inbox"
        )
    job = job_class(spark, f"{out}/job")
    job.catch_up(
        read_file_stream(
            spark, f"{out}/inbox", table("live_polls", []).schema, max_files=1
        )
    )

    late_rows = to_sorted_tuples(job.late_rows(), "poll_id", "results")
    applied_count = (
        job.result().first().polls if job_class is LateBars else job.result().count()
    )
    assert 10 < applied_count < 30 and applied_count + len(late_rows) == 30
    assert all(results == polls[poll_id]["results"] for poll_id, results in late_rows)


def test_late_poll_fills_gaps_without_overwriting_newer_bar_versions(spark, table, out):
    job = BarChanges(spark, out)
    job.process(table("live_polls", [make_poll(2, 5, [bar(4, 2.0)])]), 0)
    job.process(
        table(
            "live_polls",
            [
                make_poll(1, 4, [bar(2, 1.0), bar(4, 1.0)]),
                make_poll(3, 6, [bar(4, 3.0)]),
            ],
        ),
        1,
    )
    assert to_sorted_tuples(job.result(), "ts", "revision", "close") == [
        (at(2), 0, 1.0),
        (at(4), 0, 2.0),
        (at(4), 1, 3.0),
    ]


def test_engine_caches_and_reports_late_poll_without_scoring_it(spark, table, out):
    minute_bars = make_random_walk("AAA", 320, gaps=(1,), damage=0)
    polls = [
        make_poll(1, 300, minute_bars[:300]),
        make_poll(2, 310, minute_bars[300:310]),
        make_poll(3, 315, minute_bars[310:315]),
    ]
    polls.append(make_poll(4, 320, minute_bars[315:]))
    engine = LiveEngine(spark, f"{out}/engine", RULES, SMALL_MODEL)
    reference_cache = BarCache(spark, f"{out}/cache")
    for batch_id, poll_indices in enumerate([(0, 2), (1, 2, 3)]):
        engine.process(
            table("live_polls", [polls[index] for index in poll_indices]), batch_id
        )
    reference_cache.process(table("live_polls", polls), 0)

    assert to_sorted_tuples(engine.late_rows(), "poll_id") == [(2,)]
    assert_same_rows(engine.cache.result(), reference_cache.result())
    partial_decisions, full_decisions = (
        brute_force.compute_engine_decisions(received, RULES, lambda _: SMALL_MODEL)
        for received in (polls[::2], polls)
    )
    assert_same_rows(
        engine.decisions.read(),
        partial_decisions + [row for row in full_decisions if row["poll_id"] == 4],
    )


@pytest.mark.parametrize("days", [2, 400])
def test_poll_delivered_days_late_updates_interval_bars(spark, table, out, days):
    first_poll = make_poll(1, 3, [bar(1, 9.0), bar(2, 1.0)])
    late_poll = make_poll(2, 4, [bar(1, 0.5)])
    job = IntervalBars(spark, out)
    for batch_id, poll in enumerate(
        [first_poll, make_poll(3, days * 1440, [bar(days * 1440, 2.0)]), late_poll]
    ):
        job.process(table("live_polls", [poll]), batch_id)
    assert to_sorted_tuples(
        job.result().where("bar_interval = '1d'"), "ts", "high", "volume"
    )[0] == (at(1440), 1.0, 2.0)
    assert (
        sum(
            volume
            for (volume,) in to_sorted_tuples(
                job.result().where("bar_interval = '1w'"), "volume"
            )
        )
        == 3
    )


def test_late_rows_include_out_of_order_bars_but_not_duplicates(spark, table, out):
    history = make_random_walk("AAA", 300, damage=0)
    job = FeatureTable(spark, out)
    job.process(table("minute_bars", history[:7] + history[8:250]), 0)
    job.process(table("minute_bars", history), 1)
    assert_same_rows(job.late_rows(), [history[7]])
