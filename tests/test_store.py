"""Tests for the bar store and its underlying batch tables: idempotency, interrupted writes and compaction."""

from pathlib import Path

import pytest

from barloom.functions.intervals import RESEARCH_INTERVALS
from barloom.operators.resample import resample
from barloom.plans.store import BarStore
from barloom.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from barloom.sources.batch_table import BatchTable
from tests.builders import at, bar, make_poll
from tests.compare import assert_same_rows, records, to_sorted_tuples


@pytest.fixture
def store(spark, table, out):
    history_df = table(
        "minute_bars", [bar(0, 1.0), bar(1, 2.0), bar(30, 3.0), bar(9000, 4.0)]
    )
    return BarStore(spark, out).load_history(history_df)


def test_append_is_idempotent_and_preserves_existing_bars(store, table):
    incoming_df = table("minute_bars", [bar(1, 9.0), bar(2, 9.0)])
    assert to_sorted_tuples(store.append_new(incoming_df), "ts") == [(at(2),)]
    assert store.load_history(incoming_df).append_new(incoming_df).isEmpty()
    assert [
        close for _, close in to_sorted_tuples(store.minutes.read(), "ts", "close")
    ] == [1.0, 2.0, 9.0, 3.0, 4.0]


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(store, table, out):
    original_rows = records(store.minutes.read())
    polls_df = table("live_polls", [make_poll(1, 5, [bar(1, 7.0), bar(2, 7.0)])])
    store.upsert_polls(polls_df)
    merged_rows = records(store.minutes.read())

    Path(out, "minutes", "batch=1", "_SUCCESS").unlink()
    assert_same_rows(store.minutes.read(), original_rows)
    store.upsert_polls(polls_df)
    assert_same_rows(store.minutes.read(), merged_rows)


def test_incremental_timeframe_refresh_matches_full_resample(store, table):
    store.build_timeframes()
    polls_df = table(
        "live_polls",
        [
            make_poll(
                1, 40, [bar(1, 0.5), bar(30, 3.0, 3.0, 3.0, None, 1.0), bar(37, 5.0)]
            )
        ],
    )
    refreshed_df = store.refresh_timeframes(store.upsert_polls(polls_df)).where(
        "bar_interval = '2min'"
    )
    assert to_sorted_tuples(refreshed_df, "ts", "high", "is_new") == [
        (at(0), 1.0, False),
        (at(36), 5.0, True),
    ]
    minute_rows = records(store.minutes.read().select(*BAR_COLUMNS))
    timeframe_rows = records(store.timeframes.read())
    assert_same_rows(timeframe_rows, resample(store.minutes.read(), RESEARCH_INTERVALS))

    store.refresh_timeframes(store.upsert_polls(polls_df))
    assert_same_rows(store.timeframes.read(), timeframe_rows)
    store.compact()
    assert_same_rows(store.timeframes.read(), timeframe_rows)
    assert_same_rows(store.minutes.read().select(*BAR_COLUMNS), minute_rows)
    assert all("snapshot=2" in path for path in store.timeframes.read().inputFiles())


def test_committed_batch_is_not_rewritten_and_writes_continue_after_compaction(
    spark, table, out
):
    batch_table = BatchTable(spark, out, BAR_SCHEMA, BAR_KEY)
    assert batch_table.read().isEmpty()
    batch_table.write(table("minute_bars", [bar(0, 1.0), bar(1, 1.0)]), batch_id=0)
    batch_table.write(table("minute_bars", [bar(0, 2.0)]), batch_id=0)
    batch_table.compact()
    batch_table.write(table("minute_bars", [bar(1, 3.0)]), batch_id=1)
    assert to_sorted_tuples(batch_table.read(), "close") == [(1.0,), (3.0,)]
