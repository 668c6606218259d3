"""Tests for cluster scalability: physical plans, size limits and intermediate table locations."""

import re
from types import SimpleNamespace

import pytest

from barloom import scratch
from barloom.operators.indicators import bar_features
from barloom.operators.lookup import join_lookup
from barloom.operators.series import CHUNKS_PER_TASK, SeriesSpec
from barloom.plans import signals
from barloom.plans.store import BarStore
from barloom.queries.catalog import QUERIES
from barloom.session import collect_bounded, parallelism
from barloom.sources import tables
from barloom.sources.tables import load_table, build_date_range_filter
from tests.builders import at, bar, make_poll, make_random_walk
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize(
    "name",
    [
        "training_matrix",
        "latest_features",
        "risk_gates",
        "recent_bars",
        "portfolio_drawdown",
        "signal_hysteresis",
    ],
)
def test_no_window_spans_all_rows_of_a_key(spark, odd_dir, name):
    """Windows are partitioned by chunk or piece, or run over one summary row per slice or piece."""
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(
        re.search("_chunk|_slice|_piece", window) for window in windows
    )
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


def test_scan_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(QUERIES["confusion_matrix"](spark, odd_dir), "formatted")
    assert (
        "ReadSchema: struct<model_version:string,model_proba:double,target:int>" in plan
    )


def test_all_right_closed_intervals_share_one_shuffle(spark, odd_dir):
    assert (
        get_physical_plan(QUERIES["live_interval_bars"](spark, odd_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_time_filter_is_pushed_down_to_every_store_scan(spark, table, out):
    store = BarStore(spark, out).load_history(table("minute_bars", [bar(0, 1.0)]))
    changed_df = store.upsert_polls(
        table("live_polls", [make_poll(1, 5, [bar(1, 1.0)])])
    )
    plan = get_physical_plan(
        store.minutes.read().where(build_date_range_filter(changed_df)), "formatted"
    )
    assert plan.count("GreaterThanOrEqual(ts,") == plan.count("ReadSchema") == 3


def test_single_old_bar_does_not_widen_scan_range(table, monkeypatch):
    history_df = table(
        "minute_bars", [bar(1440 * day + 5, 1.0) for day in range(-50, 50)]
    )
    changed_df = table(
        "minute_bars", [bar(1440 * day, 1.0) for day in (-40, 30, 31, 34)]
    )

    def get_scanned_days(margin_days: int) -> list[int]:
        return [
            (ts - at(0)).days
            for (ts,) in to_sorted_tuples(
                history_df.where(build_date_range_filter(changed_df, margin_days)), "ts"
            )
        ]

    assert get_scanned_days(0) == [-40, 30, 31, 34]
    assert get_scanned_days(1) == [-41, -40, -39, *range(29, 36)]
    monkeypatch.setattr(tables, "MOST_TIME_RANGES", 2)
    assert get_scanned_days(0) == [-40, *range(30, 35)]
    assert history_df.where(build_date_range_filter(changed_df.limit(0))).isEmpty()


def test_bars_are_shuffled_once_when_routes_are_broadcast(spark, odd_dir):
    bars_df = load_table(spark, odd_dir, "minute_bars")
    broadcast_df = bar_features(bars_df)
    shuffled_df = bar_features(bars_df, SeriesSpec(broadcast_bytes=0))
    assert get_physical_plan(broadcast_df).count("Exchange hashpartitioning") == 1
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_task_count_scales_with_chunk_count(spark, table):
    min_tasks = 3 * parallelism(spark)
    bars_df = table(
        "minute_bars", make_random_walk("AAA", min_tasks * CHUNKS_PER_TASK * 5)
    )
    assert (
        SeriesSpec(chunk_bars=5, slice_bars=1)
        .split(bars_df, before=0)
        .rows.rdd.getNumPartitions()
        >= min_tasks
    )


@pytest.mark.parametrize("name", ["signal_hysteresis", "signal_backfill"])
def test_hysteresis_computes_and_shuffles_input_once(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(signals, "write_table", lambda df, *_: df)
    signals_df = QUERIES[name](spark, odd_dir)
    signals_df.collect()
    final_plan = get_physical_plan(signals_df).partition("== Initial Plan ==")[0]
    assert re.search(
        r"ReusedExchange .*raw_signal.*hashpartitioning\(mode_name", final_plan
    )


def test_lookup_join_is_broadcast_when_small_and_salted_when_large(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    broadcast_df = join_lookup(skewed_df, lookup_df, ["key"])
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], broadcast_keys=99)
    assert "_salt" in get_physical_plan(salted_df) and "_salt" not in get_physical_plan(
        broadcast_df
    )
    assert (
        to_sorted_tuples(broadcast_df)
        == to_sorted_tuples(salted_df)
        == to_sorted_tuples(skewed_df.join(lookup_df, "key", "left"))
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_without_checkpoint_dir_raises():
    class ClusterContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=ClusterContext()), "anything"
        )
