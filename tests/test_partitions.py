"""Tests that steps holding a partition in memory scale their task count with row count and still match their SQL."""

import re
from functools import partial

import pytest

from barloom.operators import partitions, series
from barloom.queries.catalog import QUERIES
from barloom.session import run_concurrently, parallelism
from barloom.sources.tables import load_table
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.test_queries_match_sql import SQL_STATEMENTS


@pytest.fixture
def tasks(spark, odd_dir, monkeypatch) -> int:
    """Lower ``TASK_ROWS`` so the history needs at least twice the default shuffle task count; return that minimum."""
    min_tasks = 2 * max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    monkeypatch.setattr(
        partitions,
        "TASK_ROWS",
        load_table(spark, odd_dir, "minute_bars").count() // min_tasks,
    )
    return min_tasks


@pytest.fixture
def routed_tasks(tasks, monkeypatch) -> int:
    """Extend ``tasks`` to chunks of interval bars, and make their routing table exceed the broadcast threshold."""
    monkeypatch.setattr(
        series, "CHUNKS_PER_TASK", partitions.TASK_ROWS / series.BY_INTERVAL.chunk_bars
    )
    monkeypatch.setitem(vars(series.BY_INTERVAL), "broadcast_bytes", 0)
    return tasks


@pytest.fixture
def combining_tasks(tasks, monkeypatch) -> int:
    """Extend ``tasks`` to aggregations with a map-side combine."""
    monkeypatch.setitem(vars(partitions), "COMBINING_TASK_ROWS", partitions.TASK_ROWS)
    return tasks


@pytest.fixture
def checked_plans(spark, odd_dir, monkeypatch):
    """Provide a function that checks a query against its SQL and returns the plans of its result and all its writes."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )

    def run_query(name: str) -> str:
        result_df = QUERIES[name](spark, odd_dir)
        plans.append(get_physical_plan(result_df))
        assert_same_rows(result_df, run_sql(SQL_STATEMENTS[name], odd_dir))
        return "\n".join(plans)

    return run_query


def max_shuffle_partitions(plans: str, key_pattern: str) -> int:
    """Return the largest partition count among shuffles whose partitioning expression matches ``key_pattern``."""
    shuffles = re.findall(r"Exchange (\w+partitioning\(.*), (\d+)\), [A-Z_]+", plans)
    return max(
        int(count)
        for partitioning, count in shuffles
        if re.search(key_pattern, partitioning)
    )


def test_resample_refresh_scales_write_and_resample_partitions(tasks, checked_plans):
    plans = checked_plans("resample_refresh")
    assert max_shuffle_partitions(plans, "range.*, ts#") >= tasks
    assert max_shuffle_partitions(plans, "_span") >= tasks


def test_timeframe_features_scale_resample_partitions(tasks, checked_plans):
    assert max_shuffle_partitions(checked_plans("timeframe_features"), "_span") >= tasks


def test_timeframe_features_scale_route_join_partitions(routed_tasks, checked_plans):
    assert (
        max_shuffle_partitions(checked_plans("timeframe_features"), "_slice")
        >= routed_tasks
    )


def test_latest_features_scale_resample_partitions(tasks, checked_plans):
    assert max_shuffle_partitions(checked_plans("latest_features"), "_span") >= tasks


def test_latest_features_scale_route_join_partitions(routed_tasks, checked_plans):
    assert (
        max_shuffle_partitions(checked_plans("latest_features"), "_slice")
        >= routed_tasks
    )


@pytest.mark.parametrize("name", ["live_interval_bars", "resample_timeframes"])
def test_resample_partitions_scale_with_history_size(tasks, checked_plans, name):
    assert max_shuffle_partitions(checked_plans(name), "_span") >= tasks


def test_risk_gates_scale_resample_partitions(tasks, checked_plans):
    assert max_shuffle_partitions(checked_plans("risk_gates"), "_span") >= tasks


def test_risk_gates_scale_route_join_partitions(routed_tasks, checked_plans):
    assert max_shuffle_partitions(checked_plans("risk_gates"), "_slice") >= routed_tasks


@pytest.mark.parametrize(
    "name", ["latest_features", "risk_gates", "signal_backfill", "timeframe_features"]
)
def test_slice_aggregation_and_offset_partitions_scale_with_history_size(
    combining_tasks, checked_plans, name
):
    plans = checked_plans(name)
    assert max_shuffle_partitions(plans, "_slice") >= combining_tasks
    assert (
        max_shuffle_partitions(plans, r"\(bar_interval#\d+, symbol#\d+$")
        >= combining_tasks
    )


@pytest.mark.parametrize("name", ["risk_gates", "latest_features", "weekly_bars"])
def test_weekly_aggregation_partitions_scale_with_history_size(
    combining_tasks, checked_plans, name
):
    assert max_shuffle_partitions(checked_plans(name), "_bin") >= combining_tasks


def test_backtest_scales_resample_and_outcome_join_partitions(tasks, checked_plans):
    plans = checked_plans("signal_backtest")
    assert max_shuffle_partitions(plans, "_span") >= tasks
    assert max_shuffle_partitions(plans, "hash.*, ts#") > tasks // 2


def test_backfill_scales_resample_and_hysteresis_partitions(tasks, checked_plans):
    plans = checked_plans("signal_backfill")
    assert max_shuffle_partitions(plans, "_span") >= tasks
    assert max_shuffle_partitions(plans, "_piece") > tasks // 2


@pytest.mark.parametrize("has_own_settings", [False, True])
def test_task_sizing_restores_session_config(
    spark, tasks, monkeypatch, has_own_settings
):
    monkeypatch.setattr(partitions, "COMBINING_TASK_ROWS", 1)
    session = spark.newSession()
    original_value = str(tasks + 1) if has_own_settings else None
    for name in partitions.PARTITION_SETTINGS if original_value else ():
        session.conf.set(name, original_value)

    def count_planned_partitions(row_count: int) -> int:
        df = session.range(row_count).selectExpr("id % 7 AS key")
        with partitions.tasks_sized_for(df):
            return max_shuffle_partitions(get_physical_plan(df.distinct()), "key")

    partition_counts = run_concurrently(
        session,
        *(partial(count_planned_partitions, factor * tasks) for factor in (1, 2, 3))
    )
    assert partition_counts == [int(original_value or tasks), 2 * tasks, 3 * tasks]
    with pytest.raises(OSError), partitions.tasks_sized_for(session.range(4 * tasks)):
        raise OSError("the write failed")
    assert [session.conf.get(name, None) for name in partitions.PARTITION_SETTINGS] == [
        original_value,
        original_value,
    ]
