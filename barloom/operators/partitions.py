"""Partition sizing for operations that hold a whole partition in memory, such as sorts and high-cardinality aggregations."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from barloom.session import parallelism

TASK_ROWS = 250_000
# Rows per task for partial aggregations that hold at most one narrow group per input row.
COMBINING_TASK_ROWS = 1_000_000

PARTITION_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_SETTING_LOCK = threading.RLock()


def repartition_by_keys(
    rows: DataFrame, row_count: int, *keys: Column | str, in_order: bool = False
) -> DataFrame:
    """Repartition by ``keys``, targeting at most about ``TASK_ROWS`` rows per partition.

    Spark coalesces small shuffle partitions but never adds any, so by default partition size grows with the table.
    ``row_count`` only affects the number of partitions and may be an estimate. Set ``in_order`` to use range
    partitioning instead of hash partitioning.
    """
    repartition = rows.repartitionByRange if in_order else rows.repartition
    if row_count <= TASK_ROWS:
        return repartition(*keys)
    return repartition(
        max(parallelism(rows.sparkSession), math.ceil(row_count / TASK_ROWS)), *keys
    )


@contextmanager
def tasks_sized_for(rows: DataFrame, row_count: int | None = None) -> Iterator[None]:
    """Raise scan and shuffle parallelism to one task per ``COMBINING_TASK_ROWS`` rows for actions in the block.

    Use this when ``rows`` needs map-side partial aggregation, which ``repartition_by_keys`` would prevent.
    If the result has few groups, adaptive query execution coalesces the partitions again. The settings are
    session-wide, so a lock serializes threads that raise them. Runs a count unless ``row_count`` is given.
    """
    row_count = rows.count() if row_count is None else row_count
    conf = rows.sparkSession.conf
    num_tasks = math.ceil(row_count / COMBINING_TASK_ROWS)
    if num_tasks <= max(
        parallelism(rows.sparkSession), int(conf.get("spark.sql.shuffle.partitions"))
    ):
        yield
        return
    with _SETTING_LOCK:
        original_settings = {name: conf.get(name, None) for name in PARTITION_SETTINGS}
        try:
            for name, value in original_settings.items():
                conf.set(name, max(num_tasks, int(value or 0)))
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
