"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

import atexit
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from barloom.session import is_local
from barloom.sources.files import ManagedFolder
from barloom.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared folder. It is deleted when the application exits."""
    return f"{_prepare_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so plans can reuse it without recomputation."""
    return write_table(df, scratch_folder(df.sparkSession, name), name)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves its exact partitioning and ordering."""
    _prepare_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted on context exit, as streaming jobs require."""
    folder = ManagedFolder(spark.sparkContext, scratch_folder(spark, "batch"))
    table_ids = itertools.count()
    try:
        yield lambda df: write_table(df, folder.qualified, f"table-{next(table_ids)}")
    finally:
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _prepare_scratch_root(spark: SparkSession) -> str:
    return _get_application_folder(
        spark.sparkContext, spark.conf.get(SHARED_FOLDER_SETTING, None)
    )


@cache
def _get_application_folder(context: SparkContext, shared: str | None) -> str:
    shared = shared or context.getCheckpointDir() or _create_local_folder(context)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared)
    folder = ManagedFolder(context, f"{shared}/barloom-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder.qualified


def _create_local_folder(context: SparkContext) -> str:
    if not is_local(context):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="barloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
