"""Parquet tables written as numbered batches, with idempotent writes for restartable jobs.

Each batch has its own folder and is committed only once Spark writes the success marker there. Readers
ignore incomplete batches, and a committed batch is never written twice.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barloom.operators.selection import last_per_key
from barloom.session import configure
from barloom.sources.files import ManagedFolder, SharedPath
from barloom.sources.tables import exists, create_literal_table

MARKER = "_SUCCESS"
DELETED = "deleted"
FOLD_FACTOR = 16


def write_once(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``rows`` to ``path``, unless an earlier attempt already committed."""
    if not exists(configure(rows.sparkSession), f"{path}/{MARKER}"):
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(path, file_format, mode="overwrite")


def list_completed_ids(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Return the IDs ``N`` of all committed ``path/kind=N`` folders in ascending order."""
    markers = SharedPath(spark.sparkContext, path).glob(f"{kind}=*/{MARKER}")
    return sorted(int(re.search(rf"=(\d+)/{MARKER}$", marker)[1]) for marker in markers)


class _BatchSegment(NamedTuple):
    """A folder covering ``span`` batches, ending at batch ``last``. A snapshot covers every batch up to ``last``."""

    last: int
    span: float

    @property
    def name(self) -> str:
        kind = {1: "batch", math.inf: "snapshot"}.get(self.span, f"fold{self.span}")
        return f"{kind}={self.last}"


class BatchTable:
    """A merge-on-read table made up of an optional snapshot and the batches written after it.

    With ``keys``, a later row replaces an earlier one with the same key, or acts as a tombstone if its
    ``deleted`` column is true. Upsert cost therefore scales with the changes rather than the table size, and
    an upsert cannot corrupt existing rows.

    Compaction is tiered: every 16 batches are merged into one segment, every 16 of those into a larger one,
    and so on, sorted by ``order``. This keeps read and write amplification low. Segments created by this
    instance are deleted one compaction after they are superseded; other superseded segments are just ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        order: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.order = order or keys
        self._made: dict[_BatchSegment, ManagedFolder] = {}

    def is_set_up(self) -> bool:
        return self._next_number() > 0

    def write(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` (by default, the next ID) and return the stored batch."""
        batch = _BatchSegment(self._next_number() if batch_id is None else batch_id, 1)
        self._fold_before(batch.last)
        columns = [*self.columns, DELETED] if DELETED in rows.columns else self.columns
        self._write_part(rows.select(columns), batch)
        return self._changes([batch]).select(columns)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""
        self._write_part(
            rows.select(self.columns), _BatchSegment(self._next_number(), math.inf)
        )

    def compact(self) -> None:
        """Compact all segments into a snapshot, so that reads become a plain scan."""
        parts = self._parts()
        if parts and parts[0].span < math.inf:
            self._write_part(
                self._laid_out(self._content(parts)),
                _BatchSegment(parts[0].last, math.inf),
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``. Key filters are pushed down to the scan."""
        return self._content(self._parts(before))

    def _parts(self, before: float = math.inf) -> list[_BatchSegment]:
        """Return the fewest committed segments that cover all batch IDs below ``before``, newest first."""
        candidates = []
        for name in SharedPath(self.spark.sparkContext, self.path).names():
            if match := re.fullmatch(r"(batch|snapshot|fold(\d+))=(\d+)", name):
                candidates.append(
                    _BatchSegment(
                        int(match[3]),
                        math.inf if match[1] == "snapshot" else int(match[2] or 1),
                    )
                )
        parts = []
        for part in sorted(candidates, reverse=True):
            if part.last < before and exists(
                self.spark, f"{self.path}/{part.name}/{MARKER}"
            ):
                parts.append(part)
                before = part.last - part.span + 1
        return parts

    def _next_number(self) -> int:
        return max((part.last + 1 for part in self._parts()), default=0)

    def _fold_before(self, batch_id: int) -> None:
        span = 1
        while batch_id and batch_id % (span * FOLD_FACTOR) == 0:
            span *= FOLD_FACTOR
        active_parts = self._parts(batch_id) if span > 1 else []
        parts_to_compact = [
            part
            for part in active_parts
            if part.span < span and part.last >= batch_id - span
        ]
        if not parts_to_compact:
            return
        for part in [
            part
            for part in self._made
            if part.last < batch_id and part not in active_parts
        ]:
            self._made.pop(part).remove()
        if active_parts[-1].last >= batch_id - span:
            self._write_part(
                self._laid_out(self._content(active_parts)),
                _BatchSegment(batch_id - 1, math.inf),
            )
        else:
            self._write_part(
                self._laid_out(self._changes(parts_to_compact)),
                _BatchSegment(batch_id - 1, span),
            )

    def _write_part(self, rows: DataFrame, part: _BatchSegment) -> None:
        path = f"{self.path}/{part.name}"
        if not exists(self.spark, path):
            self._made[part] = ManagedFolder(self.spark.sparkContext, path)
        write_once(rows, path)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self.order:
            return rows.hint("rebalance")
        return rows.repartitionByRange(*self.order).sortWithinPartitions(*self.order)

    def _changes(self, parts: Sequence[_BatchSegment]) -> DataFrame:
        """Return the net changes in the given batches and compacted segments, including tombstones."""
        scans = []
        for kind, group in groupby(parts, key=lambda part: part.name.partition("=")[0]):
            reader = self.spark.read.schema(
                f"{self.schema}, {DELETED} boolean, {kind} bigint"
            )
            scans.append(
                reader.option("basePath", self.path).parquet(
                    *(f"{self.path}/{part.name}" for part in group)
                )
            )
        changes = reduce(DataFrame.union, scans).toDF(*self.columns, DELETED, "_last")
        return (
            last_per_key(changes, self.keys, ["_last"])
            if self.keys and len(parts) > 1
            else changes
        ).drop("_last")

    def _content(self, parts: Sequence[_BatchSegment]) -> DataFrame:
        snapshot_paths = [
            f"{self.path}/{part.name}" for part in parts if part.span == math.inf
        ]
        dfs = [
            self.spark.read.schema(self.schema).parquet(path) for path in snapshot_paths
        ]
        if incremental_parts := [part for part in parts if part.span < math.inf]:
            changes = self._changes(incremental_parts)
            if self.keys:
                dfs = [df.join(changes, self.keys, "left_anti") for df in dfs]
                changes = changes.where(~col(DELETED).eqNullSafe(True))
            dfs.append(changes)
        if not dfs:
            return create_literal_table(self.spark, [], self.schema)
        return reduce(DataFrame.unionByName, (df.select(self.columns) for df in dfs))
