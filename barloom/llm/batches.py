"""Helpers for processing Arrow batches in size-bounded chunks within Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from barloom.llm.columns import with_fields

MAX_SLICE_BYTES = 1 << 20

# Lower Spark's 64 MB default batch size, since each task holds several copies of a batch off-heap and in Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"

Kernel = Callable[[pa.Array], Sequence[pa.Array]]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_text_columns(
    df: DataFrame,
    text: Column | str,
    schema: str,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying a kernel to slices of the text column, never splitting a value.

    ``kernel_factory`` is called once per task to create the kernel. Only the text column is sent to Python, in
    batches of a few megabytes unless the session already configures a batch size.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES))
    return_type = StructType.fromDDL(schema)

    @arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for row_slice in slice_texts(texts, slice_bytes):
                yield pa.StructArray.from_arrays(
                    kernel(texts[row_slice]), return_type.names
                )
        # Spark reuses this Python worker for later tasks, so release memory before it goes idle.
        del kernel
        pa.default_memory_pool().release_unused()

    return with_fields(df, compute(sanitize_text(text)))


def slice_texts(texts: pa.Array, limit: int = MAX_SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices. A slice may exceed ``limit`` by less than the size of its last item."""
    bounds = run_starts(offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in zip(bounds, [*bounds[1:], len(sizes)])]


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return np.cumsum(bounds, out=bounds)


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    bounds = offsets(run_lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], run_lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def to_list_array(
    sizes: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no group spans batches. Yield each batch with its group start indices."""
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = run_starts(*(batch[key].to_numpy() for key in keys))
        pending_group = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts[:-1]
    if pending_group is not None:
        yield pending_group, np.zeros(1, np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers. The result is unsigned."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
