"""Pack large numbers of small integer records into a few compact rows for shuffling.

A Spark row costs tens of bytes and about a microsecond, which is too much for one row per token. Each packed
row (parcel) holds all of a task's records for one target, with every column varint-encoded.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import offsets, run_starts, slice_by_size

_MAX_BUFFER_BYTES = 4 << 20


def packed_schema(n_columns: int) -> str:
    return ", ".join(
        ["target int", "records int", *(f"column_{k} binary" for k in range(n_columns))]
    )


def pack(targets: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack the records into one row per target. The first column is delta-encoded, so it should be sorted."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    targets, (first, *others) = targets[order], (column[order] for column in columns)
    starts = run_starts(targets)
    deltas = np.diff(first, prepend=first[:1])
    deltas[starts] = first[starts]
    bounds = np.append(starts, len(targets))
    packed = {
        f"column_{k}": _to_varints(column, bounds)
        for k, column in enumerate([deltas, *others])
    }
    return pa.record_batch(
        {
            "target": targets[starts].astype(np.int32),
            "records": np.diff(bounds).astype(np.int32),
            **packed,
        }
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield ``(target, columns)`` from packed rows sorted by target. Large targets are yielded in several chunks."""
    buffered, target = [], None
    for batch in batches:
        targets = batch["target"].to_numpy()
        sizes = sum(pc.binary_length(column).to_numpy() for column in batch.columns[2:])
        bounds = np.append(run_starts(targets), len(batch)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            for chunk in slice_by_size(sizes[start:end], _MAX_BUFFER_BYTES):
                if buffered and (
                    targets[start] != target
                    or sum(b.nbytes for b in buffered) > _MAX_BUFFER_BYTES // 2
                ):
                    yield target, _decode_columns(buffered)
                    buffered = []
                target = int(targets[start])
                buffered.append(batch[start:end][chunk])
    if buffered:
        yield target, _decode_columns(buffered)


def _decode_columns(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    combined = pa.concat_batches(batches)
    deltas, *others = (_from_varints(column) for column in combined.columns[2:])
    record_counts = combined["records"].to_numpy()
    prefix_sums = offsets(deltas)
    return [
        prefix_sums[1:]
        - np.repeat(prefix_sums[offsets(record_counts)[:-1]], record_counts),
        *others,
    ]


def _to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode as LEB128 varints: seven bits per byte, least significant first, with the high bit for continuation."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    buffers = [
        None,
        pa.py_buffer(byte_offsets[bounds].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _from_varints(column: pa.Array) -> np.ndarray:
    _, bounds, data_buffer = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[len(column)]]
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    acc = values
    while len(positions):
        prev_bytes = data[np.subtract(positions, 1, out=positions)]
        continued = np.flatnonzero(prev_bytes >= 0x80)
        pending = pending[continued]
        positions = positions[continued]
        acc = acc[continued] << 7 | prev_bytes[continued] & 0x7F
        values[pending] = acc
    return values.view(np.int64)
