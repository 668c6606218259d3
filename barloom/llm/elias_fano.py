"""Bit-packed and Elias-Fano encoded integer sequences that support vectorized lookups without decompression.

Each format is stored as a single array of 64-bit words, which may be a view of a memory-mapped file.
"""

from functools import cached_property

import numpy as np

from barloom.llm.batches import run_starts

# Values up to this width fit in one 8-byte read, regardless of their bit offset within the first byte.
MAX_BIT_WIDTH = 56


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest ``width`` bits of each value contiguously. ``width`` must not exceed ``MAX_BIT_WIDTH``."""
    words = np.zeros(len(values) * width // 64 + 2, np.uint64)
    if len(values):
        values, offsets = (
            values.astype(np.uint64) & (1 << width) - 1,
            np.arange(len(values), dtype=np.uint64) * width,
        )
        word_indices = (offsets >> 6).view(np.int64)
        shifts = offsets & 63
        starts = run_starts(word_indices)
        words[word_indices[starts]] = np.bitwise_or.reduceat(values << shifts, starts)
        words[word_indices[starts] + 1] |= np.bitwise_or.reduceat(
            values >> 1 >> (63 - shifts), starts
        )
    return words


def read_bits(words: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at ``indices`` from an array produced by ``pack_bits``."""
    offsets = indices * width
    unaligned_words = np.ndarray(words.nbytes - 7, "<i8", words, strides=1)
    values = unaligned_words[offsets >> 3]
    values >>= np.bitwise_and(offsets, 7, out=offsets)
    return np.bitwise_and(values, (1 << width) - 1, out=values)


class EliasFano:
    """A non-decreasing integer sequence encoded in about ``2 + log2(max_value / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit ``high + i``.
    The select indexes, which locate the i-th set or clear bit, are built lazily and are not persisted.
    """

    def __init__(self, words: np.ndarray):
        self._length, self._width, num_low_words = words[:3].tolist()
        self._low = words[3 : 3 + num_low_words]
        self._high = words[3 + num_low_words :]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        length = len(values)
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(length, 1)).bit_length() - 1, 0), MAX_BIT_WIDTH
        )
        high = np.zeros(((max_value >> width) + length) // 64 * 64 + 64, bool)
        high[(values >> width) + np.arange(length)] = True
        low = pack_bits(values, width)
        header = np.array([length, width, len(low)], np.uint64)
        return np.concatenate(
            [header, low, np.packbits(high, bitorder="little").view(np.uint64)]
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._set_bits[indices] - indices) << self._width | read_bits(
            self._low, self._width, indices
        )

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the sequence length if there is none."""
        buckets = np.minimum(values >> self._width, len(self._bucket_bounds) - 2)
        starts, ends = (
            self._bucket_bounds[buckets + side].astype(np.int64) for side in (0, 1)
        )
        targets = values & (1 << self._width) - 1
        active_indices = np.flatnonzero(starts < ends)
        while len(active_indices):
            low = starts[active_indices]
            high = ends[active_indices]
            middle = (low + high) >> 1
            is_less = (
                read_bits(self._low, self._width, middle) < targets[active_indices]
            )
            low = np.where(is_less, middle + 1, low)
            high = np.where(is_less, high, middle)
            starts[active_indices], ends[active_indices] = low, high
            active_indices = active_indices[np.flatnonzero(low < high)]
        return starts

    @cached_property
    def _set_bits(self) -> np.ndarray:
        return np.flatnonzero(self._high_bits()).astype(np.int32)

    @cached_property
    def _bucket_bounds(self) -> np.ndarray:
        """The start index of each bucket of elements that share the same high bits."""
        clear_bits = np.flatnonzero(~self._high_bits())
        return np.concatenate(
            [[0], clear_bits - np.arange(len(clear_bits)), [self._length]]
        ).astype(np.int32)

    def _high_bits(self) -> np.ndarray:
        return np.unpackbits(self._high.view(np.uint8), bitorder="little").view(bool)
