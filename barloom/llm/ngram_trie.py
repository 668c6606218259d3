"""One shard of a trigram model as an Elias-Fano trie (Pibiri and Venturini, 2017), in a memory-mapped file.

As is usual for scoring, n-grams are stored in suffix order (last word first), so a single traversal finds
the longest known n-gram. Each level stores monotone pointers to each node's children, the children's ids,
and their quantised log probabilities. Ids are offset by the last value before their context's range, so
each level is one ascending sequence and a word lookup is a successor search.
"""

from collections.abc import Sequence

import numpy as np

from barloom.llm.batches import offsets
from barloom.llm.elias_fano import EliasFano, pack_bits, read_bits
from barloom.llm.mapped_files import Arrays

# Word ids at or above this value are hashes, which each shard renumbers locally. Smaller ids are ranks.
HASHED_ID_BASE = 1 << 62

# All shards quantise log10 values to the same grid, so sharding never changes a score.
VALUE_BITS = 12
LEAST_VALUE, GREATEST_VALUE = -18.0, 6.0
VALUE_STEP = (GREATEST_VALUE - LEAST_VALUE) / ((1 << VALUE_BITS) - 1)

Columns = Sequence[np.ndarray]


def renumber_hashed_ids(
    columns: Columns, n_ranked: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct hashed ids, and the columns with those ids renumbered in order from ``n_ranked``."""
    ids = np.concatenate(columns)
    hashed_indices = np.flatnonzero(ids >= HASHED_ID_BASE)
    hashes, ranks = np.unique(ids[hashed_indices], return_inverse=True)
    ids[hashed_indices] = n_ranked + ranks
    return hashes, np.split(ids, len(columns))


def round_trip_values(values: np.ndarray) -> np.ndarray:
    """Quantise and dequantise log10 values to match what a trie lookup returns."""
    return LEAST_VALUE + VALUE_STEP * _quantise(values)


def build_trie(
    ngrams: Columns, starts: Columns, counts: np.ndarray, values: Columns, n_ranked: int
) -> Arrays:
    """Build the trie arrays from the distinct, sorted rows of ``ngrams``: three id columns, last word first.

    ``starts`` holds the first row index of each word and of each bigram, ``counts`` the word counts, and
    ``values`` the log10 values of the bigrams and of the trigrams.
    """
    hashes, (words, prev_words, prev2_words) = renumber_hashed_ids(ngrams, n_ranked)
    word_starts, bigram_starts = starts
    return {
        **_level_arrays("hashes", np.zeros(1, np.int64), hashes - HASHED_ID_BASE),
        **_level_arrays("words", np.zeros(1, np.int64), words[word_starts]),
        **_level_arrays(
            "bigrams",
            np.searchsorted(bigram_starts, word_starts),
            prev_words[bigram_starts],
        ),
        **_level_arrays("trigrams", bigram_starts, prev2_words),
        "words.counts": EliasFano.encode(offsets(counts)),
        "bigrams.values": pack_bits(_quantise(values[0]), VALUE_BITS),
        "trigrams.values": pack_bits(_quantise(values[1]), VALUE_BITS),
    }


class Trie:
    """N-gram lookups over the arrays produced by ``build_trie``."""

    def __init__(self, arrays: Arrays, n_ranked: int):
        self._hashes, *self._levels = (
            _Level(arrays, name) for name in ("hashes", "words", "bigrams", "trigrams")
        )
        self._counts = EliasFano(arrays["words.counts"])
        self._ranked = n_ranked

    def look_up(self, ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count (0 if not in the shard) and the value of its longest known context (NaN if none)."""
        counts = np.zeros(len(ngrams[0]), np.int64)
        values = np.full(len(ngrams[0]), np.nan)
        # Track the rows that still match and their indices into the distinct nodes, so each edge is searched once.
        rows = np.arange(len(counts))
        node_indices = np.zeros(len(counts), np.int64)
        nodes = np.zeros(1, np.int64)
        for level, ids in zip(self._levels, ngrams):
            edges, edge_indices = np.unique(
                node_indices << 32 | self._numbers(ids[rows]) + 1, return_inverse=True
            )
            found, nodes = level.find(nodes[edges >> 32], (edges & 0xFFFFFFFF) - 1)
            edge_to_node = np.full(len(edges), -1)
            edge_to_node[found] = np.arange(len(found))
            matching = np.flatnonzero(edge_to_node[edge_indices] >= 0)
            rows = rows[matching]
            node_indices = edge_to_node[edge_indices[matching]]
            if level is self._levels[0]:
                counts[rows] = (self._counts[nodes + 1] - self._counts[nodes])[
                    node_indices
                ]
            else:
                values[rows] = level.values(nodes)[node_indices]
        return counts, values

    def _numbers(self, ids: np.ndarray) -> np.ndarray:
        local_ids = ids.copy()
        hashed_indices = np.flatnonzero(ids >= HASHED_ID_BASE)
        found, ranks = self._hashes.find(
            np.zeros(1, np.int64), ids[hashed_indices] - HASHED_ID_BASE
        )
        local_ids[hashed_indices] = -1
        local_ids[hashed_indices[found]] = self._ranked + ranks
        return local_ids


class _Level:
    def __init__(self, arrays: Arrays, name: str):
        self._pointers = EliasFano(arrays[f"{name}.pointers"])
        self._ids = EliasFano(arrays[f"{name}.ids"])
        self._values = arrays.get(f"{name}.values")

    def find(
        self, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ids that are children of their given parents, and the matching nodes."""
        begin = self._pointers[parents]
        end = self._pointers[parents + 1]
        search_keys = self._ids[begin] + ids + 1
        positions = self._ids.successor(search_keys)
        in_range = np.flatnonzero((positions > begin) & (positions <= end))
        found = in_range[self._ids[positions[in_range]] == search_keys[in_range]]
        return found, positions[found] - 1

    def values(self, nodes: np.ndarray) -> np.ndarray:
        return LEAST_VALUE + VALUE_STEP * read_bits(self._values, VALUE_BITS, nodes)


def _level_arrays(name: str, child_starts: np.ndarray, ids: np.ndarray) -> Arrays:
    pointers = np.append(child_starts, len(ids))
    child_counts = np.diff(pointers)
    bases = offsets(ids[pointers[1:][child_counts > 0] - 1] + 1)[:-1]
    monotone_ids = np.append(
        0, np.repeat(bases, child_counts[child_counts > 0]) + ids + 1
    )
    return {
        f"{name}.pointers": EliasFano.encode(pointers),
        f"{name}.ids": EliasFano.encode(monotone_ids),
    }


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(
        (values.clip(LEAST_VALUE, GREATEST_VALUE) - LEAST_VALUE) / VALUE_STEP
    )
