"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task.

Each task pre-tokenizes its texts into words and encodes only the uncached words with a recursive query.
Each iteration joins adjacent token pairs to the merge table and merges every word's leftmost lowest-rank
pair, until no mergeable pairs remain. Decoding is an ordered aggregation. Neither requires a shuffle.
"""

import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from barloom.llm.batches import (
    to_list_array,
    offsets,
    positions_in_runs,
    slice_by_size,
    with_text_columns,
)
from barloom.llm.vocabulary import Vocabulary, newer_characters

SLICE_BYTES = 2 << 20
REMEMBERED_BYTES = 32 << 20
# The query scans all of a word's rows once per merge, so its cost is quadratic in the word length.
LONGEST_QUERIED_WORD = 256
_TOKENS_AT_ONCE = 1 << 18
_NEVER_ASSIGNED = "\uffff"

# Each row holds a token and its successor. A merge drops the pair's first row, writes the merged token to the
# second, and updates the previous row's next_token. Words with no mergeable pair are marked final and stop recursing.
MERGE_TO_FIXPOINT = """
WITH RECURSIVE steps(word, place, token, next_token, is_final) AS (
    SELECT word, place, token, next_token, false FROM single_bytes
    UNION ALL
    SELECT word,
           place - (place > merge_place IS TRUE)::INTEGER,
           CASE WHEN place = merge_place + 1 THEN merged ELSE token END,
           CASE WHEN place = merge_place - 1 THEN merged ELSE next_token END,
           merged IS NULL
    FROM steps
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS merge_place
        FROM (
            SELECT word, min(rank * 4294967296 + place) AS best
            FROM steps JOIN merges USING (token, next_token)
            WHERE NOT is_final
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM merge_place
)
SELECT word, token FROM steps WHERE is_final ORDER BY word, place
"""

JOIN_TOKEN_BYTES = """
SELECT document, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY place)) END AS bytes
FROM encoded LEFT JOIN tokens USING (token)
GROUP BY document
"""


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids`` for each row's full text, without special tokens. Null text yields no tokens."""
    tables = MergeTables(vocabulary)

    def init_task():
        codec = Codec(tables)
        return lambda texts: [codec.encode(texts)]

    return with_text_columns(docs, text, "token_ids array<int>", init_task, SLICE_BYTES)


def decode(
    rows: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add each row's ``decoded`` bytes: empty for a null list, and null if any ID is null or unknown."""
    tables = MergeTables(vocabulary)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Codec(tables).decode, batches)

    return rows.withColumn("decoded", decode_batches(coalesce(token_ids, array())))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one Python pass, and add ``packed_ids`` as little-endian uint32 bytes."""
    tables = MergeTables(vocabulary)

    def init_task():
        codec = Codec(tables)
        return lambda texts: [
            ids := codec.encode(texts),
            _pack_token_ids(ids),
            codec.decode(ids),
        ]

    schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_text_columns(docs, text, schema, init_task, SLICE_BYTES)


class MergeTables:
    """BPE lookup tables for a vocabulary. Two tokens merge if their concatenation is a token, at that token's rank."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "rank"],
        )
        self.tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "bytes": pa.array(list(ranks)),
            }
        )
        self.byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.pattern = vocabulary.pattern
        self.newer_characters = newer_characters()


class Codec:
    """Per-task BPE encoder and decoder, backed by an in-memory database and a cache of recently encoded words."""

    def __init__(self, tables: MergeTables):
        self._tables = tables
        self._split = regex.compile(tables.pattern)
        if self._split.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.execute("SET enable_progress_bar = false")
        self._db.from_arrow(tables.merges).create("merges")
        self._db.from_arrow(tables.tokens).project(
            "token, hex(bytes) AS digits"
        ).create("tokens")
        self._pair_ranks = None
        self._forget_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pa.array(self._words_of(texts), pa.list_(pa.binary()))
        words = word_lists.flatten().dictionary_encode()
        encoded = self._encodings(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(word_lists.offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        sizes = pc.list_value_length(ids).to_numpy()
        decoded = [b""] * len(ids)
        for chunk in slice_by_size(sizes, _TOKENS_AT_ONCE):
            doc_indices = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32), sizes[chunk]
            )
            columns = {
                "document": doc_indices,
                "place": np.arange(len(doc_indices), dtype=np.int32),
            }
            self._db.register(
                "encoded", pa.table({**columns, "token": ids[chunk].flatten()})
            )
            for doc_index, doc_bytes in self._db.execute(JOIN_TOKEN_BYTES).fetchall():
                decoded[doc_index] = doc_bytes
        return pa.array(decoded, pa.binary())

    def _words_of(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize like tiktoken: characters newer than its Unicode version do not count as letters or digits."""
        newer_regex = self._tables.newer_characters
        has_newer = (
            pc.match_substring_regex(texts, newer_regex).to_pylist()
            if newer_regex
            else [False] * len(texts)
        )
        for text, needs_mask in zip(texts.to_pylist(), has_newer):
            if needs_mask:
                masked = regex.sub(newer_regex, _NEVER_ASSIGNED, text)
                yield [
                    text[match.start() : match.end()]
                    for match in self._split.finditer(masked)
                ]
            else:
                yield self._split.findall(text)

    def _forget_words(self) -> None:
        """Reset the cache to the vocabulary's tokens. Words that are already a token always bypass merging."""
        tokens = self._tables.tokens
        self._words = tokens["bytes"].combine_chunks()
        self._word_ids = to_list_array(
            np.ones(len(tokens), np.int64), tokens["token"].combine_chunks()
        )

    def _encodings(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            self._forget_words()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_long = pc.binary_length(words).to_numpy() > LONGEST_QUERIED_WORD
        for is_eligible, merge_fn in [
            (~is_long, self._merge_by_query),
            (is_long, self._merge_long),
        ]:
            if (is_uncached := is_eligible & (cache_indices < 0)).any():
                uncached_words = words.filter(is_uncached)
                cache_indices[is_uncached] = len(self._words) + np.arange(
                    len(uncached_words)
                )
                self._words = pa.concat_arrays([self._words, uncached_words])
                self._word_ids = pa.concat_arrays(
                    [self._word_ids, merge_fn(uncached_words)]
                )
        return self._word_ids.take(cache_indices)

    def _merge_by_query(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        merged = []
        for chunk in slice_by_size(sizes**2, 8 * _TOKENS_AT_ONCE):
            self._db.register(
                "single_bytes", self._single_bytes(words[chunk], sizes[chunk])
            )
            result = self._db.execute(MERGE_TO_FIXPOINT).fetchnumpy()
            merged.append(
                to_list_array(
                    np.bincount(result["word"], minlength=len(sizes[chunk])),
                    result["token"],
                )
            )
        return pa.concat_arrays(merged)

    def _single_bytes(self, words: pa.Array, sizes: np.ndarray) -> pa.Table:
        tokens = self._tables.byte_tokens[
            np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets(sizes)[1:][sizes > 0] - 1] = -1
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = positions_in_runs(sizes)
        return pa.table(
            {
                "word": word_idx,
                "place": pos.astype(np.int32),
                "token": tokens,
                "next_token": next_tokens,
            }
        )

    def _merge_long(self, words: pa.Array) -> pa.ListArray:
        if self._pair_ranks is None:
            left_tokens, right_tokens, ranks = self._tables.merges.to_pydict().values()
            self._pair_ranks = dict(zip(zip(left_tokens, right_tokens), ranks))
        unmerged = (
            self._tables.byte_tokens[np.frombuffer(word, np.uint8)].tolist()
            for word in words.to_pylist()
        )
        return pa.array(
            [_merge_by_heap(tokens, self._pair_ranks) for tokens in unmerged],
            pa.list_(pa.int32()),
        )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.values.to_numpy().astype("<u4")
    bounds = ids.offsets.to_pylist()
    return pa.array(
        [flat_ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])],
        pa.binary(),
    )


def _merge_by_heap(
    tokens: list[int | None], ranks: dict[tuple[int, int], int]
) -> list[int]:
    """Apply BPE merges in the same order as the SQL query, using a min-heap for O(n log n) time."""
    tokens = [None, *tokens, None]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))
    heap = sorted(
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranks
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks.get((tokens[pos], tokens[next_pos[pos]])) == rank:
            tokens[pos], tokens[next_pos[pos]] = rank, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if (pair := (tokens[left_pos], tokens[next_pos[left_pos]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left_pos))
    return [token for token in tokens if token is not None]
