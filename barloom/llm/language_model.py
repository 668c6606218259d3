"""Train an interpolated word-trigram language model on a full corpus and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Nothing is
pruned, so the model grows with the corpus. It is therefore sharded into tries of bounded size and never
broadcast: n-grams are shuffled to the shard for their last two words, and scores are aggregated by document.

Training counts the words, then shuffles the distinct trigrams twice: by context, to compute context counts,
and by suffix, to interpolate and write the tries. A context's backoff weight is applied as soon as the
context is complete and divided out of the longer n-grams' probabilities (Heafield, Koehn and Lavie, 2012).
This leaves a text's score unchanged and allows each token to be scored from a single shard.

Common words use their frequency rank as an id, which keeps records small, and their n-grams are distributed
across all shards. Other words use a 62-bit hash. Hot pairs (bigrams of the most frequent words) are counted
up front so that their trigrams can be distributed too. Neither these cutoffs nor the shard count affect scores.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, nullif
from xxhash import xxh3_64_intdigest

from barloom.llm.batches import (
    offsets,
    run_starts,
    splitmix64,
    sanitize_text,
    slice_texts,
)
from barloom.llm.mapped_files import Arrays, map_arrays, write_arrays
from barloom.llm.ngram_trie import (
    HASHED_ID_BASE,
    Columns,
    Trie,
    build_trie,
    renumber_hashed_ids,
    round_trip_values,
)
from barloom.llm.parcels import pack, packed_schema, unpack
from barloom.scratch import short_lived_shuffles, temporary_tables
from barloom.session import parallelism
from barloom.sources.files import ManagedFolder, SharedPath, TaskFolder

MAX_COMMON_WORDS = 1 << 20
HOT_WORDS = 256
SHARD_TOKENS = 1_250_000
BLOCK_BYTES = 6 << 20

# Rank 0 is the boundary token: it ends every text and pads the two positions before its first word.
_BOUNDARY_ID = 0
# Scores are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32
_HEADER, _BUSY_PAIRS = "header", "busy_pairs"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation weights over an add-one smoothed unigram model.

    A context seen ``n`` times has weight ``most * n / (n + half)``. The remainder goes to the lower-order model.
    """

    bigram_most: float = 0.8
    bigram_half: float = 100.0
    trigram_most: float = 0.3
    trigram_half: float = 30.0

    def __post_init__(self):
        if min(astuple(self)) <= 0 or max(self.bigram_most, self.trigram_most) > 0.99:
            raise ValueError(
                "smoothing settings must be positive, and weights at most 0.99"
            )

    def bigram_weight(self, context_counts: np.ndarray) -> np.ndarray:
        return self.bigram_most * context_counts / (context_counts + self.bigram_half)

    def trigram_weight(self, context_counts: np.ndarray) -> np.ndarray:
        return self.trigram_most * context_counts / (context_counts + self.trigram_half)


def train(
    docs: DataFrame,
    folder: str,
    smoothing: Smoothing = Smoothing(),
    common_words: int = MAX_COMMON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> str:
    """Train a model on the ``text`` column, write it to the new shared ``folder``, and return that path.

    A null text contributes only an end-of-text token, and duplicate rows are each counted. Other columns
    are ignored. A model trained on empty input has no vocabulary and assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text("text").alias("text"))
    model_dir = TaskFolder.at(ManagedFolder(spark.sparkContext, folder))
    with short_lived_shuffles(spark):
        num_shards = _write_header(
            texts, model_dir, smoothing, common_words, shard_tokens
        )
        _write_hot_pairs(texts, model_dir)
        by_context = _in_tasks(texts, model_dir, _count_trigrams, packed_schema(4))
        by_suffix = _in_tasks(
            _partition_by_target(by_context, num_shards),
            model_dir,
            _add_context_counts,
            packed_schema(6),
        )
        placeholders = spark.range(num_shards).selectExpr("int(id)", "0", *["X''"] * 6)
        shard_ids = _in_tasks(
            _partition_by_target(by_suffix.union(placeholders), num_shards),
            model_dir,
            _write_tries,
            "shard long",
        )
        shard_ids.write.parquet(f"{folder}/shards")
    return folder


def score(docs: DataFrame, folder: str) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each ``doc_id``.

    ``score`` is the log10 probability of ``text`` under the model in ``folder``, and ``base_score`` uses only
    its unigrams. ``n_known`` counts the tokens seen in training. A null text contributes only an end-of-text
    token. Rows with the same id, including null, are scored separately and summed. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    if not SharedPath(spark.sparkContext, f"{folder}/shards/_SUCCESS").exists():
        raise FileNotFoundError(f"no finished language model in {folder}")
    model_dir = TaskFolder.at(SharedPath(spark.sparkContext, folder))
    null_sentinel = lit(np.iinfo(np.int64).min)
    texts = docs.select(
        coalesce("doc_id", null_sentinel).alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    num_reducers = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    # Any task can memory-map any shard, so Spark can safely split skewed request partitions.
    requests = _in_tasks(texts, model_dir, _request_trigrams, packed_schema(4)).hint(
        "rebalance", "target"
    )
    partial_scores = _in_tasks(
        requests.sortWithinPartitions("target"),
        model_dir,
        _score_requests,
        packed_schema(5),
        num_reducers,
    )
    totals_schema = "doc_id long, n_tokens long, n_known long, base long, score long"
    return (
        _partition_by_target(partial_scores, num_reducers)
        .mapInArrow(_aggregate_scores, totals_schema)
        .select(
            nullif("doc_id", null_sentinel).alias("doc_id"),
            "n_tokens",
            "n_known",
            lit(_Model(model_dir).tokens).cast("long").alias("train_tokens"),
            (-col("base") * _FIXED_POINT_UNIT).alias("base_score"),
            (-greatest("score", lit(0)) * _FIXED_POINT_UNIT).alias("score"),
        )
    )


class _Model:
    """Model state shared by all shards: totals, settings, and the counts of common words and hot pairs."""

    def __init__(self, model_dir: TaskFolder):
        header = map_arrays(model_dir, _HEADER)
        self.home = model_dir
        self.smoothing = Smoothing(*header["smoothing"].tolist())
        self.tokens, self.distinct, self.shards = header["totals"].tolist()
        self._hashes = header["hashes"]
        self._ranks = header["ranks"]
        self._counts = header["counts"]
        self.ranked, self.busy = len(self._counts), min(len(self._counts), HOT_WORDS)

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Return the token count per text and three id columns: the current token, lag 1 and lag 2."""
        words_per_text, hashes, indices = _split(texts)
        ids = np.empty_like(hashes)
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes[:-1], hashes := hashes[sort_order])
        ids[sort_order] = np.where(
            self._hashes[positions] == hashes, self._ranks[positions], hashes
        )
        tokens = np.insert(ids[indices], np.cumsum(words_per_text), _BOUNDARY_ID)
        prev = np.roll(tokens, 1)
        return words_per_text + 1, [
            tokens,
            prev,
            np.where(prev == _BOUNDARY_ID, _BOUNDARY_ID, np.roll(tokens, 2)),
        ]

    def shard_of(
        self, word: np.ndarray, prev: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        """Return each row's shard, co-locating rows by word or pair only when its count is not precomputed."""
        key = (
            word
            + (word < HASHED_ID_BASE) * (prev << 24)
            + (np.maximum(word, prev) < self.busy) * (third << 40)
        )
        return (splitmix64(key) % self.shards).view(np.int64)

    def count_of(self, ids: np.ndarray, fallback: np.ndarray | int) -> np.ndarray:
        return np.where(
            ids < HASHED_ID_BASE, self._counts.take(ids, mode="clip"), fallback
        )

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.distinct + 1)

    def bigram(
        self, word: np.ndarray, counts: Columns
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each bigram's probability and backoff factor from its pair and word counts."""
        pair_counts, prev_counts, word_counts = counts
        weight = self.smoothing.bigram_weight(prev_counts)
        next_weight = self.smoothing.trigram_weight(
            np.where(word == _BOUNDARY_ID, 0, pair_counts)
        )
        probability = weight * pair_counts / prev_counts + (1 - weight) * self.unigram(
            word_counts
        )
        return probability, (1 - next_weight) / (1 - weight)

    def if_busy(
        self,
        word: np.ndarray,
        prev: np.ndarray,
        table: np.ndarray,
        fallback: np.ndarray,
    ) -> np.ndarray:
        hot_rows = np.flatnonzero(np.maximum(word, prev) < self.busy)
        result = fallback.copy()
        result[hot_rows] = table[word[hot_rows] * self.busy + prev[hot_rows]]
        return result

    @cached_property
    def busy_counts(self) -> np.ndarray:
        return map_arrays(self.home, _BUSY_PAIRS)["counts"]

    @cached_property
    def busy_values(self) -> np.ndarray:
        """Trie values for hot pairs, used as a fallback when a shard holds none of a pair's trigrams."""
        seen_pairs = np.flatnonzero(self.busy_counts)
        values = np.full(self.busy**2, np.nan)
        word, prev = np.divmod(seen_pairs, self.busy)
        probability, backoffs = self.bigram(
            word, [self.busy_counts[seen_pairs], self._counts[prev], self._counts[word]]
        )
        values[seen_pairs] = round_trip_values(np.log10(probability * backoffs))
        return values

    def order(self, ids: Columns) -> np.ndarray:
        """Return the indices that sort rows by three id columns."""
        hashes, dense_ids = renumber_hashed_ids(ids, self.ranked)
        vocab_size = self.ranked + len(hashes)
        if vocab_size**3 >= 1 << 63:
            return np.lexsort(dense_ids[::-1])
        return np.argsort(
            (dense_ids[0] * vocab_size + dense_ids[1]) * vocab_size + dense_ids[2]
        )

    def summed(self, chunks: Iterable[Columns]) -> Columns:
        """Group by three id columns and sum the fourth column, returning rows sorted by id."""
        *ids, counts = map(np.concatenate, zip(*chunks))
        order = self.order(ids)
        ids = [column[order] for column in ids]
        starts = run_starts(*ids)
        return [
            *(column[starts] for column in ids),
            np.add.reduceat(counts[order], starts),
        ]


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the word count per text, distinct word hashes, and each word's index into them."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = (
        tokens.values if is_word.all() else tokens.values.filter(is_word)
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    return (
        np.diff(offsets(is_word)[tokens.offsets]),
        (hashes >> 2).view(np.int64) | HASHED_ID_BASE,
        words.indices.to_numpy(),
    )


def _write_header(
    texts: DataFrame,
    model_dir: TaskFolder,
    smoothing: Smoothing,
    common_words: int,
    shard_tokens: int,
) -> int:
    """Write corpus totals and up to ``common_words`` of the most frequent words, and return the number of shards."""
    word_counts = (
        texts.mapInArrow(_count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with temporary_tables(texts.sparkSession) as store:
        vocabulary = store(word_counts)
        # Truncate counts to two significant digits so the histogram has at most a few thousand bins.
        count_bin = expr(
            "bigint(rpad(left(string(count), 2), length(string(count)), '0'))"
        )
        histogram = (
            vocabulary.groupBy(count_bin).agg(count("*"), F.sum("count")).collect()
        )
        lower_bounds, bin_words, bin_tokens = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        threshold = lower_bounds[np.cumsum(bin_words) <= common_words].min(
            initial=np.iinfo(np.int64).max
        )
        common = vocabulary.where(
            (col("count") >= threshold.item()) | (col("word") == _BOUNDARY_ID)
        ).toArrow()

    hashes, counts = (
        common[name].to_numpy() if len(common) else np.zeros(1, np.int64)
        for name in ("word", "count")
    )
    by_rank = np.lexsort((hashes, -counts, hashes != _BOUNDARY_ID))
    ranks = np.argsort(hashes[by_rank])
    num_shards = max(1, math.ceil(bin_tokens.sum() / shard_tokens))
    header = {
        "totals": np.array([bin_tokens.sum(), bin_words.sum(), num_shards]),
        "smoothing": np.array(astuple(smoothing), float),
    }
    write_arrays(
        model_dir,
        _HEADER,
        {
            **header,
            "hashes": hashes[by_rank][ranks],
            "ranks": ranks,
            "counts": counts[by_rank],
        },
    )
    return num_shards


def _write_hot_pairs(texts: DataFrame, model_dir: TaskFolder) -> None:
    pair_counts = (
        _in_tasks(texts, model_dir, _count_hot_pairs, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    (pairs, sums), counts = pair_counts.toArrow().columns, np.zeros(
        _Model(model_dir).busy ** 2, np.int64
    )
    counts[pairs.to_numpy()] = sums.to_numpy()
    write_arrays(model_dir, _BUSY_PAIRS, {"counts": counts})


def _in_tasks(
    df: DataFrame,
    model_dir: TaskFolder,
    map_func: Callable[..., Batches],
    schema: str,
    *args,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: map_func(_Model(model_dir), batches, *args), schema
    )


def _partition_by_target(packed_df: DataFrame, num_targets: int) -> DataFrame:
    spark = packed_df.sparkSession
    num_partitions = min(
        num_targets,
        max(
            parallelism(spark), 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )
    return packed_df.repartitionById(num_partitions, "target").sortWithinPartitions(
        "target"
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (batch[rows] for rows in slice_texts(batch["text"], BLOCK_BYTES))


def _count_words(batches: Batches) -> Batches:
    for block in _split_batches(batches):
        _, hashes, indices = _split(block["text"])
        counts = np.append(np.bincount(indices), len(block))
        yield pa.record_batch(
            {"word": np.append(hashes, _BOUNDARY_ID), "count": counts}
        )


def _count_hot_pairs(model: _Model, batches: Batches) -> Batches:
    counts = np.zeros(model.busy**2, np.int64)
    for block in _split_batches(batches):
        _, (word, prev, _) = model.trigrams(block["text"])
        is_hot = np.maximum(word, prev) < model.busy
        counts += np.bincount(
            word[is_hot] * model.busy + prev[is_hot], minlength=len(counts)
        )
    yield pa.record_batch({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})


def _count_trigrams(model: _Model, batches: Batches) -> Batches:
    for block in _split_batches(batches):
        _, (word, prev, prev2) = model.trigrams(block["text"])
        trigram_counts = model.summed([[prev, prev2, word, np.ones_like(word)]])
        yield pack(model.shard_of(*trigram_counts[:3]), trigram_counts)


def _add_context_counts(model: _Model, batches: Batches) -> Batches:
    for _, chunks in groupby(unpack(batches), key=itemgetter(0)):
        buffer = []
        for _, chunk in chunks:
            buffer.append(chunk)
            if sum(len(columns[0]) for columns in buffer[1:]) > max(
                len(buffer[0][0]), SHARD_TOKENS
            ):
                buffer = [model.summed(buffer)]
        prev, prev2, word, counts = model.summed(buffer)
        del buffer
        pair_counts = model.if_busy(
            prev,
            prev2,
            model.busy_counts,
            _expand_runs(*_run_sums(counts, prev, prev2)),
        )
        context_counts = np.where(
            prev == _BOUNDARY_ID, model.count_of(prev, 0), pair_counts
        )
        prev_counts = np.where(
            prev < HASHED_ID_BASE, 0, _expand_runs(*_run_sums(counts, prev))
        )
        columns = [prev, prev2, word, counts, context_counts, prev_counts]
        yield pack(model.shard_of(word, prev, prev2), columns)


def _write_tries(model: _Model, batches: Batches) -> Batches:
    for shard, chunks in groupby(unpack(batches), key=itemgetter(0)):
        columns = [
            np.concatenate(parts) for parts in zip(*(chunk for _, chunk in chunks))
        ]
        order = model.order([columns[2], columns[0], columns[1]])
        for column in columns:
            column[:] = column[order]
        write_arrays(
            model.home, f"shard-{shard}", _build_interpolated_trie(model, columns)
        )
        yield pa.record_batch({"shard": [shard]})


def _build_interpolated_trie(model: _Model, columns: Columns) -> Arrays:
    prev, prev2, word, counts, context_counts, prev_counts = columns
    word_counts, word_bounds = _run_sums(counts, word)
    pair_counts, bigram_bounds = _run_sums(counts, word, prev)
    word_starts = word_bounds[:-1]
    bigram_starts = bigram_bounds[:-1]
    word_counts = model.count_of(word[word_starts], word_counts)
    count_columns = [
        model.if_busy(
            word[bigram_starts], prev[bigram_starts], model.busy_counts, pair_counts
        ),
        model.count_of(prev[bigram_starts], prev_counts[bigram_starts]),
        _expand_runs(word_counts, np.searchsorted(bigram_bounds, word_bounds)),
    ]
    bigram_probs, backoffs = model.bigram(word[bigram_starts], count_columns)
    trigram_weight = model.smoothing.trigram_weight(context_counts)
    trigram_probs = trigram_weight * counts / context_counts + (
        1 - trigram_weight
    ) * _expand_runs(bigram_probs, bigram_bounds)
    values = np.log10(bigram_probs * backoffs), np.log10(
        trigram_probs * _expand_runs(backoffs, bigram_bounds) / (1 - trigram_weight)
    )
    return build_trie(
        [word, prev, prev2],
        [word_starts, bigram_starts],
        word_counts,
        values,
        model.ranked,
    )


def _request_trigrams(model: _Model, batches: Batches) -> Batches:
    for block in _split_batches(batches):
        token_counts, trigrams = model.trigrams(block["text"])
        yield pack(
            model.shard_of(*trigrams),
            [np.repeat(block["doc_id"].to_numpy(), token_counts), *trigrams],
        )


def _score_requests(model: _Model, batches: Batches, adders: int) -> Batches:
    smoothing = model.smoothing
    for shard, chunks in groupby(unpack(batches), key=itemgetter(0)):
        trie = Trie(map_arrays(model.home, f"shard-{shard}"), model.ranked)
        for _, (doc_ids, *trigrams) in chunks:
            counts, match_scores = trie.look_up(trigrams)
            counts = model.count_of(trigrams[0], counts)
            match_scores = np.where(
                np.isnan(match_scores),
                model.if_busy(*trigrams[:2], model.busy_values, match_scores),
                match_scores,
            )
            base_scores = np.log10(model.unigram(counts))
            start_weight = smoothing.trigram_weight(
                np.where(trigrams[0] == _BOUNDARY_ID, counts, 0)
            )
            backoffs = np.log10(
                (1 - smoothing.bigram_weight(counts)) * (1 - start_weight)
            )
            scores = (
                np.where(np.isnan(match_scores), base_scores, match_scores) + backoffs
            )
            starts = run_starts(doc_ids)
            terms = (
                np.ones_like(counts),
                counts > 0,
                np.rint(-base_scores / _FIXED_POINT_UNIT),
                np.rint(-scores / _FIXED_POINT_UNIT),
            )
            sums = [np.add.reduceat(term.astype(np.int64), starts) for term in terms]
            yield pack(
                (splitmix64(doc_ids[starts]) % adders).view(np.int64),
                [doc_ids[starts], *sums],
            )


def _aggregate_scores(batches: Batches) -> Batches:
    names = ["doc_id", "n_tokens", "n_known", "base", "score"]
    for _, chunks in groupby(unpack(batches), key=itemgetter(0)):
        totals = []
        for _, columns in chunks:
            grouped = pa.concat_tables([*totals, pa.table(columns, names)]).group_by(
                "doc_id", use_threads=False
            )
            totals = [
                grouped.aggregate([(name, "sum") for name in names[1:]]).rename_columns(
                    names
                )
            ]
        yield from totals[0].to_batches()


def _run_sums(counts: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of ``counts`` for each run of equal keys, and the run boundaries."""
    bounds = np.append(run_starts(*keys), len(counts))
    return np.diff(offsets(counts)[bounds]), bounds


def _expand_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.repeat(values, np.diff(bounds))
