import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm.elias_fano import EliasFano
from barloom.llm.language_model import Smoothing, score, train
from barloom.llm.ngram_trie import VALUE_STEP
from barloom.llm.parcels import pack, unpack
from tests.compare import records, to_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)

END = None
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n % 50, n, kinds=200) for n in range(120)),
    generate_text(1, 20_000),
]
HELD_OUT_TEXTS = [
    "wholly unknown words",
    *(generate_text(1000 + n, n, kinds=300) for n in range(60)),
]
LONGS = st.integers(-(2**63), 2**63 - 1)


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model, without quantisation."""

    def __init__(self, texts: list[str | None]):
        trigrams = [trigram for text in texts for trigram in self.trigrams(text)]
        self.grams = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(3)
        )
        self.words = {trigram[2] for trigram in trigrams}

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [END, END, *(text or "").encode().lower().split(), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, trigram: tuple) -> float:
        prob = (self.grams[trigram[2:]] + 1) / (self.contexts[()] + len(self.words) + 1)
        for start, weight_fn in [
            (1, Smoothing().bigram_weight),
            (0, Smoothing().trigram_weight),
        ]:
            if context_count := self.contexts[trigram[start:2]]:
                prob = (
                    weight_fn(context_count)
                    * self.grams[trigram[start:]]
                    / context_count
                    + (1 - weight_fn(context_count)) * prob
                )
        return prob


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**62)),
    st.lists(st.integers(0, 60) | st.integers(0, 2**62)),
)
def test_elias_fano_access_and_successor_match_sorted_array(values, search_keys):
    values, search_keys = np.array(sorted(values), np.int64), np.array(
        search_keys + values, np.int64
    )
    encoded = EliasFano(EliasFano.encode(values))
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert (
        encoded.successor(search_keys).tolist()
        == np.searchsorted(values, search_keys).tolist()
    )


def test_elias_fano_size_is_close_to_theoretical_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 1024 * 10_000, 10_000))
    assert EliasFano.encode(values).nbytes * 8 < 12.1 * len(values)


@given(st.lists(st.tuples(st.integers(0, 3) | st.integers(0, 10**6), LONGS, LONGS)))
def test_pack_unpack_round_trips_int64_values(rows):
    targets, *columns = np.array(rows, np.int64).reshape(-1, 3).T
    unpacked = [
        (target, *row)
        for target, parts in unpack([pack(targets, columns)])
        for row in zip(*parts)
    ]
    assert unpacked == sorted(rows, key=lambda row: row[0])


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(TRAINING_TEXTS)
    for context in [(END, END), (b"same", b"same"), (b"new", b"de"), (b"new", b"new")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, b"unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_model_regardless_of_sharding(spark, tmp_path):
    reference = ReferenceModel(TRAINING_TEXTS)
    texts = TRAINING_TEXTS + HELD_OUT_TEXTS
    shard_configs = [
        {},
        {"common_words": 0, "shard_tokens": 3000},
        {"common_words": 20, "shard_tokens": 100},
    ]
    models = [
        train(documents(spark, TRAINING_TEXTS), f"{tmp_path}/m {n}", **config)
        for n, config in enumerate(shard_configs)
    ]
    first, *others = (
        records(score(documents(spark, texts), model).orderBy("doc_id"))
        for model in models
    )
    assert others == [first, first] and len(first) == len(texts)
    for row, text in zip(first, texts):
        trigrams = reference.trigrams(text)
        assert (row["n_tokens"], row["n_known"]) == (
            len(trigrams),
            sum(gram[2] in reference.words for gram in trigrams),
        )
        expected_score = sum(
            math.log10(reference.probability(trigram)) for trigram in trigrams
        )
        assert row["score"] == pytest.approx(
            expected_score, abs=len(trigrams) * VALUE_STEP / 2
        )


def test_shards_are_balanced_under_bigram_skew(spark, tmp_path):
    texts = [
        " ".join(f"of the w{doc_id}x{position}" for position in range(200))
        for doc_id in range(100)
    ]
    train(documents(spark, texts), f"{tmp_path}/model", shard_tokens=6000)
    shard_sizes = [
        path.stat().st_size for path in (tmp_path / "model").glob("shard-*.arrow")
    ]
    assert len(shard_sizes) > 10 and max(shard_sizes) < 1.2 * min(shard_sizes)


def test_handles_nulls_duplicates_and_empty_input(spark, out):
    model = train(
        add_conflicting_columns(documents(spark, ["a b", "a c"]), "word", "target"),
        f"{out}/small",
    )
    docs = add_conflicting_columns(
        make_dataframe(
            spark, [(1, "a b"), (2, "a b"), (2, "a b"), (None, None)], DOCUMENT_SCHEMA
        ),
        "score",
    )
    unique_row, duplicate_row, null_id_row = to_sorted_tuples(
        score(docs, model), "doc_id", "n_tokens", "score"
    )
    assert duplicate_row == (2, 6, 2 * unique_row[2]) and null_id_row[:2] == (None, 1)
    assert score(documents(spark, []), model).isEmpty()
    empty_model = train(documents(spark, []), f"{out}/empty")
    assert to_sorted_tuples(score(documents(spark, ["a b"]), empty_model)) == [
        (0, 3, 0, 0, 0, 0)
    ]


def test_rejects_existing_output_path_and_incomplete_model(spark, tmp_path):
    with pytest.raises(FileExistsError):
        train(documents(spark, ["a"]), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        score(documents(spark, ["a"]), str(tmp_path))
