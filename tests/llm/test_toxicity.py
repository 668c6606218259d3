import math
import random
from itertools import product

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.crf import Words, forward_backward
from barloom.llm.toxicity import (
    FitSettings,
    _deduplicate_by_band,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from barloom.sources.tables import load_table
from tests.compare import records, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)

# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["zorvax", "quibnitz", "fyxwort"]
LABELLED_SCHEMA = "text string, toxic int, marked array<struct<start int, end int>>"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def extract_toxic_spans(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


@pytest.fixture(scope="module")
def model(spark):
    duplicate_text = generate_toxic_text(0) + " bystander"
    rows = [
        *((generate_toxic_text(n), 1) for n in range(40)),
        *((generate_text(n, 80), 0) for n in range(100, 400)),
    ]
    rows += (
        [(duplicate_text, 1)] * 100
        + [(f"{duplicate_text} {n}", 1) for n in range(100)]
        + [(None, 0), ("zorvax " * 9, None)]
    )
    return fit_toxicity(
        add_conflicting_columns(
            make_dataframe(spark, rows, LABELLED_SCHEMA), "content"
        ),
        FitSettings(max_rows=200),
    )


def test_forward_backward_matches_brute_force():
    emissions = np.random.default_rng(0).normal(0, 3, 30)
    bounds = np.array([0, 0, 9, 10, 10, 20, 30, 30])
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for start, end in zip(bounds, bounds[1:]):
        tag_sequences = np.array(list(product([0, 1], repeat=end - start)))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ emissions[start:end] + 1.7 * pair_counts)
        marginals += (weights @ tag_sequences / weights.sum()).tolist()
        expected_pairs = expected_pairs + weights @ pair_counts / weights.sum()
        log_partition = log_partition + math.log(weights.sum())
    actual = forward_backward(emissions, 1.7, bounds)
    assert (actual[0].tolist(), *actual[1:]) == (
        pytest.approx(marginals),
        pytest.approx(expected_pairs),
        pytest.approx(log_partition),
    )


def test_word_offsets_are_per_document_and_features_are_position_independent():
    words = Words.of(["😀 Étoile,étoile", "", "ÉTOILE"])
    assert (words.bounds.tolist(), words.starts.tolist(), words.ends.tolist()) == (
        [0, 2, 2, 3],
        [2, 9, 0],
        [8, 15, 6],
    )
    assert (
        len(set(words.features[0])) == 1
        and (words.features[:, 0] == words.features[:, 2]).all()
    )


def test_detects_toxic_spans_at_end_of_long_text(spark, model):
    texts = [
        f"😀 {generate_text(1, 200_000)} Zorvax, de ZORVAX ko fyxwort!",
        generate_text(2, 200_000),
        "de bystander ko bystander",
    ]
    toxic, clean, benign = records(
        with_toxicity(documents(spark, texts), model).orderBy("doc_id")
    )
    assert (
        extract_toxic_spans(toxic) == ["Zorvax", "ZORVAX", "fyxwort"]
        and toxic["score"] > 0.9
    )
    assert (
        extract_toxic_spans(clean) == extract_toxic_spans(benign) == []
        and max(clean["score"], benign["score"]) < 0.3
    )


def test_learns_multiword_phrases_from_annotated_spans(spark):
    phrase, rows = "you utter zorvax", []
    for n in range(60):
        prefix = generate_text(n, 20) + " "
        rows += [
            (
                f"{prefix}{phrase} {generate_text(n + 1, 9)}",
                1,
                [(len(prefix), len(prefix) + len(phrase))],
            )
        ]
        rows += [(f"{generate_text(500 + n, 20)} you {generate_text(n, 5)}", 0, None)]
    fitted_model = fit_toxicity(
        make_dataframe(spark, rows, LABELLED_SCHEMA), spans="marked"
    )
    (row,) = records(
        with_toxicity(documents(spark, [f"de you ko {phrase} de"]), fitted_model)
    )
    assert extract_toxic_spans(row) == [phrase] and fitted_model.tagger.transition > 1


def test_uses_term_frequency_when_toxic_word_also_occurs_in_clean_texts(spark):
    def make_text(seed: int, occurrences: int) -> str:
        return " zorvax ".join(
            generate_text(10 * seed + i, 60 // (occurrences + 1))
            for i in range(occurrences + 1)
        )

    rows = [(make_text(n, 3), 1, None) for n in range(30)] + [
        (make_text(n, int(n < 70)), 0, None) for n in range(30, 300)
    ]
    fitted_model = fit_toxicity(make_dataframe(spark, rows, LABELLED_SCHEMA))
    docs = documents(spark, [make_text(500, 3), make_text(501, 1), make_text(502, 0)])
    assert to_sorted_tuples(drop_toxic(docs, fitted_model, 0.7), "doc_id") == [
        (1,),
        (2,),
    ]


def test_removes_near_duplicates_and_keeps_partially_overlapping_texts(spark):
    rows = [
        (f"{generate_text(0, 40)} {generate_text(n, 60)}", True) for n in range(1, 41)
    ]
    rows += [(f"{generate_text(99, 500)} {n}", False) for n in range(40)]
    df = make_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "content long, text string, toxic boolean",
    )
    assert to_sorted_tuples(_deduplicate_by_band(df).groupBy("toxic").count()) == [
        (False, 1),
        (True, 40),
    ]


def test_drop_toxic_preserves_columns_and_keeps_clean_and_edge_case_documents(
    spark, model
):
    docs = add_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, generate_toxic_text(77), generate_toxic_text(77)]
        ),
        "score",
        "toxic_spans",
    )
    clean_df = drop_toxic(docs, model, 0.7)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df, "doc_id", "score") == [
        (n, "extra") for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert (
        to_sorted_tuples(
            with_toxicity(documents(spark, [None, "", "..."]), model), "score"
        )
        == [(0,)] * 3
    )
    assert drop_toxic(documents(spark, []), model, 0.7).isEmpty()


def test_identical_texts_get_identical_scores_regardless_of_row_position(spark, model):
    scored_df = with_toxicity(
        documents(spark, [generate_toxic_text(n % 7) for n in range(500)]).coalesce(2),
        model,
    )
    assert scored_df.select("text", "score").distinct().count() == 7


def test_empty_training_set_yields_low_toxicity_score(spark):
    fitted_model = fit_toxicity(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert (
        with_toxicity(documents(spark, [generate_toxic_text(1)]), fitted_model)
        .first()
        .score
        < 0.05
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = load_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in predictions_df.groupBy("toxic", "predicted").count().collect()
    }
    assert confusion_matrix[1, 1] > 0.93 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix.get((0, 1), 0) < 0.01 * confusion_matrix[0, 0]
