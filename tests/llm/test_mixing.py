from collections import Counter

import pytest
from pyspark.sql.functions import col, format_string, lit

from barloom.llm.mixing import apply_mix_plan, build_mix_plan, with_copies, word_count
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    make_dataframe,
    add_conflicting_columns,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 500_000]
    counts_df = documents(spark, texts).select(
        "doc_id", word_count("text").alias("words")
    )
    assert to_sorted_tuples(counts_df) == [
        (n, len((text or "").encode().split())) for n, text in enumerate(texts)
    ]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    """With a budget of 1800, "B" and the empty "é" are capped first; "a" is capped only after redistribution."""
    sizes = {"B": 50, "a": 150, "b": 400, "é": 0, None: 600}
    docs = make_dataframe(
        spark,
        [(n, *entry) for n, entry in enumerate(sizes.items())],
        SIZED_DOCUMENT_SCHEMA,
    )
    plan = build_mix_plan(docs, col("size"), (5, 2, 1), budget=1.5, max_rate=2)
    assert to_sorted_tuples(plan, "source", "weight", "target") == [
        ("B", 5, 100),
        ("a", 2, 300),
        ("b", 1, pytest.approx(1400 / 3)),
        ("é", 5, 0),
        (None, 2, pytest.approx(2800 / 3)),
    ]


def test_caps_targets_when_budget_exceeds_total_capacity(spark):
    docs = make_dataframe(
        spark,
        [(1, "a", 10), (2, "b", 30), (3, "c", None), (4, "unlisted", 5)],
        SIZED_DOCUMENT_SCHEMA,
    )
    plan = build_mix_plan(
        docs, col("size"), {"a": 1, "b": 1, "c": 1}, budget=9, max_rate=3
    )
    assert to_sorted_tuples(plan, "source", "target", "rate") == [
        ("a", 30, 3),
        ("b", 90, 3),
        ("c", 0, 0),
        ("unlisted", 0, 0),
    ]


def test_weight_pattern_cycles_across_sources(spark):
    docs = spark.range(3000).select(format_string("s%04d", "id").alias("source"))
    weights = to_sorted_tuples(
        build_mix_plan(docs, lit(1), (5, 2, 1)), "source", "weight"
    )
    assert [weight for _, weight in weights] == [5, 2, 1] * 1000


def test_copies_use_stochastic_rounding_independent_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', 'cold') AS source"
    )
    plan = build_mix_plan(docs, lit(1), {"hot": 3, "cold": 1})
    copies = to_sorted_tuples(with_copies(docs, plan), "doc_id", "source", "copies")
    assert copies == to_sorted_tuples(
        with_copies(docs.repartition(5), plan), "doc_id", "source", "copies"
    )
    assert copies != to_sorted_tuples(
        with_copies(docs, plan, seed=1), "doc_id", "source", "copies"
    )
    counts = Counter(row[1:] for row in copies)
    expected = {
        ("hot", 2): 7500,
        ("hot", 3): 2500,
        ("cold", 0): 12_500,
        ("cold", 1): 7500,
    }
    assert counts == pytest.approx(expected, abs=200)


def test_mixing_preserves_row_values_without_shuffle_or_python_udf(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d e f", None),
        (3, None, "empty"),
    ]
    docs = add_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA), "rate", "copies", "target"
    )
    mixed_df = apply_mix_plan(
        docs, build_mix_plan(docs, word_count("text"), [1], budget=2)
    )
    assert mixed_df.columns == docs.columns
    assert (
        to_sorted_tuples(mixed_df, "doc_id", "rate")
        == [(1, "extra")] * 4 + [(None, "extra")] * 2
    )
    assert "hashpartitioning" not in get_executed_plan(
        mixed_df
    ) and "Python" not in get_executed_plan(mixed_df)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = documents(spark, [])
    assert apply_mix_plan(docs, build_mix_plan(docs, word_count("text"), [1])).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        build_mix_plan(docs, word_count("text"), [1, -1])
