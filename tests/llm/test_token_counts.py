import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from barloom.llm import queries
from barloom.llm.token_counts import ALLOCATION_RULES, count_by_field, count_by_section
from barloom.llm.vocabulary import OffsetTokenizer
from barloom.sources.tables import load_table
from tests.compare import records, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_tiktoken_encoding,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, spans array<struct<name string, start int, end int>>"
)


def reference_token_counts(
    encoding, text: str, boundaries: list[int], rule: str
) -> list[float]:
    byte_to_char_offset = [
        offset for offset, character in enumerate(text) for _ in character.encode()
    ]
    counts, byte_offset = [0.0] * (len(boundaries) + 1), 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        segments = [
            sum(boundary <= offset for boundary in boundaries)
            for offset in sorted(
                set(byte_to_char_offset[byte_offset : byte_offset + len(token)])
            )
        ]
        byte_offset += len(token)
        assigned_segments = {
            "first": segments[:1],
            "majority": [Counter(segments).most_common(1)[0][0]],
            "proportional": segments,
        }[rule]
        for segment in assigned_segments:
            counts[segment] += 1 / len(assigned_segments)
    return counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_rule_matches_reference_counts(spark, vocabulary, rule):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS * 8, generate_text(1, 30_000)]
    boundaries = [
        sorted(rng.randint(0, len(text or "")) for _ in range(8)) for text in texts
    ]
    spans = [
        [("s", start, end) for start, end in zip(offsets[::2], offsets[1::2])]
        for offsets in boundaries
    ]
    docs = make_dataframe(
        spark, list(zip(range(len(texts)), texts, spans)), SECTIONED_DOCUMENT_SCHEMA
    )
    encoding = make_tiktoken_encoding(vocabulary)
    results = records(count_by_section(docs, vocabulary, col("spans"), rule))
    assert (
        len(results) == len(texts)
        and sum(row["crossing_tokens"] for row in results) > 50
    )
    for row in results:
        expected = reference_token_counts(
            encoding, row["text"] or "", boundaries[row["doc_id"]], rule
        )
        assert [section["tokens"] for section in row["sections"]] == pytest.approx(
            expected[1::2]
        )
        assert (row["outside_tokens"], row["n_tokens"]) == pytest.approx(
            (sum(expected[::2]), sum(expected))
        )


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    df = add_conflicting_columns(
        make_dataframe(
            spark, [("hel", None, "lo world")], "a string, b string, c string"
        ),
        "sections",
    )
    (row,) = records(
        count_by_field(
            df.withColumn("a", lit(" hel")), vocabulary, ["a", "b", "c"], separator=""
        )
    )
    assert (row["n_tokens"], row["crossing_tokens"], row["a.b"]) == (2, 1, "extra")
    assert [tuple(section.values()) for section in row["sections"]] == [
        ("a", 0, 4, 1),
        ("b", 4, 4, 0),
        ("c", 4, 12, 1),
    ]


def test_malformed_spans_are_sorted_clipped_or_dropped(spark, vocabulary):
    spans = [
        ("late", 4, 99),
        ("open", None, 3),
        None,
        ("early", -5, 6),
        ("backwards", 3, 1),
    ]
    docs = make_dataframe(
        spark,
        [(1, "one two three", spans), (2, "one", None)],
        SECTIONED_DOCUMENT_SCHEMA,
    )
    first, second = records(
        count_by_section(docs, vocabulary, col("spans")).orderBy("doc_id")
    )
    normalized_spans = [tuple(section.values())[:3] for section in first["sections"]]
    assert normalized_spans == [("early", 0, 6), ("backwards", 6, 6), ("late", 6, 13)]
    assert (second["sections"], second["outside_tokens"]) == ([], 1)
    assert count_by_section(documents(spark, []), vocabulary).isEmpty()


def test_encodes_long_whitespace_runs(vocabulary):
    tokenizer = OffsetTokenizer(vocabulary)
    text = "a" + " \n" * 60_000 + " b" + "\n" * 110_000
    assert tokenizer.encode(text).ids.tolist() == make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary(text)
    assert tokenizer.encode(" " * 2_000_000 + "x").ends[-1] == 2_000_001


def test_paragraph_token_counts_sum_to_document_total(spark, data_root, vocabulary):
    data_dir = f"{data_root}/sf0.001"
    encoding = make_tiktoken_encoding(vocabulary)
    texts = dict(
        to_sorted_tuples(load_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    results = records(queries.paragraph_token_counts(spark, data_dir))
    assert len(results) == len(texts)
    for row in results:
        total = (
            sum(section["tokens"] for section in row["sections"])
            + row["outside_tokens"]
        )
        assert (
            row["n_tokens"]
            == total
            == len(encoding.encode_ordinary(texts[row["doc_id"]]))
        )
