"""Synthetic documents and helpers for the corpus tests."""

import random

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.llm.vocabulary import Vocabulary
from barloom.sources.tables import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " leading and trailing ",
    "ÄÖÜ İstanbul straße\u00a0no\u2003break 漢字かな 😀👩‍👩‍👧 e\u0301",
    "nul\x00byte and\x1cseparators\x85here",
    "it's they'll 12345 ...!!! <|endoftext|>\n\n\n  indented\r\n",
    "same " * 40,
]


def generate_text(seed: int, num_words: int, kinds: int = 3000) -> str:
    """Generate synthetic text with Zipf-like word frequencies. ``kinds`` bounds the vocabulary size."""
    rng = random.Random(seed)
    word_ids = (int(kinds ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(
            "bdgklmnprs"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
        )
        for word_id in word_ids
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    columns = create_literal_table(spark, [], schema).columns
    return create_literal_table(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_dataframe(
        spark,
        [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with the value "extra" whose names collide with the operators' internal columns."""
    default_names = (
        "_fields",
        "_entry",
        "_salt",
        "_piece",
        "row",
        "count",
        "node",
        "a.b",
    )
    return df.withColumns(
        {name: lit("extra") for name in (*default_names, *extra_names)}
    )


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(nodes: list, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    labels = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
