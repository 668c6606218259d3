import hashlib
import struct
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import bpe, queries
from barloom.llm.vocabulary import Vocabulary
from barloom.sources.tables import load_table
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_tiktoken_encoding,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    long_words = [
        "a" * 255,
        "a" * 100_001,
        " " * 5000 + "x",
        generate_text(2, 9000).replace(" ", ""),
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 200_000), *long_words]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "token_ids", "packed_ids", "decoded"
    )
    encoding = make_tiktoken_encoding(vocabulary)
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    for result_df in (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary),
        bpe.round_trip(docs_df, vocabulary),
    ):
        assert result_df.columns == docs_df.columns
        assert to_sorted_tuples(result_df, "doc_id", "token_ids", "decoded") == expected


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab ", max_size=14), max_size=9),
)
def test_merges_match_tiktoken_for_ties_and_out_of_order_ranks(tokens, texts):
    vocabulary = Vocabulary(
        SINGLE_BYTE_RANKS
        | {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    )
    texts = [*texts, "".join(texts).replace(" ", "") * 40]
    ids = bpe.Codec(bpe.MergeTables(vocabulary)).encode(pa.array(texts))
    assert ids.to_pylist() == [
        make_tiktoken_encoding(vocabulary).encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # "a", "1" and "!" merge with any following byte, so the token ids reveal the pre-tokenization boundaries.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    vocabulary = Vocabulary(
        SINGLE_BYTE_RANKS | {pair: 256 + rank for rank, pair in enumerate(pairs)}
    )
    lines = [f"a{character}\n1{character}\n!{character}\n" for character in characters]
    texts = ["".join(lines[start : start + 500]) for start in range(0, len(lines), 500)]
    ids = bpe.Codec(bpe.MergeTables(vocabulary)).encode(pa.array(texts)).to_pylist()
    expected = map(make_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    assert [
        i
        for i, (actual_ids, expected_ids) in enumerate(zip(ids, expected, strict=True))
        if actual_ids != expected_ids
    ] == []


def test_word_cache_eviction_does_not_change_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 0)
    codec = bpe.Codec(bpe.MergeTables(vocabulary))
    texts = pa.array([generate_text(3, 300)])
    assert codec.encode(texts) == codec.encode(texts)


def test_decode_handles_null_empty_and_invalid_token_ids(spark, vocabulary):
    df = make_dataframe(
        spark,
        [(1, None), (2, []), (3, [0, None]), (4, [0, 10**8])],
        "n long, token_ids array<int>",
    )
    assert to_sorted_tuples(bpe.decode(df, vocabulary), "n", "decoded") == [
        (1, b""),
        (2, b""),
        (3, None),
        (4, None),
    ]
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    corrupted_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert to_sorted_tuples(bpe.round_trip(corrupted_df, vocabulary), "decoded") == [
        ("a\N{REPLACEMENT CHARACTER}b".encode(),)
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_bpe_round_trip_query_matches_tiktoken(spark, data_root, vocabulary):
    data_dir = f"{data_root}/sf0.01"
    encoding = make_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in to_sorted_tuples(
        load_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(queries.bpe_round_trip(spark, data_dir)) == expected
