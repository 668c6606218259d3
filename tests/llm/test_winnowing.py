import re

import pytest
import xxhash
from pyspark.sql.functions import col

from barloom.llm.winnowing import (
    CHARACTER,
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    shared_ngrams,
    with_fingerprint,
)
from tests.compare import records, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (64 - bits)) % 2**64


def winnow(tokens: list[str], ngram_size: int, window_size: int) -> list[dict]:
    """Compute a reference fingerprint with one rolling hash update per token and a full scan of each window."""
    token_hashes = [xxhash.xxh64_intdigest(token, 42) for token in tokens]
    rolling_hash = 0
    hashes = []
    token_hashes += [0] * (ngram_size - len(token_hashes)) if token_hashes else []
    for i, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (
                rotate_left(token_hashes[i - ngram_size], ngram_size)
                if i >= ngram_size
                else 0
            )
        )
        if i >= ngram_size - 1:
            hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(len(hashes) - window_size + 1, 1))
    )
    selected_positions = {
        min(window, key=lambda i: (hashes[i], -i)) for window in windows if window
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected_positions)]


@pytest.mark.parametrize("scheme", [Winnowing(), Winnowing(1, 1), Winnowing(2, 3)])
def test_fingerprints_match_reference_winnowing(spark, scheme):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n, kinds=4) for n in range(1, 40)),
        generate_text(1, 30_000),
        generate_text(1, 30_000),
    ]
    actual = to_sorted_tuples(
        with_fingerprint(documents(spark, texts), scheme=scheme),
        "doc_id",
        "fingerprint",
    )
    tokenized_texts = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) for text in texts
    ]
    assert actual == [
        (doc_id, winnow(tokens, scheme.gram, scheme.window))
        for doc_id, tokens in enumerate(tokenized_texts)
    ]


def test_character_mode_ignores_whitespace_and_punctuation(spark):
    scheme = Winnowing(4, 3, CHARACTER)
    (row,) = records(
        with_fingerprint(documents(spark, ["A do run, run RUN 漢字!"]), scheme=scheme)
    )
    assert row["fingerprint"] == winnow(list("adorunrunrun漢字"), 4, 3)


def test_locates_shared_passages_at_guarantee_threshold(spark):
    scheme, pairs = Winnowing(), []
    for n in range(60):
        passage = [f"p{n}x{k}" for k in range(scheme.gram + scheme.window - 1)]
        left, right = (
            [f"{side}{k}" for k in range(size)]
            for side, size in [("l", n), ("r", 2 * n + 3)]
        )
        pairs.append(
            (n, " ".join(left + passage + left), " ".join(right + passage + right))
        )
    pairs_df = make_dataframe(spark, pairs, "n long, left string, right string")
    shared_ngrams_col = shared_ngrams(
        scheme.fingerprint("left"), scheme.fingerprint("right")
    )
    for n, ngrams in pairs_df.select("n", shared_ngrams_col).collect():
        assert {ngram.right_position - ngram.left_position for ngram in ngrams} == {
            n + 3
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 2000)
    pairs = [
        (text, text.upper()),
        (text, text[: len(text) // 2]),
        (text, generate_text(2, 2000)),
        (text, ""),
        (None, " "),
    ]
    pairs_df = make_dataframe(spark, pairs, "left string, right string")
    scores = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(*map(Winnowing().fingerprint, pairs_df.columns))
        ).collect()
    ]
    assert scores == [1, pytest.approx(0.5, abs=0.05), pytest.approx(0, abs=0.01), 0, 1]


def test_fingerprinting_preserves_columns_without_shuffle_or_python_udf(spark):
    docs = add_conflicting_columns(
        documents(spark, ["a b c", None]).repartition(1).cache(), "fingerprint"
    )
    fingerprinted_df = with_fingerprint(docs)
    assert fingerprinted_df.columns == docs.columns
    assert not re.search("Python|hashpartitioning", get_executed_plan(fingerprinted_df))
    first, second = (
        row[0]
        for row in fingerprinted_df.orderBy("doc_id")
        .select(format_fingerprint(col("fingerprint")))
        .collect()
    )
    assert re.fullmatch("[0-9A-F]+@0", first) and second == ""
    assert with_fingerprint(documents(spark, [])).isEmpty()
