import random
import re
from itertools import accumulate, combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    group_fingerprints,
    with_simhash,
)
from barloom.sources.tables import load_table
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dataframe,
    find_connected_components,
    add_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_brute_force(fingerprints: list[int], max_distance: int) -> list[int]:
    ids = range(len(fingerprints))
    labels = find_connected_components(
        ids,
        (
            (a, b)
            for a, b in combinations(ids, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )
    return [labels[i] for i in ids]


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(1, 9)),
        generate_text(0, 70_000),
    ]
    actual = to_sorted_tuples(
        with_simhash(add_conflicting_columns(documents(spark, texts), "fingerprint")),
        "doc_id",
        "fingerprint",
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_simhash(text) for text in texts
    ]


@settings(deadline=None)
@given(st.integers(0, 5), st.data())
def test_near_duplicates_share_a_key_with_chain_within_budgets(distance, data):
    ring = Pigeonring(distance, data.draw(st.integers(1, 2 * distance + 1)))
    diff_mask = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=distance))
    )

    def is_within_budgets(start: int) -> bool:
        prefix_distances = accumulate(
            (diff_mask & mask).bit_count() for mask in ring.chain(start)
        )
        return all(
            bits <= budget for bits, budget in zip(prefix_distances, ring.budgets())
        )

    assert any(
        diff_mask & mask == 0 and is_within_budgets(start)
        for start, mask in ring.keys()
    )


def test_chain_length_grows_with_fingerprint_count():
    rings = [Pigeonring.sized_for(count, 4) for count in (10**3, 10**5, 10**8, 10**11)]
    assert [(ring.chain_length, len(ring.keys())) for ring in rings] == [
        (2, 9),
        (4, 18),
        (6, 45),
        (8, 126),
    ]


@pytest.mark.parametrize(
    "distance, chain_length, tile_rows",
    [(4, None, 512), (4, 8, 7), (2, 3, 16), (0, None, 512)],
)
def test_groups_match_brute_force_across_chain_lengths_and_tile_sizes(
    spark, distance, chain_length, tile_rows
):
    rng, fingerprints = random.Random(2), [0, 0, 2**64 - 1, 2**63]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    fingerprints += [fingerprints[-1] ^ rng.getrandbits(20) for _ in range(150)]
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    df = make_dataframe(spark, signed_rows, "doc_id long, fingerprint long")
    groups_df = group_fingerprints(df, distance, chain_length, tile_rows)
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == list(
        enumerate(cluster_by_brute_force(fingerprints, distance))
    )


def test_simhash_groups_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ids, texts = zip(
        *to_sorted_tuples(load_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    expected = [
        (n, f"{value:016x}", ids[label])
        for n, value, label in zip(
            ids, fingerprints, cluster_by_brute_force(fingerprints, 4)
        )
    ]
    assert to_sorted_tuples(queries.simhash_groups(spark, data_dir)) == expected


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = generate_text(1, 5000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (5, long_text),
        (None, long_text),
        (7, None),
        (8, " "),
        (9, "x"),
        (9, "x"),
    ]
    rows += [(None, "y"), (None, "Y"), (5, "another text under a repeated id")]
    docs = add_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "fingerprint",
        "component_id",
        "stays",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "stays") == [
        (doc_id, "extra") for doc_id in (3, 5, 7, 9, None)
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
