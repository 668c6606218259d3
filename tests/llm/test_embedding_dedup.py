from itertools import product

import numpy as np
import pytest

from barloom.llm.embedding_dedup import near_duplicate_vectors
from barloom.llm.spherical_caps import CapFilters
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    make_dataframe,
    find_connected_components,
    add_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_brute_force():
    filters = CapFilters(dimensions=50, blocks=3, words=7, height=0.25, codes=1, seed=3)
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((200, 50)))
    codebook = filters.codebook(0)
    directions = np.array([sum(codewords) for codewords in product(*codebook)])
    expected = sorted(zip(*np.nonzero(vectors @ directions.T >= filters.height)))
    assert (
        sorted(zip(*filters.decode(vectors, codebook))) == expected
        and len(expected) > 500
    )


@pytest.mark.parametrize(
    "dimensions, table_size", [(3, 10**3), (64, 10**5), (64, 10**8), (300, 10**6)]
)
def test_recall_at_similarity_threshold_across_table_sizes(dimensions, table_size):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(dimensions, table_size, 0.95, 0.99, seed=0)
    original = normalize_vectors(rng.standard_normal((500, dimensions)) + 2)
    rotated = rotate_vectors(original, 0.95, rng)
    recalled_rows = set()
    for codebook in map(filters.codebook, range(filters.codes)):
        original_buckets, rotated_buckets = (
            set(zip(*filters.decode(vectors, codebook)))
            for vectors in (original, rotated)
        )
        recalled_rows |= {row for row, _ in original_buckets & rotated_buckets}
    assert len(recalled_rows) >= 0.97 * 500


@pytest.mark.parametrize("tile_rows", [512, 16])
def test_link_counts_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(4)
    centres = normalize_vectors(rng.standard_normal((150, 64)))
    dense_cluster = rotate_vectors(centres[[0] * 80], 0.985, rng)
    neighbours = rotate_vectors(centres[:50], 0.97, rng)
    parts = [
        centres,
        dense_cluster,
        neighbours,
        rotate_vectors(neighbours, 0.97, rng),
        rotate_vectors(centres[100:], 0.9499, rng),
        centres[:9] * 3,
    ]
    vectors = np.vstack([*parts, dense_cluster[:5], dense_cluster[:5]])
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    labels = find_connected_components(range(len(vectors)), zip(*adjacency.nonzero()))
    result_df = near_duplicate_vectors(
        make_dataframe(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA),
        tile_rows=tile_rows,
    )
    assert to_sorted_tuples(result_df) == [
        (n, adjacency[n].sum(), labels[n], labels[n] == n) for n in range(len(vectors))
    ]


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [-1.0, -1.0]),
        (23, [5.0]),
    ]
    rows += [(24, [1.0, 1.0, 0.0]), (24, [1.0, 1.0, 0.0]), (25, [1.0, 1.0, -0.0])]
    df = add_conflicting_columns(
        make_dataframe(spark, [*enumerate(invalid_vectors), *rows], EMBEDDING_SCHEMA),
        "content",
        "n_links",
    )
    assert to_sorted_tuples(near_duplicate_vectors(df)) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 2, 24, True),
        (24, 2, 24, True),
        (25, 2, 24, False),
        (None, 2, 20, False),
    ]
    assert near_duplicate_vectors(make_dataframe(spark, [], EMBEDDING_SCHEMA)).isEmpty()
