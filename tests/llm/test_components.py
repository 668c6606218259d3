import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm.components import component_roots, local_component_roots
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_dataframe, find_connected_components


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_component_roots_match_reference_implementation(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(local_component_roots(30, left, right).tolist())
    ) == find_connected_components(range(30), edges)


def test_merges_long_path_and_star_components_across_tasks(spark):
    nodes = random.Random(1).sample(range(-5000, 5000), 500)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:400]),
    ]
    edges += [*zip(nodes[400::2], nodes[401::2])] * 2
    roots_df = component_roots(
        make_dataframe(spark, edges, "a long, b long"), edges_per_task=120
    )
    assert to_sorted_tuples(roots_df) == sorted(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_empty_edge_list_returns_no_roots(spark):
    assert component_roots(make_dataframe(spark, [], "a long, b long")).isEmpty()
