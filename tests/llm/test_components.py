"""Tests for connected components within and across partitions."""

from itertools import pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmend.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tests.llm.corpus import least_reachable
from tests.support import make_dataframe


def expected_root_mapping(edges):
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if node != root}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_edges_link_each_node_to_component_minimum(edges):
    result = build_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T).to_pydict()
    assert dict(zip(result["node"], result["parent"])) == expected_root_mapping(edges)


def test_merges_chains_and_hubs_across_partitions(spark):
    shuffled = Random(1).sample(range(150), 150)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(200, 300)),
        (7, 7),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(hub, spoke) for hub in (1000, 2000) for spoke in range(1001, 1060)]
    result_df = connected_components(
        make_dataframe(spark, EDGE_SCHEMA, edges).repartition(4), 100
    )
    assert sorted(result_df.collect()) == sorted(expected_root_mapping(edges).items())
