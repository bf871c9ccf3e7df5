import random

import pyarrow as pa
import pytest

from shelfmart.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tests.comparing import to_sorted_rows


def brute_force_components(edges):
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return sorted(
        (n, min(nodes), len(nodes))
        for nodes in components
        if len(nodes) > 1
        for n in nodes
    )


def make_shuffled_chain(length):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), length)
    return list(zip(nodes, nodes[1:]))


def make_sparse_graph_with_hub():
    rng = random.Random(2)
    random_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    return [
        *random_edges,
        *random_edges[:20],
        (7, 7),
        (999, 999),
        *[(500, n) for n in range(501, 700)],
    ]


@pytest.mark.parametrize(
    "edges",
    [[], make_shuffled_chain(300), make_sparse_graph_with_hub()],
    ids=["empty", "chain", "mixed"],
)
def test_components_match_brute_force(spark, edges):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    edge_table = pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges], schema)
    graph = spark.createDataFrame(edge_table)
    assert to_sorted_rows(
        connected_components(graph, "node")
    ) == brute_force_components(edges)


def test_long_chain_converges_to_single_component(spark):
    chain = spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    components = connected_components(chain, "node").groupBy("lowest", "size").count()
    assert to_sorted_rows(components) == [(0, 100_001, 100_001)]


def test_shared_value_builds_star_edges_instead_of_all_pairs(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 600, 'shared', NULL) AS value")
    assert to_sorted_rows(build_edges_by_shared_value(df, "id", ["value"])) == [
        (n, 0) for n in range(1, 600)
    ]
