"""Connected components for grouping transitively linked records.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). In each iteration, every node merges into the node with the lowest
hash among itself and its neighbors. The graph shrinks by a constant fraction per iteration
regardless of topology, so the iteration count is logarithmic and total work is linear in the edges.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.joins import lookup
from shelfmart.sources.warehouse import Warehouse


def build_edges_by_shared_value(
    df: DataFrame, id_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) connecting all IDs with the same non-null values in `match_cols`.

    Each ID is linked only to the minimum ID in its group, so a group of n yields n - 1 edges.
    """
    hubs = (
        df.groupBy(*match_cols)
        .agg(F.min(id_col).alias("b"), F.max(id_col).alias("_highest"))
        .where("b < _highest")
        .drop("_highest")
    )
    edges = lookup(
        df.select(*match_cols, F.col(id_col).alias("a")),
        hubs,
        match_cols,
        on_miss="drop",
    )
    return edges.select("a", "b").where("a <> b")


def connected_components(edges: DataFrame, id_col: str) -> DataFrame:
    """Compute the connected components of an edge list with columns `a` and `b`.

    Returns one row per node (`id_col`) with its component's minimum node ID (`lowest`) and `size`.
    """
    # Write tables instead of checkpointing: a checkpoint retains its plan's size estimate, which
    # every join multiplies. After a dozen iterations Spark spends minutes just computing it.
    warehouse = Warehouse(edges.sparkSession)
    mappings = []
    for seed in count():
        graph = warehouse.store("graph", _to_undirected(edges))
        if mappings and graph.isEmpty():
            break
        mappings.append(warehouse.store("merges", _choose_representatives(graph, seed)))
        edges = _contract_edges(graph, mappings[-1])

    roots = mappings.pop()
    for mapping in reversed(mappings):
        root_lookup = roots.withColumnRenamed("merged_into", "_root")
        roots = lookup(mapping, root_lookup, {"merged_into": "node"}).select(
            "node", F.coalesce("_root", "merged_into").alias("merged_into")
        )
    roots = warehouse.store("roots", roots)
    component_stats = roots.groupBy("merged_into").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    nodes = lookup(roots, component_stats, "merged_into")
    return nodes.select(F.col("node").alias(id_col), "lowest", "size")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    symmetric_edges = graph.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    min_neighbors = symmetric_edges.groupBy("a").agg(
        F.min_by("b", hash_node("b")).alias("b")
    )
    representative = F.when(hash_node("b") < hash_node("a"), F.col("b")).otherwise(
        F.col("a")
    )
    mapping = min_neighbors.select(
        F.col("a").alias("node"), representative.alias("merged_into")
    )
    # One step of pointer jumping halves the iterations needed for a long chain.
    two_hop = lookup(
        mapping.withColumnRenamed("merged_into", "via"), mapping, {"via": "node"}
    )
    return two_hop.drop("via")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            lookup(edges, mapping, {endpoint: "node"})
            .drop(endpoint)
            .withColumnRenamed("merged_into", endpoint)
        )
    return edges
