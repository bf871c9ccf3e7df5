"""Connected components for duplicate graphs, which are mostly stars centred on the minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.staging import stage_to_parquet
from shelfmart.operators.components import connected_components
from shelfmart.operators.joins import lookup

_CONTRACTIONS = 4


def find_min_reachable_nodes(
    edges: DataFrame, max_contractions: int = _CONTRACTIONS
) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its minimum reachable node, `lowest`, if smaller.

    Each contraction follows every node's minimum lower neighbour for up to two hops, merges the
    node there, and recurses on the remaining edges. Star graphs collapse in one contraction. Edges
    left after `max_contractions` fall back to the general algorithm, which takes a logarithmic
    number of passes on any graph.
    """
    edges = (
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    edges = stage_to_parquet(edges)
    if edges.isEmpty():
        return edges.toDF("node", "lowest").limit(0)
    if not max_contractions:
        return connected_components(edges, "node").where("lowest < node").drop("size")

    min_neighbours = edges.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("lowest")
    )
    mapping = stage_to_parquet(relabel_column(min_neighbours, "lowest", min_neighbours))
    contracted_edges = relabel_column(relabel_column(edges, "a", mapping), "b", mapping)
    return compose_mappings(
        mapping, find_min_reachable_nodes(contracted_edges, max_contractions - 1)
    )


def compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the `node` to `lowest` mapping equivalent to applying `first` and then `second`."""
    combined = relabel_column(first, "lowest", second).unionByName(second)
    return stage_to_parquet(
        combined.groupBy("node").agg(F.min("lowest").alias("lowest"))
    )


def relabel_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply a `node` to `lowest` mapping to `column`, leaving unmatched values unchanged."""
    joined = lookup(
        df, mapping.selectExpr("node AS _node", "lowest AS _lowest"), {column: "_node"}
    )
    return joined.withColumn(column, F.coalesce("_lowest", column)).drop("_lowest")
