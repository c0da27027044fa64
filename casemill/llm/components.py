"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from casemill.operators.joins import spread_join
from casemill.sources.store import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), given undirected edges (node, root).

    Roots themselves get no output row. Each step is materialized to shared storage to truncate the
    lineage. To limit skew, high-degree nodes are aggregated before the shuffle and salted in the joins.
    """
    oriented_edges = input_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its minimum root."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = spread_join(edges, _min_root_per_node(edges), ["node"], "left")
    return with_min_root.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    with_min_root = spread_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return with_min_root.select(
        "node", coalesce("least", "root").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has a root of its own."""
    endpoints = edges.select("node", lit(True).alias("has_root")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("has_root") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
