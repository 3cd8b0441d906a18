"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, lit

from flightspark.operators.joins import lookup_join
from flightspark.sources.folders import StagingArea


def find_connected_components(
    input_edges: DataFrame, staging: StagingArea
) -> DataFrame:
    """Map each `node` to the smallest node in its component, as `root`. The roots themselves are omitted.

    `input_edges` (`left`, `right`) should already be materialized. Edges are directed toward their smaller endpoint.
    In each iteration, both endpoints of an edge look up the smallest node they point to. The edge is redirected to
    the smaller of the two, and the larger is linked to it as well. This halves paths and merges branches until every
    component is a star. Minima are computed by aggregation, so high-degree nodes are not a bottleneck.
    """
    edges = input_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = edges.filter(col("node") != col("root")).withColumn("moved", lit(True))
    while not edges.filter("moved").isEmpty():
        min_roots = edges.groupBy("node").agg(F.min("root"))
        joined_df = lookup_join(
            lookup_join(edges, min_roots.toDF("node", "own"), ["node"]),
            min_roots.toDF("root", "next"),
            ["root"],
        )
        node_parent = col("own")
        root_parent = coalesce("next", "root")
        low = least(node_parent, root_parent)
        high = greatest(node_parent, root_parent)
        updated_edges = joined_df.select(
            explode(array("node", high)).alias("node"),
            low.alias("root"),
            (low != col("root")).alias("moved"),
        )
        grouped_edges = updated_edges.filter(col("node") != col("root")).groupBy(
            "node", "root"
        )
        edges = staging.stage(grouped_edges.agg(F.max("moved").alias("moved")))
    return edges.drop("moved")


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its root, leaving ids that are not in `roots` unchanged."""
    joined_df = lookup_join(df, roots.toDF(column, "_root"), [column])
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")
