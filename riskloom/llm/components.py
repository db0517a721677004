"""Distributed connected components, computed without collecting the graph to the driver."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.operators.joins import FIELD_BYTES, ROW_BYTES, Lookup, join_lookups
from riskloom.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `edges_df` has two integer columns. Edge direction, duplicate edges, self-loops and edges to null are ignored.

    In each iteration, a node takes its smallest lower-numbered neighbour as its parent. The edge to that parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints (based on Liu and Tarjan,
    2019). This roughly halves all path lengths and never adds an edge. Parents are partially aggregated before the
    shuffle, skewed join keys are salted, and each iteration is materialized to shared storage.
    """
    edges_df = materialize(_orient_edges(edges_df))
    # Coalesce because edges are far smaller than their source texts, and each partition adds overhead per iteration.
    n_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges_df.count() / EDGES_PER_TASK),
    )
    edges_df = edges_df.coalesce(n_partitions)
    while True:
        parents_df = materialize(
            edges_df.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(n_partitions)
        )
        n_bytes = parents_df.count() * (ROW_BYTES + 2 * FIELD_BYTES)
        lookups = [
            Lookup(parents_df, "node", n_bytes),
            Lookup(parents_df.toDF("root", "above"), "root", n_bytes),
        ]
        is_parent_edge = col("root") == col("parent")
        updated_df = join_lookups(edges_df, lookups).select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("above", "root").alias("root"),
            (is_parent_edge & col("above").isNull()).alias("settled"),
        )
        updated_df = materialize(updated_df.distinct().coalesce(n_partitions))
        if updated_df.filter("NOT settled").isEmpty():
            return updated_df.drop("settled")
        edges_df = _orient_edges(updated_df.drop("settled"))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    valid_edges_df = edges_df.toDF("one", "other").filter("one != other")
    return valid_edges_df.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
