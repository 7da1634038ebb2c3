"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path. Each step is an aggregation and a
join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import materialize


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component and the component's size.

    `nodes` has one column of distinct node ids, and `input_edges` has two columns of node ids.
    The result has the columns `node`, `component` and `component_size`.
    """
    pairs = input_edges.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = materialize(
        pairs.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        ).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))

    sizes = edges.groupBy(F.col("parent").alias("component")).agg(
        F.count("*").alias("children")
    )
    labelled = (
        nodes.toDF("node")
        .join(edges, "node", "left")
        .withColumn("component", F.coalesce("parent", "node"))
    )
    return join_skewed(labelled, sizes, ["component"], "left").select(
        "node", "component", (F.zeroifnull("children") + 1).alias("component_size")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent (its smaller endpoint) with that parent's smallest parent, if any."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return join_skewed(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_skewed(edges, min_parents, ["node"])
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()
