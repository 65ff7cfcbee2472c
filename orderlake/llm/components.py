"""Connected components of a graph whose edges are a distributed table.

Each round first links every node's larger neighbours, then its smaller ones, to the
smallest node around it. The edges become stars around the smallest node of each
component after a few rounds (at most about log2(n)**2). Nodes with very many
neighbours are reduced with partial aggregation and joined on a plain key, which
Spark's adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.sources.storage import new_run_dir


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    linked = both.join(least, "node").where("other > node")
    return linked.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high")
    moved = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` that isn't the smallest of its component.

    ``edges`` has two integer columns, whatever their names; direction, repeats, loops
    and rows with a NULL don't matter. ``component`` is the smallest node that can be
    reached. No edges give no rows. Each round is a table in the shared folder.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    edges = edges.toDF("a", "b").where("a <> b")
    edges = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before, number = None, 0
    while True:
        state = Observation()
        observed = edges.observe(state, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("high", "low") % 1_000_000_007).alias("sum"))
        observed.write.parquet(f"{folder}/{number}")
        edges = spark.read.schema(edges.schema).parquet(f"{folder}/{number}")
        after = state.get
        if after == before or not after["n"]:
            return edges.toDF("node", "component")
        before, number = after, number + 1
        edges = _link_smaller(_link_larger(edges))
