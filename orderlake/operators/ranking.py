"""Ordered reports: top-k and fully ranked listings with a 1-based ``rank`` column.

``top_k`` sorts with ``orderBy(...).limit(k)``, which Spark runs as a distributed
``TakeOrderedAndProject``: every task keeps its own best ``k`` rows, so only
``k * tasks`` rows ever meet. The rank is then numbered over those ``k`` rows.

``ranked`` numbers every row of its input with one global ordering. Spark does that in
a single task, so use it only for inputs whose size is bounded by their domain rather
than by the data (gold tables keyed by month or payment method, a top-k result).

``tile_scores`` cuts any number of rows into equal parts by value, without such a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows with a 1-based ``rank`` in ``order`` (a small, domain-bounded input)."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``."""
    return ranked(df.orderBy(*order).limit(k), order, rank_col)


def _tile_bounds(df: DataFrame, column: str, tiles: int) -> list:
    """The values at 1/tiles, 2/tiles, ... of the rows in ascending order, NULLs first.

    Rows are counted per value; values are range-partitioned, so a value's position is the
    size of the partitions before its own plus its place within.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("part").agg(F.sum("n").alias("size")).orderBy("part").collect()
    total = sum(r["size"] for r in sizes)
    starts, start = [], 0
    for r in sizes:
        starts.append((r["part"], start))
        start += r["size"]
    starts = df.sparkSession.createDataFrame(starts, "part int, start bigint")
    within = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    positions = ranged.join(starts, "part").withColumn("last", F.col("start") + within)
    cut = F.explode(F.sequence(F.lit(1), F.lit(tiles - 1))).alias("k")
    on_cut = (F.col("k") * total > (F.col("last") - F.col("n")) * tiles) & (F.col("k") * total <= F.col("last") * tiles)
    return [r["value"] for r in positions.select("value", "last", "n", cut).where(on_cut).select("value").collect()]


def tile_scores(df: DataFrame, columns: dict[str, str], tiles: int) -> DataFrame:
    """Add scores from 1 (lowest) to ``tiles``: output name -> column whose value is scored.

    A score is 1 plus the whole part of tiles * (rows with a smaller value) / rows, so equal
    values score alike; NULL is the smallest value. ``df`` is read several times: store it first.
    """
    def score(column: str) -> Column:
        value, result = F.col(column), F.lit(1)
        for bound in _tile_bounds(df, column, tiles):
            above = value.isNotNull() if bound is None else F.coalesce(value > F.lit(bound), F.lit(False))
            result = result + above.cast("int")
        return result

    return df.withColumns({name: score(column) for name, column in columns.items()})
