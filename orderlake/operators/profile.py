"""Profiling operators for any table: nulls, value frequencies, duplicates, cardinality.

Each runs as one Spark aggregation with partial (map-side) aggregation, so a hot value
or a large group of identical rows shrinks before the shuffle. Exact distinct counts
shuffle the distinct values once; ``approx_*`` variants use HyperLogLog sketches,
which merge map-side and shuffle only a few KB per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.schemas import sql_type_name


def _nulls(c: str) -> Column:
    return F.count(F.lit(1)) - F.count(F.col(c))


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: for each (output name -> column), the number of NULLs. 0 on an empty table."""
    return df.agg(*[_nulls(c).alias(name) for name, c in columns.items()])


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is one value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def nulls_by_group(df: DataFrame, group: str, column: str, total_col: str = "total", null_col: str = "nulls") -> DataFrame:
    """Rows and NULLs of ``column`` per value of ``group``."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias(total_col), _nulls(column).alias(null_col))


def row_count(df: DataFrame, name: str = "total_record_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def surplus_key_rows(df: DataFrame, key: str, name: str = "duplicate_order_ids") -> DataFrame:
    """Rows minus distinct non-NULL keys; NULL-key rows count as surplus."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias(name))


def key_completeness(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, total_count, order_count): all rows against rows with a key."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("total_count"),
        F.count(F.col(key)).alias("order_count"),
    )


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row of exact distinct non-NULL counts, one per (output name -> column)."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(name) for name, c in columns.items()])


# HLL sketch size: 2^14 buckets, about 0.8% relative standard error, 8 KB per sketch.
SKETCH_LG_K = 14


def exact_text(df: DataFrame, c: str) -> Column:
    """Text that two values of a column share exactly when they are equal.

    Times count by instant: as text, two instants look alike when clocks are set back.
    """
    if df.schema[c].dataType.simpleString() == "timestamp":
        return F.unix_micros(c).cast("string")
    return F.col(c).cast("string")


def _sketchable(df: DataFrame, c: str) -> Column:
    """The column in a type the HLL sketch accepts; other types by their exact text form.

    The sketch ignores empty text, so text gets a fixed one-character prefix: distinct
    values stay distinct and empty text counts as a value.
    """
    dtype = df.schema[c].dataType.simpleString()
    if dtype in ("int", "bigint"):
        return F.col(c)
    if dtype in ("smallint", "tinyint"):
        return F.col(c).cast("int")
    return F.concat(F.lit("v"), exact_text(df, c))


def approx_distinct(df: DataFrame, c: str, lg_k: int = SKETCH_LG_K) -> Column:
    """HyperLogLog estimate (DOUBLE) of the distinct non-NULL values of column ``c``.

    Uses Spark's DataSketches HLL aggregate: its state is one compact binary sketch per
    group, merged map-side, so profiling many columns at once stays cheap.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k)), F.lit(0)).cast("double")


def approx_distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row of distinct estimates (DOUBLE), one per (output name -> column)."""
    return df.agg(*[approx_distinct(df, c).alias(name) for name, c in columns.items()])


def repeated_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Keys with more than one row, and their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def rows_in_repeated_keys(df: DataFrame, key: str, name: str = "rows_in_repeated_keys") -> DataFrame:
    """Total rows of keys that have more than one row; NULL when no key repeats."""
    return repeated_keys(df, key, "_rows").agg(F.sum("_rows").cast("bigint").alias(name))


def column_profile(df: DataFrame, table_name: str, approximate: bool = False) -> DataFrame:
    """One row per column: table_name, column_name, row_count, null_count and distinct count.

    Exact distinct counts (``distinct_count``) or HyperLogLog sketch estimates
    (``approx_distinct``). All counts of a table come from one aggregation.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if approximate:
            aggs.append(approx_distinct(df, c).alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    distinct_name = "approx_distinct" if approximate else "distinct_count"
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                    F.col(f"_d{i}").alias("_distinct"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("p")
    out = one.select(F.col("_rows"), per_col).select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        (F.col("p._distinct").cast("double") if approximate else F.col("p._distinct").cast("bigint")).alias(distinct_name),
    )
    return out


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, row_count, distinct_rows, duplicate_rows); NULL equals NULL."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


def schema_rows(df: DataFrame, table_name: str) -> list[tuple]:
    """(table_name, ordinal, column_name, data_type, nullable) for each column of ``df``."""
    return [
        (table_name, i + 1, f.name, sql_type_name(f.dataType), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def long_values(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, value): every cell of ``df`` as text, NULL kept as NULL.

    Two cells of a column are equal as text exactly when their values are equal.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), exact_text(df, c).alias("value")) for c in df.columns])
    ).alias("cell")
    return df.select(cells).select(F.lit(table_name).alias("table_name"), "cell.column_name", "cell.value")


def tables_column_profile(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """One row per table and column: row_count, null_count and a distinct count.

    Approximate: one sketch per column, all of a table in one aggregation of its rows.
    Exact: cells are counted per (table, column, value) first -- a hot value or a
    mostly-NULL column collapses map-side -- then per (table, column). Tables with no rows
    are added with zero counts.
    """
    if approximate:
        return union_all([column_profile(df, name, approximate=True) for name, df in tables.items()])
    cells = union_all([long_values(df, name) for name, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    profile = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    spark = next(iter(tables.values())).sparkSession
    all_columns = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string"
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return all_columns.join(profile, ["table_name", "column_name"], "left").select("table_name", "column_name", *counts)
