"""How the values of a column are distributed: quantiles and frequent values, by mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.profile import exact_text

FRACTIONS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Twice as exact as the promised error in rank, 0.5 %.
ACCURACY = 400


def column_quantiles(df: DataFrame, table_name: str) -> DataFrame:
    """``value_count``, ``minimum``, ``p05`` ... ``p95`` and ``maximum`` of every numeric column.

    Quantiles are values of the column, at most 0.5 % off in rank; NaN is above any number.
    Columns without values have NULL for all but the count. One aggregation over the table: each
    task sums a column up in a sketch of a few KB.
    """
    numeric = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    if not numeric:
        return df.sparkSession.createDataFrame([], QUANTILES)

    def summary(c: str) -> Column:
        value = F.col(c).cast("double")
        # Sketches can't order NaN, so it counts as infinite there; the numbers tell both apart.
        finite = F.when(F.isnan(value), F.lit(math.inf)).otherwise(value)
        found = F.percentile_approx(finite, list(FRACTIONS.values()), ACCURACY)
        n, numbers = F.count(value), F.count(F.when(~F.isnan(value), value))
        quantiles = [
            F.when((found[k] == math.inf) & (numbers < q * n), F.lit(math.nan)).otherwise(found[k]).alias(name)
            for k, (name, q) in enumerate(FRACTIONS.items())
        ]
        return F.struct(F.lit(c).alias("column_name"), n.alias("value_count"), F.min(value).alias("minimum"), *quantiles, F.max(value).alias("maximum"))

    found = df.agg(F.array(*map(summary, numeric)).alias("found")).select(F.inline("found"))
    return found.select(F.lit(table_name).alias("table_name"), "*")


QUANTILES = ", ".join(["table_name string, column_name string, value_count bigint", *[f"{c} double" for c in ("minimum", *FRACTIONS, "maximum")]])


def _shifted(number: Column) -> Column:
    """A number such as ``-1.25E7`` without its exponent."""
    digits, power = F.split_part(number, F.lit("E"), F.lit(1)), F.split_part(number, F.lit("E"), F.lit(2)).cast("int")
    bare = F.regexp_replace(digits, r"-|\.0$|\.", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), bare)
    padded = F.rpad(bare, F.greatest(power + 2, F.length(bare)), F.lit("0"))
    large = F.concat(F.substr(padded, F.lit(1), power + 1), F.lit("."), F.substr(padded, power + 2))
    return F.concat(F.when(digits.startswith("-"), "-").otherwise(""), F.when(power < 0, small).otherwise(large))


def plain_text(key: Column, kind: T.DataType) -> Column:
    """The ``exact_text`` of a value for readers: no exponents, and times in UTC."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(key.contains("E"), _shifted(key)).otherwise(key)
    if isinstance(kind, T.TimestampType):
        seconds = key.cast("decimal(20,0)") / 1_000_000
        return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast("string")
    return key


def frequent_values(df: DataFrame, table_name: str, min_percent: int = 1) -> DataFrame:
    """Every value that at least ``min_percent`` percent of a column's non-NULL rows have.

    Returns ``table_name``, ``column_name``, ``value`` (as text), ``value_rows`` and
    ``value_share``, both exact. A first pass keeps a frequent-items sketch of each column, whose
    error is far below the limit, so that it misses no such value. A second pass counts only the
    values found, so the many rare ones are never shuffled. Columns without values have no rows.
    """
    most = 130 // min_percent
    # The sketch may be off by 3.5 / tracked of the rows: at most a tenth of the limit.
    tracked = 3500 // min_percent
    keys = [F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f.name) for f in df.schema]
    columns = df.select(*[k.alias(f"c{i}") for i, k in enumerate(keys)])
    names = columns.columns
    sketches = [F.expr(f"approx_top_k(xxhash64({c}), {most}, {tracked}) FILTER (WHERE {c} IS NOT NULL)").alias(c) for c in names]
    found = columns.agg(*sketches, *[F.count(c).alias(f"rows_{c}") for c in names]).first()

    cells = []
    for i, c in enumerate(names):
        likely = [item["item"] for item in found[c] or ()]
        value = F.when(F.xxhash64(c).isin(likely), exact_text(columns, c)) if likely else F.lit(None).cast("string")
        cells.append(F.struct(F.lit(i).alias("column"), value.alias("key")))
    counted = columns.select(F.inline(F.array(*cells))).where("key is not null").groupBy("column", "key").agg(F.count(F.lit(1)).alias("value_rows"))

    of_column = F.array(*[F.lit(found[f"rows_{c}"]) for c in names])
    text = F.coalesce(*[F.when(F.col("column") == i, plain_text(F.col("key"), f.dataType)) for i, f in enumerate(df.schema)])
    frequent = counted.withColumn("rows", F.get(of_column, F.col("column"))).where(F.col("value_rows") * 100 >= F.col("rows") * min_percent)
    return frequent.select(
        F.lit(table_name).alias("table_name"),
        F.get(F.array(*map(F.lit, df.columns)), F.col("column")).alias("column_name"),
        text.alias("value"),
        "value_rows",
        (F.col("value_rows") / F.col("rows")).alias("value_share"),
    )
