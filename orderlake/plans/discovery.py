"""What the raw tables tell about themselves: how they join, their keys, and how values spread."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import discovery, distributions
from orderlake.operators.profile import union_all
from orderlake.sources.raw import RawTables
from orderlake.sources.schemas import RAW_SCHEMAS, RAW_TABLES, sql_type_name

MAX_ORPHAN_PERCENT = 5
MIN_PERCENT = 1


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, source_dir)
    return {name: raw.table(name) for name in RAW_TABLES}


def foreign_key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column pairs of the raw tables where at most 5 % of the child's rows lack a parent value."""
    return discovery.column_references(_raw_tables(spark, source_dir), MAX_ORPHAN_PERCENT)


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimal keys of each raw table, and the minimal column sets that determine a column.

    Tables are searched at the same time, as most of a search is small jobs in a row. They run in
    a session of their own that deletes each job's shuffle files when the job ends, as together
    they would take many times the room of the tables.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    tables = _raw_tables(session, source_dir)
    with ThreadPoolExecutor(len(tables)) as pool:
        found = pool.map(lambda name: discovery.column_dependencies(session, tables[name]), tables)
        rows = [(name, ", ".join(columns), determined) for name, sets in zip(tables, found, strict=True) for columns, determined in sets]
    return spark.createDataFrame(rows, "table_name string, determinant string, determined_column string")


def column_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range and approximate quantiles of every numeric column of the raw tables."""
    return union_all([distributions.column_quantiles(df, name) for name, df in _raw_tables(spark, source_dir).items()])


def frequent_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that at least 1 % of the rows of a raw column have."""
    tables = _raw_tables(spark, source_dir)
    with ThreadPoolExecutor(len(tables)) as pool:
        return union_all(list(pool.map(lambda name: distributions.frequent_values(tables[name], name, MIN_PERCENT), tables)))


def _cells_sql(value: str) -> str:
    """Every column's non-NULL values with their rows; ``value`` is an expression over {c}."""
    return "\n  UNION ALL ".join(
        f"SELECT '{t}' AS t, '{f.name}' AS c, '{sql_type_name(f.dataType).replace('bigint', 'int')}' AS kind, "
        f"{value.format(c=f.name)} AS v, count(*) AS n FROM {t} WHERE {f.name} IS NOT NULL GROUP BY ALL"
        for t, schema in RAW_SCHEMAS.items()
        for f in schema
    )


FOREIGN_KEYS_SQL = f"""
WITH cells AS ({_cells_sql("CAST({c} AS VARCHAR)")}),
parents AS (SELECT DISTINCT t, c, kind FROM cells)
SELECT a.t AS child_table, a.c AS child_column, p.t AS parent_table, p.c AS parent_column,
       CAST(sum(a.n) AS BIGINT) AS child_rows,
       CAST(coalesce(sum(a.n) FILTER (WHERE b.v IS NULL), 0) AS BIGINT) AS orphan_rows
FROM cells a JOIN parents p ON a.kind = p.kind AND (a.t, a.c) <> (p.t, p.c)
LEFT JOIN cells b ON b.t = p.t AND b.c = p.c AND b.v = a.v
GROUP BY ALL
HAVING coalesce(sum(a.n) FILTER (WHERE b.v IS NULL), 0) * 100 <= {MAX_ORPHAN_PERCENT} * sum(a.n)
"""

FREQUENT_VALUES_SQL = f"""
WITH cells AS ({_cells_sql("CAST({c} AS VARCHAR)")}),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY t, c) AS share, sum(n) OVER (PARTITION BY t, c) AS total FROM cells)
SELECT t AS table_name, c AS column_name,
       CASE WHEN kind = 'timestamp' THEN regexp_replace(v, '[+]00$', '') ELSE v END AS value,
       n AS value_rows, share AS value_share
FROM shares WHERE n * 100 >= {MIN_PERCENT} * total
"""
