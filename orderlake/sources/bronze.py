"""Bronze landing: raw tables copied unchanged into Parquet with two audit columns.

Each table is checked against its declared schema, read with that schema, given
``ingested_at`` (one time per run) and ``source_file`` (the file each row came from, when
the source lacks that column), and written with ``overwrite`` so a rerun replaces it.
A table that fails its check, its read or its write is reported as ``failed`` and does
not stop the others. The nine landings are independent Spark jobs and run concurrently.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.raw import found_schema, read_raw
from orderlake.sources.schemas import RAW_SCHEMAS, RAW_TABLES, sql_type_name
from orderlake.sources.storage import write_table

BRONZE_REPORT_SCHEMA = "table_name string, rows_written bigint, status string"
SCHEMA_CHECK_SCHEMA = "table_name string, column_name string, declared_type string, found_type string, status string"

log = logging.getLogger(__name__)


def file_name_column() -> Column:
    """Bare name of the file a row was read from (file-based sources only)."""
    return F.col("_metadata.file_name")


def add_audit_columns(df: DataFrame, ingested_at: _dt.datetime, source_file: Column | str | None = None) -> DataFrame:
    """Add ``ingested_at`` (a fixed time) and, unless present, ``source_file``."""
    cols = {"ingested_at": F.lit(ingested_at).cast("timestamp")}
    if "source_file" not in df.columns:
        if source_file is None:
            source_file = file_name_column()
        cols["source_file"] = F.lit(source_file) if isinstance(source_file, str) else source_file
    return df.withColumns(cols)


def compare_schemas(table_name: str, declared: T.StructType, found: T.StructType) -> list[tuple]:
    """Rows of (table, column, declared_type, found_type, status) for two schemas."""
    found_types = {f.name: sql_type_name(f.dataType) for f in found.fields}
    declared_types = {f.name: sql_type_name(f.dataType) for f in declared.fields}
    rows = []
    for name, dtype in declared_types.items():
        got = found_types.get(name)
        status = "missing" if got is None else ("ok" if got == dtype else "mistyped")
        rows.append((table_name, name, dtype, got, status))
    for name, got in found_types.items():
        if name not in declared_types:
            rows.append((table_name, name, None, got, "extra"))
    return rows


def check_source_schemas(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = RAW_TABLES, fmt: str = "parquet"
) -> DataFrame:
    """Compare each raw table's stored schema with its declared schema.

    One row per table and declared or found column; status is ok, missing, extra or
    mistyped. A table that cannot be opened reports all its declared columns missing.
    Only schema metadata is read, never the data.
    """
    rows: list[tuple] = []
    for name in tables:
        try:
            found = found_schema(spark, source_dir, name, fmt)
        except Exception:
            found = T.StructType([])
        rows.extend(compare_schemas(name, RAW_SCHEMAS[name], found))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def _land_one(spark, source_dir, name, bronze_dir, ingested_at, fmt) -> tuple:
    try:
        found = found_schema(spark, source_dir, name, fmt)
        problems = [r for r in compare_schemas(name, RAW_SCHEMAS[name], found) if r[4] != "ok"]
        if problems:
            log.warning("bronze %s: schema differs from the declared one: %s", name, problems)
            return (name, 0, "failed")
        file_column = None if "source_file" in RAW_SCHEMAS[name].names else "source_file"
        df = add_audit_columns(read_raw(spark, source_dir, name, fmt, file_column), ingested_at)
        rows = write_table(df, f"{bronze_dir.rstrip('/')}/{name}")
        log.info("bronze %s: %d rows landed", name, rows)
        return (name, rows, "ok")
    except Exception as exc:
        log.warning("bronze %s: landing failed: %s", name, exc)
        return (name, 0, "failed")


def land_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    tables: tuple[str, ...] = RAW_TABLES,
    fmt: str = "parquet",
    ingested_at: _dt.datetime | None = None,
    parallelism: int = 9,
) -> DataFrame:
    """Land raw tables as bronze tables; return (table_name, rows_written, status)."""
    if ingested_at is None:
        ingested_at = _dt.datetime.now(_dt.timezone.utc)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(_land_one, spark, source_dir, n, bronze_dir, ingested_at, fmt) for n in tables]
        report = [f.result() for f in futures]
    return spark.createDataFrame(report, BRONZE_REPORT_SCHEMA)


def read_bronze(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{bronze_dir.rstrip('/')}/{name}")
