"""Idempotent per-micro-batch tables for ``foreachBatch`` sinks.

Each micro-batch writes its rows under ``<table>/batch=<id>`` with ``overwrite``. When
a query restarts and replays an uncommitted batch, the replay rewrites the same folder
with the same rows, so every batch lands exactly once however often it runs. Readers
see the union of all batch folders (``read_batches``) or the newest one
(``read_latest_batch``) for tables that each batch writes whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.storage import path_exists, write_table

BATCH_COLUMN = "batch"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> int:
    """Write (or rewrite) one micro-batch's rows of ``table``; return the row count."""
    return write_table(df, batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All batches of ``table`` without the batch column; None before the first batch."""
    if not path_exists(spark, table):
        return None
    return spark.read.parquet(table).drop(BATCH_COLUMN)


def read_latest_batch(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest batch of a table that every batch rewrites whole."""
    if not path_exists(spark, table):
        return None
    all_batches = spark.read.parquet(table)
    latest = all_batches.agg(F.max(BATCH_COLUMN).alias("m")).first()["m"]
    if latest is None:
        return None
    return spark.read.parquet(batch_path(table, latest))


def start_with_state_partitions(spark: SparkSession, state_partitions: int | None, start):
    """Call ``start()`` (which starts a streaming query) with a given state partition count.

    A stateful stream keeps its state in ``spark.sql.shuffle.partitions`` partitions,
    fixed in its checkpoint at the first start. The setting is applied only while the
    query starts (the query keeps its own copy of the session settings) and the
    session's previous value is restored right after.
    """
    if not state_partitions:
        return start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, before)
