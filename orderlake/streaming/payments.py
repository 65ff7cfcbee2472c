"""Running revenue per payment method over a stream of payment rows.

A stateful streaming aggregation keeps one exact DECIMAL sum per payment-type text in
Spark's state store (a handful of rows, whatever the data size). In complete mode each
micro-batch hands the whole current table to ``foreachBatch``, which writes it as a new
``batch=<id>`` version; readers take the newest version. Every row counts once, in any
order, and a replayed batch rewrites its own version, so restarts neither lose nor
double any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.money import money_sum, rounded
from orderlake.sources.csv import READ_OPTIONS
from orderlake.sources.schemas import ORDER_PAYMENTS
from orderlake.streaming.sinks import read_latest_batch, start_with_state_partitions, write_batch


def start_payment_type_revenue(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-method revenue current over payment files landing in ``landing_dir``.

    ``state_partitions`` sets how many partitions hold the running sums (fixed at the
    first start of a checkpoint; default: the session's shuffle partitions).
    """
    reader = spark.readStream.schema(ORDER_PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.options(**READ_OPTIONS).csv(landing_dir) if fmt == "csv" else reader.parquet(landing_dir)
    sums = rows.groupBy("payment_type").agg(money_sum("payment_value").alias("revenue_sum"))

    def publish(current: DataFrame, batch_id: int) -> None:
        write_batch(current, table_path, batch_id)

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return start_with_state_partitions(
        spark, state_partitions, lambda: writer.trigger(**(trigger or {"availableNow": True})).start()
    )


def read_payment_type_revenue(spark: SparkSession, table_path: str) -> DataFrame | None:
    """(payment_type, revenue): the newest running totals, rounded half-up."""
    latest = read_latest_batch(spark, table_path)
    if latest is None:
        return None
    return latest.select("payment_type", rounded("revenue_sum").alias("revenue"))
