"""Structured Streaming over order drops: bronze landing, cleaning and order gold upkeep.

Bronze landing (``start_bronze_orders``) appends every raw row with the time its
micro-batch landed. The Parquet file sink and the checkpoint make it exactly-once: a
restart resumes from the last committed batch, losing and repeating nothing.

Cleaning (``start_order_cleaning``) handles each order id once, by its first-arrived
row. A stateful streaming aggregation keyed by ``order_id`` keeps, per id, its first
row in arrival order (the minimum of (received_at, source_file, source_line, ...)) and
the trigger times of the first and of the latest micro-batch that carried the id. In
update mode each batch emits the ids it touched; an id is new exactly when its first
and latest batch are this one, and only new ids go on, so later rows of a seen id,
however late, change nothing. Everything runs in the JVM; the state holds one row per
order id (use the RocksDB state store provider for large id sets). Time parsing and
the cleaning rules then run in ``foreachBatch``, which writes:

* ``cleaned`` and ``quarantine``: the accepted and rejected first rows;
* ``daily_deltas``: per purchase date, the number of accepted orders and the sum of
  their payment totals (joined to precomputed per-order payment totals).

The current daily revenue and monthly volume are folds of the deltas (a late order
simply adds to its own, older date; months are the dates' months). Each batch's outputs go to ``batch=<id>`` folders
that a replay rewrites, so restarts never double count. Over a stream that delivers
rows in arrival order the final tables equal the batch cleaning and gold tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.money import money_sum, rounded
from orderlake.functions.rules import order_rules
from orderlake.functions.timestamps import utc_date
from orderlake.operators.quality import accepted, rejected, tag_by_rules
from orderlake.plans.orders import ARRIVAL_ORDER, ORDER_COLUMNS, parse_order_times
from orderlake.sources.csv import READ_OPTIONS
from orderlake.sources.schemas import SHOP_ORDERS
from orderlake.streaming.sinks import read_batches, start_with_state_partitions, write_batch


def read_drops(spark: SparkSession, landing_dir: str, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """A stream of raw order rows from drop files landing in ``landing_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SHOP_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(**READ_OPTIONS).csv(landing_dir)
    return reader.parquet(landing_dir)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_bronze_orders(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append landing drop rows to the bronze orders table, with ``ingested_at``."""
    rows = read_drops(spark, landing_dir, fmt, max_files_per_trigger).withColumn("ingested_at", F.current_timestamp())
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return _trigger(writer, trigger).start(bronze_path)


def first_seen_state(rows: DataFrame) -> DataFrame:
    """Streaming aggregation per order id: first row and first/latest batch trigger time.

    Run it in ``update`` mode; ``new_orders`` keeps the ids seen for the first time.
    """
    rest = [c for c in ORDER_COLUMNS if c not in ARRIVAL_ORDER and c != "order_id"]
    keyed = rows.select(*ORDER_COLUMNS).where(F.col("order_id").isNotNull()).withColumn(
        "_batch_at", F.current_timestamp()
    )
    return keyed.groupBy("order_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, *rest)).alias("_first"),
        F.min("_batch_at").alias("_first_batch_at"),
        F.max("_batch_at").alias("_latest_batch_at"),
    )


def new_orders(touched: DataFrame) -> DataFrame:
    """From one batch of ``first_seen_state`` updates: the first rows of ids new in it."""
    return touched.where(F.col("_first_batch_at") == F.col("_latest_batch_at")).select(
        "order_id", *[F.col(f"_first.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"]
    ).select(*ORDER_COLUMNS)


class OrderStreamTables:
    """Folder layout of the cleaning stream's outputs under one root."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.cleaned = f"{root}/cleaned_orders"
        self.quarantine = f"{root}/quarantine_orders"
        self.daily_deltas = f"{root}/daily_order_deltas"


def _process_batch(tables: OrderStreamTables, payment_totals: DataFrame | None):
    def run(touched: DataFrame, batch_id: int) -> None:
        tagged = tag_by_rules(parse_order_times(new_orders(touched)), order_rules()).persist()
        try:
            kept = accepted(tagged)
            write_batch(kept, tables.cleaned, batch_id)
            write_batch(rejected(tagged), tables.quarantine, batch_id)
            orders = kept.select("order_id", "order_purchase_timestamp")
            if payment_totals is not None:
                # Only the totals of this batch's orders; Spark sizes the (cached) batch
                # side at run time to pick a broadcast or a shuffle join.
                totals = payment_totals.join(orders.select("order_id"), "order_id", "left_semi")
                orders = orders.join(totals, "order_id", "left")
            else:
                orders = orders.withColumn("total_payment_value", F.lit(None).cast("decimal(32,2)"))
            deltas = orders.groupBy(utc_date("order_purchase_timestamp").alias("order_date")).agg(
                F.count(F.lit(1)).alias("orders"), money_sum("total_payment_value").alias("revenue_sum")
            )
            write_batch(deltas, tables.daily_deltas, batch_id)
        finally:
            tagged.unpersist()

    return run


def start_order_cleaning(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_path: str,
    payment_totals: DataFrame | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Clean drops as they land; keep cleaned, quarantine and order gold deltas current.

    ``payment_totals`` (order_id, total_payment_value) should be a stored table, e.g.
    the written result of ``plans.orders.payment_totals_exact``; without it no daily
    revenue deltas are kept. ``state_partitions`` sets how many partitions hold the
    remembered order ids (fixed at the first start of a checkpoint; default: the
    session's shuffle partitions).
    """
    tables = OrderStreamTables(out_dir)
    state = first_seen_state(read_drops(spark, landing_dir, fmt, max_files_per_trigger))
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(_process_batch(tables, payment_totals))
    return start_with_state_partitions(spark, state_partitions, lambda: _trigger(writer, trigger).start())


def read_cleaned(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_batches(spark, OrderStreamTables(out_dir).cleaned)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_batches(spark, OrderStreamTables(out_dir).quarantine)


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """(order_date, total_revenue) folded from the daily deltas."""
    deltas = read_batches(spark, OrderStreamTables(out_dir).daily_deltas)
    if deltas is None:
        return None
    return deltas.groupBy("order_date").agg(rounded(F.sum("revenue_sum")).alias("total_revenue"))


def read_monthly_volume(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """(purchase_month, order_volume_per_month) folded from the daily deltas."""
    deltas = read_batches(spark, OrderStreamTables(out_dir).daily_deltas)
    if deltas is None:
        return None
    return deltas.groupBy(F.date_format("order_date", "yyyy-MM").alias("purchase_month")).agg(
        F.sum("orders").cast("bigint").alias("order_volume_per_month")
    )
