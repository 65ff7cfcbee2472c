"""Payments matched to cleaned orders while both arrive, whichever comes first.

Orders come from the output of ``streaming.orders.start_order_cleaning``, which has one row per
order whatever later snapshots say. Payments come as drop files. A stream-stream join remembers
the rows of both sides; as a match may come any time later, none of them expires. Each match is
appended once: the file sink and the checkpoint see to that over stops and restarts. Use the
RocksDB state store provider where the remembered rows outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.csv import READ_OPTIONS
from orderlake.sources.schemas import ORDER_PAYMENTS
from orderlake.streaming.orders import OrderStreamTables
from orderlake.streaming.sinks import BATCH_COLUMN, start_with_state_partitions

CLEANED = "order_id string, order_status string, order_purchase_timestamp timestamp"


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment whose order is there, with the order's status and purchase time.

    An order counts once, even if a restarted cleaning stream wrote its row again.
    """
    known = orders.select("order_id", "order_status", "order_purchase_timestamp").dropDuplicates(["order_id"])
    details = [c for c in payments.columns if c != "order_id"]
    return known.join(payments.where("order_id is not null"), "order_id").select(*known.columns, *details)


def start_paid_orders(
    spark: SparkSession,
    cleaning_dir: str,
    payments_dir: str,
    table_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each payment to ``table_path`` once its order is cleaned.

    ``cleaning_dir`` is the output folder of the cleaning stream, which may run at the same time
    and need not have started yet. ``state_partitions`` sets how many partitions hold the remembered
    rows (fixed at a checkpoint's first start; default: the session's shuffle partitions).
    """
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    # A pattern, as the folder of the first batch may not be there yet.
    orders = spark.readStream.schema(CLEANED).options(**limit).parquet(f"{OrderStreamTables(cleaning_dir).cleaned}/{BATCH_COLUMN}=*")
    reader = spark.readStream.schema(ORDER_PAYMENTS).options(**limit)
    payments = reader.options(**READ_OPTIONS).csv(payments_dir) if fmt == "csv" else reader.parquet(payments_dir)
    writer = match_payments(orders, payments).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return start_with_state_partitions(
        spark, state_partitions, lambda: writer.trigger(**(trigger or {"availableNow": True})).start(table_path)
    )
