"""Apply order drop files to the silver orders as upserts that can be stopped and rerun.

A drop is the set of raw order rows that came in one file (``source_file``). Of all rows
that share an order id, the first to arrive is kept, whichever drop brings it: a new id
enters, a row that arrived before the one kept replaces it, and any other row changes
nothing. The result is that of cleaning the whole table at once.

The silver orders are a log of changes. Each merge writes one folder, ``batch=<number>``,
with the rows that it adds (``change`` 1) and those that they replace (``change`` -1). It
looks only at the batches before its own, so running it again writes the same folder again,
and what a stopped run left behind is replaced. History is never rewritten. Consumers
such as gold tables read a batch's folder as their feed of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.rules import order_rules
from orderlake.operators.quality import accepted, rejected, tag_by_rules
from orderlake.plans.orders import (
    ARRIVAL_ORDER, ORDER_COLUMNS, ORDER_TIME_COLUMNS, dedup_orders, parse_order_times,
)
from orderlake.sources.raw import RawTables
from orderlake.sources.schemas import SHOP_ORDERS
from orderlake.sources.storage import new_run_dir, path_exists, write_table

_TAGGED = (*ORDER_COLUMNS, "rejection_reason")

CHANGES_SCHEMA = T.StructType(
    [T.StructField(f.name, T.TimestampType() if f.name in ORDER_TIME_COLUMNS else f.dataType) for f in SHOP_ORDERS]
    + [T.StructField("rejection_reason", T.StringType()), T.StructField("batch", T.IntegerType()),
       T.StructField("change", T.IntegerType())]
)


def read_changes(spark: SparkSession, orders_path: str) -> DataFrame:
    """Every row that a merge added or replaced, with its batch."""
    if not path_exists(spark, orders_path):
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return spark.read.schema(CHANGES_SCHEMA).parquet(orders_path)


def _kept(changes: DataFrame) -> DataFrame:
    """The rows that no later merge replaced; those replaced are few."""
    replaced = changes.where("change = -1").select("order_id", "source_file", "source_line")
    return changes.where("change = 1").join(replaced, replaced.columns, "left_anti").select(*_TAGGED)


def read_cleaned(spark: SparkSession, orders_path: str) -> DataFrame:
    """The cleaned orders after all merges."""
    return accepted(_kept(read_changes(spark, orders_path)))


def read_quarantined(spark: SparkSession, orders_path: str) -> DataFrame:
    """The rejected orders after all merges, with the reason."""
    return rejected(_kept(read_changes(spark, orders_path)))


def merge_drops(spark: SparkSession, drops: DataFrame, orders_path: str, batch: int) -> int:
    """Merge the raw rows of one or more drops as ``batch``; return the number of changes.

    Batch numbers must rise from merge to merge; a rerun takes its old number. Only history
    rows whose id the drops carry are joined: Spark broadcasts the ids of a small merge.
    """
    arrived = tag_by_rules(parse_order_times(dedup_orders(drops)), order_rules()).checkpoint()
    history = _kept(read_changes(spark, orders_path).where(F.col("batch") < batch))
    present = history.join(arrived.select("order_id"), "order_id", "left_semi")
    old = present.select("order_id", F.struct(*_TAGGED, F.lit(-1).alias("change")).alias("old"))
    new = arrived.select("order_id", F.struct(*_TAGGED, F.lit(1).alias("change")).alias("new"))

    def arrival(row: str) -> Column:
        return F.struct(*[F.col(f"{row}.{c}").alias(c) for c in ARRIVAL_ORDER])

    changed = new.join(old, "order_id", "left").where(F.col("old").isNull() | (arrival("new") < arrival("old")))
    rows = changed.select(F.explode(F.array_compact(F.array("new", "old"))).alias("row")).select("row.*")
    return write_table(rows, f"{orders_path}/batch={batch}", partition_by=["change"])


def write_drop_batches(orders: DataFrame, batch: Column, path: str) -> list[int]:
    """Store raw rows by the batch that merges their drop; return the batch numbers in order.

    ``batch`` is an expression over ``drop_start`` and ``drop_end``: when the drop's first
    and last rows were received.
    """
    schedule = orders.groupBy(F.col("source_file").alias("_file")).agg(
        F.min("received_at").alias("drop_start"), F.max("received_at").alias("drop_end")
    ).select("_file", F.coalesce(batch, F.lit(0)).alias("drop_batch"))
    landed = orders.join(schedule, F.col("source_file").eqNullSafe(F.col("_file"))).drop("_file")
    if not write_table(landed, path, partition_by=["drop_batch"]):
        return []
    stored = orders.sparkSession.read.parquet(path)
    return sorted(r.drop_batch for r in stored.select("drop_batch").distinct().collect())


def read_drop_batch(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """The raw order rows stored for one batch; none when it has no drops."""
    stored = T.StructType([*SHOP_ORDERS, T.StructField("drop_batch", T.IntegerType())])
    return spark.read.schema(stored).parquet(path).where(F.col("drop_batch") == batch)


def merge_order_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill silver by merging all drops, then replay the last ones.

    The drops of a year are merged together, which gives the same tables as one at a time.
    The replay changes nothing. Returns the final cleaned orders.
    """
    run = new_run_dir(spark, "merge_order_drops")
    orders = RawTables(spark, source_dir).shop_orders
    years = write_drop_batches(orders, F.year("drop_start"), f"{run}/drops")
    for batch, year in enumerate(years + years[-1:], start=1):
        merge_drops(spark, read_drop_batch(spark, f"{run}/drops", year), f"{run}/orders", batch)
    return read_cleaned(spark, f"{run}/orders")
