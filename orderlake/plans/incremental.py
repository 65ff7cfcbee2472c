"""Incremental upkeep of the order-based gold tables after new drops reach silver.

Revenue and order counts add up, so gold is kept as sums: every merge (``plans.merge``)
adds one folder, ``batch=<number>``, that holds the change of each date, month and state
that its orders touch. An order that enters counts once; one that is replaced is taken off
again. Other groups aren't read or written, and nothing looks at the orders already there.
The gold tables are the sums over all batches and equal a full rebuild. A rerun of a batch
replaces its folder.

An order's payments and shopper must be in place when the order is merged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import as_money, rounded
from orderlake.functions.timestamps import utc_date, utc_month
from orderlake.plans.gold import average_from_parts
from orderlake.plans.merge import merge_drops, read_changes, read_drop_batch, write_drop_batches
from orderlake.plans.orders import enrich_orders
from orderlake.sources.raw import RawTables
from orderlake.sources.storage import new_run_dir, write_table

GROUPS = ("order_date", "purchase_month", "customer_state")


def order_sums(changes: DataFrame) -> DataFrame:
    """Orders, paid orders and payments that enriched order changes add to each group.

    One row per date, month and state found, and one for everything; ``grouped_by`` names
    the column that is the row's key (NULL: everything).
    """
    sign = F.col("change")
    amount = as_money("total_payment_value")
    keyed = changes.select(
        utc_date("order_purchase_timestamp").alias("order_date"),
        utc_month("order_purchase_timestamp").alias("purchase_month"),
        "customer_state",
        sign.alias("orders"),
        F.when(amount.isNotNull(), sign).otherwise(0).alias("paid_orders"),
        F.when(sign > 0, amount).otherwise(-amount).alias("payment_sum"),
    )
    grouped_by = F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS])
    return keyed.groupingSets([[c] for c in GROUPS] + [[]], *GROUPS).agg(
        grouped_by.alias("grouped_by"),
        F.sum("orders").alias("orders"),
        F.sum("paid_orders").alias("paid_orders"),
        as_money(F.sum("payment_sum")).alias("payment_sum"),
    )


def _totals(sums: DataFrame, key: str) -> DataFrame:
    """Totals per key over all batches, without groups that have lost all their orders."""
    totals = sums.where(F.col("grouped_by") == key).groupBy(key).agg(
        F.sum("orders").alias("orders"), F.sum("paid_orders").alias("paid"), F.sum("payment_sum").alias("payment_sum")
    )
    return totals.where("orders > 0")


def gold_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The order-based gold tables, by name."""
    revenue = F.when(F.col("paid") > 0, rounded("payment_sum")).alias("total_revenue")
    everything = sums.where(F.col("grouped_by").isNull()).agg(
        F.sum("payment_sum").alias("payment_sum"), F.sum("paid_orders").alias("paid_orders")
    )
    return {
        "daily_revenue": _totals(sums, "order_date").select("order_date", revenue),
        "revenue_per_state": _totals(sums, "customer_state").select("customer_state", revenue),
        "monthly_order_volume": _totals(sums, "purchase_month").select(
            "purchase_month", F.col("orders").alias("order_volume_per_month")
        ),
        "average_order_value": average_from_parts(everything),
    }


def refresh_order_gold(
    spark: SparkSession, orders_path: str, batch: int, shoppers: DataFrame, payments: DataFrame, gold_path: str
) -> int:
    """Add what a merged batch changed to gold; return the number of groups touched."""
    merged = read_changes(spark, orders_path).where((F.col("batch") == batch) & F.col("rejection_reason").isNull())
    enriched = enrich_orders(merged, shoppers, payments, extra=("change",))
    return write_table(order_sums(enriched), f"{gold_path}/batch={batch}")


def incremental_gold_refresh(spark: SparkSession, source_dir: str, cutoff: _dt.datetime | None = None) -> DataFrame:
    """Build gold on the drops received before ``cutoff``, then refresh it with the rest.

    A drop belongs to the first load when all its rows were received before the cutoff
    (default 2018-01-01 UTC). Returns the final daily_revenue table.
    """
    if cutoff is None:
        cutoff = _dt.datetime(2018, 1, 1, tzinfo=_dt.timezone.utc)
    raw = RawTables(spark, source_dir)
    run = new_run_dir(spark, "incremental_gold_refresh")
    load = F.when(F.col("drop_end") < F.lit(cutoff).cast("timestamp"), 1).otherwise(2)
    write_drop_batches(raw.shop_orders, load, f"{run}/drops")
    for batch in (1, 2):
        merge_drops(spark, read_drop_batch(spark, f"{run}/drops", batch), f"{run}/orders", batch)
        refresh_order_gold(spark, f"{run}/orders", batch, raw.shoppers, raw.order_payments, f"{run}/gold")
    return gold_from_sums(spark.read.parquet(f"{run}/gold"))["daily_revenue"]
