"""Streaming jobs survive a stop and restart and end equal to the batch tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

from conftest import normalized_rows
from orderlake.plans import gold, orders
from orderlake.sources.schemas import ORDER_PAYMENTS, SHOP_ORDERS
from orderlake.sources.storage import new_run_dir
from orderlake.streaming import orders as order_streams
from orderlake.streaming import paid_orders as match_streams
from orderlake.streaming import payments as payment_streams

T0 = dt.datetime(2018, 1, 1, 8, 0, 0)


def _row(oid, status, purchase, line, hours, file="d.csv"):
    delivered = "2018-01-20 10:00:00" if status == "delivered" else None
    return (oid, "c1", status, purchase, None, None, delivered, "2018-02-01 00:00:00", file, line,
            T0 + dt.timedelta(hours=hours))


def _land(spark, rows, schema, landing, index):
    """Write one drop file into the landing folder (the file source takes files oldest first)."""
    staging = f"{landing}_staging/{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    local = landing.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    (src,) = glob.glob(os.path.join(staging.replace("file:", ""), "part-*.parquet"))
    target = os.path.join(local, f"drop-{index:03d}.parquet")
    shutil.copyfile(src, target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


def test_order_cleaning_stream_restarts_and_matches_batch(spark):
    run = new_run_dir(spark, "test_stream_orders")
    first = [_row("a", "delivered", "2018-01-01 09:00:00", 2, 1), _row("b", "lost", "2018-01-01 10:00:00", 3, 2),
             _row("a", "canceled", "2018-01-01 09:00:00", 4, 3), _row(None, "created", "2018-01-01 11:00:00", 5, 3)]
    # A late row of a seen id, a repeat, and a new order purchased months earlier.
    second = [_row("a", "shipped", "2018-01-01 09:00:00", 2, 30, "e.csv"), _row("c", "created", "2017-10-03 12:00:00", 3, 31, "e.csv"),
              _row("c", "created", "2017-10-03 12:00:00", 3, 31, "e.csv"), _row("d", "delivered", "bad", 4, 32, "e.csv")]
    payments = spark.createDataFrame(
        [("a", 1, "v", 1, Decimal("10.00")), ("c", 1, "v", 1, Decimal("2.50")), ("c", 2, "v", 1, Decimal("2.50"))],
        ORDER_PAYMENTS,
    )
    totals = orders.payment_totals_exact(payments)

    def start():
        return order_streams.start_order_cleaning(spark, f"{run}/landing", f"{run}/out", f"{run}/ckpt", totals)

    _land(spark, first, SHOP_ORDERS, f"{run}/landing", 0)
    start().awaitTermination()
    _land(spark, second, SHOP_ORDERS, f"{run}/landing", 1)
    start().awaitTermination()
    start().awaitTermination()  # a restart with nothing new changes nothing

    raw = spark.createDataFrame(first + second, SHOP_ORDERS)
    expected_clean = orders.clean_orders(raw)
    got_clean = order_streams.read_cleaned(spark, f"{run}/out")
    assert normalized_rows(got_clean.collect()) == normalized_rows(expected_clean.collect())
    got_q = order_streams.read_quarantine(spark, f"{run}/out")
    assert normalized_rows(got_q.collect()) == normalized_rows(orders.quarantine_orders(raw).collect())
    enriched = orders.enrich_orders(expected_clean, spark.createDataFrame([], "customer_id string, "
                                    "customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
                                    "customer_state string"), payments)
    daily = order_streams.read_daily_revenue(spark, f"{run}/out")
    assert normalized_rows(daily.collect()) == normalized_rows(gold.daily_revenue(enriched).collect())
    monthly = order_streams.read_monthly_volume(spark, f"{run}/out")
    assert normalized_rows(monthly.collect()) == normalized_rows(gold.monthly_order_volume(enriched).collect())


def test_payment_revenue_stream_counts_every_row_once(spark):
    run = new_run_dir(spark, "test_stream_payments")
    part1 = [("a", 1, "boleto", 1, Decimal("1.005")), ("a", 1, "boleto", 1, Decimal("1.005")), ("b", 1, None, 1, None)]
    part2 = [("c", 1, " boleto", 1, Decimal("3.00")), ("d", 1, "boleto", 1, Decimal("0.99"))]

    def start():
        return payment_streams.start_payment_type_revenue(spark, f"{run}/landing", f"{run}/rev", f"{run}/ckpt")

    _land(spark, part1, ORDER_PAYMENTS, f"{run}/landing", 0)
    start().awaitTermination()
    _land(spark, part2, ORDER_PAYMENTS, f"{run}/landing", 1)
    start().awaitTermination()
    got = payment_streams.read_payment_type_revenue(spark, f"{run}/rev")
    expected = gold.revenue_per_payment_type(spark.createDataFrame(part1 + part2, ORDER_PAYMENTS))
    assert normalized_rows(got.collect()) == normalized_rows(expected.collect())


def test_payments_meet_their_orders_in_any_order(spark):
    run = new_run_dir(spark, "test_stream_paid")
    early = [("a", 1, "v", 1, Decimal("1.00")), ("b", 1, None, 1, None), ("b", 1, None, 1, None), ("lost", 1, "v", 1, Decimal("2.00"))]
    late = [("a", 2, "v", 1, Decimal("3.00")), ("unknown", 1, "v", 1, Decimal("4.00")), (None, 1, "v", 1, Decimal("5.00"))]
    first = [_row("a", "created", "2018-01-01 09:00:00", 2, 1)]
    second = [_row("a", "delivered", "2018-01-01 09:00:00", 2, 9, "e.csv"), _row("b", "shipped", None, 3, 9, "e.csv"), _row("lost", "lost", None, 4, 9, "e.csv")]

    def match():
        match_streams.start_paid_orders(spark, f"{run}/out", f"{run}/payments", f"{run}/paid", f"{run}/paid_ckpt").awaitTermination()

    def clean():
        order_streams.start_order_cleaning(spark, f"{run}/orders", f"{run}/out", f"{run}/ckpt").awaitTermination()

    _land(spark, early, ORDER_PAYMENTS, f"{run}/payments", 0)
    match()  # no order has been cleaned yet
    for number, orders_landed in enumerate((first, second)):
        _land(spark, orders_landed, SHOP_ORDERS, f"{run}/orders", number)
        clean()
        match()
    _land(spark, late, ORDER_PAYMENTS, f"{run}/payments", 1)
    match()
    match()
    found = spark.read.parquet(f"{run}/paid").select("order_id", "order_status", "payment_sequential", "payment_value").collect()
    assert normalized_rows(found) == normalized_rows(
        [("a", "created", 1, 1.0), ("a", "created", 2, 3.0), ("b", "shipped", 1, None), ("b", "shipped", 1, None)]
    )
