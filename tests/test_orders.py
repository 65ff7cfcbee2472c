"""Cleaning, enrichment and the order-level joins on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows
from orderlake.operators.joins import left_join_on_key
from orderlake.plans import gold, orders
from orderlake.sources.schemas import ORDER_LINES, ORDER_PAYMENTS, SHOP_ORDERS, SHOPPERS

T0 = dt.datetime(2018, 1, 1, 12, 0, 0)


def _order(oid, status, delivered="2018-01-09 10:00:00", purchase="2018-01-05 10:00:00", file="f1.csv", line=2,
           received=T0, customer="c1"):
    return (oid, customer, status, purchase, "2018-01-05 11:00:00", "2018-01-06 10:00:00", delivered,
            "2018-01-15 00:00:00", file, line, received)


def test_first_arrival_wins_and_invalid_first_row_is_quarantined(spark):
    rows = [
        _order("a", "lost", line=2, received=T0),
        _order("a", "shipped", line=3, received=T0 + dt.timedelta(hours=1)),
        # A later snapshot that landed earlier than the original wins.
        _order("b", "delivered", line=4, received=T0 + dt.timedelta(days=2)),
        _order("b", "canceled", file="f2.csv", line=2, received=T0 + dt.timedelta(days=1)),
        # Whole-row repeat: one row kept.
        _order("c", "delivered", line=5),
        _order("c", "delivered", line=5),
        _order(None, "delivered", line=6),
        # Ties on time are broken by file, then line.
        _order("d", "created", file="f9.csv", line=1),
        _order("d", "approved", file="f1.csv", line=9),
    ]
    raw = spark.createDataFrame(rows, SHOP_ORDERS)
    tagged = {r.order_id: (r.order_status, r.rejection_reason) for r in orders.tag_orders(raw).collect()}
    assert tagged == {
        "a": ("lost", "invalid_status"),
        "b": ("canceled", None),
        "c": ("delivered", None),
        "d": ("approved", None),
    }
    acct = orders.clean_row_accounting(raw).first().asDict()
    assert acct == {"rows_read": 9, "null_key_rows": 1, "duplicate_rows": 4, "quarantined_rows": 1, "cleaned_rows": 3}


def test_clean_row_accounting_on_empty_table(spark):
    raw = spark.createDataFrame([], SHOP_ORDERS)
    assert orders.clean_row_accounting(raw).first().asDict() == {
        "rows_read": 0, "null_key_rows": 0, "duplicate_rows": 0, "quarantined_rows": 0, "cleaned_rows": 0
    }


def test_enrichment_keeps_unknown_customers_and_unpaid_orders(spark):
    raw = spark.createDataFrame(
        [_order("o1", "delivered", customer="c1"), _order("o2", "canceled", customer="nobody"),
         _order("o3", "shipped", customer="c1")],
        SHOP_ORDERS,
    )
    shoppers = spark.createDataFrame([("c1", "p1", "01037", "city", "ab")], SHOPPERS)
    payments = spark.createDataFrame(
        [("o1", 1, "voucher", 1, Decimal("10.00")), ("o1", 2, "boleto", 1, Decimal("20.00")),
         ("o2", 1, "boleto", 1, None), ("zz", 1, "boleto", 1, Decimal("5.00"))],
        ORDER_PAYMENTS,
    )
    enriched = orders.enrich_orders(orders.clean_orders(raw), shoppers, payments)
    got = {r.order_id: (r.customer_id, r.customer_unique_id, r.customer_state, r.total_payment_value)
           for r in enriched.collect()}
    assert got == {"o1": ("c1", "p1", "ab", 30.0), "o2": (None, None, None, None), "o3": ("c1", "p1", "ab", None)}
    assert gold.average_order_value(enriched).first().average_order_value == 30.0


def test_average_skips_unpaid_and_is_null_without_orders(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (None,)], "total_payment_value double")
    assert gold.average_order_value(df).first().average_order_value == 15.0
    empty = spark.createDataFrame([], "total_payment_value double")
    rows = gold.average_order_value(empty).collect()
    assert len(rows) == 1 and rows[0].average_order_value is None


def test_fanout_and_reconciliation_example(spark):
    raw = spark.createDataFrame([_order("o1", "delivered")], SHOP_ORDERS)
    payments = spark.createDataFrame(
        [("o1", 1, "voucher", 1, Decimal("10.00")), ("o1", 2, "boleto", 1, Decimal("20.00"))], ORDER_PAYMENTS
    )
    lines = spark.createDataFrame(
        [("o1", i, "p", "s", "2018-01-01 00:00:00", Decimal("9.00"), Decimal("1.00")) for i in (1, 2, 3)],
        ORDER_LINES,
    )
    fan = orders.payment_item_fanout(raw, payments, lines).first()
    rec = orders.payment_item_reconciliation(raw, payments, lines).first()
    assert (fan.total_payment, fan.total_items) == (90.0, 60.0)
    assert (rec.total_payment, rec.total_items) == (30.0, 30.0)


def test_fanout_matches_brute_force_join(spark):
    """The factor formula equals summing over the materialised three-way join."""
    raw = spark.createDataFrame(
        [_order("o1", "delivered"), _order("o1", "delivered", line=3), _order("o2", "created"),
         _order(None, "created"), _order("o3", "created")],
        SHOP_ORDERS,
    )
    payments = spark.createDataFrame(
        [("o1", 1, "v", 1, Decimal("1.50")), ("o1", 1, "v", 1, Decimal("1.50")), ("o2", 1, "v", 1, None),
         (None, 1, "v", 1, Decimal("7.00"))],
        ORDER_PAYMENTS,
    )
    lines = spark.createDataFrame(
        [("o1", 1, "p", "s", "x", Decimal("2.00"), Decimal("0.10")), ("o1", 2, "p", "s", "x", Decimal("3.00"), None),
         ("o3", 1, "p", "s", "x", Decimal("4.00"), Decimal("0.00")), (None, 1, "p", "s", "x", Decimal("1"), Decimal("1"))],
        ORDER_LINES,
    )
    brute = (
        raw.alias("o").join(payments.alias("p"), F.col("o.order_id") == F.col("p.order_id"), "left")
        .join(lines.alias("i"), F.col("o.order_id") == F.col("i.order_id"), "left")
        .groupBy(F.col("o.order_id").alias("order_id"))
        .agg(F.sum("p.payment_value").cast("double").alias("total_payment"),
             F.sum(F.col("i.price") + F.col("i.freight_value")).cast("double").alias("total_items"))
    )
    assert normalized_rows(orders.payment_item_fanout(raw, payments, lines).collect()) == normalized_rows(
        brute.collect()
    )


@pytest.fixture
def skewed_join_settings(spark):
    """Shuffle joins whose partitions count as skewed at a few KB."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_left_join_spreads_null_and_heavy_keys(spark, skewed_join_settings):
    """Rows without a key and those of one heavy key are joined by several tasks."""
    n = F.col("id")
    key = F.when(n % 3 == 0, None).when(n % 3 == 1, F.lit("heavy")).otherwise(F.concat(F.lit("k"), (n % 5000).cast("string")))
    left = spark.range(0, 60_000, 1, 8).select(key.alias("k"), n.alias("v"))
    right = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"), F.col("id").alias("w"))
    right = right.unionByName(spark.createDataFrame([("heavy", -1), (None, -2)], "k string, w bigint"))
    plain = left.join(right, "k", "left")
    joined = left_join_on_key(left, right, "k")
    assert joined.columns == plain.columns
    assert normalized_rows(joined.collect()) == normalized_rows(plain.collect())

    def tasks(condition):
        return joined.withColumn("p", F.spark_partition_id()).where(condition).select("p").toPandas()["p"].nunique()

    assert tasks("k is null") > 1
    assert tasks("k = 'heavy'") > 1


def test_items_with_category_keeps_every_line(spark):
    lines = spark.createDataFrame(
        [("o1", 1, "p1", "s", "x", Decimal("10.00"), None), ("o1", 1, "p1", "s", "x", Decimal("10.00"), None),
         ("o2", 1, "p2", "s", "x", None, Decimal("1.00")), ("o3", 1, "unknown", "s", "x", Decimal("5"), Decimal("1")),
         ("o4", 1, "p3", "s", "x", Decimal("2"), Decimal("2"))],
        ORDER_LINES,
    )
    products = spark.createDataFrame(
        [("p1", "cat_a", None, None, None, None, None, None, None), ("p2", None, None, None, None, None, None, None, None),
         ("p3", "cat_untranslated", None, None, None, None, None, None, None)],
        "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g int, product_length_cm int, "
        "product_height_cm int, product_width_cm int",
    )
    categories = spark.createDataFrame([("cat_a", "Category A")], "product_category_name string, "
                                       "product_category_name_english string")
    items = orders.items_with_category(lines, products, categories)
    assert items.count() == 5
    assert items.where("order_id = 'o3'").first().product_id is None
    revenue = {r.product_category_name_english: r.total_revenue_per_category
               for r in gold.category_revenue(lines, products, categories).collect()}
    assert revenue == {"Category A": 20.0, None: 1.0 + 6.0 + 4.0}


def test_tile_scores_count_smaller_values(spark):
    from orderlake.operators.ranking import tile_scores

    values = [None, None] + [i * i % 23 for i in range(60)] + [5] * 40
    scored = tile_scores(spark.createDataFrame([(v,) for v in values], "v int"), {"score": "v"}, 5).collect()
    smaller = {v: sum(1 for w in values if (w is not None and (v is not None) and w < v) or (w is None and v is not None))
               for v in set(values)}
    assert len(scored) == len(values)
    assert all(r["score"] == 1 + 5 * smaller[r["v"]] // len(values) for r in scored)
