"""The order domain: cleaning, enrichment and order-level joins, composed from operators.

Cleaning (silver):
    raw orders -> drop NULL order_id -> keep the first-arrived row per order_id
    -> parse the five time columns -> tag with the first broken rule
    -> rows with a reason are quarantined, the others are the cleaned orders.
Deduplication comes before validation, so a rejected first row is never replaced by a
later valid snapshot, and the cleaned and quarantined order ids are disjoint.

Enrichment joins cleaned orders with per-order payment totals (aggregated before the
join, so an order's payments never multiply its row) and with the shopper behind the
order. All money is summed exactly as DECIMAL and handed out as DOUBLE.

Plan shape: the dedup shuffles once on ``order_id``; the payment totals are aggregated
on ``order_id`` too, so the payment join reuses that partitioning and only the shopper
join shuffles again (on ``customer_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import as_money, money_sum, to_double
from orderlake.functions.rules import order_rules
from orderlake.functions.timestamps import lenient_timestamp
from orderlake.operators.joins import left_join_on_key
from orderlake.operators.quality import accepted, drop_null_keys, keep_first, rejected, tag_by_rules

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIME_COLUMNS,
    "source_file",
    "source_line",
    "received_at",
)

# Arrival order of raw order rows: landing time, then file, then line in the file.
ARRIVAL_ORDER = ("received_at", "source_file", "source_line")


def raw_order_columns(df: DataFrame) -> DataFrame:
    """The eleven raw order columns (drops audit columns a bronze table may carry)."""
    return df.select(*ORDER_COLUMNS)


def parse_order_times(df: DataFrame) -> DataFrame:
    """Replace the five time columns' text with lenient timestamps; never fails."""
    return df.withColumns({c: lenient_timestamp(c) for c in ORDER_TIME_COLUMNS})


def dedup_orders(orders: DataFrame) -> DataFrame:
    """Rows with an order_id, one per order_id: the first-arrived one."""
    return keep_first(drop_null_keys(raw_order_columns(orders), "order_id"), "order_id", list(ARRIVAL_ORDER))


def tag_orders(orders: DataFrame) -> DataFrame:
    """Deduplicated, parsed orders with ``rejection_reason`` (NULL when valid)."""
    return tag_by_rules(parse_order_times(dedup_orders(orders)), order_rules())


def clean_orders(orders: DataFrame) -> DataFrame:
    """One valid typed row per order id."""
    return accepted(tag_orders(orders))


def quarantine_orders(orders: DataFrame) -> DataFrame:
    """One row per rejected order id, with the reason."""
    return rejected(tag_orders(orders))


def clean_row_accounting(orders: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """rows_read, null_key_rows, duplicate_rows, quarantined_rows, cleaned_rows in one row.

    Raw-side and tagged-side counts are two branches of one union aggregated once, so
    the whole accounting is a single job with no join.
    """
    tagged = tag_orders(orders) if tagged is None else tagged
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    raw_side = orders.select(
        one.alias("rows_read"),
        F.when(F.col("order_id").isNull(), one).otherwise(zero).alias("null_key_rows"),
        zero.alias("quarantined_rows"),
        zero.alias("cleaned_rows"),
    )
    tagged_side = tagged.select(
        zero.alias("rows_read"),
        zero.alias("null_key_rows"),
        F.when(F.col("rejection_reason").isNotNull(), one).otherwise(zero).alias("quarantined_rows"),
        F.when(F.col("rejection_reason").isNull(), one).otherwise(zero).alias("cleaned_rows"),
    )
    totals = raw_side.unionByName(tagged_side).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("rows_read", "null_key_rows", "quarantined_rows", "cleaned_rows")]
    )
    return totals.select(
        "rows_read",
        "null_key_rows",
        (F.col("rows_read") - F.col("null_key_rows") - F.col("quarantined_rows") - F.col("cleaned_rows")).alias(
            "duplicate_rows"
        ),
        "quarantined_rows",
        "cleaned_rows",
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined orders per (rejection_reason, raw order_status)."""
    return quarantined.groupBy("rejection_reason", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def payment_totals_exact(payments: DataFrame) -> DataFrame:
    """(order_id, total_payment_value DECIMAL): exact sum per order id, NULLs skipped."""
    return payments.groupBy("order_id").agg(money_sum("payment_value").alias("total_payment_value"))


def payment_totals(payments: DataFrame) -> DataFrame:
    """(order_id, total_payment_value DOUBLE), unrounded."""
    return payment_totals_exact(payments).withColumn("total_payment_value", to_double("total_payment_value"))


def _with_shopper(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Left-join orders to shoppers on customer_id (unique in shoppers)."""
    s = shoppers.select(
        "customer_id",
        F.col("customer_id").alias("shopper_customer_id"),
        "customer_unique_id",
        "customer_state",
    )
    return left_join_on_key(orders, s, "customer_id")


def orders_with_customers(cleaned: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Cleaned orders with the matched shopper's keys and state (all NULL when unmatched)."""
    joined = _with_shopper(cleaned, shoppers)
    return joined.select(
        "order_id",
        "order_status",
        F.col("shopper_customer_id").alias("customer_id"),
        "customer_unique_id",
        "customer_state",
        "order_purchase_timestamp",
    )


def enrich_orders(
    cleaned: DataFrame, shoppers: DataFrame, payments: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per cleaned order with its shopper and total payment (DOUBLE, unrounded).

    ``extra`` names further columns of ``cleaned`` to keep.
    """
    totals = payment_totals_exact(payments)
    paid = cleaned.select("order_id", "order_status", "customer_id", "order_purchase_timestamp", *extra).join(
        totals, "order_id", "left"
    )
    return _with_shopper(paid, shoppers).select(
        "order_id",
        "order_status",
        F.col("shopper_customer_id").alias("customer_id"),
        "customer_unique_id",
        "customer_state",
        to_double("total_payment_value").alias("total_payment_value"),
        "order_purchase_timestamp",
        *extra,
    )


def enrich_row_accounting(cleaned: DataFrame, shoppers: DataFrame, payments: DataFrame, enriched: DataFrame) -> DataFrame:
    """Row counts around enrichment, as one union aggregated once."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    names = ("cleaned_rows", "shopper_rows", "payment_rows", "paid_order_ids", "enriched_rows", "matched_customers", "paid_orders")

    def branch(df: DataFrame, **values) -> DataFrame:
        return df.select(*[(values[n] if n in values else zero).alias(n) for n in names])

    parts = [
        branch(cleaned, cleaned_rows=one),
        branch(shoppers, shopper_rows=one),
        branch(payments, payment_rows=one),
        branch(payments.where(F.col("order_id").isNotNull()).select("order_id").distinct(), paid_order_ids=one),
        branch(
            enriched,
            enriched_rows=one,
            matched_customers=F.when(F.col("customer_unique_id").isNotNull(), one).otherwise(zero),
            paid_orders=F.when(F.col("total_payment_value").isNotNull(), one).otherwise(zero),
        ),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.coalesce(F.sum(n), zero).alias(n) for n in names])


def items_with_category(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every order line with its product's category and English category name.

    Products get their English name first, so the large lines table is joined once.
    """
    p = products.select(
        "product_id",
        F.col("product_id").alias("matched_product_id"),
        "product_category_name",
    )
    c = categories.select("product_category_name", "product_category_name_english")
    named = p.join(c, "product_category_name", "left")
    with_category = left_join_on_key(
        lines.select("order_id", "product_id", "price", "freight_value"), named, "product_id"
    )
    return with_category.select(
        "order_id",
        F.col("matched_product_id").alias("product_id"),
        "price",
        "freight_value",
        "product_category_name",
        "product_category_name_english",
    )


def _line_amount() -> F.Column:
    """price + freight_value; NULL when either is NULL."""
    return as_money(F.col("price") + F.col("freight_value"))


def payment_item_fanout(orders: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per raw order id (NULL one group), the sums an unguarded orders-payments-lines join gives.

    With r order rows, p payment rows and i line rows for an id, the joined rows number
    r * max(p,1) * max(i,1), so payments are counted r * max(i,1) times and line amounts
    r * max(p,1) times. Each side is aggregated first and the factors applied, which gives
    the same numbers without materialising the fan-out.
    """
    r = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_r"))
    p = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_p"), money_sum("payment_value").alias("_pay"))
    i = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_i"), F.sum(_line_amount()).alias("_items"))
    # A NULL order id never matches, so NULL-keyed payments and lines stay out.
    p = p.where(F.col("order_id").isNotNull())
    i = i.where(F.col("order_id").isNotNull())
    joined = r.join(p, "order_id", "left").join(i, "order_id", "left")
    pay_factor = (F.col("_r") * F.greatest(F.coalesce(F.col("_i"), F.lit(0)), F.lit(1))).cast("decimal(20,0)")
    item_factor = (F.col("_r") * F.greatest(F.coalesce(F.col("_p"), F.lit(0)), F.lit(1))).cast("decimal(20,0)")
    return joined.select(
        "order_id",
        to_double(F.col("_pay") * pay_factor).alias("total_payment"),
        to_double(F.col("_items") * item_factor).alias("total_items"),
    )


def payment_item_reconciliation(orders: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per distinct non-NULL raw order id: amount paid and amount billed, each summed once."""
    ids = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    p = payments.groupBy("order_id").agg(money_sum("payment_value").alias("_pay"))
    i = lines.groupBy("order_id").agg(F.sum(_line_amount()).alias("_items"))
    joined = ids.join(p, "order_id", "left").join(i, "order_id", "left")
    return joined.select(
        "order_id",
        to_double("_pay").alias("total_payment"),
        to_double("_items").alias("total_items"),
    )


# DuckDB SQL over the raw tables (views named like the tables) stating what the order
# queries return; the test suite compares each query with its statement.

_PARSED_TIME = (
    "try_strptime(regexp_extract({c}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}})', 1),"
    " '%Y-%m-%d %H:%M:%S') AS {c}"
)
_PARSED_TIMES = ",\n       ".join(_PARSED_TIME.format(c=c) for c in ORDER_TIME_COLUMNS)

DROP_NULL_KEYS_SQL = "SELECT * FROM shop_orders WHERE order_id IS NOT NULL"

FIRST_ARRIVED_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, source_file, source_line) = 1
"""

PARSED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {_PARSED_TIMES},
       source_file, source_line, received_at
FROM shop_orders
"""

TAGGED_ORDERS_SQL = f"""
WITH firsts AS ({FIRST_ARRIVED_ORDERS_SQL}),
parsed AS (
  SELECT order_id, customer_id, order_status,
         {_PARSED_TIMES},
         source_file, source_line, received_at
  FROM firsts)
SELECT *,
       CASE WHEN order_status IS NULL OR order_status NOT IN
                 ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled')
            THEN 'invalid_status'
            WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL
            THEN 'delivered_missing_date' END AS rejection_reason
FROM parsed
"""

CLEANED_ORDERS_SQL = f"SELECT * EXCLUDE (rejection_reason) FROM ({TAGGED_ORDERS_SQL}) WHERE rejection_reason IS NULL"

QUARANTINED_ORDERS_SQL = f"SELECT * FROM ({TAGGED_ORDERS_SQL}) WHERE rejection_reason IS NOT NULL"

CLEAN_ROW_ACCOUNTING_SQL = f"""
WITH t AS ({TAGGED_ORDERS_SQL})
SELECT (SELECT count(*) FROM shop_orders) AS rows_read,
       (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL)
         - (SELECT count(DISTINCT order_id) FROM shop_orders) AS duplicate_rows,
       (SELECT count(*) FROM t WHERE rejection_reason IS NOT NULL) AS quarantined_rows,
       (SELECT count(*) FROM t WHERE rejection_reason IS NULL) AS cleaned_rows
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT rejection_reason, order_status, count(*) AS orders
FROM ({QUARANTINED_ORDERS_SQL}) GROUP BY ALL
"""

PAYMENT_TOTALS_SQL = """
SELECT order_id, CAST(sum(payment_value) AS DOUBLE) AS total_payment_value
FROM order_payments GROUP BY order_id
"""

ORDERS_WITH_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.order_status, s.customer_id, s.customer_unique_id, s.customer_state,
       o.order_purchase_timestamp
FROM ({CLEANED_ORDERS_SQL}) o LEFT JOIN shoppers s ON o.customer_id = s.customer_id
"""

ENRICHED_ORDERS_SQL = f"""
SELECT o.order_id, o.order_status, s.customer_id, s.customer_unique_id, s.customer_state,
       CAST(p.total AS DOUBLE) AS total_payment_value, o.order_purchase_timestamp
FROM ({CLEANED_ORDERS_SQL}) o
LEFT JOIN shoppers s ON o.customer_id = s.customer_id
LEFT JOIN (SELECT order_id, sum(payment_value) AS total FROM order_payments GROUP BY order_id) p
  ON o.order_id = p.order_id
"""

ENRICH_ROW_ACCOUNTING_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL})
SELECT (SELECT count(*) FROM ({CLEANED_ORDERS_SQL})) AS cleaned_rows,
       (SELECT count(*) FROM shoppers) AS shopper_rows,
       (SELECT count(*) FROM order_payments) AS payment_rows,
       (SELECT count(DISTINCT order_id) FROM order_payments) AS paid_order_ids,
       (SELECT count(*) FROM e) AS enriched_rows,
       (SELECT count(customer_unique_id) FROM e) AS matched_customers,
       (SELECT count(total_payment_value) FROM e) AS paid_orders
"""

ITEMS_WITH_CATEGORY_SQL = """
SELECT l.order_id, p.product_id, l.price, l.freight_value, p.product_category_name,
       c.product_category_name_english
FROM order_lines l
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
"""

PAYMENT_ITEM_FANOUT_SQL = """
WITH ids AS (SELECT order_id, count(*) AS copies FROM shop_orders GROUP BY order_id),
     paid AS (SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
     billed AS (SELECT order_id, count(*) AS line_rows, sum(price + freight_value) AS billed FROM order_lines GROUP BY order_id)
SELECT order_id,
       CAST(paid * copies * coalesce(line_rows, 1) AS DOUBLE) AS total_payment,
       CAST(billed * copies * coalesce(payment_rows, 1) AS DOUBLE) AS total_items
FROM ids LEFT JOIN paid USING (order_id) LEFT JOIN billed USING (order_id)
"""

PAYMENT_ITEM_RECONCILIATION_SQL = """
SELECT o.order_id, CAST(p.total AS DOUBLE) AS total_payment, CAST(i.total AS DOUBLE) AS total_items
FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL) o
LEFT JOIN (SELECT order_id, sum(payment_value) AS total FROM order_payments GROUP BY order_id) p
  ON o.order_id = p.order_id
LEFT JOIN (SELECT order_id, sum(price + freight_value) AS total FROM order_lines GROUP BY order_id) i
  ON o.order_id = i.order_id
"""
