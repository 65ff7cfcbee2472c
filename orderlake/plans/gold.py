"""Gold metric tables and the ranked reports served from them.

Order-based metrics (daily revenue, revenue per state, average order value, monthly
volume) read enriched orders, so quarantined orders are absent. Payment-type revenue
reads every raw payment row and category revenue every raw order line, so those
include payments and lines of quarantined or unknown orders.

Every metric is one ``groupBy().agg()`` (or global ``agg()``) with partial aggregation:
a hot group (a state with a third of all orders, the NULL group) is summed map-side
and shuffles one row per task. Money is summed as DECIMAL and rounded half-up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum, rounded
from orderlake.functions.timestamps import utc_date, utc_month
from orderlake.operators.ranking import ranked, top_k
from orderlake.plans.orders import ENRICHED_ORDERS_SQL

GOLD_TABLES = (
    "daily_revenue",
    "revenue_per_state",
    "average_order_value",
    "revenue_per_payment_type",
    "monthly_order_volume",
    "top_product_category",
)


def daily_revenue(enriched: DataFrame) -> DataFrame:
    """(order_date, total_revenue): revenue per UTC purchase date; NULL date is one group."""
    return enriched.groupBy(utc_date("order_purchase_timestamp").alias("order_date")).agg(
        rounded(money_sum("total_payment_value")).alias("total_revenue")
    )


def revenue_per_state(enriched: DataFrame) -> DataFrame:
    """(customer_state, total_revenue) per exact state text; NULL state is one group."""
    return enriched.groupBy("customer_state").agg(rounded(money_sum("total_payment_value")).alias("total_revenue"))


def average_parts(enriched: DataFrame) -> DataFrame:
    """One row: (payment_sum DECIMAL, paid_orders): the additive parts of the average."""
    return enriched.agg(
        money_sum("total_payment_value").alias("payment_sum"),
        F.count("total_payment_value").alias("paid_orders"),
    )


def average_from_parts(parts: DataFrame) -> DataFrame:
    """average_order_value from its parts, rounded half-up to the cent by integer arithmetic.

    round(S / n, 2) half-up equals sign(S) * floor((2|S| * 100 + n) / 2n) / 100 with S in
    currency units, which is exact for any n; NULL when no order is paid.
    """
    cents = (F.col("payment_sum") * 100).cast("decimal(38,0)")
    n = F.col("paid_orders").cast("decimal(38,0)")
    return parts.select(cents.alias("_c"), n.alias("_n")).select(
        F.when(
            F.col("_n") > 0,
            F.expr("signum(_c) * ((abs(_c) * 2 + _n) div (_n * 2))") / F.lit(100),
        ).cast("double").alias("average_order_value")
    )


def average_order_value(enriched: DataFrame) -> DataFrame:
    """One row: mean payment total over paid orders, rounded half-up; NULL when none."""
    return average_from_parts(average_parts(enriched))


def revenue_per_payment_type(payments: DataFrame) -> DataFrame:
    """(payment_type, revenue) over every raw payment row, exact type text."""
    return payments.groupBy("payment_type").agg(rounded(money_sum("payment_value")).alias("revenue"))


def monthly_order_volume(enriched: DataFrame) -> DataFrame:
    """(purchase_month 'yyyy-MM', order_volume_per_month); NULL month is one group."""
    return enriched.groupBy(utc_month("order_purchase_timestamp").alias("purchase_month")).agg(
        F.count("order_id").alias("order_volume_per_month")
    )


def category_revenue(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """(product_category_name_english, total_revenue_per_category) over every order line.

    Line amounts (price + freight, each NULL as 0) are first summed per product id, so
    the joins see one row per product instead of one per line: a product that carries a
    tenth of all lines costs one row. Unknown products, products without a category and
    untranslated categories share the NULL group.
    """
    amount = F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))
    per_product = lines.groupBy("product_id").agg(money_sum(amount).alias("_amount"))
    p = products.select("product_id", "product_category_name")
    c = categories.select("product_category_name", "product_category_name_english")
    joined = per_product.join(p, "product_id", "left").join(c, "product_category_name", "left")
    return joined.groupBy("product_category_name_english").agg(
        rounded(F.sum("_amount")).alias("total_revenue_per_category")
    )


def gold_tables(enriched: DataFrame, payments: DataFrame, lines: DataFrame, products: DataFrame,
                categories: DataFrame) -> dict[str, DataFrame]:
    """The six gold tables, by name."""
    return {
        "daily_revenue": daily_revenue(enriched),
        "revenue_per_state": revenue_per_state(enriched),
        "average_order_value": average_order_value(enriched),
        "revenue_per_payment_type": revenue_per_payment_type(payments),
        "monthly_order_volume": monthly_order_volume(enriched),
        "top_product_category": category_revenue(lines, products, categories),
    }


# Reports. Ties are broken by the key and NULLs sort last, so every listing is repeatable.

def report_top_days(daily: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), F.col("order_date").asc_nulls_last()]
    return top_k(daily.select("order_date", "total_revenue"), order, k)


def report_average_order_value(average: DataFrame) -> DataFrame:
    return average.select("average_order_value")


def report_top_states(states: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last()]
    return top_k(states.select("customer_state", "total_revenue"), order, k)


def report_monthly_volume(monthly: DataFrame) -> DataFrame:
    """Every month, in calendar order (one row per month, so a single ordered task)."""
    order = [F.col("purchase_month").asc_nulls_last()]
    return ranked(monthly.select("purchase_month", "order_volume_per_month"), order)


def report_payment_types(types: DataFrame) -> DataFrame:
    """Every payment method by revenue (one row per method text)."""
    order = [F.col("revenue").desc_nulls_last(), F.col("payment_type").asc_nulls_last()]
    return ranked(types.select("payment_type", "revenue"), order)


def report_top_categories(categories: DataFrame, k: int = 10) -> DataFrame:
    renamed = categories.select(
        F.col("product_category_name_english").alias("product_category"), "total_revenue_per_category"
    )
    order = [F.col("total_revenue_per_category").desc_nulls_last(), F.col("product_category").asc_nulls_last()]
    return top_k(renamed, order, k)


# DuckDB SQL over the raw tables stating what the gold tables and reports hold.

DAILY_REVENUE_SQL = f"""
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date,
       CAST(round(sum(CAST(total_payment_value AS DECIMAL(32,2))), 2) AS DOUBLE) AS total_revenue
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY 1
"""

REVENUE_PER_STATE_SQL = f"""
SELECT customer_state,
       CAST(round(sum(CAST(total_payment_value AS DECIMAL(32,2))), 2) AS DOUBLE) AS total_revenue
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY 1
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH parts AS (
  SELECT CAST(sum(CAST(total_payment_value AS DECIMAL(32,2))) * 100 AS HUGEINT) AS c,
         count(total_payment_value) AS n
  FROM ({ENRICHED_ORDERS_SQL}))
SELECT CASE WHEN n > 0 THEN CAST(sign(c) * ((abs(c) * 2 + n) // (2 * n)) AS DOUBLE) / 100 END
       AS average_order_value
FROM parts
"""

REVENUE_PER_PAYMENT_TYPE_SQL = """
SELECT payment_type, CAST(round(sum(payment_value), 2) AS DOUBLE) AS revenue
FROM order_payments GROUP BY 1
"""

MONTHLY_ORDER_VOLUME_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(order_id) AS order_volume_per_month
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY 1
"""

TOP_PRODUCT_CATEGORY_SQL = """
SELECT c.product_category_name_english,
       CAST(round(sum(coalesce(l.price, 0) + coalesce(l.freight_value, 0)), 2) AS DOUBLE)
         AS total_revenue_per_category
FROM order_lines l
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
GROUP BY 1
"""

REPORT_TOP_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, order_date ASC NULLS LAST) AS INTEGER)
         AS rank, order_date, total_revenue
FROM ({DAILY_REVENUE_SQL}) ORDER BY rank LIMIT 10
"""

REPORT_AVERAGE_ORDER_VALUE_SQL = AVERAGE_ORDER_VALUE_SQL

REPORT_TOP_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST)
         AS INTEGER) AS rank, customer_state, total_revenue
FROM ({REVENUE_PER_STATE_SQL}) ORDER BY rank LIMIT 10
"""

REPORT_MONTHLY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchase_month ASC NULLS LAST) AS INTEGER) AS rank,
       purchase_month, order_volume_per_month
FROM ({MONTHLY_ORDER_VOLUME_SQL}) ORDER BY rank
"""

REPORT_PAYMENT_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, payment_type ASC NULLS LAST) AS INTEGER)
         AS rank, payment_type, revenue
FROM ({REVENUE_PER_PAYMENT_TYPE_SQL}) ORDER BY rank
"""

REPORT_TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue_per_category DESC NULLS LAST,
                                        product_category_name_english ASC NULLS LAST) AS INTEGER) AS rank,
       product_category_name_english AS product_category, total_revenue_per_category
FROM ({TOP_PRODUCT_CATEGORY_SQL}) ORDER BY rank LIMIT 10
"""


def seller_revenue(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """(seller_id, seller_state, line_count, item_revenue) over every order line.

    Lines are summed per seller before the join, so a seller with a tenth of them costs one
    row. Sellers that aren't in ``sellers`` have a NULL state.
    """
    amount = F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"), rounded(money_sum(amount)).alias("item_revenue")
    )
    joined = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return joined.select("seller_id", "seller_state", "line_count", "item_revenue")


SELLER_REVENUE_SQL = """
SELECT l.seller_id, any_value(s.seller_state) AS seller_state, count(*) AS line_count,
       CAST(round(sum(coalesce(l.price, 0) + coalesce(l.freight_value, 0)), 2) AS DOUBLE) AS item_revenue
FROM order_lines l LEFT JOIN sellers s ON s.seller_id = l.seller_id
GROUP BY l.seller_id
"""
