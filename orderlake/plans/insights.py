"""Analyses across the order tables: reviews, deliveries, customers, histories and sales by dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum, rounded
from orderlake.functions.places import EARTH_RADIUS_KM, distance_km
from orderlake.functions.timestamps import utc_date, utc_month
from orderlake.operators.joins import left_join_on_key
from orderlake.operators.ranking import tile_scores
from orderlake.plans.orders import (
    ARRIVAL_ORDER, CLEANED_ORDERS_SQL, ENRICHED_ORDERS_SQL, ITEMS_WITH_CATEGORY_SQL, ORDERS_WITH_CUSTOMERS_SQL,
    clean_orders, enrich_orders, items_with_category, orders_with_customers,
)
from orderlake.sources.raw import RawTables
from orderlake.sources.storage import new_run_dir, write_table


def review_score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per score and order status, with the share of the status's orders that have any.

    A status without reviews has one row with a NULL score.
    """
    raw = RawTables(spark, source_dir)
    orders = clean_orders(raw.shop_orders).select("order_id", "order_status")
    reviews = raw.order_reviews.select("order_id", "review_score")
    reviewed = reviews.select("order_id").distinct().withColumn("_reviewed", F.lit(1))
    shares = orders.join(reviewed, "order_id", "left").groupBy("order_status").agg(
        F.avg(F.coalesce("_reviewed", F.lit(0))).alias("reviewed_share")
    )
    scores = orders.join(reviews, "order_id").groupBy("order_status", "review_score").agg(F.count("*").alias("_n"))
    return shares.join(scores, "order_status", "left").select(
        "order_status", "review_score", F.coalesce("_n", F.lit(0)).alias("reviews"), "reviewed_share"
    )


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean calendar days from the promised to the actual delivery, per customer state."""
    raw = RawTables(spark, source_dir)
    delivered = clean_orders(raw.shop_orders).where("order_status = 'delivered'")
    delay = F.datediff(utc_date("order_delivered_customer_date"), utc_date("order_estimated_delivery_date"))
    orders = delivered.select("customer_id", delay.alias("_days"))
    located = left_join_on_key(orders, raw.shoppers.select("customer_id", "customer_state"), "customer_id")
    return located.groupBy("customer_state").agg(
        F.count("*").alias("delivered_orders"), F.avg("_days").alias("average_delay_days")
    )


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of persons with more than one order, per month of their first purchase."""
    raw = RawTables(spark, source_dir)
    orders = orders_with_customers(clean_orders(raw.shop_orders), raw.shoppers)
    persons = orders.where("customer_unique_id is not null").groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first"), F.count("*").alias("_orders")
    )
    return persons.groupBy(utc_month("_first").alias("first_purchase_month")).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("_orders") > 1).alias("repeat_customers"),
        F.avg((F.col("_orders") > 1).cast("int")).alias("repeat_rate"),
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person's latest purchase, orders and spending, each scored from 1 (lowest) to 5."""
    raw = RawTables(spark, source_dir)
    enriched = enrich_orders(clean_orders(raw.shop_orders), raw.shoppers, raw.order_payments)
    persons = enriched.where("customer_unique_id is not null").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count("*").alias("orders"),
        rounded(money_sum(F.coalesce("total_payment_value", F.lit(0)))).alias("total_spent"),
    ).withColumn("_recency", F.unix_micros("last_purchase"))
    path = f"{new_run_dir(spark, 'customer_rfm')}/persons"
    write_table(persons, path)
    scores = {"recency_score": "_recency", "frequency_score": "orders", "monetary_score": "total_spent"}
    return tile_scores(spark.read.parquet(path), scores, tiles=5).drop("_recency")


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods that each order spent in a status, from all its snapshots.

    Repeated rows count once; neighbouring snapshots with one status form one period.
    """
    snapshots = RawTables(spark, source_dir).shop_orders.where("order_id is not null").select(
        "order_id", "order_status", *ARRIVAL_ORDER
    ).distinct()
    by_arrival = Window.partitionBy("order_id").orderBy(*ARRIVAL_ORDER)
    changed = (F.row_number().over(by_arrival) == 1) | ~F.col("order_status").eqNullSafe(
        F.lag("order_status").over(by_arrival)
    )
    periods = snapshots.withColumn("_changed", changed).where("_changed")
    end = F.lead("received_at").over(by_arrival)
    return periods.select(
        "order_id",
        F.row_number().over(by_arrival).alias("period"),
        "order_status",
        F.col("received_at").alias("valid_from"),
        end.alias("valid_to"),
        end.isNull().alias("is_current"),
    )


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and orders by purchase month, customer state and category, with all subtotals.

    Lines are first summed per order and category. An order has one month and state, so its
    rows are its categories: one of them is marked, and subtotals over all categories count
    the marked rows instead of distinct ids.
    """
    raw = RawTables(spark, source_dir)
    orders = orders_with_customers(clean_orders(raw.shop_orders), raw.shoppers).select(
        "order_id", utc_month("order_purchase_timestamp").alias("purchase_month"), "customer_state"
    )
    amount = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    lines = items_with_category(raw.order_lines, raw.products, raw.category_names)
    sales = lines.groupBy("order_id", F.col("product_category_name_english").alias("product_category")).agg(
        money_sum(amount).alias("_revenue")
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category")) == 1
    cells = sales.withColumn("_one_per_order", first.cast("int")).join(orders, "order_id")
    return cells.cube("purchase_month", "customer_state", "product_category").agg(
        (F.grouping("purchase_month") == 1).alias("all_months"),
        (F.grouping("customer_state") == 1).alias("all_states"),
        (F.grouping("product_category") == 1).alias("all_categories"),
        F.when(F.grouping("product_category") == 1, F.sum("_one_per_order")).otherwise(F.count("*")).alias("orders"),
        rounded(F.sum("_revenue")).alias("item_revenue"),
    )


def freight_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, mean freight and mean distance between each seller state and customer state.

    A zip prefix lies at the mean of its places; lines without a known prefix on both ends
    don't count in the distance.
    """
    raw = RawTables(spark, source_dir)
    places = raw.zip_geo.groupBy(F.col("geolocation_zip_code_prefix").alias("_zip")).agg(
        F.struct(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")).alias("_place")
    )

    def located(people: DataFrame, key: str, state: str, zip_code: str, place: str) -> DataFrame:
        known = people.select(key, state, F.col(zip_code).alias("_zip"))
        return left_join_on_key(known, places, "_zip").select(key, state, F.col("_place").alias(place))

    sellers = located(raw.sellers, "seller_id", "seller_state", "seller_zip_code_prefix", "_from")
    shoppers = located(raw.shoppers, "customer_id", "customer_state", "customer_zip_code_prefix", "_to")
    orders = left_join_on_key(clean_orders(raw.shop_orders).select("order_id", "customer_id"), shoppers, "customer_id")
    lines = raw.order_lines.select("order_id", "seller_id", "freight_value").join(orders, "order_id")
    return left_join_on_key(lines, sellers, "seller_id").groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("lines"),
        F.avg(F.col("freight_value").cast("double")).alias("average_freight"),
        F.round(F.avg(distance_km("_from", "_to")), 2).alias("average_distance_km"),
    )


# DuckDB SQL over the raw tables stating what each analysis returns.

REVIEW_SCORE_SUMMARY_SQL = f"""
WITH o AS ({CLEANED_ORDERS_SQL}),
     per_score AS (SELECT order_status, review_score, count(*) AS reviews
                   FROM order_reviews JOIN o USING (order_id) GROUP BY ALL),
     shares AS (SELECT order_status, avg(CASE WHEN order_id IN (SELECT order_id FROM order_reviews) THEN 1.0 ELSE 0 END)
                       AS reviewed_share FROM o GROUP BY 1)
SELECT order_status, review_score, coalesce(reviews, 0) AS reviews, reviewed_share
FROM shares LEFT JOIN per_score USING (order_status)
"""

DELIVERY_DELAY_SQL = f"""
SELECT customer_state, count(*) AS delivered_orders,
       avg(date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE)) AS average_delay_days
FROM ({CLEANED_ORDERS_SQL}) LEFT JOIN shoppers USING (customer_id)
WHERE order_status = 'delivered' GROUP BY 1
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH persons AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS first_time, count(*) AS n
                 FROM ({ORDERS_WITH_CUSTOMERS_SQL}) WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT strftime(first_time, '%Y-%m') AS first_purchase_month, count(*) AS customers,
       count(*) FILTER (n > 1) AS repeat_customers, count(*) FILTER (n > 1) / count(*) AS repeat_rate
FROM persons GROUP BY 1
"""

CUSTOMER_RFM_SQL = f"""
WITH persons AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS orders,
         sum(coalesce(total_payment_value, 0)::DECIMAL(32,2)) AS spent
  FROM ({ENRICHED_ORDERS_SQL}) WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT customer_unique_id, last_purchase, orders, spent::DOUBLE AS total_spent,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM persons
"""

ORDER_STATUS_HISTORY_SQL = """
WITH snapshots AS (
  SELECT *, lag(order_status) OVER w IS DISTINCT FROM order_status OR row_number() OVER w = 1 AS changed
  FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL)
  WINDOW w AS (PARTITION BY order_id ORDER BY received_at, source_file, source_line))
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS period, order_status, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM snapshots WHERE changed
WINDOW w AS (PARTITION BY order_id ORDER BY received_at, source_file, source_line)
"""

SALES_CUBE_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, customer_state,
       product_category_name_english AS product_category,
       grouping(purchase_month) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
       grouping(product_category) = 1 AS all_categories, count(DISTINCT order_id) AS orders,
       CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DOUBLE) AS item_revenue
FROM ({ITEMS_WITH_CATEGORY_SQL}) JOIN ({ORDERS_WITH_CUSTOMERS_SQL}) USING (order_id)
GROUP BY CUBE (purchase_month, customer_state, product_category)
"""

FREIGHT_BY_ROUTE_SQL = f"""
WITH places AS (SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat,
                       radians(avg(geolocation_lng)) AS lng FROM zip_geo GROUP BY 1)
SELECT seller_state, customer_state, count(*) AS lines, avg(freight_value) AS average_freight,
       round(avg({EARTH_RADIUS_KM} * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng))))
               FILTER (a.lat IS NOT NULL AND b.lat IS NOT NULL), 2) AS average_distance_km
FROM order_lines l JOIN ({CLEANED_ORDERS_SQL}) o ON o.order_id = l.order_id
LEFT JOIN sellers s ON s.seller_id = l.seller_id LEFT JOIN shoppers c ON c.customer_id = o.customer_id
LEFT JOIN places a ON a.zip = seller_zip_code_prefix LEFT JOIN places b ON b.zip = customer_zip_code_prefix
GROUP BY ALL
"""
