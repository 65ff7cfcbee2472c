"""Analyses over ranges of time and space: buyers between dates, earlier prices, visits, sellers nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.places import EARTH_RADIUS_KM
from orderlake.functions.timestamps import utc_date
from orderlake.operators.ranges import distinct_between, latest_before, places_within, sessions
from orderlake.plans.orders import CLEANED_ORDERS_SQL, ORDERS_WITH_CUSTOMERS_SQL, clean_orders, orders_with_customers
from orderlake.sources.raw import RawTables

NEARBY_KM = 100


def persons_between_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers from each purchase date through each later one."""
    raw = RawTables(spark, source_dir)
    orders = orders_with_customers(clean_orders(raw.shop_orders), raw.shoppers)
    visits = orders.select("customer_unique_id", utc_date("order_purchase_timestamp").alias("day"))
    return distinct_between(visits, "customer_unique_id", "day").toDF("from_date", "to_date", "persons")


def price_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the price at which its product last sold before, and when."""
    raw = RawTables(spark, source_dir)
    times = clean_orders(raw.shop_orders).where("order_purchase_timestamp is not null").select("order_id", "order_purchase_timestamp")
    lines = raw.order_lines.select("order_id", "order_item_id", "product_id", "price").join(times, "order_id")
    found = latest_before(lines, "product_id", "order_purchase_timestamp", "price")
    return found.select(
        "order_id", "order_item_id", "product_id", "order_purchase_timestamp", "price",
        F.col("latest.time").alias("previous_sale"), F.col("latest.value").alias("previous_price"),
    )


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's visits: events with at most 30 minutes from one to the next."""
    events = spark.read.parquet(f"{source_dir}/events.parquet").distinct()
    return sessions(events, "user_id", "ts", F.expr("INTERVAL 30 MINUTES"))


def sellers_within_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every zip prefix with the sellers at most 100 km away.

    A prefix lies at the mean of its places. Distances are found once per pair of prefixes.
    """
    raw = RawTables(spark, source_dir)
    prefixes = raw.zip_geo.groupBy(F.col("geolocation_zip_code_prefix").alias("name")).agg(
        F.struct(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")).alias("place")
    )
    sellers = raw.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("b"))
    with_sellers = prefixes.join(sellers.select(F.col("b").alias("name")).distinct(), "name", "left_semi")
    near = places_within(prefixes, with_sellers, NEARBY_KM)
    return near.join(sellers, "b").select(F.col("a").alias("zip_code_prefix"), "seller_id", F.round("km", 2).alias("distance_km"))


PERSONS_BETWEEN_DATES_SQL = f"""
WITH visits AS (SELECT DISTINCT customer_unique_id AS person, CAST(order_purchase_timestamp AS DATE) AS day
                FROM ({ORDERS_WITH_CUSTOMERS_SQL}) WHERE person IS NOT NULL AND day IS NOT NULL),
days AS (SELECT DISTINCT day FROM visits)
SELECT a.day AS from_date, b.day AS to_date, count(DISTINCT person) AS persons
FROM days a JOIN days b ON a.day <= b.day JOIN visits v ON v.day BETWEEN a.day AND b.day
GROUP BY ALL
"""

PRICE_AS_OF_ORDER_SQL = f"""
WITH l AS (SELECT order_id, order_item_id, product_id, order_purchase_timestamp, price
           FROM order_lines JOIN ({CLEANED_ORDERS_SQL}) USING (order_id) WHERE order_purchase_timestamp IS NOT NULL),
sales AS (SELECT product_id AS sold, order_purchase_timestamp AS sold_at, max(price) AS highest FROM l WHERE price IS NOT NULL GROUP BY ALL)
SELECT order_id, order_item_id, product_id, order_purchase_timestamp, price, sold_at AS previous_sale, highest AS previous_price
FROM l ASOF LEFT JOIN sales ON product_id = sold AND order_purchase_timestamp > sold_at
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
begun AS (SELECT user_id, ts, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, true) AS begins FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM begun)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, number
"""

SELLERS_WITHIN_DISTANCE_SQL = f"""
WITH p AS (SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
           FROM zip_geo GROUP BY 1),
pairs AS (SELECT a.zip, b.zip AS seller_zip,
                 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2))) AS km
          FROM p a CROSS JOIN p b WHERE b.zip IN (SELECT seller_zip_code_prefix FROM sellers))
SELECT zip AS zip_code_prefix, seller_id, round(km, 2) AS distance_km
FROM pairs JOIN sellers ON seller_zip_code_prefix = seller_zip WHERE km <= {NEARBY_KM}
"""
