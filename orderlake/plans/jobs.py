"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Read-only jobs return a lazy plan over the raw tables. Jobs whose purpose is to produce
a table (cleaning, enrichment, gold metrics, bronze landing, CSV export, the staged
pipeline) write it to a fresh run folder under the session's ``spark.checkpoint.dir``
and return the table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import profile as prof
from orderlake.operators.quality import accepted, rejected
from orderlake.operators.quality import drop_null_keys as _drop_null_keys
from orderlake.plans import checks as check_plans
from orderlake.plans import gold as gold_plans
from orderlake.plans import orders as order_plans
from orderlake.plans import profiling
from orderlake.plans.pipeline import run_stages as _run_stages
from orderlake.plans.pipeline import write_clean_step
from orderlake.plans.report_sql import report_from_gold
from orderlake.sources.bronze import check_source_schemas, land_bronze
from orderlake.sources.csv import csv_roundtrip
from orderlake.sources.raw import RawTables, raw_path
from orderlake.sources.schemas import ORDER_REVIEWS, RAW_TABLES, SHOPPERS
from orderlake.sources.storage import new_run_dir, write_table

PROFILED_SCHEMA_TABLES = ("shop_orders", "shoppers", "order_payments", "order_lines", "products")


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def _enriched(raw: RawTables) -> DataFrame:
    return order_plans.enrich_orders(
        order_plans.clean_orders(raw.shop_orders), raw.shoppers, raw.order_payments
    )


# Silver: cleaning and enrichment.

def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders without the rows that have no order id."""
    return _drop_null_keys(_raw(spark, source_dir).shop_orders, "order_id")


def dedup_orders_first_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-arrived raw row of each order id."""
    return order_plans.dedup_orders(_raw(spark, source_dir).shop_orders)


def parse_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row with its five time columns parsed leniently."""
    return order_plans.parse_order_times(_raw(spark, source_dir).shop_orders)


def tag_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated parsed orders with the first broken rule (or NULL)."""
    return order_plans.tag_orders(_raw(spark, source_dir).shop_orders)


def _clean_step(spark: SparkSession, source_dir: str) -> tuple[str, str, dict]:
    run = new_run_dir(spark, "clean_orders")
    cleaned, quarantined = f"{run}/silver/cleaned_orders", f"{run}/quarantine/quarantine_orders"
    counts = write_clean_step(_raw(spark, source_dir).shop_orders, cleaned, quarantined)
    return cleaned, quarantined, counts


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned and quarantine tables; return the cleaned orders."""
    cleaned, _, _ = _clean_step(spark, source_dir)
    return spark.read.parquet(cleaned)


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned and quarantine tables; return the quarantined orders."""
    _, quarantined, _ = _clean_step(spark, source_dir)
    return spark.read.parquet(quarantined)


def clean_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every raw order row went: NULL key, duplicate, quarantined or cleaned."""
    return order_plans.clean_row_accounting(_raw(spark, source_dir).shop_orders)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined orders per rule and raw status."""
    return order_plans.quarantine_summary(order_plans.quarantine_orders(_raw(spark, source_dir).shop_orders))


def enrich_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched orders table; return it."""
    path = f"{new_run_dir(spark, 'enrich_orders')}/silver/enriched_orders"
    write_table(_enriched(_raw(spark, source_dir)), path)
    return spark.read.parquet(path)


def enrich_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts around enrichment: cleaned, shopper and payment rows, paid ids, enriched, matched, paid."""
    raw = _raw(spark, source_dir)
    cleaned = order_plans.clean_orders(raw.shop_orders)
    enriched = order_plans.enrich_orders(cleaned, raw.shoppers, raw.order_payments)
    return order_plans.enrich_row_accounting(cleaned, raw.shoppers, raw.order_payments, enriched)


def orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders with the matched shopper's keys and state (NULL when no shopper matches)."""
    raw = _raw(spark, source_dir)
    return order_plans.orders_with_customers(
        order_plans.clean_orders(raw.shop_orders), raw.shoppers
    )


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact total paid per order id over all payment rows, unrounded."""
    return order_plans.payment_totals(_raw(spark, source_dir).order_payments)


def items_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with its product's category and English category name."""
    raw = _raw(spark, source_dir)
    return order_plans.items_with_category(raw.order_lines, raw.products, raw.category_names)


def payment_item_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw order id, the payment and item sums an unguarded three-way join would give."""
    raw = _raw(spark, source_dir)
    return order_plans.payment_item_fanout(raw.shop_orders, raw.order_payments, raw.order_lines)


def payment_item_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw order id, the amount paid beside the amount billed, each counted once."""
    raw = _raw(spark, source_dir)
    return order_plans.payment_item_reconciliation(raw.shop_orders, raw.order_payments, raw.order_lines)


# Gold: each metric job writes its gold table and returns it.

# How each gold table is built from the raw tables.
_GOLD_BUILDERS = {
    "daily_revenue": lambda raw: gold_plans.daily_revenue(_enriched(raw)),
    "revenue_per_state": lambda raw: gold_plans.revenue_per_state(_enriched(raw)),
    "average_order_value": lambda raw: gold_plans.average_order_value(_enriched(raw)),
    "monthly_order_volume": lambda raw: gold_plans.monthly_order_volume(_enriched(raw)),
    "revenue_per_payment_type": lambda raw: gold_plans.revenue_per_payment_type(raw.order_payments),
    "top_product_category": lambda raw: gold_plans.category_revenue(raw.order_lines, raw.products, raw.category_names),
}


def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = _GOLD_BUILDERS[name](_raw(spark, source_dir))
    path = f"{new_run_dir(spark, name)}/gold/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily revenue gold table (revenue per UTC purchase date); return it."""
    return _gold(spark, source_dir, "daily_revenue")


def revenue_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the revenue-per-state gold table; return it."""
    return _gold(spark, source_dir, "revenue_per_state")


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the one-row average order value gold table (paid orders only); return it."""
    return _gold(spark, source_dir, "average_order_value")


def revenue_per_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the revenue-per-payment-method gold table over all payment rows; return it."""
    return _gold(spark, source_dir, "revenue_per_payment_type")


def monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the orders-per-purchase-month gold table; return it."""
    return _gold(spark, source_dir, "monthly_order_volume")


def top_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the item revenue per English category gold table over all order lines; return it."""
    return _gold(spark, source_dir, "top_product_category")


# Reports: each builds its gold table, then reads nothing else.

def report_top_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten purchase dates with the highest revenue, ranked."""
    return gold_plans.report_top_days(daily_revenue(spark, source_dir))


def report_average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single average order value."""
    return gold_plans.report_average_order_value(average_order_value(spark, source_dir))


def report_top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customer states with the highest revenue, ranked."""
    return gold_plans.report_top_states(revenue_per_state(spark, source_dir))


def report_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase month with its order count, in calendar order."""
    return gold_plans.report_monthly_volume(monthly_order_volume(spark, source_dir))


def report_payment_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment method with its revenue, highest first."""
    return gold_plans.report_payment_types(revenue_per_payment_type(spark, source_dir))


def report_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product categories with the highest item revenue, ranked."""
    return gold_plans.report_top_categories(top_product_category(spark, source_dir))


# Profiles.

def profile_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in four key raw order columns, to size the cleaning rules."""
    return profiling.null_counts(_raw(spark, source_dir).shop_orders)


def profile_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per exact raw order status text."""
    return profiling.status_counts(_raw(spark, source_dir).shop_orders)


def profile_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows beyond one per distinct order id (NULL ids count as surplus)."""
    return prof.surplus_key_rows(_raw(spark, source_dir).shop_orders, "order_id", "duplicate_order_ids")


def profile_nulls_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and missing customer delivery times per raw order status."""
    return profiling.missing_delivery_by_status(_raw(spark, source_dir).shop_orders)


def profile_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw order rows."""
    return prof.row_count(_raw(spark, source_dir).shop_orders, "total_record_count")


def profile_filtered_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw time text of five orders that have a customer delivery time."""
    return profiling.delivered_time_preview(_raw(spark, source_dir).shop_orders, 5)


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names, positions, types and nullability of the main raw tables, as stored."""
    stored = {n: spark.read.parquet(raw_path(source_dir, n)) for n in PROFILED_SCHEMA_TABLES}
    return profiling.table_schemas(spark, stored)


def profile_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned order ids beside distinct paid order ids."""
    raw = _raw(spark, source_dir)
    return profiling.key_coverage(order_plans.clean_orders(raw.shop_orders), raw.order_payments)


def profile_repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five orders paid in the most payment rows (among those paid in several)."""
    return profiling.most_split_payments(_raw(spark, source_dir).order_payments, 5)


def profile_cardinalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct per-order customer keys and persons."""
    return profiling.customer_cardinalities(_raw(spark, source_dir).shoppers)


def approx_profile_cardinalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimates of distinct per-order customer keys and persons, one cheap pass."""
    return profiling.customer_cardinalities(_raw(spark, source_dir).shoppers, approximate=True)


def profile_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five raw payment rows with all their columns."""
    return _raw(spark, source_dir).order_payments.limit(5)


def profile_key_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows against rows with an order id, for raw orders and raw order lines."""
    raw = _raw(spark, source_dir)
    return profiling.key_completeness(raw.shop_orders, raw.order_lines)


def profile_rows_in_repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line rows of orders that have more than one line row."""
    return prof.rows_in_repeated_keys(_raw(spark, source_dir).order_lines, "order_id")


def _all_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = _raw(spark, source_dir)
    return {n: raw.table(n) for n in RAW_TABLES}


def profile_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL and exact distinct counts for every column of the nine raw tables."""
    return profiling.all_columns(_all_tables(spark, source_dir))


def approx_column_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and NULL counts plus sketch distinct estimates for every raw column."""
    return profiling.all_columns(_all_tables(spark, source_dir), approximate=True)


def profile_exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw table."""
    return profiling.exact_duplicate_rows(_all_tables(spark, source_dir))


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows and keys that match no parent row, per foreign key between raw tables."""
    return profiling.orphan_key_report(_all_tables(spark, source_dir))


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order time column: present values, values the cleaning rule rejects, lenient-only values."""
    return profiling.timestamp_parse_failures(_raw(spark, source_dir).shop_orders)


# Sources, sinks and the staged pipeline.

def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table's stored columns and types against its declared schema."""
    return check_source_schemas(spark, source_dir)


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine raw tables as bronze; return (table_name, rows_written, status)."""
    return land_bronze(spark, source_dir, f"{new_run_dir(spark, 'bronze_ingest')}/bronze")


def csv_roundtrip_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export reviews as headed CSV and read them back with the declared schema, losing nothing."""
    path = f"{new_run_dir(spark, 'csv_roundtrip_reviews')}/order_reviews.csv"
    return csv_roundtrip(spark, _raw(spark, source_dir).order_reviews, ORDER_REVIEWS, path)


def csv_roundtrip_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export shoppers as headed CSV and read them back, keeping zip leading zeros."""
    path = f"{new_run_dir(spark, 'csv_roundtrip_shoppers')}/shoppers.csv"
    return csv_roundtrip(spark, _raw(spark, source_dir).shoppers, SHOPPERS, path)


def run_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all layers into a fresh lake; return (layer, table_name, rows) per table."""
    report = _run_stages(spark, "all", source_dir, f"{new_run_dir(spark, 'run_stages')}/lake")
    return report


def sql_report_top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the state revenue gold table, then serve the top-states report as SQL over it."""
    gold_dir = f"{new_run_dir(spark, 'sql_report_top_states')}/gold"
    write_table(gold_plans.revenue_per_state(_enriched(_raw(spark, source_dir))), f"{gold_dir}/revenue_per_state")
    return report_from_gold(spark, gold_dir, "report_top_states")


def run_invariant_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the laws between silver and gold tables; raise when one fails."""
    raw = _raw(spark, source_dir)
    # The tagged and enriched orders feed several checks; cache them for the one job.
    tagged = order_plans.tag_orders(raw.shop_orders).persist()
    cleaned, quarantined = accepted(tagged), rejected(tagged)
    enriched = order_plans.enrich_orders(cleaned, raw.shoppers, raw.order_payments).persist()
    try:
        checks = check_plans.invariant_checks(
            raw.shop_orders,
            cleaned,
            quarantined,
            enriched,
            gold_plans.monthly_order_volume(enriched),
            gold_plans.daily_revenue(enriched),
            gold_plans.revenue_per_state(enriched),
        )
        rows = check_plans.assert_checks(checks)
    finally:
        enriched.unpersist()
        tagged.unpersist()
    return spark.createDataFrame(rows, checks.schema)


# DuckDB SQL stating what the landing and export jobs return.

BRONZE_INGEST_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, 'ok' AS status FROM {t}" for t in RAW_TABLES
)

REVIEWS_ROUNDTRIP_SQL = "SELECT * FROM order_reviews"

SHOPPERS_ROUNDTRIP_SQL = "SELECT * FROM shoppers"


def seller_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and line count of every seller with order lines."""
    raw = _raw(spark, source_dir)
    return gold_plans.seller_revenue(raw.order_lines, raw.sellers)
