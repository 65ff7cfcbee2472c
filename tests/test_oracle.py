"""Every query with a fixed answer equals its DuckDB statement over the same tables.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from conftest import data_dir, duck_rows, duck_views, spark_rows
from orderlake.plans import gold, insights, jobs, orders, profiling
from orderlake.plans.incremental import incremental_gold_refresh
from orderlake.plans.merge import merge_order_drops

CASES = {
    "bronze_ingest": (jobs.bronze_ingest, jobs.BRONZE_INGEST_REPORT_SQL),
    "csv_roundtrip_reviews": (jobs.csv_roundtrip_reviews, jobs.REVIEWS_ROUNDTRIP_SQL),
    "csv_roundtrip_shoppers": (jobs.csv_roundtrip_shoppers, jobs.SHOPPERS_ROUNDTRIP_SQL),
    "drop_null_keys": (jobs.drop_null_keys, orders.DROP_NULL_KEYS_SQL),
    "dedup_orders_first_arrival": (jobs.dedup_orders_first_arrival, orders.FIRST_ARRIVED_ORDERS_SQL),
    "parse_order_timestamps": (jobs.parse_order_timestamps, orders.PARSED_ORDERS_SQL),
    "tag_rejections": (jobs.tag_rejections, orders.TAGGED_ORDERS_SQL),
    "clean_orders": (jobs.clean_orders, orders.CLEANED_ORDERS_SQL),
    "quarantine_orders": (jobs.quarantine_orders, orders.QUARANTINED_ORDERS_SQL),
    "clean_row_accounting": (jobs.clean_row_accounting, orders.CLEAN_ROW_ACCOUNTING_SQL),
    "quarantine_summary": (jobs.quarantine_summary, orders.QUARANTINE_SUMMARY_SQL),
    "enrich_orders": (jobs.enrich_orders, orders.ENRICHED_ORDERS_SQL),
    "enrich_row_accounting": (jobs.enrich_row_accounting, orders.ENRICH_ROW_ACCOUNTING_SQL),
    "orders_with_customers": (jobs.orders_with_customers, orders.ORDERS_WITH_CUSTOMERS_SQL),
    "payment_totals": (jobs.payment_totals, orders.PAYMENT_TOTALS_SQL),
    "items_with_category": (jobs.items_with_category, orders.ITEMS_WITH_CATEGORY_SQL),
    "payment_item_fanout": (jobs.payment_item_fanout, orders.PAYMENT_ITEM_FANOUT_SQL),
    "payment_item_reconciliation": (jobs.payment_item_reconciliation, orders.PAYMENT_ITEM_RECONCILIATION_SQL),
    "daily_revenue": (jobs.daily_revenue, gold.DAILY_REVENUE_SQL),
    "revenue_per_state": (jobs.revenue_per_state, gold.REVENUE_PER_STATE_SQL),
    "average_order_value": (jobs.average_order_value, gold.AVERAGE_ORDER_VALUE_SQL),
    "revenue_per_payment_type": (jobs.revenue_per_payment_type, gold.REVENUE_PER_PAYMENT_TYPE_SQL),
    "monthly_order_volume": (jobs.monthly_order_volume, gold.MONTHLY_ORDER_VOLUME_SQL),
    "top_product_category": (jobs.top_product_category, gold.TOP_PRODUCT_CATEGORY_SQL),
    "review_score_summary": (insights.review_score_summary, insights.REVIEW_SCORE_SUMMARY_SQL),
    "delivery_delay_by_state": (insights.delivery_delay_by_state, insights.DELIVERY_DELAY_SQL),
    "repeat_customer_rate": (insights.repeat_customer_rate, insights.REPEAT_CUSTOMER_RATE_SQL),
    "order_status_history": (insights.order_status_history, insights.ORDER_STATUS_HISTORY_SQL),
    "customer_rfm": (insights.customer_rfm, insights.CUSTOMER_RFM_SQL),
    "sales_cube": (insights.sales_cube, insights.SALES_CUBE_SQL),
    "freight_by_route": (insights.freight_by_route, insights.FREIGHT_BY_ROUTE_SQL),
    "report_top_days": (jobs.report_top_days, gold.REPORT_TOP_DAYS_SQL),
    "report_average_order_value": (jobs.report_average_order_value, gold.REPORT_AVERAGE_ORDER_VALUE_SQL),
    "report_top_states": (jobs.report_top_states, gold.REPORT_TOP_STATES_SQL),
    "sql_report_top_states": (jobs.sql_report_top_states, gold.REPORT_TOP_STATES_SQL),
    "report_monthly_volume": (jobs.report_monthly_volume, gold.REPORT_MONTHLY_VOLUME_SQL),
    "report_payment_types": (jobs.report_payment_types, gold.REPORT_PAYMENT_TYPES_SQL),
    "report_top_categories": (jobs.report_top_categories, gold.REPORT_TOP_CATEGORIES_SQL),
    "profile_null_counts": (jobs.profile_null_counts, profiling.NULL_COUNTS_SQL),
    "profile_value_counts": (jobs.profile_value_counts, profiling.STATUS_COUNTS_SQL),
    "profile_duplicate_keys": (jobs.profile_duplicate_keys, profiling.SURPLUS_ORDER_ROWS_SQL),
    "profile_nulls_by_group": (jobs.profile_nulls_by_group, profiling.MISSING_DELIVERY_BY_STATUS_SQL),
    "profile_row_count": (jobs.profile_row_count, profiling.ORDER_ROW_COUNT_SQL),
    "profile_key_coverage": (jobs.profile_key_coverage, profiling.KEY_COVERAGE_SQL),
    "profile_repeated_keys": (jobs.profile_repeated_keys, profiling.MOST_SPLIT_PAYMENTS_SQL),
    "profile_cardinalities": (jobs.profile_cardinalities, profiling.CUSTOMER_CARDINALITIES_SQL),
    "profile_key_completeness": (jobs.profile_key_completeness, profiling.KEY_COMPLETENESS_SQL),
    "profile_rows_in_repeated_keys": (jobs.profile_rows_in_repeated_keys, profiling.ROWS_IN_REPEATED_KEYS_SQL),
    "profile_all_columns": (jobs.profile_all_columns, profiling.ALL_COLUMNS_PROFILE_SQL),
    "profile_exact_duplicate_rows": (jobs.profile_exact_duplicate_rows, profiling.EXACT_DUPLICATE_ROWS_SQL),
    "orphan_key_report": (jobs.orphan_key_report, profiling.ORPHAN_KEY_REPORT_SQL),
    "timestamp_parse_failures": (jobs.timestamp_parse_failures, profiling.TIMESTAMP_PARSE_FAILURES_SQL),
    "merge_order_drops": (merge_order_drops, orders.CLEANED_ORDERS_SQL),
    "incremental_gold_refresh": (incremental_gold_refresh, gold.DAILY_REVENUE_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_statement(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duck_rows(duck_views(folder), sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
