"""Physical plans: no cross products or Python nodes; dedup limits rows before shuffling."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from orderlake.plans import jobs, orders
from orderlake.sources.raw import RawTables

LAZY_JOBS = [
    "drop_null_keys", "dedup_orders_first_arrival", "parse_order_timestamps", "tag_rejections",
    "clean_row_accounting", "quarantine_summary", "enrich_row_accounting", "orders_with_customers", "payment_totals",
    "items_with_category", "payment_item_fanout", "payment_item_reconciliation", "report_top_days",
    "report_average_order_value", "report_top_states", "report_monthly_volume", "report_payment_types",
    "report_top_categories", "profile_null_counts", "profile_value_counts", "profile_duplicate_keys",
    "profile_nulls_by_group", "profile_row_count", "profile_filtered_preview", "profile_key_coverage",
    "profile_repeated_keys", "profile_cardinalities", "approx_profile_cardinalities", "profile_preview",
    "profile_key_completeness", "profile_rows_in_repeated_keys", "profile_all_columns", "approx_column_distincts",
    "profile_exact_duplicate_rows", "orphan_key_report", "timestamp_parse_failures",
]


@pytest.fixture(scope="module")
def folder():
    path = data_dir("sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cross_product_or_python(spark, folder, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, folder), capsys)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, f"{name}: {node}"


def test_dedup_limits_rows_per_key_before_the_shuffle(spark, folder, capsys):
    text = plan_text(orders.dedup_orders(RawTables(spark, folder).shop_orders), capsys)
    partial = text.find("WindowGroupLimit")
    assert partial >= 0
    # In the formatted plan the tree is printed top-down: the final limit, the exchange,
    # then the partial limit below it.
    body = text.split("\n\n")[0]
    assert body.count("WindowGroupLimit") == 2
    assert body.index("Exchange") < body.rindex("WindowGroupLimit")


def test_scans_read_only_needed_columns(spark, folder, capsys):
    text = plan_text(jobs.payment_totals(spark, folder), capsys)
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(12,2)>" in text
