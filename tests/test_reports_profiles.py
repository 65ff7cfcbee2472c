"""Reports (order, ties, NULLs) and profiles on hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake.operators import profile as prof
from orderlake.plans import gold, profiling


def test_top_states_ties_by_key_and_nulls_last(spark):
    rows = [(f"s{i:02d}", 100.0) for i in range(11)] + [(None, 100.0), ("big", 500.0), ("none", None)]
    states = spark.createDataFrame(rows, "customer_state string, total_revenue double")
    got = [(r["rank"], r.customer_state, r.total_revenue) for r in gold.report_top_states(states).collect()]
    assert got[0] == (1, "big", 500.0)
    assert [s for _, s, _ in got[1:]] == [f"s{i:02d}" for i in range(9)]
    assert len(got) == 10


def test_monthly_report_puts_null_month_last(spark):
    monthly = spark.createDataFrame(
        [("2018-02", 3), (None, 1), ("2017-12", 5)], "purchase_month string, order_volume_per_month bigint"
    )
    got = [(r["rank"], r.purchase_month) for r in gold.report_monthly_volume(monthly).collect()]
    assert got == [(1, "2017-12"), (2, "2018-02"), (3, None)]


def test_top_days_includes_null_date_as_candidate(spark):
    daily = spark.createDataFrame(
        [(dt.date(2018, 1, 1), 5.0), (None, 9.0), (dt.date(2018, 1, 2), None)], "order_date date, total_revenue double"
    )
    got = [(r["rank"], r.order_date) for r in gold.report_top_days(daily).collect()]
    assert got == [(1, None), (2, dt.date(2018, 1, 1)), (3, dt.date(2018, 1, 2))]


def test_exact_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), (None, None), (None, None)], "x string, y int")
    row = prof.exact_duplicates(df, "t").first()
    assert (row.row_count, row.distinct_rows, row.duplicate_rows) == (5, 3, 2)


def test_column_profile_counts_and_sketch_estimates(spark):
    df = spark.createDataFrame(
        [("a", Decimal("1.10")), ("a", Decimal("1.1")), ("", None), (None, Decimal("2.00"))], "s string, m decimal(12,2)"
    )
    exact = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in prof.column_profile(df, "t").collect()}
    assert exact == {"s": (4, 1, 2), "m": (4, 1, 2)}
    approx = {r.column_name: r.approx_distinct for r in prof.column_profile(df, "t", approximate=True).collect()}
    assert approx == {"s": 2.0, "m": 2.0}


def test_sketch_estimate_within_five_percent(spark):
    df = spark.range(0, 200_000).selectExpr("cast(id % 150000 as string) as k")
    est = prof.approx_distinct_counts(df, {"n": "k"}).first().n
    assert abs(est - 150_000) / 150_000 < 0.05


def test_orphan_keys_count_rows_and_keys(spark):
    child = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    row = profiling.orphan_keys(child, "k", parent, "k", "child.k->parent.k").first()
    assert (row.child_rows, row.orphan_rows, row.orphan_keys) == (5, 3, 2)


def test_rows_in_repeated_keys_null_when_no_repeats(spark):
    df = spark.createDataFrame([("a",), ("b",)], "order_id string")
    assert prof.rows_in_repeated_keys(df, "order_id").first()[0] is None
    df2 = spark.createDataFrame([("a",), ("a",), ("b",)], "order_id string")
    assert prof.rows_in_repeated_keys(df2, "order_id").first()[0] == 2


def test_sketch_profile_within_five_percent_of_exact(spark):
    import os

    from conftest import data_dir
    from orderlake.sources.raw import RawTables
    from orderlake.sources.schemas import RAW_TABLES

    folder = data_dir("sf0.01")
    if not os.path.isdir(folder):
        return
    raw = RawTables(spark, folder)
    tables = {t: raw.table(t) for t in RAW_TABLES}
    exact = {(r.table_name, r.column_name): r for r in profiling.all_columns(tables).collect()}
    approx = {(r.table_name, r.column_name): r for r in profiling.all_columns(tables, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.row_count, a.null_count) == (e.row_count, e.null_count)
        assert abs(a.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count, key
        assert (a.approx_distinct == 0) == (e.distinct_count == 0)


def test_profile_of_empty_table_has_zero_rows(spark):
    empty = spark.createDataFrame([], "a string, b int")
    one = spark.createDataFrame([("x", 1)], "a string, b int")
    rows = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count)
            for r in prof.tables_column_profile({"e": empty, "o": one}).collect()}
    assert rows == {("e", "a"): (0, 0, 0), ("e", "b"): (0, 0, 0), ("o", "a"): (1, 0, 1), ("o", "b"): (1, 0, 1)}
