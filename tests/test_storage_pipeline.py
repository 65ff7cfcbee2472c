"""CSV round trips, the staged pipeline, drop merges and invariant gates."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from conftest import data_dir, normalized_rows
from pyspark.sql import functions as F

from orderlake.plans import checks, gold, orders
from orderlake.plans.incremental import gold_from_sums, refresh_order_gold
from orderlake.plans.merge import merge_drops, read_cleaned, read_quarantined
from orderlake.plans.pipeline import StageFailed, run_stages
from orderlake.sources.bronze import check_source_schemas, land_bronze, read_bronze
from orderlake.sources.csv import csv_roundtrip, land_inferred_csv, split_by_record_lines, write_csv
from orderlake.sources.schemas import ORDER_PAYMENTS, ORDER_REVIEWS, RAW_SCHEMAS, SELLERS, SHOP_ORDERS, SHOPPERS
from orderlake.sources.storage import new_run_dir


def test_csv_roundtrip_keeps_awkward_text(spark):
    # Made-up review text for the test: quotes, commas, line breaks, padding, emoji, empty and NULL.
    rows = [
        ("r1", "o1", 5, None, 'He said "great", then left\nsecond line', "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
        ("r2", "o2", None, "", "  padded  ", "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
        ("r3", "o3", 1, "título", "ação 😀 \r\n fim", "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
        ("r4", "o4", 3, '""', ",", "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
        ("r5", "o5", 3, "\\N", "back\\", "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
    ]
    df = spark.createDataFrame(rows, ORDER_REVIEWS)
    back = csv_roundtrip(spark, df, ORDER_REVIEWS, f"{new_run_dir(spark, 'test_csv')}/reviews")
    assert back.schema == df.schema
    assert normalized_rows(back.collect()) == normalized_rows(df.collect())


def test_csv_roundtrip_keeps_zip_leading_zeros(spark):
    # Made-up shopper rows for the test.
    rows = [("c1", "p1", "01037", "são paulo", "SP"), ("c2", "p2", None, "São Paulo ", None)]
    df = spark.createDataFrame(rows, SHOPPERS)
    back = csv_roundtrip(spark, df, SHOPPERS, f"{new_run_dir(spark, 'test_csv')}/shoppers")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_lands_by_header_name(spark):
    """Reordered columns find their place; missing and extra ones fail without stopping the rest."""
    run = new_run_dir(spark, "test_csv_landing")
    # Made-up rows for the test.
    sellers = spark.createDataFrame([("s1", "01037", "são paulo", "SP"), ("s2", "", "\\N", "RJ")], SELLERS)
    shoppers = spark.createDataFrame([("c1", "p1", "01037", "são paulo", "SP")], SHOPPERS)
    write_csv(sellers.select(*reversed(sellers.columns)), f"{run}/raw/sellers.csv")
    write_csv(shoppers.drop("customer_city"), f"{run}/raw/shoppers.csv")
    write_csv(spark.createDataFrame([("a", "b", 1)], "product_category_name string, product_category_name_english string, "
                                    "points int"), f"{run}/raw/category_names.csv")
    for _ in range(2):  # a rerun replaces the tables
        report = land_bronze(spark, f"{run}/raw", f"{run}/bronze", ("shoppers", "category_names", "sellers"), fmt="csv")
        assert {r.table_name: (r.rows_written, r.status) for r in report.collect()} == {
            "shoppers": (0, "failed"), "category_names": (0, "failed"), "sellers": (2, "ok")}
    landed = read_bronze(spark, f"{run}/bronze", "sellers")
    assert sorted(landed.select(*sellers.columns).collect()) == sorted(sellers.collect())
    assert landed.where("ingested_at is null or source_file not like 'part-%'").count() == 0


@pytest.mark.parametrize("line_break", ["\n", "\r", "\r\n"])
def test_csv_lands_line_breaks_in_every_text_column(spark, line_break):
    """One row of each table has them; a second file of the same table has none and stays splittable."""
    run = new_run_dir(spark, "test_line_breaks")
    rows = {}
    for name, schema in RAW_SCHEMAS.items():
        # Made-up text for the test.
        broken = [f'{f.name}{line_break}"second" line{line_break}' if f.dataType.simpleString() == "string" else None for f in schema]
        plain = ['say "hi"' if f.dataType.simpleString() == "string" else None for f in schema]
        rows[name] = normalized_rows([broken, plain, plain])
        write_csv(spark.createDataFrame([broken], schema), f"{run}/raw/{name}.csv")
        write_csv(spark.createDataFrame([plain, plain], schema).coalesce(1), f"{run}/raw/{name}.csv", mode="append")
    spanning, others = split_by_record_lines(spark, f"{run}/raw/sellers.csv")
    assert len(spanning) == 1 and others
    report = land_bronze(spark, f"{run}/raw", f"{run}/bronze", fmt="csv")
    assert {tuple(r) for r in report.collect()} == {(name, 3, "ok") for name in RAW_SCHEMAS}
    for name, schema in RAW_SCHEMAS.items():
        landed = read_bronze(spark, f"{run}/bronze", name)
        assert normalized_rows(landed.select(*schema.names).collect()) == rows[name]
    assert landed.where("source_file like 'part-%' and ingested_at is not null").count() == 3


def test_types_are_inferred_from_all_values(spark):
    # Made-up columns for the test.
    rows = [("01037", "7", "1", "2018-02-28", "2018-02-28 10:00:00", "true", "2018-02-30", None, "5"),
            ("-2", "3000000000", "1.5e3", None, "2018-02-28 10:00:00.25", "FALSE", "2018-02-01", "", "5\n")]
    names = ["int", "bigint", "double", "date", "timestamp", "boolean", "no_date", "empty", "line"]
    run = new_run_dir(spark, "test_inferred")
    write_csv(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), f"{run}/t.csv")
    found = land_inferred_csv(spark, f"{run}/t.csv", f"{run}/t")
    expected = names[:6] + ["string"] * 3
    assert [tuple(r) for r in found.orderBy("ordinal").collect()] == [
        (i, n, t) for i, (n, t) in enumerate(zip(names, expected), start=1)]
    table = spark.read.parquet(f"{run}/t")
    assert [t for _, t in table.dtypes] == expected
    assert table.agg(F.sum("int"), F.sum("double")).first() == (1035, 1501.0)


def test_source_schema_check_flags_differences(spark, tmp_path):
    source = str(tmp_path)
    spark.createDataFrame([("a", 1)], "order_id string, extra int").write.parquet(f"{source}/shop_orders.parquet")
    spark.createDataFrame([("c", "p", 1, "x", "y")], "customer_id string, customer_unique_id string, "
                          "customer_zip_code_prefix int, customer_city string, customer_state string"
                          ).write.parquet(f"{source}/shoppers.parquet")
    rows = {(r.table_name, r.column_name): r.status
            for r in check_source_schemas(spark, source, ("shop_orders", "shoppers")).collect()}
    assert rows[("shop_orders", "order_id")] == "ok"
    assert rows[("shop_orders", "extra")] == "extra"
    assert rows[("shop_orders", "received_at")] == "missing"
    assert rows[("shoppers", "customer_zip_code_prefix")] == "mistyped"


@pytest.fixture(scope="module")
def small_dir():
    path = data_dir("sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def test_stages_one_by_one_equal_all(spark, small_dir):
    with pytest.raises(ValueError):
        run_stages(spark, "platinum", small_dir, new_run_dir(spark, "test_stages"))
    all_lake = new_run_dir(spark, "test_stages_all")
    report_all = {(r.layer, r.table_name): r.rows for r in run_stages(spark, "all", small_dir, all_lake).collect()}
    assert len(report_all) == 18
    staged_lake = new_run_dir(spark, "test_stages_each")
    assert run_stages(spark, "silver", small_dir, staged_lake).count() == 0  # no bronze yet: skipped
    report_each = {}
    for stage in ("bronze", "silver", "gold"):
        report_each.update({(r.layer, r.table_name): r.rows for r in run_stages(spark, stage, small_dir, staged_lake).collect()})
    assert report_each == report_all
    for name in gold.GOLD_TABLES:
        a = spark.read.parquet(f"{all_lake}/gold/{name}")
        b = spark.read.parquet(f"{staged_lake}/gold/{name}")
        assert normalized_rows(a.collect()) == normalized_rows(b.collect())
    # The SQL reports over the gold files give the DataFrame reports' rows, in order.
    from orderlake.plans.report_sql import REPORT_STATEMENTS, report_from_gold

    read = spark.read.parquet
    frames = {
        "report_top_days": gold.report_top_days(read(f"{all_lake}/gold/daily_revenue")),
        "report_average_order_value": gold.report_average_order_value(read(f"{all_lake}/gold/average_order_value")),
        "report_top_states": gold.report_top_states(read(f"{all_lake}/gold/revenue_per_state")),
        "report_monthly_volume": gold.report_monthly_volume(read(f"{all_lake}/gold/monthly_order_volume")),
        "report_payment_types": gold.report_payment_types(read(f"{all_lake}/gold/revenue_per_payment_type")),
        "report_top_categories": gold.report_top_categories(read(f"{all_lake}/gold/top_product_category")),
    }
    for name in REPORT_STATEMENTS:
        assert report_from_gold(spark, f"{all_lake}/gold", name).collect() == frames[name].collect(), name
    # A rerun replaces tables; it never appends.
    rerun = {(r.layer, r.table_name): r.rows for r in run_stages(spark, "all", small_dir, all_lake).collect()}
    assert rerun == report_all
    assert spark.read.parquet(f"{all_lake}/bronze/shop_orders").count() == report_all[("bronze", "shop_orders")]


def test_bronze_failure_is_reported_and_stops_dependents(spark, tmp_path, small_dir):
    source = str(tmp_path / "raw")
    os.makedirs(source)
    for name in os.listdir(small_dir):
        if name.endswith(".parquet") and name != "shoppers.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(source, name))
    lake = new_run_dir(spark, "test_failure")
    with pytest.raises(StageFailed) as err:
        run_stages(spark, "all", source, lake)
    landed = {t for _, t, _ in err.value.written}
    assert "shop_orders" in landed and "shoppers" not in landed
    assert not os.path.exists(f"{lake}/silver".replace("file:", ""))


def _drop_rows(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS)


def _row(oid, status, file, line, received):
    return (oid, "c", status, "2018-01-05 10:00:00", None, None,
            "2018-01-09 10:00:00" if status == "delivered" else None, "2018-01-15 00:00:00", file, line, received)


def _two_drops(spark):
    """Made-up drops; the second brings the first-arrived rows of two orders that the first one has."""
    t = dt.datetime(2018, 1, 5, 12, 0, 0)
    day = dt.timedelta(days=1)
    first = _drop_rows(spark, [_row("a", "shipped", "d1.csv", 2, t), _row("b", "lost", "d1.csv", 3, t),
                               _row(None, "shipped", "d1.csv", 4, t), _row("d", "shipped", "d1.csv", 5, t)])
    second = _drop_rows(spark, [_row("a", "delivered", "d2.csv", 2, t + day), _row("c", "created", "d2.csv", 3, t + day),
                                _row("b", "created", "d2.csv", 4, t - day), _row("d", "lost", "d2.csv", 5, t - day)])
    return first, second


def _merged(spark, path):
    return ({r.order_id: r.order_status for r in read_cleaned(spark, path).collect()},
            {r.order_id: r.order_status for r in read_quarantined(spark, path).collect()})


def test_merge_keeps_the_first_arrived_row_and_replay_is_harmless(spark):
    path = f"{new_run_dir(spark, 'test_merge')}/orders"
    first, second = _two_drops(spark)
    assert merge_drops(spark, first, path, 1) == 3
    assert _merged(spark, path) == ({"a": "shipped", "d": "shipped"}, {"b": "lost"})
    # c enters; b and d are replaced by rows that arrived before and change tables.
    assert merge_drops(spark, second, path, 2) == 5
    final = ({"a": "shipped", "b": "created", "c": "created"}, {"d": "lost"})
    assert _merged(spark, path) == final
    whole = orders.tag_orders(first.unionByName(second))
    assert normalized_rows(read_cleaned(spark, path).collect()) == normalized_rows(
        whole.where("rejection_reason is null").drop("rejection_reason").collect())
    # Replays as new batches, and a rerun of an old one.
    assert merge_drops(spark, second, path, 3) == 0
    assert merge_drops(spark, first, path, 4) == 0
    assert merge_drops(spark, second, path, 2) == 5
    assert _merged(spark, path) == final


def test_merge_recovers_from_a_stop(spark):
    """A run that died before or within its commit leaves nothing that its rerun counts."""
    first, second = _two_drops(spark)
    path = f"{new_run_dir(spark, 'test_merge_stop')}/orders"
    folder = f"{path}/batch=1/_temporary/0".removeprefix("file:")
    os.makedirs(folder)
    assert merge_drops(spark, first, path, 1) == 3
    # The second batch was committed in part: some of its files are there, without a marker.
    merge_drops(spark, second.where("order_id = 'c'"), path, 2)
    os.remove(f"{path}/batch=2/_SUCCESS".removeprefix("file:"))
    assert merge_drops(spark, second, path, 2) == 5
    assert _merged(spark, path) == ({"a": "shipped", "b": "created", "c": "created"}, {"d": "lost"})


def test_gold_refresh_equals_a_rebuild(spark):
    """Orders that enter, change tables or move to another date end in the same gold tables."""
    run = new_run_dir(spark, "test_gold_refresh")
    first, second = _two_drops(spark)
    moved = second.withColumn("order_purchase_timestamp", F.lit("2017-12-31 10:00:00"))
    payments = spark.createDataFrame([(o, 1, "v", 1, Decimal(p)) for o, p in [("a", "10.10"), ("b", "20"), ("d", "5")]],
                                     ORDER_PAYMENTS)
    shoppers = spark.createDataFrame([("c", "p", "1", "x", "SP")], SHOPPERS)
    for batch, drop in ((1, first), (2, moved), (2, moved)):
        merge_drops(spark, drop, f"{run}/orders", batch)
        refresh_order_gold(spark, f"{run}/orders", batch, shoppers, payments, f"{run}/gold")
    tables = gold_from_sums(spark.read.parquet(f"{run}/gold"))
    enriched = orders.enrich_orders(orders.clean_orders(first.unionByName(moved)), shoppers, payments)
    for name, table in tables.items():
        assert normalized_rows(table.collect()) == normalized_rows(getattr(gold, name)(enriched).collect()), name


def test_invariant_checks_pass_and_fail(spark):
    t = dt.datetime(2018, 1, 5, 12, 0, 0)
    raw = _drop_rows(spark, [_row("a", "shipped", "d1.csv", 2, t), _row("b", "lost", "d1.csv", 3, t),
                             _row("a", "shipped", "d1.csv", 2, t)])
    tagged = orders.tag_orders(raw)
    cleaned = tagged.where("rejection_reason is null").drop("rejection_reason")
    quarantined = tagged.where("rejection_reason is not null")
    payments = spark.createDataFrame([("a", 1, "v", 1, None)], "order_id string, payment_sequential int, "
                                     "payment_type string, payment_installments int, payment_value decimal(12,2)")
    shoppers = spark.createDataFrame([], SHOPPERS)
    enriched = orders.enrich_orders(cleaned, shoppers, payments)
    args = [raw, cleaned, quarantined, enriched, gold.monthly_order_volume(enriched), gold.daily_revenue(enriched),
            gold.revenue_per_state(enriched)]
    assert all(r.passed for r in checks.assert_checks(checks.invariant_checks(*args)))
    broken = list(args)
    broken[1] = cleaned.unionByName(quarantined.drop("rejection_reason"))
    with pytest.raises(checks.InvariantViolated):
        checks.assert_checks(checks.invariant_checks(*broken))


def test_empty_sources_land_and_later_stages_are_skipped(spark, tmp_path):
    from orderlake.sources.schemas import RAW_SCHEMAS

    source = str(tmp_path / "empty")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{source}/{name}.parquet")
    lake = new_run_dir(spark, "test_empty")
    report = run_stages(spark, "all", source, lake).collect()
    assert sorted((r.layer, r.table_name, r.rows) for r in report) == sorted(
        ("bronze", name, 0) for name in RAW_SCHEMAS
    )
    assert not os.path.exists(f"{lake}/gold".replace("file:", ""))


def test_command_line_runs_a_stage(small_dir, tmp_path):
    import subprocess
    import sys

    from conftest import REPO

    result = subprocess.run(
        [sys.executable, "-m", "orderlake", "--stage", "bronze", "--source", small_dir, "--lake", str(tmp_path / "lake")],
        cwd=REPO, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    lines = [line.split("\t") for line in result.stdout.strip().splitlines()]
    assert len(lines) == 9 and all(layer == "bronze" for layer, _, _ in lines)


def test_gate_rejects_a_lake_whose_gold_disagrees(spark, small_dir):
    from orderlake.plans.checks import InvariantViolated
    from orderlake.plans.pipeline import check_lake, layer_paths

    lake = new_run_dir(spark, "test_gate")
    run_stages(spark, "all", small_dir, lake)
    gold_dir = layer_paths(lake)["gold"]
    monthly = spark.read.parquet(f"{gold_dir}/monthly_order_volume")
    # Double every monthly count, as a broken refresh would.
    broken = monthly.selectExpr("purchase_month", "order_volume_per_month * 2 as order_volume_per_month")
    broken.write.parquet(f"{lake}/broken_monthly")
    spark.read.parquet(f"{lake}/broken_monthly").write.mode("overwrite").parquet(f"{gold_dir}/monthly_order_volume")
    with pytest.raises(InvariantViolated):
        check_lake(spark, lake)
