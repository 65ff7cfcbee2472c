"""Column expressions: lenient timestamps, money rounding and the cleaning rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions.money import money_sum, rounded
from orderlake.functions.rules import order_rules
from orderlake.functions.timestamps import is_strict_timestamp_text, lenient_timestamp, utc_date, utc_month
from orderlake.operators.quality import tag_by_rules
from orderlake.plans import jobs

PARSE_CASES = [
    ("2018-01-05 03:04:05", dt.datetime(2018, 1, 5, 3, 4, 5), True),
    ("2018-1-5 3:04:05", dt.datetime(2018, 1, 5, 3, 4, 5), False),
    ("2018-01-05 03:04:05 -03", dt.datetime(2018, 1, 5, 3, 4, 5), False),
    ("2018-1-5 3:4:5x", dt.datetime(2018, 1, 5, 3, 4, 5), False),
    ("2016-02-29 23:59:59", dt.datetime(2016, 2, 29, 23, 59, 59), True),
    ("2018-02-30 00:00:00", None, True),
    ("2018-13-01 00:00:00", None, True),
    ("2018-01-05 24:00:00", None, True),
    ("2018-01-05", None, False),
    ("2018-01-05T03:04:05", None, False),
    ("02018-01-05 03:04:05", None, False),
    ("", None, False),
    ("n/a", None, False),
    (None, None, None),
]


def test_lenient_timestamp_cases(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in PARSE_CASES], "s string")
    rows = df.select(
        "s",
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), lenient_timestamp("s").cast("timestamp_ntz")).alias("t"),
        is_strict_timestamp_text("s").alias("strict"),
    ).collect()
    got = {r.s: (r.t, r.strict) for r in rows}
    for text, expected, strict in PARSE_CASES:
        assert got[text][0] == expected, text
        assert got[text][1] == strict, text


def test_parse_is_independent_of_session_time_zone(spark):
    df = spark.createDataFrame([("2018-01-05 23:30:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(
            utc_date(lenient_timestamp("s")).alias("d"), utc_month(lenient_timestamp("s")).alias("m")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2018, 1, 5)
    assert row.m == "2018-01"


def test_money_sum_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [("a", Decimal("0.005")), ("a", Decimal("1.000")), ("b", None), ("c", Decimal("-0.005"))],
        "k string, v decimal(12,3)",
    )
    got = {r.k: r.total for r in df.groupBy("k").agg(rounded(money_sum("v")).alias("total")).collect()}
    assert got == {"a": 1.01, "b": None, "c": -0.01}


def test_rules_first_match_wins(spark):
    rows = [
        ("1", None, "2018-01-01 00:00:00"),
        ("2", "Delivered", None),
        ("3", "delivered ", "2018-01-01 00:00:00"),
        ("4", "lost", None),
        ("5", "delivered", None),
        ("6", "delivered", "junk"),
        ("7", "delivered", "2018-01-01 00:00:00"),
        ("8", "shipped", None),
        ("9", "canceled", None),
    ]
    df = spark.createDataFrame(rows, "id string, order_status string, d string").withColumn(
        "order_delivered_customer_date", lenient_timestamp("d")
    )
    got = {r.id: r.rejection_reason for r in tag_by_rules(df, order_rules()).collect()}
    assert got == {
        "1": "invalid_status",
        "2": "invalid_status",
        "3": "invalid_status",
        "4": "invalid_status",
        "5": "delivered_missing_date",
        "6": "delivered_missing_date",
        "7": None,
        "8": None,
        "9": None,
    }


def test_jobs_do_not_depend_on_session_time_zone(spark):
    import os

    from conftest import data_dir, spark_rows
    from orderlake.plans import gold, jobs
    from orderlake.sources.raw import RawTables

    folder = data_dir("sf0.001")
    if not os.path.isdir(folder):
        return

    def run():
        raw = RawTables(spark, folder)
        enriched = jobs._enriched(raw)
        return (spark_rows(gold.daily_revenue(enriched)), spark_rows(gold.monthly_order_volume(enriched)),
                spark_rows(jobs.clean_row_accounting(spark, folder)))

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc


def test_typed_timestamps_pass_through_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.sql("select timestamp_seconds(1500000000) as t").select(F.unix_seconds(lenient_timestamp("t"))).first()
        assert row[0] == 1500000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_strict_form_refuses_a_final_line_break(spark):
    texts = spark.createDataFrame([("2018-01-05 03:04:05",), ("2018-01-05 03:04:05\n",)], "t string")
    assert [r[0] for r in texts.select(is_strict_timestamp_text("t")).collect()] == [True, False]


def test_schema_profile_shows_stored_columns(spark, tmp_path):
    for name in jobs.PROFILED_SCHEMA_TABLES:
        spark.sql("select 'a' as customer_id, 1 as loyalty_points").write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.profile_schema(spark, str(tmp_path)).where("table_name = 'shoppers'").collect()
    assert {(r.column_name, r.data_type) for r in found} == {("customer_id", "string"), ("loyalty_points", "int")}
