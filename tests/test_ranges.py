"""Operators over ranges of time and space against plain versions, with one key in most rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from conftest import data_dir, duck_rows, duck_views, spark_rows
from pyspark.sql import functions as F

from orderlake.operators import ranges
from orderlake.plans import ranges as plans

START = dt.datetime(2024, 2, 28)


@pytest.mark.parametrize(
    ("folder", "job", "sql"),
    [
        ("sf0.001", plans.persons_between_dates, plans.PERSONS_BETWEEN_DATES_SQL),
        ("sf0.001", plans.price_as_of_order, plans.PRICE_AS_OF_ORDER_SQL),
        ("odd", plans.price_as_of_order, plans.PRICE_AS_OF_ORDER_SQL),
        ("sf0.001", plans.user_sessions, plans.USER_SESSIONS_SQL),
        ("odd", plans.user_sessions, plans.USER_SESSIONS_SQL),
        ("sf0.001", plans.sellers_within_distance, plans.SELLERS_WITHIN_DISTANCE_SQL),
        ("odd", plans.sellers_within_distance, plans.SELLERS_WITHIN_DISTANCE_SQL),
    ],
)
def test_job_equals_statement(spark, folder, job, sql):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip(f"no test tables in {data_dir(folder)}")
    df = job(spark, data_dir(folder))
    columns, expected = duck_rows(duck_views(data_dir(folder)), sql)
    assert df.columns == columns
    assert spark_rows(df) == expected


def timed_rows(seed: int) -> list[tuple]:
    """(key, time, value) with equal times, gaps of exactly half an hour, and NULLs."""
    rng = random.Random(seed)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", None]), START + dt.timedelta(minutes=30 * rng.randrange(300)), rng.choice([None, 1, 2, 3]))
        for _ in range(600)
    ]
    return rows + [("hot", None, 5), ("b", START + dt.timedelta(minutes=30, microseconds=1), 7)]


def test_latest_before_equals_plain_version(spark):
    rows = timed_rows(1)
    expected = []
    for key, at, value in rows:
        earlier = [(t, v) for k, t, v in rows if None not in (at, t, v, key) and k == key and t < at]
        expected.append((key, at, value, *max(earlier, default=(None, None))))
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, value int").withColumn("at", F.col("at").cast("timestamp"))
    found = ranges.latest_before(df, "key", "at", "value").select("key", "at", "value", "latest.time", "latest.value")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_sessions_equal_plain_version(spark):
    rows = timed_rows(2) + [("long", START + dt.timedelta(minutes=30 * k), 1) for k in range(100)]
    expected: list = []
    last: dict = {}
    for key, at in sorted((k, t) for k, t, _ in rows if k and t):
        if key in last and at - last[key][2] <= dt.timedelta(minutes=30):
            last[key][2:] = [at, last[key][3] + 1]
        else:
            last[key] = [key, at, at, 1]
            expected.append(last[key])
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, value int")
    found = ranges.sessions(df, "key", "at", F.expr("INTERVAL 30 MINUTES")).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))
    assert max(r.session_end - r.session_start for r in found) > dt.timedelta(days=1)


def test_distinct_between_equals_plain_version(spark):
    rows = [(k, t and t.date()) for k, t, _ in timed_rows(3)] + [(f"p{k}", START.date() + dt.timedelta(days=k % 9 * 40)) for k in range(30)]
    days = sorted({d for k, d in rows if k and d})
    expected = [(a, b, len({k for k, d in rows if k and d and a <= d <= b})) for a in days for b in days if a <= b]
    found = ranges.distinct_between(spark.createDataFrame(rows, "who string, day date"), "who", "day").collect()
    assert sorted(map(tuple, found)) == expected
    assert ranges.distinct_between(spark.createDataFrame([], "who string, day date"), "who", "day").count() == 0


def test_places_within_equals_all_pairs(spark):
    """Includes both poles, the 180th meridian and the same place twice."""
    rng = random.Random(4)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(90 - rng.random(), rng.uniform(-180, 180)) for _ in range(20)] + [(-90.0, 0.0), (-89.5, 100.0)]
    spots += [(rng.random(), s * (180 - rng.random())) for s in (-1, 1) for _ in range(15)] + [(0.0, 180.0), (0.0, -180.0), (10.0, 10.0), (10.0, 10.0)]

    def km(a, b):
        (la, ga), (lb, gb) = ([math.radians(x) for x in p] for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((gb - ga) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    df = spark.createDataFrame([(k, p) for k, p in enumerate(spots)], "name int, place struct<lat: double, lng: double>")
    for limit in (100, 3000, 20_100):
        found = {(r.a, r.b) for r in ranges.places_within(df, df, limit).collect()}
        assert found == {(a, b) for a in range(len(spots)) for b in range(len(spots)) if km(spots[a], spots[b]) <= limit}
