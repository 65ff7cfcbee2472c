"""Relations, keys and value distributions against plain versions over the same rows."""

from __future__ import annotations

import glob
import itertools
import math
import os
import tempfile
import time

import pytest
from conftest import data_dir, duck_rows, duck_views, spark_rows
from pyspark.sql import functions as F

from orderlake.operators import discovery, distributions
from orderlake.plans import discovery as plans
from orderlake.sources.schemas import RAW_SCHEMAS

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.mark.parametrize(
    ("job", "sql"),
    [(plans.foreign_key_discovery, plans.FOREIGN_KEYS_SQL), (plans.frequent_values, plans.FREQUENT_VALUES_SQL)],
    ids=["foreign keys", "frequent values"],
)
def test_job_equals_statement(spark, folder, job, sql):
    df = job(spark, folder)
    columns, expected = duck_rows(duck_views(folder), sql)
    assert df.columns == columns
    assert spark_rows(df) == expected


def plain_dependencies(rows: list[tuple], names: list[str]) -> set:
    """Tests every column set from small to large, unless a part of it does the same."""
    rows = list(set(rows))
    found: dict = {}
    for size in range(len(names) + 1):
        for columns in itertools.combinations(range(len(names)), size):
            groups: dict = {}
            for r in rows:
                groups.setdefault(tuple(r[c] for c in columns), []).append(r)
            for target in {*range(len(names)), None} - set(columns):
                if any(set(part) <= set(columns) for part in found.get(target, ())):
                    continue
                if all(len(g if target is None else {r[target] for r in g}) == 1 for g in groups.values()):
                    found.setdefault(target, []).append(columns)
    return {(tuple(names[c] for c in s), None if t is None else names[t]) for t, sets in found.items() for s in sets}


def test_dependencies_equal_plain_search(spark, folder):
    found: dict = {name: set() for name in RAW_SCHEMAS}
    for r in plans.column_dependencies(spark, folder).collect():
        found[r.table_name].add((tuple(filter(None, r.determinant.split(", "))), r.determined_column))
    for name, schema in RAW_SCHEMAS.items():
        rows = [tuple(r) for r in spark.read.schema(schema).parquet(f"{folder}/{name}.parquet").collect()]
        assert found[name] == plain_dependencies(rows, schema.names), name


@pytest.mark.parametrize("rows", [[], [(1, None, 0.0)], [(1, None, 0.0), (1, None, -0.0)], [(1, None, 0.0), (1, "", 0.0), (2, "a", 0.0), (2, "a", 1.0)]])
def test_dependencies_of_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "a int, b string, c double")
    assert set(discovery.column_dependencies(spark, df)) == plain_dependencies(rows, df.columns)


def test_dependencies_of_a_table_searched_in_parts(spark):
    rows = [(k // 2, k % 7 if k % 5 else None, f"{k * k % 11}", k % 3) for k in range(60)] + [(0, None, "0", 0)] * 3
    df = spark.createDataFrame(rows, "a int, b int, c string, value int")
    expected = plain_dependencies(rows, df.columns)
    assert set(discovery.column_dependencies(spark, df, job_rows=1)) == expected
    assert set(discovery.column_dependencies(spark, df)) == expected


def test_dependencies_leave_no_shuffle_files(spark, tmp_path):
    for name, schema in RAW_SCHEMAS.items():
        spark.range(5).select(*[F.col("id").cast("string").try_cast(f.dataType).alias(f.name) for f in schema]).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())

    def shuffled() -> set[str]:
        return {p for pattern in ("", "*/") for p in glob.glob(f"{folder}/{pattern}blockmgr-*/*/shuffle_*.data")}

    before = shuffled()
    assert plans.column_dependencies(spark, str(tmp_path)).collect()
    end = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left


def test_references_compare_values_of_one_type(spark):
    tables = {
        "child": spark.createDataFrame([(1, "x"), (1, "y" * 99), (2, None), (None, "z")], "n int, s string"),
        "parent": spark.createDataFrame([(1, "x", 1.0), (2, "y" * 99, 2.0), (2, "Z", math.nan)], "n bigint, s string, d double"),
        "empty": spark.createDataFrame([], "n int, s string"),
    }
    found = {tuple(r) for r in discovery.column_references(tables, max_orphan_percent=34).collect()}
    assert found == {
        ("child", "n", "parent", "n", 3, 0), ("parent", "n", "child", "n", 3, 0),
        ("child", "s", "parent", "s", 3, 1), ("parent", "s", "child", "s", 3, 1),
    }


def in_bounds(values: list[float], q: float, x: float) -> bool:
    def key(v: float) -> tuple:
        return (math.isnan(v), 0.0 if math.isnan(v) else v)

    n = len(values)
    smaller, up_to = sum(key(v) < key(x) for v in values), sum(key(v) <= key(x) for v in values)
    return any(key(v) == key(x) for v in values) and smaller <= (q + 0.005) * n and up_to >= (q - 0.005) * n


def assert_quantiles(row, values: list[float]) -> None:
    assert row.value_count == len(values)
    found = [row[c] for c in ("minimum", *distributions.FRACTIONS, "maximum")]
    if not values:
        assert found == [None] * 7
        return
    for q, x in zip((0.0, *distributions.FRACTIONS.values(), 1.0), found, strict=True):
        assert in_bounds(values, q, x), (row, q)


def test_quantiles_are_within_bounds(spark, folder):
    for r in plans.column_quantiles(spark, folder).collect():
        table = spark.read.parquet(f"{folder}/{r.table_name}.parquet").select(r.column_name)
        assert_quantiles(r, [float(v) for (v,) in table.collect() if v is not None])


@pytest.mark.parametrize(
    "values",
    [[], [None], [5.0], [math.nan] * 3 + [1.0], [math.inf] * 50 + [math.nan] * 30 + [float(k) for k in range(20)], [float(k * 7919 % 20_011) for k in range(20_000)]],
)
def test_quantiles_of_odd_columns(spark, values):
    df = spark.createDataFrame([(v, "x") for v in values], "v double, s string").repartition(7)
    row = distributions.column_quantiles(df, "t").first()
    assert_quantiles(row, [v for v in values if v is not None])


def test_frequent_values_as_text(spark):
    numbers = [1.25e-7, -3.0e9, 123456789.125, 0.5, -0.0, 1e22]
    df = spark.createDataFrame([(v, f"{k}") for v in numbers for k in range(10)] + [(None, None)] * 5000, "v double, s string")
    found = {(r.column_name, r.value): (r.value_rows, r.value_share) for r in distributions.frequent_values(df, "t").collect()}
    texts = ["0.000000125", "-3000000000.0", "123456789.125", "0.5", "0.0", "10000000000000000000000.0"]
    assert found == {("v", t): (10, 1 / 6) for t in texts} | {("s", f"{k}"): (6, 0.1) for k in range(10)}
