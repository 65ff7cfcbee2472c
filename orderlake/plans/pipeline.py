"""The layered order pipeline: bronze -> silver (+ quarantine) -> gold.

Each stage reads the layer before it from storage, so any stage can be rerun alone,
and every write replaces its table. ``run_stages`` reports one row per written table
(layer, table_name, rows); row counts come from observed writes, never from extra
count jobs. Silver is skipped when bronze orders are missing or empty, gold when silver
is. A failed step raises ``StageFailed`` and the steps that depend on it do not run;
a finished run is gated on the invariants of ``plans.checks``.

Lake layout under ``lake_dir``::

    bronze/<raw table>     silver/cleaned_orders     silver/enriched_orders
    quarantine/quarantine_orders                     gold/<gold table>
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.quality import accepted, rejected
from orderlake.plans import checks as check_plans
from orderlake.plans import gold as gold_plans
from orderlake.plans import orders as order_plans
from orderlake.sources.bronze import land_bronze
from orderlake.sources.schemas import RAW_TABLES
from orderlake.sources.storage import table_exists, write_table

STAGES = ("bronze", "silver", "gold", "all")
REPORT_SCHEMA = "layer string, table_name string, rows bigint"


class StageFailed(RuntimeError):
    """A pipeline step failed; ``written`` holds the tables written before the failure."""

    def __init__(self, message: str, written: list[tuple] | None = None):
        super().__init__(message)
        self.written = written or []


def layer_paths(lake_dir: str) -> dict[str, str]:
    root = lake_dir.rstrip("/")
    return {layer: f"{root}/{layer}" for layer in ("bronze", "silver", "quarantine", "gold")}


def _has_rows(spark: SparkSession, path: str) -> bool:
    return table_exists(spark, path) and not spark.read.parquet(path).isEmpty()


def write_clean_step(orders: DataFrame, cleaned_path: str, quarantine_path: str) -> dict[str, int]:
    """Clean raw orders into two tables and account for every raw row.

    The tagged orders feed two writes, so they are persisted once (recomputed from
    lineage if an executor is lost) instead of re-running the dedup shuffle twice. Raw
    row and NULL-key counts are observed while the persisted set is built.
    """
    raw_obs = Observation()
    observed = orders.observe(
        raw_obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("order_id").isNull()).alias("null_key_rows"),
    )
    tagged = order_plans.tag_orders(observed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantined = write_table(rejected(tagged), quarantine_path)
        cleaned = write_table(accepted(tagged), cleaned_path)
    finally:
        tagged.unpersist()
    rows_read = int(raw_obs.get["rows_read"])
    null_keys = int(raw_obs.get["null_key_rows"])
    return {
        "rows_read": rows_read,
        "null_key_rows": null_keys,
        "duplicate_rows": rows_read - null_keys - quarantined - cleaned,
        "quarantined_rows": quarantined,
        "cleaned_rows": cleaned,
    }


def run_bronze(spark: SparkSession, source_dir: str, lake_dir: str, fmt: str = "parquet",
               ingested_at: _dt.datetime | None = None) -> list[tuple]:
    report = land_bronze(spark, source_dir, layer_paths(lake_dir)["bronze"], RAW_TABLES, fmt, ingested_at).collect()
    written = [("bronze", r.table_name, r.rows_written) for r in report if r.status == "ok"]
    failed = [r.table_name for r in report if r.status != "ok"]
    if failed:
        raise StageFailed(f"bronze landing failed for: {', '.join(failed)}", written)
    return written


def run_silver(spark: SparkSession, lake_dir: str) -> list[tuple]:
    paths = layer_paths(lake_dir)
    bronze = paths["bronze"]
    if not _has_rows(spark, f"{bronze}/shop_orders"):
        return []
    try:
        orders = spark.read.parquet(f"{bronze}/shop_orders")
        counts = write_clean_step(orders, f"{paths['silver']}/cleaned_orders", f"{paths['quarantine']}/quarantine_orders")
        cleaned = spark.read.parquet(f"{paths['silver']}/cleaned_orders")
        enriched = order_plans.enrich_orders(
            cleaned, spark.read.parquet(f"{bronze}/shoppers"), spark.read.parquet(f"{bronze}/order_payments")
        )
        enriched_rows = write_table(enriched, f"{paths['silver']}/enriched_orders")
    except Exception as exc:
        raise StageFailed(f"silver stage failed: {exc}") from exc
    return [
        ("silver", "cleaned_orders", counts["cleaned_rows"]),
        ("quarantine", "quarantine_orders", counts["quarantined_rows"]),
        ("silver", "enriched_orders", enriched_rows),
    ]


def run_gold(spark: SparkSession, lake_dir: str, parallelism: int = 3) -> list[tuple]:
    paths = layer_paths(lake_dir)
    bronze, silver, gold = paths["bronze"], paths["silver"], paths["gold"]
    if not _has_rows(spark, f"{silver}/cleaned_orders"):
        return []
    try:
        tables = gold_plans.gold_tables(
            spark.read.parquet(f"{silver}/enriched_orders"),
            spark.read.parquet(f"{bronze}/order_payments"),
            spark.read.parquet(f"{bronze}/order_lines"),
            spark.read.parquet(f"{bronze}/products"),
            spark.read.parquet(f"{bronze}/category_names"),
        )
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = {name: pool.submit(write_table, df, f"{gold}/{name}") for name, df in tables.items()}
            rows = {name: f.result() for name, f in futures.items()}
    except Exception as exc:
        raise StageFailed(f"gold stage failed: {exc}") from exc
    return [("gold", name, rows[name]) for name in gold_plans.GOLD_TABLES]


def check_lake(spark: SparkSession, lake_dir: str) -> list:
    """Gate a finished lake on the laws between its bronze, silver and gold tables."""
    paths = layer_paths(lake_dir)
    read = spark.read.parquet
    checks = check_plans.invariant_checks(
        read(f"{paths['bronze']}/shop_orders"),
        read(f"{paths['silver']}/cleaned_orders"),
        read(f"{paths['quarantine']}/quarantine_orders"),
        read(f"{paths['silver']}/enriched_orders"),
        read(f"{paths['gold']}/monthly_order_volume"),
        read(f"{paths['gold']}/daily_revenue"),
        read(f"{paths['gold']}/revenue_per_state"),
    )
    return check_plans.assert_checks(checks)


def run_stages(
    spark: SparkSession, stage: str, source_dir: str, lake_dir: str, fmt: str = "parquet", gate: bool = True
) -> DataFrame:
    """Rebuild one layer (or all); return (layer, table_name, rows) per written table.

    With ``gate`` (the default), a run that wrote gold tables is checked against the
    lake's invariants and fails with ``InvariantViolated`` when one does not hold.
    """
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    written: list[tuple] = []
    try:
        if stage in ("bronze", "all"):
            written += run_bronze(spark, source_dir, lake_dir, fmt)
        if stage in ("silver", "all"):
            written += run_silver(spark, lake_dir)
        if stage in ("gold", "all"):
            gold_written = run_gold(spark, lake_dir)
            written += gold_written
            if gate and gold_written:
                check_lake(spark, lake_dir)
    except StageFailed as exc:
        exc.written = written + exc.written
        raise
    return spark.createDataFrame(written, REPORT_SCHEMA)
