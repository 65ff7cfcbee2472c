"""Invariant checks that gate a finished run.

Each check is a one-row aggregate (left_value, right_value); the checks are unioned,
so the whole gate is one job over the run's tables. ``assert_checks`` raises when any
check fails, which stops whatever depends on the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.profile import union_all

CHECK_NAMES = ("rows_accounted", "keys_disjoint", "enriched_rows", "volume_total", "daily_vs_state_revenue")


class InvariantViolated(RuntimeError):
    pass


def _check(df: DataFrame, name: str, left: F.Column, right: F.Column, tolerance: F.Column | None = None) -> DataFrame:
    tol = F.lit(0.0) if tolerance is None else tolerance
    return df.agg(
        F.lit(name).alias("check_name"),
        left.cast("double").alias("left_value"),
        right.cast("double").alias("right_value"),
        tol.cast("double").alias("_tolerance"),
    )


def invariant_checks(
    raw_orders: DataFrame,
    cleaned: DataFrame,
    quarantined: DataFrame,
    enriched: DataFrame,
    monthly: DataFrame,
    daily: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """(check_name, left_value, right_value, passed) for the laws of a run's tables.

    rows_accounted: raw rows = NULL-key rows + surplus rows of repeated ids (from a
        distinct count of raw ids) + quarantined rows + cleaned rows.
    keys_disjoint: order ids present in both cleaned and quarantined tables = 0.
    enriched_rows: enriched rows = cleaned rows.
    volume_total: monthly volumes sum to the enriched rows.
    daily_vs_state_revenue: the two revenue tables agree within per-group rounding
        (0.005 per row of the two tables together).
    """
    one = F.lit(1)
    zero = F.lit(0)
    # Per-table counts as one union, aggregated once.
    counts = union_all(
        [
            raw_orders.select(
                one.alias("raw"),
                F.when(F.col("order_id").isNull(), one).otherwise(zero).alias("null_keys"),
                F.col("order_id").alias("raw_id"),
                zero.alias("cleaned"),
                zero.alias("quarantined"),
                zero.alias("enriched"),
            ),
            cleaned.select(zero.alias("raw"), zero.alias("null_keys"), F.lit(None).cast("string").alias("raw_id"),
                           one.alias("cleaned"), zero.alias("quarantined"), zero.alias("enriched")),
            quarantined.select(zero.alias("raw"), zero.alias("null_keys"), F.lit(None).cast("string").alias("raw_id"),
                               zero.alias("cleaned"), one.alias("quarantined"), zero.alias("enriched")),
            enriched.select(zero.alias("raw"), zero.alias("null_keys"), F.lit(None).cast("string").alias("raw_id"),
                            zero.alias("cleaned"), zero.alias("quarantined"), one.alias("enriched")),
        ]
    ).agg(
        F.coalesce(F.sum("raw"), zero).alias("raw"),
        F.coalesce(F.sum("null_keys"), zero).alias("null_keys"),
        F.count_distinct("raw_id").alias("distinct_ids"),
        F.coalesce(F.sum("cleaned"), zero).alias("cleaned"),
        F.coalesce(F.sum("quarantined"), zero).alias("quarantined"),
        F.coalesce(F.sum("enriched"), zero).alias("enriched"),
    )
    surplus = F.col("raw") - F.col("null_keys") - F.col("distinct_ids")
    rows_accounted = counts.select(
        F.lit("rows_accounted").alias("check_name"),
        F.col("raw").cast("double").alias("left_value"),
        (F.col("null_keys") + surplus + F.col("quarantined") + F.col("cleaned")).cast("double").alias("right_value"),
        F.lit(0.0).alias("_tolerance"),
    )
    enriched_rows = counts.select(
        F.lit("enriched_rows").alias("check_name"),
        F.col("enriched").cast("double").alias("left_value"),
        F.col("cleaned").cast("double").alias("right_value"),
        F.lit(0.0).alias("_tolerance"),
    )
    both = cleaned.select("order_id").join(quarantined.select("order_id"), "order_id", "left_semi")
    keys_disjoint = _check(both, "keys_disjoint", F.count(F.lit(1)), F.lit(0))
    volume = union_all(
        [
            monthly.select(F.col("order_volume_per_month").cast("bigint").alias("v"), zero.cast("bigint").alias("e")),
            enriched.select(zero.cast("bigint").alias("v"), one.cast("bigint").alias("e")),
        ]
    )
    volume_total = _check(volume, "volume_total", F.coalesce(F.sum("v"), zero), F.coalesce(F.sum("e"), zero))
    revenue = union_all(
        [
            daily.select(F.col("total_revenue").alias("d"), F.lit(None).cast("double").alias("s")),
            states.select(F.lit(None).cast("double").alias("d"), F.col("total_revenue").alias("s")),
        ]
    )
    daily_vs_state = _check(
        revenue,
        "daily_vs_state_revenue",
        F.coalesce(F.sum("d"), F.lit(0.0)),
        F.coalesce(F.sum("s"), F.lit(0.0)),
        F.lit(0.005) * F.count(F.lit(1)),
    )
    checks = union_all([rows_accounted, keys_disjoint, enriched_rows, volume_total, daily_vs_state])
    return checks.select(
        "check_name",
        "left_value",
        "right_value",
        (F.abs(F.col("left_value") - F.col("right_value")) <= F.col("_tolerance") + F.lit(1e-9)).alias("passed"),
    )


def assert_checks(checks: DataFrame) -> list:
    """Collect the (few) check rows and raise ``InvariantViolated`` if any failed."""
    rows = checks.collect()
    failed = [r.check_name for r in rows if not r.passed]
    if failed:
        raise InvariantViolated(f"run invariants failed: {', '.join(failed)}")
    return rows
