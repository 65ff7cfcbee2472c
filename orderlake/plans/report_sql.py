"""The six reports as Spark SQL text over gold Parquet tables.

Analysts who prefer SQL can serve the reports straight from the gold folder with no
catalog: each gold table is bound to a view of the same name and the statement runs
on Spark. The statements order ties by key and put NULLs last, like the DataFrame
reports in ``plans.gold``, so both give the same rows in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.storage import sql_over_parquet

# Report name -> (Spark SQL over gold views, gold tables it reads).
REPORT_STATEMENTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "report_top_days": (
        """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, order_date ASC NULLS LAST) AS INT)
                  AS rank, order_date, total_revenue
           FROM (SELECT * FROM daily_revenue ORDER BY total_revenue DESC NULLS LAST, order_date ASC NULLS LAST
                 LIMIT 10)""",
        ("daily_revenue",),
    ),
    "report_average_order_value": ("SELECT average_order_value FROM average_order_value", ("average_order_value",)),
    "report_top_states": (
        """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST)
                  AS INT) AS rank, customer_state, total_revenue
           FROM (SELECT * FROM revenue_per_state ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST
                 LIMIT 10)""",
        ("revenue_per_state",),
    ),
    "report_monthly_volume": (
        """SELECT CAST(row_number() OVER (ORDER BY purchase_month ASC NULLS LAST) AS INT) AS rank,
                  purchase_month, order_volume_per_month
           FROM monthly_order_volume""",
        ("monthly_order_volume",),
    ),
    "report_payment_types": (
        """SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, payment_type ASC NULLS LAST) AS INT)
                  AS rank, payment_type, revenue
           FROM revenue_per_payment_type""",
        ("revenue_per_payment_type",),
    ),
    "report_top_categories": (
        """SELECT CAST(row_number() OVER (ORDER BY total_revenue_per_category DESC NULLS LAST,
                                                 product_category ASC NULLS LAST) AS INT) AS rank,
                  product_category, total_revenue_per_category
           FROM (SELECT product_category_name_english AS product_category, total_revenue_per_category
                 FROM top_product_category
                 ORDER BY total_revenue_per_category DESC NULLS LAST, product_category_name_english ASC NULLS LAST
                 LIMIT 10)""",
        ("top_product_category",),
    ),
}


def report_from_gold(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """Run one report's SQL over the gold Parquet tables under ``gold_dir``."""
    sql, tables = REPORT_STATEMENTS[name]
    return sql_over_parquet(spark, sql, {t: f"{gold_dir.rstrip('/')}/{t}" for t in tables})
