"""Data profiles of the raw tables, used to design and monitor the cleaning rules.

All profiles are aggregations over whole tables. Several counts of one table come
from a single aggregation; profiles that combine tables union one-row aggregates
instead of joining them, so no plan needs a join or a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timestamps import is_strict_timestamp_text, lenient_timestamp
from orderlake.operators import profile as prof
from orderlake.operators.ranking import top_k
from orderlake.plans.orders import CLEANED_ORDERS_SQL, ORDER_TIME_COLUMNS
from orderlake.sources.bronze import read_bronze
from orderlake.sources.schemas import RAW_SCHEMAS, RAW_TABLES, sql_type_name

SCHEMA_ROWS = "table_name string, ordinal int, column_name string, data_type string, nullable boolean"

# Foreign keys between the raw tables: (child table, child column, parent table, parent column).
RELATIONS = (
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)


def null_counts(orders: DataFrame) -> DataFrame:
    return prof.null_counts(
        orders,
        {
            "null_order_ids": "order_id",
            "null_approved": "order_approved_at",
            "null_delivered": "order_delivered_customer_date",
            "null_status": "order_status",
        },
    )


def status_counts(orders: DataFrame) -> DataFrame:
    return prof.value_counts(orders, "order_status", "count")


def missing_delivery_by_status(orders: DataFrame) -> DataFrame:
    return prof.nulls_by_group(orders, "order_status", "order_delivered_customer_date", "total", "null_delivery_date")


def delivered_time_preview(orders: DataFrame, n: int = 5) -> DataFrame:
    """Raw time text of ``n`` orders that have a customer delivery time."""
    return (
        orders.where(F.col("order_delivered_customer_date").isNotNull())
        .select("order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date")
        .limit(n)
    )


def key_coverage(cleaned: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct cleaned order ids beside distinct paid order ids, from one aggregation."""
    a = cleaned.select(F.col("order_id").alias("_orders"), F.lit(None).cast("string").alias("_paid"))
    b = payments.select(F.lit(None).cast("string").alias("_orders"), F.col("order_id").alias("_paid"))
    return a.unionByName(b).agg(
        F.count_distinct("_orders").alias("orders_count"),
        F.count_distinct("_paid").alias("payment_orders_count"),
    )


def most_split_payments(payments: DataFrame, n: int = 5) -> DataFrame:
    rows = prof.repeated_keys(payments, "order_id", "payment_rows")
    return top_k(rows, [F.col("payment_rows").desc(), F.col("order_id").asc_nulls_last()], n)


def key_completeness(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return prof.key_completeness(orders, "order_id", "shop_orders").unionByName(
        prof.key_completeness(lines, "order_id", "order_lines")
    )


def customer_cardinalities(shoppers: DataFrame, approximate: bool = False) -> DataFrame:
    cols = {"unique_customer_id": "customer_id", "unique_customer_unique_id": "customer_unique_id"}
    return prof.approx_distinct_counts(shoppers, cols) if approximate else prof.distinct_counts(shoppers, cols)


def table_schemas(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [r for name, df in tables.items() for r in prof.schema_rows(df, name)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def all_columns(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    return prof.tables_column_profile(tables, approximate)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return prof.union_all([prof.exact_duplicates(df, name) for name, df in tables.items()])


def bronze_columns(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Type, rows, NULLs and distinct values of every source column in the bronze tables."""
    tables = {n: read_bronze(spark, bronze_dir, n).select(*schema.names) for n, schema in RAW_SCHEMAS.items()}
    types = [(n, f.name, sql_type_name(f.dataType)) for n, df in tables.items() for f in df.schema]
    typed = spark.createDataFrame(types, "table_name string, column_name string, data_type string")
    return typed.join(prof.tables_column_profile(tables), ["table_name", "column_name"])


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """(relation, child_rows, orphan_rows, orphan_keys) for one foreign key.

    Child rows are counted per key before the join, so a hot key (one product on a
    tenth of all lines) is one row in the join, and parent keys are deduplicated first.
    """
    per_key = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_k")).distinct()
    marked = per_key.join(parents.withColumn("_found", F.lit(True)), "_k", "left")
    orphan = F.col("_found").isNull()
    return marked.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    )


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return prof.union_all(
        [
            orphan_keys(tables[c], cc, tables[p], pc, f"{c}.{cc}->{p}.{pc}")
            for c, cc, p, pc in RELATIONS
        ]
    )


def timestamp_parse_failures(orders: DataFrame) -> DataFrame:
    """Per time column: present values, values failing the lenient rule, lenient-only values."""
    aggs: list[Column] = []
    for i, c in enumerate(ORDER_TIME_COLUMNS):
        present = F.col(c).isNotNull()
        parsed = lenient_timestamp(c).isNotNull()
        aggs += [
            F.count(F.col(c)).alias(f"_p{i}"),
            F.count_if(present & ~parsed).alias(f"_f{i}"),
            F.count_if(parsed & ~is_strict_timestamp_text(c)).alias(f"_l{i}"),
        ]
    one = orders.agg(*aggs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_p{i}").cast("bigint").alias("present_values"),
                    F.col(f"_f{i}").cast("bigint").alias("failed_values"),
                    F.col(f"_l{i}").cast("bigint").alias("lenient_values"),
                )
                for i, c in enumerate(ORDER_TIME_COLUMNS)
            ]
        )
    ).alias("p")
    return one.select(per_col).select("p.*")


# DuckDB SQL over the raw tables stating what the profiles return.

NULL_COUNTS_SQL = """
SELECT count(*) - count(order_id) AS null_order_ids,
       count(*) - count(order_approved_at) AS null_approved,
       count(*) - count(order_delivered_customer_date) AS null_delivered,
       count(*) - count(order_status) AS null_status
FROM shop_orders
"""

STATUS_COUNTS_SQL = "SELECT order_status, count(*) AS count FROM shop_orders GROUP BY 1"

SURPLUS_ORDER_ROWS_SQL = "SELECT count(*) - count(DISTINCT order_id) AS duplicate_order_ids FROM shop_orders"

MISSING_DELIVERY_BY_STATUS_SQL = """
SELECT order_status, count(*) AS total, count(*) - count(order_delivered_customer_date) AS null_delivery_date
FROM shop_orders GROUP BY 1
"""

ORDER_ROW_COUNT_SQL = "SELECT count(*) AS total_record_count FROM shop_orders"

MOST_SPLIT_PAYMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_rows DESC, order_id) AS INTEGER) AS rank, order_id, payment_rows
FROM (SELECT order_id, count(*) AS payment_rows FROM order_payments GROUP BY 1 HAVING count(*) > 1)
ORDER BY rank LIMIT 5
"""

CUSTOMER_CARDINALITIES_SQL = """
SELECT count(DISTINCT customer_id) AS unique_customer_id,
       count(DISTINCT customer_unique_id) AS unique_customer_unique_id
FROM shoppers
"""

KEY_COMPLETENESS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS total_count, count(order_id) AS order_count FROM shop_orders
UNION ALL
SELECT 'order_lines', count(*), count(order_id) FROM order_lines
"""

ROWS_IN_REPEATED_KEYS_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS rows_in_repeated_keys
FROM (SELECT order_id, count(*) AS n FROM order_lines GROUP BY 1 HAVING count(*) > 1)
"""

ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS relation,
       count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{pc} = t.{cc})) AS orphan_rows,
       count(DISTINCT t.{cc}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{pc} = t.{cc})) AS orphan_keys
FROM {c} t WHERE t.{cc} IS NOT NULL"""
    for c, cc, p, pc in RELATIONS
)

_LENIENT_PREFIX = "^(\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2})"

TIMESTAMP_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count({c}) AS present_values,
       count(*) FILTER (WHERE {c} IS NOT NULL AND try_strptime(regexp_extract({c}, '{_LENIENT_PREFIX}', 1),
                                                   '%Y-%m-%d %H:%M:%S') IS NULL) AS failed_values,
       count(*) FILTER (WHERE try_strptime(regexp_extract({c}, '{_LENIENT_PREFIX}', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                          AND NOT regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'))
         AS lenient_values
FROM shop_orders"""
    for c in ORDER_TIME_COLUMNS
)


def _all_columns_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


ALL_COLUMNS_PROFILE_SQL = _all_columns_sql()

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows
FROM {t}"""
    for t in RAW_TABLES
)

KEY_COVERAGE_SQL = f"""
SELECT (SELECT count(DISTINCT order_id) FROM ({CLEANED_ORDERS_SQL})) AS orders_count,
       (SELECT count(DISTINCT order_id) FROM order_payments) AS payment_orders_count
"""
