"""Readers for the raw source tables.

A raw table is ``<source_dir>/<name>.<fmt>`` (a file or a directory of part files).
Parquet is read with the declared schema, so only the columns a plan uses are scanned
and filters reach the Parquet reader. CSV sources go through ``sources.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources import csv as csv_source
from orderlake.sources.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet", file_column: str | None = None) -> DataFrame:
    """One raw table with its declared schema, and each row's file name as ``file_column`` if given."""
    schema = RAW_SCHEMAS[name]
    path = raw_path(source_dir, name, fmt)
    if fmt == "parquet":
        rows = spark.read.schema(schema).parquet(path)
        return rows.withColumn(file_column, F.col("_metadata.file_name")) if file_column else rows
    if fmt == "csv":
        return csv_source.read_csv(spark, path, schema, file_column)
    raise ValueError(f"unsupported raw format: {fmt}")


def found_schema(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> T.StructType:
    """The schema a raw table actually carries.

    CSV text has no types: its known columns count as what they are declared to be, and
    values that don't fit fail when they are read.
    """
    path = raw_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path).schema
    declared = {f.name: f for f in RAW_SCHEMAS[name]}
    return T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in csv_source.csv_header(spark, path)])


class RawTables:
    """Lazy accessors for the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name, self.fmt)

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def zip_geo(self) -> DataFrame:
        return self.table("zip_geo")

    @property
    def category_names(self) -> DataFrame:
        return self.table("category_names")
