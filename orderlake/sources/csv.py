"""Headed CSV text: a writer and a declared-schema reader that round-trip exactly.

NULL is an empty field and empty text is ``""``; quotes are escaped by doubling (RFC 4180)
and white space is never trimmed. Columns are found by their header names, in any order; a
file with a missing or an unknown column is refused, not read into the wrong places.

Any text may hold line breaks. Files in which a record spans lines are found first, by an odd
number of quotes in a line. Each of those is read by one task, so write many files of moderate
size. Spark splits all other files, whatever their size.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}
# Spark fills an empty field with its marker for NULL; this one can't be mistaken for text.
READ_OPTIONS = {
    **_COMMON, "nullValue": "\0null\0", "emptyValue": "", "mode": "FAILFAST", "enforceSchema": "false", "multiLine": "true",
}
LINE_OPTIONS = {**READ_OPTIONS, "multiLine": "false"}


class HeaderMismatch(ValueError):
    """A CSV file lacks a declared column or has one that isn't declared."""


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed CSV text, one file per partition."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def split_by_record_lines(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The CSV files of ``path``: those with a record that spans lines, and the others."""
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    spanning = lines.where(quotes % 2 == 1).select(F.input_file_name().alias("file")).distinct()
    found = {r.file for r in spanning.collect()}
    files = sorted(lines.inputFiles())
    return [unquote(f) for f in files if f in found], [unquote(f) for f in files if f not in found]


def _read_files(spark: SparkSession, path: str, read: Callable[[dict[str, str], list[str]], DataFrame]) -> DataFrame:
    """What ``read`` returns for reader options and files, over all files of ``path``."""
    spanning, plain = split_by_record_lines(spark, path)
    if not spanning:
        return read(LINE_OPTIONS, [path])
    return read(READ_OPTIONS, spanning).union(read(LINE_OPTIONS, plain)) if plain else read(READ_OPTIONS, [path])


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of headed CSV text, in file order."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV text with every column as text."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in csv_header(spark, path)])
    return _read_files(spark, path, lambda options, files: spark.read.schema(schema).options(**options).csv(files))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, file_column: str | None = None) -> DataFrame:
    """Headed CSV text as the columns of ``schema``, found by header name.

    ``file_column`` names a further column for the bare name of each row's file.
    """
    header = csv_header(spark, path)
    if sorted(header) != sorted(schema.names):
        raise HeaderMismatch(f"{path}: expected the columns {schema.names}, found {header}")
    in_file_order = T.StructType([schema[name] for name in header])
    file = [F.col("_metadata.file_name").alias(file_column)] if file_column else []

    def read(options: dict[str, str], files: list[str]) -> DataFrame:
        return spark.read.schema(in_file_order).options(**options).csv(files).select(*schema.names, *file)

    return _read_files(spark, path, read)


def csv_roundtrip(spark: SparkSession, df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write ``df`` as CSV under ``path`` and return the rows read back with ``schema``."""
    write_csv(df, path)
    return read_csv(spark, path, schema)


# Types that text is tested for, in order; the first that fits every non-empty value is taken.
_DAY = r"\d{4}-\d{2}-\d{2}"
_FORMS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": _DAY,
    "timestamp": _DAY + r" \d{2}:\d{2}:\d{2}(\.\d+)?",
    "boolean": "(?i)(true|false)",
}


def infer_types(text: DataFrame) -> DataFrame:
    """(ordinal, column_name, inferred_type) of a table read as text, judged by all its values.

    One aggregation over the table. Whole numbers may have leading zeros; dates and times must
    be real and written ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``. Columns without values and
    those that fit no type are 'string'.
    """
    def fits(c: str, dtype: str):
        # Without a time zone, as no hour is missing then.
        target = "timestamp_ntz" if dtype == "timestamp" else dtype
        value = F.col(f"`{c}`")
        good = value.rlike(rf"\A({_FORMS[dtype]})\z") & value.try_cast(target).isNotNull()
        return F.bool_and(F.when(value != "", good))

    def inferred(c: str):
        choice = F.coalesce(*[F.when(fits(c, t), F.lit(t)) for t in _FORMS], F.lit("string"))
        return choice.alias("inferred_type")

    columns = [F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), inferred(c))
               for i, c in enumerate(text.columns, start=1)]
    return text.agg(F.array(*columns).alias("found")).select(F.inline("found"))


def land_inferred_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write a CSV file without a declared schema as a typed Parquet table; return its types."""
    text = read_csv_text(spark, path)
    types = infer_types(text).collect()
    typed = text.select(*[F.col(f"`{t.column_name}`").try_cast(t.inferred_type).alias(t.column_name) for t in types])
    typed.write.mode("overwrite").parquet(table_path)
    return spark.createDataFrame(types, "ordinal int, column_name string, inferred_type string")
