"""Relations found in the data alone: columns that refer to others, keys, and dependent columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orderlake.operators.profile import exact_text, union_all
from orderlake.sources.schemas import sql_type_name
from orderlake.sources.storage import new_run_dir

LONG_VALUE = 64
BROADCAST_VALUES = 1_000_000


def _exact_value(df: DataFrame, name: str) -> Column:
    """Text that two values share exactly when they are equal; -0.0 equals 0.0."""
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return (F.col(name) + F.lit(0.0)).cast("string")
    return exact_text(df, name)


def _value_key(df: DataFrame, name: str) -> Column:
    """The exact value, but long text by its digest, so that keys stay short."""
    text = _exact_value(df, name)
    return F.when(F.length(text) < LONG_VALUE, text).otherwise(F.sha2(text, 256))


def column_references(tables: dict[str, DataFrame], max_orphan_percent: int = 5) -> DataFrame:
    """Pairs of columns where nearly all values of the child occur in the parent.

    Returns ``child_table``, ``child_column``, ``parent_table``, ``parent_column``,
    ``child_rows`` (with a value) and ``orphan_rows`` (whose value the parent lacks), where
    orphans make up at most ``max_orphan_percent``. Columns of one type are compared; whole
    numbers of any width are one type. Columns without values refer to none.

    All columns are read once into an index from values to the columns that hold them. Values
    held by the same columns are summed up at once, so pairs are formed per combination of
    columns, not per value. A value in very many rows is counted before it is shuffled.
    """
    columns = [(name, f.name) for name, df in tables.items() for f in df.schema]
    cells = []
    for name, df in tables.items():
        entries = []
        for f in df.schema:
            kind = "whole" if isinstance(f.dataType, T.IntegralType) else sql_type_name(f.dataType)
            entries.append(
                F.struct(F.lit(kind).alias("kind"), F.lit(columns.index((name, f.name))).alias("column"), _value_key(df, f.name).alias("value"))
            )
        cells.append(df.select(F.inline(F.array(*entries))))
    counted = union_all(cells).where("value is not null").groupBy("kind", "value", "column").agg(F.count(F.lit(1)).alias("n"))
    index = counted.groupBy("kind", "value").agg(F.sort_array(F.collect_list(F.struct("column", "n"))).alias("held"))
    alike = index.select(F.col("held.column").alias("holders"), F.inline("held")).groupBy("holders", "column").agg(F.sum("n").alias("n"))
    shared = alike.select("column", F.explode("holders").alias("parent"), "n").groupBy("column", "parent").agg(F.sum("n").alias("matched"))

    # A column shares all of its own values.
    rows = F.max(F.when(F.col("parent") == F.col("column"), F.col("matched"))).over(Window.partitionBy("column"))
    pairs = shared.withColumn("child_rows", rows).withColumn("orphan_rows", F.col("child_rows") - F.col("matched"))
    pairs = pairs.where((F.col("parent") != F.col("column")) & (F.col("orphan_rows") * 100 <= F.col("child_rows") * max_orphan_percent))
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in columns])
    child, parent = F.get(names, F.col("column")), F.get(names, F.col("parent"))
    return pairs.select(
        child["table"].alias("child_table"),
        child["column"].alias("child_column"),
        parent["table"].alias("parent_table"),
        parent["column"].alias("parent_column"),
        "child_rows",
        "orphan_rows",
    )


def minimal_determinants(agreements: set[int], target: int, columns: int) -> set[int]:
    """The smallest column sets that may still determine ``target``, as bit masks.

    Each agreement is a set of columns in which some rows agree while they differ in every other
    column, so no part of it determines a column outside of it. A ``target`` that is no
    column, ``1 << columns``, stands for the row itself: its determinants are keys.
    """
    found = {0}
    against = {z for z in agreements if not z & target}
    for z in [z for z in against if not any(z != other and z & other == z for other in against)]:
        refuted = {s for s in found if s & ~z == 0}
        found -= refuted
        grown = {s | 1 << c for s in refuted for c in range(columns) if not (z | target) >> c & 1}
        for s in sorted(grown, key=int.bit_count):
            if not any(other & s == other for other in found):
                found.add(s)
    return found


def _agreements(rows: DataFrame, sets: list[int], columns: int) -> set[int]:
    """For each group of different rows that agree in one of ``sets``: all columns in which they agree.

    Groups that agree in every column hold one row and its copies, and say nothing. Rows have an
    array ``a`` and ``b`` of 64-bit value hashes; the XOR of those in a set, twice 64 bits, is the
    key of its group.
    """
    members = F.array(*[F.array(*[F.lit(c) for c in range(columns) if s >> c & 1]).cast("array<int>") for s in sets])

    def key(hashes: str, members: Column) -> Column:
        return F.aggregate(members, F.lit(0).cast("long"), lambda total, c: total.bitwiseXOR(F.get(F.col(hashes), c)))

    keyed = F.transform(members, lambda m, k: F.struct(k.alias("set"), key("a", m).alias("key_a"), key("b", m).alias("key_b")))
    spread = [F.min(F.col("a")[c]).eqNullSafe(F.max(F.col("a")[c])).cast("long") * (1 << c) for c in range(columns)]
    groups = rows.select("a", F.inline(keyed)).groupBy("set", "key_a", "key_b")
    masks = groups.agg(sum(spread, F.lit(0)).alias("mask")).where(F.col("mask") != (1 << columns) - 1)
    return {r.mask for r in masks.select("mask").distinct().collect()}


def _rows_with_repeats(spark: SparkSession, df: DataFrame, hashes: list[list[Column]], total: int) -> dict[int, tuple[int, DataFrame]]:
    """Per column, how many rows share its value with another row, and the hashes of those rows.

    Rows that agree in a set of columns are all among those of each of its columns. Columns in
    which most rows share their value are left out, as their rows would save little.
    """
    path = new_run_dir(spark, "column_dependencies")
    value = "_".join(["value", *df.columns])  # no column of df has this name
    found = {}
    for c, key in enumerate(hashes[0]):
        counts = df.select(key.alias(value)).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
        counts.where("n > 1").write.parquet(f"{path}/values/{c}")
        repeated = spark.read.schema(counts.schema).parquet(f"{path}/values/{c}")
        values, n = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if n * 2 > total:
            continue
        repeated = repeated.select(value)
        if values <= BROADCAST_VALUES:
            repeated = F.broadcast(repeated)
        rows = _hashed(df.join(repeated, key == F.col(value), "left_semi"), hashes)
        rows.write.parquet(f"{path}/rows/{c}")
        found[c] = n, spark.read.schema(rows.schema).parquet(f"{path}/rows/{c}")
    return found


def _hashed(df: DataFrame, hashes: list[list[Column]]) -> DataFrame:
    return df.select(*[F.array(*side).alias(name) for name, side in zip("ab", hashes, strict=True)])


def column_dependencies(spark: SparkSession, df: DataFrame, job_rows: int = 8_000_000) -> list[tuple[tuple[str, ...], str | None]]:
    """Minimal column sets with a column that they determine, or None where they are a key.

    A set determines a column when no two rows agree in the set and differ in the column; it is a
    key when no two rows agree in it. Repeated rows are taken once, and NULL equals NULL. Sets
    are in table order. The empty set determines columns with one value. ``df`` has at most 60
    columns and is read several times.

    The search starts from groups of rows with one equal column, over the whole table. How they
    agree refutes most column sets without a look at the data; each of the smallest sets left is
    then tested on all rows that could agree in it. Failed ones refute more, until all pass.
    Only combinations of columns reach the driver, never rows.

    A job groups its rows once per set. It takes as many sets as keep that under ``job_rows``, at
    least one, so that what is shuffled at a time doesn't grow with the number of sets. In larger
    tables, rows whose value in a column is unique are left out of the sets with that column.
    """
    names = df.columns
    values = [F.coalesce(_exact_value(df, c), F.lit("\0null")) for c in names]
    hashes = [[F.xxhash64(F.lit(f"{side}{k}"), v) for k, v in enumerate(values)] for side in "ab"]
    rows = _hashed(df, hashes)
    total = df.count()
    parts = _rows_with_repeats(spark, df, hashes, total) if total * len(names) > job_rows else {}

    def smallest_part(s: int) -> int:
        """The column of ``s`` whose part has the fewest rows, or -1 for the whole table."""
        return min((c for c in parts if s >> c & 1), key=lambda c: parts[c][0], default=-1)

    targets = [1 << k for k in range(len(names) + 1)]
    agreements: set[int] = set()
    tested: set[int] = set()
    untested = {0, *targets[:-1]}
    while untested:
        by_part: dict[int, list[int]] = {}
        for s in sorted(untested):
            by_part.setdefault(smallest_part(s), []).append(s)
        size, part = min((parts[c][0] if c in parts else total, c) for c in by_part)
        batch = by_part[part][: max(1, job_rows // max(1, size))]
        agreements |= _agreements(parts[part][1] if part in parts else rows, batch, len(names))
        tested.update(batch)
        untested -= tested
        if not untested or len(tested) > len(targets):
            found = {target: minimal_determinants(agreements, target, len(names)) for target in targets}
            untested = {s for sets in found.values() for s in sets} - tested
    return [
        (tuple(n for k, n in enumerate(names) if s >> k & 1), [*names, None][target.bit_length() - 1])
        for target, sets in found.items()
        for s in sets
    ]
