"""Generic data-quality steps: NULL-key drop, first-row dedup, rule tagging, splitting.

All are narrow transformations except ``keep_first``, which shuffles once on the key.
Its ``row_number() == 1`` filter plans as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it, so each map task keeps one row per key: a key that
holds a third of all rows (or a large group of identical copies) shrinks map-side
instead of landing whole in one reduce task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.rules import Rule, first_broken_rule


def drop_null_keys(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Rows whose key columns are all non-NULL; everything else unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def keep_first(df: DataFrame, keys: list[str] | str, order: list[str | Column]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending columns or sort expressions).

    ``order`` should be a total order over non-identical rows of a key so the choice is
    repeatable; rows equal in every ordering column are interchangeable.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where(F.col("_first_rank") == 1).drop("_first_rank")


def tag_by_rules(df: DataFrame, rules: list[Rule], reason_col: str = "rejection_reason") -> DataFrame:
    """Add ``reason_col``: the first broken rule's reason, or NULL."""
    return df.withColumn(reason_col, first_broken_rule(rules))


def rejected(tagged: DataFrame, reason_col: str = "rejection_reason") -> DataFrame:
    """Rows that broke a rule, with the reason."""
    return tagged.where(F.col(reason_col).isNotNull())


def accepted(tagged: DataFrame, reason_col: str = "rejection_reason") -> DataFrame:
    """Rows that broke no rule, without the reason column."""
    return tagged.where(F.col(reason_col).isNull()).drop(reason_col)
