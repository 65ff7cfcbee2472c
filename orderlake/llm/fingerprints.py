"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``SIZE`` smallest distinct shingle hashes (48 bits each, ascending,
in base 64), or all of them for a short text. Those of parts merge into that of the whole,
and two fingerprints estimate how much their texts share. ``fingerprint``, ``resemblance``,
``containment`` and ``distinct_shingles`` are column functions; the standard error of a
resemblance r is about sqrt(r * (1 - r) / SIZE).

NULL, empty and blank texts have the empty fingerprint. Two empty fingerprints resemble
each other fully, and an empty one and another not at all.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.word_hashes import shingle_sets

SIZE = 128
SHINGLE_WORDS = 5
_RANGE = float(1 << 48)


def _encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def _decode(text: str | None) -> np.ndarray:
    values = np.frombuffer(base64.b64decode(text or ""), np.uint8).reshape(-1, 6)
    return np.pad(values, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def _distinct(hashes: np.ndarray) -> float:
    return float(len(hashes)) if len(hashes) < SIZE else (SIZE - 1) / ((float(hashes[-1]) + 1) / _RANGE)


def _resemblance(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    lowest, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    # Beyond the end of a full fingerprint nothing is known about its text.
    return float(np.mean(counts[:SIZE] == 2))


def _containment(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a):
        return 1.0
    alike = _resemblance(a, b)
    return min(1.0, alike / (1 + alike) * (_distinct(a) + _distinct(b)) / _distinct(a))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column."""

    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([_encode(one[:SIZE] >> np.uint64(16)) for one in shingle_sets(texts, SHINGLE_WORDS)], pa.string())

    return F.arrow_udf(sketch, "string")(text)


def _of_pairs(estimate, a: Column | str, b: Column | str) -> Column:
    def pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        both = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([estimate(_decode(x), _decode(y)) for x, y in both], pa.float64())

    return F.arrow_udf(pairs, "double")(a, b)


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Estimated shared shingles over all shingles of two fingerprinted texts, 0 to 1."""
    return _of_pairs(_resemblance, a, b)


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the first text's shingles that the second one has, 0 to 1."""
    return _of_pairs(_containment, a, b)


def distinct_shingles(a: Column | str) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""

    def count(column: pa.Array) -> pa.Array:
        return pa.array([_distinct(_decode(x)) for x in column.to_pylist()], pa.float64())

    return F.arrow_udf(count, "double")(a)


def merge_fingerprints(parts: DataFrame, by: str, column: str = "fingerprint") -> DataFrame:
    """One row per value of ``by`` with the fingerprint of all its parts together.

    Each task first reduces what it holds of a group to the smallest hashes, so that one
    group may hold most rows. NULL is a group of its own.
    """
    digits = F.hex(F.unbase64(column))
    hashes = F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(12)), lambda at: F.substring(digits, at, 12))
    values = parts.select(F.col(by), F.explode_outer(F.when(F.length(digits) > 0, hashes)).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.col("_hash").asc_nulls_last()))
    lowest = values.withColumn("_rank", rank).where(F.col("_rank") <= SIZE)
    joined = F.array_join(F.array_sort(F.collect_list("_hash")), "")
    # An unwrapped line break every 76 characters is how Spark encodes base 64.
    return lowest.groupBy(by).agg(F.regexp_replace(F.base64(F.unhex(joined)), r"\s", "").alias(column))
