"""A left join for fact tables whose foreign key may be missing or skewed.

Spark's adaptive execution splits a partition that one heavy key makes large
(``spark.sql.adaptive.skewJoin``), and it picks a broadcast by measured sizes; neither
needs help here. Rows without a key are different: they can never match, yet all of them
would hash to one partition. ``left_join_on_key`` spreads them over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), with NULL-keyed rows spread evenly.

    Both sides also join on a hash that the key determines. Where the key is NULL, the hash
    of the whole row takes its place: it decides the partition, never a match.
    """
    row_hash = F.when(F.col(key).isNull(), F.xxhash64(*left.columns)).otherwise(F.xxhash64(key))
    spread = left.withColumn("_key_hash", row_hash)
    hashed = right.withColumn("_key_hash", F.xxhash64(key))
    return spread.join(hashed, [key, "_key_hash"], "left").drop("_key_hash")
