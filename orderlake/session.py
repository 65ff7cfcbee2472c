"""Recommended Spark settings for running the order jobs at scale.

The jobs never change session settings themselves; apply these when building the
session (``builder.config(map=recommended_conf())``) or pass them to spark-submit.

* Adaptive execution re-plans at run time: it coalesces small shuffle partitions,
  splits skewed join partitions, and turns a join into a broadcast only when the
  measured size of a side is small.
* ``advisoryPartitionSizeInBytes`` and ``files.maxPartitionBytes`` keep tasks near
  256 MB, which fits comfortably in executor memory and keeps task counts manageable
  for tens of terabytes.
* The RocksDB state store keeps streaming state (one row per order id for the
  cleaning stream) off the JVM heap.
"""

from __future__ import annotations


def recommended_conf(shuffle_partitions: int = 4000) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
