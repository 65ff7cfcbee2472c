"""Table storage: run folders in the shared checkpoint location and observed writes.

Jobs that must materialise tables write under the folder the session names in
``spark.checkpoint.dir`` (a location every executor and the driver share), never in a
machine-local temporary folder. Each run gets a fresh sub-folder, so reruns and
concurrent runs never read or overwrite each other's files.

Writes replace the target table (``overwrite``) and count the rows they write with
``DataFrame.observe``, so no separate count job re-runs the plan.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class CheckpointDirMissing(RuntimeError):
    """Raised when the session names no shared folder for materialised tables."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised tables, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/orderlake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write was completed."""
    return path_exists(spark, f"{path}/_SUCCESS")


def sql_over_parquet(spark: SparkSession, sql: str, tables: dict[str, str]) -> DataFrame:
    """Run Spark SQL over Parquet paths bound to view names, with no catalog."""
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.sql(sql)
