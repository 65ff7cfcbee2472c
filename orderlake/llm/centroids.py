"""Vectors grouped around centroids, each found by a tournament of bisecting planes.

The plane halfway between two centroids tells which of them is nearer: with whole components,
``normal = 2 * (b - a)`` and ``threshold = b.b - a.a``, centroid b is nearer than a exactly if
``normal . x > threshold``. Zero difference means a tie, which the smaller number wins. Normals and
thresholds of all pairs are computed once a round; then k - 1 such sign tests leave one centroid
out of k, and only the distance to that one is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.integer_vectors import is_finite, moved_centres, squared_distances, vector_blocks, whole_numbers
from orderlake.sources.storage import new_run_dir


class Bisectors(NamedTuple):
    """``normals[a, b]`` and ``thresholds[a, b]`` of the plane between centroids a and b."""

    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        lengths = (centroids**2).sum(1)
        return cls(2 * (centroids[None] - centroids[:, None]), lengths[None] - lengths[:, None])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.normals)):
            side = (self.normals[winner, rival] * vectors).sum(1) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner


class Clusters(NamedTuple):
    """``members``: id, ``cluster`` and squared ``distance``; ``centroids``: their whole components."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    length: int = 64,
    scale: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> Clusters:
    """The cluster of every vector of ``length`` components, as whole numbers ``floor(scale * x)``.

    Centroids start as the vectors whose ``<seed>:<id>`` has the smallest SHA-256. Each round moves
    them to the floored mean of their vectors; those without vectors stay. Rows whose vector is
    NULL, has another length or holds NULL, NaN or infinity are left out. Components are limited
    to 2**24 after scaling. With fewer vectors than ``clusters`` there are as many centroids as
    vectors, and none without vectors. Equal vectors are in one cluster. Other columns aren't read.
    """
    spark = vectors.sparkSession
    path = f"{new_run_dir(spark, 'centroids')}/vectors"
    fits = is_finite(vector_column) & (F.size(vector_column) == length)
    vectors.where(fits).select(F.col(id_column).alias("id"), whole_numbers(vector_column, scale).alias("vector")).write.parquet(path)
    stored = spark.read.parquet(path)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = stored.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, length)

    for _ in range(rounds if first else 0):
        def assign(batch: pa.RecordBatch, planes: Bisectors = Bisectors.between(centroids)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, block in vector_blocks(batch):
                yield planes.nearest(block), block

        centroids = moved_centres(stored.select("vector"), centroids, assign)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors.between(centroids)
        for batch in batches:
            for row, block in vector_blocks(batch):
                nearest = planes.nearest(block)
                columns = [pa.array(nearest.astype(np.int32)), pa.array(squared_distances(block, centroids[nearest]))]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(block)), *columns], ["id", "cluster", "distance"])

    id_type = stored.schema["id"].dataType.simpleString()
    found = stored.mapInArrow(members, f"id {id_type}, cluster int, distance long")
    return Clusters(found.withColumnRenamed("id", id_column), centroids)
