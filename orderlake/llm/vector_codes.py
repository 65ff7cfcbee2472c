"""Vectors compressed to one byte per part, with exact nearest entries found by pivots.

A vector of whole numbers is cut into equal parts, and each part position has a codebook whose
entries start as parts of given vectors and move to the mean of the parts nearest to them.

Distances from every part to a few fixed pivots are computed once and stored with the vector.
In a round only the distances between pivots and entries are new. By the triangle inequality,
``|d(part, pivot) - d(pivot, entry)|`` is at most ``d(part, entry)``. Entries are tried in the
order of that bound, with exact whole-number distances, until the next bound exceeds the best
distance found. So most entries are never compared, and the result is the exact nearest one.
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

PIVOTS = 4
# Stored pivot distances are rounded; bounds give way by this share of both distances.
ROUNDING = 1e-6


class CompressedVectors(NamedTuple):
    """``codes``: the kept columns with ``code`` (one byte per part) and ``error`` (squared distance).

    ``codebooks`` has the whole components by part, entry and position within the part.
    """

    codes: DataFrame
    codebooks: np.ndarray


def spread_pivots(entries: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Up to ``pivots`` of the entries, each the farthest from those chosen before."""
    chosen = [0]
    while len(chosen) < min(pivots, len(entries)):
        nearest = np.min([squared_distances(entries, entries[k]) for k in chosen], 0)
        chosen.append(int(nearest.argmax()))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each part (rows) to each pivot (columns)."""
    return np.sqrt(np.stack([squared_distances(parts, p) for p in pivots], 1).astype(float))


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each part's nearest entry; the lower number wins a tie."""
    bounds = np.zeros((len(parts), len(entries)))
    for known, between in zip(to_pivots.T.astype(float), pivot_distances(entries, pivots).T, strict=True):
        gap = np.abs(known[:, None] - between) - ROUNDING * (known[:, None] + between)
        np.maximum(bounds, gap, out=bounds)
    nearest = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    left = np.arange(len(parts))
    while len(left):
        entry = bounds.argmin(1)
        open_ = bounds[np.arange(len(left)), entry] ** 2 <= best[left]
        left, entry, bounds = left[open_], entry[open_], bounds[open_]
        exact = squared_distances(parts[left], entries[entry])
        closer = (exact < best[left]) | ((exact == best[left]) & (entry < nearest[left]))
        best[left[closer]], nearest[left[closer]] = exact[closer], entry[closer]
        bounds[np.arange(len(left)), entry] = np.inf
    return nearest, best


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: tuple[str, ...] = ("vec_id",),
    scale: int = 256,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> CompressedVectors:
    """Codes and codebooks of all vectors, as whole numbers ``floor(scale * x)``.

    Codebooks start as the parts of the ``entries`` (at most 256) vectors with the smallest ids;
    each round moves entries to the floored mean of their parts, and unused ones stay. Rows whose
    vector is NULL or holds NULL, NaN or infinity are left out. All vectors should be as long as
    the one with the smallest id; others, and all if it can't be cut into equal parts, get NULL
    for code and error. Components are limited to 2**24 after scaling. Equal vectors get equal
    codes. ``keep`` names the columns to pass on; others aren't read. No vectors give no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector_codes")
    kept = [F.col(c).alias(f"kept{k}") for k, c in enumerate(keep)]
    whole = vectors.where(is_finite(vector_column)).select(
        F.col(id_column).alias("id"), *kept, whole_numbers(vector_column, scale).alias("vector")
    )
    first = whole.orderBy("id", "vector").select("vector").first()
    length = len(first.vector) if first else 0
    width = length // parts if length % parts == 0 else 0
    fits = F.size("vector") == (length if width else -1)
    start = [r.vector for r in whole.where(fits).orderBy("id", "vector").select("vector").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)
    pivots = [spread_pivots(book) for book in books] if width else []

    def with_pivot_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in vector_blocks(batch):
                cut = block.reshape(len(block), parts, width)
                known = np.concatenate([pivot_distances(cut[:, p], pivots[p]) for p in range(parts)], 1)
                ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * known.shape[1])
                lists = pa.ListArray.from_arrays(ends, pa.array(known.ravel().astype(np.float32)))
                rows = batch.slice(row, len(block))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "to_pivots"])

    whole = whole.drop("id")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    whole.where(fits).mapInArrow(with_pivot_distances, f"{types}, to_pivots array<float>").write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")

    def coded(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Parts, their entries and squared distances, of runs of a batch's vectors."""
        known = batch.column("to_pivots").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, parts, -1)
        for row, block in vector_blocks(batch):
            cut = block.reshape(len(block), parts, width)
            found = [nearest_entries(cut[:, p], known[row : row + len(block), p], books[p], pivots[p]) for p in range(parts)]
            yield cut, np.stack([n for n, _ in found], 1), np.stack([d for _, d in found], 1)

    for _ in range(rounds if width else 0):
        # All part positions are moved at once: the entries of part p follow those of part p - 1.
        def slots(batch: pa.RecordBatch, books: np.ndarray = books) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for cut, entry, _ in coded(batch, books) if batch.num_rows else ():
                yield (entry + np.arange(parts) * books.shape[1]).ravel(), cut.reshape(-1, width)

        books = moved_centres(stored.select("vector", "to_pivots"), books.reshape(-1, width), slots).reshape(books.shape)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, entry, distance in coded(batch, books) if batch.num_rows else ():
                code = pa.array([c.tobytes() for c in entry.astype(np.uint8)], pa.binary())
                rows = batch.slice(row, len(entry)).select(names)
                yield pa.RecordBatch.from_arrays([*rows.columns, code, pa.array(distance.sum(1))], [*names, "code", "error"])
                row += len(entry)

    names = [f"kept{k}" for k in range(len(keep))]
    types = ", ".join(f"{n} {whole.schema[n].dataType.simpleString()}" for n in names)
    result = stored.mapInArrow(codes, f"{types}, code binary, error long")
    misfits = whole.where(~fits).select(*names, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return CompressedVectors(result.union(misfits).toDF(*keep, "code", "error"), books)
