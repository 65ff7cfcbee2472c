"""Vectors of whole numbers: exact distances, and centres moved to the mean of their vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole components stay within this, so that squared distances fit into 64 bits.
LARGEST = 2**24


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is there and holds neither NULL nor NaN nor an infinite component."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < math.inf))
    return F.coalesce(good, F.lit(False))


def whole_numbers(vector: Column | str, scale: int) -> Column:
    """floor(scale * x) of each component x; beyond ``LARGEST`` either way, that limit."""
    limit = float(LARGEST)
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int")
    )


def vector_blocks(batch: pa.RecordBatch, column: str = "vector", cells: int = 1 << 18) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, vectors as rows of 64-bit integers) of runs of a batch's equally long vectors."""
    rows = batch.num_rows
    if rows:
        table = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
        step = max(1, cells // max(1, table.shape[1]))
        for row in range(0, rows, step):
            yield row, table[row : row + step].astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to the same row of ``b``."""
    return ((a - b) ** 2).sum(-1)


def moved_centres(
    vectors: DataFrame, centres: np.ndarray, assign: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]
) -> np.ndarray:
    """``centres`` (rows), each with vectors replaced by their componentwise floor(sum / count).

    ``assign`` gives, for a batch, runs of centre numbers and their vectors. Every task sends one
    row per centre, so what reaches the driver is as large as ``centres``, however many vectors.
    """
    slots, width = centres.shape

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(slots, np.int64), np.zeros((slots, width), np.int64)
        for batch in batches:
            for slot, block in assign(batch):
                counts += np.bincount(slot, minlength=slots)
                # Sums of one block stay far below 2**53, so they are exact.
                sums += np.stack([np.bincount(slot, x, slots) for x in block.T], 1).astype(np.int64)
        used = np.flatnonzero(counts)
        ends = pa.array(np.arange(len(used) + 1, dtype=np.int32) * width)
        lists = pa.ListArray.from_arrays(ends, pa.array(sums[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]), lists], ["slot", "n", "sums"])

    tasks = vectors.mapInArrow(task_sums, "slot int, n long, sums array<long>")
    total = tasks.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums"))
    moved = centres.copy()
    for r in total.collect():
        moved[r.slot] = [x // r.n for x in r.sums]
    return moved
