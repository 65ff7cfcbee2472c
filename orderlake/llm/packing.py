"""Token sequences of a fixed capacity, packed from documents with little padding.

Documents are cut into pieces of at most the capacity. Packing works on the histogram of
piece lengths, which has at most ``capacity`` entries however many documents there are:
lengths are placed longest first, each into the shortest pack that has room, and packs of
equal content are handled together as a pattern with a count. The patterns are then joined
back to the pieces: the n-th piece of a length takes the n-th place for that length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tokens import WordTokenizer
from orderlake.llm.workers import releasing
from orderlake.sources.storage import new_run_dir

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
BATCH_BYTES = 4 << 20


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's token ids, ended by ``end_id``, in pieces of ``capacity`` and a rest.

    Returns ``doc_id``, ``start`` (ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit) and ``doc_tokens``. NULL and empty texts have the ending id only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        end = np.array([end_id], np.uint32)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for id_, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids = np.concatenate([ids, end]).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((id_, start, len(piece), piece.tobytes(), len(ids)))
                held += ids.nbytes
                if held > BATCH_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
        yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(releasing(cut), PIECES)


def packing_patterns(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in one pack) with the number of such packs, shortest pack first."""
    open_packs: list[tuple[int, tuple[int, ...], int]] = []
    done: list[tuple[tuple[int, ...], int]] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                used, pattern, packs = heapq.heappop(open_packs)
            else:
                used, pattern, packs = 0, (), left
            placed = min(left, packs)
            if placed < packs:
                heapq.heappush(open_packs, (used, pattern, packs - placed))
            if used + length == capacity:
                done.append(((*pattern, length), placed))
            else:
                heapq.heappush(open_packs, (used + length, (*pattern, length), placed))
            left -= placed
    return done + [(pattern, packs) for _, pattern, packs in open_packs]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For each place of the patterns: length, rank of its first piece, first sequence, offset."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, rank.get(length, 0), sequence, offset))
            rank[length] = rank.get(length, 0) + packs
            offset += length
        sequence += packs
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, order_by: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``padded_length`` of its sequence.

    ``pieces`` has a column ``length`` of 1 to ``capacity``, and ``order_by`` names its key.
    It's read three times, so it should be a stored table. Offsets leave no gaps. A sequence
    is padded to the capacity, except that one whose length is a power of two stays as it is.
    Pieces of one length are ranked in as many slices as there are shuffle partitions, so a
    length that very many documents share isn't sorted in one task.
    """
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64(*order_by), F.lit(slices)).cast("int"))
    counts = sliced.groupBy("length", "_slice").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    patterns = packing_patterns(histogram, capacity)
    lengths, ranks, sequences, offsets = _places(patterns)
    keys = lengths * (1 << 48) + ranks
    totals = np.array([sum(pattern) for pattern, _ in patterns], np.int64)
    firsts = np.cumsum([0] + [packs for _, packs in patterns])

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        wanted = length.to_numpy(zero_copy_only=False) * (1 << 48) + rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, wanted, "right") - 1
        sequence = sequences[at] + wanted - keys[at]
        total = totals[np.searchsorted(firsts, sequence, "right") - 1]
        padded = np.where(total & (total - 1), capacity, total)
        return pa.StructArray.from_arrays(
            [pa.array(sequence), pa.array(offsets[at]), pa.array(padded)], ["sequence_id", "offset", "padded_length"]
        )

    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_slice").orderBy(*order_by)) - 1
    ranked = sliced.withColumn("_rank", within).join(starts, ["length", "_slice"])
    at = F.arrow_udf(place, "sequence_id long, offset long, padded_length long")("length", F.col("_before") + F.col("_rank"))
    return ranked.withColumn("_at", at).select(*pieces.columns, "_at.*")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, ids_column: Column | None = None
) -> DataFrame:
    """``token_pieces`` of ``docs``, stored in the shared folder and packed.

    ``ids_column`` may replace the ids by an expression over them, such as a checksum.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'packing')}/pieces"
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity)
    if ids_column is not None:
        pieces = pieces.select("doc_id", "start", "length", ids_column, "doc_tokens")
    pieces.write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)
