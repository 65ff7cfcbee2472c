"""Long passages that several documents share, found by a sparse set of their suffixes.

Only suffixes that begin at minimiser positions are kept: the word whose 8-word shingle has
the smallest hash of 16 in a row. The choice depends on the words alone, so copies of a
passage keep the same suffixes. Suffixes are equal if the hashes of their first 32 words are,
and each is matched with the equal one of the smallest document id, or of the largest where
the smallest is its own. So every place finds another document, however often its own
document repeats the passage. Matches that touch form a span, whose ends are then extended
word by word against the matching document. The 16 positions, 32 words and the extension
together reach every passage of 50 words or more.

That place need not be the one that shares most. So spans that stay too short, those whose
ends match different documents, and those with suffixes at more than two places are settled by hashes of whole passages around
their suffixes, compared with those around all equal suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.word_hashes import hash_words, run_hashes, text_chunks
from orderlake.sources.storage import new_run_dir

MIN_WORDS = 50
SHINGLE, WINDOW, PREFIX = 8, 16, 32


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, at) of the kept suffixes."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            words = hash_words(data, offsets)
            if len(words.hashes) < WINDOW + PREFIX:
                continue
            shingles = run_hashes(words.hashes, SHINGLE)
            lowest = np.lib.stride_tricks.sliding_window_view(shingles, WINDOW).argmin(axis=1)
            at = np.unique(np.arange(len(lowest)) + lowest)
            text = np.searchsorted(words.first, at, "right") - 1
            inside = at + PREFIX <= words.first[text + 1]
            at, text = at[inside], text[inside]
            keys = run_hashes(words.hashes, PREFIX)[at]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    batch.column(0).take(pa.array(row + text)),
                    pa.array(at - words.first[text], pa.int32()),
                ],
                ["key", "doc_id", "at"],
            )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the words before or from each wanted place, nearest first."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            words = hash_words(data, offsets)
            wanted = batch.column(2).slice(row, len(offsets) - 1).to_pylist()
            out = []
            for k, places in enumerate(wanted):
                own = words.hashes[words.first[k] : words.first[k + 1]]
                id_ = batch.column(0)[row + k].as_py()
                for place in places:
                    at = place["place"]
                    near = own[max(0, at - WINDOW) : at][::-1] if place["before"] else own[at : at + WINDOW]
                    out.append((id_, at, place["before"], near.tobytes()))
            ids, at, before, near = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(before, pa.bool_()), pa.array(near, pa.binary())],
                ["doc_id", "place", "before", "near"],
            )


def _whole_passages(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the passages of ``size`` words that begin at each wanted suffix or less than ``WINDOW`` before it."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            words = hash_words(data, offsets)
            for k, places in enumerate(batch.column(2).slice(row, len(offsets) - 1)):
                hashes = run_hashes(words.hashes[words.first[k] : words.first[k + 1]], size)
                at, run = (places.values.field(name).to_numpy() for name in ("at", "run"))
                word, one = np.unique(at[:, None] - np.arange(WINDOW), return_index=True)
                inside = (word >= 0) & (word < len(hashes))
                word, run = word[inside], run[one[inside] // WINDOW]
                ids = np.full(len(word), batch.column(0)[row + k].as_py())
                columns = [pa.array(ids, pa.int64()), pa.array(run), pa.array(word, pa.int32()), pa.array(hashes[word].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run", "word", "hash"])


def _settled(texts: DataFrame, matches: DataFrame, doubtful: DataFrame, min_words: int, folder: str) -> DataFrame:
    """The spans of ``doubtful`` runs of matches, from passages that are equal over all ``min_words`` words."""
    keys = matches.join(doubtful, ["doc_id", "run"], "left_semi").select("key").distinct()
    wanted = matches.join(keys, "key", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("at", "run")).alias("places"))
    texts.join(wanted, "doc_id").select("doc_id", "text", "places").mapInArrow(
        lambda batches: _whole_passages(batches, min_words), "doc_id long, run long, word int, hash long"
    ).write.parquet(f"{folder}/passages")
    passages = texts.sparkSession.read.parquet(f"{folder}/passages")
    place = F.struct("doc_id", "word")
    shared = passages.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low.doc_id < high.doc_id")
    # Stored, so that a passage of very many documents can be dealt to several tasks.
    shared.write.parquet(f"{folder}/shared_passages")
    shared = texts.sparkSession.read.parquet(f"{folder}/shared_passages")
    other = F.when(F.col("doc_id") == F.col("low.doc_id"), F.col("high")).otherwise(F.col("low"))
    found = passages.join(doubtful, ["doc_id", "run"], "left_semi").join(shared, "hash").select("doc_id", "word", other.alias("other"))
    by_word = Window.partitionBy("doc_id").orderBy("word")
    new = F.coalesce(F.col("word") - F.lag("word").over(by_word) > 1, F.lit(True)).cast("int")
    spans = found.withColumn("new", new).withColumn("span", F.sum("new").over(by_word)).groupBy("doc_id", "span")
    return spans.agg(F.min(F.struct("word", "other")).alias("head"), F.max("word").alias("last")).select(
        "doc_id", "head.word", F.col("last") + min_words, "head.other.doc_id", "head.other.word"
    )


def _in_common(left: pa.Array, right: pa.Array) -> pa.Array:
    lengths = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        a, b = np.frombuffer(a or b"", np.uint64), np.frombuffer(b or b"", np.uint64)
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        lengths.append(int(differ[0]) if len(differ) else n)
    return pa.array(lengths, pa.int32())


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Spans of at least ``min_words`` words that other documents have too.

    Returns ``doc_id``, ``first_word`` and ``end_word`` (from 0, end excluded), and
    ``other_id`` and ``other_word``, where the beginning of the span also stands. Every
    document with the passage has a row. Words are runs without white space, A-Z in lower
    case. A span may join passages of different documents that overlap. A document that has
    a passage several times has a row for each place. ``min_words`` is 50 or more. NULL, empty
    and shorter texts have no spans. Ids are unique integers.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated_passages")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts.mapInArrow(_suffixes, "key long, doc_id long, at int").write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.parquet(f"{folder}/suffixes")
    place = F.struct("doc_id", "at")
    shared = suffixes.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count(F.lit(1)).alias("places"))
    shared.where("low.doc_id < high.doc_id").write.parquet(f"{folder}/shared")
    other = F.when(F.col("doc_id") == F.col("low.doc_id"), F.col("high")).otherwise(F.col("low"))
    matches = suffixes.join(spark.read.parquet(f"{folder}/shared"), "key").withColumn("other", other)
    matches = matches.select("key", "doc_id", "at", F.col("other.doc_id").alias("other_id"), F.col("other.at").alias("other_at"), "places")

    by_place = Window.partitionBy("doc_id").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(by_place) > PREFIX, F.lit(True)).cast("int")
    matches.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_place)).drop("apart").write.parquet(f"{folder}/placed")
    matches = spark.read.parquet(f"{folder}/placed")
    match = F.struct("at", "other_id", "other_at")
    matches.groupBy("doc_id", "run").agg(F.min(match).alias("head"), F.max(match).alias("tail"), F.max("places").alias("places")).select(
        "doc_id",
        "run",
        F.col("head.at").alias("first"),
        F.col("head.other_id").alias("head_id"),
        F.col("head.other_at").alias("head_at"),
        (F.col("tail.at") + PREFIX).alias("end"),
        F.col("tail.other_id").alias("tail_id"),
        (F.col("tail.other_at") + PREFIX).alias("tail_at"),
        "places",
    ).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    ends = [("doc_id", "first", True), ("head_id", "head_at", True), ("doc_id", "end", False), ("tail_id", "tail_at", False)]
    places = F.array(*(F.struct(F.col(i).alias("id"), F.col(p).alias("place"), F.lit(b).alias("before")) for i, p, b in ends))
    wanted = runs.select(F.inline(places)).groupBy(F.col("id").alias("doc_id")).agg(F.collect_set(F.struct("place", "before")).alias("places"))
    near = texts.join(wanted, "doc_id").select("doc_id", "text", "places")
    near.mapInArrow(_contexts, "doc_id long, place int, before boolean, near binary").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    for k, (id_, place, before) in enumerate(ends):
        side = near.where(F.col("before") == before).select(
            F.col("doc_id").alias(f"_id{k}"), F.col("place").alias(f"_at{k}"), F.col("near").alias(f"near{k}")
        )
        runs = runs.join(side, (F.col(id_) == F.col(f"_id{k}")) & (F.col(place) == F.col(f"_at{k}")))
    common = F.arrow_udf(_in_common, "int")
    spans = runs.withColumn("more_before", common("near0", "near1")).withColumn("more_after", common("near2", "near3"))
    one_match = (F.col("head_id") == F.col("tail_id")) & (F.col("end") - F.col("first") == F.col("tail_at") - F.col("head_at"))
    spans.select(
        "doc_id",
        (F.col("first") - F.col("more_before")).alias("first_word"),
        (F.col("end") + F.col("more_after")).alias("end_word"),
        F.col("head_id").alias("other_id"),
        (F.col("head_at") - F.col("more_before")).alias("other_word"),
        "run",
        (one_match & (F.col("places") == 2)).alias("one_match"),
    ).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    sure = F.col("one_match") & (F.col("end_word") - F.col("first_word") >= min_words)
    settled = _settled(texts, matches.select("key", "doc_id", "at", "run"), spans.where(~sure).select("doc_id", "run"), min_words, folder)
    return spans.where(sure).drop("run", "one_match").union(settled).withColumnRenamed("doc_id", id_column)
