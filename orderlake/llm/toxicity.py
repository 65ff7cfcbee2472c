"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

The model has one weight per feature, shared by all grades, and an ascending threshold
between each grade and the next: P(grade > k) = sigmoid(score - threshold k). Features are
a text's distinct words and the beginnings of its longer words, which stand for compounds;
the value of one is log2(1 + n) for n distinct words that have it. The model is fitted on a sample of
graded texts whose size is a parameter, and then applied to whole texts of any number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.word_hashes import hash_words, mix, text_chunks
from orderlake.llm.workers import release_memory, releasing
from orderlake.sources.storage import new_run_dir

MAX_EXAMPLES = 20_000
MAX_FEATURES = 512
BEGINNING = 6
# Workers stay around between stages, so runs of texts are kept small.
CHUNK_BYTES = 1 << 18
_PLAIN = np.full(256, 0x20, np.uint8)
for _span in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _PLAIN[list(_span)] = list(_span)
_PLAIN[65:91] = range(97, 123)


class SeverityModel(NamedTuple):
    """``features`` are sorted hashes, ``thresholds`` ascend."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(scores)[:, None], -50, 50)))


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of texts their number, and text number and hash of each feature.

    Case and punctuation don't count. The first ``BEGINNING`` bytes of a longer word are a
    feature too; it comes once for each distinct word that begins so.
    """
    for _, data, offsets in text_chunks(texts, CHUNK_BYTES):
        data = _PLAIN[data]
        words = hash_words(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        order = np.lexsort((words.hashes, text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text[order]) != 0) | (np.diff(words.hashes[order]) != 0)
        kept = order[new]
        long = kept[words.ends[kept] - words.starts[kept] > BEGINNING]
        parts = hash_words(data, offsets, cuts=words.starts[long] + BEGINNING)
        begun = mix(parts.hashes[np.searchsorted(parts.starts, words.starts[long])])
        text, hashes = np.concatenate([text[kept], text[long]]), np.concatenate([words.hashes[kept], begun])
        order = np.argsort(text, kind="stable")
        yield len(offsets) - 1, text[order], hashes[order]


def _values(features: int, text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of each feature that a text has."""
    cells, counts = np.unique(text * features + feature, return_counts=True)
    return cells // features, cells % features, np.log2(1 + counts).astype(np.float32)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for n, text, hashes in text_features(batch.column(1)):
            ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), lists], ["grade", "features"])
            row += n


def fit_thresholds(x: np.ndarray, grades: np.ndarray, decay: float = 1e-5, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that fit the grades 0, 1, ... of the rows of ``x``."""
    top = int(grades.max())
    weights = np.zeros(x.shape[1], np.float32)
    # The first threshold is free and each further one is a positive step above the last.
    steps_up = np.zeros(top, np.float32)
    above = grades[:, None] > np.arange(top)
    moments = [np.zeros(len(weights) + top, np.float32) for _ in range(2)]
    for t in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([steps_up[:1], np.exp(steps_up[1:])]))
        chance = 1 / (1 + np.exp(np.clip(thresholds - (x @ weights)[:, None], -30, 30)))
        error = (chance - above) / len(x)
        by_threshold = -np.cumsum(error.sum(0)[::-1])[::-1]
        by_threshold[1:] *= np.exp(steps_up[1:])
        slope = np.concatenate([error.sum(1) @ x + decay * weights, by_threshold]).astype(np.float32)
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope**2 - moments[1])
        move = 0.05 * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-8)
        weights -= move[: len(weights)]
        steps_up -= move[len(weights) :]
    return weights, np.cumsum(np.concatenate([steps_up[:1], np.exp(steps_up[1:])]))


def _informative_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Hashes of the features whose presence says most about a grade above 0, sorted."""
    total = examples.agg(F.count(F.lit(1)), F.sum((F.col("grade") > 0).cast("int"))).first()
    share = (total[1] or 0) / max(1, total[0])
    counts = examples.select("grade", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("bad"))
    surprise = F.pow(F.col("bad") - F.col("n") * share, 2) / F.col("n")
    best = counts.where("n > 2").orderBy(surprise.desc(), "feature").limit(limit)
    return np.sort(np.array([r["feature"] for r in best.collect()], np.int64).view(np.uint64))


def fit_severity(examples: DataFrame, max_features: int = MAX_FEATURES) -> SeverityModel | None:
    """A model of ``examples`` (integer ``grade`` from 0, ``text``), or None if all grades are 0.

    The examples are fitted in the driver, so the caller bounds them: 20,000 take 40 MB.
    """
    path = f"{new_run_dir(examples.sparkSession, 'toxicity')}/features"
    examples.select("grade", "text").mapInArrow(releasing(_feature_lists), "grade int, features array<long>").write.parquet(path)
    stored = examples.sparkSession.read.parquet(path)
    features = _informative_features(stored, max_features)
    if not len(features) or not stored.where("grade > 0").head(1):
        return None
    known = [int(h) for h in features.view(np.int64)]
    table = stored.select("grade", F.filter("features", lambda h: h.isin(known)).alias("features")).toArrow()
    lists = table["features"].combine_chunks()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    found = np.searchsorted(features, lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
    has, feature, value = _values(len(features), text, found)
    x = np.zeros((len(lists), len(features)), np.float32)
    x[has, feature] = value
    return SeverityModel(features, *fit_thresholds(x, table["grade"].to_numpy()))


def graded_labels(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(grade, text) of labelled documents: 0 clean, 1 toxic, 2 toxic at a higher rate than most.

    Labels only say toxic or not. A word that toxic texts have at least ten times as often
    as clean ones speaks for toxicity; toxic texts with more such words than the median are
    graded 2. At most ``max_examples`` documents are taken, those with the lowest hash of
    their id; being that few, they are broadcast. Rows without a label or text are left out.
    """
    chosen = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    path = f"{new_run_dir(docs.sparkSession, 'toxicity')}/examples"
    texts.write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    sizes = texts.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    bad, good = max(1, sizes["bad"] or 0), max(1, sizes["good"] or 0)
    counts = texts.select("toxic", F.explode(words).alias("word")).groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("in_bad"), F.sum(1 - F.col("toxic")).alias("in_good"))
    telling = counts.where((F.col("in_bad") >= 5) & (F.col("in_bad") / bad >= 10 * F.col("in_good") / good))
    telling = [r["word"] for r in telling.orderBy(F.desc("in_bad"), "word").limit(200).collect()]
    found = F.size(F.array_intersect(words, F.array(*map(F.lit, telling)).cast("array<string>")))
    rated = texts.withColumn("found", F.when(F.col("toxic") > 0, found))
    middle = rated.agg(F.median("found")).first()[0] or 0
    return rated.select(F.when(F.col("toxic") < 1, 0).when(F.col("found") <= middle, 1).otherwise(2).alias("grade"), "text")


def toxicity(text: Column | str, model: SeverityModel | None, min_chance: float = 0.25) -> Column:
    """A struct of ``severity``, ``toxic_chance``, ``grade`` and ``toxic`` for each text.

    ``severity`` is the expected grade, ``toxic_chance`` the chance of any grade above 0,
    and ``toxic`` says whether that is at least ``min_chance``. ``grade`` is the number of
    grades that are more likely exceeded than not. Without a model, and for NULL texts and
    those without words, everything is 0.
    """

    def rate(texts: pa.Array) -> pa.Array:
        above = [np.zeros((0 if model else len(texts), len(model.thresholds) if model else 1))]
        for n, text, hashes in text_features(texts) if model else ():
            at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
            hit = model.features[at] == hashes
            has, feature, value = _values(len(model.features), text[hit], at[hit])
            chances = model.above(np.bincount(has, value * model.weights[feature], n))
            above.append(np.where(np.bincount(text, minlength=n)[:, None] > 0, chances, 0))
        release_memory()
        above = np.concatenate(above)
        columns = [above.sum(1), above[:, 0], (above >= 0.5).sum(1).astype(np.int32), above[:, 0] >= min_chance]
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), ["severity", "toxic_chance", "grade", "toxic"])

    return F.arrow_udf(rate, "severity double, toxic_chance double, grade int, toxic boolean")(text)


def rate_toxicity(docs: DataFrame, model: SeverityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id with the fields of ``toxicity``."""
    return docs.select(id_column, toxicity(text_column, model).alias("_rated")).select(id_column, "_rated.*")
