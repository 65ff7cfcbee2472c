"""Near-duplicate documents by MinHash, with links confirmed on whole shingle sets.

1. Every document becomes the set of its distinct word shingles. Equal sets collapse to
   the smallest document id, so exact copies cost one row each from then on.
2. One permutation hash splits a set's hashes into bins and keeps each bin's minimum;
   an empty bin borrows from a filled one that a universal hash picks (optimal
   densification). Runs of bins form band keys, and sets with an equal key share a bucket.
3. A bucket yields a star, from its smallest document to every other one, so the number of
   candidate edges stays below the number of bucket rows. Stars that touch form a
   candidate group.
4. The texts of a candidate group meet in one task, which compares whole sets until every
   link that can join two parts of the group is found. A group too large for one task is
   dealt in slices: each slice is compared within itself and with the rest streaming by.

Bins and bands follow from the similarity, such that a link exactly at the limit misses
all its buckets with a chance under 1e-5. Sets so small that any difference puts them under
the limit have no bins, as only equal ones link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.word_hashes import mix, shingle_sets
from orderlake.llm.workers import releasing
from orderlake.sources.storage import new_run_dir

MISS_CHANCE = 1e-5
SLICE_SHINGLES = 3_000_000
_EMPTY = np.uint64(2**64 - 1)


def band_layout(min_percent: int) -> tuple[int, int]:
    """(bands, bins in each) that miss a pair at the limit with a chance under ``MISS_CHANCE``."""
    similarity = min(min_percent, 99) / 100
    rows = max(1, round(math.log(0.26) / math.log(similarity)))
    rows = min(rows, 16)
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity**rows)), rows


def one_permutation_minima(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A row of ``bins`` minima for each sorted non-empty set of hashes, without empty bins."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    cells = rows * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    table = np.full(len(sets) * bins, _EMPTY)
    table[cells[first]] = hashes[first]
    filled = table != _EMPTY
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        bin_ = (empty % bins).astype(np.uint64)
        donor = empty - empty % bins + (mix(bin_ * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        found = filled[donor]
        table[empty[found]] = table[donor[found]]
        empty = empty[~found]
    return table.reshape(len(sets), bins)


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A row of ``bands`` keys for each set."""
    minima = one_permutation_minima(sets, bands * rows).reshape(len(sets), bands, rows)
    keys = np.arange(bands, dtype=np.uint64) * np.ones((len(sets), 1), np.uint64)
    for k in range(rows):
        keys = mix(keys + minima[:, :, k])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], size: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    bands, rows = band_layout(min_percent)
    smallest = min_percent / (100 - min_percent) if min_percent < 100 else math.inf

    def packed(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        banded = [k for k, s in enumerate(sets) if len(s) >= smallest]
        keys = band_keys([sets[k] for k in banded], bands, rows).ravel() if banded else np.zeros(0, np.int64)
        widths = np.zeros(len(sets) + 1, np.int32)
        widths[np.array(banded, int) + 1] = bands
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(widths, dtype=np.int32)), pa.array(keys)),
            ],
            ["id", "n_shingles", "set_sum", "set_xor", "bands"],
        )

    for batch in batches:
        ids, sets, held = [], [], 0
        for id_, one in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size), strict=True):
            ids.append(id_)
            sets.append(one)
            held += len(one)
            if len(sets) >= 1000 or held >= 500_000:
                yield packed(ids, sets)
                ids, sets, held = [], [], 0
        if ids:
            yield packed(ids, sets)


class SetGroup:
    """Sets of one slice of a candidate group, indexed to be compared with one set at a time."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], min_percent: int):
        self.min_percent = min_percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        order = np.argsort(self.sizes, kind="stable")
        self.ids, self.sizes = np.asarray(ids)[order], self.sizes[order]
        self.words, self.flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
        self.mark = np.zeros(len(self.words), np.int32)
        self.ends = np.cumsum(self.sizes)

    def linked(self, members: np.ndarray, n: int, sizes: np.ndarray, flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions in ``sizes`` of the sets that link with a set of ``n`` hashes, ``members`` among them."""
        p = self.min_percent
        low = np.searchsorted(sizes * 100, n * p, "left")
        high = np.searchsorted(sizes * p, n * 100, "right")
        if low >= high:
            return np.zeros(0, np.int64)
        begin = ends[low] - sizes[low]
        self.mark[members] = 1
        starts = ends[low:high] - sizes[low:high] - begin
        common = np.add.reduceat(self.mark[flat[begin : ends[high - 1]]], starts)
        self.mark[members] = 0
        return low + np.flatnonzero(100 * common >= p * (n + sizes[low:high] - common))

    def groups(self) -> np.ndarray:
        """For each set the position of the set that its component is named after."""
        label = np.full(len(self.ids), -1)
        left, sizes, flat, ends = np.arange(len(self.ids)), self.sizes, self.flat, self.ends
        stack: list[int] = []
        while len(left):
            if stack:
                one = stack.pop()
            else:
                one = left[0]
                label[one] = one
                left, sizes, flat = left[1:], sizes[1:], flat[sizes[0] :]
                ends = np.cumsum(sizes)
                if not len(left):
                    break
            members = self.flat[self.ends[one] - self.sizes[one] : self.ends[one]]
            found = self.linked(members, len(members), sizes, flat, ends)
            if len(found):
                label[left[found]] = label[one]
                stack.extend(left[found].tolist())
                stays = np.ones(len(left), bool)
                stays[found] = False
                flat = flat[np.repeat(stays, sizes)]
                left, sizes = left[stays], sizes[stays]
                ends = np.cumsum(sizes)
        return label

    def links_of(self, one: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Ids that stand for the components with which a set from elsewhere links."""
        at = np.searchsorted(self.words, one)
        at[at == len(self.words)] = 0
        found = self.linked(at[self.words[at] == one], len(one), self.sizes, self.flat, self.ends)
        return self.ids[np.unique(label[found])]


def _confirm(batches: Iterator[pa.RecordBatch], size: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the parts of each candidate group; rows come sorted by group, slice, guest."""

    def edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    key, ids, sets, group, label = None, [], [], None, None
    found: list[tuple[int, int]] = []

    def compare_hosts() -> None:
        nonlocal group, label
        if group is None and ids:
            group = SetGroup(np.array(ids), sets, min_percent)
            label = group.groups()
            found.extend((int(group.ids[k]), int(group.ids[v])) for k, v in enumerate(label) if k != v)

    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in range(4)]
        for *at, guest, id_, one in zip(*columns, shingle_sets(batch.column(4), size), strict=True):
            if at != key:
                compare_hosts()
                key, ids, sets, group, label = at, [], [], None, None
            if not guest:
                ids.append(id_)
                sets.append(one)
            else:
                compare_hosts()
                if group is not None:
                    found.extend((id_, int(other)) for other in group.links_of(one, label))
            if len(found) > 100_000:
                yield edges(found)
                found.clear()
    compare_hosts()
    yield edges(found)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Every document's id with ``n_shingles``, ``component_id`` and ``kept``.

    Two documents link when their shingle sets share at least ``min_percent`` percent of
    their union. ``component_id`` is the smallest id that links reach, ``kept`` marks the
    document with that id. Ids are unique integers. NULL, empty and blank texts have no
    shingles and link with nothing; a text of fewer words than a shingle is one shingle.
    Other columns are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    texts.mapInArrow(
        releasing(lambda batches: _sketch(batches, shingle_words, min_percent)),
        "id long, n_shingles long, set_sum long, set_xor long, bands array<long>",
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    same = ["set_sum", "set_xor", "n_shingles"]
    first = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first_id"))
    sketches.drop("bands").join(first, same, "left").select(
        "id", "n_shingles", F.coalesce("first_id", "id").alias("first_id")
    ).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    distinct = members.where("id = first_id and n_shingles > 0").select("id", "n_shingles")
    banded = sketches.where(F.size("bands") > 0).select("id", "bands")
    keys = banded.join(distinct.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    centres = keys.groupBy("band").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    stars = keys.join(centres.select("band", "centre"), "band").where("id > centre").select("centre", "id")

    groups = connected_components(stars)
    groups = groups.union(groups.select("component", "component").distinct()).toDF("id", "group")
    groups = groups.join(distinct, "id")
    parts = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / slice_shingles).cast("int").alias("slices"))
    dealt = groups.join(parts, "group").withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int"))
    hosts = dealt.select("id", "group", "slice", F.lit(0).alias("guest"))
    guests = dealt.where("slice < slices - 1").select(
        "id", "group", F.explode(F.sequence(F.col("slice") + 1, F.col("slices") - 1)).alias("slice"), F.lit(1).alias("guest")
    )
    links = (
        texts.join(hosts.union(guests), "id")
        .select("group", "slice", "guest", "id", "text")
        .repartition("group", "slice")
        .sortWithinPartitions("group", "slice", "guest")
        .mapInArrow(releasing(lambda batches: _confirm(batches, shingle_words, min_percent)), "a long, b long")
    )
    components = connected_components(links).withColumnRenamed("node", "first_id")
    component = F.coalesce("component", "first_id")
    return members.join(components, "first_id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
