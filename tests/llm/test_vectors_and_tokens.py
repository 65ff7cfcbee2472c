"""Vector codes, clusters and token counts against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from orderlake.llm import queries
from orderlake.llm.centroids import cluster_vectors
from orderlake.llm.token_counts import TokenCounter, count_tokens
from orderlake.llm.vector_codes import compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int"
BYTE_BPE = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k.json"


def whole(vector, scale):
    """Whole components, or None for a vector that is left out."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [max(-(2**24), min(2**24, math.floor(x * scale))) if abs(x) < 2**60 else int(math.copysign(2**24, x)) for x in vector]


def far(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def closest(v, centres):
    return min((far(v, c), k) for k, c in enumerate(centres))


def move(vectors, centres):
    members = [[] for _ in centres]
    for v in vectors:
        members[closest(v, centres)[1]].append(v)
    return [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centres, strict=True)]


def plain_codes(rows, parts, entries, rounds, scale=256):
    """{id: (code, error)} and codebooks of equally long vectors."""
    kept = sorted((i, w) for i, v, _ in rows if (w := whole(v, scale)) is not None)
    width = len(kept[0][1]) // parts
    cut = {i: [w[p * width : (p + 1) * width] for p in range(parts)] for i, w in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    for _ in range(rounds):
        books = [move([c[p] for c in cut.values()], books[p]) for p in range(parts)]
    found = {i: [closest(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with many ties, a large group of copies, and odd rows."""
    rng = random.Random(3)
    rows = [(k, [rng.choice([-0.2, 0.0, 0.01, 0.1, 0.5]) for _ in range(8)], k % 3) for k in range(150)]
    rows += [(200 + k, [0.25] * 8, None) for k in range(60)]
    rows += [(300, None, 1), (301, [None] + [0.0] * 7, 1), (302, [math.nan] * 8, 1), (303, [math.inf] * 8, 1), (304, [3e38] * 8, 1)]
    return rows, spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 as code", "2 as vector", "3 as cluster", "4 as id")


def test_codes_equal_plain_version(vectors):
    rows, table = vectors
    expected, books = plain_codes(rows, parts=4, entries=10, rounds=2)
    found = compress_vectors(table, parts=4, entries=10)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.codes.collect()} == expected
    assert found.codebooks.tolist() == books


def test_codes_of_odd_tables(spark):
    empty = compress_vectors(spark.createDataFrame([], VECTORS))
    assert empty.codes.count() == 0 and empty.codebooks.size == 0
    rows = [(1, [0.5] * 16, 1), (2, [0.5] * 7, 1), (3, [], 1), (4, [0.5] * 16, 1), (4, [0.5] * 16, 1)]
    found = compress_vectors(spark.createDataFrame(rows, VECTORS)).codes.collect()
    assert sorted((r.vec_id, r.code and bytes(r.code), r.error) for r in found if r.code) == [(k, bytes(16), 0) for k in (1, 4, 4)]
    assert sorted(r.vec_id for r in found if r.code is None and r.error is None) == [2, 3]
    assert compress_vectors(spark.createDataFrame(rows[1:2], VECTORS)).codes.first().code is None


def test_clusters_equal_plain_version(vectors):
    rows, table = vectors
    kept = {i: w for i, v, _ in rows if (w := whole(v, 64)) is not None}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:7]
    centres = [kept[i] for i in first]
    for _ in range(3):
        centres = move(kept.values(), centres)
    found = cluster_vectors(table, length=8, clusters=7)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.members.collect()} == {i: closest(w, centres) for i, w in kept.items()}
    assert found.centroids.tolist() == centres


def test_clusters_of_few_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).members.count() == 0
    rows = [(k, [float(k)] * 64, 0) for k in range(3)] + [(9, [1.0] * 63, 0)]
    members = cluster_vectors(spark.createDataFrame(rows, VECTORS)).members.collect()
    assert {r.vec_id: r.distance for r in members} == {0: 0, 1: 0, 2: 0}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_embedding_queries_equal_plain_version(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip(f"no test tables in {data_dir(folder)}")
    rows = [tuple(r) for r in spark.read.parquet(data_dir(f"{folder}/embeddings.parquet")).select("vec_id", "embedding", "label").collect()]
    codes, books = plain_codes(rows, parts=16, entries=64, rounds=2)
    labels = {i: label for i, _, label in rows}
    by_label = {}
    for i, (_, error) in codes.items():
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = queries.compressed_embeddings(spark, data_dir(folder))
    assert {tuple(r) for r in found.collect()} == {(i, c.hex(), e, by_label[labels[i]], digest) for i, (c, e) in codes.items()}

    kept = {i: w for i, v, _ in rows if (w := whole(v, 64)) is not None and len(w) == 64}
    centres = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]
    for _ in range(3):
        centres = move(kept.values(), centres)
    nearest = {i: closest(w, centres) for i, w in kept.items()}
    inertia = [sum(d for d, k in nearest.values() if k == c) for c in range(16)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = {(i, k, d, inertia[k], sum(inertia), digests[k]) for i, (d, k) in nearest.items()}
    assert {tuple(r) for r in queries.clustered_embeddings(spark, data_dir(folder)).collect()} == expected


# Made-up texts: contractions, white space of many kinds, a special token's text, new Unicode.
TEXTS = [
    None, "", " ", "  ", "\n\n a", "it's we'll 'S x's''s", "a  b   c\t\td e  f", "12 345,67 ½ Ⅷ ٣", "<|endoftext|>", "a <|endoftext|> b",
    "naïve café Straße е́ 漢字 かな 👩‍👩‍👧 ՘ ꟎", "x" * 5000, " " * 3000 + "y", "a\x1cb\x1d c\x85d﻿e\x00", "word " * 20_000, "word " * 250_000,
]


def test_token_counts_equal_whole_encoding(spark):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rng = random.Random(5)
    pool = "ab'sL1²ñЖ漢.!-_ \t\n\r　​"
    texts = TEXTS + ["".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "7 as n_tokens", "8 as piece")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, BYTE_BPE).collect()}
    plain = [(t or "", len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert found == {k: (len(t.encode()), n) for k, (t, n) in enumerate(plain)}
    assert count_tokens(docs.where("false"), BYTE_BPE).count() == 0


def test_token_counts_of_another_tokenizer():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    counter, tokenizer = TokenCounter(path), Tokenizer.from_file(path)
    for text in filter(None, TEXTS):
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
