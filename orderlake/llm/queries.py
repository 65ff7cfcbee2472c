"""The operators with production parameters, over the tables of a folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.centroids import cluster_vectors
from orderlake.llm.decontamination import find_benchmark_items
from orderlake.llm.licences import licence_statements
from orderlake.llm.line_dedup import repeated_lines
from orderlake.llm.near_duplicates import near_duplicates
from orderlake.llm.packing import pack_documents
from orderlake.llm.repeated_passages import repeated_passages
from orderlake.llm.token_counts import count_tokens
from orderlake.llm.toxicity import fit_severity, graded_labels, rate_toxicity
from orderlake.llm.url_rules import filter_urls, site_rule, word_rule
from orderlake.llm.vector_codes import compress_vectors
from orderlake.sources.storage import new_run_dir


def word_tokenizer() -> str:
    """The tokenizer file, in the folder that the environment variable TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies: 85 % of three-word shingles shared."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, min_percent=85)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 4096 and a checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checksum = F.crc32("ids").alias("ids_crc32")
    packed = pack_documents(docs, word_tokenizer(), end_id=2, capacity=4096, ids_column=checksum)
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length"
    )


URL_RULES = [
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
    *(word_rule("block", word) for word in ("casino", "lottery", "pills", "porn", "spam", "viagra", "warez")),
]


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path with the site rule that decides and the verdict."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, give or take a word."""
    return repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a model fitted to the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return rate_toxicity(docs, fit_severity(graded_labels(docs, labels)))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that several documents have."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def stated_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    return licence_statements(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def components_sha256(components: np.ndarray) -> str:
    """Hex digest of whole components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, components.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's code of 16 bytes, its error and that of all vectors with its label."""
    folder = new_run_dir(spark, "compressed_embeddings")
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    found = compress_vectors(vectors, keep=("vec_id", "label"))
    found.codes.write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    # Stored, so that Spark knows the size before it chooses how to join.
    codes.groupBy("label").agg(F.try_sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels").withColumnRenamed("label", "of")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(components_sha256(found.codebooks)).alias("codebooks_sha256"),
    )


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's cluster out of 16, its distance, and the distances summed up."""
    path = f"{new_run_dir(spark, 'clustered_embeddings')}/members"
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    found.members.write.parquet(path)
    members = spark.read.parquet(path)
    digests = [(k, components_sha256(c)) for k, c in enumerate(found.centroids)]
    inertia = members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = inertia.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    total = members.agg(F.try_sum("distance").alias("inertia")).first()["inertia"]
    # There is one row per cluster, at most 16.
    return members.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )


def counted_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than 1024 tokens."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
