"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps, with the
same columns; the last one returns packed token pieces. ``run`` stores every stage's result
in the session's shared folder, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import find_benchmark_items
from orderlake.llm.line_dedup import drop_lines, repeated_lines
from orderlake.llm.near_duplicates import near_duplicates
from orderlake.llm.packing import pack_documents
from orderlake.llm.queries import word_tokenizer
from orderlake.llm.toxicity import fit_severity, graded_labels, toxicity
from orderlake.sources.storage import new_run_dir

# As many documents make a short line boilerplate.
SHORT_LINE_DOCUMENTS = 100


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_severity(graded_labels(docs, labels))
    return docs.where(~toxicity("text", model)["toxic"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which nothing is left go.

    Short lines stay unless very many documents repeat them: answers and code are full of them.
    """
    left = drop_lines(docs, repeated_lines(docs), short_line_documents=SHORT_LINE_DOCUMENTS)
    size = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return left.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their place in sequences of 4096."""
    return pack_documents(docs, word_tokenizer(), end_id=2, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
