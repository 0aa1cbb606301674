"""Prepare a text corpus for training: drop toxic texts, near copies and benchmark leaks, mask personal data, pack."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from metricforge.config import new_output_dir
from metricforge.llm.decontamination import find_benchmark_items
from metricforge.llm.near_copies import find_near_copies
from metricforge.llm.packing import TOKENIZER_FILE, pack_documents
from metricforge.llm.personal_data import redact
from metricforge.llm.session import free_name
from metricforge.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents below the toxicity threshold of a model learned from all labels."""
    judged = free_name(docs, "toxicity")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, result=judged).where(F.col(judged)["score"] < THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once; documents without text all stay.

    A document is told by its id and text together: others with the same id stay, and so does one of those
    without an id. Rows that repeat both are one document.
    """
    row = free_name(docs, "row")
    own = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(row)
    classes = find_near_copies(docs.select(own, "text"), doc_id=row)
    copies = classes.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    # repeated rows go last: the search reads the texts several times and would shuffle them each time
    return docs.select("*", own).join(copies, row, "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without any benchmark item."""
    items = free_name(docs, "benchmark_items")
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), result=items)
    return found.where(F.size(items) == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
