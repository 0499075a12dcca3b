"""Prepare a training corpus: filter, de-duplicate, decontaminate, redact and mix documents.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last returns the reading list of the mixed corpus. Between the stages the documents
are written as Parquet and read again, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import decontamination, ngram_join, secret_scan, source_mixing, toxicity
from wattline.llm.sizing import broadcast_if_small
from wattline.session import new_work_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; it learns from all labelled documents."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    repeats = ngram_join.link_similar(docs).where("component_id <> doc_id").select("doc_id").checkpoint()
    return docs.join(broadcast_if_small(repeats), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.find_contamination(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts and bring ``n_chars`` up to date."""
    redacted = secret_scan.redact(docs, secret_scan.fit_secrets(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The reading list of the corpus with its sources mixed to target weights."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_location(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
