"""One function per corpus report: each takes the session and a folder of tables and returns the whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    chunk_dedup,
    decontamination,
    filter_audit,
    language_id,
    ngram_join,
    page_text,
    quality_rules,
    secret_scan,
    source_mixing,
    toxicity,
    url_filters,
    warc,
    word_runs,
)
from wattline.llm.sizing import id_fold
from wattline.session import new_work_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, by id, is held out of the learning."""
    docs = _table(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 75 percent or more."""
    return ngram_join.link_similar(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item they hold."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of the pattern matches and all spans."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_secrets(docs))
    counts = [secret_scan.count_kind(F.col("findings"), kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS]
    fixed = F.filter("findings", lambda f: f["kind"] != "learned")
    digest = F.sha2(secret_scan.span_text(fixed).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secret_scan.span_text(F.col("findings")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The reading list of the corpus with its sources mixed to target weights."""
    return source_mixing.mix_sources(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return chunk_dedup.repeated_passages(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge_quality(docs, quality_rules.fit_quality(docs, _table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents, by id, is held out of the learning."""
    docs = _table(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


# (host, beginning of the path, verdict)
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page by ``URL_RULES`` and the decisions of its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(_table(spark, folder, "pages"), rules)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives, index them and read all records back: size, digest and type of each."""
    pages, work = _table(spark, folder, "pages"), new_work_location(spark, "archives")
    warc.write_archives(warc.archive_records(pages), f"{work}/warc", f"{work}/index")
    records = warc.read_records(spark.read.parquet(f"{work}/index"))
    kind = pages.schema["page_id"].dataType
    return records.select(
        warc.page_of(F.col("record_id")).cast(kind).alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "record_type",
        warc.page_of(F.col("refers_to")).cast(kind).alias("refers_to"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    # The longest run; of equals the earliest, then the one of the smaller period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return word_runs.collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in all 120 orders, per source."""
    return filter_audit.audit_orders(filter_audit.count_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
