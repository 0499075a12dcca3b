"""Search for benchmark items inside documents.

Items are partitioned by size, the power of two of their shingle count. Each item is represented
by its smallest shingle hashes, a min-hash sketch whose length depends on the size class: long enough that a
document holding the required share of the item must hold at least one hash of the sketch. Documents
are compared with the sketches alone; for the few candidates the share of the item's
shingles that the document contains is then counted on the words themselves.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.sizing import broadcast_if_small

SHINGLE_WORDS = 5
CONTAINMENT = 0.75


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x09-\x0D\x20]+"), "")


def _shingles(df: DataFrame, *keys: str) -> DataFrame:
    """One row per run of ``SHINGLE_WORDS`` words: the keys, the position and the words as an array column."""
    last = F.size("words") - SHINGLE_WORDS
    positions = F.when(last >= 0, F.sequence(F.lit(0), last))
    return df.select(*keys, _words(F.col("text")).alias("words")).select(*keys, "words", F.explode(positions).alias("at"))


def _word(k: int) -> Column:
    return F.col("words")[F.col("at") + k]


def find_contamination(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) for each document that holds an item.

    ``containment`` is the share of the item's distinct five-word shingles, in lower case, that the
    document has; pairs below the limit are left out. Null texts and items of
    fewer than five words match nothing. An item id with several texts is looked for in each of them;
    repeated rows of ``benchmark`` count once, repeated document ids are merged.
    """
    key = F.xxhash64("item_id", "text").alias("item")
    texts = _shingles(benchmark.select("item_id", "text", key).distinct(), "item", "item_id")
    words = [_word(k) for k in range(SHINGLE_WORDS)]
    parts = texts.select("item", "item_id", F.xxhash64(*words).alias("hash"), F.concat_ws(" ", *words).alias("shingle")).distinct()
    sizes = parts.groupBy("item").agg(F.countDistinct("shingle").alias("n_shingles"), F.sort_array(F.collect_set("hash")).alias("hashes"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    spared = F.floor(largest - F.lit(containment) * largest).cast("int")
    sketches = sizes.select("item", F.explode(F.slice("hashes", F.lit(1), spared + 1)).alias("hash"))

    hashed = _shingles(docs, "doc_id").select("doc_id", F.xxhash64(*words).alias("hash"))
    candidates = hashed.join(broadcast_if_small(sketches), "hash").select("doc_id", "item").distinct().checkpoint()
    ids = candidates.select("doc_id").distinct()
    found = _shingles(docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id"), "doc_id")
    return (
        found.select("doc_id", F.concat_ws(" ", *words).alias("shingle"))
        .join(broadcast_if_small(parts.select("item", "item_id", "shingle")), "shingle")
        .join(broadcast_if_small(candidates), ["doc_id", "item"], "left_semi")
        .groupBy("doc_id", "item", "item_id")
        .agg(F.countDistinct("shingle").alias("n_shared"))
        .join(broadcast_if_small(sizes.select("item", "n_shingles")), "item")
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= containment)
        .select("doc_id", "item_id", "n_shared", "n_shingles", "containment")
    )
