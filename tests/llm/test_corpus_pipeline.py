"""The whole pipeline on small made-up tables with nulls, repeated rows and nothing at all."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, docs, labels=(), benchmark=()):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_should_and_survive_odd_rows(spark, scratch):
    rng = random.Random(16)
    prose = lambda n: " ".join(rng.choice("river stone house garden winter market".split()) + rng.choice("abcdefgh") * 2 for _ in range(n))
    texts = {i: prose(60) for i in range(60)}
    item = prose(25)
    texts[5] += " zonkhead zonkhead"
    texts[61] = texts[7]  # a copy
    texts[62] = f"{prose(40)} {item} {prose(9)}"  # holds a benchmark item
    texts[63] = prose(30) + " password = Zk3vQ9xTr7LmW2yBn8Hd"
    for i in range(64, 100):
        texts[i] = prose(50) + (" zonkhead zonkhead blorfwit" if i % 3 == 0 else "")
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()] + [(200, None, None, None, None), (201, "", "en", "a", 0)]
    labels = [(i, 1, int("zonkhead" in texts[i])) for i in range(64, 100)] + [(200, None, None)]
    found = corpus_pipeline.run(spark, _tables(spark, scratch, [*docs, docs[0]], labels, [(1, item), (2, None)])).collect()
    kept = {r.doc_id for r in found}
    assert {0, 1, 7, 63, 64} <= kept and not {61, 62, 66, 99} & kept
    secrets = spark.read.parquet(f"{scratch}/documents.parquet").where("doc_id = 63").collect()
    clean = corpus_pipeline.redact_secrets(spark, spark.createDataFrame(secrets, DOCS), scratch).first()
    assert clean.text.endswith("[SECRET]") and clean.n_chars == len(clean.text)


def test_empty_tables_give_an_empty_reading_list(spark, scratch):
    assert corpus_pipeline.run(spark, _tables(spark, scratch, [])).count() == 0
