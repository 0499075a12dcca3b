"""Web archives, periodic runs and the filter audit against plain Python versions. All texts and pages are made up."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import filter_audit, queries, warc, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "É ß 漢字 \u000b x", "word " * 30_000, "a\n\na\n a", "#*$ %&|", "x" * 70_000]


def plain_runs(words):
    """Every maximal stretch of period q, tried for every q, unless a smaller period explains it."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            if len(run) >= max(6, 4 * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((start, len(run), q))
            i += 1
    return sorted(found)


def repetitive_texts(rng):
    """Short alphabets, nested repeats, repeats that touch or overlap, and long periods."""
    texts = []
    for _ in range(300):
        words = []
        while len(words) < rng.randrange(1, 150):
            block = [rng.choice("ab cd e".split(" ")[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 30))]
            words += (block * rng.randrange(1, 7))[: rng.randrange(1, 200)]
        texts.append("\n".join(words))
    return texts


def test_runs_match_the_definition(spark):
    texts = repetitive_texts(random.Random(1)) + [t for t in ODD_TEXTS if t is None or len(t) < 100]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s")], "doc_id long, text string, runs string")
    rows = word_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    periods = set()
    for row in rows:
        words = WORD.findall(texts[row.doc_id] or "")
        runs = plain_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
        periods |= {q for _, _, q in runs}
    assert {1, 5, 6, 18, 19} <= periods  # both ends of the seed bands


def test_long_runs_do_not_cross_documents():
    words = np.array([7] * 50_000 + [7] * 50_000 + list(range(2000)) * 5, np.uint64)
    assert word_runs.find_runs(words, np.array([0, 50_000, 100_000, 110_000])) == [(0, 50_000, 1), (50_000, 50_000, 1), (100_000, 10_000, 2000)]


def test_run_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8 + "d"), (2, None)], "doc_id long, text string")
    first, empty = queries.periodic_runs(docs).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("a b c d"))
    assert tuple(empty) == (2, 0, None, None, None, None, digest(""), digest(""))


def failed_filters(text):
    words = WORD.findall(text)
    fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
    return fails + "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))


def plain_audit(docs, labels):
    """Run the filters one after the other, in every order."""
    failing = []
    for doc_id, text, source in docs:
        copy = any((t or "") == (text or "") and i < doc_id for i, t, _ in docs)
        failing.append((source or "", failed_filters(text or "") + "E" * copy, labels.get(doc_id, (None, None))))
    rows = {}
    for part in {f[0] for f in failing}:
        mine = [f[1:] for f in failing if f[0] == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                out = [f for f in left if letter in f[0]]
                left = [f for f in left if letter not in f[0]]
                total[letter] += len(out)
                redundant = sum(letter in f for f, _ in mine) - len(out)
                only = sum(f == letter for f, _ in mine)
                rows[part, order, step] = [len(left), len(out), redundant, only, sum(y[0] == 1 for _, y in out), sum(y[1] == 1 for _, y in out)]
        for (p, order, step), values in rows.items():
            if p == part:
                values.append(total[order[step - 1]])
    return rows


def test_audit_matches_filters_run_in_every_order(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS.copy()
    for _ in range(90):
        words = [rng.choice(["Red", "blue", "GREEN", "w%d", "x"]) + str(rng.randrange(99)) for _ in range(rng.randrange(30, 90))]
        texts.append(" ".join(words) + rng.choice(["", "", "#"]))
    texts += rng.choices(texts, k=40)
    docs = [(i, t, rng.choice(["web", "books", None])) for i, t in enumerate(texts)]
    docs.append(docs[12])
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(texts), 2)}
    failures = filter_audit.count_failures(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, n int"),
        spark.createDataFrame([(i, *y) for i, y in labels.items()], "doc_id long, quality int, toxic int"),
    )
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit_orders(failures).collect()}
    assert found == plain_audit(docs, labels) and len(found) == 3 * 600
    assert filter_audit.audit_orders(failures.where("false")).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>é漢\r\n\r\nWARC/1.1\r\n</p>" * 9
    html = {1: "x" * 99, 2: "x" * 99, 3: long, 4: None, 5: "", 6: long, 7: "y" * 100, 8: "y" * 100, 9: "\r\n\r\n", 10: "z" * 300_000, 11: long}
    rows = [(i, f"https://example.org/{i}\r\nX: é", h, "d") for i, h in html.items()] + [(3, None, long, "d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(warc.archive_records(pages), f"{scratch}/warc", f"{scratch}/index", archive_bytes=1000)
    index = spark.read.parquet(f"{scratch}/index")
    records = warc.read_records(index).withColumn("id", warc.page_of(F.col("record_id")).cast("int")).collect()
    assert sorted(r.id for r in records) == sorted([*html, 3])
    for r in records:
        data = (html[r.id] or "").encode()
        first = {6: 3, 11: 3, 8: 7}.get(r.id)
        assert r.payload_bytes == len(data) and r.digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
        assert (r.payload is None) if first else r.payload == data
    assert {r.url for r in records if r.id == 9} == {"https://example.org/9%0D%0AX: é"}
    chosen = warc.read_records(index.where("record_id in ('<urn:page:7>', '<urn:page:10>')")).collect()
    assert {len(r.payload) for r in chosen} == {100, 300_000}
    for file in glob.glob(f"{scratch}/warc/*"):
        text = gzip.open(file).read()  # an archive is also one valid gzip file
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


def test_neighbouring_ranges_are_read_at_once():
    large = warc.READ_BYTES
    files, offsets, lengths = ["a", "a", "a", "a", "b"], [0, 50, 10**6, 10**6 + large, 10**6 + large], [40, 60, large, 5, 5]
    assert list(warc._joined_ranges(files, offsets, lengths)) == [(0, 2), (2, 3), (3, 4), (4, 5)]


@pytest.mark.parametrize("hot", [1, 2, 100])
def test_copies_are_found_in_groups_of_any_size(spark, hot):
    pages = spark.createDataFrame([(i, "abc"[min(i // 2, 2)] * 200) for i in range(12)], "page_id long, html string")
    found = warc.find_copies(pages, hot_copies=hot).collect()
    assert {r.page_id: r.refers_to for r in found} == {1: 0, 3: 2} | {i: 4 for i in range(5, 12)}


def test_empty_tables(spark, scratch):
    assert word_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(pages), f"{scratch}/warc", f"{scratch}/index")
    assert warc.read_records(spark.read.parquet(f"{scratch}/index")).count() == 0
