"""Corpus operators against brute-force versions and on odd rows. All texts, labels and credentials are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import (
    chunk_dedup,
    decontamination,
    language_id,
    ngram_join,
    quality_rules,
    secret_scan,
    source_mixing,
    toxicity,
    utf8,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
ODD_TEXTS = [None, "", " \n\t", "one", "É\u00a0ß 漢字 \u000b x", "word " * 30_000, "a\n\na\n a", "#*$ %&|", "x" * 70_000]
DOCS = "doc_id long, text string, lang string, source string, score string, words string, hash string"


def docs_of(spark, texts, lang="en", source="s"):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, lang, source, "s", "w", "h") for i, t in enumerate(texts)], DOCS)


def sentences(rng, n, words="red green blue round small tall old new warm cold river stone tree house".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n))


def shingles(text, size=5):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_shingle_sets_match_plain_python():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "B", "bé", "c\td", "\n"]) for _ in range(rng.randrange(14))) for _ in range(500)] + ODD_TEXTS
    sets = [s for _, _, data, offsets in utf8.slices(pa.array(texts), 300) for s in utf8.shingle_sets(data, offsets)]
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts]


def near_copies(rng):
    """A base text with edited copies, an unrelated passage in several documents, exact copies and odd rows."""
    base = sentences(rng, 150).split()
    texts = [" ".join(base)]
    for edits in (1, 2, 4, 6, 8, 10, 30):
        copy = base.copy()
        for at in rng.sample(range(150), edits):
            copy[at] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    passage = sentences(rng, 20)
    return texts + [f"{sentences(rng, 60)} {passage}" for _ in range(5)] + ["A b c", "a B  c", *ODD_TEXTS] + texts[2:4]


@pytest.mark.parametrize("shard", [ngram_join.SHARD_SHINGLES, 300])
def test_similarity_join_links_what_brute_force_links(spark, shard):
    texts = near_copies(random.Random(2))
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = ngram_join.link_similar(docs_of(spark, texts), shard_shingles=shard).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))]


def test_prefix_tree_join_finds_a_link_outside_the_main_group():
    rng = np.random.default_rng(3)
    main = [np.unique(np.append(np.arange(200), rng.integers(1000, 9000, 8))).astype(np.uint64) for _ in range(30)]
    fringe = np.append(main[4][: int(len(main[4]) * 0.88)], np.arange(9000, 9020)).astype(np.uint64)
    far = np.arange(20_000, 20_200).astype(np.uint64)
    groups = ngram_join.similar_groups([*main, fringe, far])
    linked = any(100 * len(np.intersect1d(m, fringe)) >= 75 * len(np.union1d(m, fringe)) for m in main)
    assert len(set(groups[:30])) == 1 and (groups[30] == groups[0]) == linked and groups[31] != groups[0]


def test_prefix_tree_join_links_a_longer_set_in_any_row_order():
    sets = [np.arange(3, 103), np.arange(1, 101), np.append(np.arange(1, 101), np.arange(201, 231))]
    for rows in permutations(sets):
        assert len(set(ngram_join.similar_groups([s.astype(np.uint64) for s in rows]))) == 1


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(4)
    items = [(1, sentences(rng, 30)), (2, sentences(rng, 12)), (2, sentences(rng, 18)), (3, None), (4, "too short"), (None, sentences(rng, 9))]
    cut = " ".join(items[0][1].split()[:25])
    texts = [f"{sentences(rng, 400)} {t} {sentences(rng, 9)}" for _, t in items if t] + [cut, items[0][1][:60], *ODD_TEXTS]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = decontamination.find_contamination(docs_of(spark, texts), benchmark)
    plain = lambda t: {s for s in shingles((t or "").lower()) if len(s) == 5}
    expected = {(d, i) for d, t in enumerate(texts) for i, item in items if (s := plain(item)) and len(s & plain(t)) >= 0.75 * len(s)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) == 5


def test_repeated_passages_name_both_documents_and_spare_the_rest(spark):
    rng = random.Random(5)
    passage = sentences(rng, 60)
    texts = [f"{sentences(rng, 80)} {passage} é {sentences(rng, 50)}", sentences(rng, 200), f"{sentences(rng, 33)}é {passage}", *ODD_TEXTS]
    docs = docs_of(spark, texts)
    found = chunk_dedup.repeated_passages(docs)
    rows = found.collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(2, 0)}
    assert all(texts[2][r.start : r.end] in passage for r in rows) and sum(r.end - r.start for r in rows) > 150
    kept = {r.doc_id: r.text for r in chunk_dedup.drop_repeats(docs, found).collect()}
    assert len(kept[2]) == len(texts[2]) - sum(r.end - r.start for r in rows)
    assert [kept[i] for i in range(len(texts)) if i != 2] == [t for i, t in enumerate(texts) if i != 2]


def test_chunks_have_a_least_length_and_repeated_rows_change_nothing(spark):
    rng = random.Random(15)
    data = np.frombuffer(("a" * 5000 + "5" * 5000 + sentences(rng, 3000)).encode(), np.uint8)
    lengths = np.diff(np.append(0, chunk_dedup.cut_points(data, np.array([0, len(data)]))))
    assert lengths[:-1].min() >= chunk_dedup.LEAST_BYTES and len(lengths) < len(data) / 20
    passage = sentences(rng, 60)
    docs = docs_of(spark, [f"{passage} {sentences(rng, 60)}", f"{sentences(rng, 60)} {passage}"])
    once = chunk_dedup.repeated_passages(docs).collect()
    assert len(once) == 1 and chunk_dedup.repeated_passages(docs.unionByName(docs)).collect() == once


def counts(text):
    """The word, symbol, line and phrase counts in plain Python."""
    words = WORD.findall(text or "")
    seen = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_quality_statistics_match_plain_python():
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a ", "b ", "é", "\n", "#", " "]) for _ in range(rng.randrange(60))) for _ in range(800)] + ODD_TEXTS
    assert quality_rules.statistics(pa.array(texts))[0].tolist() == [counts(t) for t in texts]


def test_boosted_trees_learn_and_keep_the_constraint():
    rng = np.random.default_rng(7)
    x = rng.random((3000, len(quality_rules.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.7) | (rng.random(3000) < 0.05)).astype(int)
    trees = quality_rules.boost(x[:2000], y[:2000], [2])
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.75
    grid = np.repeat(x[:50], 20, 0)
    grid[:, 2] = np.tile(np.linspace(0, 1, 20), 50)
    assert (np.diff(trees.probability(grid).reshape(50, 20)) <= 1e-12).all()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(240):
        words = sentences(rng, rng.randrange(20, 200)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zonkhead", "blorfwit", "zonkwit"]))
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = docs_of(spark, texts + ODD_TEXTS)
    known = spark.createDataFrame([x for x in labels if x[0] < 160] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == len(texts) + len(ODD_TEXTS)
    assert np.mean([found[i].predicted == y for i, y in labels[160:]]) > 0.95
    assert all(found[i].predicted == 0 for i in range(240, 243)) and all(0 <= r.score <= 1 for r in found.values())
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in found.values())


@pytest.mark.parametrize("first", ["a", "\u0430", "\u03b1", "\u0627"], ids=["latin", "cyrillic", "greek", "arabic"])
def test_toxicity_works_in_other_alphabets(spark, first):
    """Words and insults are random letters."""
    rng = random.Random(14)
    word = lambda: "".join(chr(ord(first) + rng.randrange(25)) for _ in range(rng.randrange(3, 9)))
    vocabulary, insults, rows = [word() for _ in range(500)], [word() + word() for _ in range(5)], []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randrange(20, 100))
        words[0] = rng.choice(insults) if i % 4 == 0 else words[0]
        rows.append((i, " ".join(rng.sample(words, len(words))), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.where("doc_id >= 400"), toxicity.fit_toxicity(docs, docs.where("doc_id < 400")))
    scores = {r.doc_id: r.score for r in found.collect()}
    toxic, ordinary = ([s for i, s in scores.items() if (i % 4 == 0) == label] for label in (True, False))
    assert np.mean([t > o for t in toxic for o in ordinary]) > 0.95


def test_characters_of_every_length_get_one_symbol():
    text = "aZ é ж 漢 \U0001f600 ."
    symbols, starts = toxicity._symbols(np.frombuffer(text.encode(), np.uint8))
    assert starts.sum() == len(text)
    found = symbols[starts]
    assert list(found[:3]) == [1, 26, 0] and (found[[3, 5, 7, 9]] > 0).all() and found[-1] == 0


def test_language_network_gradients_and_held_out_accuracy(spark):
    rng = np.random.default_rng(9)
    inputs, states, codes = rng.normal(0, 0.5, (3, 256, 8)), rng.normal(0, 0.5, (3, 8, 8)), rng.integers(0, 5, (6, 4))
    weight, trace = rng.normal(0, 1, (6, 4, 8)), []
    language_id._read(inputs, states, codes, trace)
    slopes = language_id._unroll(trace, states, codes, weight)[1]
    for part in range(3):
        step = np.zeros_like(states)
        step[part, 1, 4] = 1e-5
        ends = [(language_id._read(inputs, states + s, codes) * weight).sum() for s in (step, -step)]
        assert slopes[part, 1, 4] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-3, abs=1e-6)
    pick = random.Random(9)
    tongues = {"aa": "thing with there other".split(), "bb": "schön über nicht Straße".split()}
    texts = [" ".join(pick.choices(tongues[k], k=30)) for k in tongues for _ in range(60)]
    rows = [(i, t, "aa" if i < 60 else "bb") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (200, None, "aa"), (201, "123 !", "bb"), (202, "", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id % 3 <> 0"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i % 3 == 0]) > 0.95
    assert [found[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3


def test_secret_patterns_and_network(spark):
    rng = random.Random(10)
    token = lambda n, chars="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789": "".join(rng.choices(chars, k=n))
    texts = [f"{sentences(rng, 9)} Api_Key = '{token(24)}' {sentences(rng, 5)} {'verylongplainwords' * 2}" for _ in range(150)]
    texts += [f"é AKIA{token(16, 'ABCDEFGH0123')} token: password = 'abcdefghijklmnop'", f"loose {token(40)} end", *ODD_TEXTS]
    docs = docs_of(spark, texts)
    model = secret_scan.fit_secrets(docs.where("doc_id < 150"))
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in secret_scan.find_secrets(docs, model).collect()}
    assert found[0][0][0] == "assign" and texts[0][found[0][0][1] :].startswith("Api_Key")
    assert found[150][0] == ("access", 2, 22) and all(f[0] != "assign" for f in found[150])  # the short match "token: password" uses up the keyword
    assert found[151] == [("learned", 6, 46)]
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, model).collect()}
    assert clean[151] == "loose [SECRET] end" and clean[152] is None and clean[157] == ODD_TEXTS[5]


def test_secret_network_learns_from_rare_secrets(spark):
    rng = random.Random(12)
    texts = ["plain words"] * 50_000
    for at in range(0, 50_000, 1_600):
        texts[at] = f"token = {rng.randrange(10**9)}abcXYZ{rng.randrange(10**9)} {'verylongplainwords' * 2}"
    assert secret_scan.fit_secrets(docs_of(spark, texts)) is not None


def test_secret_network_learns_from_every_finding(spark, monkeypatch):
    """The keys are made up for the test."""
    monkeypatch.setattr(secret_scan, "SHARE", 8_000)
    rng = random.Random(14)
    docs = docs_of(spark, [f"plain words a1{rng.randrange(16**20, 16**21):x} {'verylongplainwords' * 2}" for _ in range(7_000)])
    shares = [row.examples for row in secret_scan.training_shares(docs).collect()]
    assert sum(map(len, shares)) == 2 * 7_000 + 2 * 7_000 and len(shares) == 4  # two findings and two composed runs per document
    model = secret_scan.fit_secrets(docs)
    kinds = lambda text: [kind for kind, _, _ in secret_scan.findings(text, model)]
    assert kinds("my key Zk3vQ9xTr7LmW2yBn8HdPq4s is new") == ["learned"] and kinds("see verylongplainwords here") == []


def test_secret_network_tells_keys_from_paths_names_and_codes(spark, data_dir):
    """All runs are made up, from words that the documents do not have."""
    model = secret_scan.fit_secrets(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"))
    rng = random.Random(13)
    word = lambda: rng.choice("river stone house garden winter market report annual bridge castle travel python notes album".split())
    characters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    number = lambda: rng.randrange(10, 99999)
    harmless = [
        lambda: f"https://example.org/{rng.randrange(2000, 2030)}/{rng.randrange(1, 13):02}/{word()}/{word()}-{number()}",
        lambda: f"/usr/share/{word()}/{word()}{number()}/{word()}_{word()}.txt",
        lambda: f"{rng.choice('ABC')}{rng.choice('XYZ')}-{number()}-{number()}-{rng.choice('ABC')}{number()}",
        lambda: "-".join(word() for _ in range(5)),
        lambda: "".join(word().title() for _ in range(4)),
    ]
    found = lambda run: any(kind == "learned" for kind, _, _ in secret_scan.findings(f"see {run} for more", model))
    for make in harmless:
        assert np.mean([found(make()) for _ in range(500)]) <= 0.01
    for length in (24, 40, 64):
        assert np.mean([found("".join(rng.choices(characters, k=length))) for _ in range(500)]) >= 0.95


def test_secret_network_works_without_findings(spark):
    model = secret_scan.fit_secrets(docs_of(spark, ["plain words about nothing in particular"] * 3))
    assert [k for k, _, _ in secret_scan.findings("my key Zk3vQ9xTr7LmW2yBn8HdPq4s is new", model)] == ["learned"]


def test_secret_candidates_are_what_known_findings_leave_of_a_run():
    token = "Zk3vQ9xTr7LmW2yBn8Hd"
    text = f"see hooks.test/webhooks/123456789012345678/{token} and {'ab12' * 5}-short {token}"
    pieces = [text[a:b] for a, b in secret_scan.candidates(text, secret_scan.fixed_findings(text))]
    assert pieces == [f"/{token}", token]


def test_source_mixing_meets_its_budget(spark):
    rng = random.Random(11)
    sizes = {"large": 900, "middle": 300, "small": 60, None: 200, "empty": 3}
    rows = [(i, s, "" if s == "empty" else sentences(rng, rng.randrange(5, 40))) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, text string")
    mixed = source_mixing.mix_sources(docs, max_repeats=5, block_docs=50).toPandas()
    assert set(mixed["doc_id"]) == {r[0] for r in rows}
    got = mixed.groupby("source", dropna=False).agg(tokens=("tokens", "sum"), weight=("weight", "first"))
    assert (got["tokens"] / got["tokens"].sum() - got["weight"]).abs().max() < 0.01
    assert mixed.groupby("doc_id").size().drop(0).max() <= 5
    weights = got["weight"][got["weight"] > 0]
    assert -(weights * np.log(weights)).sum() < np.log(4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        ngram_join.link_similar(docs),
        chunk_dedup.repeated_passages(docs),
        decontamination.find_contamination(docs, benchmark),
        source_mixing.mix_sources(docs),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        language_id.identify_languages(docs, language_id.fit_languages(docs)),
        secret_scan.find_secrets(docs, secret_scan.fit_secrets(docs)),
        quality_rules.judge_quality(docs, quality_rules.fit_quality(docs, labels)),
    ):
        assert result.count() == 0
