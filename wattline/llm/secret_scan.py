"""Find credentials in documents: fixed patterns plus a character network for the rest.

The patterns in ``PATTERNS`` always count. Every other candidate, a long run of characters that credentials are
made of, is judged with the text around it by a small convolutional network. It learns from findings
labelled by the patterns: matches that mix letters and digits are secrets, the other long runs are not.
A corpus shows few kinds of either, so each document adds composed examples: random keys on one side; paths, slugs, file names and
product codes made of the document's own words on the other. They also serve when the corpus has no findings at all.

All findings of all documents take part. They are dealt into shares of about ``SHARE`` examples; in each round one task per share
trains on from the common weights, and the average of the results is the next common network.
The network sees a finding in pieces of ``PIECE`` characters, so long ones are read
to their end. Its scores are calibrated on the quarter of the examples kept out of the training, and the threshold must
still find ``RECALL`` of the secrets among them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir

# Kind: pattern, group that carries the secret, least length of that group.
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
KINDS = [*PATTERNS, "learned"]
_ASSIGN = re.compile(PATTERNS["assign"][0], re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(PATTERNS["access"][0])
_HEX = re.compile(r"[0-9a-f]{16,}")  # the runs of the pattern that are long enough
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
_WORD = re.compile(r"[a-z]{3,12}")

COMPOSED = 6_000  # composed examples of each class at least; one per document in larger corpora
SHARE = 48_000
ROUNDS, STEPS, BATCH = 3, 270, 64
HELD_OUT = 4
RECALL = 0.98
LEAST_SCORE = 0.8
CONTEXT, PIECE = 16, 32
WINDOW = 2 * CONTEXT + PIECE
FILTERS, WIDTH = 16, 4
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-.:\"' @"
_CODES = np.full(65536, len(_ALPHABET) + 1, np.uint8)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(1, len(_ALPHABET) + 1)
_SYMBOLS = len(_ALPHABET) + 2

Span = tuple[str, int, int]


def fixed_findings(text: str) -> list[Span]:
    """(kind, start, end) of every pattern match: leftmost, not overlapping within a kind, long enough."""
    found = []
    folded = text.lower()
    if any(word in folded for word in _KEYWORDS):
        least = PATTERNS["assign"][2]
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= least]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= PATTERNS["access"][2]]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return found


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long runs of credential characters; known findings are cut out, and what is left of a run counts if it is long enough."""
    pieces, spans, first = [], sorted((start, end) for _, start, end in known), 0
    for run in _CANDIDATE.finditer(text):
        at, stop = run.span()
        while first < len(spans) and spans[first][1] <= at:
            first += 1
        inside = first
        while inside < len(spans) and spans[inside][0] < stop:
            pieces.append((at, spans[inside][0]))
            at = max(at, spans[inside][1])
            inside += 1
        pieces.append((at, stop))
    return [(a, b) for a, b in pieces if b - a >= LEAST]


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Windows of character codes: pieces of the candidate, each between the text before and after the candidate."""
    before = text[max(0, start - CONTEXT) : start].rjust(CONTEXT, "\0")
    after = text[end : end + CONTEXT].ljust(CONTEXT, "\0")
    last = max(start, end - PIECE)  # the last piece is full too, unless the candidate is short
    pieces = [text[at : min(end, at + PIECE)].ljust(PIECE, "\0") for at in [*range(start, last, PIECE), last]]
    joined = "".join(before + piece + after for piece in pieces)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = _CODES[np.minimum(points, 65535)]
    codes[points == 0] = 0
    return codes.reshape(-1, WINDOW)


@dataclass
class SecretModel:
    """Weights of the network, the calibration line for its output and the decision threshold."""

    filters: np.ndarray
    bias: np.ndarray
    head: np.ndarray
    line: tuple[float, float] = (0.0, 1.0)
    threshold: float = 2.0


def _convolve(filters: np.ndarray, bias: np.ndarray, codes: np.ndarray) -> np.ndarray:
    steps = WINDOW - WIDTH + 1
    return sum(filters[k][codes[:, k : k + steps]] for k in range(WIDTH)) + bias


_PARTS = ((0, CONTEXT - 1), (CONTEXT, CONTEXT + PIECE - WIDTH + 1), (CONTEXT + PIECE, WINDOW - WIDTH + 1))


def _forward(filters: np.ndarray, bias: np.ndarray, head: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Output before the logistic curve: pools each filter over what stands before, in and after the candidate."""
    raw = _convolve(filters, bias, codes)
    active = np.maximum(raw, 0)
    pooled = [active[:, a:b].max(1) for a, b in _PARTS] + [active[:, slice(*_PARTS[1])].mean(1)]
    x = np.concatenate([*pooled, np.ones((len(codes), 1), np.float32)], 1)
    return x @ head, x, active


def new_model(seed: int = 0) -> SecretModel:
    """An untrained network."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return SecretModel(draw(WIDTH, _SYMBOLS, FILTERS), np.zeros(FILTERS, np.float32), draw(4 * FILTERS + 1))


def train(model: SecretModel, codes: np.ndarray, secret: np.ndarray, seed: int = 0) -> SecretModel:
    """Train on with Adam. Each step takes equally many windows of both classes, and every window is used at least once."""
    rng = np.random.default_rng(seed)
    parts = [model.filters.copy(), model.bias.copy(), model.head.copy()]
    mean, power = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    classes = np.flatnonzero(secret), np.flatnonzero(~secret)
    steps = max(STEPS, *[-(-len(c) // BATCH) for c in classes])
    turns = [np.resize(rng.permutation(c), (steps, BATCH)) for c in classes]
    symbols = np.eye(_SYMBOLS, dtype=np.float32)
    for t in range(1, steps + 1):
        rows = np.concatenate([turn[t - 1] for turn in turns])
        batch, truth = codes[rows], secret[rows]
        batch[rng.random(len(rows)) < 0.5, :CONTEXT] = 0  # so that a secret is also known without its keyword
        out, x, active = _forward(*parts, batch)
        error = ((1 / (1 + np.exp(-np.clip(out, -30, 30))) - truth) / len(rows)).astype(np.float32)
        back = np.outer(error, parts[2][:-1]).reshape(len(rows), 4, FILTERS)
        slope = np.zeros_like(active)
        at = np.arange(len(rows))[:, None], np.arange(FILTERS)[None]
        for i, (a, b) in enumerate(_PARTS):
            slope[at[0], a + active[:, a:b].argmax(1), at[1]] += back[:, i]
        a, b = _PARTS[1]
        slope[:, a:b] += back[:, 3][:, None] / (b - a)
        slope *= active > 0
        seen, flat = symbols[batch], slope.reshape(-1, FILTERS)
        filters = np.stack([seen[:, k : k + slope.shape[1]].reshape(-1, _SYMBOLS).T @ flat for k in range(WIDTH)])
        for p, m, v, g in zip(parts, mean, power, (filters, slope.sum((0, 1)), x.T @ error + 1e-4 * parts[2]), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return SecretModel(*parts)


def probability(model: SecretModel, codes: np.ndarray) -> np.ndarray:
    """Calibrated probability of each window."""
    out = _forward(model.filters, model.bias, model.head, codes)[0]
    return 1 / (1 + np.exp(-np.clip(model.line[0] + model.line[1] * out, -30, 30)))


def calibrate(model: SecretModel, out: np.ndarray, secret: np.ndarray, windows: np.ndarray, recall: float = RECALL) -> SecretModel:
    """Fit the calibration line and the threshold to outputs of the network, each with its class and number of windows.

    Both classes weigh the same. The threshold is at least ``LEAST_SCORE`` and rejects all but one in a thousand of the other
    runs, but is never so high that less than ``recall`` of the secrets would be found.
    """
    weight = windows / np.where(secret, windows[secret].sum(), windows[~secret].sum()) / 2
    offset, slope = 0.0, 1.0
    for _ in range(500):
        error = (1 / (1 + np.exp(-np.clip(offset + slope * out, -30, 30))) - secret) * weight
        offset -= 0.1 * error.sum()
        slope = max(slope - 0.01 * (error * out).sum(), 0.05)
    model.line = (offset, slope)

    def score_at(of_class: np.ndarray, share: float) -> float:
        """The least score that more than ``share`` of the class's windows do not exceed."""
        order = np.argsort(out[of_class])
        reached = np.cumsum(windows[of_class][order])
        at = out[of_class][order][min(np.searchsorted(reached, share * reached[-1], "right"), len(order) - 1)]
        return float(1 / (1 + np.exp(-np.clip(offset + slope * at, -30, 30))))

    model.threshold = min(max(LEAST_SCORE, score_at(~secret, 0.999)), score_at(secret, 1 - recall))
    return model


def labelled_windows(doc_id: object, text: str) -> Iterator[tuple[int, bytes, bool]]:
    """(draw, codes, secret) of every finding in a text; the draw is a hash of its place.

    Matches of digits or letters only are left out, and so are the rests of runs with a match.
    """
    known = fixed_findings(text)
    sure = [(a, b) for _, a, b in known if re.search(r"\d", text[a:b]) and re.search(r"[A-Za-z]", text[a:b])]
    whole = {m.span() for m in _CANDIDATE.finditer(text)}
    for secret, spans in ((True, sure), (False, [s for s in candidates(text, known) if s in whole])):
        for a, b in spans:
            # Only the value of an assignment: its keyword belongs to the context.
            a += max(text[a:b].rfind(c) for c in "=: \"'") + 1 if secret else 0
            if a < b:
                yield crc32(f"{doc_id}:{a}".encode()), encode(text, a, b)[0].tobytes(), secret


def compose_key(rng: random.Random) -> str:
    """A random key as services hand them out: letters and digits, some with a prefix, separators or padding."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    characters = rng.choice([letters + letters.upper(), letters + letters.upper(), letters, letters.upper()]) + "0123456789" + rng.choice(["", "", "+/", "-_"])
    key = "".join(rng.choices(characters, k=rng.randrange(20, 65)))
    return rng.choice(["", "", "", "sk_live_", "pat-", "key_"]) + key + rng.choice(["", "", "", "=", "=="])


def compose_harmless(rng: random.Random, words: list[str]) -> str:
    """A long run that is no secret: a dated or plain path, a slug, a file or variable name, or a product code."""

    def word() -> str:
        """A word of the corpus or, since it does not know all words, the halves of two."""
        first, second = rng.choices(words, k=2)
        return first if rng.random() < 0.5 else first[: len(first) // 2 + 1] + second[len(second) // 2 :]

    number = lambda most=6: str(rng.randrange(10 ** rng.randrange(1, most + 1)))
    date = f"{rng.randrange(1990, 2040)}{{0}}{rng.randrange(1, 13):02}{{0}}{rng.randrange(1, 29):02}"
    capitals = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=rng.randrange(1, 5)))
    slug = lambda sep="-": sep.join(word() for _ in range(rng.randrange(1, 6)))
    kind = rng.choice([0, 1, 2, 3, 3, 3, 4, 5, 6, 7])
    if kind == 0:
        run = f"{word()[:3]}/{date.format('/')[: rng.choice([4, 7, 10])]}/{slug()}-{number()}"
    elif kind == 1:
        run = "/".join(rng.choice([word(), slug("_"), word() + number(3)]) for _ in range(rng.randrange(2, 7)))
    elif kind == 2:
        run = rng.choice(["", f"{date.format('-')}-", number() + "-"]) + slug() + rng.choice(["", f"-{number()}", f"-{date.format('-')}"])
    elif kind == 3:
        run = "".join(word().capitalize() for _ in range(rng.randrange(2, 6))) + rng.choice(["", number(4)])
    elif kind == 4:
        run = rng.choice("-/").join(rng.choice([capitals(), number(), capitals() + number(4)]) for _ in range(rng.randrange(3, 7)))
    elif kind == 5:
        run = f"{slug('_')}_{date.format(rng.choice(['', '-', '_']))}_{number()}"
    elif kind == 6:
        run = "-".join(number(4) for _ in range(rng.randrange(4, 8)))
    else:
        run = rng.choice("-=_/+") * rng.randrange(LEAST, 60)
    return run if len(run) >= LEAST else compose_harmless(rng, words)


def composed_windows(doc_id: object, text: str, n: int) -> Iterator[tuple[int, bytes, bool]]:
    """(draw, codes, secret) of ``n`` composed runs of each class between words of the text; none if it has no words."""
    words = sorted(set(_WORD.findall(text.lower())))
    rng = random.Random(crc32(str(doc_id).encode()))
    for i in range(2 * n if words else 0):
        secret = i % 2 == 0
        run = compose_key(rng) if secret else compose_harmless(rng, words)
        before = rng.choice(["", " ".join(rng.choices(words, k=3)) + rng.choice([" ", " ", ": ", "\n", " https://www." + rng.choice(words) + "."])])
        pieces = encode(before + run + " " + " ".join(rng.choices(words, k=3)), len(before), len(before) + len(run))
        yield crc32(f"{doc_id}:composed:{i}".encode()), pieces[rng.randrange(len(pieces))].tobytes(), secret


def training_shares(docs: DataFrame) -> DataFrame:
    """(share, examples): the findings of all documents and the composed runs, sorted, about ``SHARE`` of them in a row."""
    with_words = docs.where(F.lower("text").rlike("[a-z]{3}")).count()
    n = -(-COMPOSED // max(with_words, 1))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                rows += [*labelled_windows(doc_id, text or ""), *composed_windows(doc_id, text or "", n)]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            types = pa.int64(), pa.binary(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["draw", "codes", "secret"])

    if not with_words:
        return docs.sparkSession.createDataFrame([], "share long, examples array<struct<draw:long,codes:binary,secret:boolean>>")
    windows = docs.select("doc_id", "text").mapInArrow(label, "draw long, codes binary, secret boolean").checkpoint()
    shares = -(-windows.count() // SHARE)
    dealt = windows.withColumn("share", F.col("draw") % shares).repartition(shares, "share")
    return dealt.groupBy("share").agg(F.sort_array(F.collect_list(F.struct("draw", "codes", "secret"))).alias("examples")).checkpoint()


def _each_share(batches: Iterator[pa.RecordBatch], held_out: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(share, codes, secret) of the examples that are kept out of the training, or of the others."""
    for batch in batches:
        for share, examples in zip(batch.column("share").to_pylist(), batch.column("examples"), strict=True):
            draw, codes, secret = examples.values.flatten()
            kept = (draw.to_numpy() // 65536 % HELD_OUT == 0) == held_out
            windows = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, WINDOW)
            yield share, windows[kept], secret.to_numpy(zero_copy_only=False)[kept]


def _train_round(shares: DataFrame, model: SecretModel, number: int) -> SecretModel:
    """Train on from ``model`` on every share at once; the average of the networks, by their numbers of examples."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, codes, secret in _each_share(batches, held_out=False):
            if secret.any() and not secret.all():
                new = train(model, codes, secret, seed=number)
                weights = np.concatenate([new.filters.ravel(), new.bias, new.head]).tobytes()
                yield pa.RecordBatch.from_pylist([{"share": share, "examples": len(codes), "weights": weights}])

    total, examples = 0.0, 0
    for row in sorted(shares.mapInArrow(learn, "share long, examples long, weights binary").collect()):
        total, examples = total + row.examples * np.frombuffer(row.weights, np.float32).astype(float), examples + row.examples
    filters, bias, head = np.split((total / examples).astype(np.float32), np.cumsum([model.filters.size, model.bias.size]))
    return SecretModel(filters.reshape(model.filters.shape), bias, head)


def fit_secrets(docs: DataFrame) -> SecretModel | None:
    """Train on the findings of all documents and on composed ones, and calibrate on those kept out of the training.

    None if no document has a word of three or more letters; the patterns then work alone.
    """
    checkpoint_dir(docs.sparkSession)
    shares = training_shares(docs)
    if shares.isEmpty():
        return None
    model = new_model()
    for number in range(ROUNDS):
        model = _train_round(shares, model, number)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, secret in _each_share(batches, held_out=True):
            for part in range(0, len(codes), 1000):
                out = _forward(model.filters, model.bias, model.head, codes[part : part + 1000])[0]
                yield pa.RecordBatch.from_arrays([pa.array(np.clip(out, -100, 100).round(2)), pa.array(secret[part : part + 1000])], ["out", "secret"])

    outputs = shares.mapInArrow(judge, "out float, secret boolean").groupBy("out", "secret").count().orderBy("out", "secret").collect()
    out, secret, windows = map(np.array, zip(*outputs, strict=True))
    return calibrate(model, out, secret, windows)


def findings(text: str, model: SecretModel | None) -> list[Span]:
    """All findings of a text by start, then by kind in the order of ``KINDS``."""
    found = fixed_findings(text)
    if model is not None and (open_runs := candidates(text, found)):
        windows = [encode(text, a, b) for a, b in open_runs]
        scores = np.maximum.reduceat(
            probability(model, np.concatenate(windows)), np.cumsum([0, *[len(w) for w in windows[:-1]]])
        )
        found += [("learned", a, b) for (a, b), p in zip(open_runs, scores, strict=True) if p >= model.threshold]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """(doc_id, findings) for every row: an array of (kind, start, end) in code points, empty for null texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in findings(text or "", model)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(_FINDING))], ["doc_id", "findings"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, findings array<struct<kind:string,start:long,end:long>>")


def redact(docs: DataFrame, model: SecretModel | None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with all its columns and rows, each finding in ``text`` replaced by ``mark``; overlapping ones by one."""
    place = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in findings(text or "", model):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place)
            yield batch.set_column(place, batch.schema.field(place), pa.array([clean(t) for t in old.to_pylist()], old.type))

    return docs.mapInArrow(change, docs.schema)


def span_text(found: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    """How many findings are of a kind."""
    return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")
