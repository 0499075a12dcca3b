"""Quality verdicts from document statistics and gradient-boosted trees.

Two plain rules reject a text first: too few words, or too many words in repeated phrases. The rest is judged by
trees over the statistics in ``FEATURES``, trained on labelled documents. For features in ``FALLING`` the
trees are constrained: more of it never raises the quality. The trees are flattened into
node arrays, so a batch of documents walks through all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.sizing import broadcast_if_small, sampled
from wattline.llm.utf8 import mix, slices, span_hashes, windows, word_bounds

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
TRAINING_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbols", "dup_lines", "repeats", "capitals", "digits", "punctuation", "distinct_words"]
FALLING = {"symbols", "dup_lines", "repeats"}

TREES, DEPTH, BINS, RATE, LEAST_ROWS = 60, 3, 32, 0.2, 10


def _bytes_in(characters: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    return mask


_SYMBOLS = _bytes_in("#*$%&|<>")
_CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes_in("0123456789")
_PUNCTUATION = _bytes_in(".,;:!?\"'()-")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def _distinct(hashes: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """How many different values each document has."""
    _, first = np.unique(mix(hashes + doc.astype(np.uint64)), return_index=True)
    return np.bincount(doc[first], minlength=docs)


def statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whole-text ``COUNTS`` and ``FEATURES`` of each text, one row per text; zeros for null and empty ones."""
    counts, features = np.zeros((len(column), len(COUNTS)), np.int64), np.zeros((len(column), len(FEATURES)))
    for low, high, data, offsets in slices(column):
        docs = high - low
        starts, ends, first = word_bounds(data, offsets)
        n_words = np.diff(first)
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        word_chars = np.diff(np.append(0, np.cumsum(chars[ends] - chars[starts]))[first])
        symbols = _per_text(_SYMBOLS[data], offsets)

        doc = np.repeat(np.arange(docs), n_words)
        hashes = span_hashes(data, starts, ends)
        phrases, bounds = windows(hashes, first, 3)
        phrase_doc = np.repeat(np.arange(docs), np.diff(bounds))
        _, which, times = np.unique(mix(phrases + phrase_doc.astype(np.uint64)), return_inverse=True, return_counts=True)
        at = (np.arange(len(phrases)) - bounds[phrase_doc] + first[phrase_doc])[times[which] > 1]
        repeated = np.zeros(len(starts) + 2, bool)
        for k in range(3):
            repeated[at + k] = True
        repeats = _per_text(repeated[: len(starts)], first)

        breaks = np.flatnonzero(data == 10)
        line_starts = np.union1d(breaks + 1, offsets[:-1])
        line_starts = line_starts[line_starts < len(data)]
        line_doc = np.searchsorted(offsets, line_starts, "right") - 1
        # A line ends at its break or at the end of its text, whichever comes first.
        line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], offsets[line_doc + 1])
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, line_doc = line_starts[filled], line_ends[filled], line_doc[filled]
        n_lines = np.bincount(line_doc, minlength=docs)
        dup_lines = n_lines - _distinct(span_hashes(data, line_starts, line_ends), line_doc, docs)

        counts[low:high] = np.stack([n_words, word_chars, symbols, dup_lines, repeats], 1)
        some, written = np.maximum(n_words, 1), np.maximum(word_chars, 1)
        features[low:high] = np.stack(
            [
                np.log1p(n_words), word_chars / some, symbols / written, dup_lines / np.maximum(n_lines, 1), repeats / some,
                _per_text(_CAPITALS[data], offsets) / written, _per_text(_DIGITS[data], offsets) / written,
                _per_text(_PUNCTUATION[data], offsets) / written, _distinct(hashes, doc, docs) / some,
            ],
            1,
        )
    return counts, features


@dataclass
class Trees:
    """All trees' nodes one after the other. A leaf points to itself; ``roots`` are the trees' first nodes."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = np.where(x[rows, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.start + self.value[node].sum(1))))


def boost(x: np.ndarray, y: np.ndarray, falling: list[int], trees: int = TREES) -> Trees:
    """Fit trees to 0/1 labels by second-order boosting on binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], 1)
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate / (1 - rate)))
    nodes: list[list[float]] = []
    roots, out = [], np.full(len(x), start)

    def grow(rows: np.ndarray, depth: int, low: float, high: float) -> int:
        """Add a node whose leaves all have values between ``low`` and ``high``."""
        me = len(nodes)
        value = float(np.clip(-slope[rows].sum() / (bend[rows].sum() + 1), low, high))
        nodes.append([0, np.inf, me, me, RATE * value])
        best = (1e-6, None)
        for f, edge in enumerate(edges if depth < DEPTH else []):
            g = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(edge) + 1))
            h = np.cumsum(np.bincount(binned[rows, f], bend[rows], len(edge) + 1))
            n = np.cumsum(np.bincount(binned[rows, f], minlength=len(edge) + 1))
            a, b = -g[:-1] / (h[:-1] + 1), -(g[-1] - g[:-1]) / (h[-1] - h[:-1] + 1)
            gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
            gain[(n[:-1] < LEAST_ROWS) | (n[-1] - n[:-1] < LEAST_ROWS)] = 0
            if f in falling:
                gain[a < b] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, np.clip(a[k], low, high), np.clip(b[k], low, high)))
        if best[1] is not None:
            f, k, a, b = best[1]
            left = binned[rows, f] <= k
            middle = (a + b) / 2
            under, over = ((middle, high), (low, middle)) if f in falling else ((low, high), (low, high))
            nodes[me][:4] = [f, edges[f][k], grow(rows[left], depth + 1, *under), grow(rows[~left], depth + 1, *over)]
        return me

    def flat() -> Trees:
        table = np.array(nodes)
        whole = [table[:, i].astype(np.int64) for i in (0, 2, 3)]
        return Trees(whole[0], table[:, 1], whole[1], whole[2], table[:, 4], np.array(roots), start)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-out))
        slope, bend = p - y, p * (1 - p)
        first = len(nodes)
        roots.append(grow(np.arange(len(x)), 0, -np.inf, np.inf))
        tree = np.array(nodes[first:])
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            goes_left = x[np.arange(len(x)), tree[node, 0].astype(int)] <= tree[node, 1]
            node = np.where(goes_left, tree[node, 2], tree[node, 3]).astype(np.int64) - first
        out += tree[node, 4]
    return flat()


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of at most about ``training_rows`` documents; None without both classes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = statistics(batch.column("text"))[1]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in features.T] + [batch.column("quality")], [*FEATURES, "quality"])

    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = broadcast_if_small(sampled(marked, F.col("doc_id"), training_rows))
    schema = ", ".join(f"{f} double" for f in FEATURES) + ", quality int"
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality").mapInArrow(measure, schema).toPandas()
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.sort_values(list(rows.columns))  # the order in which tasks finish must not matter
    return boost(rows[FEATURES].to_numpy(), rows["quality"].to_numpy(), [FEATURES.index(f) for f in FALLING])


def judge_quality(docs: DataFrame, trees: Trees | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """(doc_id, the ``COUNTS``, base_failed, kept, score) for every row; without trees the plain rules decide alone."""
    shared = docs.sparkSession.sparkContext.broadcast(astuple(trees) if trees else None)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = statistics(batch.column("text"))
            score = Trees(*shared.value).probability(features) if shared.value else np.ones(len(counts))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            columns = [*map(pa.array, counts.T), pa.array(failed), pa.array(~failed & (score >= keep_from)), pa.array(score)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, score double"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)
