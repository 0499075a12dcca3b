"""Toxicity scores from class-conditional Kneser-Ney character models.

Two models over runs of four characters are learned from labelled documents, one
from toxic and one from ordinary texts. Each interpolates its own counts with one
set of continuation counts shared by both classes, so an expression that neither
class has seen gets the same probability from both and says nothing. A document is
judged by the difference of the two log-likelihoods per character: over the whole
text, and over its most toxic expression of ``EXPRESSION`` characters. A logistic
curve turns these two figures into a score.

Characters are mapped to 32 symbols, so the count table has at most 2**20 entries per
class however large the corpus is, while its counts cover every labelled document. Letters of other alphabets share the
symbols of a-z, spread by their code; texts seldom mix alphabets, so runs of them stay apart as those of Latin letters do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.sizing import broadcast_if_small, sampled
from wattline.llm.utf8 import slices

ORDER = 4
SYMBOLS = 32
EXPRESSION = 12
THRESHOLD = 0.7
CALIBRATION_ROWS = 20_000

SLICE_BYTES = 1 << 18  # text looked at together; the figures of its runs need many times its memory

# Letters in either case and digits as one symbol; other ASCII characters separate words.
_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[48:58] = 27


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of every character run, and the logistic curve's coefficients."""

    ratios: np.ndarray
    weights: np.ndarray


def _symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of the character that starts at each byte, and whether one starts there."""
    starts = (data & 0xC0) != 0x80
    symbols = _SYMBOL[data]
    at = np.flatnonzero(data >= 0xC0)
    code = data[at].astype(np.uint32)
    following = np.append(data, np.zeros(3, np.uint8))
    for k in (1, 2, 3):
        more = following[at + k]
        inside = (more & 0xC0) == 0x80
        for j in range(1, k):
            inside &= (following[at + j] & 0xC0) == 0x80
        code = np.where(inside, code << 6 | more & 0x3F, code)
    symbols[at] = 1 + code * np.uint32(2654435761) // np.uint32(2**32 // 30 + 1)
    return symbols, starts


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all character runs, with each document's first and end position among them."""
    docs = len(offsets) - 1
    found, starts = _symbols(data)
    offsets = np.append(0, np.cumsum(starts))[offsets]
    symbols = np.zeros(int(offsets[-1]) + docs + 1, np.uint32)
    borders = offsets + np.arange(docs + 1)
    inside = np.ones(len(symbols), bool)
    inside[borders] = False
    symbols[inside] = found[starts]
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    borders = np.cumsum(kept)[borders] - 1
    symbols = symbols[kept]
    if len(symbols) < ORDER:
        return np.empty(0, np.uint32), np.zeros(docs, int), np.zeros(docs, int)
    codes = symbols[: len(symbols) - ORDER + 1].copy()
    for k in range(1, ORDER):
        codes <<= 5
        codes |= symbols[k : len(symbols) - ORDER + 1 + k]
    first = borders[:-1]
    return codes, first, np.maximum(borders[1:] - ORDER + 2, first)


def count_runs(labelled: DataFrame) -> DataFrame:
    """Occurrences of each character run by class: (run, toxic, n), from rows (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SYMBOLS**ORDER), np.int64)
        for batch in batches:
            toxic = np.asarray(batch.column("toxic")).astype(bool)
            for low, high, data, offsets in slices(batch.column("text"), SLICE_BYTES):
                codes, first, end = _runs(data, offsets)
                steps = np.zeros(len(codes) + 1, np.int64)
                for label in (False, True):
                    steps[:] = 0
                    np.add.at(steps, first[toxic[low:high] == label], 1)
                    np.add.at(steps, end[toxic[low:high] == label], -1)
                    found = codes[np.cumsum(steps[:-1]) > 0]
                    if len(found):
                        runs, n = np.unique(found, return_counts=True)
                        totals[int(label), runs] += n
        for label in (0, 1):
            runs = np.flatnonzero(totals[label])
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs, pa.int32()), pa.array(np.full(len(runs), label), pa.int32()), pa.array(totals[label, runs])],
                ["run", "toxic", "n"],
            )

    return labelled.mapInArrow(count, "run int, toxic int, n long").groupBy("run", "toxic").agg(F.sum("n").alias("n"))


def kneser_ney_ratios(counts: np.ndarray) -> np.ndarray:
    """log P(character | toxic, context) - log P(character | ordinary, context) for every run.

    ``counts`` has one row per class, ordinary first. Lower orders count in how many
    different contexts a run occurs in either class.
    """
    seen = (counts.sum(0) > 0).astype(float)
    levels = [seen.reshape(SYMBOLS, -1).sum(0)]
    while len(levels[-1]) > SYMBOLS:
        levels.append((levels[-1] > 0).astype(float).reshape(SYMBOLS, -1).sum(0))
    lower = (levels[-1] + 0.5) / (levels[-1] + 0.5).sum()
    for level in reversed(levels[:-1]):
        lower = _interpolate(level, lower)
    toxic, ordinary = _interpolate(counts[1], lower), _interpolate(counts[0], lower)
    return (np.log(toxic) - np.log(ordinary)).astype(np.float32)


def _interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Absolutely discounted probabilities of each context's next character; the rest goes to ``lower``."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.75
    table = counts.reshape(-1, SYMBOLS)
    below = np.tile(lower.reshape(-1, SYMBOLS), (len(table) * SYMBOLS // len(lower), 1))
    total = table.sum(1, keepdims=True)
    spare = discount * (table > 0).sum(1, keepdims=True)
    return np.where(total > 0, (np.maximum(table - discount, 0) + spare * below) / np.maximum(total, 1), below).ravel()


def features(column: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Per text: the mean log ratio of all its runs and of its most toxic expression; 0 for empty texts."""
    out = np.zeros((len(column), 2))
    for low, high, data, offsets in slices(column, SLICE_BYTES):
        codes, first, end = _runs(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(ratios[codes], dtype=float)])
        length = end - first
        total = sums[end] - sums[first]
        out[low:high, 0] = total / np.maximum(length, 1)
        out[low:high, 1] = total / EXPRESSION
        long = np.flatnonzero(length >= EXPRESSION)
        if len(long):
            spans = np.append(sums[EXPRESSION:] - sums[:-EXPRESSION], 0.0)
            pairs = np.stack([first[long], end[long] - EXPRESSION + 1], 1).ravel()
            out[low + long, 1] = np.maximum.reduceat(spans, pairs)[::2] / EXPRESSION
    return out


def _score(column: pa.Array, ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = features(column, ratios)
    return 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Newton's method on the penalised logistic loss; returns the intercept and the coefficients."""
    scale = x.std(0) + 1e-9
    design = np.column_stack([np.ones(len(x)), x / scale])
    penalty = ridge * len(x) * np.diag([0.0, 1.0, 1.0]) + 1e-9 * np.eye(3)
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[0], w[1:] / scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The models count every labelled document; the logistic curve is fitted on at most
    about ``calibration_rows`` of them. Null labels are ignored and a null text counts as
    empty; a document with two labels counts for both. Without labels of both
    classes every document scores 0.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", "text").join(broadcast_if_small(marked), "doc_id")
    found = count_runs(labelled.select("text", "toxic")).toPandas()
    counts = np.zeros((2, SYMBOLS**ORDER))
    counts[found["toxic"], found["run"]] = found["n"]
    if not counts.any(axis=1).all():
        return ToxicityModel(np.zeros(SYMBOLS**ORDER, np.float32), np.array([-30.0, 0.0, 0.0]))
    ratios = kneser_ney_ratios(counts)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("toxic")], ["whole", "worst", "toxic"])

    chosen = sampled(marked, F.col("doc_id"), calibration_rows)
    rows = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("text", "toxic")
    points = rows.mapInArrow(measure, "whole double, worst double, toxic int").toPandas()
    return ToxicityModel(ratios, _logistic(points[["whole", "worst"]].to_numpy(), points["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``, repeated ids included.

    ``predicted`` is 1 from ``threshold`` on. Null and empty texts are scored like a text without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.ratios, model.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _score(batch.column("text"), *shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all its columns, without the rows whose score reaches ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ratios, model.weights))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _score(batch.column("text"), *shared.value)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
