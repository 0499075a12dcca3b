"""Periodic runs: stretches of text that repeat the same few words over and over.

A run of period q with at least four repeats has q words apart the same words over at least three periods. So two equal
word sequences ("seeds") of that guaranteed length stand q words apart in it. Seeds at least as long
as the period cannot recur earlier inside the run, which leaves one pair to look at per seed: it and
its next occurrence. Periods are therefore searched in bands, each with the seed length that its
smallest period guarantees, which is also its largest period. A pair is extended to both sides
along its lag; a table with the furthest word covered per lag skips the pairs inside a known stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm.utf8 import mix, slices, span_hashes, word_bounds

LEAST_WORDS = 6
LEAST_REPEATS = 4

_BASE = 0xC2B2AE3D27D4EB4F
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements from the start on are equal."""
    at, step = 0, 64
    while at < len(a):
        differing = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(differing):
            return at + int(differing[0])
        at, step = at + step, 4 * step
    return len(a)


def find_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs in documents given as word hashes: (start, length, period) by start, then period.

    ``first`` holds each document's first word and, at the end, the number of words. Starts count from
    the first word of the first document. A run has at least ``LEAST_WORDS`` words and ``LEAST_REPEATS``
    periods and cannot be longer on either side.
    """
    low, high = (np.repeat(edge, np.diff(first)) for edge in (first[:-1], first[1:]))
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64))
    down = _powers(_BASE_INVERSE, len(words))
    index = np.arange(len(words))
    found: list[tuple[int, int, int]] = []
    shortest = 1
    while True:
        size = max(LEAST_WORDS, LEAST_REPEATS * shortest) - shortest  # length of a seed, and the longest period of the band
        at = np.flatnonzero((high - low >= size + shortest) & (index + size <= high))
        if not len(at):
            return sorted(found)
        seeds = mix(mix((sums[at + size] - sums[at]) * down[at]) + low[at].astype(np.uint64))
        order = np.argsort(seeds, kind="stable")
        recurs = seeds[order[1:]] == seeds[order[:-1]]
        here = at[order[:-1][recurs]]
        lag = at[order[1:][recurs]] - here
        chosen = np.flatnonzero((lag >= shortest) & (lag <= size))
        chosen = chosen[np.argsort(here[chosen], kind="stable")]
        covered: dict[int, int] = {}
        for i, q in zip(here[chosen].tolist(), lag[chosen].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            start = i - _agreeing(words[low[i] : i][::-1], words[low[i] + q : i + q][::-1])
            end = i + size + _agreeing(words[i + size : high[i] - q], words[i + size + q : high[i]])
            covered[q] = end
            if end + q - start >= max(LEAST_WORDS, LEAST_REPEATS * q):
                found.append((start, end + q - start, q))
        shortest = size + 1


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row of ``docs`` (doc_id, text); other columns are ignored.

    ``runs`` are structs of start (word number from 0), length and period, by start, then period. ``text`` keeps one
    period of every run and all words outside runs, joined by single spaces: a word goes if any run has it
    after its first period. Null, empty and blank texts have no words, no runs and an empty text; repeated rows stay repeated.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets)
                runs = np.array(find_runs(span_hashes(data, starts, ends), first), np.int64).reshape(-1, 3)
                kept = np.ones(len(starts), bool)
                for start, length, period in runs.tolist():
                    kept[start + period : start + length] = False
                of_doc = np.searchsorted(runs[:, 0], first)
                texts = []
                for i in range(high - low):
                    words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                    if of_doc[i] < of_doc[i + 1]:
                        words = [words[k] for k in np.flatnonzero(kept[first[i] : first[i + 1]])]
                    texts.append(b" ".join(words))
                runs[:, 0] -= np.repeat(first[:-1], np.diff(of_doc))
                spans = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(pa.array(of_doc, pa.int32()), spans),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(collapse, shape)
