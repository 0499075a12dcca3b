"""Language of documents from a bidirectional gated recurrent network over bytes.

The network reads lower-cased UTF-8 in segments of ``SEGMENT`` bytes, once in each direction, and gives every byte
a probability per language. A document's probabilities are the mean over all its bytes, so
every part of a text counts. Training is backpropagation through time on a bounded sample of segments;
the languages are those of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.sizing import sampled
from wattline.llm.utf8 import slices

SEGMENT = 64
UNITS = 8
TRAINING_DOCS = 4_000
SEGMENTS_PER_DOC = 4
UNDETERMINED = "und"
_SLICE = 1 << 18  # bytes at a time; keeps the network's states in the processor's cache


@dataclass
class LanguageModel:
    """Weights of both directions, forward first, and the languages by position.

    ``inputs`` (2, 3, 256, units) and ``states`` (2, 3, units, units) have parts for the update gate, the reset gate and
    the new state; ``outputs`` (2 * units + 1, languages) ends with its bias.
    """

    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    languages: list[str]


def _squash(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: between -1 and 1 like tanh, but much cheaper."""
    np.abs(x, out=spare)
    spare += 1
    x /= spare
    return x


def _read(inputs: np.ndarray, states: np.ndarray, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (step, segment, unit) of one direction over codes (step, segment)."""
    units = states.shape[-1]
    hidden = np.zeros((codes.shape[1], units), states.dtype)
    out = np.empty((*codes.shape, units), states.dtype)
    spare = np.empty_like(hidden)
    for t, code in enumerate(codes.astype(np.intp)):
        update, reset, inner = (hidden @ part for part in states)
        for gate, table in ((update, inputs[0]), (reset, inputs[1])):
            gate += np.take(table, code, 0, out=spare, mode="clip")
            _squash(gate, spare)
            gate *= 0.5
            gate += 0.5
        new = reset * inner
        new += np.take(inputs[2], code, 0, out=spare, mode="clip")
        _squash(new, spare)
        if trace is not None:
            trace.append((hidden, update, reset, inner, new))
        after = np.subtract(hidden, new, out=out[t])
        after *= update
        after += new
        hidden = after
    return out


def _unroll(trace: list, states: np.ndarray, codes: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's inputs and states; ``back`` is the loss's gradient by hidden state."""
    for_inputs, for_states = np.zeros((3, 256, states.shape[-1])), np.zeros_like(states)
    later = np.zeros_like(back[0])
    for t in range(len(codes) - 1, -1, -1):
        hidden, update, reset, inner, new = trace[t]
        g = back[t] + later
        g_new = g * (1 - update) * (1 - np.abs(new)) ** 2
        g_update = g * (hidden - new) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
        g_reset = g_new * inner * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
        later = g * update
        for k, (given, carried) in enumerate(((g_update, g_update), (g_reset, g_reset), (g_new, g_new * reset))):
            np.add.at(for_inputs[k], codes[t], given)
            for_states[k] += hidden.T @ carried
            later += carried @ states[k].T
    return for_inputs, for_states


def train(codes: np.ndarray, truth: np.ndarray, languages: list[str], steps: int = 300, seed: int = 0) -> LanguageModel:
    """Fit the network to segments (segment, byte) with one language each, drawing languages equally often."""
    rng = np.random.default_rng(seed)
    weights = [
        rng.normal(0, 0.3, (2, 3, 256, UNITS)),
        rng.normal(0, 0.3, (2, 3, UNITS, UNITS)),
        rng.normal(0, 0.1, (2 * UNITS + 1, len(languages))),
    ]
    mean, power = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows_of = [np.flatnonzero(truth == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(r, -(-96 // len(languages))) for r in rows_of])
        batch, label = codes[rows].T, truth[rows]
        traces: list[list] = [[], []]
        ahead = _read(weights[0][0], weights[1][0], batch, traces[0])
        behind = _read(weights[0][1], weights[1][1], batch[::-1], traces[1])[::-1]
        x = np.concatenate([ahead, behind, np.ones((*batch.shape, 1))], 2)
        error = _softmax(x @ weights[2])
        error[:, np.arange(len(rows)), label] -= 1
        error /= batch.size
        back = error @ weights[2][:-1].T
        first = _unroll(traces[0], weights[1][0], batch, back[:, :, :UNITS])
        second = _unroll(traces[1], weights[1][1], batch[::-1], back[::-1, :, UNITS:])
        slopes = [np.stack([first[0], second[0]]), np.stack([first[1], second[1]]), np.tensordot(x, error, ((0, 1), (0, 1)))]
        pace = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, m, v, g in zip(weights, mean, power, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(*(w.astype(np.float32) for w in weights), languages)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into rows of ``SEGMENT`` bytes padded with 0, each row's text and its length."""
    length = np.diff(offsets)
    rows = -(-length // SEGMENT)
    doc = np.repeat(np.arange(len(length)), rows)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(rows) - rows, rows)
    starts = offsets[doc] + nth * SEGMENT
    size = np.minimum(offsets[doc + 1] - starts, SEGMENT)
    codes = np.append(data, np.zeros(SEGMENT, np.uint8))[starts[:, None] + np.arange(SEGMENT)]
    codes[np.arange(SEGMENT) >= size[:, None]] = 0
    return codes, doc, size


def byte_probabilities(model: LanguageModel, codes: np.ndarray) -> np.ndarray:
    """Probability of every language at every position: (language, byte, segment)."""
    steps = np.ascontiguousarray(codes.T)
    ahead = _read(model.inputs[0], model.states[0], steps)
    behind = _read(model.inputs[1], model.states[1], steps[::-1])[::-1]
    odds = model.outputs[:UNITS].T @ ahead.reshape(-1, UNITS).T
    odds += model.outputs[UNITS:-1].T @ behind.reshape(-1, UNITS).T
    odds += model.outputs[-1][:, None]
    np.exp(odds, out=odds)  # the states lie between -1 and 1, so this stays finite
    odds /= odds.sum(0)
    return odds.reshape(-1, *steps.shape)


def document_probabilities(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Mean of each text's byte probabilities; zeros for null and empty texts."""
    out = np.zeros((len(column), len(model.languages)))
    for low, high, data, offsets in slices(pc.utf8_lower(column), _SLICE):
        codes, doc, size = _segments(data, offsets)
        for at in range(0, len(codes), _SLICE // SEGMENT):  # a long text has many segments
            part = slice(at, at + _SLICE // SEGMENT)
            inside = np.arange(SEGMENT)[:, None] < size[part]
            np.add.at(out, low + doc[part], (byte_probabilities(model, codes[part]) * inside).sum(1).T)
        out[low:high] /= np.maximum(np.diff(offsets), 1)[:, None]
    return out


def fit_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel | None:
    """Learn from (doc_id, text, lang) of about ``training_docs`` documents; None if none has a language and letters."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in slices(pc.utf8_lower(batch.column("text"))):
                codes, doc, size = _segments(data, offsets)
                full = np.flatnonzero((size == SEGMENT) | (size == np.diff(offsets)[doc]))
                # Evenly spread segments of each text.
                _, first, times = np.unique(doc[full], return_index=True, return_counts=True)
                steps = np.arange(SEGMENTS_PER_DOC)[:, None] * times // SEGMENTS_PER_DOC
                chosen = full[np.unique((first + steps).ravel())]
                codes = pa.array([row.tobytes() for row in codes[chosen]], pa.binary())
                yield pa.RecordBatch.from_arrays([codes, batch.column("lang").take(pa.array(low + doc[chosen]))], ["codes", "lang"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    rows = sampled(known, F.col("doc_id"), training_docs).select("text", "lang").mapInArrow(cut, "codes binary, lang string").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["lang", "codes"])  # the order in which tasks finish must not matter
    truth, languages = rows["lang"].factorize()
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, SEGMENT)
    return train(codes, truth, list(languages))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row.

    Texts that are null or have no letter are ``und`` with score 0, as is every text without a model.
    """
    parts = (model.inputs, model.states, model.outputs, model.languages) if model else None
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            letters = np.asarray(pc.match_substring_regex(text, r"\p{L}"))
            language, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            if shared.value and letters.any():
                chances = document_probabilities(LanguageModel(*shared.value), text)
                language[letters] = np.array(shared.value[3], object)[chances.argmax(1)][letters]
                score[letters] = np.clip(chances.max(1), 0, 1)[letters]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
