"""Find passages that repeat across documents by content-defined chunks.

A gear rolling hash over the last ``GEAR_BYTES`` bytes decides where a text may be cut, and of places closer than
``LEAST_BYTES`` only the first counts, so the cuts depend on the nearby text alone and an insertion moves only the chunks next to it. Chunks are compared by
digest: all but the document with the smallest id lose a chunk that several documents have. Neighbouring
lost chunks form one passage, and passages below ``MIN_CHARS`` are left where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.sizing import broadcast_if_small
from wattline.llm.utf8 import slices, span_hashes

GEAR_BYTES = 16
PLACE_BYTES = 24  # one byte in so many may end a chunk; with the least length, chunks have about 32 bytes
LEAST_BYTES = 8
MIN_CHARS = 64

_GEAR = np.random.default_rng(11).integers(0, 2**16, 256, dtype=np.uint16)


def cut_points(data: np.ndarray, offsets: np.ndarray, place_bytes: int = PLACE_BYTES) -> np.ndarray:
    """Ends of all chunks in a slice of texts; every text ends a chunk, characters stay whole."""
    docs = len(offsets) - 1
    at = np.arange(len(data)) + np.repeat(np.arange(1, docs + 1) * GEAR_BYTES, np.diff(offsets))
    rolled = np.zeros(len(data) + (docs + 1) * GEAR_BYTES, np.uint16)
    rolled[at] = _GEAR[data]
    reach = 1
    while reach < GEAR_BYTES:  # doubles the bytes that each hash covers
        rolled[reach:] += rolled[:-reach] << np.uint16(reach)
        reach *= 2
    ends = rolled[at] < 2**16 // place_bytes
    places = np.flatnonzero(ends)
    ends[places[1:][np.diff(places) < LEAST_BYTES]] = False
    ends[:-1] &= (data[1:] & 0xC0) != 0x80
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, nth, start, length, digest) of every chunk; start and length in characters. Null texts have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                if not len(data):
                    continue
                ends = cut_points(data, offsets)
                starts = np.append(0, ends[:-1])
                doc = np.searchsorted(offsets, starts, "right") - 1
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                nth = np.arange(len(ends)) - np.searchsorted(starts, offsets[doc])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(low + doc)),
                        pa.array(nth, pa.int32()),
                        pa.array(chars[starts] - chars[offsets[doc]], pa.int32()),
                        pa.array(chars[ends] - chars[starts], pa.int32()),
                        pa.array(span_hashes(data, starts, ends).view(np.int64)),
                    ],
                    ["doc_id", "nth", "start", "length", "digest"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, nth int, start int, length int, digest long")


def repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, start, end, first_doc_id): passages that an earlier document has too.

    Positions are in characters, ``end`` exclusive. ``first_doc_id`` is the document that keeps the
    longest chunk of the passage. Repeats inside one document are not touched, nor are rows repeated under one id, which count once.
    """
    cut = chunks(docs)
    shared = cut.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    lost = cut.join(shared.drop("last_id"), "digest").where("doc_id > first_id")
    run = F.col("nth") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("nth"))
    return (
        lost.withColumn("run", run)
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"), F.max_by("first_id", "length").alias("first_doc_id"))
        .where(F.col("end") - F.col("start") >= min_chars)
        .select("doc_id", "start", "end", "first_doc_id")
    )


def drop_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``; all rows and columns stay."""

    @F.pandas_udf("string")
    def without(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(text, spans, strict=True)])

    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.array("start", "end"))).alias("_spans"))
    joined = docs.join(broadcast_if_small(spans), "doc_id", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without("text", "_spans"))
    return joined.withColumn("text", text).select(docs.columns)


def _without(text: str | None, spans: list | None) -> str | None:
    if text is None or spans is None:
        return text
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])
