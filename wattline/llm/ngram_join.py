"""Similarity join on word shingles: links documents whose shingle sets overlap enough.

Documents with equal shingle sets are one node from the start. Nodes that agree on any
band of their min-hash signature come into one family; at the limit of 75 percent a pair
misses all bands with a chance of about two in a million. A family's sets are then joined
exactly with a prefix tree (``similar_groups``). Families that are too large for one task are
cut into shards, and every pair of shards gets a task of its own, so memory is bounded and no
pair is lost. Links are never written out pair by pair: each task returns what
component its members belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.sizing import broadcast_if_small
from wattline.llm.utf8 import mix, shingle_sets, slices
from wattline.session import checkpoint_dir

PERCENT = 75
BANDS, ROWS = 48, 5
SHARD_SHINGLES = 1_000_000
SHARED_DEPTH = 32
SLICE_BYTES = 1 << 18  # text looked at together; shingles need many times its memory

_FLIPS, _FACTORS = np.random.default_rng(5).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)
_FACTORS |= np.uint32(1)
_PLACES = np.random.default_rng(6).integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set's signature bands; none for an empty set."""
    if not len(shingles):
        return np.empty(0, np.int64)
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, ((short[at : at + 1024, None] ^ _FLIPS) * _FACTORS).min(0), out=low)
    return mix((low.reshape(BANDS, ROWS) * _PLACES).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands); equal shingle sets have the same ``set_id``, empty ones null."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text"), SLICE_BYTES):
                sets = shingle_sets(data, offsets)
                ids = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(ids, pa.int64()),
                        pa.array([_bands(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, set_id long, bands array<long>")


def similar_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Component label of each set when sets with a Jaccard similarity of ``percent`` or more are linked.

    The sets form a prefix tree: elements in one global order, those shared by most sets first. The
    walk visits the sets in tree order and keeps, for the path it stands on, how far
    every other set overlaps it, so sets with a common beginning share that work. A
    branch is left as soon as no set outside its component could still reach the
    needed overlap with the elements that remain. Members of a component that
    holds most sets need no visit: whatever they are linked to finds them itself.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    element, shared = rank[element], int((counts > 1).sum())
    owner = np.repeat(np.arange(m), sizes)
    order = np.argsort(element, kind="stable")
    owners, bounds = owner[order], np.searchsorted(element[order], np.arange(shared + 1))
    paths = [np.sort(x[x < shared]) for x in np.split(element, np.cumsum(sizes)[:-1])]

    group, most = np.arange(m), -1
    at, levels = np.empty(0, np.int64), [np.zeros(m, np.int32)]
    for d in sorted(range(m), key=lambda i: paths[i][:SHARED_DEPTH].astype(">u4").tobytes()):
        if group[d] == most:
            continue
        path = paths[d]
        top = path[:SHARED_DEPTH]
        same = int(np.argmin(np.append(at[: len(top)] == top[: len(at)], False)))
        del levels[same + 1 :]
        for e in top[same:]:
            level = levels[-1].copy()
            level[owners[bounds[e] : bounds[e + 1]]] += 1
            levels.append(level)
        at, overlap = top, levels[-1]
        needed = -(-percent * (sizes + sizes[d]) // (100 + percent))
        if not ((overlap + len(path) - len(top) >= needed) & (group != group[d])).any():
            continue
        if len(path) > len(top):
            rest = np.concatenate([owners[bounds[e] : bounds[e + 1]] for e in path[SHARED_DEPTH:]])
            overlap = overlap + np.bincount(rest, minlength=m)
        found = np.unique(np.append(group[overlap >= needed], group[d]))  # elements of its own do not count in a set's overlap with itself
        if len(found) > 1:
            joined = np.isin(group, found)
            group[joined] = found[0]
            if 2 * joined.sum() > m:
                most = found[0]
    return group


def _join_shards(rows: pa.Table) -> pa.Table:
    """Each set with the smallest set of its component among ``rows``."""
    ids = rows["set_id"].to_numpy()
    groups = similar_groups([np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]])
    first = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(first, groups, ids)
    return pa.table({"a": ids, "b": first[groups]})


def _shingle_rows(rows: DataFrame) -> DataFrame:
    """Replace the text of (family, shards, set_id, text) by its shingle set."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(low, high - low)
                sets = pa.array([s.tobytes() for s in shingle_sets(data, offsets)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(c) for c in ("family", "shards", "set_id")] + [sets], ["family", "shards", "set_id", "shingles"])

    return rows.select("family", "shards", "set_id", "text").mapInArrow(cut, "family long, shards int, set_id long, shingles binary")


def link_similar(docs: DataFrame, shard_shingles: int = SHARD_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that a document reaches over links. Documents without words
    (null texts too) have no shingles and stand alone. Repeated rows stay
    repeated; a null id is linked to nothing. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    keys = signed.where("set_id is not null").select("set_id", F.explode("bands").alias("band"))
    common = keys.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    families = connected_components(keys.join(common, "band").select(F.col("set_id").alias("a"), F.col("low").alias("b")))
    member = families.union(families.select("component", "component").distinct()).toDF("set_id", "family")
    chosen = (
        signed.join(broadcast_if_small(member), "set_id")
        .groupBy("family", "set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
        .checkpoint()
    )
    sizes = chosen.groupBy("family").agg(F.ceil(F.sum("n") / shard_shingles).cast("int").alias("shards")).checkpoint()
    chosen = chosen.drop("n").join(sizes, "family")
    shingled = _shingle_rows(docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id"))
    shard = F.pmod(F.xxhash64("set_id"), F.col("shards")).cast("int")
    cells = shingled.withColumn("shard", shard).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    links = (
        cells.groupBy("family", F.least("shard", "other").alias("left"), F.greatest("shard", "other").alias("right"))
        .applyInArrow(_join_shards, "a long, b long")
        .where("a <> b")
        .distinct()
        .checkpoint()
    )
    if sizes.where("shards > 1").limit(1).count():
        links = connected_components(links)
    grouped = (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(links.toDF("set_id", "root"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return grouped.join(first.drop("n"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )
