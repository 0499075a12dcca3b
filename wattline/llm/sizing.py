"""Joins that broadcast a side only after counting it, and folds by a document's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each; about 60 MB as a hashed relation.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; else as it is, for a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def id_fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of the id's text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sampled(df: DataFrame, key: Column, max_rows: int, seed: int = 0) -> DataFrame:
    """About ``max_rows`` rows chosen by a hash of ``key``; all rows if there are no more than that."""
    total = df.count()
    if total <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
