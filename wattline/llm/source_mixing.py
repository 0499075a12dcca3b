"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (as they are). The exponent is bisected until the weights reach a target entropy, but no
further than a limit on how often the smallest source is repeated. The source that
comes out as the least repeated is read once, every other one as often as its weight asks: no document is left
out. Passes are realised in blocks of about ``BLOCK_DOCS`` documents. Each block is shuffled
anew for every pass and the last, partial pass takes documents from each block until the
block's share of the token budget is used, so no source has to be sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.sizing import broadcast_if_small
from wattline.session import checkpoint_dir

ENTROPY = 0.95
MAX_REPEATS = 4.0
BLOCK_DOCS = 1000
SECTIONS, ROUNDS = 32, 4


def count_tokens(text: Column) -> Column:
    """Words between white space; 0 for a null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x09-\x0D\x20]+"), "")), F.lit(0)).cast("long")


def _bisect(shares: DataFrame, reached: Column, low: float = 0.0, high: float = 1.0) -> float:
    """The exponent where ``reached`` turns from true to false.

    ``shares`` has one row per source with ``log_share``. A round tries ``SECTIONS`` exponents at once, in one
    aggregation over the sources, and goes on between the two around the turn.
    """
    for _ in range(ROUNDS):
        step = (high - low) / SECTIONS
        tried = F.explode(F.array(*[F.lit(low + i * step) for i in range(SECTIONS + 1)])).alias("exponent")
        power = F.exp(F.col("exponent") * F.col("log_share"))
        figures = (
            shares.select("log_share", tried)
            .groupBy("exponent")
            .agg(
                F.sum(power).alias("total"),
                F.sum(power * F.col("log_share")).alias("weighted"),
                F.count("*").alias("sources"),
                (F.max("log_share") - F.min("log_share")).alias("spread"),
            )
        )
        at = figures.where(reached).agg(F.max("exponent")).first()[0]
        if at is None:
            return low
        low, high = at, min(at + step, high)
    return low


def source_weights(
    counted: DataFrame, entropy: float = ENTROPY, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """(source, tokens, docs, weight, passes) from (source, tokens) rows.

    ``entropy`` is the target as a share of the highest possible. Sources without tokens are passed once.
    """
    totals = counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")).checkpoint()
    with_tokens = totals.where("tokens > 0")
    everything = with_tokens.agg(F.sum("tokens"), F.max("tokens")).first()
    if everything[0] is None:
        return totals.select("*", F.lit(0.0).alias("weight"), F.lit(1.0).alias("passes"))
    shares = with_tokens.select(F.log(F.col("tokens") / everything[0]).alias("log_share"))
    reached = F.log("total") - F.col("exponent") * F.col("weighted") / F.col("total") >= entropy * F.log("sources")
    flat = _bisect(shares, reached)
    too_often = (1 - F.col("exponent")) * F.col("spread") > F.log(F.lit(max_repeats))
    exponent = max(flat, _bisect(shares, too_often))
    power = F.pow(F.col("tokens") / everything[0], F.lit(exponent))
    norm = with_tokens.agg(F.sum(power)).first()[0]
    passes = F.pow(everything[1] / F.col("tokens"), F.lit(1 - exponent))
    return totals.select(
        "*",
        F.when(F.col("tokens") > 0, power / norm).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, passes).otherwise(1.0).alias("passes"),
    )


def mix_sources(
    docs: DataFrame, entropy: float = ENTROPY, max_repeats: float = MAX_REPEATS, block_docs: int = BLOCK_DOCS, seed: int = 0
) -> DataFrame:
    """The mixed corpus as a reading list: (doc_id, source, tokens, weight, epoch, block, place).

    One row per reading of a document; ordered by epoch, block and place it is the shuffled
    corpus. A null source is a source of its own; repeated ids are read as often as they occur, in every pass.
    """
    checkpoint_dir(docs.sparkSession)
    counted = docs.select("doc_id", "source", count_tokens(F.col("text")).alias("tokens")).checkpoint()
    weights = source_weights(counted, entropy, max_repeats).withColumnRenamed("source", "of")
    planned = counted.join(
        broadcast_if_small(weights.drop("tokens")), F.col("source").eqNullSafe(F.col("of"))
    )
    whole = F.floor(F.col("passes") + 1e-6).cast("int")
    readings = planned.select(
        "doc_id", "source", "tokens", "weight", "passes",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("docs") / block_docs)).alias("block"),
        F.explode(F.sequence(F.lit(0), whole)).alias("epoch"),
    )
    block = Window.partitionBy("source", "epoch", "block")
    shuffled = block.orderBy(F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id")
    before = F.sum("tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, -1))
    budget = (F.col("passes") - F.col("epoch")) * F.sum("tokens").over(block)
    return (
        readings.withColumns({"place": F.row_number().over(shuffled), "used": F.coalesce(before, F.lit(0)), "budget": budget})
        .where((F.col("epoch") + 1 <= F.col("passes") + 1e-6) | (F.col("used") + F.col("tokens") / 2 < F.col("budget")))
        .select("doc_id", "source", "tokens", "weight", "epoch", "block", "place")
    )
