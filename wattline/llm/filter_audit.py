"""How document filters interact: what each filter removes in every order they could run in.

A document that fails a set of filters (a bit mask) is removed by whichever of them comes first.
In the lexicographic list of all orders, the orders that begin with the same letters stand next to each
other, so the orders in which a mask is removed at a given step are a few intervals of ranks. The
audit therefore never applies the filters order by order: it counts documents per mask, adds each count
at the interval's first rank, takes it off behind the last one, and sums along the ranks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.sizing import broadcast_if_small
from wattline.session import checkpoint_dir

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5

_BLANKS = " \t\n\x0b\f\r"
_MEASURES = ["documents", "good", "toxic"]


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text only.

    A (1): under 50 words. B (2): under 65 percent of the words are distinct. C (4): over
    5 percent of the characters are A-Z. D (8): a symbol of ``#$%&*|``.
    """
    trimmed = F.trim(text, F.lit(_BLANKS))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    n_words = F.size(words) - (trimmed == "").cast("int")
    fails = [
        n_words < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0)).cast("int")


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents of each source that fail exactly the filters in ``mask``.

    ``docs`` has doc_id, text and source, ``labels`` has doc_id, quality and toxic; other columns are ignored.
    Filter E (16) fails a text that a smaller id has as well, in any source. ``good`` counts quality 1
    and ``toxic`` toxic 1. A null text counts as empty, a null source as the empty name, a null id as the smallest.
    Rows repeated under one id are separate documents, none of them smaller than the other; an id with
    several labels is good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_id"), text_failures(text).alias("mask")
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["text_id", "part", "mask", "good", "toxic"]
    # Copies of a text fail A to D alike, so a group of copies shrinks to one row per source and label before it meets in one task.
    copies = (
        judged.join(broadcast_if_small(marks), "doc_id", "left")
        .groupBy("doc_id", *kind)
        .agg(F.count("*").alias("n"))
        .groupBy(*kind)
        .agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    )
    smallest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("text_id"))
    originals = F.when(F.struct("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    copied = F.struct(F.col("mask").bitwiseOR(16).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))
    split = copies.withColumn("originals", originals).select(
        "part", "good", "toxic", F.inline(F.array(F.struct("mask", F.col("originals").alias("n")), copied))
    )
    return split.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("documents"),
        *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")],
    )


def removal_changes(mask: int, filters: int) -> Counter:
    """Difference array of a mask: {(step, rank): change} over all orders of ``filters`` filters, by rank.

    Summed along the ranks it is 1 where the order of that rank removes the mask at that step, else 0.
    """
    changes: Counter = Counter()

    def intervals(left: tuple[int, ...], step: int, first: int) -> Iterator[tuple[int, int, int]]:
        width = factorial(len(left) - 1)
        for place, bit in enumerate(left):
            start = first + place * width
            if mask >> bit & 1:
                yield step, start, start + width
            else:
                yield from intervals(left[:place] + left[place + 1 :], step + 1, start)

    for step, start, end in intervals(tuple(range(filters)), 1, 0) if mask else ():
        changes[step, start] += 1
        changes[step, end] -= 1
    return changes


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, per part, zeros included.

    ``failures`` comes from ``count_failures``; bit i of its masks belongs to letter i of ``filters``, which must be in
    alphabetical order. A part without documents has no rows. Columns: part, filter_order, step, kept (documents left after the step),
    removed (by it), redundant (failing its filter, but removed earlier), unique_fails (failing its
    filter only), good_lost and toxic_lost (removed by it), shapley (removed by its filter over all orders).
    """
    n, spark = len(filters), failures.sparkSession
    checkpoint_dir(spark)
    failures = failures.checkpoint()  # a few rows per part, used twice
    changes = [(m, s, r, c) for m in range(1, 2**n) for (s, r), c in removal_changes(m, n).items() if c and r < factorial(n)]
    orders = [(r, "".join(p), s + 1, filters.index(f)) for r, p in enumerate(permutations(filters)) for s, f in enumerate(p)]
    moves = (
        failures.join(F.broadcast(spark.createDataFrame(changes, "mask int, step int, rank int, change int")), "mask")
        .groupBy("part", "step", "rank")
        .agg(*[F.sum(F.col(c) * F.col("change")).alias(c) for c in _MEASURES])
    )

    def per_filter(fails) -> Column:
        return F.array(*[F.sum(F.when(fails(1 << bit), F.col("documents")).otherwise(0)) for bit in range(n)])

    parts = failures.groupBy("part").agg(
        F.sum("documents").alias("total"),
        per_filter(lambda bit: F.col("mask").bitwiseAND(bit) > 0).alias("fails"),
        per_filter(lambda bit: F.col("mask") == bit).alias("only"),
    )
    steps = (
        parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))))
        .join(F.broadcast(spark.createDataFrame(orders, "rank int, filter_order string, step int, filter int")), "rank")
        .join(moves, ["part", "step", "rank"], "left")
    )
    along_ranks = Window.partitionBy("part", "step").orderBy("rank")
    summed = steps.select(
        "part", "rank", "filter_order", "step", "filter", "total", "fails", "only",
        *[F.coalesce(F.sum(c).over(along_ranks), F.lit(0)).alias(c) for c in _MEASURES],
    )
    gone = F.sum("documents").over(Window.partitionBy("part", "rank").orderBy("step"))
    return summed.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - gone).alias("kept"),
        F.col("documents").alias("removed"),
        (F.get("fails", F.col("filter")) - F.col("documents")).alias("redundant"),
        F.get("only", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
