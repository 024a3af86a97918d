"""Mixing sources to target weights by hash thresholds.

Each document gets a fixed hash. A source that must give a part of its words gives the
documents whose hash lies below a threshold; a smaller budget always takes a subset of a
larger one. The threshold comes from a histogram of words by source and hash bucket: the
bucket in which the budget runs out is divided again, all others are settled. Nothing is
sorted, and one pass over the texts counts the words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.llm.components import saved

#: Buckets of one histogram, as a power of two, and how often a boundary bucket is divided.
BUCKET_BITS = 17
LEVELS = 2


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space and ``\\t \\n \\v \\f \\r``; 0 for null."""
    flat = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(flat, " "), "")).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], budget: float, max_repeats: int) -> DataFrame:
    """``source, source_size, target``: words that each source has and should give.

    Sources get the ``weights`` in order of their name, over and over, null last. All
    together give ``budget`` times the words there are; none gives more than
    ``max_repeats`` times its own, and what is cut off goes to the others by weight.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source. Names compare by code point, as UTF-8 bytes do.
    rank = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    shares = named.withColumn("weight", weight).withColumn("full", max_repeats * F.col("source_size"))
    # Sources reach their limit in order of limit / weight. With those before a source full,
    # the rest of the budget by weight is the level that decides whether it is full as well.
    # The first that isn't has the level of all others.
    before = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = shares.withColumn("level", level).withColumn("open", F.col("full") > F.col("level") * F.col("weight"))
    common = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.when(F.col("open"), common * F.col("weight")).otherwise(F.col("full")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: list[int], budget: float = 1.0, max_repeats: int = 2) -> DataFrame:
    """``doc_id, source, size, source_size, target, repeats, taken`` for every row of ``docs``.

    ``repeats`` says how often the mix holds the document and ``taken`` is its words times
    that. Every document of a source is taken the whole number of times that its target
    allows; the rest of the target takes the documents below the source's threshold once
    more. Rows with equal ``doc_id`` and text share their fate. A null source is a source
    of its own, a null text has no words.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", F.length("text")), 1).alias("draw")))
    targets = source_targets(sizes, weights, budget, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    open_part = saved(targets).withColumn("whole", whole.cast("long")).withColumn(
        "left", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        open_part = saved(_refined(sizes, open_part, level))
    last = 63 - LEVELS * BUCKET_BITS
    repeats = F.col("whole") + F.when(F.shiftrightunsigned("draw", last) < F.col("below"), 1).otherwise(0)
    cuts = open_part.withColumnRenamed("source", "_source")
    return (sizes.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"),
                    (F.col("size") * repeats).alias("taken")))


def _refined(sizes: DataFrame, cuts: DataFrame, level: int) -> DataFrame:
    """Divide each source's boundary bucket and find where in it the budget runs out.

    ``below`` is the first bucket that isn't taken, counted in buckets of this level, and
    ``left`` is what the taken ones leave of the budget. On the last level the boundary bucket,
    by then mostly one document, is taken if that comes nearer to the budget.
    """
    shift = 63 - level * BUCKET_BITS
    named = cuts.select(F.col("source").alias("_source"), "below")
    inside = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).filter(
        F.shiftrightunsigned("draw", shift + BUCKET_BITS) == F.col("below"))
    buckets = inside.groupBy("source", F.shiftrightunsigned("draw", shift).alias("bucket")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    taken = (buckets.withColumn("upto", F.sum("words").over(running))
             .join(cuts.select(F.col("source").alias("_source"), "left"), F.col("source").eqNullSafe(F.col("_source")))
             .groupBy("_source").agg(F.coalesce(F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))), F.lit(0)).alias("words"),
                                     F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", F.col("words").alias("size")))).alias("boundary")))
    nearer = F.lit(level == LEVELS) & (F.col("boundary.size") < 2 * (F.col("left") - F.coalesce("words", F.lit(0))))
    return (cuts.join(taken, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "whole",
                    (F.col("left") - F.coalesce("words", F.lit(0))).alias("left"),
                    F.coalesce(F.col("boundary.bucket") + nearer.cast("long"), F.shiftleft(F.col("below") + 1, BUCKET_BITS)).alias("below")))
