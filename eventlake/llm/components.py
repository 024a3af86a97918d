"""Connected components of an edge table, by alternating star operations.

Every node is linked to the smallest id it can see, first among its larger neighbours,
then among its smaller ones, until nothing changes. Nodes with very many links only cost
an aggregate and a join that adaptive execution splits; the driver sees two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder: computed once, safe when executors go."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges (a, b)``; the component is its smallest id.

    Null ends, loops and repeated edges change nothing. Without edges the result is empty.
    """
    stars = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.filter("least < a").select("a", "least")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        stars = saved(large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .filter("a > b").union(low).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
