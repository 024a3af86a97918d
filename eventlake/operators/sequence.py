"""Gap-free positions within a key, computed without putting a key in one task.

``row_number().over(Window.partitionBy(key))`` sends every row of a key to one task: a
hot key holding a third of the data would make one task sort a third of the data. Here
the rows are range-partitioned on (key, order), which splits a hot key over many
partitions, and each row's position is

    rows of its key in earlier partitions + its offset from the key's first row in its own partition

The first term comes from a small table with one row per (partition, key) block; only
that table is windowed. The in-partition offset is read from
``monotonically_increasing_id`` after the sort. The sorted rows are written to the shared
checkpoint folder once, and both the block table and the result are built from that copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.session import new_run_dir, shared_root

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def with_sequence(df: DataFrame, keys: list[str], order: list[Column | str],
                  name: str = "seq", num_partitions: int | None = None,
                  checkpoint_input: bool = False) -> DataFrame:
    """Add column ``name``: the 0-based position of each row among rows with the same
    ``keys`` values, ordered by ``order``. ``order`` must make the order total (end it
    with a unique column) so that the result is deterministic. ``keys`` may be empty for
    one global numbering.

    Range partitioning first runs a sampling job over its input, so an expensive input
    (such as freshly parsed raw lines) would be computed twice. ``checkpoint_input``
    writes the (narrow) input to the checkpoint folder once; the sampling job and the
    shuffle then read it, and its lineage no longer reaches back to the parse.
    """
    if checkpoint_input:
        shared_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key_cols = [F.col(k) for k in keys]
    sort_cols = key_cols + order_cols
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *sort_cols)
    else:
        ranged = df.repartitionByRange(*sort_cols)
    tagged = (ranged.sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    # Range borders come from a sample, so computing the sorted rows twice could deal them
    # out differently. Both sides of the join below read one written copy.
    copy = new_run_dir(df.sparkSession, "sequence")
    tagged.write.parquet(copy)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(copy)
    blocks = (tagged.groupBy("_pid", *keys)
              .agg(F.min("_local").alias("_start"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)
    blocks = blocks.select("_pid", *[F.col(k).alias(f"_b_{k}") for k in keys], "_start",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = [F.col("_pid") == F.col("_b_pid")] + [
        F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    # Every row has its block. As a left join it can only broadcast the blocks, not the rows.
    joined = tagged.join(blocks.withColumnRenamed("_pid", "_b_pid"),
                         reduce(lambda a, b: a & b, cond), "left")
    return (joined.withColumn(name, (F.col("_before") + F.col("_local") - F.col("_start")).cast("bigint"))
            .drop("_pid", "_b_pid", "_local", "_start", "_before", *[f"_b_{k}" for k in keys]))


#: Rows whose running total one task works out.
BLOCK_ROWS = 1 << 20


def with_running_total(df: DataFrame, keys: list[str], order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the earlier rows of the same ``keys``.

    ``order`` must be total, as for ``with_sequence``. A hot key is cut into blocks; only the
    table of block totals is summed per key. ``value`` must not be null.
    """
    numbered = with_sequence(df, keys, order, name="_at").withColumn("_block", F.floor(F.col("_at") / BLOCK_ROWS))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum")).select(
        *[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_block").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    cond = reduce(lambda a, b: a & b, [F.col("_block") == F.col("_b"), *[F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]])
    return (numbered.withColumn("_in_block", F.coalesce(F.sum(value).over(within), F.lit(0))).join(blocks, cond, "left")
            .withColumn(name, F.col("_before") + F.col("_in_block"))
            .drop("_at", "_block", "_b", "_before", "_in_block", *[f"_b_{k}" for k in keys]))
