"""A keyed, partitioned topic: publishing positions, consumer-group positions, lag,
retention and per-partition statistics.

Messages are ``topic, msg_partition, msg_offset, msg_key, msg_value, published_at``;
commits are ``group_id, topic, msg_partition, committed_offset, committed_at,
consumer_id``. A group's position in a partition is the offset of its latest commit
(ties by the greater offset); it is the next offset the group will read.

A topic has few partitions, so anything keyed by partition alone is highly skewed.
Per-partition results here are built from partial aggregates, group limits and joins
with small per-partition tables, never from a window over all of a partition's messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.functions.json_lines import utc_date
from eventlake.operators.joins import join_small
from eventlake.operators.sequence import with_sequence

PARTITION_KEYS = ["topic", "msg_partition"]


def assign_partition(key: Column, tie_break: Column, num_partitions: int) -> Column:
    """Partition of a message: a hash of its key, so equal keys share a partition; messages
    without a key are spread by ``tie_break``."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(num_partitions))) \
        .otherwise(F.pmod(F.xxhash64(tie_break), F.lit(num_partitions))).cast("int")


def with_offsets(messages: DataFrame, order_col: str, num_partitions: int | None = None,
                 checkpoint_input: bool = False) -> DataFrame:
    """Gap-free offsets from 0 within each partition, in ``order_col`` order."""
    return with_sequence(messages, ["msg_partition"], [order_col], name="msg_offset",
                         num_partitions=num_partitions, checkpoint_input=checkpoint_input)


def group_positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Latest position per (group, topic, partition), with the time of that commit."""
    if group is not None:
        commits = commits.where(F.col("group_id") == group)
    return (commits.groupBy("group_id", *PARTITION_KEYS)
            .agg(F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
            .select("group_id", *PARTITION_KEYS,
                    F.col("_c.committed_offset").alias("position"),
                    F.col("_c.committed_at").alias("last_commit_at")))


def from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after a single group's position in each partition; partitions
    without a position give nothing (a new group starts at the end)."""
    pos = positions.select(*PARTITION_KEYS, "position")
    return (join_small(messages, pos, PARTITION_KEYS, "inner")
            .where(F.col("msg_offset") >= F.col("position"))
            .drop("position"))


def next_commits(consumed: DataFrame, group: str, consumer_id: str, committed_at: Column) -> DataFrame:
    """Commit rows for what a group consumed: last offset read plus one, per partition."""
    return (consumed.groupBy(*PARTITION_KEYS)
            .agg((F.max("msg_offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), *PARTITION_KEYS, "committed_offset",
                    committed_at.alias("committed_at"), F.lit(consumer_id).alias("consumer_id")))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (group, partition): position, end offset, unread messages and last commit time.

    Offsets have gaps, so the lag is a count of messages at or after the position. Each
    partition's distinct positions form a short sorted array; a message's bucket is how
    many of them are at or below its offset, counted with map-side partial aggregation.
    The lag of the position with rank r is the number of messages in buckets >= r.
    """
    positions = group_positions(commits)
    marks = (positions.groupBy(*PARTITION_KEYS)
             .agg(F.array_sort(F.collect_set("position")).alias("_marks")))
    bucketed = (join_small(messages.select(*PARTITION_KEYS, "msg_offset"), marks, PARTITION_KEYS)
                .select(*PARTITION_KEYS,
                        F.size(F.filter("_marks", lambda p: p <= F.col("msg_offset"))).alias("_bucket")))
    per_bucket = bucketed.groupBy(*PARTITION_KEYS, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ranks = positions.join(marks, PARTITION_KEYS).select(
        "group_id", *PARTITION_KEYS, "position", "last_commit_at",
        (F.array_position("_marks", F.col("position"))).alias("_rank"))
    lag = (ranks.join(per_bucket, PARTITION_KEYS, "left")
           .groupBy("group_id", *PARTITION_KEYS, "position", "last_commit_at")
           .agg(F.coalesce(F.sum(F.when(F.col("_bucket") >= F.col("_rank"), F.col("_n"))),
                           F.lit(0)).cast("bigint").alias("lag")))
    ends = (messages.groupBy(*PARTITION_KEYS)
            .agg((F.max("msg_offset") + 1).alias("end_offset")))
    return (lag.join(ends, PARTITION_KEYS, "left")
            .select("group_id", "msg_partition", "position", "end_offset", "lag", "last_commit_at"))


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per partition: messages, distinct keys, null keys, busiest key and its count, offset
    and time ranges. Two levels of partial aggregation: per (partition, key), then per
    partition, so a hot key never lands in one task."""
    per_key = (messages.groupBy("msg_partition", "msg_key")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min("msg_offset").alias("_min_o"), F.max("msg_offset").alias("_max_o"),
                    F.min("published_at").alias("_first"), F.max("published_at").alias("_last")))
    has_key = F.col("msg_key").isNotNull()
    stats = (per_key.groupBy("msg_partition")
             .agg(F.sum("_n").cast("bigint").alias("n_messages"),
                  F.count_if(has_key).alias("n_keys"),
                  F.coalesce(F.sum(F.when(~has_key, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
                  F.min(F.when(has_key, F.struct((-F.col("_n")).alias("neg_n"),
                                                  F.col("msg_key").alias("key")))).alias("_top"),
                  F.min("_min_o").alias("min_offset"), F.max("_max_o").alias("max_offset"),
                  F.min("_first").alias("first_published_at"), F.max("_last").alias("last_published_at")))
    return stats.select("msg_partition", "n_messages", "n_keys", "n_null_keys",
                        F.col("_top.key").alias("top_key"),
                        (-F.col("_top.neg_n")).cast("bigint").alias("top_key_messages"),
                        "min_offset", "max_offset", "first_published_at", "last_published_at")


def peek(messages: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest offsets of each partition. The rank filter is planned as a group
    limit on both sides of the shuffle, so each map task sends at most ``n`` rows per
    partition."""
    w = Window.partitionBy("msg_partition").orderBy("msg_offset")
    return (messages.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def top_keys(messages: DataFrame, n: int = 5) -> DataFrame:
    """Per partition and UTC day, the ``n`` keys with most messages and their share of all."""
    place = ["msg_partition", "day"]
    per_key = (messages.groupBy("msg_partition", utc_date(F.col("published_at")).alias("day"), "msg_key")
               .agg(F.count("*").alias("n_messages")))
    totals = per_key.groupBy(*place).agg(F.sum("n_messages").alias("_all"))
    largest = Window.partitionBy(*place).orderBy(F.desc("n_messages"), "msg_key")
    return (per_key.where(F.col("msg_key").isNotNull())
            .withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= n)
            .join(totals, place)
            .select(*place, "rank", "msg_key", "n_messages", (F.col("n_messages") / F.col("_all")).alias("share")))


def faulty_commits(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Commits that moved a group back, or past the end its partition had at that time.

    A partition's end is followed by the hour: within an hour message by message, before it
    from one maximum per hour, so no task has to order a whole partition.
    """
    group = ["group_id", *PARTITION_KEYS]
    once = commits.dropDuplicates(["commit_id"])
    numbered = with_sequence(once, group, ["committed_at", "commit_id"], name="_n")
    before = numbered.select(*group, (F.col("_n") + 1).alias("_n"), F.col("committed_offset").alias("previous_offset"))
    hour = F.floor(F.unix_seconds("at") / 3600)
    timeline = (messages.select(*PARTITION_KEYS, F.col("published_at").alias("at"), "msg_offset", F.lit(None).cast("bigint").alias("commit_id"))
                .unionByName(once.select(*PARTITION_KEYS, F.col("committed_at").alias("at"), F.lit(None).cast("bigint").alias("msg_offset"), "commit_id"))
                .withColumn("hour", hour))
    in_order = Window.partitionBy(*PARTITION_KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (timeline.groupBy(*PARTITION_KEYS, "hour").agg(F.max("msg_offset").alias("_max"))
               .select(*PARTITION_KEYS, "hour", F.max("_max").over(in_order).alias("earlier")))
    so_far = F.max("msg_offset").over(Window.partitionBy(*PARTITION_KEYS, "hour").orderBy("at"))
    ends = (timeline.withColumn("so_far", so_far).where(F.col("commit_id").isNotNull())
            .join(earlier, [*PARTITION_KEYS, "hour"])
            .select("commit_id", (F.coalesce(F.greatest("so_far", "earlier"), F.lit(-1)) + 1).alias("end_offset")))
    return (numbered.join(before, [*group, "_n"], "left").join(ends, "commit_id")
            .withColumn("moved_back", F.coalesce(F.col("committed_offset") < F.col("previous_offset"), F.lit(False)))
            .withColumn("past_end", F.col("committed_offset") > F.col("end_offset"))
            .where("moved_back OR past_end")
            .select("commit_id", *group, "consumer_id", "committed_at", "previous_offset", "committed_offset",
                    "end_offset", "moved_back", "past_end"))


def retention(messages: DataFrame, as_of: Column, retention_s: int) -> DataFrame:
    """Per partition, what remains after time-based retention at ``as_of``."""
    age_us = F.unix_micros(as_of) - F.unix_micros("published_at")
    return (messages.where((age_us < F.lit(retention_s * 1_000_000)) & (age_us >= 0))
            .groupBy("msg_partition")
            .agg(F.count(F.lit(1)).alias("n_retained"),
                 F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset")))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """(key, value) pairs published more than once; a null key groups with null keys."""
    return (messages.groupBy("msg_key", "msg_value")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("published_at").alias("first_published_at"),
                 F.max("published_at").alias("last_published_at"))
            .where(F.col("n_copies") > 1))
