"""Batch jobs over the keyed topic and its consumer-group commit log.

Consumer state is a commit log with the same columns as the broker's (``group_id,
topic, msg_partition, committed_offset, committed_at, consumer_id``). A consume run
reads from the group's positions to the end, writes what it read to its sink, and only
then appends the new positions, so a crash between the two re-reads instead of losing.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventlake.functions.json_lines import VALID, classify_lines, typed_columns
from eventlake.functions.messages import message_key, summary_text
from eventlake.metrics import observed_count
from eventlake.operators import activity
from eventlake.operators import topic as T
from eventlake.operators.events import parse_lines
from eventlake.plans.event_jobs import lines_of
from eventlake.session import new_run_dir, table_path
from eventlake.sources.files import read_table

log = logging.getLogger(__name__)

MESSAGE_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "published_at"]
COMMIT_COLUMNS = ["group_id", "topic", "msg_partition", "committed_offset", "committed_at", "consumer_id"]
COMMIT_SCHEMA = ("group_id string, topic string, msg_partition int, committed_offset bigint, "
                 "committed_at timestamp, consumer_id string")
DEFAULT_TOPIC = "app-events"


def messages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "topic_messages"), MESSAGE_COLUMNS)


def commits_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "group_offsets"), COMMIT_COLUMNS)


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``valid`` and the typed event columns (null unless valid)."""
    parsed = classify_lines(messages, "msg_value")
    valid = F.col("status") == VALID
    typed = parsed.select("*", *typed_columns(F.col("doc")))
    names = ["event", "user_id", "country", "email", "item_id", "amount", "ts"]
    return typed.select(*[c for c in parsed.columns], valid.alias("valid"),
                        *[F.when(valid, F.col(c)).alias(c) for c in names])


# ---------------------------------------------------------------- consumer groups

def read_commit_log(spark: SparkSession, base: DataFrame | None, log_path: str) -> DataFrame:
    """The given commits plus those appended by this library at ``log_path``."""
    try:
        ours = spark.read.schema(COMMIT_SCHEMA).parquet(log_path)
    except AnalysisException:  # no commit has been appended yet
        ours = spark.createDataFrame([], COMMIT_SCHEMA)
    return ours if base is None else base.select(*COMMIT_COLUMNS).unionByName(ours)


def consume(messages: DataFrame, commits: DataFrame, group: str, sink_path: str,
            log_path: str, consumer_id: str = "eventlake-consumer",
            start: str = "latest") -> DataFrame:
    """Read a group's messages from its saved positions to the end, then save positions.

    Partitions where the group has no position start at the end (``start="latest"``)
    or at the first message (``start="earliest"``). The messages read are written to
    ``sink_path`` before the new positions are appended to ``log_path``; the returned
    DataFrame reads the sink, so it does not change when the positions move.
    """
    spark = messages.sparkSession
    positions = T.group_positions(commits, group)
    if start == "earliest":
        known = positions.select(*T.PARTITION_KEYS)
        firsts = (messages.groupBy(*T.PARTITION_KEYS).agg(F.min("msg_offset").alias("position"))
                  .join(known, T.PARTITION_KEYS, "left_anti"))
        positions = positions.select(*T.PARTITION_KEYS, "position").unionByName(firsts)
    consumed = T.from_positions(messages, positions)
    consumed.write.mode("overwrite").parquet(sink_path)
    out = spark.read.parquet(sink_path)
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    commits_new = T.next_commits(out, group, consumer_id, now)
    commits_new.select(*COMMIT_COLUMNS).write.mode("append").parquet(log_path)
    return out


def topic_consume_resume(spark: SparkSession, data_dir: str, group: str = "analytics-group") -> DataFrame:
    """The group reads from its saved positions to the end and saves its new positions."""
    root = new_run_dir(spark, "topic_consume_resume")
    messages = messages_of(spark, data_dir)
    out = consume(messages, commits_of(spark, data_dir), group, f"{root}/sink",
                  f"{root}/commits")
    return out.select("msg_partition", "msg_offset", "msg_key", "msg_value", "published_at")


def topic_replay(spark: SparkSession, data_dir: str, main_group: str = "analytics-group") -> DataFrame:
    """Replay the whole topic under ``<main_group>-replay``; the main group is untouched."""
    root = new_run_dir(spark, "topic_replay")
    replay_group = f"{main_group}-replay"
    empty = spark.createDataFrame([], COMMIT_SCHEMA)
    out = consume(messages_of(spark, data_dir), empty, replay_group, f"{root}/sink",
                  f"{root}/commits", start="earliest")
    return decoded(out).select("msg_partition", "msg_offset", "msg_key", "event", "user_id",
                               "published_at")


def topic_group_fanout(spark: SparkSession, data_dir: str,
                       groups: tuple[str, ...] = ("audit-a", "audit-b")) -> DataFrame:
    """Several new groups each read the whole topic with their own saved positions."""
    root = new_run_dir(spark, "topic_group_fanout")
    messages = messages_of(spark, data_dir)
    empty = spark.createDataFrame([], COMMIT_SCHEMA)
    outs = []
    for g in groups:
        log_path = f"{root}/commits"
        commits = read_commit_log(spark, empty, log_path)
        read = consume(messages, commits, g, f"{root}/sink/{g}", log_path, start="earliest")
        outs.append(read.select(F.lit(g).alias("group_id"), "msg_partition", "msg_offset"))
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.consumer_lag(messages_of(spark, data_dir), commits_of(spark, data_dir))


# ---------------------------------------------------------------- topic analytics

def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.partition_stats(messages_of(spark, data_dir))


def topic_peek(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return T.peek(messages_of(spark, data_dir), n).select(
        "msg_partition", "msg_offset", "msg_key", "msg_value")


def topic_retention(spark: SparkSession, data_dir: str,
                    as_of: str = "2026-03-25T00:00:00Z", retention_s: int = 604_800) -> DataFrame:
    return T.retention(messages_of(spark, data_dir), F.lit(as_of).cast("timestamp"), retention_s)


def topic_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.duplicate_messages(messages_of(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(messages_of(spark, data_dir)).select(
        "msg_partition", "msg_offset", "valid", "event", "user_id", "country", "email",
        "item_id", "amount", "ts")


def topic_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = decoded(messages_of(spark, data_dir)).where(F.col("valid"))
    return activity.event_activity(valid, count_name="n_messages")


def topic_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = decoded(messages_of(spark, data_dir)).where(F.col("valid"))
    prefix = F.concat(F.lit("[offset="), F.col("msg_offset").cast("string"), F.lit("]"))
    return valid.select("msg_partition", "msg_offset", summary_text(prefix, F.col("doc")).alias("summary"))


# ---------------------------------------------------------------- publishing

def next_offsets(spark: SparkSession, topic_path: str) -> DataFrame:
    """``msg_partition, next_offset`` of a stored topic; no rows if it doesn't exist yet.

    The few rows are fetched, so that appending to the topic can't change them meanwhile.
    """
    try:
        held = spark.read.parquet(topic_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        rows = []
    else:
        rows = held.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    return spark.createDataFrame([tuple(r) for r in rows], "msg_partition int, next_offset bigint")


def publish_events(lines: DataFrame, topic_path: str, rejected_path: str, topic: str = DEFAULT_TOPIC,
                   num_partitions: int = 12, held: DataFrame | None = None) -> DataFrame:
    """Publish valid lines to a keyed topic stored as Parquet, appending.

    The key is the user id as text; equal keys share a partition. Offsets have no gaps, run
    in line order and continue after the messages that a partition already holds. ``held``
    are messages of the topic that are stored elsewhere: their keys keep their partition.
    Rejected non-blank lines are written aside.
    Returns the published messages with their ``line_id``.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    valid = parsed.where(F.col("status") == VALID)
    keyed = valid.select(
        "line_id", message_key(F.col("doc"), F.col("raw")).alias("msg_key"), F.col("raw").alias("msg_value"))
    partition = T.assign_partition(F.col("msg_key"), F.col("line_id"), num_partitions)
    if held is not None:
        known = held.where("msg_key IS NOT NULL").groupBy("msg_key").agg(F.min("msg_partition").alias("known"))
        keyed, partition = keyed.join(known, "msg_key", "left"), F.coalesce("known", partition)
    keyed = keyed.select("line_id", "msg_key", "msg_value", partition.alias("msg_partition"))
    with_offsets = T.with_offsets(keyed, "line_id", checkpoint_input=True)
    ends = next_offsets(spark, topic_path)
    if held is not None:
        ends = (ends.union(held.groupBy("msg_partition").agg(F.max("msg_offset") + 1))
                .groupBy("msg_partition").agg(F.max("next_offset").alias("next_offset")))
    published = with_offsets.join(ends, "msg_partition", "left").select(
        F.lit(topic).alias("topic"), "msg_partition",
        (F.col("msg_offset") + F.coalesce("next_offset", F.lit(0))).alias("msg_offset"), "msg_key", "msg_value",
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("published_at"),
        "line_id")
    counter = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    (published.observe(counter, F.count(F.lit(1)).alias("sent"))
     .write.mode("append").partitionBy("msg_partition").parquet(topic_path))
    log.info("publish: %d messages sent to %s", observed_count(counter, "sent", published), topic)
    (parsed.where(F.col("status").isin("malformed", "not_object"))
     .select("line_id", "source_file", "line_no", "line", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(rejected_path))
    return spark.read.parquet(topic_path)


def topic_publish(spark: SparkSession, data_dir: str, num_partitions: int = 12) -> DataFrame:
    root = new_run_dir(spark, "topic_publish")
    out = publish_events(lines_of(spark, data_dir), f"{root}/topics/{DEFAULT_TOPIC}",
                         f"{root}/topics/_rejected/{DEFAULT_TOPIC}", num_partitions=num_partitions)
    return out.select("line_id", "msg_key", "msg_value", F.col("msg_partition").cast("int"), "msg_offset")


def topic_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events published to a topic that holds messages already; returns the new ones."""
    root = new_run_dir(spark, "topic_append")
    out = publish_events(lines_of(spark, data_dir), f"{root}/topics/{DEFAULT_TOPIC}",
                         f"{root}/topics/_rejected/{DEFAULT_TOPIC}", held=messages_of(spark, data_dir))
    return out.select("line_id", "msg_key", "msg_value", F.col("msg_partition").cast("int"), "msg_offset")


def topic_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_keys(messages_of(spark, data_dir))


def consumer_commit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = read_table(spark, table_path(data_dir, "offset_commits"), ["commit_id", *COMMIT_COLUMNS])
    return T.faulty_commits(commits, messages_of(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own names;
# the tests run them beside the DataFrame jobs and compare the results.

TOPIC_PARTITION_STATS_SQL = """
WITH per_key AS (
    SELECT msg_partition, msg_key, count(*) AS n FROM topic_messages GROUP BY msg_partition, msg_key
), top AS (
    SELECT msg_partition, msg_key AS top_key, n AS top_key_messages,
           row_number() OVER (PARTITION BY msg_partition ORDER BY n DESC, msg_key) AS rn
    FROM per_key WHERE msg_key IS NOT NULL
)
SELECT m.msg_partition, count(*) AS n_messages, count(DISTINCT m.msg_key) AS n_keys,
       count(*) FILTER (WHERE m.msg_key IS NULL) AS n_null_keys,
       any_value(t.top_key) AS top_key, any_value(t.top_key_messages) AS top_key_messages,
       min(m.msg_offset) AS min_offset, max(m.msg_offset) AS max_offset,
       min(m.published_at) AS first_published_at, max(m.published_at) AS last_published_at
FROM topic_messages m LEFT JOIN (SELECT * FROM top WHERE rn = 1) t USING (msg_partition)
GROUP BY m.msg_partition
"""

TOPIC_PEEK_SQL = """
SELECT msg_partition, msg_offset, msg_key, msg_value
FROM (SELECT *, row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS rn
      FROM topic_messages)
WHERE rn <= 5
"""

TOPIC_RETENTION_SQL = """
SELECT msg_partition, count(*) AS n_retained, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM topic_messages
WHERE published_at > TIMESTAMPTZ '2026-03-25 00:00:00+00' - INTERVAL 604800 SECOND
  AND published_at <= TIMESTAMPTZ '2026-03-25 00:00:00+00'
GROUP BY msg_partition
"""

TOPIC_DUPLICATE_MESSAGES_SQL = """
SELECT msg_key, msg_value, count(*) AS n_copies, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at
FROM topic_messages GROUP BY msg_key, msg_value HAVING count(*) > 1
"""

GROUP_POSITIONS_SQL = """
SELECT group_id, topic, msg_partition, committed_offset AS position, committed_at AS last_commit_at
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, msg_partition
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn
      FROM group_offsets)
WHERE rn = 1
"""

CONSUMER_GROUP_LAG_SQL = f"""
WITH pos AS ({GROUP_POSITIONS_SQL})
SELECT p.group_id, p.msg_partition, p.position,
       (SELECT max(m.msg_offset) + 1 FROM topic_messages m
        WHERE m.topic = p.topic AND m.msg_partition = p.msg_partition) AS end_offset,
       (SELECT count(*) FROM topic_messages m
        WHERE m.topic = p.topic AND m.msg_partition = p.msg_partition
          AND m.msg_offset >= p.position) AS lag,
       p.last_commit_at
FROM pos p
"""

TOPIC_CONSUME_RESUME_SQL = f"""
WITH pos AS ({GROUP_POSITIONS_SQL})
SELECT m.msg_partition, m.msg_offset, m.msg_key, m.msg_value, m.published_at
FROM topic_messages m JOIN pos p ON m.topic = p.topic AND m.msg_partition = p.msg_partition
WHERE p.group_id = 'analytics-group' AND m.msg_offset >= p.position
"""

TOPIC_GROUP_FANOUT_SQL = """
SELECT g.group_id, m.msg_partition, m.msg_offset
FROM topic_messages m CROSS JOIN (VALUES ('audit-a'), ('audit-b')) AS g(group_id)
"""

TOPIC_KEY_SKEW_SQL = """
WITH k AS (
    SELECT msg_partition, CAST(timezone('UTC', published_at) AS DATE) AS day, msg_key, count(*) AS n
    FROM topic_messages GROUP BY ALL
), t AS (
    SELECT *, sum(n) OVER (PARTITION BY msg_partition, day) AS total,
           row_number() OVER (PARTITION BY msg_partition, day ORDER BY msg_key IS NULL, n DESC, msg_key) AS rank
    FROM k
)
SELECT msg_partition, day, rank, msg_key, n AS n_messages, n / total AS share
FROM t WHERE rank <= 5 AND msg_key IS NOT NULL
"""

CONSUMER_COMMIT_GAPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
p AS (
    SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, msg_partition
                                          ORDER BY committed_at, commit_id) AS previous_offset,
           coalesce((SELECT max(msg_offset) + 1 FROM topic_messages m WHERE m.topic = c.topic
                     AND m.msg_partition = c.msg_partition AND m.published_at <= c.committed_at), 0) AS end_offset
    FROM c
)
SELECT commit_id, group_id, topic, msg_partition, consumer_id, committed_at, previous_offset, committed_offset,
       end_offset, coalesce(committed_offset < previous_offset, false) AS moved_back, committed_offset > end_offset AS past_end
FROM p WHERE committed_offset < previous_offset OR committed_offset > end_offset
"""
