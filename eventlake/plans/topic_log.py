"""A stored topic that several producers write at once, with retention and an archive.

Producers store their messages first, numbered from 0 in each partition. One entry in the
topic's commit log then gives them their offsets: those after the last entry's. Producers that
commit at once get entries one after the other, so offsets have no gaps and none is used twice,
and readers see a message only once all before it are there.

A topic with retention lies in a folder for each day of publishing. Expired days leave the
topic whole; only a day in which the retention ends is divided.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.json_lines import utc_date
from eventlake.functions.messages import message_key
from eventlake.operators.events import valid_events
from eventlake.operators.sequence import with_sequence
from eventlake.operators.topic import assign_partition
from eventlake.plans.event_jobs import lines_of
from eventlake.plans.topic_jobs import messages_of
from eventlake.session import new_run_dir
from eventlake.sources.commits import CommitLog

STORED_SCHEMA = "line_id bigint, msg_key string, msg_value string, position bigint, run string, msg_partition int"
ENTRY_SCHEMA = "run string, producer string, sent bigint, starts map<string,bigint>"


def publish(lines: DataFrame, topic: str, producer: str, number: int, num_partitions: int = 12) -> int:
    """Publish the valid ``lines`` as batch ``number`` of ``producer``; returns the messages sent.

    A producer counts its batches from 0. One that starts again may repeat its last batch: if
    that was committed, nothing is sent. Equal keys share a partition; in it, the lines of a
    file keep their order. Other producers may publish at the same time.
    """
    spark, root, run = lines.sparkSession, topic.rstrip("/"), uuid.uuid4().hex
    log = CommitLog(spark, f"{root}/log")
    if (log.last() or {"producers": {}})["producers"].get(producer, -1) >= number:
        return 0
    keyed = valid_events(lines).select("line_id", "source_file", "line_no", message_key(F.col("doc"), F.col("raw")).alias("msg_key"), F.col("raw").alias("msg_value"))
    placed = keyed.withColumn("msg_partition", assign_partition(F.col("msg_key"), F.col("source_file"), num_partitions))
    numbered = with_sequence(placed, ["msg_partition"], ["source_file", "line_no", "line_id"], name="position", checkpoint_input=True)
    (numbered.select("line_id", "msg_key", "msg_value", "position", "msg_partition")
     .write.partitionBy("msg_partition").parquet(f"{root}/messages/run={run}"))
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{root}/messages/run={run}")
    counts = {str(r[0]): r[1] for r in stored.groupBy("msg_partition").count().collect()}

    def entry(last: dict | None) -> dict:
        last = last or {"ends": {}, "producers": {}}
        if last["producers"].get(producer, -1) >= number:
            raise RuntimeError(f"batch {number} of {producer} was published by another process")
        return {"run": run, "producer": producer, "sent": sum(counts.values()), "starts": {p: last["ends"].get(p, 0) for p in counts},
                "ends": {**last["ends"], **{p: last["ends"].get(p, 0) + n for p, n in counts.items()}},
                "producers": {**last["producers"], producer: number}}

    return log.append(entry)["sent"]


def _published(spark: SparkSession, topic: str) -> DataFrame:
    return spark.read.schema(ENTRY_SCHEMA).option("pathGlobFilter", "*.json").json(f"{topic.rstrip('/')}/log")


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """``line_id, producer, msg_key, msg_value, msg_partition, msg_offset`` of all published messages."""
    starts = _published(spark, topic).select("run", "producer", F.explode("starts").alias("part", "start"))
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{topic.rstrip('/')}/messages")
    return (stored.join(starts.withColumn("msg_partition", F.col("part").cast("int")), ["run", "msg_partition"])
            .select("line_id", "producer", "msg_key", "msg_value", "msg_partition", (F.col("start") + F.col("position")).alias("msg_offset")))


def sent_per_producer(spark: SparkSession, topic: str) -> DataFrame:
    return _published(spark, topic).groupBy("producer").agg(F.sum("sent").alias("n_messages"))


def topic_concurrent_publish(spark: SparkSession, data_dir: str, producers: int = 4) -> DataFrame:
    """The landed events published by several producers at once, each with its own files."""
    topic = f"{new_run_dir(spark, 'topic_concurrent_publish')}/app-events"
    lines = lines_of(spark, data_dir)

    def produce(number: int) -> None:
        own = lines.where(F.pmod(F.xxhash64("source_file"), F.lit(producers)) == number)
        publish(own, topic, f"producer-{number}", 0)

    with ThreadPoolExecutor(producers) as pool:
        list(pool.map(produce, range(producers)))
    return read_topic(spark, topic)


# ---------------------------------------------------------------- retention

DATED_SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, "
                "published_at timestamp, published_date date")


def store_by_day(messages: DataFrame, root: str) -> None:
    """Store a topic's ``messages`` with a folder for each UTC day of publishing."""
    spark, run = messages.sparkSession, uuid.uuid4().hex
    dated = messages.withColumn("published_date", utc_date(F.col("published_at")))
    dated.hint("rebalance", "published_date").write.partitionBy("published_date").parquet(f"{root}/{run}")
    days = [str(r[0]) for r in spark.read.schema(DATED_SCHEMA).parquet(f"{root}/{run}").select("published_date").distinct().collect()]
    CommitLog(spark, f"{root}/log").append(lambda last: {"topic": dict.fromkeys(days, run), "archive": {}, "as_of": None, "moved": 0, "bytes": 0})


def _days(spark: SparkSession, root: str, folders: dict[str, str]) -> DataFrame:
    """The messages of the given days, each in the folder that holds it now."""
    found = spark.createDataFrame([], DATED_SCHEMA)
    for run in sorted(set(folders.values())):
        own = [dt.date.fromisoformat(day) for day, of in folders.items() if of == run]
        found = found.union(spark.read.schema(DATED_SCHEMA).parquet(f"{root}/{run}").where(F.col("published_date").isin(own)))
    return found


def archive_expired(spark: SparkSession, root: str, as_of: dt.datetime, retention_s: int) -> dict:
    """Move messages published ``retention_s`` or more before ``as_of`` (UTC) to the archive.

    They are copied to the archive first; one commit then takes them out of the topic. Days
    that expire whole are just left out from then on, and what stays of a day that expires in
    part is stored anew. Returns the commit with the messages and bytes ``moved``. Running at
    the same time again moves nothing.
    """
    log, run = CommitLog(spark, f"{root}/log"), uuid.uuid4().hex
    last = log.last()
    limit = as_of - dt.timedelta(seconds=retention_s)
    due = {day: of for day, of in last["topic"].items() if dt.date.fromisoformat(day) <= limit.date()}
    cut = F.timestamp_micros(F.lit(round((limit - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)))
    expired, boundary = F.col("published_at") <= cut, str(limit.date())
    messages = _days(spark, root, due)
    moved, size, split = messages.where(expired).agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)), F.count_if(F.col("published_date") == F.lit(boundary).cast("date"))).first()
    if not moved:
        return {**last, "moved": 0, "bytes": 0}
    messages.where(expired).hint("rebalance", "published_date").write.partitionBy("published_date").parquet(f"{root}/archive/{run}")
    topic = {day: of for day, of in last["topic"].items() if day not in due}
    if boundary in due:
        topic[boundary] = due[boundary]
        if split:
            _days(spark, root, {boundary: due[boundary]}).where(~expired).write.partitionBy("published_date").parquet(f"{root}/{run}")
            topic[boundary] = run
    archive = {**last["archive"], run: sorted(due)}

    def entry(newest: dict) -> dict:
        if newest != last:
            raise RuntimeError(f"another job changed the topic below {root}; run again")
        return {"topic": topic, "archive": archive, "as_of": as_of.isoformat(), "moved": moved, "bytes": size}

    return log.append(entry)


def replay(spark: SparkSession, root: str) -> DataFrame:
    """All messages of archive and topic, with the ``place`` where each is."""
    last = CommitLog(spark, f"{root}/log").last()
    columns = ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "published_at"]
    kept = _days(spark, root, last["topic"]).select(*columns, F.lit("topic").alias("place"))
    if not last["archive"]:
        return kept
    archived = spark.read.schema(DATED_SCHEMA).option("recursiveFileLookup", "true").parquet(*[f"{root}/archive/{run}" for run in last["archive"]])
    return kept.union(archived.select(*columns, F.lit("archive").alias("place")))


def topic_archive(spark: SparkSession, data_dir: str, as_of: str = "2026-03-25", retention_s: int = 604_800) -> DataFrame:
    """The topic after its daily archiving up to ``as_of``, replayed with its archive."""
    root, last_day = f"{new_run_dir(spark, 'topic_archive')}/app-events", dt.datetime.fromisoformat(as_of)
    published = messages_of(spark, data_dir).where(F.col("published_at") <= F.lit(f"{as_of}T00:00:00Z").cast("timestamp"))
    # Copies of a stored message are one message.
    store_by_day(published.dropDuplicates(["topic", "msg_partition", "msg_offset"]), root)
    first = min(CommitLog(spark, f"{root}/log").last()["topic"], default=as_of)
    day = dt.datetime.fromisoformat(first) + dt.timedelta(seconds=retention_s)
    while day <= last_day:
        archive_expired(spark, root, day, retention_s)
        day += dt.timedelta(days=1)
    return replay(spark, root)
