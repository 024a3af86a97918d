"""Operators on small made-up inputs: skewed sequence numbers, queue states, topic lag
and consumer resume, lake listings."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

import brute
from helpers import write_table
from eventlake.operators import lake_objects as L
from eventlake.operators import topic as T
from eventlake.operators.sequence import with_sequence
from eventlake.plans import topic_jobs

T0 = dt.datetime(2026, 3, 10, 0, 0, 0)


def test_sequence_splits_a_hot_key_and_stays_exact(spark):
    rng = random.Random(7)
    # One hot key holding a third of the rows, some null order values, ties broken by id.
    rows = [(i, 1 if i % 3 == 0 else rng.randint(2, 40),
             None if i % 17 == 0 else T0 + dt.timedelta(seconds=rng.randint(0, 50)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, ts timestamp")
    got = {r["id"]: r["seq"] for r in with_sequence(df, ["k"], [F.col("ts").asc_nulls_last(), "id"],
                                                     num_partitions=16).collect()}
    expected = {}
    by_key = {}
    for i, k, ts in rows:
        by_key.setdefault(k, []).append((ts is None, ts or dt.datetime.min, i))
    for k, items in by_key.items():
        for pos, (_, _, i) in enumerate(sorted(items)):
            expected[i] = pos
    assert got == expected
    hot = with_sequence(df, ["k"], ["id"], num_partitions=16).where("k = 1")
    assert hot.select(F.spark_partition_id()).distinct().count() > 1


def test_global_sequence_without_keys(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id int, v int")
    got = [r["seq"] for r in with_sequence(df, [], ["v", "id"], num_partitions=8).orderBy("v", "id").collect()]
    assert got == list(range(1000))


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _queue_fixture(spark, folder):
    messages = [(f"m{i}", "app-events-queue", f'{{"event":"e{i}"}}',
                 [("event_type", "String", f"e{i % 2}")] if i != 5 else None, T0)
                for i in range(7)]
    # Made-up delivery log: ok after failures, a duplicated log row, four failures,
    # two failures (still retrying), a message never received, a log row of an unknown
    # message, and an ok after the third failure (ignored).
    attempts = [
        (1, "m0", 1, t(1), "w1", "ok", None),
        (2, "m1", 1, t(1), "w1", "error", "boom"), (3, "m1", 2, t(2), "w2", "ok", None),
        (3, "m1", 2, t(2), "w2", "ok", None),
        (4, "m2", 1, t(1), "w1", "error", "e1"), (5, "m2", 2, t(2), "w1", "error", "e2"),
        (6, "m2", 3, t(3), "w2", "error", "e3"), (7, "m2", 4, t(4), "w2", "ok", None),
        (8, "m3", 1, t(1), "w1", "error", "x"), (9, "m3", 2, t(2), "w1", "error", "y"),
        (10, "zz", 1, t(1), "w1", "ok", None),
        (11, "m5", 1, t(1), "w3", "ok", None), (12, "m5", 2, t(9), "w3", "ok", None),
        (13, "m6", 1, t(5), "w1", "error", "a"), (14, "m6", 2, t(6), "w1", "error", "b"),
        (15, "m6", 3, T0 - dt.timedelta(days=1), "w1", "error", "c"),
    ]
    write_table(spark, folder, "queue_messages", messages,
                "message_id string, queue_name string, body string, "
                "attributes array<struct<name:string,data_type:string,string_value:string>>, sent_at timestamp")
    write_table(spark, folder, "delivery_attempts", attempts,
                "attempt_id bigint, message_id string, receive_count int, received_at timestamp, "
                "worker_id string, outcome string, error_text string")
    return messages, attempts


def test_lag_counts_messages_not_offset_differences(spark):
    msgs = spark.createDataFrame(
        [("t", p, o, None, "{}", T0) for p in (0, 1) for o in (0, 2, 5, 9)],
        "topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, published_at timestamp")
    commits = spark.createDataFrame(
        [("g1", "t", 0, 3, T0, "c"), ("g1", "t", 0, 9, T0 + dt.timedelta(minutes=1), "c"),
         ("g2", "t", 0, 0, T0, "c"), ("g2", "t", 1, 6, T0, "c"), ("g2", "t", 1, 6, T0, "c"),
         ("g3", "t", 1, 12, T0, "c")],
        "group_id string, topic string, msg_partition int, committed_offset bigint, committed_at timestamp, consumer_id string")
    got = {(r["group_id"], r["msg_partition"]): (r["position"], r["end_offset"], r["lag"])
           for r in T.consumer_lag(msgs, commits).collect()}
    assert got == {("g1", 0): (9, 10, 1), ("g2", 0): (0, 10, 4), ("g2", 1): (6, 10, 1), ("g3", 1): (12, 10, 0)}


def test_consumer_resumes_and_second_run_reads_nothing(spark, tmp_path):
    msgs = spark.createDataFrame(
        [("t", p, o, str(o), "{}", T0) for p in (0, 1, 2) for o in range(5)],
        "topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, published_at timestamp")
    commits = spark.createDataFrame([("g", "t", 0, 3, T0, "c"), ("g", "t", 1, 0, T0, "c")],
                                    topic_jobs.COMMIT_SCHEMA)
    log_path = str(tmp_path / "commits")
    first = topic_jobs.consume(msgs, topic_jobs.read_commit_log(spark, commits, log_path), "g",
                               str(tmp_path / "sink1"), log_path)
    assert sorted((r["msg_partition"], r["msg_offset"]) for r in first.collect()) == [
        (0, 3), (0, 4), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4)]
    second = topic_jobs.consume(msgs, topic_jobs.read_commit_log(spark, commits, log_path), "g",
                                str(tmp_path / "sink2"), log_path)
    assert second.count() == 0


def test_lake_zones_from_both_layouts(spark):
    listing = spark.createDataFrame(
        [("events-lake", "raw/events/a.jsonl", 10, T0), ("events-lake", "raw/events/a.jsonl", 10, T0),
         ("events-lake-raw", "events/b.jsonl", 0, T0), ("events-lake", "tmp/_temporary/0/x", 5, T0),
         ("events-lake", "processed/_SUCCESS", 0, T0), ("events-lake", "processed/.part-0.crc", 1, T0),
         ("events-lake", "curated/año y ñ/x.csv", 3, T0 + dt.timedelta(days=30))],
        "bucket string, object_key string, size_bytes bigint, last_modified timestamp")
    summary = {r["zone"]: (r["n_objects"], r["n_empty"], r["total_bytes"])
               for r in L.zone_summary(listing).collect()}
    assert summary == {"raw": (2, 1, 10), "tmp": (1, 0, 5), "processed": (2, 1, 1), "curated": (1, 0, 3)}
    cands = {r["object_key"] for r in L.cleanup_candidates(listing, F.lit(T0 + dt.timedelta(days=2))).collect()}
    assert cands == {"tmp/_temporary/0/x", "processed/.part-0.crc"}
