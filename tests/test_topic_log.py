"""Concurrent publishing, restarts, retention and archiving on made-up messages."""

import datetime as dt
import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from eventlake.plans import topic_log
from helpers import BASE, LINE_SCHEMA

# Made-up lines of six files; one user is busy, some lines have no key or are no events.
TEXTS = ['{"user_id":1,"n":%d}', '{"user_id":"u%d"}', '{"user_id":7.0,"n":%d}', '{"n":%d', "%d"]
ROWS = [(i, f"raw/f{i % 6}.jsonl", 500 - i // 6, TEXTS[i % 5] % i, BASE) for i in range(300)]


def test_producers_at_once_share_one_sequence_of_offsets(spark, out_dir):
    lines = spark.createDataFrame(ROWS, LINE_SCHEMA).cache()

    def produce(name):
        sent = 0
        for batch in range(2):
            own = lines.where(F.col("source_file") == f"raw/f{3 * batch + name}.jsonl")
            sent += topic_log.publish(own, out_dir, f"p{name}", batch, 4)
            # The producer starts again and repeats its last batch.
            assert topic_log.publish(own, out_dir, f"p{name}", batch, 4) == 0
        return sent

    with ThreadPoolExecutor(3) as pool:
        sent = dict(zip(["p0", "p1", "p2"], pool.map(produce, range(3))))
    got = topic_log.read_topic(spark, out_dir).collect()
    valid = {r[0]: r for r in ROWS if r[3].endswith("}")}
    assert {r.line_id: json.loads(r.msg_value) for r in got} == {i: json.loads(r[3]) for i, r in valid.items()}
    assert len(got) == len(valid) == sum(sent.values())
    assert dict(map(tuple, topic_log.sent_per_producer(spark, out_dir).collect())) == sent
    offsets, places, files = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in sorted(got, key=lambda r: r.msg_offset):
        offsets[r.msg_partition].append(r.msg_offset)
        places[r.msg_key].add(r.msg_partition)
        files[r.msg_partition, valid[r.line_id][1]].append((valid[r.line_id][2], r.line_id))
    assert all(o == list(range(len(o))) for o in offsets.values())
    assert all(len(p) == 1 for key, p in places.items() if key is not None)
    assert all(order == sorted(order) for order in files.values())


def test_archiving_moves_each_expired_message_once(spark, out_dir):
    day = dt.datetime(2026, 3, 1)
    times = [day + dt.timedelta(hours=6 * i) for i in range(20)]
    schema = "topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, published_at timestamp"
    messages = spark.createDataFrame([("t", i % 2, i, None if i % 3 else "k", "{broken", t.replace(tzinfo=dt.timezone.utc)) for i, t in enumerate(times)], schema)
    topic_log.store_by_day(messages, out_dir)
    # Retention ends within a day, then at its first moment, then nothing is due.
    for hours, expected in ((60, 3), (60, 0), (72, 2), (97, 4), (0, 0)):
        run = topic_log.archive_expired(spark, out_dir, day + dt.timedelta(hours=hours), 48 * 3600)
        assert run["moved"] == expected and run["bytes"] == 7 * expected
        got = topic_log.replay(spark, out_dir)
        assert sorted(map(repr, got.drop("place").collect())) == sorted(map(repr, messages.collect()))
    assert {r.msg_offset for r in got.where("place = 'archive'").collect()} == set(range(9))
