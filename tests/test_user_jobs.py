"""Erasure, redriven dead letters and appended messages on small made-up tables."""

import datetime as dt
import json

from helpers import write_lines, write_table
from eventlake.plans import topic_jobs, user_jobs

T0 = dt.datetime(2026, 3, 1)
# Made-up lines, by number, for users 7 (deleted) and 8.
LINES = ['{"event":"login","user_id":7}', '{"event":"login","user_id":"7"}', '{"event":"login","user_id":8}',
         '{"event":"mail","email":" Seven@x.test "}', '{"event":"mail","user_id":8,"email":"seven@x.test"}',
         '{"event":"mail","user_id":null,"email":"seven@x.test"}', '{"user_id":7', "", '{"event":"mail","email":" "}',
         '{"event":"login","user_id":70}', '{"event":"login","user_id":7.5}', '{"event":"login","user_id":7.0}',
         '{"event":"login","user_id" : 7.00 , "x":{"user_id":7}}']


def test_lines_of_deleted_users_go(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, LINES)
    write_table(spark, folder, "user_accounts", [(7, "seven@X.test", "deleted"), (8, "eight@x.test", "active"), (9, " ", "deleted")],
                "user_id bigint, email string, status string")
    kept = user_jobs.deleted_user_erasure(spark, folder)
    assert {r.line_id: r.line for r in kept.collect()} == {i: t for i, t in enumerate(LINES) if i not in (0, 1, 3, 5)}


def test_appended_messages_continue_and_keep_their_partition(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, LINES * 2)
    write_table(spark, folder, "topic_messages", [("t", p, o, k, "{}", T0) for p, o, k in ((3, 9, "7"), (5, 2, "7"), (0, 4, "x"), (0, 1, None))],
                "topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, published_at timestamp")
    got = sorted(topic_jobs.topic_append(spark, folder).collect(), key=lambda r: r.line_id)
    assert [json.loads(r.msg_value) for r in got] == [json.loads(t) for i, t in enumerate(LINES * 2) if i % len(LINES) not in (6, 7)]
    assert {r.msg_partition for r in got if r.msg_key == "7"} == {3}
    ends = {3: 10, 5: 3, 0: 5}
    for r in got:
        assert r.msg_offset == ends.get(r.msg_partition, 0)
        ends[r.msg_partition] = r.msg_offset + 1
