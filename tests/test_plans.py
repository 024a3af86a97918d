"""Physical plans: work stays in the JVM, scans are pruned, per-partition limits and
range partitioning are used where a single key would otherwise take one task."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from eventlake.plans import event_jobs, topic_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    event_jobs.event_activity, event_jobs.run_counters, event_jobs.sequence_numbers,
    event_jobs.user_first_signup, event_jobs.schema_violation_report, event_jobs.with_defaults,
    topic_jobs.decode_events, topic_jobs.topic_summary_lines,
])
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(topic_jobs.topic_retention(spark, small_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("msg_value" not in line and "msg_key" not in line for line in read_schema)


def test_peek_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan_of(topic_jobs.topic_peek(spark, small_dir))


def test_sequence_numbers_range_partition_the_key(spark, small_dir, monkeypatch):
    # The sorted rows are written before they are numbered, so their plan is read there.
    plans = []
    frame = type(spark.range(1))
    arrange = frame.sortWithinPartitions

    def watched(self, *columns):
        plans.append(plan_of(arrange(self, *columns)))
        return arrange(self, *columns)

    monkeypatch.setattr(frame, "sortWithinPartitions", watched)
    event_jobs.sequence_numbers(spark, small_dir)
    assert any("rangepartitioning" in plan.lower() for plan in plans)


@pytest.mark.parametrize("job", [event_jobs.daily_sales_by_country, event_jobs.orphan_purchases])
def test_sales_parse_once_and_join_nothing(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    tree = plan.split("\n\n")[0]
    assert tree.count("Generate") == 1
    assert "Join" not in tree


def test_tables_bucketed_by_user_join_without_a_shuffle(spark, small_dir):
    stored = event_jobs.attribute_bucketed_purchases(spark, small_dir, buckets=3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(stored)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, event_jobs.attribute_purchases(spark, small_dir).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_large_day_is_written_by_many_tasks(spark, out_dir, monkeypatch):
    # Made-up lines of one day, read by four tasks.
    monkeypatch.setattr("eventlake.session.WRITE_BYTES", 20_000)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    line = F.concat(F.lit('{"event":"login","user_id":'), F.col("id"), F.lit(',"email":"'), F.sha2(F.col("id").cast("string"), 256),
                    F.lit('","ts":"2026-03-01T10:00:00Z"}'))
    lines = spark.range(0, 4000, 1, 4).select(F.col("id").alias("line_id"), F.lit("f").alias("source_file"), F.col("id").alias("line_no"),
                                              line.alias("line"), F.lit("2026-03-01 11:00:00").cast("timestamp").alias("landed_at"))
    event_jobs.ingest_events(lines, out_dir, load="2026-03-01")
    events = event_jobs.read_load(spark, out_dir, "2026-03-01")
    assert events.count() == 4000 and len(events.inputFiles()) >= 4
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before
