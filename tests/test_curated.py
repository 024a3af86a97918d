"""The curated daily sales table kept current one landing day at a time."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlake.operators import attribution
from eventlake.plans import curated
from eventlake.sources.commits import CommitLog

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
SCHEMA = ("line_id bigint, event string, user_id bigint, country string, amount decimal(18,2), "
          "ts timestamp, event_date date, landed_date date")


def ts(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour)


# Made-up events: user 1 buys on day 1 before any signup; their BR signup lands on day 2;
# an earlier AR signup lands late on day 3 and moves the purchase to AR. User 2 signs up
# and buys on day 1, and a second purchase lands late on day 3 for event day 1.
ROWS = [
    (1, "purchase", 1, None, Decimal(10), ts(D1, 9), D1, D1),
    (2, "signup", 2, "UY", None, ts(D1, 8), D1, D1),
    (3, "purchase", 2, None, Decimal(5), ts(D1, 10), D1, D1),
    (4, "signup", 1, "BR", None, ts(D2, 8), D2, D2),
    (5, "purchase", 1, None, Decimal(7), ts(D2, 9), D2, D2),
    (6, "signup", 1, "AR", None, ts(D1, 1), D1, D3),
    (7, "purchase", 2, None, Decimal(1), ts(D1, 11), D1, D3),
]


def test_days_in_order_with_a_rerun_equal_the_batch_result(spark, tmp_path):
    events = spark.createDataFrame(ROWS, SCHEMA)
    table = str(tmp_path / "daily_sales")
    snapshots = []
    for day in (D1, D2, D2, D3, D3):
        curated.apply_landing_day(events.where(F.col("landed_date") == F.lit(day)), str(day), table)
        snapshots.append(sorted(map(tuple, curated.read_daily_sales(spark, table).collect())))
    assert snapshots[1] == snapshots[2] and snapshots[3] == snapshots[4]
    assert snapshots[0] == [(D1, "UY", 5.0, 1)]
    assert snapshots[1] == [(D1, "BR", 10.0, 1), (D1, "UY", 5.0, 1), (D2, "BR", 7.0, 1)]
    final = snapshots[-1]
    assert final == [(D1, "AR", 10.0, 1), (D1, "UY", 6.0, 2), (D2, "AR", 7.0, 1)]


def test_a_date_that_loses_all_sales_is_emptied(spark, tmp_path):
    # Made-up rows: a user's only signup first says BR, then a late earlier signup with a
    # null country takes precedence, so the user has no country and their sales vanish.
    rows = [(1, "signup", 1, "BR", None, ts(D1, 8), D1, D1),
            (2, "purchase", 1, None, Decimal(4), ts(D1, 9), D1, D1),
            (3, "signup", 1, None, None, ts(D1, 1), D1, D2)]
    events = spark.createDataFrame(rows, SCHEMA)
    table = str(tmp_path / "daily_sales")
    for day in (D1, D2):
        curated.apply_landing_day(events.where(F.col("landed_date") == F.lit(day)), str(day), table)
    assert curated.read_daily_sales(spark, table).count() == 0


def random_events(count):
    """Made-up signups and purchases of a few users, some without a date, country or amount."""
    rng = random.Random(8)
    rows = []
    for i in range(count):
        event, landed = rng.choice(["signup", "purchase", "purchase", "login"]), dt.date(2026, 3, rng.randint(1, 5))
        when = None if rng.random() < 0.1 else ts(dt.date(2026, 3, rng.randint(1, landed.day)), rng.randint(0, 23))
        rows.append((i, event, rng.choice([None, *range(12)]), rng.choice(["AR", "BR", "", None]), Decimal(rng.randint(-500, 5000)) / 100 if i % 9 else None,
                     when, when and when.date(), landed))
    return rows


def test_days_in_any_order_with_changed_reruns_equal_one_pass(spark, out_dir, monkeypatch):
    monkeypatch.setattr(curated, "MOST_FOLDERS", 2)
    rows = random_events(400)
    events = spark.createDataFrame(rows, SCHEMA).cache()
    days = sorted({r[-1] for r in rows})
    # The third day first lands with half its lines.
    curated.apply_landing_day(events.where((F.col("landed_date") == F.lit(days[2])) & (F.col("line_id") % 2 == 0)), str(days[2]), out_dir, buckets=4)
    for day in [*days[::-1], days[1]]:
        curated.apply_landing_day(events.where(F.col("landed_date") == F.lit(day)), str(day), out_dir, buckets=4)
    got = curated.read_daily_sales(spark, out_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, attribution.daily_sales_from_events(events).select(*got.columns).collect()))
    by_country = dict(map(tuple, curated.read_sales_by_country(spark, out_dir).collect()))
    assert by_country == dict(map(tuple, attribution.sales_by_country_from_events(events).collect()))


def test_many_small_batches_equal_one_pass(spark, out_dir, monkeypatch):
    monkeypatch.setattr(curated, "MOST_FOLDERS", 2)
    events = spark.createDataFrame(random_events(200), SCHEMA).cache()
    for batch in (0, 1, 1, 2, 3, 4, 4):
        curated.apply_landing_day(events.where(F.col("line_id") % 5 == batch), str(batch), out_dir, buckets=2, reruns=False)
    assert len(CommitLog(spark, f"{out_dir}/log").last()["days"]) <= 3
    by_country = dict(map(tuple, curated.read_sales_by_country(spark, out_dir).collect()))
    assert by_country == dict(map(tuple, attribution.sales_by_country_from_events(events).collect()))


def test_a_day_reads_only_its_lines_and_the_users_they_touch(spark, out_dir):
    events = spark.createDataFrame([(i, "purchase", i, None, Decimal(1), ts(D1, 1), D1, D1) for i in range(40)], SCHEMA)
    curated.apply_landing_day(events, "2026-03-01", out_dir, buckets=8)
    run = CommitLog(spark, f"{out_dir}/log").last()["days"]["2026-03-01"]
    bucket = curated.user_summary(events.where("user_id = 3"), 8).first().bucket
    rest = curated._summaries(spark, out_dir, {"2026-03-01": run}, [bucket])
    assert {r.file.split("/")[-2] for r in rest.select(F.input_file_name().alias("file")).collect()} == {f"bucket={bucket}"}
    scan = next(line for line in rest._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line)
    assert "bucket#" in scan.split("PartitionFilters")[1]


def test_nothing_runs_for_summaries_and_sales_that_do_not_exist(spark, out_dir):
    for none in (curated._summaries(spark, out_dir, {}), curated._sales(spark, out_dir, None)):
        plan = none._jdf.queryExecution().optimizedPlan().toString()
        assert plan.startswith("LocalRelation <empty>") and none.count() == 0


def test_a_run_that_breaks_off_changes_nothing(spark, out_dir, monkeypatch):
    events = spark.createDataFrame(ROWS, SCHEMA)
    curated.apply_landing_day(events.where("landed_date = '2026-03-01'"), "2026-03-01", out_dir)
    before = curated.read_daily_sales(spark, out_dir).collect()

    def broken(*_):
        raise OSError("the job ends before its commit")

    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "append", broken)
        with pytest.raises(OSError):
            curated.apply_landing_day(events.where("landed_date = '2026-03-02'"), "2026-03-02", out_dir)
    assert curated.read_daily_sales(spark, out_dir).collect() == before
