"""Streams over made-up arriving files: restarts neither lose nor repeat rows, and the
results equal the batch jobs over the same rows."""

import datetime as dt

from helpers import LINE_SCHEMA
from eventlake.operators.events import processed_events
from eventlake.plans import curated
from eventlake.plans.event_jobs import sales_from_events
from eventlake.operators.events import valid_events
from eventlake.streaming import ingest

T0 = dt.datetime(2026, 3, 1)

# Made-up lines: a purchase that arrives before its buyer's signup, a later signup with
# another country that lands after an earlier one, and bad lines.
BATCHES = [
    ['{"event":"purchase","user_id":1,"amount":10,"ts":"2026-03-01T10:00:00Z"}', "{oops", ""],
    ['{"event":"signup","user_id":1,"country":"BR","ts":"2026-03-02T00:00:00Z"}',
     '{"event":"purchase","user_id":2,"amount":5.5,"ts":"2026-03-01T11:00:00Z"}'],
    ['{"event":"signup","user_id":1,"country":"AR","ts":"2026-03-01T00:00:00Z"}',
     '{"event":"signup","user_id":2,"country":"UY","ts":"2026-03-01T00:00:00Z"}', "[1]"],
    ['{"event":"purchase","user_id":1,"amount":2.25,"ts":"2026-03-03T10:00:00Z"}',
     '{"event":"login","user_id":2}'],
]


def _rows(batch_no, lines, start_id):
    return [(start_id + i, f"raw/f{batch_no}.jsonl", i + 1, text, T0 + dt.timedelta(hours=batch_no))
            for i, text in enumerate(lines)]


def _land(spark, landing, batch_no, start_id):
    rows = _rows(batch_no, BATCHES[batch_no], start_id)
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    return rows


def test_ingest_and_sales_streams_survive_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    all_rows, next_id = [], 0
    for b in (0, 1):
        all_rows += _land(spark, landing, b, next_id)
        next_id += len(BATCHES[b])

    def start_ingest():
        return ingest.raw_ingest(ingest.line_stream(spark, landing, max_files_per_trigger=1),
                                 str(tmp_path / "events"), str(tmp_path / "cp_ingest"))

    def start_sales():
        return ingest.sales_by_country(ingest.line_stream(spark, landing, max_files_per_trigger=1),
                                       str(tmp_path / "sales"),
                                       str(tmp_path / "cp_sales"))

    def start_activity():
        return ingest.event_activity(ingest.line_stream(spark, landing, max_files_per_trigger=1),
                                     str(tmp_path / "activity"), str(tmp_path / "cp_activity"))

    ingest.run_available(start_ingest())
    ingest.run_available(start_sales())
    ingest.run_available(start_activity())
    for b in (2, 3):
        all_rows += _land(spark, landing, b, next_id)
        next_id += len(BATCHES[b])
    ingest.run_available(start_ingest())
    ingest.run_available(start_sales())
    ingest.run_available(start_activity())
    ingest.run_available(start_ingest())

    batch_lines = spark.createDataFrame(all_rows, LINE_SCHEMA)
    streamed = ingest.read_ingested(spark, str(tmp_path / "events"))
    assert streamed.count() == streamed.select("line_id").distinct().count()
    expected = sorted(r["line_id"] for r in processed_events(batch_lines).collect())
    assert sorted(r["line_id"] for r in streamed.collect()) == expected
    sales = {r["country"]: r["total_amount"] for r in curated.read_sales_by_country(spark, str(tmp_path / "sales")).collect()}
    assert sales == {r["country"]: r["total_amount"]
                     for r in sales_from_events(valid_events(batch_lines)).collect()}
    assert sales == {"AR": 12.25, "UY": 5.5}
    activity = {r["event"]: (r["n_events"], r["n_users"])
                for r in ingest.read_event_activity(spark, str(tmp_path / "activity")).collect()}
    assert activity == {"purchase": (3, 2), "signup": (3, 2), "login": (1, 1)}


def at(minutes):
    """Receive times in the made-up delivery log."""
    return T0 + dt.timedelta(hours=1, minutes=minutes)
