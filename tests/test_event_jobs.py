"""Event-line jobs on small made-up tables, checked against brute-force expectations."""

import json

import pytest
from pyspark.sql import functions as F

import brute
from helpers import write_lines
from eventlake.plans import event_jobs as J

# Made-up event lines for the test: a user who signs up twice with different countries,
# a late earlier signup, purchases without a signup, repeated lines, dirty values and
# lines that are not one JSON object.
LINES = [
    '{"event":"page_view","user_id":21,"path":"/hats","ts":"2026-03-05T07:41:00Z"}',
    '{"event":"purchase","user_id":34,"item_id":"kite","amount":75.5,"ts":"2026-03-05T08:02:10Z"}',
    '{"event":"signup","user_id":34,"country":"NO","email":"kite.fan@x.test","ts":"2026-03-04T22:17:45Z"}',
    '{"event":"signup","user_id":21,"country":"007","email":"agent@x.test","ts":"2026-03-05T06:30:09Z"}',
    '{"event":"purchase","user_id":21,"item_id":"hat","amount":19,"ts":"2026-03-05T07:55:31Z"}',
    '{"event":"subscription","user_id":34,"ts":"2026-03-06T19:20:00Z"}',
    '{"event":"signup","user_id":55,"country":"KE","ts":"2026-03-06T04:04:04Z"}',
    '{"event":"signup","user_id":21,"country":"JP","ts":"2026-03-09T10:00:00Z"}',
    '{"event":"signup","user_id":4,"country":"PE","ts":"2026-03-03T10:00:00Z"}',
    '{"event":"purchase","user_id":4,"item_id":"i1","amount":10.005,"ts":"2026-03-02T09:00:00Z"}',
    '{"event":"signup","user_id":4,"country":"MX, \\"north\\" ñ\\nsecond line","ts":"2026-03-01T09:00:00Z"}',
    '{"event":"purchase","user_id":9,"item_id":"i9","amount":5,"ts":"2026-03-01T09:00:00Z"}',
    '{"event":"purchase","user_id":34,"item_id":"kite","amount":75.5,"ts":"2026-03-05T08:02:10Z"}',
    '{"event":"Signup","user_id":5,"country":"NO"}',
    '{"event":"signup","user_id":"6","country":"NO"}',
    '{"event":"purchase","user_id":21,"amount":"12.00","ts":"2026-03-05T15:00:00Z"}',
    '{"event":"purchase","user_id":0,"item_id":"i0","amount":-3.5,"currency":"USD"}',
    '{"event":"signup","user_id":0,"country":" ar ","ts":"2026-03-04T00:00:00+02:00"}',
    '{"user_id":7,"ts":"2026-03-01T00:00:00Z"}',
    '{"event":null,"user_id":null}',
    "",
    "   \t",
    "[1]",
    '{"event":"login","user_id":1} junk',
    "{'event':'login'}",
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lines"))
    rows = write_lines(spark, folder, LINES)
    return folder, brute.valid_rows(rows)


def test_run_counts(spark, data):
    folder, events = data
    row = J.run_counters(spark, folder).collect()[0]
    statuses = [brute.classify(t)[0] for t in LINES]
    assert row["lines_read"] == len(LINES)
    assert row["blank"] == statuses.count("blank")
    assert row["malformed"] == statuses.count("malformed") + statuses.count("not_object")
    assert row["valid"] == len(events)
    assert row["signups"] == sum(e["event"] == "signup" for e in events)
    assert row["purchases"] == sum(e["event"] == "purchase" for e in events)
    assert row["blank"] + row["malformed"] + row["valid"] == row["lines_read"]


def test_event_activity(spark, data):
    folder, events = data
    got = {r["event"]: (r["n_events"], r["n_users"]) for r in J.event_activity(spark, folder).collect()}
    assert got == brute.event_activity(events)
    assert sum(n for n, _ in got.values()) == len(events)


def test_event_activity_is_sorted(spark, data):
    rows = J.event_activity(spark, data[0]).collect()
    assert [r["n_events"] for r in rows] == sorted((r["n_events"] for r in rows), reverse=True)


def test_late_lines_join_the_rows_of_their_date(spark, tmp_path):
    line = '{"event":"login","user_id":1,"ts":"2026-03-02T08:00:00Z"}'
    day = spark.createDataFrame([(i, "a", i, line) for i in range(5)], "line_id long, source_file string, line_no long, line string")
    first = day.withColumn("landed_at", F.timestamp_seconds(F.lit(1772438400)))
    late = day.limit(1).withColumn("line_id", F.lit(9).cast("long")).withColumn("landed_at", F.timestamp_seconds(F.lit(1772611200)))
    for _ in range(2):
        J.ingest_events(first, str(tmp_path / "t"))
        got = J.ingest_events(late, str(tmp_path / "t"))
    assert sorted(r["line_id"] for r in got.collect()) == [0, 1, 2, 3, 4, 9]


def test_sales_by_country_counts_each_purchase_once(spark, data):
    folder, events = data
    got = {r["country"]: r["total_amount"] for r in J.sales_by_country_export(spark, folder).collect()}
    assert got == brute.sales_by_country(events)
    assert got["NO"] == 151.0 and got["007"] == 19.0 and "KE" not in got


def test_attribute_purchases_inner_join(spark, data):
    folder, events = data
    got = J.attribute_purchases(spark, folder).collect()
    countries = brute.user_countries(events)
    expected = {e["line_id"]: countries[e["user_id"]] for e in events
                if e["event"] == "purchase" and e["user_id"] in countries}
    assert {r["line_id"]: r["country"] for r in got} == expected


def test_sequence_numbers(spark, data):
    folder, events = data
    got = {r["line_id"]: (r["user_id"], r["seq"]) for r in J.sequence_numbers(spark, folder).collect()}
    assert got == brute.sequence_numbers(events)


def test_sales_report_and_csv_roundtrip_keep_text(spark, data):
    folder, events = data
    expected = brute.sales_by_country(events)
    back = {r["country"]: r["total_amount"] for r in J.csv_roundtrip(spark, folder).collect()}
    assert back == expected
    report = J.sales_report(spark, folder).collect()
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r["rank"], r["country"], r["total_amount"]) for r in report] == [
        (i + 1, c, v) for i, (c, v) in enumerate(ranked)]


def test_json_array_roundtrip_keeps_objects(spark, data, tmp_path):
    folder, events = data
    got = sorted(json.dumps(json.loads(r["obj"]), sort_keys=True)
                 for r in J.json_array_roundtrip(spark, folder).collect())
    result = J.extract_signups(J.lines_of(spark, folder), str(tmp_path / "out"))
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(result.path).collect()
    assert len(files) > 1 and all(isinstance(json.loads(f["value"]), list) for f in files)
    expected = sorted(json.dumps(json.loads(e["raw"]), sort_keys=True)
                      for e in events if e["event"] == "signup")
    assert got == expected


def test_json_array_sink_writes_empty_array(spark, tmp_path):
    folder = str(tmp_path / "in")
    write_lines(spark, folder, ['{"event":"login","user_id":1}', ""])
    out = str(tmp_path / "out")
    result = J.extract_signups(J.lines_of(spark, folder), out)
    assert result.signups_found == 0 and result.lines_read == 2
    text = spark.read.text(result.path).collect()
    assert [r["value"] for r in text] == ["[]"]


def test_strict_extract_names_first_bad_line(spark, data):
    folder, _ = data
    with pytest.raises(ValueError, match="line"):
        J.extract_signups(J.lines_of(spark, folder), folder + "/strict-out", strict=True)


def test_signup_extract_keeps_raw_and_types(spark, data):
    folder, events = data
    got = {r["line_id"]: r for r in J.signup_extract(spark, folder).collect()}
    expected = {e["line_id"]: e for e in events if e["event"] == "signup"}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k]["raw"] == e["raw"] and got[k]["country"] == e["country"] and got[k]["ts"] == e["ts"]


def test_invalid_lines_and_validation_report(spark, data):
    folder, _ = data
    bad = {r["line_id"]: r["reason"] for r in J.invalid_line_quarantine(spark, folder).collect()}
    for i, text in enumerate(LINES):
        status = brute.classify(text)[0]
        assert bad.get(i, "valid") == status
    report = J.line_validation_report(spark, folder).collect()
    assert sum(r["n_lines"] for r in report) == len(LINES)
    assert all(r["tolerant_ok"] == (r["n_malformed"] == 0) for r in report)


def test_with_defaults_and_keys(spark, data):
    folder, events = data
    defaults = {r["line_id"]: r for r in J.with_defaults(spark, folder).collect()}
    keys = {r["line_id"]: r["msg_key"] for r in J.message_keys(spark, folder).collect()}
    for e in events:
        obj = e["obj"]
        d = defaults[e["line_id"]]
        assert d["event"] == (obj["event"] if obj.get("event") is not None else "?")
        assert d["user_id"] == (str(obj["user_id"]) if obj.get("user_id") is not None else "-")
        uid = obj.get("user_id")
        expect_key = (str(uid) if isinstance(uid, int) else uid if isinstance(uid, str) and uid else None)
        assert keys[e["line_id"]] == expect_key


def test_user_first_signup_and_conflicts(spark, data):
    folder, events = data
    firsts = {r["user_id"]: r for r in J.user_first_signup(spark, folder).collect()}
    countries = brute.user_countries(events)
    assert {u: r["country"] for u, r in firsts.items()} == countries
    conflicts = {r["user_id"]: r["countries"] for r in J.signup_country_conflicts(spark, folder).collect()}
    assert conflicts == {21: ["007", "JP"], 4: ["MX, \"north\" ñ\nsecond line", "PE"]}


def test_orphan_purchases(spark, data):
    folder, _ = data
    got = {r["user_id"]: (r["n_purchases"], float(r["total_amount"]))
           for r in J.orphan_purchases(spark, folder).collect()}
    assert got == {9: (1, 5.0)}


def test_event_dedup_sums_to_valid_lines(spark, data):
    folder, events = data
    rows = J.event_dedup(spark, folder).collect()
    assert sum(r["n_copies"] for r in rows) == len(events)
    assert max(r["n_copies"] for r in rows) == 2


def test_sql_over_files_equals_activity(spark, data):
    folder, events = data
    got = {r["event"]: (r["n_events"], r["n_users"]) for r in J.sql_over_files(spark, folder).collect()}
    assert got == brute.event_activity(events)


def test_validation_report_can_be_strict(spark, tmp_path):
    write_lines(spark, str(tmp_path), ["{}", "", "{}", "{}", "[1]"])
    with pytest.raises(ValueError, match="blank line in .*f1.jsonl at line 1"):
        J.line_validation_report(spark, str(tmp_path), strict=True)
    with pytest.raises(ValueError, match="not_object line in .*f1.jsonl at line 2"):
        J.line_validation_report(spark, str(tmp_path), strict=True, allow_blank=True)


def test_inferred_scan_keeps_keys_that_differ_by_case(spark, tmp_path):
    write_lines(spark, str(tmp_path), ['{"event":"a","Event":"b","n":1}', '{"event":"c","sub":{"x":1,"X":2}}', "", "{broken"])
    got = J.json_inferred_scan(spark, str(tmp_path))
    assert sorted(got.columns) == ["Event", "_corrupt_record", "event_2", "n", "sub"]
    assert {(r["Event"], r["event_2"], r["n"], r["_corrupt_record"]) for r in got.collect()} == {
        ("b", "a", 1, None), (None, "c", None, None), (None, None, None, "{broken")}


def test_json_arrays_are_bounded_by_bytes(spark, data, tmp_path):
    lines = J.lines_of(spark, data[0])
    J.extract_signups(lines, str(tmp_path), array_bytes=100)
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(str(tmp_path / "signups"))
    arrays = [json.loads(r["value"]) for r in files.collect()]
    assert len(arrays) > 4 and sum(map(len, arrays)) == sum(e["event"] == "signup" for e in data[1])


def test_badly_written_times_and_amounts(spark, tmp_path):
    write_lines(spark, str(tmp_path), [
        '{"event":"e","user_id":1,"ts":"2026-13-45T00:00:00Z","amount":1.2}', '{"event":"e","user_id":1,"ts":"2026-03-01T00:00:00Z","amount":1.230}',
        '{"event":"e","user_id":1,"ts":"2026-03-01T00:00:00Z","meta":{"amount":1.2345},"amount":7}'])
    got = {tuple(r) for r in J.schema_violation_report(spark, str(tmp_path)).collect()}
    assert got == {("ts", "bad_format", 1), ("amount", "bad_format", 1)}


def test_schema_violations_counts(spark, data):
    folder, events = data
    got = {(r["field"], r["problem"]): r["n_lines"] for r in J.schema_violation_report(spark, folder).collect()}
    assert got[("user_id", "wrong_type")] == 1
    assert got[("amount", "wrong_type")] == 1
    assert got[("amount", "bad_format")] == 1
    assert got[("event", "missing")] == 1
    assert got[("event", "null")] == 1
    assert got[("ts", "missing")] == sum(1 for e in events if "ts" not in e["obj"])


def test_daily_sales_and_top_items(spark, data):
    folder, events = data
    daily = J.daily_sales_by_country(spark, folder).collect()
    total = sum(r["total_amount"] for r in daily)
    countries = brute.user_countries(events)
    expected = sum(float(e["amount"]) for e in events if e["event"] == "purchase" and e["amount"] is not None
                   and e["ts"] is not None and countries.get(e["user_id"]) is not None)
    assert total == pytest.approx(expected)
    top = J.top_items_by_revenue(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert top[0]["item_id"] == "kite" and top[0]["n_purchases"] == 2


def test_late_arrivals_threshold(spark, data):
    folder, _ = data
    rows = J.late_arrivals(spark, folder).collect()
    assert all(r["max_delay_s"] > 86_400 for r in rows)


def test_processed_table_partitioned_by_event_date(spark, data):
    folder, events = data
    got = J.raw_event_ingest(spark, folder)
    assert got.count() == len(events)
    assert {r["line_id"] for r in got.where(F.col("event_date").isNull()).collect()} == {
        e["line_id"] for e in events if e["ts"] is None}
