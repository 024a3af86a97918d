"""Line validation and typed fields against a plain-Python model, on made-up odd lines."""

import pytest
from pyspark.sql import functions as F

import brute
from eventlake.functions.json_lines import classify_lines, typed_columns

# Made-up lines for the test: every kind of dirt the raw zone can hold.
ODD_LINES = [
    '{"event":"signup","user_id":77,"country":"NZ","email":"kiwi@x.test","ts":"2026-03-11T21:09:33Z"}',
    '  {"event": "login", "user_id": 1}  ',
    "",
    "   \t",
    " {\"event\":\"login\"} ",
    "{oops",
    "[1]",
    '"just a string"',
    "42",
    "{'event':'logout','user_id':3}",
    '{"event":"logout","user_id":1} junk',
    '{"event":"a"}{"event":"b"}',
    '{"event":"a"}}',
    '{"event":"a"}]',
    '{"event":"a"},0]',
    '{"event":"a","event":"b"}',
    '{"event":"purchase","user_id":"7","amount":"12.50","ts":"not-a-date"}',
    '{"event":"purchase","user_id":2,"amount":12.345,"ts":"2026-03-01T02:06:10+02:00"}',
    '{"event":"purchase","user_id":2,"amount":-0.005,"ts":"2026-03-01T00:05:58.733Z"}',
    '{"event":"purchase","user_id":2,"amount":1e2,"ts":"2026-03-01T00:05:58"}',
    '{"event":"purchase","user_id":2.5,"amount":7,"item_id":5}',
    '{"event":null,"user_id":null,"country":null}',
    '{"event":" Signup ","user_id":0,"country":" ar ","note":"caf\\u00e9 ñ"}',
    '{"event":"signup","user_id":9223372036854775807,"amount":99.999999999999999}',
    '{"event":"x","nested":{"a":[1,2,{"b":null}]}}',
    '{"a":"\\u0000 ctrl"}',
    '{"a":1}//comment',
    '{"a":NaN}',
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, text) for i, text in enumerate(ODD_LINES)], "id int, line string")
    out = classify_lines(df).select("id", "raw", "status", *typed_columns(F.col("doc")))
    return {r["id"]: r for r in out.collect()}


def test_status_matches_python_json(classified):
    for i, text in enumerate(ODD_LINES):
        assert classified[i]["status"] == brute.classify(text)[0], text


def test_raw_is_python_strip(classified):
    for i, text in enumerate(ODD_LINES):
        assert classified[i]["raw"] == text.strip(), text


def test_typed_fields_match_python_model(classified):
    for i, text in enumerate(ODD_LINES):
        status, obj = brute.classify(text)
        if status != "valid":
            continue
        expected = brute.typed(obj)
        for key in ["event", "user_id", "country", "email", "item_id", "amount", "ts"]:
            assert classified[i][key] == expected[key], (text, key)


def test_amount_rounds_half_up_and_rejects_text(classified):
    by_text = {ODD_LINES[i]: r for i, r in classified.items()}
    assert str(by_text['{"event":"purchase","user_id":2,"amount":12.345,"ts":"2026-03-01T02:06:10+02:00"}']["amount"]) == "12.35"
    assert str(by_text['{"event":"purchase","user_id":2,"amount":-0.005,"ts":"2026-03-01T00:05:58.733Z"}']["amount"]) == "-0.01"
    assert by_text['{"event":"purchase","user_id":"7","amount":"12.50","ts":"not-a-date"}']["amount"] is None
    assert by_text['{"event":"purchase","user_id":"7","amount":"12.50","ts":"not-a-date"}']["user_id"] is None


def test_timestamp_needs_a_zone(classified):
    by_text = {ODD_LINES[i]: r for i, r in classified.items()}
    assert by_text['{"event":"purchase","user_id":2,"amount":1e2,"ts":"2026-03-01T00:05:58"}']["ts"] is None
    offset = by_text['{"event":"purchase","user_id":2,"amount":12.345,"ts":"2026-03-01T02:06:10+02:00"}']["ts"]
    assert offset.isoformat() == "2026-03-01T00:06:10"


def test_only_text_after_a_closing_bracket_takes_the_second_test(spark):
    # Made-up lines with junk after, or instead of, one object.
    lines = {'{"a":1}': "valid", '{"a":[1]}': "valid", '{"a":"]"}': "valid", '{"a":1},': "malformed", '{"a":1}]': "malformed", '{"a":1},0]': "malformed",
             '{"a":1}],[1': "malformed", '{"a":1},{"b":2}': "malformed", '{"a":1} x': "malformed", '{"a":1}//': "malformed", '{"a":1}#': "malformed",
             '{"a":1': "malformed", '{"a":1}}': "malformed", '{"a":1}{': "malformed", '{"a":1}\x00': "malformed", "[1]": "not_object", "1": "not_object"}
    got = classify_lines(spark.createDataFrame([(line,) for line in lines], "line string")).select("line", "status").collect()
    assert dict(map(tuple, got)) == lines
