"""Batch jobs over landed raw event lines.

Each public job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables as
``<name>.parquet``; jobs that write put their outputs in a fresh run folder under the
session's shared checkpoint folder (see ``eventlake.session``). The building blocks
below them take DataFrames and output roots, for use in other pipelines.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.json_lines import BLANK, MALFORMED, NOT_OBJECT, VALID
from eventlake.functions.messages import (message_attributes, message_key,
                                          with_defaults_columns)
from eventlake.operators import activity, attribution
from eventlake.operators.events import (EVENT_COLUMNS, StrictScanError, assert_strict, filter_events,
                                        invalid_lines, parse_lines, run_counts,
                                        validation_report, valid_events)
from eventlake.metrics import observed_metrics
from eventlake.operators.sequence import with_sequence
from eventlake.session import new_run_dir, parallel_writes, table_path
from eventlake.sources import catalog
from eventlake.sources.files import (ARRAY_BYTES, export_csv, read_event_lines, read_json_array, scan_csv,
                                     scan_json, write_json_array, write_lines_as_jsonl)
from eventlake.sources.lake import LakeZones

log = logging.getLogger(__name__)

SALES_SCHEMA = "country string, total_amount double"
PROCESSED_EVENTS_SCHEMA = ("line_id bigint, event string, user_id bigint, country string, "
                           "email string, item_id string, amount decimal(18,2), ts timestamp, "
                           "source_file string, raw string, event_date date")
PROCESSED_EVENT_COLUMNS = ["line_id", *EVENT_COLUMNS, "event_date", "source_file", "raw"]


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_lines(spark, table_path(data_dir, "event_lines"))


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(lines_of(spark, data_dir))


# ---------------------------------------------------------------- building blocks


@dataclass
class ExtractResult:
    signups: DataFrame
    lines_read: int
    signups_found: int
    path: str
    quarantine_path: str | None


EXTRACT_SCHEMA = ("line_id bigint, event string, user_id bigint, country string, email string, "
                  "item_id string, amount decimal(18,2), ts timestamp, raw string, source_file string, "
                  "line_no bigint, line string, reason string, landed_at timestamp, kind string")


def _first_bad(rejected: DataFrame) -> dict | None:
    row = rejected.agg(F.min(F.struct("source_file", "line_no", "reason")).alias("f")).collect()[0]["f"]
    return row.asDict() if row is not None else None


def extract_signups(lines: DataFrame, processed_root: str, strict: bool = False,
                    event: str = "signup", array_bytes: int = ARRAY_BYTES) -> ExtractResult:
    """Keep one event type and publish it as JSON array files under the processed zone.

    One pass over the lines writes the matching events and the rejected lines together,
    partitioned by ``kind`` (``match`` / ``rejected``), counting lines read and matches
    on the way. The arrays are then built from the matching rows' trimmed text, so
    unknown keys survive. By default malformed lines are set aside (``kind=rejected``,
    with line id and reason) and blank lines skipped; ``strict`` also rejects blank lines
    and aborts, naming the first bad file and line, before any array is written.
    """
    spark = lines.sparkSession
    root = processed_root.rstrip("/")
    split_path = f"{root}/_extract/{event}s"
    counter = Observation(f"extract_{uuid.uuid4().hex[:8]}")
    status = F.col("status")
    bad = [MALFORMED, NOT_OBJECT, BLANK] if strict else [MALFORMED, NOT_OBJECT]
    kind = (F.when((status == VALID) & (F.col("event") == event), F.lit("match"))
            .when(status.isin(*bad), F.lit("rejected")))
    parsed = parse_lines(lines).observe(
        counter, F.count(F.lit(1)).alias("lines_read"),
        F.count_if((status == VALID) & (F.col("event") == event)).alias("found"))
    rejected = kind == "rejected"
    (parsed.select("line_id", *EVENT_COLUMNS, "raw", "source_file", "line_no",
                   F.when(rejected, F.col("line")).alias("line"),
                   F.when(rejected, status).alias("reason"), "landed_at", kind.alias("kind"))
     .where(F.col("kind").isNotNull())
     .write.mode("overwrite").partitionBy("kind").parquet(split_path))
    split = spark.read.schema(EXTRACT_SCHEMA).parquet(split_path)
    if strict:
        first = _first_bad(split.where(F.col("kind") == "rejected"))
        if first is not None:
            raise StrictScanError(f"{first['reason']} line in {first['source_file']} at line {first['line_no']}")
    matched = split.where(F.col("kind") == "match")
    target = f"{root}/{event}s"
    write_json_array(matched.select("line_id", "raw"), target, max_bytes=array_bytes)
    metrics = observed_metrics(counter)
    if metrics is None:
        # Adaptive execution drops the observed node when nothing matched; count directly.
        metrics = {"lines_read": lines.count(), "found": matched.count()}
    return ExtractResult(matched.select("line_id", *EVENT_COLUMNS, "raw"),
                         int(metrics.get("lines_read", 0)), int(metrics.get("found", 0)),
                         target, f"{split_path}/kind=rejected")


INGEST_SCHEMA = PROCESSED_EVENTS_SCHEMA + ", line_no bigint, line string, reason string, kind string, landing string"


def ingest_events(lines: DataFrame, table_root: str, load: str | None = None) -> DataFrame:
    """Write the processed events table and the quarantine in one pass over the lines.

    The output is partitioned by ``kind`` (``events`` for valid lines, ``quarantine``
    for malformed ones with line id, file, line number and text), by UTC ``event_date`` and
    by ``landing``: the name of this ``load``, or by default the hour in which each line
    arrived. Blank lines are skipped. Only the partitions present in this input are
    rewritten, so ingesting a load or an hour again replaces its own rows, and late events
    join those of their date. Name the load when it spans many hours: that keeps files few. Rows are rebalanced by partition
    before the write, which keeps files few and splits large partitions.
    Returns the processed events (``kind=events``).
    """
    parsed = parse_lines(lines)
    status = F.col("status")
    kind = (F.when(status == VALID, F.lit("events"))
            .when(status.isin(MALFORMED, NOT_OBJECT), F.lit("quarantine")))
    bad = kind == "quarantine"
    rows = (parsed.select(*PROCESSED_EVENT_COLUMNS, "line_no",
                          F.when(bad, F.col("line")).alias("line"), F.when(bad, status).alias("reason"),
                          kind.alias("kind"), (F.date_format("landed_at", "yyyy-MM-dd-HH") if load is None else F.lit(load)).alias("landing"))
            .where(F.col("kind").isNotNull()).hint("rebalance", "kind", "event_date", "landing"))
    with parallel_writes(lines.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("kind", "event_date", "landing").parquet(table_root))
    return read_processed_events(lines.sparkSession, table_root)


def read_processed_events(spark: SparkSession, table_root: str) -> DataFrame:
    """The processed events written by ``ingest_events``."""
    return (spark.read.schema(INGEST_SCHEMA).parquet(table_root)
            .where(F.col("kind") == "events").select(*PROCESSED_EVENT_COLUMNS))


def read_load(spark: SparkSession, table_root: str, load: str) -> DataFrame:
    """The processed events of one named load of ``ingest_events``; only its folders are read."""
    return (spark.read.schema(INGEST_SCHEMA).parquet(table_root)
            .where((F.col("kind") == "events") & (F.col("landing") == load)).select(*PROCESSED_EVENT_COLUMNS))


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    return (spark.read.schema(INGEST_SCHEMA).parquet(table_root)
            .where(F.col("kind") == "quarantine")
            .select("line_id", "source_file", "line_no", "reason", "line"))


def sales_from_events(events: DataFrame) -> DataFrame:
    """Sales by country: purchases attributed to the buyer's earliest signup country."""
    return attribution.sales_by_country_from_events(events)


def export_sales(events: DataFrame, processed_root: str) -> str:
    """Write sales by country as one CSV with header ``country,total_amount``; returns its folder."""
    path = f"{processed_root.rstrip('/')}/sales_by_country"
    export_csv(sales_from_events(events), path)
    return path


def read_sales_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """The exported sales CSV; ``country`` is kept as text, ``total_amount`` as double."""
    schema = SALES_SCHEMA
    if infer:
        found = scan_csv(spark, path, multi_line=True).schema
        # A country is text whatever its values look like: 007 must not become 7.
        schema = ", ".join(f"{f.name} {'string' if f.name == 'country' else f.dataType.simpleString()}" for f in found)
    return scan_csv(spark, path, schema=schema, multi_line=True).select(
        "country", F.col("total_amount").cast("double").alias("total_amount"))


def rank_sales(sales: DataFrame) -> DataFrame:
    """Rank countries by total amount, largest first, ties by country; ranks 1..n."""
    ranked = with_sequence(sales, [], [F.col("total_amount").desc(), F.col("country").asc()], name="_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), "country", "total_amount")


# ---------------------------------------------------------------- jobs by name

def signup_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups published as JSON arrays in the processed zone; returns the extracted rows."""
    zones = LakeZones.under_prefix(new_run_dir(spark, "signup_extract"))
    result = extract_signups(lines_of(spark, data_dir), zones.processed)
    log.info("signup_extract: %d lines read, %d signups", result.lines_read, result.signups_found)
    return result.signups


def line_validation_report(spark: SparkSession, data_dir: str, strict: bool = False,
                           allow_blank: bool = False) -> DataFrame:
    """Bad lines per file. ``strict`` fails at the first one instead, naming its file and
    line; ``allow_blank`` lets blank lines pass."""
    lines = lines_of(spark, data_dir)
    if strict:
        assert_strict(lines, allow_blank)
    return validation_report(lines)


def raw_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "raw_event_ingest")
    return ingest_events(lines_of(spark, data_dir), f"{root}/processed/events", load="all")


def invalid_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_lines(lines_of(spark, data_dir))


def sales_by_country_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales by country as CSV and return the rows as exported."""
    zones = LakeZones.under_prefix(new_run_dir(spark, "sales_by_country_export"))
    path = export_sales(events_of(spark, data_dir), zones.processed)
    return read_sales_csv(spark, path, infer=False)


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = LakeZones.under_prefix(new_run_dir(spark, "sales_report"))
    path = export_sales(events_of(spark, data_dir), zones.processed)
    return rank_sales(read_sales_csv(spark, path))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = LakeZones.under_prefix(new_run_dir(spark, "csv_roundtrip"))
    path = export_sales(events_of(spark, data_dir), zones.processed)
    return read_sales_csv(spark, path, infer=True)


def event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per event type, largest first."""
    return activity.event_activity(events_of(spark, data_dir)).orderBy(F.desc("n_events"), "event")


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_counts(events_of(spark, data_dir))


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_counts(lines_of(spark, data_dir))


def events_per_sales_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales CSV joined to the events on country: events with a user per sales country.

    The lines are parsed once into the processed events table, which both the export
    and the count read. Events are pre-aggregated per country before the join, so the
    join is tiny.
    """
    zones = LakeZones.under_prefix(new_run_dir(spark, "events_per_sales_country"))
    events = ingest_events(lines_of(spark, data_dir), zones.path("processed", "events"), load="all")
    path = export_sales(events, zones.processed)
    sales = read_sales_csv(spark, path, infer=False).select("country")
    per_country = (events.where(F.col("country").isNotNull())
                   .groupBy("country").agg(F.count("user_id").alias("n_events")))
    return sales.join(per_country, "country", "inner").select("country", "n_events")


def signup_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load signups into the relational table ``events.signups`` and scan it back."""
    root = new_run_dir(spark, "signup_table_load")
    signups = (filter_events(events_of(spark, data_dir), "signup")
               .select("line_id", "user_id", "country", "email", "ts"))
    database = f"events_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, database, f"{root}/{database}.db")
    name = f"{database}.signups"
    loaded = catalog.load_table(signups, name, f"{root}/signups", mode="overwrite",
                                range_column="line_id", num_ranges=spark.sparkContext.defaultParallelism)
    log.info("signup_table_load: %d rows loaded into %s", loaded, name)
    return catalog.scan_table(spark, name)


def user_first_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.first_signups(filter_events(events_of(spark, data_dir), "signup"))


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    events = events_of(spark, data_dir)
    countries = attribution.user_countries(filter_events(events, "signup"))
    return attribution.attribute_purchases(filter_events(events, "purchase"), countries)


def store_by_user(events: DataFrame, database: str, root: str, buckets: int) -> None:
    """Store signups and purchases as tables of ``database`` that are bucketed by user."""
    for event in ("signup", "purchase"):
        own = filter_events(events, event).where(F.col("user_id").isNotNull())
        catalog.store_bucketed(own.select("line_id", *EVENT_COLUMNS), f"{database}.{event}s", f"{root}/{event}s", "user_id", buckets)


def attribute_bucketed_purchases(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """``attribute_purchases`` over tables that are stored by user, so nothing is shuffled to join them.

    Worth it where several jobs join by user. A user with a large part of all purchases makes
    one bucket large; ``attribute_purchases`` splits such a user.
    """
    database, root = f"by_user_{uuid.uuid4().hex[:8]}", new_run_dir(spark, "attribute_bucketed_purchases")
    store_by_user(events_of(spark, data_dir), database, root, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return attribution.attribute_purchases(spark.table(f"{database}.purchases"), attribution.user_countries(spark.table(f"{database}.signups")))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bodies: each valid line's trimmed text, which keeps every key as written."""
    return events_of(spark, data_dir).select("line_id", F.col("raw").alias("value"))


def message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_of(spark, data_dir).select("line_id", message_key(F.col("doc"), F.col("raw")).alias("msg_key"))


def message_attributes_of_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_of(spark, data_dir).select(
        "line_id", message_attributes(F.col("doc")).alias("attributes"))


def with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_of(spark, data_dir).select("line_id", *with_defaults_columns(F.col("doc")))


def purchase_events(spark: SparkSession, data_dir: str, event: str = "purchase") -> DataFrame:
    return (filter_events(events_of(spark, data_dir), event)
            .select("line_id", "event", "user_id", "item_id", "amount", "ts", "raw"))


def sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user positions from 0, ordered by ts (nulls last) then line id."""
    events = events_of(spark, data_dir).where(F.col("user_id").isNotNull())
    seq = with_sequence(events.select("line_id", "user_id", "ts"), ["user_id"],
                        [F.col("ts").asc_nulls_last(), F.col("line_id")], name="seq",
                        checkpoint_input=True)
    return seq.select("line_id", "user_id", "seq")


def json_array_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = LakeZones.under_prefix(new_run_dir(spark, "json_array_roundtrip"))
    result = extract_signups(lines_of(spark, data_dir), zones.processed)
    return read_json_array(spark, result.path)


def json_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines written as JSON lines and read back with schema inference."""
    root = new_run_dir(spark, "json_inferred_scan")
    write_lines_as_jsonl(lines_of(spark, data_dir), f"{root}/raw/events")
    return scan_json(spark, f"{root}/raw/events")


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines grouped by exact text: the first landing and the number of copies."""
    return (events_of(spark, data_dir)
            .groupBy("line")
            .agg(F.min(F.struct("line_id", "landed_at")).alias("_first"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select(F.col("_first.line_id").alias("line_id"),
                    F.col("_first.landed_at").alias("landed_at"), "n_copies"))


ACTIVITY_SQL = """
SELECT event, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM {events}
GROUP BY event
"""


def sql_over_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw JSON-lines folder and the sales CSV as named tables over their
    paths, then answer the activity question in SQL by name."""
    root = new_run_dir(spark, "sql_over_files")
    zones = LakeZones.under_prefix(root)
    lines = lines_of(spark, data_dir)
    raw_path = zones.path("raw", "events")
    write_lines_as_jsonl(lines, raw_path)
    sales_path = export_sales(valid_events(lines), zones.processed)
    suffix = uuid.uuid4().hex[:8]
    raw_name, sales_name, events_view = f"raw_events_{suffix}", f"sales_by_country_{suffix}", f"events_{suffix}"
    catalog.register_files(spark, raw_name, raw_path, "text", schema_ddl="value string")
    catalog.register_files(spark, sales_name, sales_path, "csv",
                           options={"header": "true", "escape": '"'}, schema_ddl=SALES_SCHEMA)
    raw = catalog.scan_table(spark, raw_name).select(F.col("value").alias("line"))
    valid_events(raw).select(*EVENT_COLUMNS).createOrReplaceTempView(events_view)
    return spark.sql(ACTIVITY_SQL.format(events=events_view))


def signups_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.signups_by_country(filter_events(events_of(spark, data_dir), "signup"))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and event type, written to the curated zone partitioned by event date."""
    zones = LakeZones.under_prefix(new_run_dir(spark, "daily_event_counts"))
    counts = activity.daily_event_counts(events_of(spark, data_dir))
    path = zones.path("curated", "daily_event_counts")
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))
    return (spark.read.schema("event string, n_events bigint, n_users bigint, event_date date")
            .parquet(path).select("event_date", "event", "n_events", "n_users"))


def daily_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.daily_sales_from_events(events_of(spark, data_dir))


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_items_by_revenue(filter_events(events_of(spark, data_dir), "purchase"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity_summary(events_of(spark, data_dir))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unknown_fields(events_of(spark, data_dir))


def schema_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.schema_violations(events_of(spark, data_dir))


def signup_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.country_conflicts(filter_events(events_of(spark, data_dir), "signup"))


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.orphan_purchases_from_events(events_of(spark, data_dir))


def signup_conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of signed-up users per signup country who made at least one purchase."""
    return attribution.signup_conversion(events_of(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_arrivals(events_of(spark, data_dir))


def approx_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_activity_approx(events_of(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users_approx(events_of(spark, data_dir))



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own names.
# DuckDB's JSON reader accepts duplicate keys and NaN, which the jobs reject; the given
# tables hold neither, and the tests cover those lines against a brute-force model.

CLASSIFIED_LINES_SQL = r"""
SELECT line_id, source_file, line_no, line, landed_at, raw_t, j AS t,
       CASE WHEN raw_t = '' THEN 'blank'
            WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN 'valid'
            WHEN j IS NOT NULL THEN 'not_object'
            ELSE 'malformed' END AS status
FROM (SELECT *, CASE WHEN raw_t <> '' AND json_valid(raw_t) THEN raw_t END AS j
      FROM (SELECT *, regexp_replace(line, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS raw_t FROM event_lines))
"""

VALID_EVENTS_SQL = rf"""
SELECT line_id, source_file, line_no, landed_at, t AS raw,
       CASE WHEN json_type(t, '$.event') = 'VARCHAR' THEN json_extract_string(t, '$.event') END AS event,
       CASE WHEN json_type(t, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(t, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN json_type(t, '$.country') = 'VARCHAR' THEN json_extract_string(t, '$.country') END AS country,
       CASE WHEN json_type(t, '$.email') = 'VARCHAR' THEN json_extract_string(t, '$.email') END AS email,
       CASE WHEN json_type(t, '$.item_id') = 'VARCHAR' THEN json_extract_string(t, '$.item_id') END AS item_id,
       CASE WHEN json_type(t, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(CAST(json_extract(t, '$.amount') AS VARCHAR) AS DECIMAL(18, 2)) END AS amount,
       CASE WHEN json_type(t, '$.ts') = 'VARCHAR'
             AND regexp_matches(json_extract_string(t, '$.ts'),
                                '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$')
            THEN TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) END AS ts
FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'valid'
"""

EVENTS_WITH_DATE_SQL = f"""
SELECT *, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM ({VALID_EVENTS_SQL})
"""

FIRST_SIGNUP_SQL = f"""
SELECT user_id, country, email, ts, line_id, n_signups, n_countries FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, country NULLS LAST, line_id) AS rn,
           count(*) OVER (PARTITION BY user_id) AS n_signups,
           count(DISTINCT country) OVER (PARTITION BY user_id) AS n_countries
    FROM ({VALID_EVENTS_SQL}) WHERE event = 'signup' AND user_id IS NOT NULL)
WHERE rn = 1
"""

EVENT_ACTIVITY_SQL = f"""
SELECT event, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ({VALID_EVENTS_SQL}) GROUP BY event
"""

EVENT_COUNTS_SQL = f"""
SELECT event, count(*) AS n FROM ({VALID_EVENTS_SQL}) GROUP BY event
"""

RUN_COUNTS_SQL = f"""
SELECT count(*) AS lines_read,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status IN ('malformed', 'not_object')) AS malformed,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'valid' AND json_type(t, '$.event') = 'VARCHAR'
                        AND json_extract_string(t, '$.event') = 'signup') AS signups,
       count(*) FILTER (WHERE status = 'valid' AND json_type(t, '$.event') = 'VARCHAR'
                        AND json_extract_string(t, '$.event') = 'purchase') AS purchases
FROM ({CLASSIFIED_LINES_SQL})
"""

INVALID_LINE_QUARANTINE_SQL = f"""
SELECT line_id, source_file, line_no, status AS reason, line, landed_at
FROM ({CLASSIFIED_LINES_SQL}) WHERE status <> 'valid'
"""

LINE_VALIDATION_REPORT_SQL = f"""
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status IN ('malformed', 'not_object')) AS n_malformed,
       count(*) FILTER (WHERE status <> 'valid') = 0 AS strict_ok,
       count(*) FILTER (WHERE status IN ('malformed', 'not_object')) = 0 AS tolerant_ok,
       coalesce(min(line_no) FILTER (WHERE status IN ('malformed', 'not_object')),
                min(line_no) FILTER (WHERE status = 'blank')) AS first_bad_line_no
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY source_file
"""

SALES_BY_COUNTRY_EXPORT_SQL = f"""
SELECT f.country, CAST(sum(e.amount) AS DOUBLE) AS total_amount
FROM ({VALID_EVENTS_SQL}) e JOIN ({FIRST_SIGNUP_SQL}) f USING (user_id)
WHERE e.event = 'purchase' AND e.amount IS NOT NULL AND f.country IS NOT NULL AND f.country <> ''
GROUP BY f.country
"""

DAILY_SALES_BY_COUNTRY_SQL = f"""
SELECT e.event_date, f.country, CAST(sum(e.amount) AS DOUBLE) AS total_amount, count(*) AS n_purchases
FROM ({EVENTS_WITH_DATE_SQL}) e JOIN ({FIRST_SIGNUP_SQL}) f USING (user_id)
WHERE e.event = 'purchase' AND e.amount IS NOT NULL AND e.ts IS NOT NULL AND f.country IS NOT NULL
GROUP BY e.event_date, f.country
"""

ATTRIBUTE_PURCHASES_SQL = f"""
SELECT e.line_id, e.user_id, f.country, e.item_id, e.amount, e.ts
FROM ({VALID_EVENTS_SQL}) e JOIN ({FIRST_SIGNUP_SQL}) f USING (user_id)
WHERE e.event = 'purchase'
"""

USER_FIRST_SIGNUP_SQL = f"""
SELECT user_id, line_id, country, email, ts AS signed_up_at, n_signups, n_countries FROM ({FIRST_SIGNUP_SQL})
"""

SIGNUPS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS n_signups, count(DISTINCT user_id) AS n_users
FROM ({VALID_EVENTS_SQL}) WHERE event = 'signup' GROUP BY country
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT event_date, event, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ({EVENTS_WITH_DATE_SQL}) WHERE ts IS NOT NULL GROUP BY event_date, event
"""

TOP_ITEMS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, item_id) AS INTEGER) AS rank, item_id,
       CAST(revenue AS DOUBLE) AS revenue, n_purchases
FROM (SELECT item_id, sum(amount) AS revenue, count(*) AS n_purchases
      FROM ({VALID_EVENTS_SQL})
      WHERE event = 'purchase' AND item_id IS NOT NULL AND amount IS NOT NULL GROUP BY item_id)
ORDER BY revenue DESC, item_id LIMIT 10
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS n_events, count(*) FILTER (WHERE event = 'purchase') AS n_purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE event = 'purchase'), 0) AS DECIMAL(18, 2)) AS total_spent,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({VALID_EVENTS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

ORPHAN_PURCHASES_SQL = f"""
SELECT user_id, count(*) AS n_purchases, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS total_amount
FROM ({VALID_EVENTS_SQL}) p
WHERE event = 'purchase' AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM ({VALID_EVENTS_SQL})
                      WHERE event = 'signup' AND user_id IS NOT NULL)
GROUP BY user_id
"""

LATE_ARRIVALS_SQL = f"""
SELECT event_date, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS n_lines,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_delay_s
FROM ({EVENTS_WITH_DATE_SQL})
WHERE ts IS NOT NULL AND epoch_us(landed_at) - epoch_us(ts) > 86400000000
GROUP BY 1, 2
"""

SEQUENCE_NUMBERS_SQL = f"""
SELECT line_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, line_id) - 1 AS seq
FROM ({VALID_EVENTS_SQL}) WHERE user_id IS NOT NULL
"""

PURCHASE_EVENTS_SQL = f"""
SELECT line_id, event, user_id, item_id, amount, ts, raw FROM ({VALID_EVENTS_SQL}) WHERE event = 'purchase'
"""

EVENT_DEDUP_SQL = f"""
SELECT arg_min(line_id, line_id) AS line_id, arg_min(landed_at, line_id) AS landed_at, count(*) AS n_copies
FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'valid' GROUP BY line
"""

MESSAGE_KEYS_SQL = f"""
SELECT line_id,
       CASE WHEN json_type(t, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.user_id') AS VARCHAR)
            WHEN json_type(t, '$.user_id') = 'VARCHAR' AND json_extract_string(t, '$.user_id') <> ''
            THEN json_extract_string(t, '$.user_id') END AS msg_key
FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'valid'
"""

SIGNUP_CONVERSION_BY_COUNTRY_SQL = f"""
SELECT f.country, count(*) AS n_signed_up, count(*) FILTER (WHERE p.user_id IS NOT NULL) AS n_buyers,
       count(*) FILTER (WHERE p.user_id IS NOT NULL) / count(*) AS conversion_rate
FROM ({FIRST_SIGNUP_SQL}) f
LEFT JOIN (SELECT DISTINCT user_id FROM ({VALID_EVENTS_SQL})
           WHERE event = 'purchase' AND user_id IS NOT NULL) p USING (user_id)
GROUP BY f.country
"""
