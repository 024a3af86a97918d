"""Lake jobs: the three-zone refresh, dataset checks and object-listing analytics.

The refresh parses the raw lines once: the processed events table is written first and
every later dataset (signups, curated aggregates, the sales export) reads that table,
column-pruned, instead of parsing the raw text again.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventlake.operators import activity
from eventlake.operators import lake_objects as L
from eventlake.operators.events import filter_events
from eventlake.plans import curated
from eventlake.plans.event_jobs import ingest_events, read_load, read_sales_csv, sales_from_events
from eventlake.session import new_run_dir, table_path
from eventlake.sources.commits import CommitLog
from eventlake.sources.files import (export_csv, read_event_lines, read_json_array, read_table,
                                     write_json_array)
from eventlake.sources.lake import LakeZones, publish

log = logging.getLogger(__name__)

OBJECT_COLUMNS = ["bucket", "object_key", "size_bytes", "last_modified", "etag", "storage_class"]


def objects_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "lake_objects"), OBJECT_COLUMNS)


@dataclass(frozen=True)
class DatasetSpec:
    dataset: str
    path: str
    fmt: str  # parquet, json_array, csv or text


def refresh_zones(spark: SparkSession, input_path: str, zones: LakeZones, load: str | None = None) -> DataFrame:
    """Run the three zones from landed lines at ``input_path``; one row per dataset written
    with its row count. A missing input is logged and skipped (no rows). ``load`` names the
    lines in the processed events, see ``ingest_events``.

    raw/events: the lines as text, untouched (blank and malformed lines included);
    processed/events: the typed events (with their quarantine), parsed once;
    processed/signups: JSON arrays of the signups; curated/event_activity (Parquet) and
    curated/sales_by_country (CSV), both read from the processed events.
    """
    try:
        lines = read_event_lines(spark, input_path)
    except AnalysisException:
        log.warning("lake refresh: input %s not found, skipping", input_path)
        return spark.createDataFrame([], "zone string, dataset string, n_rows bigint")
    counts: list[tuple[str, str, int]] = []
    counts.append(("raw", "events", publish(lines.select(F.col("line").alias("value")), zones,
                                           "raw", "events", fmt="text")))
    events = ingest_events(lines, zones.path("processed", "events"), load)
    counts.append(("processed", "events", events.count()))
    signups = filter_events(events, "signup")
    write_json_array(signups.select("line_id", "raw"), zones.path("processed", "signups"))
    counts.append(("processed", "signups", signups.count()))
    counts.append(("curated", "event_activity",
                   publish(activity.event_activity(events), zones, "curated", "event_activity")))
    export_csv(sales_from_events(events), zones.path("curated", "sales_by_country"))
    counts.append(("curated", "sales_by_country",
                   read_sales_csv(spark, zones.path("curated", "sales_by_country"), infer=False).count()))
    return spark.createDataFrame(counts, "zone string, dataset string, n_rows bigint")


def lake_zone_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = LakeZones.under_prefix(new_run_dir(spark, "lake_zone_refresh"))
    return refresh_zones(spark, table_path(data_dir, "event_lines"), zones, load="all")


RUN_SCHEMA = "landed_date date, n_lines bigint, n_events bigint, n_event_dates bigint, n_countries_changed bigint"


def run_landing_day(lines: DataFrame, day: str, zones: LakeZones, buckets: int = curated.BUCKETS) -> None:
    """Bring the processed events and the curated sales up to date with the ``lines`` landed on ``day``.

    No lines of other days are read. A day that is run again, also after it broke off,
    replaces what it had written. Finished runs are recorded, see ``landing_day_runs``.
    """
    spark = lines.sparkSession
    root, sales = zones.path("processed", "events"), zones.path("curated", "sales")
    ingest_events(lines, root, load=day)
    events = read_load(spark, root, day)
    n_events, n_dates = events.agg(F.count("*"), F.count_distinct(F.coalesce("event_date", F.lit("0001-01-01").cast("date")))).first()
    before = curated.read_sales_by_country(spark, sales)
    curated.apply_landing_day(events, day, sales, buckets)
    after = curated.read_sales_by_country(spark, sales).withColumnRenamed("total_amount", "now")
    changed = before.join(after, "country", "full").where(~F.col("total_amount").eqNullSafe(F.col("now"))).count()
    run = {"landed_date": day, "n_lines": lines.count(), "n_events": n_events, "n_event_dates": n_dates, "n_countries_changed": changed}
    CommitLog(spark, zones.path("curated", "runs")).append(lambda last: run)


def landing_day_runs(spark: SparkSession, zones: LakeZones) -> DataFrame:
    """One row for each day: its lines and events, their event dates, and the countries whose sales changed.

    A day that ran again has the figures of its first finished run.
    """
    first = {}
    for run in CommitLog(spark, zones.path("curated", "runs")).entries():
        first.setdefault(run["landed_date"], run)
    rows = [(dt.date.fromisoformat(day), *list(run.values())[1:]) for day, run in first.items()]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def _row_count(spark: SparkSession, spec: DatasetSpec) -> DataFrame | None:
    try:
        if spec.fmt == "json_array":
            df = read_json_array(spark, spec.path)
        elif spec.fmt == "csv":
            df = read_sales_csv(spark, spec.path, infer=False)
        else:
            df = spark.read.format(spec.fmt).load(spec.path)
    except AnalysisException:
        return None
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(spec.dataset).alias("dataset"), "n_rows")


def check_datasets(spark: SparkSession, specs: list[DatasetSpec], min_rows: int = 1) -> DataFrame:
    """One row per dataset (``n_rows`` null when missing) with OK or WARN, plus a
    ``total`` row counting the OK datasets. Never fails the job."""
    parts = []
    for spec in specs:
        counted = _row_count(spark, spec)
        if counted is None:
            counted = spark.createDataFrame([(spec.dataset, None)], "dataset string, n_rows bigint")
        parts.append(counted)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.withColumn("status", F.when(F.col("n_rows") >= min_rows, F.lit("OK")).otherwise(F.lit("WARN")))
    total = rows.agg(F.count_if(F.col("status") == "OK").alias("n_rows"),
                     F.count_if(F.col("status") == "WARN").alias("_warn")).select(
        F.lit("total").alias("dataset"), F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(F.col("_warn") == 0, F.lit("OK")).otherwise(F.lit("WARN")).alias("status"))
    return rows.unionByName(total)


def dataset_checks(spark: SparkSession, data_dir: str, min_rows: int = 1) -> DataFrame:
    """Produce the pipeline's outputs with the zone refresh, then check each of them."""
    zones = LakeZones.under_prefix(new_run_dir(spark, "dataset_checks"))
    refresh_zones(spark, table_path(data_dir, "event_lines"), zones, load="all")
    specs = [DatasetSpec("signups", zones.path("processed", "signups"), "json_array"),
             DatasetSpec("events", zones.path("processed", "events") + "/kind=events", "parquet"),
             DatasetSpec("event_activity", zones.path("curated", "event_activity"), "parquet"),
             DatasetSpec("sales_by_country", zones.path("curated", "sales_by_country"), "csv")]
    return check_datasets(spark, specs, min_rows)


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lake_inventory(objects_of(spark, data_dir))


def lake_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.zone_summary(objects_of(spark, data_dir))


def lake_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes added per zone and day, from the object listing."""
    return L.zone_growth(objects_of(spark, data_dir))


def lake_cleanup_candidates(spark: SparkSession, data_dir: str,
                            as_of: str = "2026-04-01T00:00:00Z") -> DataFrame:
    return L.cleanup_candidates(objects_of(spark, data_dir), F.lit(as_of).cast("timestamp"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own names.

OBJECT_ZONES_SQL = """
SELECT DISTINCT bucket, object_key,
       CASE WHEN starts_with(bucket, 'events-lake-') THEN substr(bucket, 13)
            ELSE split_part(object_key, '/', 1) END AS zone,
       size_bytes, last_modified
FROM lake_objects
"""

LAKE_INVENTORY_SQL = OBJECT_ZONES_SQL

LAKE_ZONE_SUMMARY_SQL = f"""
SELECT zone, count(*) AS n_objects, count(*) FILTER (WHERE size_bytes = 0) AS n_empty,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM ({OBJECT_ZONES_SQL}) GROUP BY zone
"""

LAKE_CLEANUP_CANDIDATES_SQL = """
SELECT DISTINCT bucket, object_key, size_bytes, last_modified
FROM lake_objects
WHERE (list_contains(string_split(object_key, '/'), '_temporary')
       OR ends_with(regexp_extract(object_key, '[^/]*$'), '.crc'))
  AND last_modified < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 86400 SECOND
"""

LAKE_ZONE_GROWTH_SQL = f"""
SELECT zone, CAST(timezone('UTC', last_modified) AS DATE) AS day, count(*) AS n_objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM ({OBJECT_ZONES_SQL}) GROUP BY 1, 2
"""
