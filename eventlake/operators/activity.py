"""Aggregations over typed events: counts, distinct users, per-day and per-item rollups.

All of them are hash aggregations with map-side partial aggregation, so a hot event
type or user only costs one partial row per map task. Exact distinct counts shuffle on
(group, user) first, which spreads a single large group over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.functions.json_lines import (DECLARED_FIELDS, is_number_type, json_type,
                                            timestamp_field, utc_date)


def event_counts(events: DataFrame) -> DataFrame:
    """``event, n``: rows per exact event value, null included."""
    return events.groupBy("event").agg(F.count(F.lit(1)).alias("n"))


def event_activity(events: DataFrame, event_col: str = "event",
                   count_name: str = "n_events") -> DataFrame:
    """Per event value: row count and exact distinct non-null users."""
    return (events.groupBy(event_col)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.count_distinct("user_id").alias("n_users")))


def event_activity_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event value: exact row count and a HyperLogLog++ estimate of distinct users.

    Constant memory per group, so it suits inputs where exact distinct sets are too big.
    """
    return (events.groupBy("event")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_approx")))


def daily_active_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event day: exact event count and estimated distinct users."""
    return (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("users_approx")))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per (UTC event date, event): events and exact distinct users; rows without ts drop out."""
    return (events.where(F.col("ts").isNotNull())
            .groupBy("event_date", "event")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("user_id").alias("n_users")))


def signups_by_country(signup_events: DataFrame) -> DataFrame:
    """Per signup country (exact text, null included): signups and distinct users."""
    return (signup_events.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_signups"),
                 F.count_distinct("user_id").alias("n_users")))


def top_items_by_revenue(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the largest exact revenue, ties by smaller item id.

    Planned as a partial aggregate plus a take-ordered top-k: no global sort.
    """
    per_item = (purchases.where(F.col("item_id").isNotNull() & F.col("amount").isNotNull())
                .groupBy("item_id")
                .agg(F.sum("amount").alias("_revenue"), F.count(F.lit(1)).alias("n_purchases")))
    top = per_item.orderBy(F.col("_revenue").desc(), F.col("item_id").asc()).limit(k)
    # The window runs over the k rows left after the top-k, never over the full input.
    ranked = top.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.col("_revenue").desc(), F.col("item_id").asc())).cast("int"))
    return ranked.select("rank", "item_id", F.col("_revenue").cast("double").alias("revenue"),
                         "n_purchases")


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user: events, purchases, total spent (0 when none), first and last event time."""
    is_purchase = F.col("event") == "purchase"
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(is_purchase).alias("n_purchases"),
                 F.sum(F.when(is_purchase, F.col("amount"))).alias("_spent"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .select("user_id", "n_events", "n_purchases",
                    F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(18,2)").alias("total_spent"),
                    "first_ts", "last_ts"))


def late_arrivals(events: DataFrame, threshold_s: int = 86_400) -> DataFrame:
    """Events that landed more than ``threshold_s`` after their ``ts``, per event and landing day."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("ts")
    return (events.where(F.col("ts").isNotNull())
            .withColumn("_delay_us", delay_us)
            .where(F.col("_delay_us") > F.lit(threshold_s * 1_000_000))
            .groupBy("event_date", utc_date(F.col("landed_at")).alias("landed_date"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.max("_delay_us").alias("_max_us"))
            .select("event_date", "landed_date", "n_lines",
                    F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s")))


def unknown_fields(events: DataFrame) -> DataFrame:
    """Top-level keys outside the declared event fields: lines holding each, smallest line id."""
    keys = events.select("line_id", F.explode(F.json_object_keys("raw")).alias("field"))
    return (keys.where(~F.col("field").isin(*DECLARED_FIELDS))
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("example_line_id")))


# Fields whose presence is required by the schema.
REQUIRED_FIELDS = ("event", "user_id", "ts")
# An ``amount`` with a decimal point, as written in the line.
AMOUNT_PATTERN = r'"amount"\s*:\s*(-?\d+\.\d+(?:[eE][+-]?\d+)?)'


def schema_violations(events: DataFrame) -> DataFrame:
    """Per (field, problem): valid lines whose declared field is missing, null, wrongly typed
    or badly formatted. Problems are generated as an array per line and exploded."""
    doc = F.col("doc")
    problems = []
    for field in DECLARED_FIELDS:
        t = json_type(doc, field)
        if field in REQUIRED_FIELDS:
            problems.append(F.when(t.isNull(), F.struct(F.lit(field).alias("field"),
                                                         F.lit("missing").alias("problem"))))
        problems.append(F.when(t == "VOID", F.struct(F.lit(field).alias("field"),
                                                     F.lit("null").alias("problem"))))
        if field == "user_id":
            wrong = t != "BIGINT"
        elif field == "amount":
            wrong = ~is_number_type(t)
        else:
            wrong = t != "STRING"
        problems.append(F.when(t.isNotNull() & (t != "VOID") & wrong,
                               F.struct(F.lit(field).alias("field"),
                                        F.lit("wrong_type").alias("problem"))))
    problems.append(F.when((json_type(doc, "ts") == "STRING") & timestamp_field(doc).isNull(),
                           F.struct(F.lit("ts").alias("field"), F.lit("bad_format").alias("problem"))))
    # The parsed number has lost its last zeros, so its text is looked up in the line; an
    # amount inside another value is told apart by its number.
    amount = F.when(is_number_type(json_type(doc, "amount")), F.variant_get(doc, "$.amount", "double"))
    written = F.filter(F.regexp_extract_all("raw", F.lit(AMOUNT_PATTERN), F.lit(1)), lambda t: t.cast("double") == amount)
    digits = F.length(F.regexp_extract(F.get(written, 0), r"\.(\d+)", 1))
    problems.append(F.when(is_number_type(json_type(doc, "amount")) & (digits > 2),
                           F.struct(F.lit("amount").alias("field"),
                                    F.lit("bad_format").alias("problem"))))
    exploded = events.select(F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("p"))
    return (exploded.groupBy(F.col("p.field").alias("field"), F.col("p.problem").alias("problem"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


# ---------------------------------------------------------------- mergeable distinct counts

SKETCH_SCHEMA = "event string, event_date date, users binary, load string"
#: Two to this power registers make an estimate's standard error 1.1 %.
SKETCH_BITS = 13


def store_user_sketches(events: DataFrame, root: str, load: str) -> None:
    """Store one sketch of the users per event type and day of ``events``.

    Sketches of several loads are merged when they are read, so late events add to their own
    day and no stored sketch is written again. Storing a load again replaces it.
    """
    (events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
     .groupBy("event", "event_date").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
     .coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/load={load}"))


def active_users(spark: SparkSession, root: str, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``event_date, event`` and ``users_<n>d``: about how many users were active in the last n days.

    Everything comes from the stored sketches. There is a row for each event type and day with
    activity in the longest period that ends there, up to the last day with any.
    """
    daily = spark.read.schema(SKETCH_SCHEMA).parquet(root)
    last = daily.agg(F.max("event_date").alias("last"))
    ahead = daily.withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))))
    counts = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("days") < n, F.col("users")))), F.lit(0)).cast("double").alias(f"users_{n}d")
              for n in periods]
    return (ahead.select("event", "users", "days", F.date_add("event_date", F.col("days")).alias("event_date"))
            .join(last, F.col("event_date") <= F.col("last")).groupBy("event_date", "event").agg(*counts))
