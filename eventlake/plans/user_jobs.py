"""Jobs about users: sessions, retention, items bought together, and erasure.

One user may hold a large part of all events, so events are first summed over short spans
of time, which each task does for its own rows. What is then ordered by user is bounded by
the calendar, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.functions.json_lines import VALID, classify_lines, json_type, string_field, trim_ws
from eventlake.functions.messages import message_key
from eventlake.operators import activity
from eventlake.operators.events import filter_events
from eventlake.plans.event_jobs import EVENTS_WITH_DATE_SQL, VALID_EVENTS_SQL, events_of, ingest_events, lines_of
from eventlake.session import new_run_dir, table_path
from eventlake.sources.files import LINE_COLUMNS, read_table

SESSION_PAUSE_S = 1_800
SPLIT_SCHEMA = ("line_id bigint, source_file string, line_no bigint, line string, landed_at timestamp, "
                "erased_user bigint, kind string")


def sessions(events: DataFrame, pause_s: int = SESSION_PAUSE_S) -> DataFrame:
    """Each user's events split where more than ``pause_s`` seconds pass without one.

    Lines with the same text count once. Events in one slot of ``pause_s`` seconds are always
    in the same session, so only the slots of a user are put in order.
    """
    once = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select("line", "user_id", "ts", "event").dropDuplicates(["line"]))
    pause = pause_s * 1_000_000
    slots = (once.groupBy("user_id", F.floor(F.unix_micros("ts") / pause).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"),
                  F.count_if(F.col("event") == "purchase").alias("bought")))
    by_user = Window.partitionBy("user_id").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_user))
    return (slots.withColumn("new", F.coalesce(waited > pause, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("new").over(by_user))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").alias("n_events"), F.sum("bought").alias("n_purchases"))
            .drop("session"))


def retention_by_week(events: DataFrame) -> DataFrame:
    """Per week of first signup, the share of its users who were active in each later week."""
    week = F.date_sub("event_date", F.weekday("event_date"))
    weeks = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
             .groupBy("user_id", week.alias("week"))
             .agg(F.max(F.col("event").eqNullSafe("signup")).alias("signed_up")))
    cohort = F.min(F.when(F.col("signed_up"), F.col("week"))).over(Window.partitionBy("user_id"))
    active = (weeks.withColumn("cohort_week", cohort).where("week >= cohort_week")
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
              .agg(F.count("*").alias("active_users")))
    # All users of a cohort are active in its own week: that is when they signed up.
    users = F.max(F.when(F.col("week_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_users", users)
            .select("cohort_week", "week_no", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def bought_together(purchases: DataFrame, work_dir: str) -> DataFrame:
    """Pairs of items that a user bought on one day, with how often, and the lift over chance."""
    spark = purchases.sparkSession
    (purchases.where("user_id IS NOT NULL AND item_id IS NOT NULL AND event_date IS NOT NULL")
     .select("user_id", "event_date", "item_id").distinct().write.parquet(f"{work_dir}/baskets"))
    baskets = spark.read.parquet(f"{work_dir}/baskets")
    total = baskets.select("user_id", "event_date").distinct().count()
    held = baskets.groupBy("item_id").agg(F.count("*").alias("n"))
    a, b = (baskets.withColumnRenamed("item_id", name) for name in ("item_a", "item_b"))
    pairs = (a.join(b, ["user_id", "event_date"]).where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count("*").alias("n_baskets")))
    return (pairs.join(held.select(F.col("item_id").alias("item_a"), F.col("n").alias("n_a")), "item_a")
            .join(held.select(F.col("item_id").alias("item_b"), F.col("n").alias("n_b")), "item_b")
            .select("item_a", "item_b", "n_baskets", "n_a", "n_b",
                    (F.col("n_baskets") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def erase_users(lines: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """Write the raw zone anew without the lines of ``users (user_id, email)``; returns what stays.

    A line belongs to a user by its ``user_id``, or by its ``email`` if it has no
    ``user_id``. Lines that aren't one JSON object stay. Everything is written below
    ``root``: the lines by whether they are erased, the processed events of those that stay,
    and the number of lines erased for each user.
    """
    spark = lines.sparkSession
    email = F.lower(trim_ws(F.col("email")))
    owners = (users.select(F.concat(F.lit("id "), F.col("user_id").cast("string")).alias("owner"), "user_id")
              .union(users.where(email != "").select(F.concat(F.lit("email "), email), "user_id"))
              .groupBy("owner").agg(F.min("user_id").alias("erased_user")))
    doc, kind = F.col("doc"), json_type(F.col("doc"), "user_id")
    owner = (F.when(F.col("status") != VALID, None)
             .when(kind.isNull() | (kind == "VOID"), F.concat(F.lit("email "), F.lower(trim_ws(string_field(doc, "email")))))
             .otherwise(F.concat(F.lit("id "), message_key(doc, F.col("raw")))))
    (classify_lines(lines.select(*LINE_COLUMNS)).select(*LINE_COLUMNS, owner.alias("owner"))
     .join(owners, "owner", "left").drop("owner")
     .withColumn("kind", F.when(F.col("erased_user").isNull(), "kept").otherwise("erased"))
     .write.partitionBy("kind").parquet(f"{root}/raw"))
    written = spark.read.schema(SPLIT_SCHEMA).parquet(f"{root}/raw")
    (written.where("kind = 'erased'").groupBy("erased_user").agg(F.count("*").alias("n_lines"))
     .write.parquet(f"{root}/erased_per_user"))
    kept = written.where("kind = 'kept'").select(*LINE_COLUMNS)
    ingest_events(kept, f"{root}/processed/events", load="kept")
    return kept


# ---------------------------------------------------------------- jobs by name

def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(events_of(spark, data_dir))


def active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many users were active in the last 1, 7 and 28 days, from stored daily sketches."""
    root = f"{new_run_dir(spark, 'active_users_by_period')}/user_sketches"
    activity.store_user_sketches(events_of(spark, data_dir), root, "all")
    return activity.active_users(spark, root)


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_by_week(events_of(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(filter_events(events_of(spark, data_dir), "purchase"), new_run_dir(spark, "items_bought_together"))


def deleted_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines that stay when the users marked as deleted are erased."""
    accounts = read_table(spark, table_path(data_dir, "user_accounts"), ["user_id", "email", "status"])
    return erase_users(lines_of(spark, data_dir), accounts.where(F.col("status") == "deleted"),
                       new_run_dir(spark, "deleted_user_erasure"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own names.

USER_SESSIONS_SQL = f"""
WITH e AS (
    SELECT DISTINCT l.line, v.user_id, v.ts, v.event FROM ({VALID_EVENTS_SQL}) v JOIN event_lines l USING (line_id)
    WHERE v.user_id IS NOT NULL AND v.ts IS NOT NULL
), m AS (
    SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) > 1800000000, true) AS new FROM e
), s AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM m
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event = 'purchase') AS n_purchases
FROM s GROUP BY user_id, session
"""

SIGNUP_RETENTION_SQL = f"""
WITH e AS (
    SELECT user_id, event, ts, CAST(date_trunc('week', event_date) AS DATE) AS week
    FROM ({EVENTS_WITH_DATE_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM e WHERE event = 'signup' GROUP BY user_id
), n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, any_value(cohort_users) AS cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / any_value(cohort_users) AS retention
FROM e JOIN c USING (user_id) JOIN n USING (cohort_week) WHERE week >= cohort_week GROUP BY 1, 2
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
    SELECT DISTINCT user_id, event_date, item_id FROM ({EVENTS_WITH_DATE_SQL})
    WHERE event = 'purchase' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
), n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_baskets
      FROM b x JOIN b y USING (user_id, event_date) WHERE x.item_id < y.item_id GROUP BY 1, 2)
SELECT item_a, item_b, n_baskets, na.n AS n_a, nb.n AS n_b,
       n_baskets * (SELECT count(*) FROM (SELECT DISTINCT user_id, event_date FROM b)) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b
"""
