"""The same questions over the shared star-schema tables (``events``, ``customer``, ``nation``).

There a signup's country is the buyer's nation, reached through the customer row, so
every signup of a user carries the same country: the earliest-signup rule reduces to
"the user has a signup". Purchases are summed per user before any join, so the joins
are one row per user and the result never depends on how many events a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import activity
from eventlake.operators.joins import join_small
from eventlake.session import table_path
from eventlake.sources.files import read_table


def sales_by_country_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, table_path(data_dir, "events"), ["user_id", "event_type", "value"])
    customer = read_table(spark, table_path(data_dir, "customer"), ["c_custkey", "c_nationkey"])
    nation = read_table(spark, table_path(data_dir, "nation"), ["n_nationkey", "n_name"])
    signed = (events.where((F.col("event_type") == "signup") & F.col("user_id").isNotNull())
              .select("user_id").distinct())
    per_user = (events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()
                             & F.col("value").isNotNull())
                .groupBy("user_id")
                .agg(F.sum(F.col("value").cast("decimal(18,2)")).alias("_total")))
    with_nation = join_small(customer, nation, customer["c_nationkey"] == nation["n_nationkey"], "inner")
    buyers = (per_user.join(signed, "user_id", "left_semi")
              .join(with_nation.select(F.col("c_custkey").alias("user_id"), F.col("n_name").alias("country")),
                    "user_id", "inner")
              .where(F.col("country").isNotNull()))
    return (buyers.groupBy("country")
            .agg(F.sum("_total").cast("double").alias("total_amount"))
            .orderBy(F.desc("total_amount"), "country"))


def event_activity_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, table_path(data_dir, "events"), ["event_type", "user_id"])
    return activity.event_activity(events, event_col="event_type")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own names.

EVENT_ACTIVITY_EV_SQL = """
SELECT event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM events GROUP BY event_type
"""

SALES_BY_COUNTRY_EV_SQL = """
WITH ev AS (
    SELECT e.user_id, e.event_type, e.value, e.ts, n.n_name
    FROM events e
    LEFT JOIN customer c ON e.user_id = c.c_custkey
    LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
), first_signup AS (
    SELECT user_id, n_name AS country,
           row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, n_name NULLS LAST) AS rn
    FROM ev WHERE event_type = 'signup' AND user_id IS NOT NULL
)
SELECT f.country, CAST(sum(CAST(e.value AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
FROM ev e JOIN first_signup f ON e.user_id = f.user_id AND f.rn = 1
WHERE e.event_type = 'purchase' AND e.value IS NOT NULL AND f.country IS NOT NULL
GROUP BY f.country
"""
