"""Attributing purchases to the country of the buyer's earliest signup.

Purchases carry no country, so it comes from the buyer's signup. A user may sign up
several times with different countries; the earliest signup wins (by ``ts``, nulls
last, then the smaller country, nulls last), so a purchase is counted once however many
signups its buyer has.

The per-user choice is ``min(struct(...))``, which Spark aggregates partially on the map
side, so a hot user costs one row per map task, not one task holding all their rows.
Sales totals are pre-aggregated per user before the join, so the join is one row per
user on both sides and no key can be skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def earliest_first(ts: Column, country: Column, *tie_breaks: Column) -> Column:
    """Sort key for 'earliest signup': ts nulls last, country nulls last, then tie breaks."""
    return F.struct(ts.isNull().alias("_ts_null"), ts.alias("_ts"),
                    country.isNull().alias("_c_null"), country.alias("_c"),
                    *tie_breaks)


def first_signups(signup_events: DataFrame) -> DataFrame:
    """One row per user with a signup: the earliest signup's line_id, country, email and ts,
    plus the number of signups and of distinct non-null countries.

    ``signup_events`` holds typed signup events (``user_id, country, email, ts, line_id``).
    """
    key = earliest_first(F.col("ts"), F.col("country"), F.col("line_id").alias("_line_id"),
                         F.col("email").alias("_email"))
    return (signup_events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min(key).alias("_first"),
                 F.count(F.lit(1)).alias("n_signups"),
                 F.count_distinct(F.col("country")).alias("n_countries"))
            .select("user_id",
                    F.col("_first._line_id").alias("line_id"),
                    F.col("_first._c").alias("country"),
                    F.col("_first._email").alias("email"),
                    F.col("_first._ts").alias("signed_up_at"),
                    "n_signups", "n_countries"))


def user_countries(signup_events: DataFrame) -> DataFrame:
    """``user_id, country``: the country of each user's earliest signup (may be null)."""
    key = earliest_first(F.col("ts"), F.col("country"))
    return (signup_events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min(key).alias("_first"))
            .select("user_id", F.col("_first._c").alias("country")))


def attribute_purchases(purchases: DataFrame, countries: DataFrame) -> DataFrame:
    """Each purchase with its buyer's country; purchases of users without a signup drop out.

    This is a row-level join keyed by user, so a hot buyer makes a skewed partition;
    adaptive execution splits it (the per-user side has one row per user).
    """
    return (purchases.where(F.col("user_id").isNotNull())
            .select("line_id", "user_id", "item_id", "amount", "ts")
            .join(countries, "user_id", "inner")
            .select("line_id", "user_id", "country", "item_id", "amount", "ts"))


def sales_by_country(purchases: DataFrame, countries: DataFrame,
                     drop_empty_country: bool = True) -> DataFrame:
    """``country, total_amount``: exact decimal sums of purchase amounts per buyer country,
    cast to double at the end. Users without a signup, or whose country is null (or
    empty, by default), are left out."""
    per_user = (purchases.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
                .groupBy("user_id")
                .agg(F.sum("amount").alias("_total")))
    known = countries.where(F.col("country").isNotNull())
    if drop_empty_country:
        known = known.where(F.col("country") != "")
    return (per_user.join(known, "user_id", "inner")
            .groupBy("country")
            .agg(F.sum("_total").alias("_total"))
            .select("country", F.col("_total").cast("double").alias("total_amount")))


def daily_sales_by_country(purchases: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (UTC event date, buyer country): exact sum as double and the number of purchases."""
    per_user_day = (purchases
                    .where(F.col("user_id").isNotNull() & F.col("amount").isNotNull()
                           & F.col("ts").isNotNull())
                    .groupBy("user_id", "event_date")
                    .agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_n")))
    return (per_user_day.join(countries.where(F.col("country").isNotNull()), "user_id", "inner")
            .groupBy("event_date", "country")
            .agg(F.sum("_total").alias("_total"), F.sum("_n").alias("n_purchases"))
            .select("event_date", "country", F.col("_total").cast("double").alias("total_amount"),
                    F.col("n_purchases").cast("bigint").alias("n_purchases")))


def orphan_purchases(purchases: DataFrame, signup_events: DataFrame) -> DataFrame:
    """Per user with purchases but no signup: purchase count and amount total (0 when none)."""
    per_user = (purchases.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_purchases"),
                     F.sum("amount").alias("_total")))
    signed = signup_events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return (per_user.join(signed, "user_id", "left_anti")
            .select("user_id", "n_purchases",
                    F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)").alias("total_amount")))


def country_conflicts(signup_events: DataFrame) -> DataFrame:
    """Users whose signups carry more than one distinct non-null country.

    ``collect_set`` is bounded by the number of distinct countries, not by the user's
    row count, and it is aggregated partially on the map side.
    """
    key = earliest_first(F.col("ts"), F.col("country"))
    grouped = (signup_events.where(F.col("user_id").isNotNull())
               .groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("n_signups"),
                    F.array_sort(F.collect_set("country")).alias("countries"),
                    F.min(key).alias("_first")))
    return (grouped.where(F.size("countries") > 1)
            .select("user_id", "n_signups", "countries",
                    F.col("_first._c").alias("first_country")))


# ---------------------------------------------------------------- one-pass forms
# When signups and purchases come from the same parsed events, one aggregation by user
# replaces the two branches and the join: the input is scanned and parsed once, map-side
# partial aggregation keeps a hot user to one row per task, and nothing is joined.

def _is_signup() -> Column:
    return (F.col("event") == "signup") & F.col("user_id").isNotNull()


def _is_purchase() -> Column:
    return (F.col("event") == "purchase") & F.col("user_id").isNotNull() & F.col("amount").isNotNull()


def sales_by_country_from_events(events: DataFrame, drop_empty_country: bool = True) -> DataFrame:
    """Sales by buyer country from typed events in one aggregation by user."""
    per_user = (events.where(_is_signup() | _is_purchase())
                .groupBy("user_id")
                .agg(F.min(F.when(_is_signup(), earliest_first(F.col("ts"), F.col("country")))).alias("_first"),
                     F.sum(F.when(_is_purchase(), F.col("amount"))).alias("_total")))
    country = F.col("_first._c")
    keep = F.col("_first").isNotNull() & country.isNotNull() & F.col("_total").isNotNull()
    if drop_empty_country:
        keep = keep & (country != "")
    return (per_user.where(keep)
            .groupBy(country.alias("country"))
            .agg(F.sum("_total").cast("double").alias("total_amount")))


def daily_sales_from_events(events: DataFrame) -> DataFrame:
    """Daily sales by buyer country from typed events, parsing once.

    The first aggregation is by (user, event date); the user's country is then the
    minimum signup key over that user's dates, a window over at most one row per date
    the user was active, never over their events.
    """
    is_purchase = _is_purchase() & F.col("ts").isNotNull()
    per_day = (events.where(_is_signup() | is_purchase)
               .groupBy("user_id", "event_date")
               .agg(F.min(F.when(_is_signup(), earliest_first(F.col("ts"), F.col("country")))).alias("_k"),
                    F.sum(F.when(is_purchase, F.col("amount"))).alias("_total"),
                    F.count_if(is_purchase).alias("_n")))
    country = F.min("_k").over(Window.partitionBy("user_id"))["_c"]
    return (per_day.withColumn("country", country)
            .where((F.col("_n") > 0) & F.col("country").isNotNull())
            .groupBy("event_date", "country")
            .agg(F.sum("_total").cast("double").alias("total_amount"),
                 F.sum("_n").cast("bigint").alias("n_purchases")))


def orphan_purchases_from_events(events: DataFrame) -> DataFrame:
    """Users with purchases but no signup, in one aggregation by user."""
    purchase = (F.col("event") == "purchase") & F.col("user_id").isNotNull()
    per_user = (events.where(_is_signup() | purchase)
                .groupBy("user_id")
                .agg(F.count_if(_is_signup()).alias("_signups"),
                     F.count_if(purchase).alias("n_purchases"),
                     F.sum(F.when(purchase, F.col("amount"))).alias("_total")))
    return (per_user.where((F.col("_signups") == 0) & (F.col("n_purchases") > 0))
            .select("user_id", "n_purchases",
                    F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)").alias("total_amount")))


def signup_conversion(events: DataFrame) -> DataFrame:
    """Per country of the earliest signup: users who signed up, how many of them bought
    anything, and the conversion rate. One aggregation by user, then one by country."""
    purchase = (F.col("event") == "purchase") & F.col("user_id").isNotNull()
    per_user = (events.where(_is_signup() | purchase)
                .groupBy("user_id")
                .agg(F.min(F.when(_is_signup(), earliest_first(F.col("ts"), F.col("country")))).alias("_first"),
                     F.count_if(purchase).alias("_purchases")))
    return (per_user.where(F.col("_first").isNotNull())
            .groupBy(F.col("_first._c").alias("country"))
            .agg(F.count(F.lit(1)).alias("n_signed_up"),
                 F.count_if(F.col("_purchases") > 0).alias("n_buyers"))
            .withColumn("conversion_rate", F.col("n_buyers") / F.col("n_signed_up")))
