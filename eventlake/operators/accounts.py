"""The relational user table against the event stream: reconciliation, sales by account
country and the upsert of users' latest signups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = ["user_id", "email", "country", "status", "created_at", "updated_at"]


def normalized_country(col: Column) -> Column:
    return F.upper(F.trim(col))


def reconcile(accounts: DataFrame, first_countries: DataFrame) -> DataFrame:
    """One row per user in either side: account_only, signup_only, match or mismatch.

    Countries compare after trimming spaces and ignoring case; two nulls match.
    """
    a = accounts.select("user_id", F.col("country").alias("account_country"), F.lit(True).alias("_a"))
    s = first_countries.select("user_id", F.col("country").alias("signup_country"), F.lit(True).alias("_s"))
    same = normalized_country(F.col("account_country")).eqNullSafe(normalized_country(F.col("signup_country")))
    return (a.join(s, "user_id", "full_outer")
            .select("user_id",
                    F.when(F.col("_s").isNull(), F.lit("account_only"))
                    .when(F.col("_a").isNull(), F.lit("signup_only"))
                    .when(same, F.lit("match")).otherwise(F.lit("mismatch")).alias("result"),
                    "account_country", "signup_country"))


def sales_by_account_country(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Purchase totals per account country (exact text); accounts without a country drop out.
    Purchases are pre-aggregated per user so the join is one row per user."""
    per_user = (purchases.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
                .groupBy("user_id")
                .agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_n")))
    acc = accounts.where(F.col("country").isNotNull()).select("user_id", "country")
    return (per_user.join(acc, "user_id", "inner")
            .groupBy("country")
            .agg(F.sum("_total").cast("double").alias("total_amount"),
                 F.sum("_n").cast("bigint").alias("n_purchases"),
                 F.count(F.lit(1)).alias("n_buyers")))


def latest_signups(signup_events: DataFrame) -> DataFrame:
    """Per user, the latest signup with a ts (ties by the greater line id)."""
    return (signup_events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id")
            .agg(F.max(F.struct("ts", "line_id", "email", "country")).alias("_s"))
            .select("user_id", F.col("_s.ts").alias("ts"), F.col("_s.email").alias("email"),
                    F.col("_s.country").alias("country")))


def upsert_accounts(accounts: DataFrame, source: DataFrame) -> DataFrame:
    """Merge latest signups into the user table.

    New users are inserted as active with created_at = updated_at = the signup ts;
    accounts with a newer signup take its email and country (nulls included) and its ts
    as updated_at; all other rows stay. Applying the same source twice changes nothing.
    """
    a = accounts.select(*ACCOUNT_COLUMNS, F.lit(True).alias("_in_acc"))
    s = source.select("user_id", F.col("ts").alias("_ts"), F.col("email").alias("_email"),
                      F.col("country").alias("_country"), F.lit(True).alias("_in_src"))
    j = a.join(s, "user_id", "full_outer")
    is_new = F.col("_in_acc").isNull()
    newer = F.col("_in_src") & (F.col("_ts") > F.col("updated_at"))
    return j.select(
        "user_id",
        F.when(is_new, F.col("_email")).when(newer, F.col("_email")).otherwise(F.col("email")).alias("email"),
        F.when(is_new, F.col("_country")).when(newer, F.col("_country")).otherwise(F.col("country")).alias("country"),
        F.when(is_new, F.lit("active")).otherwise(F.col("status")).alias("status"),
        F.when(is_new, F.col("_ts")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_new, F.col("_ts")).when(newer, F.col("_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
