"""Jobs joining the relational user table with the event lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import accounts as A
from eventlake.operators import attribution
from eventlake.operators.events import filter_events
from eventlake.plans.event_jobs import events_of
from eventlake.session import new_run_dir, table_path
from eventlake.sources import catalog
from eventlake.sources.files import read_table


def accounts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "user_accounts"), A.ACCOUNT_COLUMNS)


def account_signup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    countries = attribution.user_countries(filter_events(events_of(spark, data_dir), "signup"))
    return A.reconcile(accounts_of(spark, data_dir), countries)


def sales_by_account_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sales_by_account_country(filter_events(events_of(spark, data_dir), "purchase"),
                                      accounts_of(spark, data_dir))


def user_accounts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge users' latest signups into the user table and swap the table atomically."""
    root = new_run_dir(spark, "user_accounts_upsert")
    database = f"accounts_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, database, f"{root}/{database}.db")
    name = f"{database}.user_accounts"
    catalog.replace_table(accounts_of(spark, data_dir), name, f"{root}/user_accounts")
    source = A.latest_signups(filter_events(events_of(spark, data_dir), "signup"))
    merged = A.upsert_accounts(catalog.scan_table(spark, name), source)
    catalog.replace_table(merged, name, f"{root}/user_accounts")
    return catalog.scan_table(spark, name).select(*A.ACCOUNT_COLUMNS)
