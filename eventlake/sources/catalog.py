"""Relational tables: create, load and scan, plus named tables over files.

Tables live in the Spark catalog as external Parquet tables at a location the caller
chooses. A load can report its row count without a second scan (``Observation``).
Replacing a table atomically writes a new snapshot folder and then repoints the table
with one ``ALTER TABLE ... SET LOCATION``; readers see either the old or the new
snapshot, never a half-written one.

``scan_jdbc`` is the JDBC form of a partitioned scan (``partitionColumn`` split into
``numPartitions`` ranges); it needs a JDBC driver on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.metrics import observed_count


def quote_ident(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    stmt = f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"
    if location:
        stmt += f" LOCATION {sql_string(location)}"
    spark.sql(stmt)


def ensure_table(spark: SparkSession, name: str, schema_ddl: str, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Create an external Parquet table if it does not exist."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({schema_ddl}) USING parquet"
              f"{parts} LOCATION {sql_string(location)}")


def load_table(df: DataFrame, name: str, location: str, mode: str = "overwrite",
               range_column: str | None = None, num_ranges: int | None = None) -> int:
    """Create the table if absent and load ``df`` into it; returns the rows loaded.

    ``mode`` is ``overwrite`` (default: loading twice gives the same table) or
    ``append``. With ``range_column`` each file is sorted on it, so a scan filtered on
    that column skips files and row groups by their min/max statistics; when the input
    is already clustered on it (line ids follow landing order) that costs no shuffle.
    ``num_ranges`` forces a range repartition into that many files first.
    """
    spark = df.sparkSession
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database)
    ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    ensure_table(spark, name, ddl, location)
    if range_column:
        if num_ranges:
            df = df.repartitionByRange(num_ranges, range_column)
        df = df.sortWithinPartitions(range_column)
    counter = Observation(f"load_{uuid.uuid4().hex[:8]}")
    observed = df.observe(counter, F.count(F.lit(1)).alias("rows"))
    observed.write.insertInto(name, overwrite=(mode == "overwrite"))
    spark.catalog.refreshTable(name)
    return observed_count(counter, "rows", df)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table, re-listing its files first so the scan sees the current data."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A JDBC table read in parallel, one query per range of ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})


def replace_table(df: DataFrame, name: str, snapshot_root: str) -> str:
    """Write ``df`` as a new snapshot and repoint table ``name`` at it in one catalog step.

    Returns the snapshot path. The old snapshot stays on disk for readers that are still
    using it.
    """
    spark = df.sparkSession
    snapshot = f"{snapshot_root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(snapshot)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {sql_string(snapshot)}")
        spark.catalog.refreshTable(name)
    else:
        database = name.split(".")[0] if "." in name else None
        if database:
            ensure_database(spark, database)
        spark.catalog.createTable(name, path=snapshot, source="parquet")
    return snapshot


def register_files(spark: SparkSession, name: str, path: str, fmt: str,
                   options: dict[str, str] | None = None, schema_ddl: str | None = None) -> None:
    """Register files as a named table without loading them (an external table).

    Queries by name read the files in place; ``scan_table`` re-lists them first.
    """
    opts = dict(options or {})
    opt_sql = ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in opts.items())
    cols = f" ({schema_ddl})" if schema_ddl else ""
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(name)}")
    spark.sql(f"CREATE TABLE {quote_ident(name)}{cols} USING {fmt}"
              f"{' OPTIONS (' + opt_sql + ')' if opt_sql else ''} LOCATION {sql_string(path)}")


def store_bucketed(df: DataFrame, name: str, location: str, column: str, buckets: int) -> DataFrame:
    """Store ``df`` as table ``name``, dealt into ``buckets`` by ``column`` and sorted on it.

    Joins and aggregates of such tables on that column need no shuffle if they have equally
    many buckets. Returns the table.
    """
    if "." in name:
        ensure_database(df.sparkSession, name.split(".")[0])
    # One task for each bucket, so that a bucket is one file.
    (df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
     .option("path", location).mode("overwrite").format("parquet").saveAsTable(name))
    return df.sparkSession.table(name)
