"""Analytics over a listing of lake objects (bucket, key, size, modification time).

A listing may repeat rows; an object is a distinct (bucket, key). The zone of an object
is the bucket's suffix for per-zone buckets (``events-lake-raw``) and the first key
segment for a single bucket with zone prefixes (``raw/...``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json_lines import utc_date

DAY_MICROS = 86_400_000_000


def zone_of(bucket: Column, key: Column, bucket_prefix: str = "events-lake-") -> Column:
    """Zone from a per-zone bucket name, else the key's first path segment."""
    return F.when(bucket.startswith(bucket_prefix),
                  F.substring(bucket, len(bucket_prefix) + 1, 1 << 20)) \
        .otherwise(F.substring_index(key, "/", 1))


def distinct_objects(listing: DataFrame) -> DataFrame:
    """One row per (bucket, object_key); repeated listing rows collapse."""
    return (listing.groupBy("bucket", "object_key")
            .agg(F.max(F.struct("last_modified", "size_bytes")).alias("_o"))
            .select("bucket", "object_key", F.col("_o.size_bytes").alias("size_bytes"),
                    F.col("_o.last_modified").alias("last_modified")))


def lake_inventory(listing: DataFrame, bucket_prefix: str = "events-lake-") -> DataFrame:
    objects = distinct_objects(listing)
    return objects.select("bucket", "object_key",
                          zone_of(F.col("bucket"), F.col("object_key"), bucket_prefix).alias("zone"),
                          "size_bytes", "last_modified")


def zone_summary(listing: DataFrame, bucket_prefix: str = "events-lake-") -> DataFrame:
    """Per zone: objects, empty objects and total bytes; both layouts add into one row."""
    return (lake_inventory(listing, bucket_prefix)
            .groupBy("zone")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


def cleanup_candidates(listing: DataFrame, as_of: Column, min_age_s: int = 86_400) -> DataFrame:
    """Leftover staging objects older than ``min_age_s`` at ``as_of``: keys with a
    ``_temporary`` path segment or a file name ending in ``.crc``."""
    key = F.col("object_key")
    file_name = F.substring_index(key, "/", -1)
    staged = (F.array_contains(F.split(key, "/"), "_temporary") | file_name.endswith(".crc"))
    cutoff_us = F.unix_micros(as_of) - F.lit(min_age_s * 1_000_000)
    return (distinct_objects(listing)
            .where(staged & (F.unix_micros("last_modified") < cutoff_us))
            .select("bucket", "object_key", "size_bytes", "last_modified"))


def zone_growth(listing: DataFrame, bucket_prefix: str = "events-lake-") -> DataFrame:
    """Per zone and UTC day of last modification: objects and bytes written that day."""
    return (lake_inventory(listing, bucket_prefix)
            .groupBy("zone", utc_date(F.col("last_modified")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))
