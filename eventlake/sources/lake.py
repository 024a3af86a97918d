"""Lake zones and object listings.

A lake has three zones: ``raw`` (lines exactly as they landed), ``processed`` (validated,
typed events and extracts) and ``curated`` (aggregates). Each zone is one root URI, so
both layouts work: prefixes of one bucket (``s3a://lake/raw``) or a bucket per zone
(``s3a://lake-raw``).
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventlake.metrics import observed_count

log = logging.getLogger(__name__)

ZONES = ("raw", "processed", "curated")


@dataclass(frozen=True)
class LakeZones:
    """Root URIs of the three zones."""
    raw: str
    processed: str
    curated: str

    @classmethod
    def under_prefix(cls, root: str) -> "LakeZones":
        """Zones as prefixes of one root: ``<root>/raw``, ``<root>/processed``, ``<root>/curated``."""
        r = root.rstrip("/")
        return cls(f"{r}/raw", f"{r}/processed", f"{r}/curated")

    @classmethod
    def per_bucket(cls, scheme_and_prefix: str) -> "LakeZones":
        """One bucket per zone: ``<prefix>-raw``, ``<prefix>-processed``, ``<prefix>-curated``."""
        p = scheme_and_prefix.rstrip("/")
        return cls(f"{p}-raw", f"{p}-processed", f"{p}-curated")

    def root(self, zone: str) -> str:
        return getattr(self, zone)

    def path(self, zone: str, dataset: str) -> str:
        return f"{self.root(zone).rstrip('/')}/{dataset}"


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` can be read as ``fmt`` (the reader's own listing decides)."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def publish(df: DataFrame, zones: LakeZones, zone: str, dataset: str, fmt: str = "parquet",
            partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> int:
    """Write ``df`` to ``zone/dataset`` (overwriting) and return the rows written,
    counted during the write."""
    counter = Observation(f"publish_{zone}_{dataset}_{uuid.uuid4().hex[:8]}")
    observed = df.observe(counter, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(zones.path(zone, dataset))
    return observed_count(counter, "rows", df)


def inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Data files under ``root``: path and size in bytes, without reading their content.

    Spark's listing skips names starting with ``_`` or ``.`` (markers, checksums).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(F.col("path"), F.col("length").alias("size_bytes"),
                                    F.col("modificationTime").alias("last_modified"))
