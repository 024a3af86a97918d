"""Session settings and shared working folders.

Jobs that write take their output root from the caller. The convenience wrappers that
run a job end to end write below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; when a local session has
none, one is created in a fresh temporary folder and registered as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a production session should carry. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (one user may hold a third of all
# rows) and switches to a broadcast join only after measuring the real size of a side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
}


#: Shuffled bytes for one task that writes a table. Lines and events compress well in a shuffle
#: and are slow to write: these are some hundred thousand rows.
WRITE_BYTES = 4 << 20


@contextmanager
def parallel_writes(spark: SparkSession) -> Iterator[None]:
    """Rebalanced writes started inside use a task for each ``WRITE_BYTES``.

    With the session's own size, which suits reading tasks, a single task would write a whole
    day. The setting is restored afterwards.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(WRITE_BYTES))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def build_session(master: str | None = None, app_name: str = "eventlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job outputs.

    Uses the session's checkpoint folder. A local session without one gets a temporary
    folder; on a cluster the setting is required, as executors can't share a local disk.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="eventlake-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of job ``name``."""
    return f"{shared_root(spark)}/eventlake-runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, table: str) -> str:
    """Path of a source table stored as ``<dir>/<table>.parquet``."""
    return f"{sf_dir.rstrip('/')}/{table}.parquet"
