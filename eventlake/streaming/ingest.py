"""Streaming jobs over arriving raw lines (Structured Streaming).

Landed lines arrive as new Parquet files in a landing folder (``line_id, source_file,
line_no, line, landed_at``). Every job keeps a checkpoint, so a stopped query resumes
after its last committed micro-batch; ``trigger(availableNow=True)`` processes what has
arrived, in several micro-batches, and stops.

Exactly-once output comes either from the file sink (whose commit log lists only the
files of committed batches) or, for ``foreachBatch`` sinks, from writing each batch to
its own ``batch_id=<n>`` folder with overwrite, so a replayed batch replaces itself.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from eventlake.functions.json_lines import VALID
from eventlake.operators.events import EVENT_COLUMNS, parse_lines, valid_events
from eventlake.plans import curated
from eventlake.plans.event_jobs import INGEST_SCHEMA, ingest_events

LINE_SCHEMA = "line_id bigint, source_file string, line_no bigint, line string, landed_at timestamp"
PROCESSED_COLUMNS = ["line_id", *EVENT_COLUMNS, "event_date", "source_file", "raw"]
STREAMED_SCHEMA = INGEST_SCHEMA + ", batch_id bigint"


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream; ``max_files_per_trigger`` bounds the new files per micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.schema(LINE_SCHEMA)
            .parquet(landing_dir))


def run_available(query: StreamingQuery | list[StreamingQuery]):
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in (query if isinstance(query, list) else [query]):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
    return query


def raw_ingest(lines: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Parse arriving lines into the processed events table and its quarantine.

    Each micro-batch is parsed once and written to its own ``batch_id=<n>`` folder (split
    by ``kind`` and ``event_date`` as in the batch ingest); a replayed batch overwrites
    its folder, so no line is written twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_events(batch, f"{table_root.rstrip('/')}/batch_id={batch_id}", load="batch")

    return (lines.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    """The processed events written by ``raw_ingest`` over all committed batches."""
    return (spark.read.schema(STREAMED_SCHEMA).parquet(table_root)
            .where(F.col("kind") == "events").select(*PROCESSED_COLUMNS))


def signup_sink(lines: DataFrame, sink_path: str, checkpoint: str,
                event: str = "signup") -> StreamingQuery:
    """Signups from arriving lines into a Parquet file sink (exactly once)."""
    parsed = parse_lines(lines).where((F.col("status") == VALID) & (F.col("event") == event))
    return (parsed.select("line_id", *EVENT_COLUMNS, "raw")
            .writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streaming queries with ``n`` state partitions.

    A stateful query takes its number of state partitions from the session's shuffle
    partitions when it first starts and keeps it in its checkpoint for good, so size it
    for the stream (a few per core for small streams, many for large ones). The session
    setting is restored as soon as the queries have started.
    """
    if not n:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest ``batch_id=<n>`` version of a small table (older than ``before`` if given)."""
    try:
        versions = spark.read.parquet(root)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    newest = versions.agg(F.max("batch_id")).collect()[0][0]
    if newest is None:
        return None
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def merge_changed(root: str, key: str):
    """A ``foreachBatch`` function that merges the changed rows of a small keyed table
    into a new ``batch_id=<n>`` version (null keys match each other). A replayed batch
    rebuilds the same version from the one before it."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = latest_version(spark, root, before=batch_id)
        merged = batch
        if prev is not None:
            kept = prev.join(batch.select(F.col(key).alias("_k")), F.col(key).eqNullSafe(F.col("_k")), "left_anti")
            merged = kept.unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")

    return merge


def event_activity(lines: DataFrame, table_root: str, checkpoint_root: str,
                   num_state_partitions: int | None = None) -> list[StreamingQuery]:
    """Per-event-type counts and exact distinct users, maintained over arriving lines.

    Two update-mode queries: one counts rows per event, the other deduplicates
    (event, user) pairs in the state store and counts them per event. Each micro-batch
    emits only the event rows that changed, which are merged into a small versioned
    table; state grows with distinct pairs, output per batch with what changed.
    """
    valid = parse_lines(lines).where(F.col("status") == VALID).select("event", "user_id")
    counts = valid.groupBy("event").agg(F.count(F.lit(1)).alias("n_events"))
    users = (valid.dropDuplicates(["event", "user_id"])
             .groupBy("event").agg(F.count("user_id").alias("n_users")))
    root = table_root.rstrip("/")
    with state_partitions(lines.sparkSession, num_state_partitions):
        return [
            (table.writeStream.outputMode("update").foreachBatch(merge_changed(f"{root}/{name}", "event"))
             .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
             .trigger(availableNow=True).start())
            for name, table in (("n_events", counts), ("n_users", users))
        ]


def read_event_activity(spark: SparkSession, table_root: str) -> DataFrame:
    """The current event activity table maintained by ``event_activity``."""
    root = table_root.rstrip("/")
    counts = latest_version(spark, f"{root}/n_events")
    users = latest_version(spark, f"{root}/n_users")
    if counts is None or users is None:
        return spark.createDataFrame([], "event string, n_events bigint, n_users bigint")
    users = users.select(F.col("event").alias("_e"), "n_users")
    return (counts.join(users, F.col("event").eqNullSafe(F.col("_e")), "left")
            .select("event", "n_events", F.coalesce("n_users", F.lit(0)).alias("n_users")))


def sales_by_country(lines: DataFrame, table_root: str, checkpoint: str, buckets: int = curated.BUCKETS) -> StreamingQuery:
    """Sales by country over arriving lines, where a signup may arrive after purchases.

    Each batch adds to the curated sales as a landing day does: it looks at its own lines and
    the summaries of their users, so a late purchase adds to its buyer's country and an earlier
    signup moves all of the buyer's purchases. A replayed batch replaces itself. Read the
    result with ``curated.read_sales_by_country``.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        curated.apply_landing_day(valid_events(batch), str(batch_id), table_root, buckets, reruns=False)

    return (lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
