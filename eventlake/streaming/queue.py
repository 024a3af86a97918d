"""Draining the work queue as a stream, with retries carried between micro-batches.

Each micro-batch takes the newly arrived messages plus the previous batch's retry rows
and gives every pending message its next delivery attempt, as recorded in the delivery
log. An ``ok`` makes it done; an error makes it a retry row with its attempt count, or
dead at the third failure; a message with no further attempt in the log is left
waiting (never received) or retrying. Retry rows are data, not Spark task retries.

Outputs go to ``batch_id=<n>/kind=<kind>`` folders written with overwrite, so a batch that is
replayed after a crash (outputs written, checkpoint not yet committed) rewrites the same
folders. A restarted query reads the retry rows of its last committed batch from
storage. When no new message arrives, ``finish_retries`` runs further passes over the
last retry rows until none is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from eventlake.operators.queue import DEAD, DONE, MAX_RECEIVES, RETRYING, WAITING

MESSAGE_SCHEMA = ("message_id string, queue_name string, body string, "
                  "attributes array<struct<name:string,data_type:string,string_value:string>>, "
                  "sent_at timestamp")
PENDING_COLUMNS = ["message_id", "body", "sent_at", "attempts"]
OUTCOME_SCHEMA = ("message_id string, body string, sent_at timestamp, attempts int, "
                  "finished_at timestamp, reason string, state string, batch_id bigint, kind string")
EMPTY_PENDING = "message_id string, body string, sent_at timestamp, attempts int"


def inbox_stream(spark: SparkSession, inbox_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.schema(MESSAGE_SCHEMA)
            .parquet(inbox_dir))


def _outcomes(spark: SparkSession, out_root: str) -> DataFrame | None:
    try:
        return spark.read.schema(OUTCOME_SCHEMA).parquet(out_root)
    except AnalysisException:
        return None


def _retries_before(spark: SparkSession, out_root: str, batch_id: int) -> DataFrame:
    """Retry rows that the batch before ``batch_id`` wrote; no other outcomes are listed.

    Every batch takes up all retries there are, so earlier ones have none left.
    """
    try:
        retries = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out_root.rstrip('/')}/batch_id={batch_id - 1}/kind=retry")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], EMPTY_PENDING)
    return retries.select(*PENDING_COLUMNS)


def process_pending(pending: DataFrame, log: DataFrame, out_root: str, batch_id: int,
                    max_receives: int = MAX_RECEIVES) -> None:
    """Give each pending message its next attempt from ``log`` and write the outcomes.

    ``log`` holds each message's first attempts with ``_rank`` from 1. All outcomes of
    the batch are written in one job to ``batch_id=<n>``, split into ``kind`` folders:
    ``done``, ``dead``, ``retry`` (will take another attempt) and ``stalled`` (waiting,
    or retrying with no further attempt in the log).
    """
    nxt = log.select("message_id", F.col("_rank").alias("_next"), "outcome", "received_at", "error_text")
    step = (pending.withColumn("_next", F.col("attempts") + 1)
            .join(nxt, ["message_id", "_next"], "left"))
    attempted = F.col("outcome").isNotNull()
    state = (F.when(~attempted, F.when(F.col("attempts") == 0, F.lit(WAITING)).otherwise(F.lit(RETRYING)))
             .when(F.col("outcome") == "ok", F.lit(DONE))
             .when(F.col("_next") >= max_receives, F.lit(DEAD))
             .otherwise(F.lit(RETRYING)))
    kind = (F.when(~attempted, F.lit("stalled"))
            .when(F.col("outcome") == "ok", F.lit("done"))
            .when(F.col("_next") >= max_receives, F.lit("dead"))
            .otherwise(F.lit("retry")))
    (step.select(
        "message_id", "body", "sent_at",
        F.when(attempted, F.col("_next")).otherwise(F.col("attempts")).cast("int").alias("attempts"),
        F.when(attempted & ((F.col("outcome") == "ok") | (F.col("_next") >= max_receives)),
               F.col("received_at")).alias("finished_at"),
        F.when(attempted & (F.col("outcome") != "ok"), F.col("error_text")).alias("reason"),
        state.alias("state"), kind.alias("kind"))
     .write.mode("overwrite").partitionBy("kind").parquet(f"{out_root.rstrip('/')}/batch_id={batch_id}"))


def drain_stream(messages: DataFrame, log: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Start a stream that drains newly arrived messages, carrying retries between batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select("message_id", "body", "sent_at", F.lit(0).alias("attempts"))
        pending = fresh.unionByName(_retries_before(spark, out_root, batch_id))
        process_pending(pending, log, out_root, batch_id)

    return (messages.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def finish_retries(spark: SparkSession, log: DataFrame, out_root: str, first_pass_id: int) -> int:
    """Run batch passes over the last retry rows until none remain; returns the last id used.

    This ends: every pass adds a receive to each message, and no message has more than
    the allowed number.
    """
    batch_id = first_pass_id
    while True:
        pending = _retries_before(spark, out_root, batch_id)
        if pending.limit(1).count() == 0:
            return batch_id - 1
        process_pending(pending, log, out_root, batch_id)
        batch_id += 1


def last_batch_id(spark: SparkSession, out_root: str) -> int | None:
    outcomes = _outcomes(spark, out_root)
    return None if outcomes is None else outcomes.agg(F.max("batch_id")).collect()[0][0]


def final_states(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per message: its terminal outcome over all batches (done, dead, or stalled
    as waiting/retrying)."""
    outcomes = _outcomes(spark, out_root)
    if outcomes is None:
        return spark.createDataFrame([], "message_id string, state string, attempts int, finished_at timestamp")
    latest = (outcomes.where(F.col("kind") != "retry")
              .groupBy("message_id")
              .agg(F.max(F.struct("batch_id", "state", "attempts", "finished_at")).alias("_s")))
    return latest.select("message_id", F.col("_s.state").alias("state"),
                         F.col("_s.attempts").cast("int").alias("attempts"),
                         F.col("_s.finished_at").alias("finished_at"))
