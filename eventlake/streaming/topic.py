"""Streaming consumers of the topic.

Messages arrive as new Parquet files in the topic folder. A consumer group is a
streaming query with its own checkpoint: the checkpoint's offset log is the group's
position, so a stopped group resumes where it stopped and a new group (new checkpoint)
reads from the first message. With a Kafka source the same transforms apply to
``spark.readStream.format("kafka")`` and its own ``offset`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

MESSAGE_SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_key string, "
                  "msg_value string, published_at timestamp")


def topic_stream(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.schema(MESSAGE_SCHEMA)
            .parquet(topic_dir))


def group_checkpoint(checkpoint_root: str, group: str) -> str:
    """Each consumer group keeps its own checkpoint, hence its own position."""
    return f"{checkpoint_root.rstrip('/')}/{group}"


def copy_to_table(messages: DataFrame, sink_path: str, checkpoint_root: str,
                  group: str) -> StreamingQuery:
    """Copy every message once into a Parquet table (file sink: exactly once per batch)."""
    return (messages.select("msg_partition", "msg_offset", "msg_key", "msg_value", "published_at")
            .writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", group_checkpoint(checkpoint_root, group))
            .trigger(availableNow=True).start())


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """The same topic read from Kafka (needs the Kafka connector on the classpath).

    Key and value are cast to text and the broker's partition and offset are kept, so
    the downstream transforms are unchanged.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .selectExpr("topic", "CAST(partition AS INT) AS msg_partition", "offset AS msg_offset",
                        "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS msg_value",
                        "timestamp AS published_at"))


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``msg_key``/``msg_value`` to Kafka with full acknowledgement (``acks=all``)."""
    (messages.selectExpr("msg_key AS key", "msg_value AS value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .option("topic", topic)
     .save())
