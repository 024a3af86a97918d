"""Gap-free numbering when the sorted rows fall into many small partitions."""

from pyspark.sql import functions as F

from eventlake.operators.sequence import with_sequence
from eventlake.plans.topic_jobs import publish_events


def test_wide_rows_keep_every_row_once(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("key"),
                                          F.repeat(F.lit("x"), 200).alias("wide"), F.rand(3).alias("other"))
        for keys in (["key"], []):
            got = with_sequence(rows, keys, ["id"]).groupBy(*keys).agg(
                F.count("*").alias("n"), F.countDistinct("seq").alias("d"), F.min("seq").alias("low"), F.max("seq").alias("high")).collect()
            assert sum(r["n"] for r in got) == 20_000
            assert all(r["n"] == r["d"] == r["high"] + 1 and r["low"] == 0 for r in got)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_second_publish_continues_the_offsets(spark, tmp_path):
    lines = spark.range(60).select(
        F.col("id").alias("line_id"), F.lit("f").alias("source_file"), F.col("id").alias("line_no"),
        F.format_string('{"event":"login","user_id":%d}', F.col("id") % 7).alias("line"), F.current_timestamp().alias("landed_at"))
    for _ in range(2):
        topic = publish_events(lines, str(tmp_path / "topic"), str(tmp_path / "bad"), num_partitions=3)
    got = topic.groupBy("msg_partition").agg(F.count("*").alias("n"), F.countDistinct("msg_offset").alias("d"), F.max("msg_offset").alias("high")).collect()
    assert sum(r["n"] for r in got) == 120
    assert all(r["n"] == r["d"] == r["high"] + 1 for r in got)
