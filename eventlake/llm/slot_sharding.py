"""Sharding through fixed virtual slots and a stored slot map.

Records hash into a fixed number of slots, far more than there are shards. Bytes are summed
per slot, and a map that is stored in versions says which shard holds which slot. Balancing
edits that map: slots that a shard can keep stay, the others go, largest first, to the shard
that has least. Records never decide anything by themselves, so the plan looks at one row for
each slot however large the data is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from eventlake.llm.components import saved

SLOTS = 8192
#: What a record takes in a shard besides its text.
RECORD_BYTES = 16


def virtual_slot(*columns: Column | str, slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of the given columns, the same for every number of shards."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def read_map(spark: SparkSession, map_path: str, version: int | None = None) -> DataFrame | None:
    """``virtual_slot, shard, version`` of the newest stored map, or of ``version``; None if there is none."""
    try:
        maps = spark.read.parquet(map_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.filter(F.col("version") == version)


def balanced_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS,
                 slack: float = 0.01) -> DataFrame:
    """``virtual_slot, shard`` for every slot, so that shards hold nearly equal bytes.

    ``sizes`` has ``virtual_slot, bytes``. While every shard is within ``slack`` of the mean,
    ``current`` stays as it is. Otherwise shards above the mean give up their smallest slots.
    Without ``current`` all slots are free. The work is bounded by ``slots`` rows.
    """
    spark = sizes.sparkSession
    every = (spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot")).join(sizes, "virtual_slot", "left")
             # All empty slots together weigh one byte, so that they spread as well.
             .select("virtual_slot", (F.coalesce("bytes", F.lit(0)) + F.lit(1.0 / slots)).alias("bytes")))
    if current is None:
        kept = every.withColumn("home", F.lit(None).cast("int"))
    else:
        mapped = every.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
        loads = (spark.range(shards).select(F.col("id").cast("int").alias("shard"))
                 .join(mapped.groupBy("shard").agg(F.sum("bytes").alias("load")), "shard", "left"))
        least, most = loads.agg(F.min(F.coalesce("load", F.lit(0))), F.max("load")).first()
        share = every.agg(F.sum("bytes")).first()[0] / shards
        even = (1 - slack) * share <= least and most <= (1 + slack) * share
        held = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
        stays = (F.col("shard") < shards) & (F.lit(even) | (F.sum("bytes").over(held) <= share))
        kept = mapped.select("virtual_slot", "bytes", F.when(stays, F.col("shard")).alias("home"))

    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s["home"] == shard), F.lit(0.0), lambda total, s: total + s["bytes"]))
    free = F.array_sort(F.transform(F.filter("slots", lambda s: s["home"].isNull()), lambda s: F.struct(
        (-s["bytes"]).alias("less"), s["virtual_slot"].alias("virtual_slot"))))

    def deal(state: Column, slot: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == least, load - slot["less"]).otherwise(load)).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), least.alias("shard")))).alias("dealt"))

    start = F.struct(F.col("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("dealt"))
    settled = F.transform(F.filter("slots", lambda s: s["home"].isNotNull()), lambda s: F.struct(
        s["virtual_slot"].alias("virtual_slot"), s["home"].alias("shard")))
    return (kept.agg(F.collect_list(F.struct("virtual_slot", "bytes", "home")).alias("slots"))
            .select("slots", loads.alias("loads"), free.alias("free"))
            .select(F.inline(F.concat(settled, F.aggregate("free", start, deal, lambda state: state["dealt"])))))


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row; a null text has no bytes.

    The slot depends on id and text, so only equal rows are bound to share one.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), virtual_slot("doc_id", text, slots=slots).alias("virtual_slot"))


def balance(records: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Store a new version of the map that suits ``records (virtual_slot, size)``; returns it.

    The first version deals out all slots, later ones move as few bytes as they can. ``slots``
    must stay what it was for the first version.
    """
    spark = records.sparkSession
    current = read_map(spark, map_path)
    version = 0 if current is None else current.agg(F.max("version")).first()[0] + 1
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    balanced_map(sizes, shards, current, slots).coalesce(1).write.mode("overwrite").parquet(f"{map_path.rstrip('/')}/version={version}")
    return read_map(spark, map_path, version)


def assign_shards(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, position`` for every row of ``docs (doc_id, text)``.

    Shards hold nearly equal bytes, as far as the largest rows allow. ``position`` counts a
    shard's rows from 0 without gaps. The map is stored, or edited, at ``map_path``. Null ids
    and texts are values like others; equal rows share a slot; an empty table gives no rows.
    """
    records = saved(measured(docs, slots))
    placed = balance(records, shards, map_path, slots).select("virtual_slot", "shard")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.join(records.groupBy("virtual_slot").agg(F.count("*").alias("rows")), "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # One row for each slot, so the broadcast has a fixed bound.
    return (records.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(starts), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("place")).alias("position")))


def write_shards(docs: DataFrame, shard_map: DataFrame, path: str, slots: int = SLOTS) -> None:
    """Write whole rows as ``record`` into one ``shard=<n>`` folder for each shard of a stored map."""
    slot = virtual_slot("doc_id", F.coalesce("text", F.lit("")), slots=slots)
    (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"), slot.alias("virtual_slot"))
     .join(F.broadcast(shard_map.select("virtual_slot", "shard")), "virtual_slot").drop("virtual_slot")
     .write.mode("overwrite").partitionBy("shard").parquet(path))
