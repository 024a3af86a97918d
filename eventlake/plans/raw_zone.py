"""Compaction of the raw zone: each folder's many small files become few large ones.

Lines keep their text, their order and where they came from. Where a line goes follows from
the bytes before it in its folder: a file takes the lines that start in one window of half the
largest file size, and a line that would reach past the file's size gets a file of its own.

New files are written beside the old ones. An entry in the zone's commit log then makes them
the folder's files, all at once; a job that breaks off before that changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.operators.sequence import with_running_total
from eventlake.plans.event_jobs import lines_of
from eventlake.session import new_run_dir
from eventlake.sources.commits import CommitLog
from eventlake.sources.files import LINE_COLUMNS

FILE_BYTES = 128 << 20
STORED_SCHEMA = "line_id bigint, source_file string, line_no bigint, line string, landed_at timestamp, folder string, place string, file string"


def folder_of(source_file: F.Column) -> F.Column:
    """A path up to its last slash; empty if it has none."""
    return F.regexp_replace(source_file, "/?[^/]*$", "")


def file_layout(lines: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """``line_id, folder, file, position`` of every line in the compacted zone.

    ``line_id`` must be unique. No file holds more than ``file_bytes`` of text and line ends,
    unless it holds a single line, and a folder has at most one more than it has halves of that.
    """
    half = file_bytes // 2
    sized = lines.select("line_id", "source_file", "line_no", folder_of(F.col("source_file")).alias("folder"),
                         (F.octet_length("line") + 1).cast("long").alias("size"))
    placed = with_running_total(sized, ["folder"], ["source_file", "line_no", "line_id"], "size", "start")
    window = F.floor(F.col("start") / half)
    alone = F.col("start") + F.col("size") > window * half + file_bytes
    in_file = Window.partitionBy("folder", "file").orderBy("start")
    return (placed.withColumn("file", 2 * window + alone.cast("long"))
            .select("line_id", "folder", "file", F.row_number().over(in_file).cast("long").alias("position")))


def compact(lines: DataFrame, zone: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``lines`` as the new files of their folders in ``zone``; returns the report.

    ``folder, files_before, files_after, n_bytes``: the report counts the files that the lines
    came from and those written. Folders that ``lines`` doesn't touch keep their files. Old
    files stay on disk for jobs that still read them.
    """
    spark, root = lines.sparkSession, zone.rstrip("/")
    run = f"files/{uuid.uuid4().hex}"
    file_layout(lines, file_bytes).write.parquet(f"{root}/{run}/layout")
    layout = spark.read.parquet(f"{root}/{run}/layout")
    # A row for each new file. Each file gets a task of its own, so no task sorts more than one.
    files = layout.select("folder", "file").distinct().withColumn("task", F.row_number().over(Window.orderBy("folder", "file")) - 1)
    n_files = files.count()
    # Paths sort as text and have no empty parts. Rows are sorted by the columns that name
    # their file, so the writer leaves them in that order.
    (lines.select(*LINE_COLUMNS).join(layout.join(F.broadcast(files), ["folder", "file"]), "line_id")
     .withColumn("place", F.concat("folder", F.lit("/"))).withColumn("file", F.lpad(F.col("file").cast("string"), 15, "0"))
     .repartitionById(max(1, n_files), F.col("task")).drop("task").sortWithinPartitions("place", "file", "position").drop("position")
     .write.partitionBy("place", "file").parquet(f"{root}/{run}/lines"))
    before = lines.groupBy(folder_of(F.col("source_file")).alias("folder")).agg(
        F.count_distinct("source_file").alias("files_before"), F.sum(F.octet_length("line") + 1).cast("long").alias("n_bytes"))
    after = layout.groupBy("folder").agg(F.count_distinct("file").alias("files_after"))
    before.join(after, "folder").select("folder", "files_before", "files_after", "n_bytes").write.parquet(f"{root}/{run}/report")
    report = spark.read.parquet(f"{root}/{run}/report")
    # A zone has few folders, one a day.
    folders = {row.folder: run for row in report.select("folder").collect()}
    CommitLog(spark, f"{root}/log").append(lambda last: {"folders": {**(last or {"folders": {}})["folders"], **folders}})
    return report


def read_zone(spark: SparkSession, zone: str) -> DataFrame:
    """The zone's lines with ``folder``, the ``target_file`` they are in and their ``position`` in it, from 1."""
    root = zone.rstrip("/")
    folders = (CommitLog(spark, f"{root}/log").last() or {"folders": {}})["folders"]
    columns = [*LINE_COLUMNS, "folder", F.col("_metadata.file_path").alias("target_file"), (F.col("_metadata.row_index") + 1).alias("position")]
    found = spark.createDataFrame([], STORED_SCHEMA).select(*LINE_COLUMNS, "folder", F.lit("").alias("target_file"), F.lit(0).cast("long").alias("position"))
    for run in sorted(set(folders.values())):
        own = [f"{folder}/" for folder, of in folders.items() if of == run]
        stored = spark.read.schema(STORED_SCHEMA).parquet(f"{root}/{run}/lines").where(F.col("place").isin(own)).select(*columns)
        found = found.union(stored)
    return found


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its place in the compacted raw zone."""
    zone = f"{new_run_dir(spark, 'raw_zone_compaction')}/raw"
    compact(lines_of(spark, data_dir), zone)
    return read_zone(spark, zone).select("line_id", "line", "folder", "target_file", "position")
