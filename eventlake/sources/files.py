"""File sources and sinks: Parquet tables, JSON lines, JSON arrays and CSV.

* JSON lines are read as text and validated by ``eventlake.functions.json_lines``;
  Spark's own JSON reader is used only for schema inference (``scan_json``).
* JSON arrays are written one array per shard, so no task ever holds the whole
  dataset; objects are written from their original text, which keeps unknown keys.
* CSV is written with a header and read back with type inference when asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: The most text that one JSON array file should hold.
ARRAY_BYTES = 64 << 20
LINE_COLUMNS = ["line_id", "source_file", "line_no", "line", "landed_at"]


class MissingInputError(FileNotFoundError):
    """Raised when a required input path does not exist."""


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that has fewer splits than the cluster has cores.

    A small table stored as one file with one row group scans as a single task; spreading
    it round-robin lets every core parse. Large inputs already have many splits and are
    returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A Parquet table; ``columns`` prunes the scan to what the job needs."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw lines: ``line_id, source_file, line_no, line, landed_at``.

    Parsing is the costly step, so a small input is spread over all cores first.
    """
    return spread_small_input(read_table(spark, path, LINE_COLUMNS))


def write_lines_as_jsonl(lines: DataFrame, path: str, text_col: str = "line") -> None:
    """Write raw lines untouched as text files (blank and malformed lines included)."""
    lines.select(F.col(text_col).alias("value")).write.mode("overwrite").text(path)


def read_jsonl_text(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines files read as text, one row per line, with the file each came from.

    ``line_id`` is a unique id per line (not dense); line numbers are not recoverable
    from a split text scan and are left null.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("source_file"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line"),
                    F.col("_metadata.file_modification_time").alias("landed_at")))


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with schema inference: columns are the union of all keys found.

    Columns keep their inferred order; lines that do not parse land in ``_corrupt_record``.
    Keys that differ only by case are different keys: the later ones get a number after
    their name, so that each column can be named. Blank lines are skipped.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}
    # Only a session that heeds case can infer both of two such keys.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    schema = exact.read.options(**options).json(path).schema
    names, taken = [], {name.lower() for name in schema.names}
    for i, name in enumerate(schema.names):
        unique, number = name, 2
        if name.lower() in (n.lower() for n in schema.names[:i]):
            while (unique := f"{name}_{number}").lower() in taken:
                number += 1
            taken.add(unique.lower())
        names.append(unique)
    parsed = spark.read.text(path).where(F.trim("value") != "").select(F.from_json("value", schema, options).alias("line"))
    return parsed.select(F.inline(F.array("line"))).toDF(*names)


def write_json_array(objects: DataFrame, path: str, text_col: str = "raw",
                     max_bytes: int = ARRAY_BYTES, shard_key: str = "line_id") -> None:
    """Write JSON objects as files that each hold one JSON array.

    Objects are spread by a hash of ``shard_key`` over as many arrays as keep each near
    half of ``max_bytes``, at least one for each core, so an array fits in one value and
    one task whatever the size or compression of the input. Each array is written to its own ``shard=<k>`` folder, one file per
    array, whatever the shuffle coalesces. Arrays are built from the objects' original
    text, keeping unknown keys. When there are no objects a single ``[]`` file is written.
    """
    spark = objects.sparkSession
    size = objects.agg(F.sum(F.octet_length(text_col) + 1)).first()[0] or 0
    n = max(-(-2 * size // max_bytes), spark.sparkContext.defaultParallelism)
    arrays = (objects
              .withColumn("shard", F.pmod(F.xxhash64(F.col(shard_key)), F.lit(n)))
              .groupBy("shard")
              .agg(F.concat(F.lit("["), F.concat_ws(",", F.collect_list(text_col)), F.lit("]"))
                   .alias("value")))
    arrays.write.mode("overwrite").partitionBy("shard").text(path)
    if spark.read.text(path).limit(1).count() == 0:
        spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Elements of JSON array files (found recursively), one row each, as JSON text in
    column ``obj``."""
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    return files.select(F.explode(F.from_json("value", "array<string>")).alias("obj"))


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a query result as CSV with a header row, overwriting.

    A small report is written as one file (``single_file``); large results should keep
    their partitioning.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').csv(path))


def scan_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
             header: bool = True, multi_line: bool = False) -> DataFrame:
    """CSV with a header; types are inferred unless ``schema`` is given.

    ``multi_line`` reads values that hold line breaks; such a file is read by one task.

    Fails with ``MissingInputError`` naming the path when it does not exist.
    """
    reader = (spark.read.option("header", str(header).lower()).option("sep", sep)
              .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").option("multiLine", str(multi_line).lower()))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    try:
        return reader.csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input not found: {path}") from exc
        raise
