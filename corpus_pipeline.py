"""Raw documents to token ids: grade, drop near copies, cut repeated passages, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last returns their token ids instead of their texts. Every row
is a document of its own, also if it shares its ``doc_id`` with others or has none: equal
rows are near copies, of which one stays, and rows that differ in their text all take part.
Further columns are kept; names that begin with ``_corpus_`` are reserved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import jobs
from eventlake.llm.graded_quality import fit_grades, grade_texts
from eventlake.llm.mixing import mix_sources
from eventlake.llm.parity_join import similar_documents
from eventlake.llm.suffix_dedup import without_repeated_bytes
from eventlake.llm.word_bpe import encode_texts
from eventlake.operators.sequence import with_sequence
from eventlake.session import new_run_dir, table_path

#: Passages shorter than this are common phrases, not copies.
PASSAGE_BYTES = 150


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_corpus_row`` that no two rows share, in the order of ``doc_id``, null last."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_corpus_row", F.col("doc_id"))
    return with_sequence(docs, [], [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")], name="_corpus_row")


def by_row(rows: DataFrame) -> DataFrame:
    """The rows with their ``_corpus_row`` as ``doc_id``, for operators that tell documents apart by that."""
    return rows.drop("doc_id").withColumnRenamed("_corpus_row", "doc_id")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose chance of the top grade is at least one half."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    rows = with_row_ids(docs)
    graded = grade_texts(by_row(rows), fit_grades(jobs.rated_documents(docs, labels), jobs.GRADES))
    good = graded.filter("p_top >= 0.5").select(F.col("doc_id").alias("_corpus_row"))
    return rows.join(good, "_corpus_row", "left_semi").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group that shares four fifths of its five-word shingles."""
    rows = with_row_ids(docs)
    groups = similar_documents(by_row(rows), shingle_words=5, percent=80)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_corpus_row"))
    return rows.join(first, "_corpus_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; those with nothing left go."""
    rows = with_row_ids(docs)
    kept = without_repeated_bytes(by_row(rows), PASSAGE_BYTES, whole_characters=True).filter("n_removed < n_bytes OR n_bytes = 0")
    text = F.decode("kept", "UTF-8")
    cut = kept.select(F.col("doc_id").alias("_corpus_row"), text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    return (rows.drop("text", "n_chars").join(cut, "_corpus_row")
            .select(*docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    rows = with_row_ids(docs)
    mixed = mix_sources(by_row(rows), jobs.SOURCE_WEIGHTS, budget=1.5, max_repeats=2).filter("repeats > 0")
    return (rows.join(mixed.select(F.col("doc_id").alias("_corpus_row"), F.col("repeats").alias("_corpus_repeats")), "_corpus_row")
            .withColumn("_corpus_repeats", F.explode(F.sequence(F.lit(1), F.col("_corpus_repeats").cast("int"))))
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_texts(docs, jobs.vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_by_weight),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
