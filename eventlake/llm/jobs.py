"""The training-data jobs over a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.collocations import collocations
from eventlake.llm.components import saved
from eventlake.llm.cover_search import top_products
from eventlake.llm.frequency_filter import fit_pairs, score_texts
from eventlake.llm.graded_quality import drawn_ratings, fit_grades, grade_texts
from eventlake.llm.host_reputation import judge_urls
from eventlake.llm.mixing import mix_sources
from eventlake.llm.parity_join import similar_documents
from eventlake.llm.repeated_lines import without_repeated_units
from eventlake.llm.sign_hashing import similar_vectors
from eventlake.llm.slot_sharding import assign_shards
from eventlake.llm.suffix_dedup import without_repeated_bytes
from eventlake.llm.word_bpe import token_digests
from eventlake.session import new_run_dir, table_path

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Grades of a rated document: 0 toxic, 1 low quality, 2 good.
GRADES = 3
SOURCE_WEIGHTS = [3, 1, 2]


def vocabulary_file() -> str:
    """The word-based vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, grade`` of the rated documents that a model is fitted to.

    They are drawn by id before any text is read. Their number has a fixed bound, so they are
    broadcast to the texts and no text is shuffled.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = labels.select("doc_id", grade.alias("grade")).join(docs.select("doc_id"), "doc_id", "left_semi")
    drawn = saved(drawn_ratings(rated)).select("doc_id", "grade")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines and sentences that stand earlier, with the offsets of what went.

    Every line that has a word is judged, however short it is. Sentences within a line are
    judged from 40 bytes on, some seven words; shorter ones are often phrases in common use.
    """
    return without_repeated_units(_table(spark, data_dir, "documents"), min_words=1, sentence_bytes=40)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page: by rule, else by its host's reputation.

    A page's outcome is the rating of the document with its number: good if it is neither
    toxic nor of low quality.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return judge_urls(pages, pages.join(labels, "page_id").select("url", "good"), URL_RULES)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of the top grade, and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    model = fit_grades(rated_documents(docs, _table(spark, data_dir, "labels")), GRADES)
    return grade_texts(docs, model).withColumn("kept", F.col("p_top") >= 0.5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    return token_digests(_table(spark, data_dir, "documents"), vocabulary_file())


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them, drawn by a hash of the id, isn't learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = fit_pairs(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every twentieth vector id."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: _floor(64 * x.cast("double"))).alias("embedding"))
    return top_products(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def _floor(x):
    """Rounded down, still a double; what isn't finite stays as it is."""
    return F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document: sources weigh 3, 1, 2 and share 150 % of all words."""
    mixed = mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, budget=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.98 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"), cosine=0.98)


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without 50-byte strings that an earlier document has, as a digest."""
    return without_repeated_bytes(_table(spark, data_dir, "documents"), min_bytes=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards that hold nearly equal bytes."""
    placed = assign_shards(_table(spark, data_dir, "documents"), 40, f"{new_run_dir(spark, 'shards')}/slot_map")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together best."""
    return collocations(_table(spark, data_dir, "documents"), min_count=30, top=2000, covered_percent=80)
