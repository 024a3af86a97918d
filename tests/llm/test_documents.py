"""Document operators against plain Python on small made-up texts, odd rows included."""

import math
import os
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import brute_force
from eventlake.llm import jobs
from eventlake.llm.frequency_filter import filter_part, fit_pairs, pair_levels, score_texts
from eventlake.llm.graded_quality import fit_grades, grade_texts
from eventlake.llm.mixing import mix_sources
from eventlake.llm.packed import bitmap, deal, marked
from eventlake.llm.parity_join import BlockKeys, shingle_sets, similar_documents
from eventlake.llm.repeated_lines import repeated_units, without_repeated_units
from eventlake.llm.suffix_dedup import without_repeated_bytes
from eventlake.llm.word_bpe import WordBpe, encode_texts, token_digests

SCHEMA = "doc_id long, text string, source string, digest string, bucket int"


def made_up_texts():
    """Random words, near copies with single words changed, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(40)]
    texts = list(base)
    for text in base[:20]:
        for changes in (0, 1, 2, 4):
            copy = text.split()
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=20))
    texts += [f"{a}\n{passage}\n{b}" for a, b in zip(base[20:30], base[30:40])]
    texts += [None, None, "", " \n\t ", "é", "one", "One", "one two", "ab" * 400, "ab" * 300, "\x85 x\xa0y", "word " * 3000]
    rng.shuffle(texts)
    return [(i * 3, text) for i, text in enumerate(texts)]


DOCS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "other", 1) for i, t in DOCS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_equal_all_pairs(docs, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size, percent).collect()}
    assert got == brute_force.similar_documents(DOCS, size, percent)


@pytest.mark.parametrize("percent", [30, 50, 60, 66, 80, 90])
def test_linked_sets_of_any_size_share_a_key(percent):
    rng, keys = np.random.default_rng(6), BlockKeys(percent)
    for n in [*range(1, 60), 200, 1000]:
        large = np.unique(rng.integers(0, 1 << 63, n * 100 // percent, dtype=np.uint64))
        small = np.sort(rng.permutation(large)[:n])
        shown = [keys.of(s, np.zeros(len(s), bool)) for s in (small, large)]
        assert len(np.intersect1d(*shown)), n


@pytest.mark.parametrize("size", [20, 50])
def test_bytes_of_earlier_documents_go(docs, size):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(docs, size).collect()}
    assert got == brute_force.without_repeated_bytes(DOCS, size)


def test_whole_characters_stay(spark):
    rows = spark.createDataFrame([(1, "é" * 30 + "a"), (2, "xé" + "é" * 30)], "doc_id long, text string")
    for row in without_repeated_bytes(rows, 21, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_lines_of_earlier_documents_go(spark):
    a, b = "one two three four five", "six seven eight nine ten"
    rows = spark.createDataFrame([(2, f"{a.upper()}\nshort\n{b}"), (1, f"{a}\nshort\n{a}"), (3, None), (None, a), (4, "")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed, r.n_spans) for r in without_repeated_units(rows).collect()}
    assert got == {1: (f"{a}\nshort\n", 23, 1), 2: (f"short\n{b}", 24, 1), 3: (None, 0, 0), None: (a, 0, 0), 4: ("", 0, 0)}
    assert {(r.doc_id, r.start, r.stop, r.first_doc_id) for r in repeated_units(rows).collect()} == {(1, 30, 53, 1), (2, 0, 24, 1)}


def test_short_lines_of_earlier_documents_go(spark, out_dir):
    texts = ["Share this\n\nfirst text\nAll rights reserved.", "share  this\n\nsecond text\n日本語の文章です。", "日本語の文章です。\nAll rights reserved.\nend"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    assert {r.doc_id: r.text for r in jobs.line_dedup(spark, out_dir).collect()} == {0: texts[0], 1: "\nsecond text\n日本語の文章です。", 2: "end"}


def test_repeated_units_equal_a_search_through_all_texts(docs):
    for options in ({"min_words": 1}, {"min_words": 3, "sentence_bytes": 12}, {"unit": "paragraph", "min_words": 1, "sentence_bytes": 12}):
        texts = [(i, (t or "").replace(" b", ". b")) for i, t in DOCS]
        frame = docs.sparkSession.createDataFrame(texts, "doc_id long, text string").repartition(3)
        got = {r.doc_id: r.text for r in without_repeated_units(frame, **options).collect()}
        assert got == brute_force.without_repeated_units(texts, **options), options


def test_sentences_of_a_passage_within_lines_go(spark):
    # A made-up passage that starts and ends within lines.
    passage = "The river rose over its banks. Nobody had seen that before! "
    texts = [f"First text. {passage}It ends. Short one.", f"Second text. {passage}Short one. More follows."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed, [tuple(x) for x in r.removed or ()]) for r in without_repeated_units(rows, sentence_bytes=20).collect()}
    assert got == {0: (texts[0], 0, []), 1: ("Second text. Short one. More follows.", 60, [(13, 44), (44, 73)])}


@pytest.mark.parametrize("words", range(1, 8))
def test_a_short_document_alone_is_one_shingle(words):
    assert [len(s) for s in shingle_sets(pa.array([" ".join("abcdefg"[:words])]), 5)] == [max(1, words - 4)]


def test_pairs_seen_once_count(spark):
    train = spark.createDataFrame([("one two",), ("one three",)], "text string")
    row = score_texts(spark.createDataFrame([(1, "one two")], "doc_id long, text string"), fit_pairs(train)).first()
    # Each token's count among six, and the share of the word before it that it followed.
    expected = sum(math.log10(0.2 * share + 0.8 * (n + 0.5) / (6 + 0.5 * 5)) for n, share in ((2, 1), (1, 0.5), (2, 1)))
    assert row.score == pytest.approx(expected)


def test_scores_equal_counts_and_use_the_word_before(docs):
    train = docs.filter("doc_id % 2 = 0")
    got = {r.doc_id: r for r in score_texts(docs, fit_pairs(train)).collect()}
    expected = brute_force.base_scores([t for i, t in DOCS if i % 2 == 0], DOCS)
    for i, (tokens, known, score) in expected.items():
        assert (got[i].n_tokens, got[i].n_known) == (tokens, known)
        assert got[i].base_score == pytest.approx(score)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_words_and_pairs_beyond_the_broadcast_part_count_the_same(docs, monkeypatch):
    train = docs.filter("doc_id % 2 = 0")
    whole = {r.doc_id: r for r in score_texts(docs, fit_pairs(train)).collect()}
    for name, value in (("FREQUENT_WORDS", 5), ("FILL", 0.0)):
        monkeypatch.setattr(f"eventlake.llm.frequency_filter.{name}", value)
        for r in score_texts(docs, fit_pairs(train)).collect():
            assert (r.n_tokens, r.n_known) == (whole[r.doc_id].n_tokens, whole[r.doc_id].n_known)
            assert (r.base_score, r.score) == pytest.approx((whole[r.doc_id].base_score, whole[r.doc_id].score))


def test_a_filter_part_grows_with_its_pairs_and_finds_no_false_levels():
    keys = np.random.default_rng(4).permutation(1 << 20).astype(np.uint32)[:60000]
    counts = np.arange(30000) % 9 + 1
    levels = pair_levels(keys, filter_part(keys[:30000], counts))
    assert np.mean(levels[:30000] == np.log2(counts).astype(int) + 1) > 0.998
    assert (levels[:30000] > 0).all() and np.mean(levels[30000:] == 0) > 0.998


def test_tokens_are_looked_up_without_a_row_each(docs):
    plan = score_texts(docs, fit_pairs(docs))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Generate" not in plan and "Join" not in plan


def test_mix_meets_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    frame = spark.createDataFrame(rows + [(9999, None, "a")], "doc_id long, text string, source string")
    got = mix_sources(frame, [3, 1, 2], budget=1.5).collect()
    total = sum(r.size for r in got)
    sources = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in sources.items():
        assert target <= 2 * size
        assert sum(r.taken for r in got if r.source == source) == pytest.approx(target, abs=20)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in mix_sources(frame.repartition(5), [3, 1, 2], budget=1.5).collect()}


def test_mix_comes_near_its_targets_beside_a_large_document(spark):
    # A thousand texts of one word and one of a thousand words; the source gives one and a half times its words.
    for first in range(0, 50000, 5000):
        rows = [(first + i, "w " * (1000 if i == 500 else 1), "a") for i in range(1001)]
        got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1], budget=1.5).collect()
        assert abs(sum(r.taken for r in got) - 3000) <= 500
        assert all(r.taken in (r.size, 2 * r.size) for r in got)


def test_ratings_are_drawn_before_texts_are_read(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 600, 3)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    rated = jobs.rated_documents(docs, labels)
    assert {(r.doc_id, r.text, r.grade) for r in rated.collect()} == {(i, f"text {i}", 1 + i % 2) for i in range(0, 300, 3)}
    assert "SortMergeJoin" not in rated._jdf.queryExecution().toString()


def test_grades_of_held_out_texts(spark):
    # Made-up ratings: rude words make grade 0, shouting grade 1, all else grade 2.
    rng = random.Random(3)

    def text(grade):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(4, 8))) for _ in range(60)]
        if grade == 0:
            words[rng.randrange(60)] = rng.choice(["rudeword", "nastyword"])
        return " ".join(words) if grade != 1 else "!! ".join(words).upper()

    rows = [(i, text(i % 3), i % 3) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_grades(frame.filter("doc_id < 1200"), 3)
    graded = grade_texts(frame.filter("doc_id >= 1200"), model).collect()
    assert sum((r.p_top >= 0.5) == (r.doc_id % 3 == 2) for r in graded) > 0.95 * len(graded)
    mean = [sum(r.expected_grade for r in graded if r.doc_id % 3 == g) / 100 for g in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert list(model.thresholds) == sorted(model.thresholds)


@pytest.mark.parametrize("max_rows", [200, 191, 150])
def test_grades_are_fitted_to_slightly_more_ratings_than_are_used(spark, max_rows):
    rows = spark.createDataFrame([(i, "good text" if i % 2 else "BAD !!", i % 2) for i in range(200)], "doc_id long, text string, grade int")
    graded = grade_texts(rows, fit_grades(rows, 2, max_rows=max_rows)).collect()
    assert len(graded) == 200
    assert all((r.p_top >= 0.5) == (r.doc_id % 2 == 1) for r in graded)


def test_token_ids_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [t for _, t in DOCS] + ["It's <|endoftext|>x 12 ΣΑΣ é İ", "a\x1cb c", "aaaaaaaaaaaa aaa", "日本語 👍🏽!?"]
    codec = WordBpe(open(path, encoding="utf-8").read())
    for text, ids in zip(texts, codec.encode(texts)):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)
    rows = encode_texts(docs, path)
    assert rows.columns == ["doc_id", "source", "digest", "bucket", "token_ids"]
    sizes = {r.doc_id: len(r.token_ids) for r in rows.collect()}
    assert sizes == {r.doc_id: r.n_tokens for r in token_digests(docs, path).collect()}


def test_empty_tables(docs):
    none = docs.filter(F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (similar_documents(none), without_repeated_bytes(none), without_repeated_units(none), mix_sources(none, [1]),
                   score_texts(none, fit_pairs(none)), token_digests(none, path), grade_texts(none, fit_grades(none.withColumn("grade", F.lit(1)), 3))):
        assert result.count() == 0


def test_a_sparse_bitmap_costs_the_driver_little(spark):
    hashes = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 500, np.uint64))
    buckets, cells = deal(hashes[::2], 5)
    rows = spark.createDataFrame(list(zip(buckets.to_pylist(), cells.to_pylist())), "bucket int, hashes binary")
    packed = pickle.dumps(bitmap(rows, 5, 28))
    assert len(packed) < 1 << 17  # 32 MB when expanded
    whole = pickle.loads(packed)
    assert len(whole) == 1 << 25
    assert marked(whole, hashes).tolist() == [True, False] * 250
