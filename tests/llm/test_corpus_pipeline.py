"""The stages of the corpus pipeline on made-up rows that share an id or have none."""

import random
from collections import Counter

import pytest

import corpus_pipeline

RNG = random.Random(4)


def prose(words=40):
    return " ".join("".join(RNG.choices("aeioulmnrst", k=RNG.randint(4, 8))) for _ in range(words))


PASSAGE = prose()
#: Equal rows, different texts under one id, and texts without an id; the last two share a passage.
ODD = [(1, prose())] * 3 + [(2, prose()), (2, prose()), (None, prose()), (None, f"{PASSAGE} {prose()}"), (3, f"{PASSAGE} {prose()}")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def rows_of(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_grading_keeps_every_good_row_once(spark, out_dir):
    rated = [(i, prose() if i % 2 else prose().upper().replace(" ", "!! ")) for i in range(100, 200)]
    spark.createDataFrame([(i, i % 2, 0) for i, _ in rated], "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    got = rows_of(corpus_pipeline.keep_good(spark, frame(spark, ODD + rated), out_dir))
    assert got == Counter(ODD + [r for r in rated if r[0] % 2])


def test_one_of_equal_rows_stays_and_different_texts_all_do(spark, out_dir):
    got = rows_of(corpus_pipeline.keep_one_of_similar(spark, frame(spark, ODD), out_dir))
    assert got == Counter(set(ODD))


def test_passages_go_from_rows_without_an_id(spark, out_dir):
    rows = ODD[2:]
    got = rows_of(corpus_pipeline.cut_repeated_passages(spark, frame(spark, rows), out_dir))
    # The space after the passage is part of what both texts have.
    assert got == Counter([*rows[:4], (None, rows[4][1][len(PASSAGE) + 1:]), rows[5]])


@pytest.mark.parametrize("rows", [ODD, [(i, t) for i, (_, t) in enumerate(ODD)]])
def test_the_mix_takes_no_row_more_than_twice(spark, out_dir, rows):
    got, given = rows_of(corpus_pipeline.mix_by_weight(spark, frame(spark, rows), out_dir)), Counter(rows)
    assert set(got) == set(given)
    assert all(given[r] <= n <= 2 * given[r] for r, n in got.items())


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_by_weight])
def test_further_columns_stay_whatever_their_names(spark, out_dir, stage):
    rows = spark.createDataFrame([(i, prose(), "en", "web", 9, -i, 7) for i in range(4)],
                                 "doc_id long, text string, lang string, source string, n_chars long, row_id long, repeats int")
    got = stage(spark, rows, out_dir)
    assert got.columns == rows.columns
    assert {(r.doc_id, r.row_id, r.repeats) for r in got.collect()} == {(i, -i, 7) for i in range(4)}
