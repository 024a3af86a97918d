"""Sharding laws, and phrases and repaired conversations against plain Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute_force
from eventlake.llm import collocations as module
from eventlake.llm.collocations import collocations
from eventlake.llm.slot_sharding import assign_shards, read_map, write_shards
from eventlake.llm.turn_repair import repair_report

RNG = random.Random(11)
DOC_SCHEMA = "doc_id long, text string, shard string, size string"


def documents(spark, first, count):
    """Rows of very different length, with a null id and text, equal rows, and columns whose names clash."""
    rows = [(i, "é" * RNG.choice([0, 5, 50, 400]), "x", None) for i in range(first, first + count)]
    return spark.createDataFrame(rows + [(None, "a", "x", None), (None, "b", "x", None), (first, None, "x", None)] + [(first + 1, "twice", "x", None)] * 2, DOC_SCHEMA)


def test_shards_hold_equal_bytes_and_count_their_rows(spark, out_dir):
    docs = documents(spark, 0, 2000)
    got = assign_shards(docs, 7, f"{out_dir}/map", slots=512).collect()
    assert len(got) == docs.count()
    loads, places = defaultdict(int), defaultdict(list)
    for r in got:
        loads[r.shard] += r.size
        places[r.shard].append(r.position)
    assert set(loads) == set(range(7))
    assert max(loads.values()) - min(loads.values()) <= 816  # The largest row.
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sum(loads.values()) == sum(16 + len((r.text or "").encode()) for r in docs.collect())


def test_a_new_version_of_the_map_moves_little(spark, out_dir):
    docs, path = documents(spark, 0, 3000), f"{out_dir}/map"
    first = assign_shards(docs, 8, path, slots=1024).select("doc_id", "size", F.col("shard").alias("old")).filter("doc_id > 1").collect()
    same = {r.doc_id: r.shard for r in assign_shards(docs, 8, path, slots=1024).collect()}
    assert all(same[r.doc_id] == r.old for r in first)
    grown = {r.doc_id: r.shard for r in assign_shards(docs, 9, path, slots=1024).collect()}
    moved = sum(r.size for r in first if grown[r.doc_id] != r.old)
    assert 0.09 < moved / sum(r.size for r in first) < 0.14  # A ninth fills the new shard.
    assert [read_map(spark, path, v).select("shard").distinct().count() for v in range(3)] == [8, 8, 9]
    fewer = assign_shards(docs, 3, path, slots=1024)
    assert {r.shard for r in fewer.collect()} == {0, 1, 2}


def test_whole_rows_are_written_to_their_shard(spark, out_dir):
    docs = documents(spark, 0, 50)
    got = assign_shards(docs, 4, f"{out_dir}/map")
    write_shards(docs, read_map(spark, f"{out_dir}/map"), f"{out_dir}/shards")
    written = spark.read.parquet(f"{out_dir}/shards")
    assert sorted(written.select("record.*").collect(), key=str) == sorted(docs.collect(), key=str)
    assert {(r.record.doc_id, r.shard) for r in written.collect()} == {(r.doc_id, r.shard) for r in got.collect()}


def test_an_empty_table_has_no_shards_phrases_or_conversations(spark, out_dir):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, conv_id long, turn long, role string")
    assert assign_shards(none, 4, f"{out_dir}/map").count() == 0
    assert collocations(none).count() == 0
    assert repair_report(none).count() == 0


#: Group sizes that leave all prefixes whole, divide some once, and divide some twice.
@pytest.mark.parametrize("group_suffixes, numbered_words", [(1 << 20, 1 << 20), (300, 0), (30, 5)])
def test_collocations_equal_a_count_of_every_phrase(spark, monkeypatch, group_suffixes, numbered_words):
    monkeypatch.setattr(module, "NUMBERED_WORDS", numbered_words)
    words = ["the", "The", "of", "new", "york", "city", "hall", "naïve", "ß", "x-1"]
    texts = []
    for i in range(250):
        text = "".join(RNG.choice(words) + RNG.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " new york city "]) for _ in range(RNG.randint(0, 30)))
        texts.append((RNG.choice(["en", "de", "", None, "und"]), text))
    texts += [("en", None), ("en", ""), ("en", "new york " * 3000), ("de", " .,;:!?\n\x0b\x0c\r\t")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, n int").repartition(3)
    got = sorted(map(tuple, collocations(docs, min_count=4, top=25, group_suffixes=group_suffixes).collect()))
    assert got == sorted(brute_force.collocations(texts, 4, 25, 80))
    assert len(got) > 50


def test_repaired_conversations_equal_a_search_over_all_edits(spark):
    # Made-up chat turns with faults of every kind.
    def text():
        return RNG.choice(["Hello.", "What?", "yes", " ", "", "Well, no! \n", f"{RNG.random()}.", f"{RNG.random()}."])

    rows = [(c, RNG.choice([None, *range(9)]) if c % 3 == 0 else t, RNG.choice(["system", "tool", "", "user", "assistant"])
             if RNG.random() < 0.3 else ("user", "assistant")[t % 2], text()) for c in range(150) for t in range(RNG.randint(1, 9))]
    # Longer than several joined stretches, and turns without a conversation.
    rows += [(1000, t, "user" if RNG.random() < 0.1 else ("user", "assistant")[t % 2], f"{t}{RNG.choice('....?x')}") for t in range(4500)]
    rows += [(None, 2, "assistant", "So."), (None, 1, "user", "And?")]
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], "conv_id long, turn long, role string, text string, seq string, cost int")
    got = {r[0]: tuple(r)[1:] for r in repair_report(frame.repartition(3)).collect()}
    turns = defaultdict(list)
    for conv, *turn in rows:
        turns[conv].append(tuple(turn))
    assert got == {conv: brute_force.repaired_conversation(t) for conv, t in turns.items()}


def test_null_roles_and_texts_count_as_a_space(spark):
    # Made-up chat turns.
    frame = spark.createDataFrame([(1, 1, None, None), (1, 2, None, "Hi."), (1, None, "user", "Yes?")], "conv_id int, turn int, role string, text string")
    row = repair_report(frame).first()
    assert (row.blank, row.illegal, row.cost, row.audit) == (1, 2, 3, "KDR")
