"""Compaction of the raw zone on made-up lines, also after a run that broke off."""

import random
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from eventlake.operators import sequence
from eventlake.plans import raw_zone
from eventlake.sources.commits import CommitLog
from helpers import BASE, LINE_SCHEMA

RNG = random.Random(5)
LIMIT = 1000


def made_up_lines(folder, count, first):
    texts = ["", " ", '{"a":1}', "{broken", "é" * 40, "x" * 300, "x" * 700, "x" * 1500]
    rows = [(first + i, f"{folder}/f{RNG.randint(0, 30)}.jsonl", RNG.randint(1, 5), RNG.choices(texts, [5, 5, 30, 5, 30, 5, 2, 1])[0], BASE)
            for i in range(count)]
    RNG.shuffle(rows)
    return rows


def check_laws(rows, got):
    assert sorted((r.line_id, r.line) for r in got) == sorted((r[0], r[3]) for r in rows)
    folders, given = defaultdict(list), defaultdict(list)
    for r in got:
        folders[r.folder].append(r)
    for r in rows:
        given[r[1].rsplit("/", 1)[0] if "/" in r[1] else ""].append(r)
    assert set(folders) == set(given)
    for folder, lines in folders.items():
        lines.sort(key=lambda r: (r.target_file, r.position))
        assert [r.line_id for r in lines] == [r[0] for r in sorted(given[folder], key=lambda r: (r[1], r[2], r[0]))]
        files = defaultdict(list)
        for r in lines:
            files[r.target_file].append(r)
        sizes = [sum(len(r.line.encode()) + 1 for r in f) for f in files.values()]
        assert all(size <= LIMIT or len(f) == 1 for size, f in zip(sizes, files.values()))
        assert len(files) <= 2 * sum(sizes) / LIMIT + 1
        assert all([r.position for r in f] == list(range(1, len(f) + 1)) for f in files.values())


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 50)


def test_files_are_few_and_keep_every_line_in_order(spark, out_dir, small_blocks):
    rows = made_up_lines("raw/dt=2026-03-01", 900, 0) + made_up_lines("raw/dt=2026-03-02", 40, 1000) + [(5000, "alone", 1, "", BASE)]
    report = raw_zone.compact(spark.createDataFrame(rows, LINE_SCHEMA).repartition(4), out_dir, LIMIT)
    got = raw_zone.read_zone(spark, out_dir).collect()
    check_laws(rows, got)
    counted = {r.folder: (r.files_before, r.files_after, r.n_bytes) for r in report.collect()}
    assert counted[""] == (1, 1, 1)
    assert counted["raw/dt=2026-03-01"][:2] == (31, len({r.target_file for r in got if r.folder == "raw/dt=2026-03-01"}))


def test_each_file_is_written_by_a_task_of_its_own(spark, out_dir):
    rows = made_up_lines("raw/dt=2026-03-01", 400, 0) + made_up_lines("raw/dt=2026-03-02", 400, 1000)
    raw_zone.compact(spark.createDataFrame(rows, LINE_SCHEMA), out_dir, LIMIT)
    files = {r.target_file for r in raw_zone.read_zone(spark, out_dir).select("target_file").collect()}
    tasks = {re.search(r"/part-(\d+)", file)[1] for file in files}
    assert len(tasks) == len(files) > 20


def test_a_run_that_breaks_off_changes_nothing_and_a_rerun_mends_it(spark, out_dir, monkeypatch):
    first, second = made_up_lines("raw/a", 60, 0), made_up_lines("raw/b", 60, 100)
    raw_zone.compact(spark.createDataFrame(first, LINE_SCHEMA), out_dir, LIMIT)

    def broken(*_):
        raise OSError("the job ends before its commit")

    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "append", broken)
        with pytest.raises(OSError):
            raw_zone.compact(spark.createDataFrame(first[:30] + second, LINE_SCHEMA), out_dir, LIMIT)
    check_laws(first, raw_zone.read_zone(spark, out_dir).collect())
    raw_zone.compact(spark.createDataFrame(second, LINE_SCHEMA), out_dir, LIMIT)
    check_laws(first + second, raw_zone.read_zone(spark, out_dir).collect())
    again = raw_zone.read_zone(spark, out_dir)
    raw_zone.compact(again, out_dir, LIMIT)
    check_laws(first + second, raw_zone.read_zone(spark, out_dir).collect())


def test_an_empty_zone_has_no_lines(spark, out_dir):
    assert raw_zone.read_zone(spark, out_dir).count() == 0
    raw_zone.compact(spark.createDataFrame([], LINE_SCHEMA), out_dir)
    assert raw_zone.read_zone(spark, out_dir).count() == 0


def test_of_writers_at_once_each_gets_its_own_entry(spark, out_dir):
    log = CommitLog(spark, f"{out_dir}/log")

    def write(name):
        return log.append(lambda last: {"total": (last or {"total": 0})["total"] + name})

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, range(1, 41)))
    assert log.count() == 40
    assert log.last()["total"] == sum(range(1, 41))
