"""File sources: raw JSON-lines folders read as text, lake inventories, zone roots."""

import os

from eventlake.operators.events import run_counts
from eventlake.sources.files import read_jsonl_text
from eventlake.sources.lake import LakeZones, inventory


def test_jsonl_folder_read_as_text_keeps_every_line(spark, tmp_path):
    folder = tmp_path / "raw" / "events"
    folder.mkdir(parents=True)
    # Made-up raw files: a valid line, a blank line, trailing junk and an array.
    (folder / "a.jsonl").write_text('{"event":"signup","user_id":1}\n\n{"event":"x"} junk\n', encoding="utf-8")
    (folder / "b.jsonl").write_text('[1]\n{"event":"purchase","user_id":2,"amount":3}\n', encoding="utf-8")
    lines = read_jsonl_text(spark, str(folder))
    row = run_counts(lines).collect()[0]
    assert (row["lines_read"], row["blank"], row["malformed"], row["valid"]) == (5, 1, 2, 2)
    assert lines.select("line_id").distinct().count() == 5
    assert {os.path.basename(r["source_file"]) for r in lines.collect()} == {"a.jsonl", "b.jsonl"}


def test_inventory_lists_data_files_with_sizes(spark, tmp_path):
    zones = LakeZones.under_prefix(str(tmp_path / "lake"))
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").coalesce(1).write.parquet(
        zones.path("processed", "things"))
    listed = inventory(spark, zones.processed).collect()
    parquet = [r for r in listed if r["path"].endswith(".parquet")]
    assert len(parquet) == 1 and parquet[0]["size_bytes"] > 0
    assert not any(os.path.basename(r["path"]).startswith(("_", ".")) for r in listed)


def test_zone_layouts():
    one = LakeZones.under_prefix("s3a://lake/")
    per = LakeZones.per_bucket("s3a://events-lake")
    assert one.path("raw", "events") == "s3a://lake/raw/events"
    assert per.path("curated", "sales") == "s3a://events-lake-curated/sales"
