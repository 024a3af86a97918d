"""Builders for small input tables written as ``<dir>/<table>.parquet``."""

from __future__ import annotations

import datetime as dt
import os

LINE_SCHEMA = "line_id bigint, source_file string, line_no bigint, line string, landed_at timestamp"
BASE = dt.datetime(2026, 3, 1, 12, 0, 0)


def write_lines(spark, folder: str, lines: list[str], landed_step_min: int = 60) -> list[dict]:
    """Write ``lines`` as the event_lines table in ``folder``; returns the rows."""
    rows = [dict(line_id=i, source_file=f"raw/events/dt=2026-03-01/f{i % 3}.jsonl", line_no=i // 3 + 1,
                 line=text, landed_at=BASE + dt.timedelta(minutes=landed_step_min * i))
            for i, text in enumerate(lines)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], LINE_SCHEMA)
    df.repartition(3).write.mode("overwrite").parquet(os.path.join(folder, "event_lines.parquet"))
    return rows


def write_table(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).repartition(2).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))
