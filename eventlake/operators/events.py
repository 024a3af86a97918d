"""Typing, validation and filtering of raw event lines.

Input is a DataFrame of landed lines (``line_id, source_file, line_no, line, landed_at``);
the functions here return DataFrames and never collect rows, except ``assert_strict``
which fetches at most one row to name the first bad line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json_lines import (BLANK, MALFORMED, NOT_OBJECT, VALID,
                                            classify_lines, typed_columns, utc_date)

EVENT_COLUMNS = ["event", "user_id", "country", "email", "item_id", "amount", "ts"]


class StrictScanError(ValueError):
    """Raised by the strict scan when an input line is blank or not one JSON object."""


def parse_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Every input row with ``raw``, ``doc``, ``status`` and the typed event fields.

    ``status`` is blank, valid, not_object or malformed; typed fields are null unless
    the line is valid. ``event_date`` is the UTC date of ``ts``.
    """
    classified = classify_lines(lines, text_col)
    keep = [c for c in classified.columns]
    typed = classified.select(*keep, *typed_columns(F.col("doc")))
    valid = F.col("status") == VALID
    return typed.select(
        *keep,
        *[F.when(valid, F.col(c)).alias(c) for c in EVENT_COLUMNS],
    ).withColumn("event_date", utc_date(F.col("ts")))


def valid_events(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Only the valid lines (exactly one JSON object), typed; repeated lines stay."""
    return parse_lines(lines, text_col).where(F.col("status") == VALID)


def filter_events(events: DataFrame, event: str = "signup") -> DataFrame:
    """Events whose ``event`` equals ``event`` exactly (case and spaces matter; null never matches)."""
    return events.where(F.col("event") == F.lit(event))


def processed_events(lines: DataFrame) -> DataFrame:
    """The processed events table: one row per valid line with its typed fields."""
    return valid_events(lines).select(
        "line_id", *EVENT_COLUMNS, "event_date", "source_file", "raw")


def signups(lines: DataFrame, event: str = "signup") -> DataFrame:
    """Valid lines of one event type with their fields and trimmed text."""
    return filter_events(valid_events(lines), event).select(
        "line_id", *EVENT_COLUMNS, "raw")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not exactly one JSON object, with the reason."""
    return (classify_lines(lines)
            .where(F.col("status") != VALID)
            .select("line_id", "source_file", "line_no",
                    F.col("status").alias("reason"), "line", "landed_at"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid non-blank lines, to be set aside with their origin."""
    return (invalid_lines(lines).where(F.col("reason") != BLANK)
            .select("line_id", "source_file", "line_no", "reason", "line", "landed_at"))


def run_counts(lines: DataFrame) -> DataFrame:
    """One row of counters: lines read, blank, malformed, valid, signups, purchases.

    A single aggregate over one scan; ``not_object`` lines count as malformed.
    """
    parsed = parse_lines(lines)
    status = F.col("status")
    return parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(status == BLANK).alias("blank"),
        F.count_if(status.isin(MALFORMED, NOT_OBJECT)).alias("malformed"),
        F.count_if(status == VALID).alias("valid"),
        F.count_if((status == VALID) & (F.col("event") == "signup")).alias("signups"),
        F.count_if((status == VALID) & (F.col("event") == "purchase")).alias("purchases"),
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Per source file: line, blank and malformed counts, whether the strict and the
    blank-tolerant scans pass, and the first bad line number (malformed first)."""
    status = F.col("status")
    bad = status.isin(MALFORMED, NOT_OBJECT)
    report = (classify_lines(lines)
              .groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.count_if(status == BLANK).alias("n_blank"),
                   F.count_if(bad).alias("n_malformed"),
                   F.min(F.when(bad, F.col("line_no"))).alias("_first_malformed"),
                   F.min(F.when(status == BLANK, F.col("line_no"))).alias("_first_blank")))
    return report.select(
        "source_file", "n_lines", "n_blank", "n_malformed",
        ((F.col("n_blank") == 0) & (F.col("n_malformed") == 0)).alias("strict_ok"),
        (F.col("n_malformed") == 0).alias("tolerant_ok"),
        F.coalesce("_first_malformed", "_first_blank").alias("first_bad_line_no"))


def assert_strict(lines: DataFrame, allow_blank: bool = False) -> None:
    """Fail when any line is malformed (or blank, unless ``allow_blank``), naming the first
    bad file and line. Only the single smallest offender reaches the driver."""
    bad_status = [MALFORMED, NOT_OBJECT] if allow_blank else [MALFORMED, NOT_OBJECT, BLANK]
    first = (classify_lines(lines)
             .where(F.col("status").isin(*bad_status))
             .agg(F.min(F.struct("source_file", "line_no", "status")).alias("first"))
             .collect()[0]["first"])
    if first is not None:
        raise StrictScanError(
            f"{first['status']} line in {first['source_file']} at line {first['line_no']}")
