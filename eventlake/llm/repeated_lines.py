"""Removal of lines, paragraphs or sentences that an earlier document already has.

Each unit's text is normalised and hashed; digests are grouped over the whole corpus and
the first occurrence, by document id and then by position, stays. Only digests and offsets
are shuffled for the search, and repeats are merged before they are joined, so a line that
a third of all documents share costs a skewed join that adaptive execution splits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.words import small_batches

UNITS = {"line": re.compile(r"[^\n]*\n?"), "paragraph": re.compile(r"(?:[^\n]+\n?)+\n*|\n+")}
#: What closes a sentence: a stop with quotes or brackets after it and a space, or a full-width stop.
SENTENCE_END = re.compile("(?<=[.!?])[\"'”’)\\]]*\\s+|[。！？]+\\s*")


def spans_of(text: str, pattern: re.Pattern, min_words: int, sentence_bytes: int | None) -> Iterator[tuple[int, int, bytes]]:
    """Start, stop and normalised text of every unit to judge, each before the sentences in it."""
    for m in pattern.finditer(text):
        words = m[0].lower().split()
        if len(words) >= min_words:
            yield m.start(), m.end(), " ".join(words).encode("utf-8", "replace")
        if sentence_bytes is None or not words:
            continue
        ends = [e.end() for e in SENTENCE_END.finditer(text, m.start(), m.end()) if e.end() < m.end()]
        for start, stop in zip([m.start(), *ends], [*ends, m.end()] if ends else []):
            content = " ".join(text[start:stop].lower().split()).encode("utf-8", "replace")
            if len(content) >= sentence_bytes:
                yield start, stop, content


def repeated_units(docs: DataFrame, unit: str = "line", min_words: int = 5, sentence_bytes: int | None = None) -> DataFrame:
    """``doc_id, start, stop, first_doc_id`` of every unit that has an earlier occurrence.

    Offsets count characters and include the unit's line end. Units are equal if they
    have the same words, whatever their case and spacing; those of fewer than
    ``min_words`` words are left alone. With ``sentence_bytes``, the sentences of a unit are
    judged as well, if they have that many bytes in UTF-8; so a passage that starts and ends
    within lines goes but for its first and last sentence. Shorter sentences stay unless the
    whole unit repeats. Rows without an id or text have no units. Equal rows count as one
    document.
    """
    pattern = UNITS[unit]

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, starts, stops, digests = [], [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for start, stop, content in spans_of(text, pattern, min_words, sentence_bytes):
                    ids.append(doc)
                    starts.append(start)
                    stops.append(stop)
                    digests.append(hashlib.blake2b(content, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                              pa.array(stops, pa.int64()), pa.array(digests, pa.binary())],
                                             ["doc_id", "start", "stop", "digest"])

    found = (docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
             .mapInArrow(units, "doc_id long, start long, stop long, digest binary"))
    first = (found.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("digest", F.col("first.doc_id").alias("first_doc_id"),
                                     F.col("first.start").alias("first_start")))
    return (found.join(first, "digest").filter("doc_id > first_doc_id OR start > first_start")
            .select("doc_id", "start", "stop", "first_doc_id"))


def without_repeated_units(docs: DataFrame, unit: str = "line", min_words: int = 5, sentence_bytes: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, text`` (what stays), ``n_chars, n_removed, n_spans, removed``.

    ``removed`` lists the original ``start`` and ``stop`` of every unit taken out, without
    those inside another. A null text stays null. Other columns are not returned.
    """
    spans = (repeated_units(docs, unit, min_words, sentence_bytes).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("removed")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, sizes, gone, taken = [], [], [], []
            for text, removed in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
                at, parts, outer = 0, [], []
                for span in sorted(removed or (), key=lambda x: (x["start"], -x["stop"])):
                    if span["stop"] > at:
                        parts.append(text[at:span["start"]])
                        at = span["stop"]
                        outer.append(span)
                kept.append(None if text is None else "".join(parts) + text[at:])
                sizes.append(len(text or ""))
                gone.append(len(text or "") - len(kept[-1] or ""))
                taken.append(outer if removed is not None else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array([len(x or ()) for x in taken], pa.int64()), pa.array(taken, batch["removed"].type)],
                ["doc_id", "text", "n_chars", "n_removed", "n_spans", "removed"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, text string, n_chars long, n_removed long, n_spans long, "
                             "removed array<struct<start:long,stop:long>>"))
