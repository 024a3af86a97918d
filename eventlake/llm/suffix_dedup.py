"""Removal of byte strings that an earlier document already has, by suffix arrays.

Two documents that share a string of ``min_bytes`` also share its anchor: the least hash of
the short strings in it. A document is cut into runs of strings with the same anchor, and
runs whose anchor occurs in several different texts are brought together. There a suffix
array is built over the distinct runs of each anchor that several documents have, some
anchors at a time, and its Burrows-Wheeler transform is searched backward, breadth first: intervals of suffixes with a common prefix grow by one byte a
round, which yields the common prefixes of neighbours by increasing length. The search ends
at ``min_bytes``; neighbours not separated by then share the whole string.

Equal documents are settled by a digest. Runs repeated within a batch are sent once and
settled by the first document that has them, so a passage found in a third of the corpus
costs a task no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.packed import bitmap, bucket_bits, deal, joined, marked
from eventlake.llm.words import mix, prefix_sums, small_batches, span_hashes, text_bytes, text_slices

ANCHOR_BYTES = 16
ANCHOR_BITS = 28
LONGEST_RUN = 64
#: As many symbols of nine bits as fit in a number.
FIRST_SYMBOLS = 7
SLICE_BYTES = 1 << 18
SPAN = np.dtype([("doc_id", np.int64), ("start", np.int64), ("stop", np.int64)])


def anchored_runs(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of ``size``-byte strings by their anchor: anchor, text number, start, stop, content hash.

    A run's strings begin at ``start .. stop - 1``, counted in ``data``; its content reaches
    ``size - 1`` bytes further. Every string of a text is in one run.
    """
    longest = max(LONGEST_RUN, 2 * size)
    for i, j in text_slices(data, bounds, SLICE_BYTES):
        part, own = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        if len(part) < size:
            continue
        sums = prefix_sums(part)
        least = span_hashes(sums, slice(None, -ANCHOR_BYTES), slice(ANCHOR_BYTES, None))
        width, reach = 1, size - ANCHOR_BYTES + 1
        while width < reach:  # the minimum over ``reach`` neighbours, doubling what is known
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        new = np.append(True, least[1:] != least[:-1])
        new[own[:-1][own[:-1] < len(least)]] = True
        start = np.flatnonzero(new)
        stop = np.append(start[1:], len(least))
        pieces = -(-(stop - start) // longest)
        if pieces.max() > 1:  # one anchor over a long stretch, as in a repeated letter
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, stop = np.repeat(start, pieces) + nth * longest, np.repeat(stop, pieces)
            stop = np.minimum(stop, start + longest)
        text = np.searchsorted(own, start, "right") - 1
        stop = np.minimum(stop, own[text + 1] - size + 1)
        some = stop > start
        start, stop, text = start[some], stop[some], text[some]
        # Least hashes are small numbers; mixed again, they spread evenly over the buckets.
        yield mix(least[start]), text + i, start + bounds[i], stop + bounds[i], span_hashes(sums, start, stop + size - 1)


def _beginnings(text: np.ndarray) -> np.ndarray:
    """The first ``FIRST_SYMBOLS`` symbols of every suffix as one number; symbols are below 512."""
    key = np.zeros(len(text), np.int64)
    for k in range(FIRST_SYMBOLS):
        key = key << 9
        key[:len(text) - k] |= text[k:]
    return key


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text``, ordered by their first ``depth`` symbols at least.

    The first sort takes ``FIRST_SYMBOLS`` of them, each further one doubles that.
    """
    key, known = _beginnings(text), FIRST_SYMBOLS
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if known >= depth:
            return order
        key = rank << 32
        key[:-known] |= rank[known:] + 1
        known *= 2


def shared_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``depth`` symbols with the one before it.

    ``text`` ends with a symbol that is smaller than all others, and ``depth`` is
    ``FIRST_SYMBOLS`` at least. A round holds the intervals of suffixes that begin with the
    same string. The transform tells which symbols stand before them, and extending the
    string by one of these leads to another interval. Where one ends at a border not seen
    before, the two neighbours share the shorter string and no more. Only such intervals can
    lead to further borders. Equal symbols that follow each other in the transform stay
    neighbours when extended, so each stretch of them is handled as one.
    """
    n = len(text)
    transform = text[order - 1]
    # The suffixes that begin with a symbol are in the order of those that it stands before.
    extended = np.empty(n, np.int64)
    extended[np.argsort(transform.astype(np.int16), kind="stable")] = np.arange(n)
    new = np.append(True, transform[1:] != transform[:-1])
    stretch, begin = np.cumsum(new) - 1, np.append(np.flatnonzero(new), n)
    key = _beginnings(text)[order]
    border = np.concatenate(([True], key[1:] != key[:-1], [True]))
    low, high = np.flatnonzero(border[:-1]), np.flatnonzero(border[1:]) + 1
    for _ in range(FIRST_SYMBOLS, depth):
        first = stretch[low]
        size = stretch[high - 1] - first + 1
        member = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        start = extended[np.maximum(begin[member], np.repeat(low, size))]
        stop = extended[np.minimum(begin[member + 1], np.repeat(high, size)) - 1] + 1
        key = np.repeat(np.arange(len(low)) << 9, size) | transform[begin[member]]
        by = np.argsort(key)
        key = key[by]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        low, high = np.minimum.reduceat(start[by], first), np.maximum.reduceat(stop[by], first)
        fresh = ~border[high]
        border[high] = True
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
    return ~border[:n]


def earliest_owner(contents: list[bytes], owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every ``size``-byte string of ``contents``: content number, offset, and its smallest owner."""
    lengths = np.array([len(c) for c in contents])
    begin = np.cumsum(lengths + 1) - lengths - 1
    text = np.ones(lengths.sum() + len(contents) + 1, np.int64)
    number = np.repeat(np.arange(len(contents)), lengths)
    inside = np.arange(len(number)) + number
    text[inside] = np.frombuffer(b"".join(contents), np.uint8).astype(np.int64) + 2
    text[-1] = 0
    offset = inside - begin[number]
    whole = offset <= lengths[number] - size
    order = suffix_order(text, size)
    same = np.cumsum(~shared_prefixes(text, order, size)) - 1
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[inside[whole]] = owners[number[whole]]
    least = np.minimum.reduceat(owner[order], np.flatnonzero(np.append(True, same[1:] != same[:-1])))
    smallest = np.empty(len(text), np.int64)
    smallest[order] = least[same]
    return number[whole], offset[whole], smallest[inside[whole]]


def _merge(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The spans sorted, with those that touch or overlap in one document made one."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return np.zeros(0, SPAN)
    # Stops are compared within a document: its number in the high part keeps others apart.
    number = np.cumsum(np.append(0, doc[1:] != doc[:-1])) << 40
    reach = np.maximum.accumulate(stop + number)
    first = np.flatnonzero(np.append(True, start[1:] + number[1:] > reach[:-1]))
    spans = np.empty(len(first), SPAN)
    spans["doc_id"], spans["start"] = doc[first], start[first]
    spans["stop"] = np.append(reach[first[1:] - 1], reach[-1]) - number[first]
    return spans


def repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """``doc_id, start, stop`` of the bytes covered by strings that an earlier document has.

    ``docs`` has ``doc_id`` (a long) and ``text``. A string counts if ``min_bytes`` of it
    also stand in a document with a smaller id, whatever is removed there. Spans may overlap.
    Texts that equal an earlier document's as a whole aren't covered fully here.
    """
    spark = docs.sparkSession
    bits = bucket_bits(spark)
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor of a batch with the smallest and the largest digest of the texts that have it."""
        for batch in small_batches(batches):
            digest = np.array([xxhash.xxh64_intdigest(t.as_buffer()) for t in batch["text"]], np.uint64)
            found = [(a, digest[text]) for a, text, *_ in anchored_runs(*text_bytes(batch["text"]), min_bytes)]
            anchor, own = (np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.uint64)), *found))
            yield pa.RecordBatch.from_arrays(deal(*_ends(anchor, own, bits)), ["bucket", "anchors", "digests"])

    def in_several(table: pa.Table) -> pa.Table:
        anchor, own = joined(table["anchors"], np.uint64), joined(table["digests"], np.uint64)
        anchor, _, own = _ends(anchor, own, bits)
        buckets, hashes = deal(np.unique(anchor[1:][anchor[1:] == anchor[:-1]]), bits)
        return pa.table({"bucket": buckets, "hashes": hashes})

    several = (texts.mapInArrow(anchors, "bucket int, anchors binary, digests binary")
               .groupBy("bucket").applyInArrow(in_several, "bucket int, hashes binary"))
    shared = spark.sparkContext.broadcast(bitmap(several, bits, ANCHOR_BITS))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs with a shared anchor, once for each batch; the first document's copy settles later ones."""
        for batch in small_batches(batches):
            data, bounds = text_bytes(batch["text"])
            found = []
            for run in anchored_runs(data, bounds, min_bytes):
                some = marked(shared.value, run[0])
                found.append([x[some] for x in run])
            if not sum(len(f[0]) for f in found):
                continue
            anchor, text, start, stop, content = (np.concatenate(x) for x in zip(*found))
            doc = batch["doc_id"].to_numpy()[text]
            sent, settled = _first_owners(anchor, content, doc)
            place = start - bounds[text]
            done = _merge(doc[settled], place[settled], (stop - start + place)[settled] + min_bytes - 1)
            buckets, *cells = deal(anchor[sent], bits, content[sent], doc[sent], place[sent], (stop - start)[sent].astype(np.int32))
            cuts = np.cumsum([0] + [len(c.as_py()) // 8 for c in cells[0]])
            whole = data.tobytes()
            pieces = [whole[a:b + min_bytes - 1] for a, b in zip(start[sent].tolist(), stop[sent].tolist())]
            yield pa.RecordBatch.from_arrays(
                [buckets, *cells, pa.array([pa.compress(b"".join(pieces[a:b]), "zstd", asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                 pa.array([done.tobytes()] + [b""] * (len(buckets) - 1), pa.binary())],
                ["bucket", "anchors", "contents", "docs", "places", "sizes", "bytes", "settled"])

    def resolve(table: pa.Table) -> pa.Table:
        content = joined(table["contents"], np.uint64)
        doc, place, size = joined(table["docs"], np.int64), joined(table["places"], np.int64), joined(table["sizes"], np.int32).astype(np.int64)
        data = b"".join(pa.decompress(packed, int((np.frombuffer(sizes, np.int32) + min_bytes - 1).sum()), "zstd", asbytes=True)
                        for packed, sizes in zip(table["bytes"].to_pylist(), table["sizes"].to_pylist()))
        end = np.cumsum(size + min_bytes - 1)
        first, later = _first_owners(content, content, doc)
        spans = [joined(table["settled"], SPAN)]
        spans.append(_merge(doc[later], place[later], (place + size)[later] + min_bytes - 1))
        # What one document has several times is searched once.
        own, back = np.unique(content[first], return_inverse=True)
        sample = np.empty(len(own), np.int64)
        sample[back] = first
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for part in _anchor_groups(joined(table["anchors"], np.uint64)[sample], doc[sample], size[sample] + min_bytes - 1):
            runs_of = sample[part]
            number, offset, least = earliest_owner([data[end[k] - size[k] - min_bytes + 1:end[k]] for k in runs_of.tolist()], doc[runs_of], min_bytes)
            gone = least < doc[runs_of][number]
            found.append((part[number[gone]], offset[gone]))
        number, offset = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(number, kind="stable")
        number, offset = number[order], offset[order]
        cuts = np.searchsorted(number, np.arange(len(own) + 1))
        count = np.diff(cuts)[back]
        entry = np.repeat(first, count)
        at = place[entry] + offset[np.repeat(cuts[back] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        spans.append(_merge(doc[entry], at, at + min_bytes))
        spans = np.concatenate(spans)
        return pa.table({c: np.ascontiguousarray(spans[c]) for c in SPAN.names})

    return (texts.mapInArrow(runs, "bucket int, anchors binary, contents binary, docs binary, places binary, sizes binary, "
                                   "bytes binary, settled binary")
            .groupBy("bucket").applyInArrow(resolve, "doc_id long, start long, stop long"))


def _anchor_groups(anchor: np.ndarray, doc: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the runs to search together: whole anchors of about ``SLICE_BYTES`` in all.

    Strings are only shared under one anchor. Where one document comes first with everything
    under it, nothing there can be removed, so those runs are left out.
    """
    order = np.argsort(anchor, kind="stable")
    if not len(order):
        return
    first = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1]))
    several = np.minimum.reduceat(doc[order], first) < np.maximum.reduceat(doc[order], first)
    count = np.diff(np.append(first, len(order)))
    order, count = order[np.repeat(several, count)], count[several]
    last = np.cumsum(count)
    reach = np.cumsum(size[order])[last - 1] // SLICE_BYTES
    cuts = last[np.flatnonzero(np.append(reach[1:] != reach[:-1], True)[:len(reach)])]
    yield from (order[a:b] for a, b in zip(np.append(0, cuts[:-1]), cuts))


def _ends(anchor: np.ndarray, digest: np.ndarray, bits: int) -> tuple[np.ndarray, int, np.ndarray]:
    """Arguments for ``deal``: each anchor once, or twice with its smallest and largest digest."""
    order = np.lexsort((digest, anchor))
    anchor, digest = anchor[order], digest[order]
    new = np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]
    last = np.append(new[1:], True)[:len(anchor)]
    low = np.repeat(digest[new], np.diff(np.append(np.flatnonzero(new), len(anchor))))
    keep = new | last & (digest != low)
    return anchor[keep], bits, digest[keep]


def _first_owners(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the runs that belong to the first document with their content, by anchor, and of all others."""
    order = np.lexsort((doc, content, anchor))
    new = np.append(True, (anchor[order][1:] != anchor[order][:-1]) | (content[order][1:] != content[order][:-1]))
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    own = doc[order] == doc[order][first]
    return order[own], order[~own]


def without_repeated_bytes(docs: DataFrame, min_bytes: int = 50, whole_characters: bool = False) -> DataFrame:
    """One row per document: ``doc_id, kept`` (binary), ``n_bytes, n_removed, n_spans``.

    Every byte goes that is covered by a string of ``min_bytes`` bytes which also stands in a
    document with a smaller id. ``whole_characters`` spares characters that a removed span
    covers in part, so that ``kept`` stays valid UTF-8. A null text counts as empty. Rows
    without an id keep their text. Rows with the same id count as one document; they should
    have the same text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.filter(F.octet_length("text") >= min_bytes).select("doc_id", F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copies = (digests.join(first, "digest").filter("doc_id > first_id").select("doc_id").distinct()
              .select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("stop")))
    spans = (repeated_spans(texts, min_bytes).unionByName(copies).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
                data = text.as_buffer().to_pybytes()
                kept, at, n = [], 0, 0
                if starts.is_valid and len(data):
                    start, stop = starts.values.to_numpy(), stops.values.to_numpy()
                    stop = np.where(stop < 0, len(data), stop)
                    for span in _merge(np.zeros(len(start), np.int64), start, stop):
                        a, b = int(span["start"]), int(span["stop"])
                        while whole_characters and a < b and data[a] & 0xC0 == 0x80:
                            a += 1
                        while whole_characters and b > a and b < len(data) and data[b] & 0xC0 == 0x80:
                            b -= 1
                        if b > a:
                            kept.append(data[at:a])
                            at, n = b, n + 1
                kept.append(data[at:])
                rows.append((b"".join(kept), len(data), n))
            size = pa.array([r[1] for r in rows], pa.int64())
            kept = pa.array([r[0] for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], kept, size, pc.subtract(size, pc.binary_length(kept).cast(pa.int64())), pa.array([r[2] for r in rows], pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
