"""Language-model scores from word counts and a log-frequency Bloom filter of word pairs.

The filter stores a pair's count as its logarithm: the pair is inserted once for each level
up to that of its count, and a lookup asks for one level after the other until one is
missing. The filter lies in parts, one for each bucket of pairs, and a part's size follows
the pairs it holds, so every pair counts and the filter is never overfull.

The texts to score are packed into blocks. A block sends each of its pairs once to the part
that knows it, and gets back a level for each, in the same order. Frequent words are broadcast
with exact counts, up to a fixed number; the others are looked up like the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import saved
from eventlake.llm.packed import bucket_bits, deal, joined
from eventlake.llm.words import mix, small_batches, text_bytes, text_slices, word_hashes

END = np.uint64(0x243F6A8885A308D3)
FREQUENT_WORDS = 1 << 20
PROBES = 10
#: Bits of the filter for each probe of an insertion, beyond the first: half of all bits are set then.
FILL = 1 / math.log(2) - 1
#: The filter has at least two to this power bits in all, so that small corpora get exact levels.
FILTER_BITS = 28
COUNT_BYTES = 32 << 20
PAIR_WEIGHT = 0.2


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of the texts, each text closed by an end token, and each text's first token."""
    data, bounds = text_bytes(texts)
    found, starts, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for i, j in text_slices(data, bounds):
        words, at = word_hashes(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
        found.append(np.insert(words, at[1:], END))
        starts.append(n + at[:-1] + np.arange(j - i))
        n += len(found[-1])
    return np.concatenate(found), np.concatenate(starts)


def pairs(words: np.ndarray, bits: int) -> np.ndarray:
    """A hash of each token and the one before it; the first token of a text follows an end.

    Of the hash only the bucket's ``bits`` and the next 32 are kept, the others are 0.
    """
    whole = mix(np.concatenate(([END], words[:-1])) * np.uint64(0x9E3779B97F4A7C15) + words)
    return whole >> np.uint64(32 - bits) << np.uint64(32 - bits)


def _in_bucket(pair: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits that tell a pair from others of its bucket."""
    return (pair >> np.uint64(32 - bits)).astype(np.uint32)


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and the sum of the counts of each."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)


def _steps(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and step of each pair's probes at one level, before they are scaled to a filter."""
    first = mix(keys.astype(np.uint64) + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64)))
    return first, mix(first) | np.uint64(1)


def _places(first: np.ndarray, step: np.ndarray, probe: int, size: int) -> np.ndarray:
    return ((first + step * np.uint64(probe) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def filter_part(keys: np.ndarray, counts: np.ndarray, least: int = 8) -> np.ndarray:
    """A filter of ``least`` bits or more, packed, that holds the level of each pair's count."""
    level = np.log2(counts).astype(np.int64) + 1
    size = max(least, math.ceil(PROBES * int(level.sum()) * (1 + FILL) / 8) * 8)
    part = np.zeros(size, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        first, step = _steps(keys[level >= k], k)
        for probe in range(PROBES):
            part[_places(first, step, probe, size)] = True
    return np.packbits(part, bitorder="little")


def pair_levels(keys: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The level stored for each pair, 0 where there is none."""
    level = np.zeros(len(keys), np.uint8)
    left = np.arange(len(keys) if len(part) else 0)
    while len(left):
        first, step = _steps(keys[left], int(level[left[0]]) + 1)
        for probe in range(PROBES):
            place = _places(first, step, probe, len(part) * 8)
            there = (part[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            left, first, step = left[there], first[there], step[there]
        level[left] += 1
    return level


@dataclass(frozen=True)
class PairModel:
    """Counts of all tokens and levels of all pairs, by bucket, and the broadcast part.

    That part holds the frequent words with their counts, and which buckets have further words.
    """

    parts: DataFrame
    total: int
    distinct: int
    bucket_bits: int
    shared: Broadcast


def fit_pairs(docs: DataFrame) -> PairModel:
    """Count the tokens and token pairs of ``docs (text)``; a null text is one end token."""
    spark = docs.sparkSession
    bits = bucket_bits(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "words", "word_counts", "pairs", "pair_counts"]
        for batch in small_batches(batches, COUNT_BYTES):
            words, _ = tokens(batch["text"])
            word, n = np.unique(words, return_counts=True)
            cells = deal(word, bits, n.astype(np.uint32))
            none = pa.nulls(len(cells[0]), pa.binary())
            yield pa.RecordBatch.from_arrays([*cells, none, none], names)
            pair, n = np.unique(pairs(words, bits), return_counts=True)
            bucket, _, *cells = deal(pair, bits, _in_bucket(pair, bits), n.astype(np.uint32))
            none = pa.nulls(len(bucket), pa.binary())
            yield pa.RecordBatch.from_arrays([bucket, none, none, *cells], names)

    def fill(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        word, n = _summed(joined(table["words"], np.uint64), joined(table["word_counts"], np.uint32))
        part = filter_part(*_summed(joined(table["pairs"], np.uint32), joined(table["pair_counts"], np.uint32)), least=max(8, 1 << FILTER_BITS >> bits))
        frequent = np.zeros(len(word), bool)
        frequent[np.argsort(-n, kind="stable")[:FREQUENT_WORDS >> bits]] = True
        cells = [x.tobytes() for x in (word[frequent], n[frequent], word[~frequent], n[~frequent], part)]
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "total": [int(n.sum())], "distinct": [len(word)],
                         **{name: pa.array([x], pa.binary()) for name, x in zip(("frequent", "frequent_counts", "words", "counts", "part"), cells)}})

    parts = saved(docs.select("text").mapInArrow(count, "bucket int, words binary, word_counts binary, pairs binary, pair_counts binary")
                  .groupBy("bucket").applyInArrow(fill, "bucket int, total long, distinct long, frequent binary, frequent_counts binary, "
                                                        "words binary, counts binary, part binary"))
    total, distinct, more = 0, 0, np.zeros(1 << bits, bool)
    word, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row in parts.select("bucket", "total", "distinct", "frequent", "frequent_counts", (F.length("words") > 0).alias("more")).toLocalIterator():
        total, distinct, more[row.bucket] = total + row.total, distinct + row.distinct, row.more
        word.append(np.frombuffer(row.frequent, np.uint64))
        n.append(np.frombuffer(row.frequent_counts, np.int64))
    word, n = np.concatenate(word), np.concatenate(n)
    order = np.argsort(word)
    return PairModel(parts.select("bucket", "words", "counts", "part"), total, distinct, bits,
                     spark.sparkContext.broadcast((word[order], n[order], more)))


def _counts(words: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each word, 0 for those that are not among the ``known`` ones, which ascend."""
    place = np.searchsorted(known, words)
    return np.where((np.append(known, END)[place] == words) & (place < len(known)), np.append(counts, 0)[place], 0)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in compressed blocks, each named by a digest of what it holds."""
    for batch in small_batches(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        data = sink.getvalue().to_pybytes()
        name = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), pa.array([data], pa.binary())], ["block", "data"])


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs (doc_id, text)``.

    Scores are log10 probabilities of the whole text and its end. ``base_score`` uses each
    token's count alone; ``score`` also the token before it, if the model has seen that: a
    fixed part of the probability is the share of its occurrences that this token followed.
    ``n_known`` counts tokens that the model has seen. A null text counts as empty.
    """
    shared, bits = model.shared, model.bucket_bits
    total, distinct = model.total, model.distinct

    def frequent_counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts from the broadcast part, and which words may be among the further ones."""
        known, counts, more = shared.value
        n = _counts(words, known, counts)
        return n, (n == 0) & more[(words >> np.uint64(64 - bits)).astype(np.int64)]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                words, _ = tokens(pa.ipc.open_stream(data.as_buffer()).read_all()["text"])
                word, pair = np.unique(np.append(END, words)), np.unique(pairs(words, bits))
                bucket, cells = deal(word[frequent_counts(word)[1]], bits)
                yield pa.RecordBatch.from_arrays([bucket, pa.array([block] * len(bucket), pa.int64()), cells, pa.nulls(len(bucket), pa.binary())],
                                                 ["bucket", "block", "words", "pairs"])
                bucket, _, cells = deal(pair, bits, _in_bucket(pair, bits))
                yield pa.RecordBatch.from_arrays([bucket, pa.array([block] * len(bucket), pa.int64()), pa.nulls(len(bucket), pa.binary()), cells],
                                                 ["bucket", "block", "words", "pairs"])

    def answer(key: tuple[pa.Scalar, ...], asked: pa.Table, part: pa.Table) -> pa.Table:
        counts = _counts(joined(asked["words"], np.uint64), joined(part["words"], np.uint64), joined(part["counts"], np.int64))
        levels = pair_levels(joined(asked["pairs"], np.uint32), joined(part["part"], np.uint8))

        def cells(values: np.ndarray, column: str, width: int) -> pa.Array:
            """The values in cells that match those of the column they answer."""
            sizes = pc.fill_null(pc.binary_length(asked[column]), 0).to_numpy() // width * values.itemsize
            ends = np.cumsum(np.append(0, sizes)).astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), len(asked), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])

        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "counts": cells(counts, "words", 8), "levels": cells(levels, "pairs", 4)})

    def score(key: tuple[pa.Scalar, ...], blocks: pa.Table, answers: pa.Table) -> pa.Table:
        # Equal blocks ask the same and get equal answers.
        found = [dict(sorted((b, x) for b, x in zip(answers["bucket"].to_pylist(), answers[name].to_pylist()) if x)) for name in ("counts", "levels")]
        further, levels = (np.frombuffer(b"".join(x.values()), kind) for x, kind in zip(found, (np.int64, np.uint8)))
        scored = []
        for data in blocks["data"].to_pylist():
            rows = pa.ipc.open_stream(data).read_all()
            words, starts = tokens(rows["text"])
            # The first token follows an end, as do all that begin a text.
            own, back = np.unique(np.append(END, words), return_inverse=True)
            n, asked = frequent_counts(own)
            pair, place = np.unique(pairs(words, bits), return_inverse=True)
            if (asked.sum(), len(pair)) != (len(further), len(levels)):
                raise RuntimeError("the texts changed while they were scored")
            n[asked] = further
            before, n, level = n[back][:-1], n[back][1:], levels[place].astype(np.float64)
            followed = np.where(level > 0, np.minimum(1.0, 2.0 ** (level - 1) / np.maximum(before, 1)), 0.0)
            base = (n + 0.5) / (total + 0.5 * (distinct + 1))
            mixed = np.where(before > 0, PAIR_WEIGHT * followed + (1 - PAIR_WEIGHT) * base, base)
            sums = [np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64), np.log10(base), np.log10(mixed))]
            scored.append(pa.table([rows["doc_id"], pa.array(np.diff(starts, append=len(words))), *map(pa.array, sums)],
                                   ["doc_id", "n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_tables(scored) if scored else pa.table({name: pa.array([], kind) for name, kind in (
            ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()))})

    # Both uses of the blocks read one shuffle.
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packed, "block long, data binary").repartition("block")
    answers = (blocks.mapInArrow(ask, "bucket int, block long, words binary, pairs binary").groupBy("bucket")
               .cogroup(model.parts.groupBy("bucket")).applyInArrow(answer, "block long, bucket int, counts binary, levels binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
