"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Sets that link differ in few shingles, and fewer still of their parity sketches: a sketch
cuts the hash range into blocks and stores the XOR of the shingles in each, so every
differing shingle changes one block at most. Two sets that may differ in ``d`` shingles
therefore share one of any ``d + 1`` blocks, and a join on equal blocks, done for bands of
similar size, finds every link. What meets there is only a candidate: candidates form
clusters, whose members are compared by the Hamming distance of dense parity sketches, a
lower bound of the true difference, and then exactly.

Equal sets are merged before anything is joined. Blocks made of shingles that many
documents share say little, so a document shows others first. Members of a cluster are
compared in blocks of bounded size, and tasks return only the links that join them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components, saved
from eventlake.llm.packed import bitmap, bucket_bits, deal, joined, marked
from eventlake.llm.words import mix, shingle_hashes, small_batches, text_bytes, text_slices, word_hashes

COMMON_IN_BATCH = 12
COMMON_BITS = 24
SKETCH_WORDS = 64
CHUNK = 512
BAND_GROWTH = 1.5


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of every text."""
    data, bounds = text_bytes(texts)
    for i, j in text_slices(data, bounds):
        yield from shingle_hashes(*word_hashes(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]), size)


class BlockKeys:
    """Which blocks of its parity sketch a set shows, for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        # Blocks should hold as many shingles as possible while enough of them have ``least``.
        rate = 1.15 * (1 + 100 / percent) * (100 - percent) / (100 + percent)
        self.least, self.load = 1, 1.0
        for least in range(2, 9):
            for load in np.arange(0.5, 16, 0.25):
                below = np.exp(-load) * sum(load ** k / np.prod(np.arange(1, k + 1, dtype=float)) for k in range(least))
                if (1 - below) / load > rate:
                    self.least, self.load = least, load
        self.bands = [1]
        while self.bands[-1] < 1 << 40:
            self.bands.append(max(self.bands[-1] + 1, int(self.bands[-1] * BAND_GROWTH)))

    def differing(self, a: int, b: int) -> int:
        """The most shingles in which linked sets of these sizes can differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def of(self, shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Join keys of a set; linked sets have at least one key in common."""
        n = len(shingles)
        largest = n * 100 // self.percent
        band = int(np.searchsorted(self.bands, n))
        keys = [self._shown(shingles, common, band, min(largest, self.bands[band]))]
        while largest > self.bands[band]:
            band += 1
            keys.append(self._shown(shingles, common, band, min(largest, self.bands[band])))
        return np.concatenate(keys)

    def _shown(self, shingles: np.ndarray, common: np.ndarray, band: int, partner: int) -> np.ndarray:
        top = self.bands[band]
        blocks = max(self.differing(top, top) + 1, int(top / self.load))
        need = self.differing(len(shingles), partner) + 1
        # The highest 32 bits choose the block, so ascending shingles are grouped by block.
        block = (shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        cuts = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
        total = np.diff(cuts)
        rare = np.diff(np.concatenate(([0], np.cumsum(~common)))[cuts])
        value = np.minimum(rare, self.least) * (self.least + 1) + np.minimum(total, self.least)
        # The value depends on a block's content alone, so equal blocks are shown alike. A set
        # with enough full blocks shows the first of them; any other shows all blocks down to
        # the value at which there are enough.
        shown = np.flatnonzero(value >= self.least * (self.least + 1))[:need]
        if len(shown) < need:
            shown = np.flatnonzero(value >= np.sort(value)[-need])
        parity = np.bitwise_xor.reduceat(np.append(shingles, np.uint64(0)), cuts[:-1])
        parity[total == 0] = 0
        return mix(parity[shown] ^ mix((shown + (band << 40) + 1).astype(np.uint64)))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text)``.

    Documents link if the shared part of their shingles is at least ``percent`` percent of
    all; ``component_id`` is the smallest id reachable by links. Words are compared without
    regard to the case of A-Z. A text of fewer words is one shingle. Texts that are null or
    without words link with nothing, and so do rows without an id, whose component is null.
    Rows that share an id each get a row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    bits = bucket_bits(spark)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and rows with the shingles that many of a batch have."""
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch["text"], shingle_words))
            digests = [_digest(s) for s in sets]
            distinct = list({d: s for d, s in zip(digests, sets)}.values())
            every = np.sort(np.concatenate([np.zeros(0, np.uint64), *distinct]))
            often = np.unique(every[COMMON_IN_BATCH - 1:][every[COMMON_IN_BATCH - 1:] == every[:len(every) - COMMON_IN_BATCH + 1]]) if len(every) >= COMMON_IN_BATCH else every[:0]
            buckets, hashes = deal(often, bits)
            n, m = len(sets), len(buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([batch["doc_id"], pa.nulls(m, pa.int64())]), pa.array([len(s) for s in sets] + [None] * m, pa.int64()),
                 pa.array(digests + [None] * m, pa.int64()), pa.concat_arrays([pa.nulls(n, pa.int32()), buckets]),
                 pa.concat_arrays([pa.nulls(n, pa.binary()), hashes])],
                ["doc_id", "n_shingles", "digest", "bucket", "hashes"])

    measured = saved(texts.mapInArrow(measure, "doc_id long, n_shingles long, digest long, bucket int, hashes binary"))
    common = spark.sparkContext.broadcast(bitmap(measured.filter("bucket IS NOT NULL"), bits, COMMON_BITS))
    sizes = measured.filter("bucket IS NULL").select("doc_id", "n_shingles", "digest")

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = BlockKeys(percent)
        for batch in small_batches(batches):
            found, seen = [np.zeros((0, 2), np.uint64)], set()
            for s in shingle_sets(batch["text"], shingle_words):
                if len(s) and (digest := _digest(s)) not in seen:
                    seen.add(digest)
                    own = keys.of(s, marked(common.value, s))
                    found.append(np.stack((own, np.full(len(own), digest, np.int64).view(np.uint64)), 1))
            table = np.concatenate(found)
            table = table[np.argsort(table[:, 0], kind="stable")]
            yield pa.RecordBatch.from_arrays(deal(np.ascontiguousarray(table[:, 0]), bits, np.ascontiguousarray(table[:, 1])),
                                             ["bucket", "hashes", "sets"])

    def meet(table: pa.Table) -> pa.Table:
        """Link each set with the first that has the same key; repeated links are merged."""
        keys, sets = joined(table["hashes"], np.uint64), joined(table["sets"], np.int64)
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        hub = np.repeat(sets[first], np.diff(np.append(first, len(keys))))
        pairs = np.unique(np.stack((hub, sets), 1)[hub != sets], axis=0)
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    candidates = (texts.filter("doc_id IS NOT NULL").mapInArrow(show, "bucket int, hashes binary, sets binary")
                  .groupBy("bucket").applyInArrow(meet, "a long, b long"))
    clusters = connected_components(candidates).withColumnRenamed("id", "digest").withColumnRenamed("component", "cluster")
    classes = sizes.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    members = saved(classes.join(clusters, "digest").select("first_id", "cluster"))
    links = _verified(texts, members, shingle_words, percent)
    joined_up = connected_components(links).withColumnRenamed("id", "first_id")
    named = classes.join(joined_up, "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    # Documents without words share a digest but not a class.
    return (sizes.join(named, (sizes.digest == named.digest) & (sizes.n_shingles > 0), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def _digest(shingles: np.ndarray) -> int:
    """One number for a set: equal sets have equal ones."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64) if len(shingles) else np.uint64(0)
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _verified(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar documents within each cluster.

    A cluster of many members is cut into chunks, and each pair of chunks is compared by
    itself.
    """
    chunks = members.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    placed = (members.join(chunks, "cluster")
              .withColumn("chunk", F.pmod(F.xxhash64("first_id"), F.col("chunks")).cast("int")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "cluster", "chunk", "chunks")),
                 pa.array([s.tobytes() for s in shingle_sets(batch["text"], shingle_words)], pa.binary())],
                ["doc_id", "cluster", "chunk", "chunks", "shingles"])

    found = (texts.join(placed, texts.doc_id == placed.first_id).select("doc_id", "text", "cluster", "chunk", "chunks")
             .mapInArrow(sets, "doc_id long, cluster long, chunk int, chunks int, shingles binary")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("doc_id", "cluster", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        a, b = linked([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        ids = table["doc_id"].to_numpy()
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return found.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets that connect all which similar pairs would connect."""
    sizes = np.array([len(s) for s in sets], np.int64)
    sketches = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    for row, s in zip(sketches, sets):
        place = (s & np.uint64(SKETCH_WORDS * 64 - 1)).astype(np.int64)
        odd = (np.bincount(place, minlength=SKETCH_WORDS * 64) & 1).astype(np.uint8)
        row[:] = np.packbits(odd, bitorder="little").view(np.uint64)
    group = np.arange(len(sets))
    left, right = [], []
    for i in range(len(sets) - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        most = (sizes[others] + sizes[i]) * (100 - percent) // (100 + percent)
        others = others[np.abs(sizes[others] - sizes[i]) <= most]
        most = (sizes[others] + sizes[i]) * (100 - percent) // (100 + percent)
        apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.int64)
        for j in others[apart <= most]:
            if group[j] != group[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group[group == group[j]] = group[i]
                    left.append(i)
                    right.append(j)
    return np.array(left, np.int64), np.array(right, np.int64)
