"""Collocations from a suffix tree of words that is cut into groups of prefixes.

A phrase's count is the number of leaves below its node in the tree of all word suffixes.
The tree is never built whole. Word counts say how many suffixes start with each word; words
with more than a memory budget are divided by the word that follows, and again by the next.
The resulting prefixes go in groups, and each group builds its own subtrees, four words deep:
its suffixes sorted, with equal ones merged into a leaf and its count. The counts of the
prefixes above the subtrees are known from dividing them.

Suffixes end before words that are too rare to be in any result, at punctuation and at the
end of a text. They travel as packed cells of word numbers; words beyond the numbered ones
are known by 64-bit hashes in a dictionary of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.llm.components import saved
from eventlake.llm.packed import bitmap, bucket_bits, deal, marked
from eventlake.llm.words import mix, prefix_sums, small_batches, span_hashes, text_bytes, text_slices, word_spans

#: Characters that end a piece; no phrase runs across them.
PUNCTUATION = ".,;:!?\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DEPTH = 4
#: Suffixes that one group may hold; a task needs about a hundred bytes for each.
GROUP_SUFFIXES = 1 << 21
BITMAP_BITS = 27
#: So many words are known to all tasks by number, whatever the size of the corpus.
NUMBERED_WORDS = 1 << 20

_ENDS = np.isin(np.arange(256), np.frombuffer(PUNCTUATION.encode(), np.uint8))
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_ENDS] = 32
_STEP = np.uint64(0xD1B54A32D192ED03)


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n, key`` for every word of ``docs (lang, text)``; ``key`` is a hash of both.

    Letters A-Z count as a-z. A null language is ``und``, a null text has no words.
    """
    plain = F.translate("text", PUNCTUATION + "\t" + UPPER, " " * (len(PUNCTUATION) + 1) + UPPER.lower())
    counts = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(plain, " ")).alias("word"))
              .filter("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mix(_hashes(batch["word"]) + _hashes(batch["lang"]) * _STEP)
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    return counts.mapInArrow(keyed, "lang string, word string, n long, key long")


def _hashes(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    return span_hashes(prefix_sums(data), bounds[:-1], bounds[1:])


class Numbering:
    """Short codes for the most frequent words: 1, 2 and so on by frequency; 0 ends a suffix.

    Other words get codes above these, which only hold beside a dictionary of their keys.
    """

    def __init__(self, by_frequency: np.ndarray):
        self.keys = np.concatenate((np.zeros(1, np.uint64), by_frequency))
        self.order = np.argsort(self.keys).astype(np.uint32)
        self.sorted = self.keys[self.order]

    def codes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``keys`` and the dictionary of those without a number."""
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        codes, others = self.order[at], self.sorted[at] != keys
        dictionary, places = np.unique(keys[others], return_inverse=True)
        codes[others] = len(self.keys) + places
        return codes, dictionary


def _suffixes(batch: pa.RecordBatch, frequent: np.ndarray, numbers: Numbering) -> tuple[np.ndarray, np.ndarray]:
    """Codes of up to four words from every place on, one row each, and their dictionary."""
    data, bounds = text_bytes(batch["text"])
    salt = _hashes(pc.fill_null(batch["lang"], "und")) * _STEP
    all_keys, all_joined = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for first, last in text_slices(data, bounds):
        text = data[bounds[first]:bounds[last]]
        plain = _PLAIN[text]
        starts, ends, at = word_spans(plain, bounds[first:last + 1] - bounds[first])
        doc = np.repeat(np.arange(first, last), np.diff(at))
        piece = np.cumsum(_ENDS[text], dtype=np.int64)[starts]
        joined = np.zeros(len(starts), bool)
        joined[:-1] = (piece[1:] == piece[:-1]) & (doc[1:] == doc[:-1])
        all_keys.append(mix(span_hashes(prefix_sums(plain), starts, ends) + salt[doc]))
        all_joined.append(joined)
    keys, goes_on = np.concatenate(all_keys), np.concatenate(all_joined)
    known = marked(frequent, keys)
    goes_on &= known
    goes_on[:-1] &= known[1:]
    codes = np.zeros(len(keys) + DEPTH, np.uint32)
    codes[:len(keys)][known], dictionary = numbers.codes(keys[known])
    here = np.flatnonzero(goes_on)
    rows, alive = [codes[here]], np.ones(len(here), bool)
    goes_on = np.concatenate((goes_on, np.zeros(DEPTH, bool)))
    for k in range(1, DEPTH):
        alive = alive & goes_on[here + k - 1]
        rows.append(codes[here + k] * alive)
    return np.stack(rows), dictionary


def _prefixes(columns: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first one, two and more keys of every suffix."""
    hashes = [columns[0]]
    for column in columns[1:]:
        hashes.append(mix(hashes[-1] * _STEP + column))
    return hashes


def _merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their codes, equal ones merged into a leaf with their count."""
    upper = codes[0].astype(np.uint64) << np.uint64(32) | codes[1]
    lower = codes[2].astype(np.uint64) << np.uint64(32) | codes[3]
    order = np.lexsort((lower, upper))
    upper, lower = upper[order], lower[order]
    new = np.ones(len(order), bool)
    new[1:] = (upper[1:] != upper[:-1]) | (lower[1:] != lower[:-1])
    starts = np.flatnonzero(new)
    return codes[:, order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, the bytes of equal weight side by side, which compresses them best."""
    return pa.compress(np.ascontiguousarray(numbers, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(packed, 4 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view(np.uint32).reshape(-1)


def _nodes(docs: DataFrame, shared, heavy, depth: int, shallow: int, groups: int, least: int) -> DataFrame:
    """``words, n``: phrases of ``shallow`` to ``depth`` words that occur ``least`` times or more.

    ``shared`` and ``heavy`` are broadcasts: the bitmap of words and their numbering, and for
    one, two and more words the sorted hashes of the prefixes that are too large for a group.
    Those are left out.
    """
    def is_heavy(prefixes: np.ndarray, size: int) -> np.ndarray:
        known = heavy.value[size - 1]
        if not len(known):
            return np.zeros(len(prefixes), bool)
        return known[np.minimum(np.searchsorted(known, prefixes), len(known) - 1)] == prefixes

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, numbers = shared.value
        for batch in small_batches(batches):
            codes, dictionary = _suffixes(batch, frequent, numbers)
            codes[depth:] = 0
            keys = np.concatenate((numbers.keys, dictionary))
            if depth < DEPTH:  # Only prefixes that must be divided are counted.
                codes = codes[:, (codes[depth - 1] != 0) & is_heavy(_prefixes(keys[codes[:depth - 1]])[-1], depth - 1)]
            leaves, counts = _merged(codes, np.ones(codes.shape[1], np.int64))
            place = keys[leaves[0]]
            prefix = place
            for size in range(1, depth):
                divided = (place == prefix) & is_heavy(prefix, size)
                if not divided.any():
                    break
                prefix = mix(prefix * _STEP + keys[leaves[size]])
                place = np.where(divided, prefix, place)
            group = (place % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            full, cuts = np.unique(group[order], return_index=True)
            rows = []
            for a, b in zip(cuts, [*cuts[1:], len(order)]):
                own = leaves[:, order[a:b]]
                others = own >= len(numbers.keys)
                used, places = np.unique(own[others], return_inverse=True)
                own[others] = len(numbers.keys) + places
                rows.append((keys[used].tobytes(), _pack(own), _pack(counts[order[a:b]]), b - a))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), *(pa.array(x, t) for x, t in zip(columns, [pa.binary()] * 3 + [pa.int64()]))],
                                             ["group", "dictionary", "codes", "counts", "size"])

    def subtrees(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        numbers = shared.value[1]
        dictionaries = [np.frombuffer(x, np.uint64) for x in table["dictionary"].to_pylist()]
        others, places = np.unique(np.concatenate(dictionaries), return_inverse=True)
        places = np.concatenate((places, [0])).astype(np.uint32) + np.uint32(len(numbers.keys))
        codes, counts, start = [], [], 0
        for own, packed, sizes, size in zip(dictionaries, *(table[c].to_pylist() for c in ("codes", "counts", "size"))):
            part = _unpack(packed, DEPTH * size).reshape(DEPTH, -1)
            if len(own):
                part = np.where(part < len(numbers.keys), part, places[np.maximum(part.astype(np.int64) - len(numbers.keys), 0) + start])
            codes.append(part)
            counts.append(_unpack(sizes, size))
            start += len(own)
        leaves, sizes = _merged(np.concatenate(codes, axis=1), np.concatenate(counts).astype(np.int64))
        keys = np.concatenate((numbers.keys, others))
        new, nodes, totals = np.zeros(len(sizes), bool), [], []
        new[:1] = True
        for size in range(1, depth + 1):
            new[1:] |= leaves[size - 1, 1:] != leaves[size - 1, :-1]
            if size >= shallow:
                starts = np.flatnonzero(new)
                total = np.add.reduceat(sizes, starts)
                kept = (leaves[size - 1, starts] != 0) & (total >= least)
                words = keys[leaves[:size, starts[kept]]]
                total = total[kept]
                if size < depth:
                    whole = ~is_heavy(_prefixes(words)[-1], size)
                    words, total = words[:, whole], total[whole]
                nodes += words.T.view(np.int64).tolist()
                totals += total.tolist()
        return pa.table({"words": pa.array(nodes, pa.list_(pa.int64())), "n": pa.array(totals, pa.int64())})

    return (docs.select("lang", "text").mapInArrow(cells, "group long, dictionary binary, codes binary, counts binary, size long")
            .groupBy("group").applyInArrow(subtrees, "words array<long>, n long"))


def phrase_counts(docs: DataFrame, words: DataFrame, min_count: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``words, n`` for every phrase of two to four words that occurs ``min_count`` times or more.

    ``words`` are the ``word_counts`` of ``docs``; phrases are arrays of their keys.
    """
    spark = docs.sparkSession
    bits = bucket_bits(spark)
    common = words.filter(F.col("n") >= min_count)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(deal(np.sort(batch["key"].to_numpy().view(np.uint64)), bits), ["bucket", "hashes"])

    frequent = bitmap(common.select("key").mapInArrow(pack, "bucket int, hashes binary"), bits, BITMAP_BITS)
    numbered = common.orderBy(F.desc("n"), "key").limit(NUMBERED_WORDS).select("key").toPandas()["key"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast((frequent, Numbering(numbered.view(np.uint64))))
    total = common.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 2 ** 20 prefixes of each length are too large for a group, however large the corpus is.
    limit = max(group_suffixes, total >> 20)
    groups = max(2 * total // limit, int(spark.conf.get("spark.sql.shuffle.partitions")))
    large = common.filter(F.col("n") > limit).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    heavy, divided = [np.sort(large)] + [np.zeros(0, np.uint64)] * (DEPTH - 1), []
    for depth in range(2, DEPTH):
        if not len(heavy[depth - 2]):
            break
        nodes = _nodes(docs, shared, spark.sparkContext.broadcast(heavy), depth, depth, groups, limit + 1).toPandas()
        if len(nodes):
            heavy = [*heavy]
            heavy[depth - 1] = np.sort(_prefixes(np.array([list(w) for w in nodes["words"]], np.int64).view(np.uint64).T)[-1])
            divided += [([int(k) for k in w], int(n)) for w, n in zip(nodes["words"], nodes["n"])]
    found = _nodes(docs, shared, spark.sparkContext.broadcast(heavy), DEPTH, 2, groups, min_count)
    return found.union(spark.createDataFrame(divided, "words array<long>, n long").filter(F.col("n") >= min_count))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The phrases of each language whose words keep together best: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``. Phrases have two to four words and occur ``a`` times,
    ``min_count`` at least. Cut in two at its weakest place, a phrase has parts that occur
    ``l`` and ``r`` times; ``score`` is a million where neither part stands elsewhere. ``n``
    counts the language's words. A phrase is left out if a longer one around it occurs
    ``covered_percent`` of ``a`` times or more. Ties go to the more frequent phrase, then by
    text. A null language is ``und``; null and empty texts have no words.
    """
    words = saved(word_counts(docs))
    phrases = saved(phrase_counts(docs, words, min_count, group_suffixes))
    common = words.filter(F.col("n") >= min_count)
    parts = phrases.union(common.select(F.array("key"), "n"))

    # A longer phrase that covers one also covers it through phrases of one word more.
    size = F.size("words")
    around = (phrases.filter(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n")
              .groupBy("words").agg(F.max("n").alias("longer")))
    wide = "decimal(20,0)"
    alone = (phrases.join(around, "words", "left")
             .filter(F.coalesce(100 * F.col("longer").cast(wide) < covered_percent * F.col("n").cast(wide), F.lit(True)))
             .select("words", F.col("n").alias("a")))

    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    score = F.expr(f"CAST(2000000 AS {wide}) * CAST(a AS {wide}) DIV CAST(l + r AS {wide})")
    scored = (cuts.join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
              .join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
              .groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("words", "a", "cut.l", "cut.r", "cut.score"))

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = saved(scored.join(common.select("lang", F.col("key").alias("first")), F.element_at("words", 1) == F.col("first")).drop("first")
                 .withColumn("rank", F.rank().over(by_score)).filter(F.col("rank") <= top).drop("rank"))
    texts = (best.select("words", F.posexplode("words").alias("at", "key")).join(common.select("key", "word"), "key")
             .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("texts"))
             .select("words", F.concat_ws(" ", "texts.word").alias("phrase")))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (best.join(texts, "words").withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .filter(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
