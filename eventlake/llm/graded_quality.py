"""Text quality on an ordered scale of grades, by cumulative-link regression.

``P(grade <= k) = sigmoid(threshold_k - score)``: all grades share one weight per hashed
text feature and differ only in their ordered thresholds. Features are the distinct words
of a text and the mix of word shapes (case, digits, punctuation, length, immediate
repeats), so unseen words still tell shouting or symbol noise from prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.words import mix, small_batches, text_bytes, text_slices, word_hashes, word_spans

FEATURE_BITS = 18
SHAPE_WEIGHT = 12.0
#: Classes of bytes: 0 punctuation, 1 small letter or beyond ASCII, 2 capital letter, 3 digit.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = 1
_CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3


@dataclass(frozen=True)
class GradeModel:
    """One weight per hashed feature and the ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for every score and every threshold ``k``."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: feature numbers, values, and the bounds of each text's part."""
    data, bounds = text_bytes(texts)
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    for i, j in text_slices(data, bounds):
        part, own = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        hashes, at = word_hashes(part, own)
        if not len(hashes):
            yield np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(j - i + 1, np.int64)
            continue
        starts, ends, _ = word_spans(part, own)
        again = np.concatenate(([False], hashes[1:] == hashes[:-1]))
        length = np.minimum(np.log2(ends - starts), 5).astype(np.int64)
        shape = (((_CLASS[part[starts]] * 4 + _CLASS[part[ends - 1]]) * 4 + _CLASS[part[(starts + ends) // 2]]) * 6 + length) * 2 + again
        shapes = (mix(shape.astype(np.uint64) + np.uint64(1)) & mask).astype(np.int64)
        words = (hashes & mask).astype(np.int64)
        numbers, values, cuts = [], [], [0]
        for a, b in zip(at[:-1], at[1:]):
            seen = np.unique(words[a:b])
            kinds, n = np.unique(shapes[a:b], return_counts=True)
            numbers += [seen, kinds]
            values += [np.ones(len(seen), np.float32), (n * (SHAPE_WEIGHT / max(1, b - a))).astype(np.float32)]
            cuts.append(cuts[-1] + len(seen) + len(kinds))
        yield np.concatenate(numbers), np.concatenate(values), np.array(cuts)


#: Ratings that a model is fitted to at most; more add little.
MAX_ROWS = 12_000


def drawn_ratings(rated: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """The rows of ``rated (doc_id, grade)`` with the smallest hashes, a few more than ``max_rows``.

    Adds the hash as ``draw``. Rows with a null id or grade are left out. Draw before texts are
    joined, so that only those of the drawn rows are fetched.
    """
    chosen = rated.filter("doc_id IS NOT NULL AND grade IS NOT NULL").withColumn("draw", F.xxhash64("doc_id", "grade"))
    share = 1.1 * max_rows / max(1, chosen.count())
    return chosen.filter(F.col("draw") < int((2 * share - 1) * (1 << 63))) if share < 1 else chosen


def fit_grades(rated: DataFrame, grades: int, max_rows: int = MAX_ROWS, least_docs: int = 4,
               rounds: int = 120) -> GradeModel:
    """Fit the model to ``rated (doc_id, text, grade)`` with grades ``0 .. grades - 1``.

    At most ``max_rows`` rated rows are used, those with the smallest hash of their id, so
    one task can hold them; more ratings than that add little. Rows with a null id or grade
    are left out, a null text counts as empty. Words of fewer than ``least_docs`` rated texts
    get no weight. Without rows all weights are zero.
    """
    chosen = drawn_ratings(rated.select("doc_id", "text", F.col("grade").cast("int").alias("grade")), max_rows).select("text", "grade", "draw")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            cells = []
            for numbers, values, cuts in features(batch["text"]):
                cells += [(numbers[a:b].astype(np.int32).tobytes(), values[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["draw"], batch["grade"], pa.array([c[0] for c in cells], pa.binary()), pa.array([c[1] for c in cells], pa.binary())],
                ["draw", "grade", "numbers", "amounts"])

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("grade", "ascending"), ("numbers", "ascending")]).slice(0, max_rows)
        sizes = np.array([len(x) // 4 for x in table["numbers"].to_pylist()], np.int64)
        model = _train(np.frombuffer(b"".join(table["numbers"].to_pylist()), np.int32).astype(np.int64),
                       np.frombuffer(b"".join(table["amounts"].to_pylist()), np.float32),
                       sizes, table["grade"].to_numpy(), grades, least_docs, rounds)
        return pa.table({"weights": [model.weights.astype(np.float32).tobytes()], "thresholds": [model.thresholds.tobytes()]})

    row = (chosen.mapInArrow(encode, "draw long, grade int, numbers binary, amounts binary")
           .withColumn("sample", F.lit(0)).groupBy("sample").applyInArrow(train, "weights binary, thresholds binary").first())
    if row is None:
        return GradeModel(np.zeros(1 << FEATURE_BITS, np.float32), np.linspace(-1, 1, grades - 1))
    return GradeModel(np.frombuffer(row.weights, np.float32), np.frombuffer(row.thresholds))


def _train(numbers: np.ndarray, values: np.ndarray, sizes: np.ndarray, grade: np.ndarray, grades: int,
           least_docs: int, rounds: int, penalty: float = 0.3) -> GradeModel:
    """Adam on the penalised likelihood over all rows at once."""
    width, n = 1 << FEATURE_BITS, len(grade)
    keep = (np.bincount(numbers, minlength=width) >= least_docs)[numbers]
    row = np.repeat(np.arange(n), sizes)[keep]
    numbers, values = numbers[keep], values[keep].astype(np.float64)
    used, numbers = np.unique(numbers, return_inverse=True)
    share = np.cumsum(np.bincount(grade, minlength=grades) + 1)[:-1] / (n + grades)
    first = np.log(share / (1 - share))
    x = np.concatenate((np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 1e-3))))
    m, v = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, rounds + 1):
        w, low, gaps = x[:len(used)], x[len(used)], np.exp(x[len(used) + 1:])
        cuts = np.concatenate(([-np.inf], low + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(row, values * w[numbers], n)
        upper = 1 / (1 + np.exp(np.clip(score - cuts[grade + 1], -60, 60)))
        lower = 1 / (1 + np.exp(np.clip(score - cuts[grade], -60, 60)))
        # The slope of log(upper - lower) by the score, and by either threshold.
        inside = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / inside, -lower * (1 - lower) / inside
        slope = -(by_upper + by_lower)
        cut = np.bincount(grade, by_upper, grades)[:-1] + np.bincount(grade, by_lower, grades)[1:]
        g = np.concatenate((np.bincount(numbers, values * slope[row], len(used)) - penalty * w,
                            [cut.sum()], [cut[k + 1:].sum() * gaps[k] for k in range(grades - 2)])) / n
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x + 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    weights = np.zeros(width)
    weights[used] = x[:len(used)]
    return GradeModel(weights, x[len(used)] + np.concatenate(([0.0], np.cumsum(np.exp(x[len(used) + 1:])))))


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id, expected_grade, p_top``: the mean grade and the chance of the highest one.

    One row for each row of ``docs``; a null text is graded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = GradeModel(*shared.value)
        for batch in small_batches(batches):
            scores = [np.zeros(0)]
            for numbers, values, cuts in features(batch["text"]):
                sums = np.concatenate(([0.0], np.cumsum(own.weights[numbers] * values, dtype=np.float64)))
                scores.append(sums[cuts[1:]] - sums[cuts[:-1]])
            above = own.above(np.concatenate(scores))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(above.sum(1)), pa.array(above[:, -1])],
                                             ["doc_id", "expected_grade", "p_top"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, expected_grade double, p_top double")
