"""Near-duplicate vectors by random-hyperplane sign hashing.

Each table hashes a vector to the signs of its products with random hyperplanes; vectors
at a small angle agree in at least one of several tables with the chosen probability.
Members of a bucket are compared by exact cosine. Equal vectors are merged first, buckets
of many different vectors are cut into chunks that are compared pair by pair, and a pair
that meets in several tables counts in the first of them only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components, saved

CHUNK = 1024


def tables_and_bits(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Number of tables and of bits in each, so that buckets stay small and links are found.

    A pair at exactly ``cosine`` shares a bucket in some table with probability ``recall``.
    """
    bits = max(8, min(48, math.ceil(math.log2(max(2, rows)))))
    one = (1 - math.acos(min(1.0, cosine)) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1e-12, 1 - one)))) if one < 1 else 1, bits


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding, label)``.

    Vectors link if their labels are equal and not null and their cosine, in double
    precision, is at least ``cosine``. Vectors that are null, zero or hold a null or
    non-finite component link with nothing, and so do rows without an id. ``kept`` marks
    the smallest id of every component. Vectors of different lengths don't link.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = saved(rows.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    tables, bits = tables_and_bits(classes.count(), cosine, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            signs, unit = [], []
            for cell in batch["embedding"]:
                x = cell.values.to_numpy()
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).standard_normal((tables * bits, len(x)))
                x = x / np.abs(x).max()
                unit.append((x / np.sqrt(x @ x)).tobytes())
                signs.append((planes[len(x)] @ x > 0).reshape(tables, bits) @ (1 << np.arange(bits)))
            yield pa.RecordBatch.from_arrays([batch["first_id"], batch["copies"], batch["label"], pa.array(unit, pa.binary()),
                                              pa.array(signs, pa.list_(pa.int64()))], ["first_id", "copies", "label", "unit", "signs"])

    kind = classes.schema["label"].dataType.simpleString()
    signed = saved(classes.mapInArrow(sign, f"first_id long, copies long, label {kind}, unit binary, signs array<long>"))
    placed = signed.select("first_id", F.posexplode("signs").alias("t", "sign"), F.length("unit").alias("size"), "label").select(
        "first_id", "t", F.xxhash64("label", "size", "t", "sign").alias("bucket"))
    full = (placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
            .select("bucket", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    parts = 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = (placed.join(full, "bucket").withColumn("chunk", F.pmod(F.xxhash64("first_id"), F.col("chunks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
               .select("first_id", "t", "chunk", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("place"),
                       (F.col("chunk") == F.col("other")).alias("own"))
               .withColumn("part", F.pmod("place", F.lit(parts)))
               .join(signed.select("first_id", "copies", "unit", "signs"), "first_id"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place, ids, copies = (table[c].to_numpy() for c in ("place", "first_id", "copies"))
        chunk, own, t = table["chunk"].to_numpy(), table["own"].to_numpy(), table["t"].to_numpy()
        units = table["unit"].to_pylist()
        signs = np.array(table["signs"].to_pylist(), np.int64).reshape(len(ids), -1)
        cuts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1], [True])))
        a, b = [], []
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high - low > 1:
                x = np.frombuffer(b"".join(units[low:high]), np.float64).reshape(high - low, -1)
                i, j = np.nonzero(np.triu(x @ x.T >= cosine, 1))
                i, j = i + low, j + low
                fresh = (own[i] | (chunk[i] != chunk[j])) & ~(signs[i] == signs[j])[:, :t[low]].any(1)
                a.append(i[fresh])
                b.append(j[fresh])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = np.flatnonzero(links)
        a, b = _forest(a, b, len(ids))
        return pa.table({"a": pa.array(np.concatenate((ids[some], ids[a])), pa.int64()),
                         "b": pa.array([None] * len(some) + ids[b].tolist(), pa.int64()),
                         "links": pa.array(np.concatenate((links[some], np.zeros(len(a)))).astype(np.int64))})

    found = saved(meeting.groupBy("part").applyInArrow(compare, "a long, b long, links long"))
    near = found.filter("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    joined_up = connected_components(found.filter("b IS NOT NULL").select("a", "b")).withColumnRenamed("id", "first_id")
    known = (classes.join(near, "first_id", "left").join(joined_up, "first_id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "first_id").alias("component")))
    return (rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
            .join(known.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For links among ``n`` rows, one link from each row to the smallest that it reaches."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = np.minimum(least, least[least])
        if (least == before).all():
            rows = np.flatnonzero(least != np.arange(n))
            return rows, least[rows]
