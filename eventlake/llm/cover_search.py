"""Exact top-k search by inner product with cover trees over queries and data.

Vectors that lie close together are packed into blocks of bounded size, and so are the
queries. A task searches one block for one group of queries: both get a tree whose nodes
know a centre and the radius that covers their points. A pair of nodes is skipped when even
its best possible product can't enter the worst of the group's current top lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.llm.components import saved

BLOCK_ROWS = 4096
GROUP_ROWS = 1024
LEAF = 64
FANOUT = 8
PIVOTS = 32


@dataclass
class Node:
    """Rows ``start .. stop - 1`` of a tree's order, within ``radius`` of ``centre``."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """The root of a tree over ``points`` and the order of the points in it.

    A node's points go to the nearest of up to ``FANOUT`` centres, each chosen farthest
    from those before it, until a node is a leaf or all its points are equal.
    """
    order = np.arange(len(points))

    def build(start: int, stop: int) -> Node:
        own = points[order[start:stop]]
        centre = own.mean(0)
        node = Node(start, stop, centre, float(np.sqrt(((own - centre) ** 2).sum(1).max())))
        if stop - start > LEAF and node.radius > 0:
            nearest = ((own - own[0]) ** 2).sum(1)
            owner = np.zeros(len(own), np.int64)
            for k in range(1, FANOUT):
                far = int(nearest.argmax())
                if nearest[far] == 0:
                    break
                away = ((own - own[far]) ** 2).sum(1)
                owner[away < nearest] = k
                nearest = np.minimum(nearest, away)
            by = np.argsort(owner, kind="stable")
            order[start:stop] = order[start:stop][by]
            cuts = start + np.flatnonzero(np.concatenate(([True], np.diff(owner[by]) > 0, [True])))
            if len(cuts) > 2:
                node.children = [build(a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        return node

    return build(0, len(points)), order


class TopLists:
    """The ``k`` best products of every query, ties to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a block of products, one row for each query in ``rows``."""
        some = np.flatnonzero((scores >= self.scores[rows, -1:]).any(1))
        if len(some):
            at = some + rows.start
            scores = np.hstack((self.scores[at], scores[some]))
            ids = np.hstack((self.ids[at], np.broadcast_to(ids, (len(some), len(ids)))))
            ids = np.where(scores == -np.inf, np.iinfo(np.int64).max, ids)
            best = np.lexsort((ids, -scores))[:, :self.k]
            self.scores[at], self.ids[at] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def dual_search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> TopLists:
    """The best ``k`` points of each query by inner product; a point with the query's id is left out."""
    group, query_order = cover_tree(queries)
    root, order = cover_tree(points)
    queries, points, ids = queries[query_order], points[order], ids[order]
    owners = query_ids[query_order]
    best = TopLists(len(queries), k)

    def bound(q: Node, p: Node) -> float:
        length, other = np.sqrt(q.centre @ q.centre), np.sqrt(p.centre @ p.centre)
        most = float(q.centre @ p.centre) + q.radius * other + p.radius * length + q.radius * p.radius
        return most + 1e-9 * (1 + (length + q.radius) * (other + p.radius))  # rounding must not hide a tie

    waiting = [(bound(group, root), group, root)]
    while waiting:
        most, q, p = waiting.pop()
        if most < best.scores[q.start:q.stop, -1].min():
            continue
        if not q.children and not p.children:
            rows = slice(q.start, q.stop)
            scores = queries[rows] @ points[p.start:p.stop].T
            scores[owners[rows, None] == ids[None, p.start:p.stop]] = -np.inf
            best.offer(rows, scores, ids[p.start:p.stop])
            continue
        wide = q.children if q.children and (not p.children or q.radius > p.radius) else None
        pairs = [(q_, p) for q_ in wide] if wide else [(q, p_) for p_ in p.children]
        waiting += sorted(((bound(*x), *x) for x in pairs), key=lambda x: x[0])  # the most promising is searched first
    back = np.argsort(query_order)
    best.scores, best.ids = best.scores[back], best.ids[back]
    return best


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products of every query.

    Both inputs have ``vec_id`` and ``embedding`` with whole-number components. A vector is
    no match for the query with its own id; ties go to the smaller id. Vectors that are
    null, empty, or hold a null or non-finite component take no part, nor do rows without an id
    or vectors of another length than the query's. Products are exact up to 2^53.
    """
    finite = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = [saved(x.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                  .filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))) for x in (vectors, queries)]
    # A few vectors, those with the smallest hashes, say what lies together. Any choice gives the same result.
    pivots = [r.embedding for r in rows[0].orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    blocks, groups = _packed(rows[0], pivots, BLOCK_ROWS), _packed(rows[1], pivots, GROUP_ROWS)
    # Every group of queries meets every block: packed rows, each with thousands of vectors.
    pairs = groups.select(F.col("width"), F.col("ids").alias("query_ids"), F.col("cells").alias("queries")).join(blocks, "width")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                q, p = (np.frombuffer(row[c], np.float64).reshape(-1, row["width"]) for c in ("queries", "cells"))
                best = dual_search(q, query_ids, p, ids, k)
                found = best.scores > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, found.sum(1))), pa.array(best.ids[found]), pa.array(best.scores[found].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    found = (pairs.repartition(4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _packed(rows: DataFrame, pivots: list[list[float]], most: int) -> DataFrame:
    """Vectors near the same pivot in blocks of about ``most``: ``width, ids, cells``."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for cell in batch["embedding"]:
                x = cell.values.to_numpy()
                fit = [float(((np.array(p) - x) ** 2).sum()) if len(p) == len(x) else np.inf for p in pivots]
                cells.append((int(np.argmin(fit)), len(x), x.tobytes()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], *(pa.array([c[i] for c in cells], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary())))],
                                             ["vec_id", "near", "width", "cell"])

    placed = saved(rows.mapInArrow(nearest, "vec_id long, near int, width int, cell binary"))
    parts = placed.groupBy("near", "width").agg(F.ceil(F.count("*") / most).alias("parts"))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table({"width": pa.array([key[1].as_py()], pa.int32()),
                         "ids": pa.array([table["vec_id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                         "cells": pa.array([b"".join(table["cell"].to_pylist())], pa.binary())})

    return (placed.join(parts, ["near", "width"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
            .groupBy("near", "width", "part").applyInArrow(pack, "width int, ids binary, cells binary"))
