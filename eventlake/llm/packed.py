"""Hashed values shuffled as packed columns instead of one row each.

A corpus has billions of words and shingles. Each task sorts the hashes of a batch, which
also merges repeats, and cuts them into buckets by their highest bits; a bucket's values
travel as one binary cell. The number of buckets follows ``spark.sql.shuffle.partitions``,
so a bucket's share of the data stays what the session was sized for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Results in which the driver fetches a bitmap, one after the other.
FETCHES = 8


def bucket_bits(spark: SparkSession) -> int:
    """Bits of a hash that name its bucket: about eight buckets for each shuffle partition."""
    return max(1, (8 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def deal(hashes: np.ndarray, bits: int, *columns: np.ndarray) -> list[pa.Array]:
    """Cut ascending ``hashes`` and the columns beside them into buckets.

    Returns the bucket numbers and one binary array for the hashes and for each column;
    buckets without values have no row.
    """
    cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    return [pa.array(full, pa.int32()),
            *(pa.array([x[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())
              for x in (hashes, *columns))]


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The values of all cells of a packed column, one after the other."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


class PackedBitmap:
    """A bitmap in compressed parts, which unpickles as the whole array of its bytes.

    The driver only passes the parts on; the tasks that read the bitmap expand it.
    """

    def __init__(self, parts: dict[int, bytes], count: int, part_bytes: int) -> None:
        self.parts, self.count, self.part_bytes = parts, count, part_bytes

    def __reduce__(self) -> tuple:
        return _expanded, (self.parts, self.count, self.part_bytes)


def _expanded(parts: dict[int, bytes], count: int, part_bytes: int) -> np.ndarray:
    whole = np.zeros((count, part_bytes), np.uint8)
    for number, marks in parts.items():
        whole[number] = np.frombuffer(pa.decompress(marks, part_bytes, "zstd"), np.uint8)
    return whole.reshape(-1)


def bitmap(found: DataFrame, bits: int, size_bits: int) -> PackedBitmap:
    """A bit for each hash, at the place that its ``size_bits`` highest bits name.

    ``found`` has ``bucket`` and the packed column ``hashes``. Every bucket owns its part of
    the bitmap, whose size is fixed, so the driver gets ``2 ** size_bits / 8`` bytes at most
    however large the corpus is, and few for a small one. Different hashes may share a bit.
    Broadcast it for ``marked``.
    """
    own = max(3, size_bits - bits)

    def part(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        marks = np.zeros(1 << own, bool)
        place = joined(table["hashes"], np.uint64) << np.uint64(bits) >> np.uint64(64 - own)
        marks[place.astype(np.int64)] = True
        packed = pa.compress(np.packbits(marks, bitorder="little").tobytes(), "zstd", asbytes=True)
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "marks": pa.array([packed], pa.binary())})

    # Dealt anew, the parts reach the driver in a few small results, however they were grouped.
    parts = found.select("bucket", "hashes").groupBy("bucket").applyInArrow(part, "bucket int, marks binary").repartition(FETCHES)
    return PackedBitmap({row.bucket: bytes(row.marks) for row in parts.toLocalIterator()}, 1 << bits, (1 << own) // 8)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in a broadcast ``bitmap``."""
    place = hashes >> np.uint64(64 - (len(bits).bit_length() + 2))
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
