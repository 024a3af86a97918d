"""Joins with a side that is usually small.

No broadcast is forced: adaptive execution measures the small side once it is computed and
broadcasts it if its bytes are under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_small(big: DataFrame, small: DataFrame, on: list[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, leaving the choice of the join to the measured sizes."""
    return big.join(small, on, how)
