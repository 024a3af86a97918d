"""Run counters collected while a job writes, without a second scan (``Observation``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation


def observed_metrics(counter: Observation) -> dict | None:
    """Metrics of an observation, or None when the observed node did not report (adaptive
    execution removes plan parts that it proves empty)."""
    try:
        return counter.get
    except Exception:  # Py4J raises a bare assertion when no metrics row was produced
        return None


def observed_count(counter: Observation, name: str, fallback: DataFrame) -> int:
    """The observed count ``name``, or ``fallback.count()`` when nothing was reported."""
    metrics = observed_metrics(counter)
    if metrics is None or name not in metrics:
        return fallback.count()
    return int(metrics[name])
