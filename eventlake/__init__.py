"""eventlake: an event-lake pipeline on Spark DataFrames, Spark SQL and Structured Streaming.

Raw JSON event lines land in a raw zone; they are validated, typed and published to a
processed zone; aggregates go to a curated zone. The same events travel through a keyed
topic (resumable consumer groups, replay) and a work queue (at-least-once delivery,
retries, dead letters, retention). Every job is a DataFrame plan, so Catalyst prunes,
pushes down and plans the shuffles.
"""

__version__ = "0.1.0"
