"""Curated sales, kept current one landing day at a time.

Landing a day can change earlier dates: late purchases add to the day they happened, and a
late signup can move a buyer with all their purchases to another country. So every landing day
leaves a summary: for each user and event date the purchase total and the earliest signup. A
run summarises its own lines, compares the users it touches before and after, and adds the
differences to the sales table. It reads no lines of earlier days, and of the earlier
summaries only the buckets with users that it touches.

A run writes a folder of its own. An entry in the commit log makes its summary that of the day
and its sales table the current one, so a run that breaks off changes nothing, and running a
day again replaces what it had left. Now and then a run stores the summaries of all days
together, so that files stay few.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.operators.attribution import earliest_first
from eventlake.sources.commits import CommitLog

BUCKETS = 32
#: Folders that the summaries may lie in before a run puts them together.
MOST_FOLDERS = 8
SALES_SCHEMA = "event_date date, country string, total decimal(38,2), n_purchases bigint"
SUMMARY_SCHEMA = ("user_id bigint, event_date date, first struct<_ts_null:boolean,_ts:timestamp,_c_null:boolean,_c:string>, "
                  "total decimal(38,2), n bigint, landed string, run string, bucket int")
SUMMARY_COLUMNS = ["user_id", "event_date", "first", "total", "n", "landed", "bucket"]


def user_summary(events: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per user and event date: the earliest signup, purchase total and number, and the user's bucket."""
    signup = F.col("event") == "signup"
    purchase = (F.col("event") == "purchase") & F.col("amount").isNotNull()
    return (events.where(F.col("user_id").isNotNull() & (signup | purchase))
            .groupBy("user_id", "event_date")
            .agg(F.min(F.when(signup, earliest_first(F.col("ts"), F.col("country")))).alias("first"),
                 F.coalesce(F.sum(F.when(purchase, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("total"),
                 F.count_if(purchase).alias("n"))
            .withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")))


def sales_changes(rest: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``event_date, country, total, n_purchases``: what changes when ``new`` takes the place of ``old``.

    All three are user summaries; ``rest`` has those of other landing days. Only users in
    ``old`` or ``new`` are looked at.
    """
    touched = old.select("user_id").union(new.select("user_id")).distinct()
    sides = [rest.join(touched, "user_id", "left_semi").withColumn("side", F.lit(0)),
             old.withColumn("side", F.lit(-1)), new.withColumn("side", F.lit(1))]
    rows = sides[0].unionByName(sides[1]).unionByName(sides[2])
    user = Window.partitionBy("user_id")
    placed = rows.select(
        "event_date", "total", "n", "side",
        F.min(F.when(F.col("side") <= 0, F.col("first"))).over(user)["_c"].alias("before"),
        F.min(F.when(F.col("side") >= 0, F.col("first"))).over(user)["_c"].alias("after")).where("n > 0")
    changes = placed.select("event_date", F.inline(F.array(
        F.struct(F.when(F.col("side") <= 0, F.col("before")).alias("country"), (-F.col("total")).alias("total"), (-F.col("n")).alias("n")),
        F.struct(F.when(F.col("side") >= 0, F.col("after")).alias("country"), F.col("total").alias("total"), F.col("n").alias("n")))))
    return (changes.where(F.col("country").isNotNull()).groupBy("event_date", "country")
            .agg(F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n").alias("n_purchases")))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    """No rows, known as such when a query is planned, so that nothing runs for them."""
    return spark.range(1).where(F.lit(False)).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def _summaries(spark: SparkSession, root: str, days: dict[str, str], buckets: list[int] | None = None) -> DataFrame:
    """The user summaries of ``days``, a dict from each day to the folder that has its own."""
    if not days:
        return _empty(spark, SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
    runs = sorted(set(days.values()))
    current = F.lit(False)
    for run in runs:
        current |= (F.col("run") == run) & F.col("landed").isin([day for day, of in days.items() if of == run])
    found = (spark.read.schema(SUMMARY_SCHEMA).option("basePath", f"{root}/users")
             .parquet(*[f"{root}/users/run={run}" for run in runs]).where(current))
    return (found if buckets is None else found.where(F.col("bucket").isin(buckets))).select(*SUMMARY_COLUMNS)


def _store(summaries: DataFrame, root: str, run: str) -> None:
    summaries.select(*SUMMARY_COLUMNS).repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/users/run={run}")


def _sales(spark: SparkSession, root: str, run: str | None) -> DataFrame:
    return spark.read.schema(SALES_SCHEMA).parquet(f"{root}/sales/{run}") if run else _empty(spark, SALES_SCHEMA)


def apply_landing_day(day_events: DataFrame, day: str, root: str, buckets: int = BUCKETS, reruns: bool = True) -> None:
    """Bring the sales below ``root`` up to date with the events that landed on ``day``.

    Running a day again replaces its part. Without ``reruns`` only the last day can run again,
    and the summaries of earlier ones are merged, as suits a stream of many small batches.
    ``buckets`` must stay what it was for the first run.
    """
    spark, root, run = day_events.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    log = CommitLog(spark, f"{root}/log")
    last = log.last() or {"days": {}, "sales": None}
    others = {d: r for d, r in last["days"].items() if d != day}
    _store(user_summary(day_events, buckets).withColumn("landed", F.lit(day)), root, run)
    new = _summaries(spark, root, {day: run})
    old = _summaries(spark, root, {day: last["days"][day]} if day in last["days"] else {})
    touched = [row.bucket for row in new.select("bucket").union(old.select("bucket")).distinct().collect()]
    rest = _summaries(spark, root, others, touched)
    # The table has a row for each date and country, so a new version costs little.
    (_sales(spark, root, last["sales"]).union(sales_changes(rest, old, new))
     .groupBy("event_date", "country").agg(F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n_purchases").alias("n_purchases"))
     .where("n_purchases > 0").coalesce(1).write.parquet(f"{root}/sales/{run}"))

    days = {**others, day: run}
    if len(set(days.values())) > MOST_FOLDERS:
        whole = uuid.uuid4().hex
        if reruns:
            _store(_summaries(spark, root, days), root, whole)
            days = dict.fromkeys(days, whole)
        else:
            merged = _summaries(spark, root, others).groupBy("user_id", "event_date", "bucket").agg(
                F.min("first").alias("first"), F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n").alias("n"))
            _store(merged.withColumn("landed", F.lit("earlier")), root, whole)
            days = {"earlier": whole, day: run}

    def entry(newest: dict | None) -> dict:
        if (newest or last) != last:
            raise RuntimeError(f"another run changed the sales below {root}; run {day} again")
        return {"days": days, "sales": run}

    log.append(entry)


def read_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """``event_date, country, total_amount, n_purchases`` over all days applied so far."""
    last = CommitLog(spark, f"{root.rstrip('/')}/log").last()
    return (_sales(spark, root.rstrip("/"), last and last["sales"]).where(F.col("event_date").isNotNull())
            .select("event_date", "country", F.col("total").cast("double").alias("total_amount"), "n_purchases"))


def read_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """``country, total_amount`` over all days applied so far, purchases without a date included."""
    last = CommitLog(spark, f"{root.rstrip('/')}/log").last()
    return (_sales(spark, root.rstrip("/"), last and last["sales"]).where("country != ''")
            .groupBy("country").agg(F.sum("total").cast("double").alias("total_amount")))
