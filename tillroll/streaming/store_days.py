"""Per store-day purchase revenue and return alerts from a stream of lines.

Lines count only when they load before midnight starting sale date + 4
days; later lines are dropped and counted.  Only a line's own load time
decides, so a line with a future date changes no other day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.codes import is_purchase, is_return
from tillroll.streaming.lines import accepted_on_time, job_dir, read_batches, read_line_stream, run_to_completion, write_batch

LATENESS_DAYS = 4
OPEN_DAYS = -1  # stands for a batch id in the alert table: alerts of days that can still change

DAY_UPDATES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("day_ts", T.TimestampType()),
        T.StructField("purchase_amt", T.DecimalType(22, 2)),
        T.StructField("lines", T.LongType()),
    ]
)

LATE_COUNTS = T.StructType([T.StructField("store", T.LongType()), T.StructField("late_lines", T.LongType())])


def _day_stream(stream: DataFrame, lateness_days: int) -> DataFrame:
    """Lines accepted on time, by sale day.

    Only a line's own load time decides.  A watermark on the sale day would
    drop accepted lines after one with a future date; without it the state
    holds a row per store and day.
    """
    return stream.where(accepted_on_time(lateness_days)).withColumn("day_ts", F.to_timestamp("saledate"))


def _latest(updates: DataFrame, keys, values) -> DataFrame:
    """The last update of each key across batches."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, "_v.*")


def _count_late(stream: DataFrame, root: str, lateness_days: int) -> None:
    late = stream.where(F.col("saledate").isNotNull() & ~accepted_on_time(lateness_days))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("store").agg(F.count(F.lit(1)).alias("late_lines")), os.path.join(root, "late"), batch_id)

    run_to_completion(late, process, os.path.join(root, "_checkpoint_late"))


def late_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped as too late, per store, over all batches so far."""
    return read_batches(spark, os.path.join(root, "late"), LATE_COUNTS).groupBy("store").agg(F.sum("late_lines").alias("late_lines"))


def streaming_store_day_revenue(
    spark: SparkSession, source, target: str | None = None, lateness_days: int = LATENESS_DAYS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-store daily purchase revenue kept current from a stream; returns the current table."""
    root = job_dir(spark, "store_day_revenue_stream", source, target)
    stream = read_line_stream(spark, source, max_files_per_trigger)
    agg = (
        _day_stream(stream, lateness_days)
        .where(is_purchase())
        .groupBy("store", "day_ts")
        .agg(F.sum("amt").alias("purchase_amt"), F.count(F.lit(1)).alias("lines"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(root, "updates"), batch_id)

    run_to_completion(agg, process, os.path.join(root, "_checkpoint"), output_mode="update")
    _count_late(stream, root, lateness_days)
    current = _latest(read_batches(spark, os.path.join(root, "updates"), DAY_UPDATES), ["store", "day_ts"], ["purchase_amt", "lines"])
    return current.select("store", F.to_date("day_ts").alias("saledate"), "purchase_amt", "lines")


RETURN_UPDATES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("day_ts", T.TimestampType()),
        T.StructField("purchase_amt", T.DecimalType(22, 2)),
        T.StructField("return_amt", T.DecimalType(22, 2)),
        T.StructField("return_lines", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("saledate", T.DateType()),
        T.StructField("purchase_amt", T.DecimalType(22, 2)),
        T.StructField("return_amt", T.DecimalType(22, 2)),
        T.StructField("return_lines", T.LongType()),
    ]
)


def _alerting(df: DataFrame, min_lines: int, share: float) -> DataFrame:
    return df.where((F.col("return_lines") >= min_lines) & (F.col("return_amt") >= F.col("purchase_amt") * share))


def streaming_return_alerts(
    spark: SparkSession,
    source,
    target: str | None = None,
    min_lines: int = 5,
    share: float = 0.5,
    lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Store-days whose returns reach ``share`` of purchases, from a stream of lines.

    Each micro-batch records the updated day totals.  A day is alerted once,
    in the batch where it closes (no line loaded from then on is accepted).
    When all that has arrived is read, days still open are alerted on their
    current totals, in a part of the alert table that each run replaces.
    Returns the alert table.
    """
    root = job_dir(spark, "return_alerts_stream", source, target)
    updates_dir = os.path.join(root, "updates")
    alerts_dir = os.path.join(root, "alerts")
    zero = F.lit(0).cast("decimal(22,2)")
    agg = (
        _day_stream(read_line_stream(spark, source, max_files_per_trigger), lateness_days)
        .where(is_purchase() | is_return())
        .groupBy("store", "day_ts")
        .agg(
            F.coalesce(F.sum(F.when(is_purchase(), F.col("amt"))), zero).alias("purchase_amt"),
            F.coalesce(F.sum(F.when(is_return(), F.col("amt"))), zero).alias("return_amt"),
            F.count(F.when(is_return(), F.lit(1))).alias("return_lines"),
            F.max("loaded_at").cast("timestamp").alias("loaded_at"),
        )
    )
    values = ["purchase_amt", "return_amt", "return_lines"]

    def fresh_alerts(totals: DataFrame, before: int | None = None) -> DataFrame:
        """Alerts of days that no earlier batch has closed."""
        done = read_batches(spark, alerts_dir, ALERTS, before).where(F.col("batch_id") != OPEN_DAYS).select("store", "saledate")
        found = _alerting(totals, min_lines, share).select("store", F.to_date("day_ts").alias("saledate"), *values)
        return found.join(done, ["store", "saledate"], "left_anti")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_dir, batch_id)
        totals = _latest(read_batches(spark, updates_dir, RETURN_UPDATES).where(F.col("batch_id") <= batch_id), ["store", "day_ts"], [*values, "loaded_at"])
        horizon = totals.agg(F.max("loaded_at")).first()[0]
        if horizon is None:
            return
        closed = totals.where(F.col("day_ts") <= F.lit(horizon) - F.expr(f"INTERVAL {lateness_days} DAYS"))
        write_batch(fresh_alerts(closed, batch_id), alerts_dir, batch_id)

    run_to_completion(agg, process, os.path.join(root, "_checkpoint"), output_mode="update")
    totals = _latest(read_batches(spark, updates_dir, RETURN_UPDATES), ["store", "day_ts"], values)
    write_batch(fresh_alerts(totals), alerts_dir, OPEN_DAYS)
    return read_batches(spark, alerts_dir, ALERTS).drop("batch_id")


# The final tables the streams converge to, stated over the whole line table.
STREAMING_STORE_DAY_REVENUE_SQL = """
SELECT store, saledate, sum(amt) AS purchase_amt, count(*) AS lines FROM txn_lines
WHERE saledate IS NOT NULL AND loaded_at < CAST(saledate + 4 AS TIMESTAMP) AND upper(trim(stype)) = 'P'
GROUP BY store, saledate
"""

STREAMING_RETURN_ALERTS_SQL = """
SELECT * FROM (
  SELECT store, saledate,
    coalesce(sum(CASE WHEN upper(trim(stype)) = 'P' THEN amt END), 0) AS purchase_amt,
    coalesce(sum(CASE WHEN upper(trim(stype)) = 'R' THEN amt END), 0) AS return_amt,
    count(CASE WHEN upper(trim(stype)) = 'R' THEN 1 END) AS return_lines
  FROM txn_lines
  WHERE saledate IS NOT NULL AND loaded_at < CAST(saledate + 4 AS TIMESTAMP) AND upper(trim(stype)) IN ('P', 'R')
  GROUP BY store, saledate)
WHERE return_lines >= 5 AND return_amt >= purchase_amt * 0.5
"""
