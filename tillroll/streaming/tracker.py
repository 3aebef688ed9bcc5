"""When each store-month first became a clean trading month, from a stream of lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import SKIPPED_MONTH, outside_months
from tillroll.functions.codes import is_purchase
from tillroll.streaming.lines import job_dir, read_batches, read_line_stream, run_to_completion, write_batch

DAY_FIRSTS = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("yr", T.IntegerType()),
        T.StructField("mth", T.IntegerType()),
        T.StructField("saledate", T.DateType()),
        T.StructField("first_loaded", T.TimestampType()),
    ]
)

REACHED = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("yr", T.IntegerType()),
        T.StructField("mth", T.IntegerType()),
        T.StructField("reached_at", T.TimestampType()),
    ]
)


def day_firsts(lines: DataFrame, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Per store and purchase date: when its first purchase line loaded."""
    purchases = lines.where(is_purchase() & F.col("saledate").isNotNull() & outside_months("saledate", skip))
    return purchases.groupBy(
        "store", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"), "saledate"
    ).agg(F.min("loaded_at").alias("first_loaded"))


def reached(firsts: DataFrame, min_days: int) -> DataFrame:
    """Months with ``min_days`` purchase dates, and when the last needed date first loaded.

    At most 31 dates per store-month, so each window partition is small.
    """
    w = Window.partitionBy("store", "yr", "mth").orderBy("first_loaded", "saledate")
    return (
        firsts.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == min_days)
        .select("store", "yr", "mth", F.col("first_loaded").alias("reached_at"))
    )


def streaming_clean_month_tracker(
    spark: SparkSession, source, target: str | None = None, min_days: int = 20, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Report each store-month once, when it first reaches ``min_days`` purchase dates."""
    root = job_dir(spark, "clean_month_tracker_stream", source, target)
    firsts_dir = os.path.join(root, "firsts")
    reached_dir = os.path.join(root, "reached")
    keys = ["store", "yr", "mth"]

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(day_firsts(batch), firsts_dir, batch_id)
        touched = read_batches(spark, firsts_dir, DAY_FIRSTS).where(F.col("batch_id") == batch_id).select(*keys).distinct()
        firsts = (
            read_batches(spark, firsts_dir, DAY_FIRSTS)
            .where(F.col("batch_id") <= batch_id)
            .join(touched, keys, "left_semi")
            .groupBy(*keys, "saledate")
            .agg(F.min("first_loaded").alias("first_loaded"))
        )
        done = read_batches(spark, reached_dir, REACHED, before=batch_id).select(*keys)
        write_batch(reached(firsts, min_days).join(done, keys, "left_anti"), reached_dir, batch_id)

    run_to_completion(read_line_stream(spark, source, max_files_per_trigger), process, os.path.join(root, "_checkpoint"))
    return read_batches(spark, reached_dir, REACHED).select("store", "yr", "mth", "reached_at")


STREAMING_CLEAN_MONTH_TRACKER_SQL = """
SELECT store, yr, mth, first_loaded AS reached_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store, yr, mth ORDER BY first_loaded, saledate) AS n FROM (
    SELECT store, year(saledate) AS yr, month(saledate) AS mth, saledate, min(loaded_at) AS first_loaded
    FROM txn_lines
    WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
      AND NOT (saledate >= DATE '2005-08-01' AND saledate < DATE '2005-09-01')
    GROUP BY 1, 2, 3, 4))
WHERE n = 20
"""
