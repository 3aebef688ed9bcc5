"""Passing each transaction line on once, the first time it arrives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import TXN_LINES
from tillroll.streaming.lines import job_dir, read_batches, read_line_stream, run_to_completion, write_batch

LINE_KEY = ["store", "register", "trannum", "seq", "saledate"]
COLUMNS = TXN_LINES.fieldNames()
STORED = T.StructType([*TXN_LINES.fields, T.StructField("sale_month", T.StringType())])


def first_delivery(lines: DataFrame) -> DataFrame:
    """Per line key: earliest load, then greatest amount, then greatest quantity.

    One hash aggregate over a struct ordered that way: amounts and quantities
    are negated so that the minimum prefers the greatest, with NULLs last.
    Remaining ties differ only in other columns, which decide in column order,
    non-NULL values first.
    """
    rest = [c for c in COLUMNS if c not in LINE_KEY and c not in ("loaded_at", "amt", "quantity")]
    order = F.struct(
        F.col("loaded_at").alias("_t"),
        F.col("amt").isNull().alias("_an"),
        (-F.col("amt")).alias("_a"),
        F.col("quantity").isNull().alias("_qn"),
        (-F.col("quantity")).alias("_q"),
        *[x for c in rest for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}"))],
        *[F.col(c) for c in rest],
        F.col("loaded_at"),
        F.col("amt"),
        F.col("quantity"),
    )
    best = lines.where(F.col("saledate").isNotNull()).groupBy(*LINE_KEY).agg(F.min(order).alias("_b"))
    return best.select(*LINE_KEY, *[F.col(f"_b.{c}").alias(c) for c in COLUMNS if c not in LINE_KEY]).select(*COLUMNS)


def streaming_line_dedup(spark: SparkSession, source, target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Write each line key's first delivery once; returns the first deliveries written so far.

    Output is partitioned by sale month inside each batch, so checking a
    batch against earlier deliveries reads only the months the batch touches.
    """
    root = job_dir(spark, "line_dedup_stream", source, target)
    out = os.path.join(root, "first")

    def process(batch: DataFrame, batch_id: int) -> None:
        best = first_delivery(batch).withColumn("sale_month", F.date_format("saledate", "yyyy-MM"))
        months = [r[0] for r in best.select("sale_month").distinct().collect()]
        earlier = read_batches(spark, out, STORED, before=batch_id).where(F.col("sale_month").isin(months))
        fresh = best.join(earlier.select(*LINE_KEY), LINE_KEY, "left_anti")
        write_batch(fresh, out, batch_id, partition_by=["sale_month"])

    run_to_completion(read_line_stream(spark, source, max_files_per_trigger), process, os.path.join(root, "_checkpoint"))
    return read_batches(spark, out, STORED).select(*COLUMNS)


STREAMING_LINE_DEDUP_SQL = """
SELECT store, register, trannum, seq, saledate, sku, stype, quantity, orgprice, sprice, amt, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store, register, trannum, seq, saledate
    ORDER BY loaded_at, amt DESC NULLS LAST, quantity DESC NULLS LAST, sku, stype, orgprice, sprice) AS rn
  FROM txn_lines WHERE saledate IS NOT NULL) WHERE rn = 1
"""
