"""The store-month roll-up kept current from a stream of lines, late lines included."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.codes import is_purchase, is_return
from tillroll.sources.storage import write_table
from tillroll.streaming.lines import job_dir, path_exists, read_batches, read_line_stream, run_to_completion, write_batch

MONTH = ["store", "yr", "mth"]
MEASURES = [
    "purchase_days",
    "return_days",
    "any_days",
    "purchase_lines",
    "purchase_revenue",
    "purchase_units",
    "return_units",
    "returned_skus",
]

# The stored roll-up: its measures, and the day bitmasks that later lines are merged into.
MONTHS = "store long, yr int, mth int, p_mask long, r_mask long, a_mask long, " + ", ".join(
    f"{name} {'decimal(22,2)' if name == 'purchase_revenue' else 'long'}" for name in MEASURES
)

RETURNED_PARTS = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("yr", T.IntegerType()),
        T.StructField("mth", T.IntegerType()),
        T.StructField("sku", T.LongType()),
    ]
)


def _day_bit():
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("saledate") - 1)


def month_partials(lines: DataFrame) -> DataFrame:
    """One micro-batch summed to store-month: day bitmasks, counts and sums that fold across batches."""
    p, r = is_purchase(), is_return()
    bit = _day_bit()
    return (
        lines.where(F.col("saledate").isNotNull())
        .groupBy("store", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"))
        .agg(
            F.coalesce(F.bit_or(F.when(p, bit)), F.lit(0).cast("long")).alias("p_mask"),
            F.coalesce(F.bit_or(F.when(r, bit)), F.lit(0).cast("long")).alias("r_mask"),
            F.bit_or(bit).alias("a_mask"),
            F.count(F.when(p, F.lit(1))).alias("purchase_lines"),
            F.sum(F.when(p, F.col("amt"))).alias("purchase_revenue"),
            F.coalesce(F.sum(F.when(p, F.col("quantity"))), F.lit(0)).cast("long").alias("purchase_units"),
            F.coalesce(F.sum(F.when(r, F.col("quantity"))), F.lit(0)).cast("long").alias("return_units"),
        )
    )


def merge_months(months: DataFrame) -> DataFrame:
    """Rows of the stored roll-up, from any number of partial rows per store-month."""
    zero = F.lit(0).cast("long")
    merged = months.groupBy(*MONTH).agg(
        *[F.bit_or(mask).alias(mask) for mask in ("p_mask", "r_mask", "a_mask")],
        F.sum("purchase_revenue").cast("decimal(22,2)").alias("purchase_revenue"),
        *[
            F.coalesce(F.sum(name), zero).alias(name)
            for name in ("purchase_lines", "purchase_units", "return_units", "returned_skus")
        ],
    )
    days = {"purchase_days": "p_mask", "return_days": "r_mask", "any_days": "a_mask"}
    return merged.withColumns({name: F.bit_count(mask).cast("long") for name, mask in days.items()})


def _month_number():
    return F.col("yr") * 12 + F.col("mth")


def _new_returned_skus(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Returned skus per store-month that no earlier batch has seen."""
    returned = batch.where(is_return() & F.col("saledate").isNotNull() & F.col("sku").isNotNull())
    pairs = returned.select("store", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"), "sku").distinct()
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (*MONTH, "sku")]
    return pairs.alias("new").join(earlier.alias("old"), same, "left_anti")


def read_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], MONTHS)


def publish_months(rows: DataFrame, path: str) -> None:
    """Replace the months of ``rows`` in the roll-up table; other months keep their files."""
    writer = rows.repartition("yr", "mth").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("yr", "mth").parquet(path)


def incremental_store_month_activity(
    spark: SparkSession, source, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the store-month roll-up table current from lines read as a stream; returns the table.

    A micro-batch rewrites only the months its lines were sold in, however
    late they arrive.  Its new rows are staged before they are published: a
    batch that runs again after a stop publishes what it had staged, and
    counts no line twice.
    """
    root = job_dir(spark, "store_month_activity_stream", source, target)
    table, parts, staged, returned = (os.path.join(root, name) for name in ("months", "parts", "staged", "returned"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = os.path.join(staged, f"batch_id={batch_id}")
        if not path_exists(spark, os.path.join(rows, "_SUCCESS")):
            write_batch(month_partials(batch), parts, batch_id)
            own = spark.read.parquet(os.path.join(parts, f"batch_id={batch_id}"))
            months = [r[0] for r in own.select(_month_number()).distinct().collect()]
            earlier = read_batches(spark, returned, RETURNED_PARTS, before=batch_id).where(_month_number().isin(months))
            write_batch(_new_returned_skus(batch, earlier), returned, batch_id, partition_by=["yr", "mth"])
            new = read_batches(spark, returned, RETURNED_PARTS).where(F.col("batch_id") == batch_id)
            skus = new.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("returned_skus"))
            current = read_months(spark, table).where(_month_number().isin(months))
            both = current.unionByName(own, allowMissingColumns=True).unionByName(skus, allowMissingColumns=True)
            write_table(merge_months(both), rows)
        publish_months(read_months(spark, rows), table)

    run_to_completion(read_line_stream(spark, source, max_files_per_trigger), process, os.path.join(root, "_checkpoint"))
    return read_months(spark, table).select(*MONTH, *MEASURES)
