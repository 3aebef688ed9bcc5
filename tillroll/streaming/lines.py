"""Reading lines as a stream, running a stream to completion, and reading batch outputs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import TXN_LINES
from tillroll.sources.storage import default_target


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def read_line_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transaction lines as a stream, file by file in arrival order.

    ``source`` is a table directory holding ``txn_lines.parquet`` (a file or a
    folder of load files), a landing folder of line files, or a
    :class:`~tillroll.sources.tables.Tables` of a named database.
    """
    root = str(getattr(source, "root", None) or source)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if getattr(source, "database", None):
        return reader.table(f"{source.database}.txn_lines").select(*TXN_LINES.fieldNames())
    reader = reader.schema(TXN_LINES)
    table = os.path.join(root, "txn_lines.parquet")
    if path_exists(spark, table):
        fs, p = _fs(spark, table)
        if fs.getFileStatus(p).isDirectory():
            return reader.parquet(table)
        return reader.option("pathGlobFilter", "txn_lines.parquet").parquet(root)
    return reader.parquet(root)


def job_dir(spark: SparkSession, name: str, source, target: str | None) -> str:
    return target or default_target(spark, name, source)


def run_to_completion(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by=()) -> None:
    """Write one batch's output; a replay of the same batch replaces it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All committed batch outputs under ``root`` (with ``batch_id``), optionally only earlier batches."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def accepted_on_time(lateness_days: int) -> "F.Column":
    """A line is accepted when it loaded before midnight starting saledate + ``lateness_days`` days."""
    return F.col("saledate").isNotNull() & (F.col("loaded_at") < F.to_timestamp(F.date_add("saledate", lateness_days)))
