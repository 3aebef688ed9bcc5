"""Loading the table set.

A :class:`Tables` hands out one ``DataFrame`` per table name.  Tables come
from a directory (``<root>/<name>.parquet``, a file or a folder of part
files), from a catalog database, or from DataFrames given directly, which is
how tests feed hand-built rows.  Loading is lazy: a table that an analysis
never touches is never scanned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


class Tables:
    """The chain's tables, from a directory, a database or given DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        **frames: DataFrame,
    ):
        self.spark = spark
        self.root = root
        self.database = database
        self._frames = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is not None:
                self._frames[name] = read_table(self.spark, self.root, name)
            elif self.database is not None:
                columns = SCHEMAS[name].fieldNames()
                self._frames[name] = self.spark.table(f"{self.database}.{name}").select(*columns)
            else:
                raise KeyError(f"table {name!r} was not given")
        return self._frames[name]

    @property
    def txn_lines(self) -> DataFrame:
        return self["txn_lines"]

    @property
    def sku_info(self) -> DataFrame:
        return self["sku_info"]

    @property
    def sku_stock(self) -> DataFrame:
        return self["sku_stock"]

    @property
    def store_info(self) -> DataFrame:
        return self["store_info"]

    @property
    def store_msa(self) -> DataFrame:
        return self["store_msa"]

    @property
    def dept_info(self) -> DataFrame:
        return self["dept_info"]


def tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Accept a directory path or an existing :class:`Tables`."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, root=str(source))
