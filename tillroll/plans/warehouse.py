"""Loading a delivery into a named database that analyses and streams read from.

Each load writes all tables to a folder of its own.  Only when every table is
complete does the database point to them, so a load that is stopped changes
nothing and readers never see tables of two loads.  Older loads stay in the
folder and can be attached again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase
from tillroll.operators.periods import store_month_rollup
from tillroll.plans.loading import latest_per_key, rejected_lines, valid_lines
from tillroll.sources.storage import default_target, write_table
from tillroll.sources.tables import tables

DATABASE = "retail"
COPIED = ("sku_info", "store_info", "store_msa", "dept_info")
WRITTEN = ("txn_lines", "txn_rejects", "sku_stock", *COPIED, "store_months")
MONEY_SUM = "decimal(22,2)"


def current_lines(lines: DataFrame) -> DataFrame:
    """Valid lines, the last delivery of each, dealt out by date.

    Files that hold few dates each let later scans skip most of them.  A day is
    spread by store, and Spark draws the bounds from a sample, so busy days take
    more files.
    """
    return latest_per_key(valid_lines(lines)).repartitionByRange("saledate", "store").sortWithinPartitions("saledate", "store")


def attach_warehouse(spark: SparkSession, database: str, folder: str) -> None:
    """Make the tables that a load wrote to ``folder`` the tables of ``database``.

    Spark's in-process catalogue forgets databases when the application ends; this
    brings one back.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in WRITTEN:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")  # the table's files stay
        spark.catalog.createTable(f"`{database}`.`{name}`", path=os.path.join(folder, name), source="parquet")


def load_warehouse(spark: SparkSession, source, database: str = DATABASE, target: str | None = None) -> str:
    """Write one delivery as eight tables and point ``database`` to them; returns their folder.

    ``txn_lines`` has the last delivery of each valid line, ``txn_rejects`` all
    invalid lines with the rule they break, ``sku_stock`` one row per store and
    sku, and ``store_months`` the monthly roll-up of the written lines.  The other
    tables are taken over as they are.
    """
    t = tables(spark, source)
    folder = os.path.join(target or default_target(spark, f"warehouse_{database}", source), f"load-{uuid.uuid4().hex}")

    def write(name: str, df: DataFrame) -> None:
        write_table(df, os.path.join(folder, name))

    write("txn_lines", current_lines(t.txn_lines))
    write("txn_rejects", rejected_lines(t.txn_lines))
    stock = F.max(F.struct("cost", "retail")).alias("held")
    write("sku_stock", t.sku_stock.groupBy("sku", "store").agg(stock).select("sku", "store", "held.*"))
    for name in COPIED:
        write(name, t[name])
    write("store_months", store_month_rollup(spark.read.parquet(os.path.join(folder, "txn_lines"))))
    attach_warehouse(spark, database, folder)
    return folder


def warehouse_load(spark: SparkSession, source, database: str = DATABASE, target: str | None = None) -> DataFrame:
    """Load a delivery into ``database`` and reconcile it: rows delivered, rows written and purchase revenue, per table.

    All figures of what was written come from the tables themselves, so a loss
    between reading and writing shows.  Loading the same delivery again gives the
    same tables.
    """
    t = tables(spark, source)
    folder = load_warehouse(spark, source, database, target)
    revenue = {"txn_lines": F.when(is_purchase(), F.col("amt")), "store_months": F.col("purchase_revenue")}

    def rows(name: str, df: DataFrame, delivered: int, written: int, amount=None) -> DataFrame:
        amount = F.lit(None) if amount is None else amount
        return df.select(
            F.lit(name).alias("table_name"), F.lit(delivered).alias("delivered"), F.lit(written).alias("written"), amount.cast(MONEY_SUM).alias("amt")
        )

    # A first row for each table, so that empty ones are in the report too.
    names = spark.createDataFrame([(name,) for name in WRITTEN], "table_name string")
    every = names.select("table_name", F.lit(0).alias("delivered"), F.lit(0).alias("written"), F.when(F.col("table_name").isin(*revenue), 0).cast(MONEY_SUM).alias("amt"))
    for name in WRITTEN:
        written = spark.read.parquet(os.path.join(folder, name))
        origin = {"txn_rejects": t.txn_lines, "store_months": spark.read.parquet(os.path.join(folder, "txn_lines"))}
        delivered = origin[name] if name in origin else t[name]
        every = every.unionByName(rows(name, delivered, 1, 0)).unionByName(rows(name, written, 0, 1, revenue.get(name)))
    return every.groupBy("table_name").agg(
        F.sum("delivered").alias("source_rows"), F.sum("written").alias("written_rows"), F.sum("amt").cast(MONEY_SUM).alias("purchase_amt")
    )


WAREHOUSE_LOAD_SQL = """
WITH v AS (
  SELECT * FROM txn_lines WHERE saledate IS NOT NULL AND quantity > 0 AND amt IS NOT NULL AND upper(trim(stype)) IN ('P', 'R')
  QUALIFY row_number() OVER (PARTITION BY store, register, trannum, seq, saledate
    ORDER BY loaded_at DESC, amt DESC, quantity DESC, sku DESC, upper(trim(stype)) DESC) = 1),
n AS (SELECT count(*) AS delivered,
  count(*) FILTER (WHERE saledate IS NOT NULL AND quantity > 0 AND amt IS NOT NULL AND upper(trim(stype)) IN ('P', 'R')) AS valid FROM txn_lines),
p AS (SELECT count(*) AS kept, coalesce(sum(amt) FILTER (WHERE upper(trim(stype)) = 'P'), 0) AS amt,
  count(DISTINCT (store, year(saledate), month(saledate))) AS months FROM v)
SELECT 'txn_lines' AS table_name, delivered AS source_rows, kept AS written_rows, amt AS purchase_amt FROM n, p
UNION ALL SELECT 'txn_rejects', delivered, delivered - valid, NULL FROM n
UNION ALL SELECT 'store_months', kept, months, amt FROM p
UNION ALL SELECT 'sku_stock', count(*), count(DISTINCT (sku, store)), NULL FROM sku_stock
UNION ALL SELECT 'sku_info', count(*), count(*), NULL FROM sku_info
UNION ALL SELECT 'store_info', count(*), count(*), NULL FROM store_info
UNION ALL SELECT 'store_msa', count(*), count(*), NULL FROM store_msa
UNION ALL SELECT 'dept_info', count(*), count(*), NULL FROM dept_info
"""
