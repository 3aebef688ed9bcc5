"""What late and corrected deliveries of transaction lines change.

A line may be delivered again, with a correction or as it was.  These analyses
count each line once, as it was last delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase, is_return, sale_type
from tillroll.operators.deliveries import latest_delivery
from tillroll.sources.tables import tables

LINE = ["store", "register", "trannum", "seq", "saledate"]
MONEY_SUM = "decimal(22,2)"


def _month(date: str):
    return F.trunc(F.col(date).cast("date"), "month")


def revenue_restatement(spark: SparkSession, source) -> DataFrame:
    """How each sale month's purchase revenue changed with every month of deliveries.

    For finance, which reports a month before all of its lines are in.  One row
    per store, sale month and load month with deliveries: ``lines`` and
    ``revenue`` as known at the end of the load month, what lines delivered for
    the first time added (``new_lines``, ``new_amt``) and what later deliveries
    changed in lines known before (``corrected_amt``).  A line's amount is that
    of its latest delivery so far.

    Lines are dealt out by their key once; the choice of the latest delivery in a
    month and the comparison with the month before both use that exchange.
    """
    lines = tables(spark, source).txn_lines.where(is_purchase() & F.col("saledate").isNotNull() & F.col("amt").isNotNull())
    delivered = lines.select(*LINE, "amt", "loaded_at", _month("loaded_at").alias("load_month")).repartition(*LINE)
    known = latest_delivery(delivered, [*LINE, "load_month"], "amt")
    before = F.lag("amt").over(Window.partitionBy(*LINE).orderBy("load_month"))
    changes = known.withColumn("before", before).groupBy("store", _month("saledate").alias("sale_month"), "load_month").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("new_lines"),
        F.coalesce(F.sum(F.when(F.col("before").isNull(), F.col("amt"))), F.lit(0)).cast(MONEY_SUM).alias("new_amt"),
        F.coalesce(F.sum(F.col("amt") - F.col("before")), F.lit(0)).cast(MONEY_SUM).alias("corrected_amt"),
    )
    so_far = Window.partitionBy("store", "sale_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "store",
        "sale_month",
        "load_month",
        F.sum("new_lines").over(so_far).alias("lines"),
        F.sum(F.col("new_amt") + F.col("corrected_amt")).over(so_far).cast(MONEY_SUM).alias("revenue"),
        "new_lines",
        "new_amt",
        "corrected_amt",
    )


REVENUE_RESTATEMENT_SQL = """
WITH d AS (
  SELECT store, register, trannum, seq, saledate, amt, loaded_at, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month
  FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL AND amt IS NOT NULL),
months AS (SELECT DISTINCT store, date_trunc('month', saledate) AS sale_month, load_month FROM d),
known AS (
  SELECT m.store, m.sale_month, m.load_month, d.amt, min(d.load_month) OVER line AS first_month,
    row_number() OVER (line ORDER BY d.loaded_at DESC, d.amt DESC) AS latest
  FROM months m JOIN d ON d.store = m.store AND date_trunc('month', d.saledate) = m.sale_month AND d.load_month <= m.load_month
  WINDOW line AS (PARTITION BY m.store, m.load_month, d.register, d.trannum, d.seq, d.saledate)),
stated AS (
  SELECT store, sale_month, load_month, count(*) AS lines, sum(amt) AS revenue,
    count(*) FILTER (WHERE first_month = load_month) AS new_lines,
    coalesce(sum(amt) FILTER (WHERE first_month = load_month), 0) AS new_amt
  FROM known WHERE latest = 1 GROUP BY ALL)
SELECT store, CAST(sale_month AS DATE) AS sale_month, load_month, lines, revenue, new_lines, new_amt,
  revenue - new_amt - lag(revenue, 1, 0) OVER (PARTITION BY store, sale_month ORDER BY load_month) AS corrected_amt
FROM stated
"""


def excess_return_audit(spark: SparkSession, source) -> DataFrame:
    """Store skus of which more units came back than the store had sold by then.

    For loss prevention.  The excess of a date is all units returned minus all
    units purchased up to and including that date; sales before the table begins
    are unknown and count as none.  One row per store and sku whose excess is
    ever above 0: the first such date, the peak with its first date, and the
    excess after all dates.

    Each line counts once, with the quantity loaded last.  Lines are summed to
    days before the balance runs, so a store that sells one sku all the time has
    a row per day there, not per line.
    """
    lines = tables(spark, source).txn_lines.where((is_purchase() | is_return()) & F.col("saledate").isNotNull() & F.col("quantity").isNotNull())
    counted = latest_delivery(lines, [*LINE, "sku", sale_type().alias("kind")], "quantity")
    units = F.when(F.col("kind") == "R", F.col("quantity")).otherwise(-F.col("quantity"))
    days = counted.groupBy("store", "sku", "saledate").agg(F.sum(units).alias("units"))
    so_far = Window.partitionBy("store", "sku").orderBy("saledate").rowsBetween(Window.unboundedPreceding, 0)
    balance = days.withColumn("excess", F.sum("units").over(so_far))
    peak = F.max(F.struct("excess", (-F.unix_date("saledate")).alias("earlier"), F.col("saledate").alias("date")))
    return (
        balance.groupBy("store", "sku")
        .agg(
            F.min(F.when(F.col("excess") > 0, F.col("saledate"))).alias("first_date"),
            peak.alias("peak"),
            F.max_by("excess", "saledate").alias("final_excess"),
        )
        .where(F.col("first_date").isNotNull())
        .select("store", "sku", "first_date", F.col("peak.excess").alias("peak_excess"), F.col("peak.date").alias("peak_date"), "final_excess")
    )


EXCESS_RETURN_AUDIT_SQL = """
WITH counted AS (
  SELECT store, sku, saledate, CASE WHEN upper(trim(stype)) = 'R' THEN quantity ELSE -quantity END AS units
  FROM txn_lines WHERE upper(trim(stype)) IN ('P', 'R') AND saledate IS NOT NULL AND quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store, register, trannum, seq, saledate, sku, upper(trim(stype))
                             ORDER BY loaded_at DESC, quantity DESC) = 1),
balance AS (
  SELECT DISTINCT store, sku, saledate, sum(units) OVER (PARTITION BY store, sku ORDER BY saledate) AS excess FROM counted)
SELECT store, sku, min(saledate) FILTER (WHERE excess > 0) AS first_date, max(excess) AS peak_excess,
  arg_max(saledate, (excess, -date_diff('day', DATE '2000-01-01', saledate))) AS peak_date, arg_max(excess, saledate) AS final_excess
FROM balance GROUP BY store, sku HAVING max(excess) > 0
"""
