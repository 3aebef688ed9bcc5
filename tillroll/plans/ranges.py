"""Reports over the whole range of goods: the sales cube and sku classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase, norm_text
from tillroll.operators.ranking import running_totals
from tillroll.sources.tables import tables

MONEY_SUM = "decimal(22,2)"


def sku_abc_classes(spark: SparkSession, source, a_percent: int = 80, b_percent: int = 15) -> DataFrame:
    """Skus ranked by purchase revenue and sorted into classes A, B and C, for stock and buying priorities.

    A holds the skus that bring the first ``a_percent`` of revenue, B the next
    ``b_percent``, C the rest.  A sku belongs to the class in which its revenue
    begins; exact amounts decide, not rounded shares.  Skus without revenue above
    0 are left out; equal revenues rank by sku.
    """
    purchases = tables(spark, source).txn_lines.where(is_purchase())
    skus = purchases.groupBy("sku").agg(F.sum("amt").alias("revenue")).where(F.col("revenue") > 0)
    ranked = running_totals(skus, [F.col("revenue").desc(), "sku"], "revenue")
    percent = F.col("before") * 100
    return ranked.select(
        "sku",
        "revenue",
        F.col("row").cast("long").alias("revenue_rank"),
        ((F.col("before") + F.col("revenue")).cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(percent < F.col("total") * a_percent, "A").when(percent < F.col("total") * (a_percent + b_percent), "B").otherwise("C").alias("abc_class"),
    )


SKU_ABC_CLASSES_SQL = """
WITH s AS (SELECT sku, sum(amt) AS revenue FROM txn_lines WHERE upper(trim(stype)) = 'P' GROUP BY sku HAVING sum(amt) > 0),
r AS (SELECT *, row_number() OVER o AS revenue_rank, sum(revenue) OVER o AS so_far, sum(revenue) OVER () AS total
      FROM s WINDOW o AS (ORDER BY revenue DESC, sku ROWS UNBOUNDED PRECEDING))
SELECT sku, revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
  CASE WHEN 100 * (so_far - revenue) < 80 * total THEN 'A' WHEN 100 * (so_far - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""


def sales_cube(spark: SparkSession, source) -> DataFrame:
    """Purchase revenue, units, transactions and stores by state, department and month, with every subtotal.

    A column that a row totals over is NULL there.  Transactions and stores are
    distinct counts, so a subtotal can be less than the sum of its parts.

    A transaction has one store and one date, so only departments share
    transactions.  Lines are summed to transaction and department; one row of each
    transaction leads it.  Summed on to store, department and month, rows count
    transactions within a department, leading rows count them over all
    departments, and both add up.  The subtotals are formed from these few rows,
    whose number does not grow with the lines.
    """
    t = tables(spark, source)
    transaction = ["store", "register", "trannum", "saledate"]
    purchases = t.txn_lines.where(is_purchase() & F.col("saledate").isNotNull()).join(t.sku_info.select("sku", "dept"), "sku")
    parts = purchases.groupBy(*transaction, "dept").agg(F.sum("amt").alias("revenue"), F.sum("quantity").alias("units"))
    leads = F.row_number().over(Window.partitionBy(*transaction).orderBy("dept")) == 1
    cells = (
        parts.withColumn("leads", leads)
        .groupBy("store", "dept", F.trunc("saledate", "month").alias("sale_month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("within"), F.count_if("leads").alias("leading"))
        .join(t.store_info.select("store", norm_text("state").alias("state")), "store")
    )
    return (
        cells.cube("state", "dept", "sale_month")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
            F.when(F.grouping("dept") == 1, F.sum("leading")).otherwise(F.sum("within")).alias("transactions"),
            F.count_distinct("store").alias("stores"),
        )
        .where(F.col("stores") > 0)
    )


SALES_CUBE_SQL = """
SELECT upper(trim(s.state)) AS state, k.dept, CAST(date_trunc('month', t.saledate) AS DATE) AS sale_month,
  coalesce(sum(t.amt), 0) AS revenue, coalesce(sum(t.quantity), 0) AS units,
  count(DISTINCT (t.store, t.register, t.trannum, t.saledate)) AS transactions, count(DISTINCT t.store) AS stores
FROM txn_lines t JOIN store_info s ON t.store = s.store JOIN sku_info k ON t.sku = k.sku
WHERE upper(trim(t.stype)) = 'P' AND t.saledate IS NOT NULL
GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
"""
