"""Stock analyses: how much of what sells is stocked, unsold stock and stock value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase
from tillroll.sources.tables import tables


def _sold_pairs(lines: DataFrame) -> DataFrame:
    return lines.where(is_purchase()).select("store", "sku").distinct()


def stock_coverage_by_store(spark: SparkSession, source) -> DataFrame:
    """Per store: distinct skus it sold, how many of them it stocks, and the share."""
    t = tables(spark, source)
    stocked = t.sku_stock.select("store", "sku").distinct().withColumn("_stocked", F.lit(1))
    return (
        _sold_pairs(t.txn_lines)
        .join(stocked, ["store", "sku"], "left")
        .groupBy("store")
        .agg(F.count(F.lit(1)).alias("sold_skus"), F.count("_stocked").alias("stocked_sold_skus"))
        .withColumn("coverage", F.col("stocked_sold_skus") / F.col("sold_skus"))
    )


STOCK_COVERAGE_BY_STORE_SQL = """
WITH s AS (SELECT DISTINCT store, sku FROM txn_lines WHERE upper(trim(stype)) = 'P'),
k AS (SELECT DISTINCT store, sku FROM sku_stock)
SELECT s.store, count(*) AS sold_skus, count(k.sku) AS stocked_sold_skus, count(k.sku) / count(*) AS coverage
FROM s LEFT JOIN k ON s.store = k.store AND s.sku = k.sku GROUP BY s.store
"""


def dead_stock(spark: SparkSession, source) -> DataFrame:
    """Stocked store-sku pairs with no purchase line in that store, with their cost and retail."""
    t = tables(spark, source)
    stock = t.sku_stock.select("store", "sku", "cost", "retail").distinct()
    return stock.join(_sold_pairs(t.txn_lines), ["store", "sku"], "left_anti")


DEAD_STOCK_SQL = """
SELECT DISTINCT store, sku, cost, retail FROM sku_stock k
WHERE NOT EXISTS (SELECT 1 FROM txn_lines t WHERE upper(trim(t.stype)) = 'P' AND t.store = k.store AND t.sku = k.sku)
"""


def inventory_value_by_department(spark: SparkSession, source) -> DataFrame:
    """Each store's stock by catalogue department at cost and at retail; repeated stock rows count once."""
    t = tables(spark, source)
    stock = t.sku_stock.distinct().join(t.sku_info.select("sku", "dept"), "sku")
    return stock.groupBy("store", "dept").agg(
        F.count_distinct("sku").alias("skus"),
        F.sum("cost").alias("cost_value"),
        F.sum("retail").alias("retail_value"),
        F.count_distinct(F.when(F.col("cost") > F.col("retail"), F.col("sku"))).alias("below_cost_skus"),
    )


INVENTORY_VALUE_BY_DEPARTMENT_SQL = """
SELECT k.store, i.dept, count(DISTINCT k.sku) AS skus, sum(k.cost) AS cost_value, sum(k.retail) AS retail_value,
  count(DISTINCT CASE WHEN k.cost > k.retail THEN k.sku END) AS below_cost_skus
FROM (SELECT DISTINCT * FROM sku_stock) k JOIN sku_info i ON k.sku = i.sku
GROUP BY k.store, i.dept
"""
