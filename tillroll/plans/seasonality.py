"""Seasonal extremes: each store's weakest clean month and its peak return month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import SKIPPED_MONTH
from tillroll.functions.codes import is_return
from tillroll.operators.periods import clean_months, exclude_months, monthly_activity, rate
from tillroll.operators.ranking import extreme_period, seasonality_counts
from tillroll.plans.store_months import CLEAN_MONTHS_SQL
from tillroll.sources.tables import tables


def _weakest_months(t, min_days: int, skip) -> DataFrame:
    months = clean_months(t.txn_lines, min_days, skip=skip).withColumn("rate", rate("purchase_revenue", "purchase_days"))
    return extreme_period(months, ["store"], "rate", highest=False)


def weakest_month_counts(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Stores counted by the calendar month of their lowest clean-month daily revenue."""
    return seasonality_counts(_weakest_months(tables(spark, source), min_days, skip))


WEAKEST_SQL = f"""
SELECT store, yr, mth FROM (
  SELECT store, yr, mth, row_number() OVER (PARTITION BY store ORDER BY CAST(purchase_revenue AS DOUBLE) / purchase_days ASC, yr, mth) AS rn
  FROM ({CLEAN_MONTHS_SQL}) WHERE purchase_revenue IS NOT NULL) WHERE rn = 1
"""

WEAKEST_MONTH_COUNTS_SQL = f"SELECT mth, count(DISTINCT store) AS store_count FROM ({WEAKEST_SQL}) GROUP BY mth"


def common_weakest_months(spark: SparkSession, source, more_than: int = 100, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """All twelve calendar months with the number of stores weakest there and a flag above ``more_than``."""
    counts = weakest_month_counts(spark, source, min_days, skip)
    calendar = spark.range(1, 13).select(F.col("id").cast("int").alias("mth"))
    return (
        calendar.join(F.broadcast(counts), "mth", "left")
        .select("mth", F.coalesce("store_count", F.lit(0)).cast("long").alias("store_count"))
        .withColumn("is_common", F.col("store_count") > more_than)
    )


COMMON_WEAKEST_MONTHS_SQL = f"""
SELECT CAST(m.mth AS INTEGER) AS mth, coalesce(c.store_count, 0) AS store_count, coalesce(c.store_count, 0) > 100 AS is_common
FROM range(1, 13) AS m(mth) LEFT JOIN ({WEAKEST_MONTH_COUNTS_SQL}) c ON m.mth = c.mth
"""


def _return_months(t, min_days: int, skip, measure) -> DataFrame:
    returns = exclude_months(t.txn_lines.where(is_return()), "saledate", skip) if skip else t.txn_lines.where(is_return())
    return monthly_activity(returns, ["store"], [measure.alias("measure")], days="return_days", min_days=min_days)


def peak_return_month_counts(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Stores counted by the month with the most distinct skus returned, among months with many return days."""
    months = _return_months(tables(spark, source), min_days, skip, F.count_distinct("sku"))
    return seasonality_counts(extreme_period(months, ["store"], "measure", highest=True))


def peak_return_unit_counts(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Stores counted by the month with the most units returned, among months with many return days."""
    months = _return_months(tables(spark, source), min_days, skip, F.sum("quantity"))
    return seasonality_counts(extreme_period(months, ["store"], "measure", highest=True))


def _peak_sql(measure: str) -> str:
    return f"""
SELECT mth, count(DISTINCT store) AS store_count FROM (
  SELECT store, mth, row_number() OVER (PARTITION BY store ORDER BY measure DESC, yr, mth) AS rn FROM (
    SELECT store, year(saledate) AS yr, month(saledate) AS mth, {measure} AS measure
    FROM txn_lines
    WHERE upper(trim(stype)) = 'R' AND saledate IS NOT NULL
      AND NOT (saledate >= DATE '2005-08-01' AND saledate < DATE '2005-09-01')
    GROUP BY 1, 2, 3 HAVING count(DISTINCT saledate) >= 20) WHERE measure IS NOT NULL)
WHERE rn = 1 GROUP BY mth
"""


PEAK_RETURN_MONTH_COUNTS_SQL = _peak_sql("count(DISTINCT sku)")
PEAK_RETURN_UNIT_COUNTS_SQL = _peak_sql("sum(quantity)")
