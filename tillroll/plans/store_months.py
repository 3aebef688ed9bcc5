"""Store-by-month analyses built on the shared monthly roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import SKIPPED_MONTH, active_days, days_in_month
from tillroll.functions.codes import is_purchase, is_return
from tillroll.operators.periods import clean_months, exclude_months, purchase_months, rate, store_month_rollup
from tillroll.sources.storage import default_target, write_table
from tillroll.sources.tables import tables


def store_month_activity(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """One row per store and calendar month with trading days and measures, stored by year and month.

    August 2005 is included; every line counts, repeated rows included.
    Returns the table as written.
    """
    rollup = store_month_rollup(tables(spark, source).txn_lines)
    target = target or default_target(spark, "store_months", source)
    write_table(rollup.repartition("yr", "mth"), target, partition_by=["yr", "mth"])
    return spark.read.schema(rollup.schema).parquet(target).select(*rollup.columns)


STORE_MONTH_ACTIVITY_SQL = """
SELECT store, year(saledate) AS yr, month(saledate) AS mth,
  count(DISTINCT CASE WHEN upper(trim(stype)) = 'P' THEN saledate END) AS purchase_days,
  count(DISTINCT CASE WHEN upper(trim(stype)) = 'R' THEN saledate END) AS return_days,
  count(DISTINCT saledate) AS any_days,
  count(CASE WHEN upper(trim(stype)) = 'P' THEN 1 END) AS purchase_lines,
  sum(CASE WHEN upper(trim(stype)) = 'P' THEN amt END) AS purchase_revenue,
  coalesce(sum(CASE WHEN upper(trim(stype)) = 'P' THEN quantity END), 0) AS purchase_units,
  coalesce(sum(CASE WHEN upper(trim(stype)) = 'R' THEN quantity END), 0) AS return_units,
  count(DISTINCT CASE WHEN upper(trim(stype)) = 'R' THEN sku END) AS returned_skus
FROM txn_lines WHERE saledate IS NOT NULL
GROUP BY store, year(saledate), month(saledate)
"""


def clean_store_months(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Store-months with at least ``min_days`` purchase dates, skipped months left out."""
    return clean_months(tables(spark, source).txn_lines, min_days, skip=skip).select(
        "store", "yr", "mth", "purchase_days", "purchase_revenue"
    )


# Purchase months per store with August 2005 left out; reused by later statements.
PURCHASE_MONTHS_SQL = """
SELECT store, year(saledate) AS yr, month(saledate) AS mth,
  count(DISTINCT saledate) AS purchase_days, sum(amt) AS purchase_revenue
FROM txn_lines
WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
  AND NOT (saledate >= DATE '2005-08-01' AND saledate < DATE '2005-09-01')
GROUP BY store, year(saledate), month(saledate)
"""

CLEAN_MONTHS_SQL = f"SELECT * FROM ({PURCHASE_MONTHS_SQL}) WHERE purchase_days >= 20"

CLEAN_STORE_MONTHS_SQL = CLEAN_MONTHS_SQL


def short_store_months(spark: SparkSession, source, days: int = 11, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Store-months with exactly ``days`` purchase dates, with the store's market city and state."""
    t = tables(spark, source)
    months = purchase_months(t.txn_lines, skip=skip).where(F.col("purchase_days") == days)
    return months.join(t.store_msa.select("store", "city", "state"), "store").select("store", "yr", "mth", "city", "state")


SHORT_STORE_MONTHS_SQL = f"""
SELECT p.store, p.yr, p.mth, m.city, m.state
FROM ({PURCHASE_MONTHS_SQL}) p JOIN store_msa m ON p.store = m.store
WHERE p.purchase_days = 11
"""


def store_month_gap_days(spark: SparkSession, source) -> DataFrame:
    """Per store-month with purchases: calendar days without a purchase, first and last purchase dates."""
    lines = tables(spark, source).txn_lines
    purchases = lines.where(is_purchase() & F.col("saledate").isNotNull())
    return (
        purchases.groupBy("store", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"))
        .agg(
            F.max(days_in_month("saledate")).alias("days_in_month"),
            active_days("saledate").alias("purchase_days"),
            F.min("saledate").alias("first_date"),
            F.max("saledate").alias("last_date"),
        )
        .withColumn("missing_days", (F.col("days_in_month") - F.col("purchase_days")).cast("long"))
        .select("store", "yr", "mth", "days_in_month", "purchase_days", "missing_days", "first_date", "last_date")
    )


STORE_MONTH_GAP_DAYS_SQL = """
SELECT store, year(saledate) AS yr, month(saledate) AS mth,
  max(day(last_day(saledate))) AS days_in_month,
  count(DISTINCT saledate) AS purchase_days,
  max(day(last_day(saledate))) - count(DISTINCT saledate) AS missing_days,
  min(saledate) AS first_date, max(saledate) AS last_date
FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
GROUP BY store, year(saledate), month(saledate)
"""


def store_return_rate(spark: SparkSession, source) -> DataFrame:
    """Per store-month: returned amount as a share of purchased amount."""
    lines = tables(spark, source).txn_lines
    zero = F.lit(0).cast("decimal(22,2)")
    return (
        lines.where((is_purchase() | is_return()) & F.col("saledate").isNotNull())
        .groupBy("store", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"))
        .agg(
            F.coalesce(F.sum(F.when(is_purchase(), F.col("amt"))), zero).alias("purchase_amt"),
            F.coalesce(F.sum(F.when(is_return(), F.col("amt"))), zero).alias("return_amt"),
        )
        .withColumn("return_rate", F.try_divide(F.col("return_amt").cast("double"), F.col("purchase_amt").cast("double")))
    )


STORE_RETURN_RATE_SQL = """
SELECT *, CAST(return_amt AS DOUBLE) / NULLIF(CAST(purchase_amt AS DOUBLE), 0) AS return_rate FROM (
  SELECT store, year(saledate) AS yr, month(saledate) AS mth,
    coalesce(sum(CASE WHEN upper(trim(stype)) = 'P' THEN amt END), 0) AS purchase_amt,
    coalesce(sum(CASE WHEN upper(trim(stype)) = 'R' THEN amt END), 0) AS return_amt
  FROM txn_lines WHERE upper(trim(stype)) IN ('P', 'R') AND saledate IS NOT NULL
  GROUP BY store, year(saledate), month(saledate))
"""


def basket_stats_by_store_month(spark: SparkSession, source) -> DataFrame:
    """Per store-month: transactions, lines per basket and basket value.

    Aggregates to transactions first and then to months, two shuffles and no
    row duplication for the distinct count.
    """
    lines = tables(spark, source).txn_lines
    baskets = (
        lines.where(is_purchase() & F.col("saledate").isNotNull())
        .groupBy("store", "register", "trannum", "saledate")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("amt").alias("value"))
    )
    return (
        baskets.groupBy("store", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("value").alias("value"),
        )
        .select(
            "store",
            "yr",
            "mth",
            "transactions",
            "lines",
            "units",
            (F.col("lines") / F.col("transactions")).alias("lines_per_basket"),
            (F.col("value").cast("double") / F.col("transactions")).alias("basket_value"),
        )
    )


BASKET_STATS_BY_STORE_MONTH_SQL = """
SELECT store, year(saledate) AS yr, month(saledate) AS mth,
  count(DISTINCT (register, trannum, saledate)) AS transactions,
  count(*) AS lines, sum(quantity) AS units,
  count(*) / count(DISTINCT (register, trannum, saledate)) AS lines_per_basket,
  CAST(sum(amt) AS DOUBLE) / count(DISTINCT (register, trannum, saledate)) AS basket_value
FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
GROUP BY store, year(saledate), month(saledate)
"""


def store_month_revenue_series(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Each store's clean-month daily revenue with the change from its previous clean month."""
    months = clean_months(tables(spark, source).txn_lines, min_days, skip=skip)
    w = Window.partitionBy("store").orderBy("yr", "mth")
    return (
        months.select("store", "yr", "mth", rate("purchase_revenue", "purchase_days").alias("daily_revenue"))
        .withColumn("prev_daily_revenue", F.lag("daily_revenue").over(w))
        .withColumn("change", F.col("daily_revenue") - F.col("prev_daily_revenue"))
    )


STORE_MONTH_REVENUE_SERIES_SQL = f"""
SELECT store, yr, mth, daily_revenue,
  lag(daily_revenue) OVER (PARTITION BY store ORDER BY yr, mth) AS prev_daily_revenue,
  daily_revenue - lag(daily_revenue) OVER (PARTITION BY store ORDER BY yr, mth) AS change
FROM (SELECT store, yr, mth, CAST(purchase_revenue AS DOUBLE) / purchase_days AS daily_revenue
      FROM ({CLEAN_MONTHS_SQL}))
"""


def store_month_anomalies(
    spark: SparkSession, source, min_days: int = 20, threshold: float = 3.0, skip=(SKIPPED_MONTH,)
) -> DataFrame:
    """Flag clean months whose daily revenue is far from the store's median (robust z-score on MAD)."""
    months = clean_months(tables(spark, source).txn_lines, min_days, skip=skip).select(
        "store", "yr", "mth", rate("purchase_revenue", "purchase_days").alias("rate")
    )
    medians = months.groupBy("store").agg(F.median("rate").alias("median"))
    with_median = months.join(medians, "store")
    mads = with_median.groupBy("store").agg(F.median(F.abs(F.col("rate") - F.col("median"))).alias("mad"))
    z = F.try_divide(F.col("rate") - F.col("median"), F.lit(1.4826) * F.col("mad"))
    return (
        with_median.join(mads, "store")
        .withColumn("z", z)
        .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)))
        .select("store", "yr", "mth", "rate", "median", "mad", "z", "is_anomaly")
    )


STORE_MONTH_ANOMALIES_SQL = f"""
WITH m AS (SELECT store, yr, mth, CAST(purchase_revenue AS DOUBLE) / purchase_days AS rate FROM ({CLEAN_MONTHS_SQL})),
md AS (SELECT store, median(rate) AS median FROM m GROUP BY store),
mm AS (SELECT m.*, md.median FROM m JOIN md USING (store)),
mad AS (SELECT store, median(abs(rate - median)) AS mad FROM mm GROUP BY store)
SELECT store, yr, mth, rate, median, mad,
  (rate - median) / NULLIF(1.4826 * mad, 0) AS z,
  coalesce(abs((rate - median) / NULLIF(1.4826 * mad, 0)) > 3, false) AS is_anomaly
FROM mm JOIN mad USING (store)
"""


def new_store_ramp(spark: SparkSession, source, period_start=(2004, 8)) -> DataFrame:
    """Stores that opened after the first month of the period: daily revenue by months open."""
    lines = tables(spark, source).txn_lines
    months = purchase_months(lines, skip=())
    index = F.col("yr") * 12 + F.col("mth")
    first = F.min(index).over(Window.partitionBy("store"))
    start = period_start[0] * 12 + period_start[1]
    return (
        months.withColumn("_first", first)
        .where(F.col("_first") > start)
        .select(
            "store",
            (index - F.col("_first")).cast("int").alias("months_open"),
            "yr",
            "mth",
            "purchase_days",
            rate("purchase_revenue", "purchase_days").alias("daily_revenue"),
        )
    )


NEW_STORE_RAMP_SQL = """
WITH m AS (
  SELECT store, year(saledate) AS yr, month(saledate) AS mth,
    count(DISTINCT saledate) AS purchase_days, sum(amt) AS rev
  FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
  GROUP BY store, year(saledate), month(saledate)),
f AS (SELECT *, min(yr * 12 + mth) OVER (PARTITION BY store) AS first_idx FROM m)
SELECT store, CAST(yr * 12 + mth - first_idx AS INTEGER) AS months_open, yr, mth, purchase_days,
  CAST(rev AS DOUBLE) / purchase_days AS daily_revenue
FROM f WHERE first_idx > 2004 * 12 + 8
"""


def holiday_peak_index(spark: SparkSession, source, min_days: int = 20, peak_month: int = 12, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """December daily revenue over the daily revenue of the store's other clean months."""
    months = clean_months(tables(spark, source).txn_lines, min_days, skip=skip)
    peak = F.col("mth") == peak_month
    return (
        months.groupBy("store")
        .agg(
            F.try_divide(F.sum(F.when(peak, F.col("purchase_revenue"))).cast("double"), F.sum(F.when(peak, F.col("purchase_days")))).alias("dec_rate"),
            F.try_divide(F.sum(F.when(~peak, F.col("purchase_revenue"))).cast("double"), F.sum(F.when(~peak, F.col("purchase_days")))).alias("other_rate"),
            F.count(F.when(peak, F.lit(1))).alias("_peak_months"),
            F.count(F.when(~peak, F.lit(1))).alias("_other_months"),
        )
        .where((F.col("_peak_months") > 0) & (F.col("_other_months") > 0))
        .select("store", "dec_rate", "other_rate", F.try_divide(F.col("dec_rate"), F.col("other_rate")).alias("peak_index"))
    )


HOLIDAY_PEAK_INDEX_SQL = f"""
SELECT store, dec_rate, other_rate, dec_rate / NULLIF(other_rate, 0) AS peak_index FROM (
  SELECT store,
    CAST(sum(CASE WHEN mth = 12 THEN purchase_revenue END) AS DOUBLE) / sum(CASE WHEN mth = 12 THEN purchase_days END) AS dec_rate,
    CAST(sum(CASE WHEN mth <> 12 THEN purchase_revenue END) AS DOUBLE) / sum(CASE WHEN mth <> 12 THEN purchase_days END) AS other_rate,
    count(CASE WHEN mth = 12 THEN 1 END) AS n_peak, count(CASE WHEN mth <> 12 THEN 1 END) AS n_other
  FROM ({CLEAN_MONTHS_SQL}) GROUP BY store)
WHERE n_peak > 0 AND n_other > 0
"""

__all__ = [
    "basket_stats_by_store_month",
    "clean_store_months",
    "exclude_months",
    "holiday_peak_index",
    "new_store_ramp",
    "short_store_months",
    "store_month_activity",
    "store_month_anomalies",
    "store_month_gap_days",
    "store_month_revenue_series",
    "store_return_rate",
]


def clean_month_coverage(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Per store: months with purchases, how many are clean, and why the others are not."""
    months = purchase_months(tables(spark, source).txn_lines, skip=())
    skipped = F.lit(False)
    for yr, mth in skip:
        skipped = skipped | ((F.col("yr") == yr) & (F.col("mth") == mth))
    return months.groupBy("store").agg(
        F.count(F.lit(1)).alias("purchase_months"),
        F.count(F.when(~skipped & (F.col("purchase_days") >= min_days), 1)).alias("clean_months"),
        F.count(F.when(~skipped & (F.col("purchase_days") < min_days), 1)).alias("thin_months"),
        F.count(F.when(skipped, 1)).alias("skipped_months"),
    )


CLEAN_MONTH_COVERAGE_SQL = """
SELECT store, count(*) AS purchase_months,
  count(*) FILTER (WHERE NOT (yr = 2005 AND mth = 8) AND d >= 20) AS clean_months,
  count(*) FILTER (WHERE NOT (yr = 2005 AND mth = 8) AND d < 20) AS thin_months,
  count(*) FILTER (WHERE yr = 2005 AND mth = 8) AS skipped_months
FROM (SELECT store, year(saledate) AS yr, month(saledate) AS mth, count(DISTINCT saledate) AS d
      FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY store
"""
