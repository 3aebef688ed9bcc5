"""Daily store revenue: per day, by weekday, over rolling weeks and month to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_mask
from tillroll.functions.codes import is_purchase, is_return
from tillroll.sources.tables import tables


def daily_store_revenue(spark: SparkSession, source) -> DataFrame:
    """Each store's purchases and returns for every trading day.

    Lines are summed per transaction first, then per day; two shuffles and no
    duplicated rows for the distinct transaction count.
    """
    lines = tables(spark, source).txn_lines
    p, r = is_purchase(), is_return()
    per_txn = (
        lines.where((p | r) & F.col("saledate").isNotNull())
        .groupBy("store", "saledate", "register", "trannum")
        .agg(
            F.sum(F.when(p, F.col("amt"))).alias("p_amt"),
            F.sum(F.when(r, F.col("amt"))).alias("r_amt"),
            F.count(F.when(p, F.lit(1))).alias("p_lines"),
            F.count(F.when(r, F.lit(1))).alias("r_lines"),
        )
    )
    zero = F.lit(0).cast("decimal(22,2)")
    return per_txn.groupBy("store", "saledate").agg(
        F.coalesce(F.sum("p_amt"), zero).cast("decimal(22,2)").alias("purchase_amt"),
        F.coalesce(F.sum("r_amt"), zero).cast("decimal(22,2)").alias("return_amt"),
        F.sum("p_lines").cast("long").alias("purchase_lines"),
        F.sum("r_lines").cast("long").alias("return_lines"),
        F.count(F.when(F.col("p_lines") > 0, F.lit(1))).alias("transactions"),
    )


DAILY_STORE_REVENUE_SQL = """
SELECT store, saledate,
  coalesce(sum(CASE WHEN upper(trim(stype)) = 'P' THEN amt END), 0) AS purchase_amt,
  coalesce(sum(CASE WHEN upper(trim(stype)) = 'R' THEN amt END), 0) AS return_amt,
  count(CASE WHEN upper(trim(stype)) = 'P' THEN 1 END) AS purchase_lines,
  count(CASE WHEN upper(trim(stype)) = 'R' THEN 1 END) AS return_lines,
  count(DISTINCT CASE WHEN upper(trim(stype)) = 'P' THEN (register, trannum) END) AS transactions
FROM txn_lines WHERE upper(trim(stype)) IN ('P', 'R') AND saledate IS NOT NULL
GROUP BY store, saledate
"""


def _purchase_days(lines: DataFrame) -> DataFrame:
    """Per store and day with a purchase line: the day's purchase revenue (NULL if every amount is NULL)."""
    return (
        lines.where(is_purchase() & F.col("saledate").isNotNull())
        .groupBy("store", "saledate")
        .agg(F.sum("amt").alias("day_revenue"))
    )


def weekday_revenue_profile(spark: SparkSession, source) -> DataFrame:
    """How each store's purchase revenue spreads over the days of the week (1 Monday to 7 Sunday)."""
    lines = tables(spark, source).txn_lines.where(F.col("amt").isNotNull())
    days = _purchase_days(lines)
    out = days.groupBy("store", (F.weekday("saledate") + 1).alias("weekday")).agg(
        F.sum("day_revenue").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("trading_days")
    )
    total = F.sum("revenue").over(Window.partitionBy("store"))
    return out.withColumn("share", F.try_divide(F.col("revenue").cast("double"), total.cast("double")))


WEEKDAY_REVENUE_PROFILE_SQL = """
SELECT store, weekday, revenue, trading_days,
  CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY store) AS DOUBLE), 0) AS share
FROM (SELECT store, CAST(isodow(saledate) AS INTEGER) AS weekday, sum(amt) AS revenue, count(DISTINCT saledate) AS trading_days
      FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL AND amt IS NOT NULL
      GROUP BY 1, 2)
"""


def rolling_7day_store_revenue(spark: SparkSession, source, days: int = 7) -> DataFrame:
    """Each store's purchase revenue per trading day and over the ``days`` calendar days ending that day."""
    daily = _purchase_days(tables(spark, source).txn_lines).withColumn("_day", F.unix_date("saledate"))
    w = Window.partitionBy("store").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "store",
        "saledate",
        "day_revenue",
        F.sum("day_revenue").over(w).cast("decimal(22,2)").alias("revenue_7d"),
        F.count(F.lit(1)).over(w).alias("days_7d"),
    )


ROLLING_7DAY_STORE_REVENUE_SQL = """
WITH d AS (SELECT store, saledate, sum(amt) AS day_revenue FROM txn_lines
           WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL GROUP BY 1, 2)
SELECT a.store, a.saledate, a.day_revenue, sum(b.day_revenue) AS revenue_7d, count(*) AS days_7d
FROM d a JOIN d b ON a.store = b.store AND b.saledate BETWEEN a.saledate - 6 AND a.saledate
GROUP BY a.store, a.saledate, a.day_revenue
"""


def month_to_date_store_revenue(spark: SparkSession, source) -> DataFrame:
    """Each store's running purchase revenue from the first of the month through each trading day."""
    daily = _purchase_days(tables(spark, source).txn_lines)
    w = (
        Window.partitionBy("store", F.trunc("saledate", "month"))
        .orderBy("saledate")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "store",
        "saledate",
        "day_revenue",
        F.sum("day_revenue").over(w).cast("decimal(22,2)").alias("mtd_revenue"),
        F.count(F.lit(1)).over(w).alias("mtd_days"),
    )


MONTH_TO_DATE_STORE_REVENUE_SQL = """
WITH d AS (SELECT store, saledate, sum(amt) AS day_revenue FROM txn_lines
           WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL GROUP BY 1, 2)
SELECT a.store, a.saledate, a.day_revenue, sum(b.day_revenue) AS mtd_revenue, count(*) AS mtd_days
FROM d a JOIN d b ON a.store = b.store AND b.saledate BETWEEN date_trunc('month', a.saledate) AND a.saledate
GROUP BY a.store, a.saledate, a.day_revenue
"""


def register_activity(spark: SparkSession, source) -> DataFrame:
    """Per store, register and trading day: purchase lines, transactions and revenue."""
    lines = tables(spark, source).txn_lines.where(is_purchase() & F.col("saledate").isNotNull())
    per_txn = lines.groupBy("store", "register", "saledate", "trannum").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt")
    )
    return per_txn.groupBy("store", "register", "saledate").agg(
        F.sum("n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amt").cast("decimal(22,2)").alias("revenue"),
    )


REGISTER_ACTIVITY_SQL = """
SELECT store, register, saledate, count(*) AS lines, count(DISTINCT trannum) AS transactions, sum(amt) AS revenue
FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
GROUP BY store, register, saledate
"""


def store_week_revenue(spark: SparkSession, source) -> DataFrame:
    """Each store's purchase revenue, lines and trading days per ISO week (Monday to Sunday).

    The week is keyed by its Monday, and named by ISO year and week number
    (the ISO year is the year of the week's Thursday).  Trading days are the
    distinct purchase dates of the week, counted as a 7-bit weekday mask in
    the same hash aggregate, so one shuffle serves every measure.
    """
    lines = tables(spark, source).txn_lines.where(is_purchase() & F.col("saledate").isNotNull())
    week_start = F.date_trunc("week", "saledate").cast("date")
    weekday_bit = F.call_function("shiftleft", F.lit(1), F.weekday("saledate"))
    per_week = lines.groupBy("store", week_start.alias("week_start")).agg(
        F.sum("amt").alias("revenue"),
        F.bit_count(F.bit_or(weekday_bit)).cast("long").alias("trading_days"),
        F.count(F.lit(1)).alias("purchase_lines"),
    )
    return per_week.select(
        "store",
        "week_start",
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "revenue",
        "trading_days",
        "purchase_lines",
    )


STORE_WEEK_REVENUE_SQL = """
SELECT store, CAST(date_trunc('week', saledate) AS DATE) AS week_start,
  CAST(isoyear(saledate) AS INTEGER) AS iso_year, CAST(week(saledate) AS INTEGER) AS iso_week,
  sum(amt) AS revenue, count(DISTINCT saledate) AS trading_days, count(*) AS purchase_lines
FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
GROUP BY ALL
"""


def register_utilisation(spark: SparkSession, source) -> DataFrame:
    """The share of its store's trading days on which each register rang a purchase, to plan register counts.

    A register is found in any line, whatever its type or date; one without a
    purchase has no active days.  Lines are summed to register and month with a
    mask of purchase dates; both counts of days come from these few rows.
    """
    lines = tables(spark, source).txn_lines
    months = lines.groupBy("store", "register", F.trunc("saledate", "month").alias("month")).agg(day_mask("saledate", is_purchase()).alias("days"))

    def counted(masks: DataFrame, key: list[str], name: str) -> DataFrame:
        return masks.groupBy(*key).agg(F.coalesce(F.sum(F.bit_count("days")), F.lit(0)).cast("long").alias(name))

    registers = counted(months, ["store", "register"], "active_days")
    stores = counted(months.groupBy("store", "month").agg(F.bit_or("days").alias("days")), ["store"], "trading_days")
    return registers.join(stores, "store").select(
        "store", "register", "active_days", "trading_days", F.try_divide("active_days", "trading_days").alias("utilisation")
    )


REGISTER_UTILISATION_SQL = """
WITH p AS (SELECT store, register, CASE WHEN upper(trim(stype)) = 'P' THEN saledate END AS d FROM txn_lines),
r AS (SELECT store, register, count(DISTINCT d) AS active_days FROM p GROUP BY ALL),
s AS (SELECT store, count(DISTINCT d) AS trading_days FROM p GROUP BY ALL)
SELECT store, register, active_days, trading_days, active_days::DOUBLE / nullif(trading_days, 0) AS utilisation FROM r JOIN s USING (store)
"""
