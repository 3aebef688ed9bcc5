"""One comparison of two periods for stores, states, departments and brands alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_mask, in_months
from tillroll.functions.codes import is_purchase, norm_text
from tillroll.operators.periods import measures_by_period, percent_change, rate
from tillroll.sources.tables import tables


def period_comparison(spark: SparkSession, source, before: int = 11, after: int = 12, min_days: int = 20) -> DataFrame:
    """Revenue, lines, days and daily revenue of two calendar months, with their changes, per store, state, department and brand.

    Only purchases in clean months count: store-months with ``min_days``
    distinct purchase dates.  Years with the same month number add up.  Days are
    distinct pairs of store and date, so each level has its own.  Purchases whose
    store or sku is unknown are missing from the levels that need it.

    Lines are read and shuffled once, summed to store, sku and month with a mask
    of selling days.  The levels come from a far smaller frame, and OR-ed masks
    count their days.
    """
    t = tables(spark, source)
    purchases = t.txn_lines.where(is_purchase() & in_months("saledate", before, after))
    sums = {"revenue": F.sum("revenue").alias("revenue"), "lines": F.sum("lines").alias("lines"), "days": F.bit_or("days").alias("days")}
    skus = purchases.groupBy("store", "sku", F.trunc("saledate", "month").alias("month")).agg(
        F.sum("amt").alias("revenue"), F.count("quantity").alias("lines"), day_mask().alias("days")
    )
    goods = t.sku_info.select("sku", "dept", norm_text("brand").alias("brand"))
    mixes = skus.join(goods, "sku", "left").groupBy("store", "month", "dept", "brand").agg(*sums.values())
    trading_days = F.bit_count(F.bit_or("days").over(Window.partitionBy("store", "month")))
    clean = mixes.withColumn("trading_days", trading_days).where(F.col("trading_days") >= min_days)
    placed = clean.join(t.store_info.select("store", norm_text("state").alias("state")), "store", "left")
    members = F.explode(F.array(*(F.struct(F.lit(c).alias("level"), F.col(c).cast("string").alias("member")) for c in ("store", "state", "dept", "brand"))))
    levels = placed.select("store", "month", "revenue", "lines", "days", members.alias("of")).where(F.col("of.member").isNotNull())
    months = levels.groupBy("of.level", "of.member", "store", "month").agg(*sums.values()).withColumn("days", F.bit_count("days"))
    measures = {"revenue": (F.sum, "revenue"), "lines": (F.sum, "lines"), "days": (F.sum, "days")}
    out = measures_by_period(months, ["level", "member"], F.month("month"), {"before": before, "after": after}, measures)
    for side in ("before", "after"):
        out = out.withColumns(
            {f"{side}_revenue": F.col(f"{side}_revenue").cast("decimal(22,2)")}
            | {f"{side}_{c}": F.coalesce(f"{side}_{c}", F.lit(0)).cast("long") for c in ("lines", "days")}
        ).withColumn(f"{side}_rate", rate(f"{side}_revenue", f"{side}_days"))
    change = {c: F.col(f"after_{c}") - F.col(f"before_{c}") for c in ("revenue", "lines", "rate")}
    return out.select(
        "level",
        "member",
        "before_revenue",
        "after_revenue",
        change["revenue"].alias("revenue_change"),
        "before_lines",
        "after_lines",
        change["lines"].alias("lines_change"),
        "before_days",
        "after_days",
        "before_rate",
        "after_rate",
        change["rate"].alias("rate_change"),
        percent_change("before_rate", "after_rate").alias("pct_change"),
    )


PERIOD_COMPARISON_SQL = """
WITH p AS (SELECT * FROM txn_lines WHERE upper(trim(stype)) = 'P' AND month(saledate) IN (11, 12)),
c AS (SELECT p.* FROM p JOIN (
        SELECT store, date_trunc('month', saledate) AS m FROM p GROUP BY ALL HAVING count(DISTINCT saledate) >= 20) k
      ON p.store = k.store AND date_trunc('month', p.saledate) = k.m),
l AS (
  SELECT 'store' AS level, CAST(store AS VARCHAR) AS member, * FROM c
  UNION ALL SELECT 'state', upper(trim(s.state)), c.* FROM c JOIN store_info s ON c.store = s.store
  UNION ALL SELECT 'dept', CAST(k.dept AS VARCHAR), c.* FROM c JOIN sku_info k ON c.sku = k.sku
  UNION ALL SELECT 'brand', upper(trim(k.brand)), c.* FROM c JOIN sku_info k ON c.sku = k.sku),
s AS (
  SELECT level, member,
    sum(amt) FILTER (WHERE month(saledate) = 11) AS before_revenue, sum(amt) FILTER (WHERE month(saledate) = 12) AS after_revenue,
    count(quantity) FILTER (WHERE month(saledate) = 11) AS before_lines, count(quantity) FILTER (WHERE month(saledate) = 12) AS after_lines,
    count(DISTINCT (store, saledate)) FILTER (WHERE month(saledate) = 11) AS before_days,
    count(DISTINCT (store, saledate)) FILTER (WHERE month(saledate) = 12) AS after_days
  FROM l GROUP BY level, member),
r AS (SELECT *, before_revenue::DOUBLE / nullif(before_days, 0) AS before_rate, after_revenue::DOUBLE / nullif(after_days, 0) AS after_rate FROM s)
SELECT *, after_revenue - before_revenue AS revenue_change, after_lines - before_lines AS lines_change, after_rate - before_rate AS rate_change,
  100 * (after_rate - before_rate) / nullif(before_rate, 0) AS pct_change FROM r
"""
