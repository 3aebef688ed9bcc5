"""Where goods stand wrong: transfers between stores, and shelves that ran empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase
from tillroll.sources.tables import tables


def stock_transfer_plan(spark: SparkSession, source) -> DataFrame:
    """Moves of stocked skus from stores that never sold them to stores that sell them without stocking them.

    For each sku, the taker that sold most gets the piece that cost most, the next
    taker the next one, until either side runs out.  Ties go to the smaller store.
    """
    t = tables(spark, source)
    sold = t.txn_lines.where(is_purchase()).groupBy("store", "sku").agg(F.lit(True).alias("bought"), F.sum("quantity").alias("units"))
    held = t.sku_stock.groupBy("store", "sku").agg(F.max("cost").alias("cost"))
    gives, takes = F.col("cost").isNotNull() & F.col("bought").isNull(), F.col("cost").isNull() & (F.col("units") > 0)
    side = F.when(gives, "from").when(takes, "to")
    pairs = sold.join(held, ["store", "sku"], "full").withColumn("side", side).where(F.col("side").isNotNull())
    order = Window.partitionBy("sku", "side").orderBy(F.desc_nulls_last("units"), F.desc_nulls_last("cost"), "store")
    # Givers have no units and takers no cost, so one order ranks both.
    ranked = pairs.withColumn("place", F.row_number().over(order))

    def one(side: str, column: str):
        return F.max(F.when(F.col("side") == side, F.col(column)))

    moves = ranked.groupBy("sku", "place").agg(
        one("from", "store").alias("from_store"), one("to", "store").alias("to_store"), one("to", "units").alias("units_sold"), one("from", "cost").alias("cost")
    )
    return moves.where(F.col("from_store").isNotNull() & F.col("to_store").isNotNull()).drop("place")


STOCK_TRANSFER_PLAN_SQL = """
WITH p AS (SELECT store, sku, sum(quantity) AS units FROM txn_lines WHERE upper(trim(stype)) = 'P' GROUP BY ALL),
s AS (SELECT DISTINCT ON (store, sku) store, sku, cost FROM sku_stock),
g AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY cost DESC, store) AS n FROM s ANTI JOIN p USING (store, sku)),
t AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY units DESC, store) AS n FROM p ANTI JOIN s USING (store, sku) WHERE units > 0)
SELECT t.sku, g.store AS from_store, t.store AS to_store, t.units AS units_sold, g.cost FROM t JOIN g ON t.sku = g.sku AND t.n = g.n
"""


def suspected_stockouts(spark: SparkSession, source, min_expected_days: int = 5) -> DataFrame:
    """Stretches of a store's trading days without a sku that sells there steadily, and the revenue probably lost.

    A gap lies between two days on which the sku sold.  Had it sold as often as
    between its first and last sale, it would have sold on ``expected_days`` of the
    gap; gaps with fewer than ``min_expected_days`` are left out.

    Trading days are numbered per store, which turns the length of a gap into a
    difference.  That calendar has a row per store and day.
    """
    purchases = tables(spark, source).txn_lines.where(is_purchase() & F.col("saledate").isNotNull())
    days = purchases.groupBy("store", "sku", "saledate").agg(F.sum("amt").alias("amt"))
    in_store = Window.partitionBy("store").orderBy("saledate")
    calendar = (
        purchases.select("store", "saledate")
        .distinct()
        .select(
            "store",
            "saledate",
            F.row_number().over(in_store).alias("day"),
            F.lag("saledate").over(in_store).alias("day_before"),
            F.lead("saledate").over(in_store).alias("day_after"),
        )
    )
    pair = Window.partitionBy("store", "sku")
    then = pair.orderBy("saledate")
    gaps = days.join(calendar, ["store", "saledate"]).select(
        "store",
        "sku",
        F.col("day_after").alias("gap_start"),
        F.lead("day_before").over(then).alias("gap_end"),
        (F.lead("day").over(then) - F.col("day") - 1).cast("long").alias("missed_days"),
        F.count(F.lit(1)).over(pair).alias("selling_days"),
        (F.max("day").over(pair) - F.min("day").over(pair) + 1).alias("span"),
        F.sum("amt").over(pair).cast("double").alias("revenue"),
    )
    share = F.col("missed_days") * F.col("selling_days")
    expected = share / F.col("span")
    return gaps.where((F.col("missed_days") > 0) & (share >= F.col("span") * min_expected_days)).select(
        "store",
        "sku",
        "gap_start",
        "gap_end",
        "missed_days",
        expected.alias("expected_days"),
        (expected * F.col("revenue") / F.col("selling_days")).alias("lost_revenue"),
    )


SUSPECTED_STOCKOUTS_SQL = """
WITH p AS (SELECT store, sku, saledate, sum(amt) AS amt FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL GROUP BY ALL),
c AS (SELECT store, saledate, row_number() OVER (PARTITION BY store ORDER BY saledate) AS day FROM (SELECT DISTINCT store, saledate FROM p)),
g AS (
  SELECT p.store, p.sku, c.day, lead(c.day) OVER (PARTITION BY p.store, p.sku ORDER BY c.day) AS next_day, count(*) OVER s AS n,
    max(c.day) OVER s - min(c.day) OVER s + 1 AS span, sum(p.amt) OVER s AS revenue
  FROM p JOIN c USING (store, saledate) WINDOW s AS (PARTITION BY p.store, p.sku))
SELECT g.store, g.sku, a.saledate AS gap_start, b.saledate AS gap_end, next_day - g.day - 1 AS missed_days,
  (next_day - g.day - 1) * n / span AS expected_days, (next_day - g.day - 1) * n / span * revenue::DOUBLE / n AS lost_revenue
FROM g JOIN c a ON a.store = g.store AND a.day = g.day + 1 JOIN c b ON b.store = g.store AND b.day = next_day - 1
WHERE next_day > g.day + 1 AND (next_day - g.day - 1) * n >= 5 * span
"""
