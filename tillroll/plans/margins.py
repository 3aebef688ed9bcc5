"""What goods cost: gross margins of departments and the vendor scorecard.

A unit's cost is that of its own store's stock row.  Lines are summed to store
and sku first, since all lines of a pair share one cost.  So the join sees few
rows per pair, however often a store sells a sku.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase, is_return
from tillroll.sources.tables import tables

COST_SUM = "decimal(38,2)"
MONEY_SUM = "decimal(22,2)"


def with_unit_cost(pairs: DataFrame, sku_stock: DataFrame) -> DataFrame:
    """``pairs`` (rows with ``store`` and ``sku``) with the pair's ``unit_cost``, NULL where the store does not stock the sku.

    Repeated stock rows count once.
    """
    costs = sku_stock.groupBy("store", "sku").agg(F.max("cost").alias("unit_cost"))
    return pairs.join(costs, ["store", "sku"], "left")


def _none(total, kind: str):
    """``total`` as ``kind``, 0 if there is nothing to sum."""
    return F.coalesce(total, F.lit(0)).cast(kind)


def department_gross_margin(spark: SparkSession, source) -> DataFrame:
    """Each store department's monthly gross margin on purchases, and how much of its revenue has a known cost.

    The margin covers purchases of skus that the store has in stock; ``revenue``
    covers all.  Purchases without a date, quantity or amount, or with a sku that
    the catalogue lacks, are left out.
    """
    t = tables(spark, source)
    known = F.col("saledate").isNotNull() & F.col("quantity").isNotNull() & F.col("amt").isNotNull()
    pairs = (
        t.txn_lines.where(is_purchase() & known)
        .groupBy("store", "sku", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"))
        .agg(F.sum("amt").alias("revenue"), F.sum("quantity").alias("units"))
    )
    costed = F.col("unit_cost").isNotNull()
    out = (
        with_unit_cost(pairs.join(t.sku_info.select("sku", "dept"), "sku"), t.sku_stock)
        .groupBy("store", "dept", "yr", "mth")
        .agg(
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            _none(F.sum(F.when(costed, F.col("revenue"))), MONEY_SUM).alias("costed_revenue"),
            _none(F.sum(F.col("units") * F.col("unit_cost")), COST_SUM).alias("cost"),
        )
        .withColumn("margin", (F.col("costed_revenue") - F.col("cost")).cast(COST_SUM))
    )
    return out.withColumn("margin_rate", F.try_divide(F.col("margin").cast("double"), F.col("costed_revenue").cast("double")))


DEPARTMENT_GROSS_MARGIN_SQL = """
WITH s AS (SELECT DISTINCT ON (store, sku) store, sku, cost FROM sku_stock),
p AS (
  SELECT t.store, k.dept, year(t.saledate) AS yr, month(t.saledate) AS mth, t.amt, t.quantity * s.cost AS cost
  FROM txn_lines t JOIN sku_info k ON t.sku = k.sku LEFT JOIN s ON t.store = s.store AND t.sku = s.sku
  WHERE upper(trim(t.stype)) = 'P' AND t.saledate IS NOT NULL AND t.quantity IS NOT NULL AND t.amt IS NOT NULL),
m AS (
  SELECT store, dept, yr, mth, sum(amt) AS revenue, coalesce(sum(amt) FILTER (WHERE cost IS NOT NULL), 0) AS costed_revenue,
    coalesce(sum(cost), 0) AS cost FROM p GROUP BY ALL)
SELECT *, costed_revenue - cost AS margin, (costed_revenue - cost)::DOUBLE / nullif(costed_revenue, 0) AS margin_rate FROM m
"""


def vendor_scorecard(spark: SparkSession, source) -> DataFrame:
    """Range, sales, returns, markdowns and margin of every vendor, to review before a buying round.

    Skus without a vendor form a row of their own, and vendors that sold
    nothing have one.  Each rate covers the lines that have all it needs: markdowns
    need both prices and a quantity, margins an amount, a quantity and the store's
    own unit cost.  One scan of the lines gives all measures.
    """
    t = tables(spark, source)
    bought, returned = is_purchase(), is_return()
    priced = bought & F.col("orgprice").isNotNull() & F.col("sprice").isNotNull() & F.col("quantity").isNotNull()
    earning = bought & F.col("amt").isNotNull() & F.col("quantity").isNotNull()
    pairs = (
        t.txn_lines.where(bought | returned)
        .groupBy("store", "sku")
        .agg(
            F.count_if(bought).alias("purchases"),
            F.sum(F.when(bought, F.col("amt"))).alias("revenue"),
            F.sum(F.when(returned, F.col("amt"))).alias("returned_amt"),
            F.sum(F.when(priced, F.col("orgprice") * F.col("quantity"))).alias("ticket"),
            F.sum(F.when(priced, F.col("sprice") * F.col("quantity"))).alias("sold"),
            F.sum(F.when(earning, F.col("amt"))).alias("income"),
            F.sum(F.when(earning, F.col("quantity"))).alias("units"),
        )
    )
    costed = with_unit_cost(pairs, t.sku_stock).withColumns(
        {"cost": F.col("units") * F.col("unit_cost"), "income": F.when(F.col("unit_cost").isNotNull(), F.col("income"))}
    )
    measures = ["purchases", "revenue", "returned_amt", "ticket", "sold", "income", "cost"]
    skus = costed.groupBy("sku").agg(*(F.sum(c).alias(c) for c in measures))
    vendors = (
        t.sku_info.select("sku", "vendor")
        .join(skus, "sku", "left")
        .groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.count_if(F.col("purchases") > 0).alias("sold_skus"),
            *(_none(F.sum(c), MONEY_SUM).alias(c) for c in ("revenue", "returned_amt")),
            *(F.sum(c).alias(c) for c in ("ticket", "sold", "income", "cost")),
        )
    )

    def share(part, whole):
        return F.try_divide(part.cast("double"), F.col(whole).cast("double"))

    return vendors.select(
        "vendor",
        "skus",
        "sold_skus",
        "revenue",
        "returned_amt",
        share(F.col("returned_amt"), "revenue").alias("return_rate"),
        share(F.col("ticket") - F.col("sold"), "ticket").alias("markdown_rate"),
        share(F.col("income") - F.col("cost"), "income").alias("margin_rate"),
    )


VENDOR_SCORECARD_SQL = """
WITH s AS (SELECT DISTINCT ON (store, sku) store, sku, cost FROM sku_stock),
l AS (
  SELECT k.sku AS own, k.vendor, upper(trim(t.stype)) AS kind, t.amt, t.quantity,
    CASE WHEN t.orgprice IS NOT NULL AND t.sprice IS NOT NULL THEN t.orgprice * t.quantity END AS ticket,
    CASE WHEN t.orgprice IS NOT NULL AND t.sprice IS NOT NULL THEN t.sprice * t.quantity END AS sold,
    CASE WHEN t.amt IS NOT NULL THEN s.cost * t.quantity END AS cost
  FROM sku_info k LEFT JOIN txn_lines t ON t.sku = k.sku LEFT JOIN s ON t.store = s.store AND t.sku = s.sku),
v AS (
  SELECT vendor, count(DISTINCT own) AS skus, count(DISTINCT own) FILTER (WHERE kind = 'P') AS sold_skus,
    coalesce(sum(amt) FILTER (WHERE kind = 'P'), 0) AS revenue, coalesce(sum(amt) FILTER (WHERE kind = 'R'), 0) AS returned_amt,
    sum(ticket) FILTER (WHERE kind = 'P') AS ticket, sum(sold) FILTER (WHERE kind = 'P') AS sold,
    sum(amt) FILTER (WHERE kind = 'P' AND cost IS NOT NULL) AS income, sum(cost) FILTER (WHERE kind = 'P') AS cost
  FROM l GROUP BY vendor)
SELECT vendor, skus, sold_skus, revenue, returned_amt, returned_amt::DOUBLE / nullif(revenue, 0) AS return_rate,
  (ticket - sold)::DOUBLE / nullif(ticket, 0) AS markdown_rate, (income - cost)::DOUBLE / nullif(income, 0) AS margin_rate
FROM v
"""
