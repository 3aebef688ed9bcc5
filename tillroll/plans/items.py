"""Item (sku) analyses: catalogue counts, revenue changes, gaps, price dispersion, returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase, is_return, norm_text
from tillroll.operators.matching import count_unmatched, most_dispersed
from tillroll.operators.periods import compare_periods
from tillroll.operators.ranking import top_k_with_ties
from tillroll.sources.tables import tables

# Last business day in the chain's data; the reference point for recency.
LAST_SALE_DATE = dt.date(2005, 8, 27)


def catalog_item_count(spark: SparkSession, source, brand: str = "HARBORLINE", size: str = "XXL", color: str = "BLACK") -> DataFrame:
    """Distinct catalogue skus of ``brand`` in ``size`` or in ``color``, ignoring case and blanks."""
    items = tables(spark, source).sku_info
    match = (norm_text("brand") == brand.strip().upper()) & (
        (norm_text("size") == size.strip().upper()) | (norm_text("color") == color.strip().upper())
    )
    return items.where(match).agg(F.count_distinct("sku").alias("item_count"))


CATALOG_ITEM_COUNT_SQL = """
SELECT count(DISTINCT sku) AS item_count FROM sku_info
WHERE upper(trim(brand)) = 'HARBORLINE' AND (upper(trim(size)) = 'XXL' OR upper(trim(color)) = 'BLACK')
"""


def _month_sums(lines: DataFrame, keys, before: int, after: int, change: str | None = None) -> DataFrame:
    return compare_periods(lines, keys, F.month("saledate"), before, after, "amt", ("revenue_nov", "revenue_dec"), change)


def item_revenue_change(spark: SparkSession, source, before: int = 11, after: int = 12) -> DataFrame:
    """Every purchased sku ranked by the change in purchase revenue between two month numbers.

    Months of every year merge.  All purchase lines are aggregated, not just
    the two months, so a sku sold only in other months still gets a row.
    """
    lines = tables(spark, source).txn_lines.where(is_purchase())
    return (
        _month_sums(lines, ["sku"], before, after, change="increase")
        .orderBy(F.col("increase").desc_nulls_last(), "sku")
    )


ITEM_REVENUE_CHANGE_SQL = """
SELECT sku, sum(CASE WHEN month(saledate) = 11 THEN amt END) AS revenue_nov,
  sum(CASE WHEN month(saledate) = 12 THEN amt END) AS revenue_dec,
  sum(CASE WHEN month(saledate) = 12 THEN amt END) - sum(CASE WHEN month(saledate) = 11 THEN amt END) AS increase
FROM txn_lines WHERE upper(trim(stype)) = 'P' GROUP BY sku
"""


def _transacted_skus(lines: DataFrame) -> DataFrame:
    """Distinct skus of the line table; partial aggregation shrinks it before the shuffle."""
    return lines.select("sku").distinct()


def unsold_items_by_vendor(spark: SparkSession, source) -> DataFrame:
    """Vendors ranked by catalogue skus that never appear in any transaction line."""
    t = tables(spark, source)
    unsold = count_unmatched(t.sku_info, t.txn_lines, "sku", ["vendor"])
    return unsold.orderBy(F.col("item_count").desc(), "vendor")


UNSOLD_ITEMS_BY_VENDOR_SQL = """
SELECT vendor, count(DISTINCT sku) AS item_count FROM sku_info s
WHERE NOT EXISTS (SELECT 1 FROM txn_lines t WHERE t.sku = s.sku)
GROUP BY vendor
"""


def unstocked_items_by_vendor(spark: SparkSession, source) -> DataFrame:
    """Vendors ranked by transacted catalogue skus that no store stocks."""
    t = tables(spark, source)
    transacted = t.sku_info.join(_transacted_skus(t.txn_lines), "sku", "left_semi")
    unstocked = count_unmatched(transacted, t.sku_stock, "sku", ["vendor"])
    return unstocked.orderBy(F.col("item_count").desc(), "vendor")


UNSTOCKED_ITEMS_BY_VENDOR_SQL = """
SELECT vendor, count(DISTINCT sku) AS item_count FROM sku_info s
WHERE EXISTS (SELECT 1 FROM txn_lines t WHERE t.sku = s.sku)
  AND NOT EXISTS (SELECT 1 FROM sku_stock k WHERE k.sku = s.sku)
GROUP BY vendor
"""


def _most_dispersed(lines: DataFrame, more_than: int) -> DataFrame:
    """The sku with the largest sample deviation of purchase price among frequently bought skus.

    Frequency is distinct transaction numbers over purchase lines, strictly
    above ``more_than``.  A NULL deviation never wins; the smaller sku wins a tie.
    """
    return most_dispersed(lines.where(is_purchase()), "sku", "sprice", "trannum", more_than, name="price_stddev")


def volatile_item_lines(spark: SparkSession, source, more_than: int = 100) -> DataFrame:
    """All lines of the most price-volatile frequently bought sku, with its brand and deviation.

    The winner is one row, broadcast into the join with the line table.
    """
    t = tables(spark, source)
    winner = _most_dispersed(t.txn_lines, more_than)
    lines = t.txn_lines.join(F.broadcast(winner), "sku")
    return lines.join(t.sku_info.select("sku", "brand"), "sku").select("sku", "sprice", "price_stddev", "brand")


MOST_DISPERSED_SQL = """
SELECT sku, stddev_samp(sprice) AS price_stddev FROM txn_lines
WHERE upper(trim(stype)) = 'P' GROUP BY sku
HAVING count(DISTINCT trannum) > 100 AND stddev_samp(sprice) IS NOT NULL
ORDER BY price_stddev DESC, sku LIMIT 1
"""

VOLATILE_ITEM_LINES_SQL = f"""
SELECT t.sku, t.sprice, w.price_stddev, s.brand
FROM ({MOST_DISPERSED_SQL}) w JOIN txn_lines t ON t.sku = w.sku JOIN sku_info s ON s.sku = w.sku
"""


def volatile_item_brand(spark: SparkSession, source, more_than: int = 100) -> DataFrame:
    """The brand of the most price-volatile frequently bought sku."""
    t = tables(spark, source)
    winner = _most_dispersed(t.txn_lines, more_than)
    return winner.join(t.sku_info.select("sku", "brand"), "sku").select("sku", "brand", "price_stddev")


VOLATILE_ITEM_BRAND_SQL = f"""
SELECT w.sku, s.brand, w.price_stddev FROM ({MOST_DISPERSED_SQL}) w JOIN sku_info s ON s.sku = w.sku
"""


def sku_return_rate(spark: SparkSession, source, min_units: int = 20) -> DataFrame:
    """Skus ranked by returned units over purchased units, among skus with enough purchases."""
    t = tables(spark, source)
    per_sku = (
        t.txn_lines.where(is_purchase() | is_return())
        .groupBy("sku")
        .agg(
            F.sum(F.when(is_purchase(), F.col("quantity"))).alias("purchased_units"),
            F.coalesce(F.sum(F.when(is_return(), F.col("quantity"))), F.lit(0)).cast("long").alias("returned_units"),
        )
        .where(F.col("purchased_units") >= min_units)
        .withColumn("return_rate", F.col("returned_units") / F.col("purchased_units"))
    )
    brands = t.sku_info.select("sku", norm_text("brand").alias("brand"))
    return (
        per_sku.join(brands, "sku", "left")
        .select("sku", "brand", "purchased_units", "returned_units", "return_rate")
        .orderBy(F.col("return_rate").desc(), "sku")
    )


SKU_RETURN_RATE_SQL = """
SELECT r.sku, upper(trim(s.brand)) AS brand, purchased_units, returned_units,
  CAST(returned_units AS DOUBLE) / purchased_units AS return_rate
FROM (
  SELECT sku, sum(CASE WHEN upper(trim(stype)) = 'P' THEN quantity END) AS purchased_units,
    coalesce(sum(CASE WHEN upper(trim(stype)) = 'R' THEN quantity END), 0) AS returned_units
  FROM txn_lines GROUP BY sku) r
LEFT JOIN sku_info s ON r.sku = s.sku
WHERE purchased_units >= 20
"""


def brand_revenue_change(spark: SparkSession, source, before: int = 11, after: int = 12) -> DataFrame:
    """Brands ranked by the change in purchase revenue between two month numbers.

    Lines are first summed per sku, so the catalogue join sees one row per sku.
    """
    t = tables(spark, source)
    per_sku = _month_sums(t.txn_lines.where(is_purchase()), ["sku"], before, after)
    brands = t.sku_info.select("sku", norm_text("brand").alias("brand"))
    return (
        per_sku.join(brands, "sku")
        .groupBy("brand")
        .agg(
            F.sum("revenue_nov").cast("decimal(22,2)").alias("revenue_nov"),
            F.sum("revenue_dec").cast("decimal(22,2)").alias("revenue_dec"),
        )
        .withColumn("increase", F.col("revenue_dec") - F.col("revenue_nov"))
        .orderBy(F.col("increase").desc_nulls_last(), "brand")
    )


BRAND_REVENUE_CHANGE_SQL = """
SELECT upper(trim(s.brand)) AS brand,
  sum(CASE WHEN month(t.saledate) = 11 THEN t.amt END) AS revenue_nov,
  sum(CASE WHEN month(t.saledate) = 12 THEN t.amt END) AS revenue_dec,
  sum(CASE WHEN month(t.saledate) = 12 THEN t.amt END) - sum(CASE WHEN month(t.saledate) = 11 THEN t.amt END) AS increase
FROM txn_lines t JOIN sku_info s ON t.sku = s.sku
WHERE upper(trim(t.stype)) = 'P' GROUP BY 1
"""


def markdown_events(spark: SparkSession, source) -> DataFrame:
    """Days on which a sku's lowest selling price changed from the previous day it sold."""
    lines = tables(spark, source).txn_lines
    day_price = (
        lines.where(is_purchase() & F.col("saledate").isNotNull() & F.col("sprice").isNotNull())
        .groupBy("sku", "saledate")
        .agg(F.min("sprice").alias("price"))
    )
    w = Window.partitionBy("sku").orderBy("saledate")
    return (
        day_price.withColumn("prev_date", F.lag("saledate").over(w))
        .withColumn("prev_price", F.lag("price").over(w))
        .where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
        .select(
            "sku",
            "saledate",
            "prev_date",
            "prev_price",
            "price",
            F.when(F.col("price") < F.col("prev_price"), F.lit("down")).otherwise(F.lit("up")).alias("direction"),
        )
    )


MARKDOWN_EVENTS_SQL = """
WITH d AS (
  SELECT sku, saledate, min(sprice) AS price FROM txn_lines
  WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL AND sprice IS NOT NULL
  GROUP BY sku, saledate),
l AS (SELECT *, lag(saledate) OVER (PARTITION BY sku ORDER BY saledate) AS prev_date,
  lag(price) OVER (PARTITION BY sku ORDER BY saledate) AS prev_price FROM d)
SELECT sku, saledate, prev_date, prev_price, price,
  CASE WHEN price < prev_price THEN 'down' ELSE 'up' END AS direction
FROM l WHERE prev_price IS NOT NULL AND price <> prev_price
"""


def markdown_sell_through(spark: SparkSession, source) -> DataFrame:
    """Per sku and its department: units sold at full price against units sold from its first markdown on.

    A sku's first markdown is the earliest date of a purchase line selling
    below its ticket price (``sprice < orgprice``).  Units before that date,
    or all units of a sku never marked down, count as full price; units on or
    after it count as markdown units.  Lines are summed to (sku, day) first,
    so the join with each sku's first markdown sees one row per selling day.
    """
    t = tables(spark, source)
    lines = t.txn_lines.where(is_purchase() & F.col("saledate").isNotNull())
    per_day = lines.groupBy("sku", "saledate").agg(
        F.sum("quantity").alias("units"),
        F.max(F.col("sprice") < F.col("orgprice")).alias("_marked"),
    )
    firsts = per_day.groupBy("sku").agg(F.min(F.when(F.col("_marked"), F.col("saledate"))).alias("first_markdown"))
    before = F.col("first_markdown").isNull() | (F.col("saledate") < F.col("first_markdown"))
    per_sku = (
        per_day.join(firsts, "sku")
        .groupBy("sku", "first_markdown")
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("units"))), F.lit(0)).cast("long").alias("full_price_units"),
            F.coalesce(F.sum(F.when(~before, F.col("units"))), F.lit(0)).cast("long").alias("markdown_units"),
        )
    )
    return per_sku.join(t.sku_info.select("sku", "dept"), "sku", "left").select(
        "sku",
        "dept",
        "first_markdown",
        "full_price_units",
        "markdown_units",
        F.try_divide(
            F.col("markdown_units").cast("double"), (F.col("full_price_units") + F.col("markdown_units")).cast("double")
        ).alias("markdown_unit_share"),
    )


MARKDOWN_SELL_THROUGH_SQL = """
WITH p AS (SELECT sku, saledate, quantity, sprice, orgprice FROM txn_lines
           WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL),
f AS (SELECT sku, min(CASE WHEN sprice < orgprice THEN saledate END) AS first_markdown FROM p GROUP BY sku),
u AS (SELECT p.sku, f.first_markdown,
        coalesce(sum(CASE WHEN f.first_markdown IS NULL OR p.saledate < f.first_markdown THEN p.quantity END), 0) AS full_price_units,
        coalesce(sum(CASE WHEN p.saledate >= f.first_markdown THEN p.quantity END), 0) AS markdown_units
      FROM p JOIN f ON p.sku = f.sku GROUP BY p.sku, f.first_markdown)
SELECT u.sku, k.dept, u.first_markdown, u.full_price_units, u.markdown_units,
  CAST(u.markdown_units AS DOUBLE) / NULLIF(u.full_price_units + u.markdown_units, 0) AS markdown_unit_share
FROM u LEFT JOIN sku_info k ON u.sku = k.sku
"""


def sku_sales_lifecycle(spark: SparkSession, source, as_of: dt.date = LAST_SALE_DATE) -> DataFrame:
    """Each sold sku's first and last purchase date, selling days, units, store reach and recency."""
    lines = tables(spark, source).txn_lines
    return (
        lines.where(is_purchase() & F.col("saledate").isNotNull())
        .groupBy("sku")
        .agg(
            F.min("saledate").alias("first_date"),
            F.max("saledate").alias("last_date"),
            F.count_distinct("saledate").alias("selling_days"),
            F.sum("quantity").alias("units"),
            F.count_distinct("store").alias("stores"),
        )
        .withColumn("days_since_last", F.datediff(F.lit(as_of), F.col("last_date")))
    )


SKU_SALES_LIFECYCLE_SQL = """
SELECT sku, min(saledate) AS first_date, max(saledate) AS last_date,
  count(DISTINCT saledate) AS selling_days, sum(quantity) AS units, count(DISTINCT store) AS stores,
  CAST(DATE '2005-08-27' - max(saledate) AS INTEGER) AS days_since_last
FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL GROUP BY sku
"""


def top_skus_per_store(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Each store's ``k`` best-selling skus by purchase revenue, ties kept."""
    lines = tables(spark, source).txn_lines
    per_pair = (
        lines.where(is_purchase())
        .groupBy("store", "sku")
        .agg(F.sum("amt").alias("revenue"), F.sum("quantity").alias("units"))
        .where(F.col("revenue").isNotNull())
    )
    return top_k_with_ties(per_pair, ["store"], [F.col("revenue").desc()], k).select("store", "sku", "revenue", "units", "rank")


TOP_SKUS_PER_STORE_SQL = """
SELECT store, sku, revenue, units, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY store ORDER BY revenue DESC) AS INTEGER) AS rank FROM (
    SELECT store, sku, sum(amt) AS revenue, sum(quantity) AS units FROM txn_lines
    WHERE upper(trim(stype)) = 'P' GROUP BY store, sku) WHERE revenue IS NOT NULL)
WHERE rank <= 10
"""


def vendor_revenue_change(spark: SparkSession, source, before: int = 11, after: int = 12) -> DataFrame:
    """Vendors ranked by the change in purchase revenue between two month numbers; NULL vendor is its own group."""
    t = tables(spark, source)
    per_sku = _month_sums(t.txn_lines.where(is_purchase()), ["sku"], before, after)
    return (
        per_sku.join(t.sku_info.select("sku", "vendor"), "sku")
        .groupBy("vendor")
        .agg(
            F.sum("revenue_nov").cast("decimal(22,2)").alias("revenue_nov"),
            F.sum("revenue_dec").cast("decimal(22,2)").alias("revenue_dec"),
        )
        .withColumn("increase", F.col("revenue_dec") - F.col("revenue_nov"))
        .orderBy(F.col("increase").desc_nulls_last(), "vendor")
    )


VENDOR_REVENUE_CHANGE_SQL = """
SELECT s.vendor,
  sum(CASE WHEN month(t.saledate) = 11 THEN t.amt END) AS revenue_nov,
  sum(CASE WHEN month(t.saledate) = 12 THEN t.amt END) AS revenue_dec,
  sum(CASE WHEN month(t.saledate) = 12 THEN t.amt END) - sum(CASE WHEN month(t.saledate) = 11 THEN t.amt END) AS increase
FROM txn_lines t JOIN sku_info s ON t.sku = s.sku
WHERE upper(trim(t.stype)) = 'P' GROUP BY s.vendor
"""
