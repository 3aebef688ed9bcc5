"""What prices do: response to markdowns, and what moved revenue between two months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import in_months
from tillroll.functions.codes import is_purchase
from tillroll.operators.periods import measures_by_period
from tillroll.sources.tables import tables

MONEY_SUM = "decimal(22,2)"


def markdown_response(spark: SparkSession, source) -> DataFrame:
    """Per department, by how many percent a sku's share of units rises or falls when its price changes by one percent.

    A response of -2 means that a price cut by 10% sells about 20% more.  Each
    sku is compared with itself: months in which it cost less of its ticket price
    than usual, and whether it then sold more of its department's units than
    usual.  So neither dear skus nor busy months count as a response.

    The response is NULL where no sku's price ever changed against its ticket.
    Skus that the catalogue lacks are left out.
    """
    t = tables(spark, source)
    priced = is_purchase() & F.col("saledate").isNotNull() & (F.col("quantity") > 0) & (F.col("sprice") > 0) & (F.col("orgprice") > 0)

    def cents(price: str) -> Column:  # whole numbers, so that equal ratios are equal doubles
        return (F.sum(F.col(price) * F.col("quantity")) * 100).cast("double")

    months = (
        t.txn_lines.where(priced)
        .groupBy("sku", F.trunc("saledate", "month").alias("month"))
        .agg((cents("sprice") / cents("orgprice")).alias("level"), F.sum("quantity").alias("units"))
        .join(t.sku_info.select("sku", "dept"), "sku")
    )
    whole = F.sum("units").over(Window.partitionBy("dept", "month"))
    logs = months.select("dept", "sku", F.log("level").alias("x"), F.log(F.col("units") / whole).alias("y"))
    n, moved = F.count(F.lit(1)), F.min("x") != F.max("x")
    skus = logs.groupBy("dept", "sku").agg(
        n.alias("months"), F.when(moved, F.covar_pop("x", "y") * n).alias("xy"), F.when(moved, F.var_pop("x") * n).alias("xx")
    )
    return skus.groupBy("dept").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("months").alias("sku_months"), F.try_divide(F.sum("xy"), F.sum("xx")).alias("response")
    )


MARKDOWN_RESPONSE_SQL = """
WITH m AS (
  SELECT k.dept, t.sku, date_trunc('month', saledate) AS mon, sum(quantity) AS units,
    ln((100 * sum(sprice * quantity))::DOUBLE / (100 * sum(orgprice * quantity))::DOUBLE) AS x
  FROM txn_lines t JOIN sku_info k ON t.sku = k.sku
  WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL AND quantity > 0 AND sprice > 0 AND orgprice > 0 GROUP BY ALL),
l AS (SELECT *, ln(units / sum(units) OVER (PARTITION BY dept, mon)) AS y FROM m),
d AS (SELECT *, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy, max(x) OVER s > min(x) OVER s AS moved FROM l WINDOW s AS (PARTITION BY sku))
SELECT dept, count(DISTINCT sku) AS skus, count(*) AS sku_months, sum(dx * dy) FILTER (WHERE moved) / sum(dx * dx) FILTER (WHERE moved) AS response
FROM d GROUP BY dept
"""


def revenue_change_drivers(spark: SparkSession, source, before: int = 11, after: int = 12) -> DataFrame:
    """Each department's revenue change between two calendar months, split into what caused it.

    ``added`` and ``dropped`` are skus bought in one of the months only.  Over the
    skus bought in both, ``volume_effect`` is more or fewer units at the average
    price, ``mix_effect`` a shift between cheap and dear skus, and ``price_effect``
    other prices of the same skus.  First revenue and all of these sum to second
    revenue.  Years with the same month number add up.
    """
    t = tables(spark, source)
    sold = t.txn_lines.where(is_purchase() & in_months("saledate", before, after) & F.col("amt").isNotNull() & (F.col("quantity") > 0))
    measures = {"revenue": (F.sum, "amt"), "units": (F.sum, "quantity")}
    skus = measures_by_period(sold, ["sku"], F.month("saledate"), {"nov": before, "dec": after}, measures).join(t.sku_info.select("sku", "dept"), "sku")
    both = F.col("nov_units").isNotNull() & F.col("dec_units").isNotNull()
    at_old_price = F.col("dec_units") * F.col("nov_revenue").cast("double") / F.col("nov_units")

    def total(column: Column | str, when: Column | None = None) -> Column:
        column = F.col(column) if isinstance(column, str) else column
        return F.coalesce(F.sum(column if when is None else F.when(when, column)), F.lit(0))

    sums = skus.groupBy("dept").agg(
        *(total(f"{m}_revenue").cast(MONEY_SUM).alias(f"{m}_revenue") for m in ("nov", "dec")),
        total("dec_revenue", F.col("nov_units").isNull()).cast(MONEY_SUM).alias("added"),
        (-total("nov_revenue", F.col("dec_units").isNull())).cast(MONEY_SUM).alias("dropped"),
        *(total(c, both).cast("double").alias(f"both_{c}") for c in ("nov_revenue", "nov_units", "dec_revenue", "dec_units")),
        total(at_old_price, both).alias("at_old_prices"),
    )
    joint = F.coalesce(F.try_divide("both_nov_revenue", "both_nov_units"), F.lit(0.0))
    return sums.select(
        "dept",
        "nov_revenue",
        "dec_revenue",
        "added",
        "dropped",
        F.round((F.col("both_dec_units") - F.col("both_nov_units")) * joint, 6).alias("volume_effect"),
        F.round(F.col("at_old_prices") - F.col("both_dec_units") * joint, 6).alias("mix_effect"),
        F.round(F.col("both_dec_revenue") - F.col("at_old_prices"), 6).alias("price_effect"),
    )


REVENUE_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT k.dept, t.sku, sum(amt) FILTER (WHERE month(saledate) = 11) AS nr, sum(amt) FILTER (WHERE month(saledate) = 12) AS dr,
    sum(quantity) FILTER (WHERE month(saledate) = 11) AS nu, sum(quantity) FILTER (WHERE month(saledate) = 12) AS du
  FROM txn_lines t JOIN sku_info k ON t.sku = k.sku
  WHERE upper(trim(stype)) = 'P' AND month(saledate) IN (11, 12) AND amt IS NOT NULL AND quantity > 0 GROUP BY ALL),
j AS (SELECT dept, sum(nr)::DOUBLE / sum(nu) AS p FROM s WHERE nu > 0 AND du > 0 GROUP BY dept)
SELECT dept, coalesce(sum(nr), 0) AS nov_revenue, coalesce(sum(dr), 0) AS dec_revenue,
  coalesce(sum(dr) FILTER (WHERE nu IS NULL), 0) AS added, -coalesce(sum(nr) FILTER (WHERE du IS NULL), 0) AS dropped,
  round(coalesce(sum((du - nu) * p) FILTER (WHERE nu > 0 AND du > 0), 0), 6) AS volume_effect,
  round(coalesce(sum(du * nr::DOUBLE / nu - du * p) FILTER (WHERE nu > 0 AND du > 0), 0), 6) AS mix_effect,
  round(coalesce(sum(dr::DOUBLE - du * nr::DOUBLE / nu) FILTER (WHERE nu > 0 AND du > 0), 0), 6) AS price_effect
FROM s LEFT JOIN j USING (dept) GROUP BY dept
"""
