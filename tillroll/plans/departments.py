"""Department analyses: period comparisons per store department, mixes and shares.

Lines get their department before the first aggregate: hardly any two lines
share store, sku and day, so summing to that grain first would shuffle the
line table once more for nothing.  The department table is a fixed list of
about sixty rows and is broadcast; the catalogue join is left to Spark, which
broadcasts or shuffles it by measured size and splits skewed partitions under
adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import SKIPPED_MONTH, active_days, in_months
from tillroll.functions.codes import is_purchase, is_return, norm_text
from tillroll.operators.periods import exclude_months, keep_covered_months, measures_by_period, percent_change, rate
from tillroll.operators.ranking import top_k_with_ties
from tillroll.sources.tables import tables

# Sums of line amounts keep Spark's type for one level of summing; sums of
# partial sums are cast back to it.
MONEY_SUM = "decimal(22,2)"


def _with_department(t, lines: DataFrame) -> DataFrame:
    """Attach each line's department, named by description so that shared names merge; lines without one drop out."""
    depts = F.broadcast(t.dept_info.select("dept", F.col("deptdesc").alias("department")))
    return lines.join(t.sku_info.select("sku", "dept").join(depts, "dept"), "sku")


def _with_store(t, df: DataFrame) -> DataFrame:
    """Attach store_info state and city; stores missing there drop out."""
    return df.join(t.store_info.select("store", "state", "city"), "store")


def _rate_comparison(t, lines: DataFrame, min_days: int, before: int, after: int, names: tuple[str, str]) -> DataFrame:
    """Daily purchase revenue per store and department in two months, over store-months with ``min_days`` dates of any line type.

    Purchases are summed to (store, department, day) first, so the semi join
    on covered months runs on those few rows.  The scan behind the coverage
    reads only store and date.
    """
    days = _with_department(t, lines.where(is_purchase())).groupBy("store", "department", "saledate").agg(F.sum("amt").alias("amt"))
    covered = keep_covered_months(days, lines, min_days)
    measures = {"sales": (F.sum, "amt"), "days": (F.count, F.lit(1))}
    out = measures_by_period(covered, ["store", "department"], F.month("saledate"), dict(zip(names, (before, after))), measures)
    return out.withColumns(
        {f"{name}_sales": F.col(f"{name}_sales").cast(MONEY_SUM) for name in names}
        | {f"{name}_rate": rate(f"{name}_sales", f"{name}_days") for name in names}
    )


def _growth(t, before: int, after: int, floor, min_days: int, inclusive: bool) -> DataFrame:
    lines = t.txn_lines.where(in_months("saledate", before, after))
    out = _rate_comparison(t, lines, min_days, before, after, ("nov", "dec"))
    above = (lambda c: F.col(c) >= floor) if inclusive else (lambda c: F.col(c) > floor)
    out = out.where(above("nov_sales") & above("dec_sales")).withColumn(
        "pct_change", percent_change("nov_rate", "dec_rate")
    )
    return (
        _with_store(t, out)
        .select(
            "store", "state", "city", "department", "nov_sales", "dec_sales", "nov_days", "dec_days", "nov_rate", "dec_rate", "pct_change"
        )
        .orderBy(F.col("pct_change").desc_nulls_last(), "store", "department")
    )


def department_growth(spark: SparkSession, source, before: int = 11, after: int = 12, floor=1000, min_days: int = 20) -> DataFrame:
    """Store departments ranked by percent gain in daily purchase revenue; both months' totals above ``floor``.

    Only purchase lines in store-months with ``min_days`` distinct dates of any
    line type count.  A department's rate uses only the days it sold.
    """
    return _growth(tables(spark, source), before, after, floor, min_days, inclusive=False)


def department_growth_inclusive(spark: SparkSession, source, before: int = 11, after: int = 12, floor=1000, min_days: int = 20) -> DataFrame:
    """As :func:`department_growth`, with both months' totals at least ``floor``."""
    return _growth(tables(spark, source), before, after, floor, min_days, inclusive=True)


# Purchase lines in covered store-months, joined to store, catalogue and department.
COVERED_LINES_SQL = """
WITH cov AS (
  SELECT store, year(saledate) AS yr, month(saledate) AS mth FROM txn_lines WHERE saledate IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(DISTINCT saledate) >= 20)
SELECT t.store, s.state, s.city, d.deptdesc AS department, t.saledate, t.amt, t.quantity
FROM txn_lines t
JOIN cov c ON t.store = c.store AND year(t.saledate) = c.yr AND month(t.saledate) = c.mth
JOIN store_info s ON t.store = s.store JOIN sku_info k ON t.sku = k.sku JOIN dept_info d ON k.dept = d.dept
WHERE upper(trim(t.stype)) = 'P'
"""


def _rates_sql(before: int, after: int, b: str, a: str, where: str = "") -> str:
    return f"""
SELECT store, state, city, department,
  sum(CASE WHEN month(saledate) = {before} THEN amt END) AS {b}_sales,
  sum(CASE WHEN month(saledate) = {after} THEN amt END) AS {a}_sales,
  count(DISTINCT CASE WHEN month(saledate) = {before} THEN saledate END) AS {b}_days,
  count(DISTINCT CASE WHEN month(saledate) = {after} THEN saledate END) AS {a}_days,
  CAST(sum(CASE WHEN month(saledate) = {before} THEN amt END) AS DOUBLE)
    / NULLIF(count(DISTINCT CASE WHEN month(saledate) = {before} THEN saledate END), 0) AS {b}_rate,
  CAST(sum(CASE WHEN month(saledate) = {after} THEN amt END) AS DOUBLE)
    / NULLIF(count(DISTINCT CASE WHEN month(saledate) = {after} THEN saledate END), 0) AS {a}_rate
FROM ({COVERED_LINES_SQL}) {where}
GROUP BY store, state, city, department
"""


DEPARTMENT_GROWTH_SQL = f"""
SELECT *, (dec_rate - nov_rate) / NULLIF(nov_rate, 0) * 100 AS pct_change
FROM ({_rates_sql(11, 12, 'nov', 'dec')}) WHERE nov_sales > 1000 AND dec_sales > 1000
"""

DEPARTMENT_GROWTH_INCLUSIVE_SQL = f"""
SELECT *, (dec_rate - nov_rate) / NULLIF(nov_rate, 0) * 100 AS pct_change
FROM ({_rates_sql(11, 12, 'nov', 'dec')}) WHERE nov_sales >= 1000 AND dec_sales >= 1000
"""


def department_decline(spark: SparkSession, source, before: int = 8, after: int = 9, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Store departments ranked by the fall in daily purchase revenue (before minus after).

    Every covered month is kept, so departments that sold only in other
    months still get a row with NULL rates.  A month whose sales add up to 0
    has no rate either.
    """
    t = tables(spark, source)
    lines = exclude_months(t.txn_lines.where(F.col("saledate").isNotNull()), "saledate", skip)
    out = _rate_comparison(t, lines, min_days, before, after, ("aug", "sep"))
    for month in ("aug", "sep"):
        out = out.withColumn(f"{month}_rate", F.when(F.col(f"{month}_sales") != 0, F.col(f"{month}_rate")))
    out = out.withColumn("decrease", F.col("aug_rate") - F.col("sep_rate"))
    return (
        _with_store(t, out)
        .select("store", "state", "city", "department", "aug_sales", "sep_sales", "aug_days", "sep_days", "aug_rate", "sep_rate", "decrease")
        .orderBy(F.col("decrease").desc_nulls_last(), "store", "department")
    )


DEPARTMENT_DECLINE_SQL = f"""
SELECT * REPLACE (CASE WHEN aug_sales <> 0 THEN aug_rate END AS aug_rate, CASE WHEN sep_sales <> 0 THEN sep_rate END AS sep_rate),
  CASE WHEN aug_sales <> 0 THEN aug_rate END - CASE WHEN sep_sales <> 0 THEN sep_rate END AS decrease
FROM ({_rates_sql(8, 9, 'aug', 'sep', "WHERE NOT (saledate >= DATE '2005-08-01' AND saledate < DATE '2005-09-01')")})
"""


def _count_comparison(t, before: int, after: int, measure: Callable[[Column], Column], skip) -> DataFrame:
    """``measure`` (an aggregate) of purchased quantities per store and department in two months, 0 if there are none."""
    purchases = exclude_months(t.txn_lines.where(is_purchase()), "saledate", skip)
    periods = {"before": before, "after": after}
    out = measures_by_period(_with_department(t, purchases), ["store", "department"], F.month("saledate"), periods, {"n": (measure, "quantity")})
    b, a = (F.coalesce(f"{name}_n", F.lit(0)).cast("long") for name in periods)
    return _with_store(t, out.select("store", "department", b.alias("b"), a.alias("a"))).withColumn("decrease", F.col("b") - F.col("a"))


def department_line_drop(spark: SparkSession, source, before: int = 8, after: int = 9, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Store departments ranked by how many fewer purchase lines (non-NULL quantity) they rang after than before."""
    out = _count_comparison(tables(spark, source), before, after, F.count, skip)
    return out.select(
        "store", "state", "city", "department", F.col("b").alias("lines_aug"), F.col("a").alias("lines_sep"), "decrease"
    ).orderBy(F.col("decrease").desc(), "store", "department")


def department_unit_drop(spark: SparkSession, source, before: int = 8, after: int = 9, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Store departments ranked by how many fewer units they sold after than before."""
    out = _count_comparison(tables(spark, source), before, after, F.sum, skip)
    return out.select(
        "store", "state", "city", "department", F.col("b").alias("units_aug"), F.col("a").alias("units_sep"), "decrease"
    ).orderBy(F.col("decrease").desc(), "store", "department")


_DROP_LINES_SQL = """
SELECT t.store, s.state, s.city, d.deptdesc AS department, t.saledate, t.quantity
FROM txn_lines t JOIN store_info s ON t.store = s.store JOIN sku_info k ON t.sku = k.sku JOIN dept_info d ON k.dept = d.dept
WHERE upper(trim(t.stype)) = 'P'
  AND (t.saledate IS NULL OR NOT (t.saledate >= DATE '2005-08-01' AND t.saledate < DATE '2005-09-01'))
"""

DEPARTMENT_LINE_DROP_SQL = f"""
SELECT store, state, city, department,
  count(CASE WHEN month(saledate) = 8 THEN quantity END) AS lines_aug,
  count(CASE WHEN month(saledate) = 9 THEN quantity END) AS lines_sep,
  count(CASE WHEN month(saledate) = 8 THEN quantity END) - count(CASE WHEN month(saledate) = 9 THEN quantity END) AS decrease
FROM ({_DROP_LINES_SQL}) GROUP BY store, state, city, department
"""

DEPARTMENT_UNIT_DROP_SQL = f"""
SELECT store, state, city, department,
  coalesce(sum(CASE WHEN month(saledate) = 8 THEN quantity END), 0) AS units_aug,
  coalesce(sum(CASE WHEN month(saledate) = 9 THEN quantity END), 0) AS units_sep,
  coalesce(sum(CASE WHEN month(saledate) = 8 THEN quantity END), 0)
    - coalesce(sum(CASE WHEN month(saledate) = 9 THEN quantity END), 0) AS decrease
FROM ({_DROP_LINES_SQL}) GROUP BY store, state, city, department
"""


def department_month_revenue(spark: SparkSession, source) -> DataFrame:
    """Purchase lines rolled up to store, catalogue department and month."""
    t = tables(spark, source)
    purchases = t.txn_lines.where(is_purchase() & F.col("saledate").isNotNull())
    return (
        purchases.join(t.sku_info.select("sku", "dept"), "sku")
        .groupBy("store", "dept", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"))
        .agg(
            F.sum("amt").alias("revenue"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            active_days("saledate").alias("selling_days"),
        )
    )


DEPARTMENT_MONTH_REVENUE_SQL = """
SELECT t.store, k.dept, year(t.saledate) AS yr, month(t.saledate) AS mth,
  sum(t.amt) AS revenue, coalesce(sum(t.quantity), 0) AS units, count(*) AS lines,
  count(DISTINCT t.saledate) AS selling_days
FROM txn_lines t JOIN sku_info k ON t.sku = k.sku
WHERE upper(trim(t.stype)) = 'P' AND t.saledate IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def vendor_department_share(spark: SparkSession, source) -> DataFrame:
    """Each vendor's share of purchase revenue within each department."""
    t = tables(spark, source)
    per_sku = t.txn_lines.where(is_purchase()).groupBy("sku").agg(F.sum("amt").alias("amt"))
    out = (
        per_sku.join(t.sku_info.select("sku", "dept", "vendor"), "sku")
        .groupBy("dept", "vendor")
        .agg(F.sum("amt").cast(MONEY_SUM).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    total = F.sum("revenue").over(Window.partitionBy("dept"))
    return out.withColumn("share", F.try_divide(F.col("revenue").cast("double"), total.cast("double")))


VENDOR_DEPARTMENT_SHARE_SQL = """
SELECT dept, vendor, revenue, CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY dept) AS DOUBLE), 0) AS share
FROM (SELECT k.dept, k.vendor, sum(t.amt) AS revenue FROM txn_lines t JOIN sku_info k ON t.sku = k.sku
      WHERE upper(trim(t.stype)) = 'P' GROUP BY k.dept, k.vendor)
WHERE revenue IS NOT NULL
"""


def markdown_depth_by_department(spark: SparkSession, source) -> DataFrame:
    """How deeply each department sells below ticket price."""
    t = tables(spark, source)
    lines = t.txn_lines.where(is_purchase() & F.col("sprice").isNotNull() & F.col("quantity").isNotNull())
    per_sku = lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("orgprice") * F.col("quantity")).alias("ticket_value"),
        F.sum(F.col("sprice") * F.col("quantity")).alias("sold_value"),
        F.count(F.when(F.col("sprice") < F.col("orgprice"), F.lit(1))).alias("marked"),
    )
    depts = F.broadcast(t.dept_info.select("dept", F.trim("deptdesc").alias("department")))
    per_dept = (
        per_sku.join(t.sku_info.select("sku", "dept"), "sku")
        .groupBy("dept")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("ticket_value").alias("ticket_value"),
            F.sum("sold_value").alias("sold_value"),
            F.sum("marked").alias("marked"),
        )
    )
    return per_dept.join(depts, "dept", "left").select(
        "dept",
        "department",
        F.col("lines").cast("long").alias("lines"),
        "ticket_value",
        "sold_value",
        (F.lit(1.0) - F.try_divide(F.col("sold_value").cast("double"), F.col("ticket_value").cast("double"))).alias("markdown_rate"),
        (F.col("marked") / F.col("lines")).alias("marked_down_share"),
    )


MARKDOWN_DEPTH_BY_DEPARTMENT_SQL = """
SELECT k.dept, trim(d.deptdesc) AS department, count(*) AS lines,
  sum(t.orgprice * t.quantity) AS ticket_value, sum(t.sprice * t.quantity) AS sold_value,
  1 - CAST(sum(t.sprice * t.quantity) AS DOUBLE) / NULLIF(CAST(sum(t.orgprice * t.quantity) AS DOUBLE), 0) AS markdown_rate,
  count(CASE WHEN t.sprice < t.orgprice THEN 1 END) / count(*) AS marked_down_share
FROM txn_lines t JOIN sku_info k ON t.sku = k.sku LEFT JOIN dept_info d ON k.dept = d.dept
WHERE upper(trim(t.stype)) = 'P' AND t.sprice IS NOT NULL AND t.quantity IS NOT NULL
GROUP BY k.dept, trim(d.deptdesc)
"""


def top_departments_per_state(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The ``k`` departments with the most purchase revenue in each state, ties kept."""
    t = tables(spark, source)
    per_pair = t.txn_lines.where(is_purchase()).groupBy("store", "sku").agg(F.sum("amt").alias("amt"))
    depts = F.broadcast(t.dept_info.select("dept", F.trim("deptdesc").alias("department")))
    stores = t.store_info.select("store", norm_text("state").alias("state"))
    per_group = (
        per_pair.join(t.sku_info.select("sku", "dept"), "sku")
        .join(depts, "dept")
        .join(stores, "store")
        .groupBy("state", "department")
        .agg(F.sum("amt").cast(MONEY_SUM).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    return top_k_with_ties(per_group, ["state"], [F.col("revenue").desc()], k).select("state", "department", "revenue", "rank")


TOP_DEPARTMENTS_PER_STATE_SQL = """
SELECT state, department, revenue, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY revenue DESC) AS INTEGER) AS rank FROM (
    SELECT upper(trim(s.state)) AS state, trim(d.deptdesc) AS department, sum(t.amt) AS revenue
    FROM txn_lines t JOIN store_info s ON t.store = s.store JOIN sku_info k ON t.sku = k.sku JOIN dept_info d ON k.dept = d.dept
    WHERE upper(trim(t.stype)) = 'P' GROUP BY 1, 2) WHERE revenue IS NOT NULL)
WHERE rank <= 3
"""


def _share(value: Column, total: Column) -> Column:
    return F.try_divide(value.cast("double"), total.cast("double"))


def department_share_shift(spark: SparkSession, source, before: int = 11, after: int = 12) -> DataFrame:
    """How each department's share of its store's purchase revenue shifts between two months."""
    t = tables(spark, source)
    m = F.month("saledate")
    per_pair = (
        t.txn_lines.where(is_purchase() & in_months("saledate", before, after))
        .groupBy("store", "sku")
        .agg(F.sum(F.when(m == before, F.col("amt"))).alias("b"), F.sum(F.when(m == after, F.col("amt"))).alias("a"))
    )
    zero = F.lit(0).cast("decimal(22,2)")
    per_dept = (
        per_pair.join(t.sku_info.select("sku", "dept"), "sku")
        .groupBy("store", "dept")
        .agg(F.sum("b").cast(MONEY_SUM).alias("nb"), F.sum("a").cast(MONEY_SUM).alias("na"))
        .where(F.col("nb").isNotNull() | F.col("na").isNotNull())
        .select("store", "dept", F.coalesce("nb", zero).alias("nov_revenue"), F.coalesce("na", zero).alias("dec_revenue"))
    )
    w = Window.partitionBy("store")
    return (
        per_dept.withColumn("nov_share", _share(F.col("nov_revenue"), F.sum("nov_revenue").over(w)))
        .withColumn("dec_share", _share(F.col("dec_revenue"), F.sum("dec_revenue").over(w)))
        .withColumn("shift", F.col("dec_share") - F.col("nov_share"))
    )


DEPARTMENT_SHARE_SHIFT_SQL = """
WITH p AS (
  SELECT t.store, k.dept, sum(CASE WHEN month(t.saledate) = 11 THEN t.amt END) AS nb,
    sum(CASE WHEN month(t.saledate) = 12 THEN t.amt END) AS na
  FROM txn_lines t JOIN sku_info k ON t.sku = k.sku
  WHERE upper(trim(t.stype)) = 'P' AND month(t.saledate) IN (11, 12) GROUP BY 1, 2),
q AS (SELECT store, dept, coalesce(nb, 0) AS nov_revenue, coalesce(na, 0) AS dec_revenue FROM p
      WHERE nb IS NOT NULL OR na IS NOT NULL)
SELECT store, dept, nov_revenue, dec_revenue,
  CAST(nov_revenue AS DOUBLE) / NULLIF(CAST(sum(nov_revenue) OVER (PARTITION BY store) AS DOUBLE), 0) AS nov_share,
  CAST(dec_revenue AS DOUBLE) / NULLIF(CAST(sum(dec_revenue) OVER (PARTITION BY store) AS DOUBLE), 0) AS dec_share,
  CAST(dec_revenue AS DOUBLE) / NULLIF(CAST(sum(dec_revenue) OVER (PARTITION BY store) AS DOUBLE), 0)
   - CAST(nov_revenue AS DOUBLE) / NULLIF(CAST(sum(nov_revenue) OVER (PARTITION BY store) AS DOUBLE), 0) AS shift
FROM q
"""


def department_return_rate(spark: SparkSession, source) -> DataFrame:
    """Returned units over purchased units per catalogue department and month."""
    t = tables(spark, source)
    p, r = is_purchase(), is_return()
    per_sku = (
        t.txn_lines.where((p | r) & F.col("saledate").isNotNull())
        .groupBy("sku", F.year("saledate").alias("yr"), F.month("saledate").alias("mth"))
        .agg(F.sum(F.when(p, F.col("quantity"))).alias("pu"), F.sum(F.when(r, F.col("quantity"))).alias("ru"))
    )
    zero = F.lit(0).cast("long")
    return (
        per_sku.join(t.sku_info.select("sku", "dept"), "sku")
        .groupBy("dept", "yr", "mth")
        .agg(
            F.coalesce(F.sum("pu"), zero).cast("long").alias("purchased_units"),
            F.coalesce(F.sum("ru"), zero).cast("long").alias("returned_units"),
        )
        .withColumn("return_rate", F.try_divide(F.col("returned_units").cast("double"), F.col("purchased_units").cast("double")))
    )


DEPARTMENT_RETURN_RATE_SQL = """
SELECT k.dept, year(t.saledate) AS yr, month(t.saledate) AS mth,
  coalesce(sum(CASE WHEN upper(trim(t.stype)) = 'P' THEN t.quantity END), 0) AS purchased_units,
  coalesce(sum(CASE WHEN upper(trim(t.stype)) = 'R' THEN t.quantity END), 0) AS returned_units,
  CAST(coalesce(sum(CASE WHEN upper(trim(t.stype)) = 'R' THEN t.quantity END), 0) AS DOUBLE)
    / NULLIF(coalesce(sum(CASE WHEN upper(trim(t.stype)) = 'P' THEN t.quantity END), 0), 0) AS return_rate
FROM txn_lines t JOIN sku_info k ON t.sku = k.sku
WHERE upper(trim(t.stype)) IN ('P', 'R') AND t.saledate IS NOT NULL
GROUP BY 1, 2, 3
"""
