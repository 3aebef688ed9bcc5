"""Store revenue per trading day, by market, band and state, and growth rankings.

Clean months are aggregated to one row per store before any dimension join,
so joins see at most one row per store whatever the size of the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.bands import INCOME_BANDS, POPULATION_BANDS, label_bands
from tillroll.functions.calendar import SKIPPED_MONTH, in_months
from tillroll.functions.codes import norm_text
from tillroll.operators.periods import clean_months, measures_by_period, percent_change, pooled_daily_rate, purchase_months, rate
from tillroll.operators.ranking import global_rank, rank_within
from tillroll.plans.store_months import CLEAN_MONTHS_SQL
from tillroll.sources.tables import tables


def _store_totals(t, min_days: int, skip) -> DataFrame:
    """Per store: clean-month purchase revenue and days, summed."""
    return (
        clean_months(t.txn_lines, min_days, skip=skip)
        .groupBy("store")
        .agg(F.sum("purchase_revenue").alias("revenue"), F.sum("purchase_days").alias("days"))
    )


def store_daily_revenue(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Each store's pooled daily purchase revenue over its clean months, with market location and income."""
    t = tables(spark, source)
    rates = pooled_daily_rate(clean_months(t.txn_lines, min_days, skip=skip), ["store"])
    return rates.join(t.store_msa, "store").select("store", "msa_income", "state", "city", "daily_revenue")


STORE_DAILY_REVENUE_SQL = f"""
SELECT c.store, m.msa_income, m.state, m.city,
  CAST(sum(c.purchase_revenue) AS DOUBLE) / sum(c.purchase_days) AS daily_revenue
FROM ({CLEAN_MONTHS_SQL}) c JOIN store_msa m ON c.store = m.store
GROUP BY c.store, m.msa_income, m.state, m.city
"""


def store_revenue_by_income(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Store daily revenue, highest market income first."""
    return store_daily_revenue(spark, source, min_days, skip).orderBy(F.col("msa_income").desc_nulls_last(), "store")


STORE_REVENUE_BY_INCOME_SQL = STORE_DAILY_REVENUE_SQL


def store_income_bands(spark: SparkSession, source, bands=INCOME_BANDS) -> DataFrame:
    """Every market row with its income band."""
    msa = tables(spark, source).store_msa
    return msa.select("store", "msa_income", label_bands("msa_income", *bands).alias("income_group"))


INCOME_GROUP_SQL = """CASE WHEN msa_income BETWEEN 1 AND 20000 THEN 'low'
  WHEN msa_income BETWEEN 20001 AND 30000 THEN 'med-low'
  WHEN msa_income BETWEEN 30001 AND 40000 THEN 'med-high'
  WHEN msa_income BETWEEN 40001 AND 60000 THEN 'high' END"""

POP_GROUP_SQL = """CASE WHEN msa_pop BETWEEN 1 AND 100000 THEN 'very small'
  WHEN msa_pop BETWEEN 100001 AND 200000 THEN 'small'
  WHEN msa_pop BETWEEN 200001 AND 500000 THEN 'med_small'
  WHEN msa_pop BETWEEN 500001 AND 1000000 THEN 'med_large'
  WHEN msa_pop BETWEEN 1000001 AND 5000000 THEN 'large'
  WHEN msa_pop > 5000000 THEN 'very large' END"""

STORE_INCOME_BANDS_SQL = f"SELECT store, msa_income, {INCOME_GROUP_SQL} AS income_group FROM store_msa"


def _band_rates(t, band_col, name: str, min_days: int, skip) -> DataFrame:
    totals = _store_totals(t, min_days, skip)
    banded = totals.join(t.store_msa, "store").withColumn(name, band_col)
    return banded.groupBy(name).agg(
        F.try_divide(F.sum("revenue").cast("double"), F.sum("days")).alias("avg_daily_rev"),
        F.count_distinct("store").alias("store_count"),
    )


def revenue_by_income_band(spark: SparkSession, source, bands=INCOME_BANDS, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Purchase revenue per store trading day in each income band, lowest first."""
    t = tables(spark, source)
    out = _band_rates(t, label_bands("msa_income", *bands), "income_group", min_days, skip)
    return out.select("income_group", "avg_daily_rev").orderBy("avg_daily_rev")


REVENUE_BY_INCOME_BAND_SQL = f"""
SELECT {INCOME_GROUP_SQL} AS income_group,
  CAST(sum(c.purchase_revenue) AS DOUBLE) / sum(c.purchase_days) AS avg_daily_rev
FROM ({CLEAN_MONTHS_SQL}) c JOIN store_msa m ON c.store = m.store
GROUP BY 1
"""


def revenue_by_population_band(spark: SparkSession, source, bands=POPULATION_BANDS, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Purchase revenue per store trading day in each metro population band, lowest first."""
    t = tables(spark, source)
    out = _band_rates(t, label_bands("msa_pop", *bands), "pop_group", min_days, skip)
    return out.select("pop_group", "avg_daily_rev").orderBy("avg_daily_rev")


REVENUE_BY_POPULATION_BAND_SQL = f"""
SELECT {POP_GROUP_SQL} AS pop_group,
  CAST(sum(c.purchase_revenue) AS DOUBLE) / sum(c.purchase_days) AS avg_daily_rev
FROM ({CLEAN_MONTHS_SQL}) c JOIN store_msa m ON c.store = m.store
GROUP BY 1
"""


def band_revenue_per_store(
    spark: SparkSession,
    source,
    income_bands=INCOME_BANDS,
    population_bands=POPULATION_BANDS,
    min_days: int = 20,
    skip=(SKIPPED_MONTH,),
) -> DataFrame:
    """Each income and population band's pooled daily revenue, store count and rate per store."""
    t = tables(spark, source)
    totals = _store_totals(t, min_days, skip).join(t.store_msa, "store")
    banded = totals.select(
        "store",
        "revenue",
        "days",
        F.explode(
            F.array(
                F.struct(F.lit("income").alias("band_kind"), label_bands("msa_income", *income_bands).alias("band")),
                F.struct(F.lit("population").alias("band_kind"), label_bands("msa_pop", *population_bands).alias("band")),
            )
        ).alias("b"),
    ).select("store", "revenue", "days", "b.band_kind", "b.band")
    return (
        banded.groupBy("band_kind", "band")
        .agg(
            F.try_divide(F.sum("revenue").cast("double"), F.sum("days")).alias("avg_daily_rev"),
            F.count_distinct("store").alias("store_count"),
        )
        .withColumn("rate_per_store", F.col("avg_daily_rev") / F.col("store_count"))
    )


BAND_REVENUE_PER_STORE_SQL = f"""
WITH s AS (
  SELECT c.store, sum(c.purchase_revenue) AS revenue, sum(c.purchase_days) AS days, m.msa_income, m.msa_pop
  FROM ({CLEAN_MONTHS_SQL}) c JOIN store_msa m ON c.store = m.store
  GROUP BY c.store, m.msa_income, m.msa_pop),
b AS (
  SELECT 'income' AS band_kind, {INCOME_GROUP_SQL} AS band, store, revenue, days FROM s
  UNION ALL
  SELECT 'population', {POP_GROUP_SQL}, store, revenue, days FROM s)
SELECT band_kind, band, CAST(sum(revenue) AS DOUBLE) / sum(days) AS avg_daily_rev,
  count(DISTINCT store) AS store_count,
  CAST(sum(revenue) AS DOUBLE) / sum(days) / count(DISTINCT store) AS rate_per_store
FROM b GROUP BY band_kind, band
"""


def income_extreme_stores(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """The highest- and lowest-income stores with their daily revenue, ties kept.

    The bounds come from a window over the one row per store, so lines are read once.
    """
    income, every = F.col("msa_income"), Window.partitionBy()
    candidates = store_daily_revenue(spark, source, min_days, skip).where(income.isNotNull())
    bounded = candidates.withColumns({"hi": F.max(income).over(every), "lo": F.min(income).over(every)})
    label = F.when(F.col("hi") == F.col("lo"), "both").when(income == F.col("hi"), "highest").when(income == F.col("lo"), "lowest")
    return bounded.withColumn("extreme", label).where(F.col("extreme").isNotNull()).select(
        "store", "msa_income", "state", "city", "daily_revenue", "extreme"
    )


INCOME_EXTREME_STORES_SQL = f"""
WITH c AS (SELECT * FROM ({STORE_DAILY_REVENUE_SQL}) WHERE msa_income IS NOT NULL),
b AS (SELECT max(msa_income) AS hi, min(msa_income) AS lo FROM c)
SELECT c.store, c.msa_income, c.state, c.city, c.daily_revenue,
  CASE WHEN b.hi = b.lo THEN 'both' WHEN c.msa_income = b.hi THEN 'highest' ELSE 'lowest' END AS extreme
FROM c, b WHERE c.msa_income = b.hi OR c.msa_income = b.lo
"""


def state_daily_revenue(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Each state's pooled purchase revenue per store trading day over clean months."""
    t = tables(spark, source)
    stores = t.store_info.select("store", norm_text("state").alias("state"))
    return (
        _store_totals(t, min_days, skip)
        .join(stores, "store")
        .groupBy("state")
        .agg(
            F.count_distinct("store").alias("store_count"),
            F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
            F.sum("days").alias("total_days"),
        )
        .withColumn("daily_revenue", F.try_divide(F.col("total_revenue").cast("double"), F.col("total_days")))
    )


STATE_DAILY_REVENUE_SQL = f"""
SELECT upper(trim(s.state)) AS state, count(DISTINCT c.store) AS store_count,
  sum(c.purchase_revenue) AS total_revenue, sum(c.purchase_days) AS total_days,
  CAST(sum(c.purchase_revenue) AS DOUBLE) / sum(c.purchase_days) AS daily_revenue
FROM ({CLEAN_MONTHS_SQL}) c JOIN store_info s ON c.store = s.store
GROUP BY 1
"""


def msa_market_summary(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Per metropolitan area: stores, population, mean income and pooled daily revenue."""
    t = tables(spark, source)
    totals = _store_totals(t, min_days, skip)
    return (
        t.store_msa.join(totals, "store", "left")
        .groupBy("msa_code")
        .agg(
            F.count_distinct("store").alias("stores"),
            F.max("msa_pop").alias("max_pop"),
            F.avg("msa_income").alias("avg_income"),
            F.try_divide(F.sum("revenue").cast("double"), F.sum("days")).alias("daily_revenue"),
        )
    )


MSA_MARKET_SUMMARY_SQL = f"""
WITH c AS (SELECT store, sum(purchase_revenue) AS revenue, sum(purchase_days) AS days
           FROM ({CLEAN_MONTHS_SQL}) GROUP BY store)
SELECT m.msa_code, count(DISTINCT m.store) AS stores, max(m.msa_pop) AS max_pop,
  avg(m.msa_income) AS avg_income, CAST(sum(c.revenue) AS DOUBLE) / sum(c.days) AS daily_revenue
FROM store_msa m LEFT JOIN c ON m.store = c.store
GROUP BY m.msa_code
"""


def store_rank_within_state(spark: SparkSession, source, min_days: int = 20, skip=(SKIPPED_MONTH,)) -> DataFrame:
    """Stores ranked within their state by pooled daily revenue over clean months."""
    t = tables(spark, source)
    stores = t.store_info.select("store", norm_text("state").alias("state"))
    rates = (
        _store_totals(t, min_days, skip)
        .join(stores, "store")
        .select("store", "state", F.try_divide(F.col("revenue").cast("double"), F.col("days")).alias("daily_revenue"))
    )
    return rank_within(rates, ["state"], [F.round("daily_revenue", 9).desc_nulls_last()], "state_rank")


STORE_RANK_WITHIN_STATE_SQL = f"""
WITH r AS (
  SELECT c.store, upper(trim(s.state)) AS state,
    CAST(sum(c.purchase_revenue) AS DOUBLE) / sum(c.purchase_days) AS daily_revenue
  FROM ({CLEAN_MONTHS_SQL}) c JOIN store_info s ON c.store = s.store
  GROUP BY c.store, upper(trim(s.state)))
SELECT store, state, daily_revenue,
  CAST(rank() OVER (PARTITION BY state ORDER BY round(daily_revenue, 9) DESC NULLS LAST) AS INTEGER) AS state_rank
FROM r
"""


def _growth_rates(t, before: int, after: int, min_days: int) -> DataFrame:
    """Per store: pooled daily purchase revenue over covered months numbered ``before`` and ``after``.

    Filtering to the two month numbers before the roll-up is safe here: only
    those months enter the rates.
    """
    months = purchase_months(t.txn_lines.where(in_months("saledate", before, after)), skip=()).where(
        F.col("purchase_days") >= min_days
    )
    periods = {"nov": before, "dec": after}
    totals = measures_by_period(months, ["store"], "mth", periods, {"revenue": (F.sum, "purchase_revenue"), "days": (F.sum, "purchase_days")})
    return totals.select("store", *(rate(f"{name}_revenue", f"{name}_days").alias(f"{name}_rate") for name in periods))


def top_growth_store(spark: SparkSession, source, before: int = 11, after: int = 12, min_days: int = 20) -> DataFrame:
    """The store with the largest rise in daily purchase revenue, with its market city and state.

    The winner is picked before the market join: if it has no market row the
    result is empty and no runner-up is promoted.
    """
    t = tables(spark, source)
    rates = _growth_rates(t, before, after, min_days).withColumn("increase", F.col("dec_rate") - F.col("nov_rate"))
    winner = rates.where(F.col("increase").isNotNull()).orderBy(F.round("increase", 9).desc(), "store").limit(1)
    return winner.join(t.store_msa, "store").select("store", "city", "state")


GROWTH_RATES_SQL = """
SELECT store,
  CAST(sum(CASE WHEN mth = 11 THEN purchase_revenue END) AS DOUBLE) / sum(CASE WHEN mth = 11 THEN purchase_days END) AS nov_rate,
  CAST(sum(CASE WHEN mth = 12 THEN purchase_revenue END) AS DOUBLE) / sum(CASE WHEN mth = 12 THEN purchase_days END) AS dec_rate
FROM (
  SELECT store, year(saledate) AS yr, month(saledate) AS mth,
    count(DISTINCT saledate) AS purchase_days, sum(amt) AS purchase_revenue
  FROM txn_lines WHERE upper(trim(stype)) = 'P' AND month(saledate) IN (11, 12)
  GROUP BY store, year(saledate), month(saledate)
  HAVING count(DISTINCT saledate) >= 20)
GROUP BY store
"""

TOP_GROWTH_STORE_SQL = f"""
WITH w AS (SELECT store, dec_rate - nov_rate AS increase FROM ({GROWTH_RATES_SQL})
           WHERE dec_rate - nov_rate IS NOT NULL ORDER BY round(increase, 9) DESC, store LIMIT 1)
SELECT w.store, m.city, m.state FROM w JOIN store_msa m ON w.store = m.store
"""


def store_growth_ranking(spark: SparkSession, source, before: int = 11, after: int = 12, min_days: int = 20) -> DataFrame:
    """All stores with both months covered, ranked by the rise in daily purchase revenue."""
    t = tables(spark, source)
    rates = (
        _growth_rates(t, before, after, min_days)
        .where(F.col("nov_rate").isNotNull() & F.col("dec_rate").isNotNull())
        .withColumn("increase", F.col("dec_rate") - F.col("nov_rate"))
        .withColumn("pct_change", percent_change("nov_rate", "dec_rate"))
    )
    # Equal rises over different day counts can differ in the last digits.
    return global_rank(rates.withColumn("rise", F.round("increase", 9)), "rise", "growth_rank").select(
        "store", "nov_rate", "dec_rate", "increase", "pct_change", "growth_rank"
    )


STORE_GROWTH_RANKING_SQL = f"""
SELECT store, nov_rate, dec_rate, dec_rate - nov_rate AS increase,
  (dec_rate - nov_rate) / NULLIF(nov_rate, 0) * 100 AS pct_change,
  CAST(rank() OVER (ORDER BY round(dec_rate - nov_rate, 9) DESC) AS INTEGER) AS growth_rank
FROM ({GROWTH_RATES_SQL}) WHERE nov_rate IS NOT NULL AND dec_rate IS NOT NULL
"""

