"""Approximate answers with stated error bounds: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase
from tillroll.operators.baskets import BASKET
from tillroll.operators.sketches import misra_gries
from tillroll.sources.tables import tables


def approx_distinct_skus_by_store_month(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct skus purchased per store and month (HyperLogLog++, relative error ``rsd``)."""
    lines = tables(spark, source).txn_lines.where(is_purchase() & F.col("saledate").isNotNull())
    return lines.groupBy("store", F.year("saledate").alias("yr"), F.month("saledate").alias("mth")).agg(
        F.approx_count_distinct("sku", rsd).alias("est_skus")
    )


APPROX_DISTINCT_EXACT_SQL = """
SELECT store, year(saledate) AS yr, month(saledate) AS mth, count(DISTINCT sku) AS est_skus
FROM txn_lines WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_basket_value_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Per store: basket count and estimated median and 90th percentile of basket value.

    The quantile sketch's rank error is 1 / ``accuracy`` of the store's baskets.
    """
    lines = tables(spark, source).txn_lines.where(is_purchase() & F.col("saledate").isNotNull())
    values = lines.groupBy(*BASKET).agg(F.sum("amt").alias("value")).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    return (
        values.groupBy("store")
        .agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
        .select("store", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


BASKET_VALUES_SQL = """
SELECT store, CAST(sum(amt) AS DOUBLE) AS value FROM txn_lines
WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
GROUP BY store, register, trannum, saledate HAVING sum(amt) IS NOT NULL
"""


def approx_heavy_hitter_skus(spark: SparkSession, source, report_share: float = 0.004, error_share: float = 0.001) -> DataFrame:
    """Skus with a large share of purchased units, from a Misra-Gries summary instead of exact counts.

    With at most ``1 / error_share`` counters the estimates undercount by
    less than ``error_share`` of all units, so reporting estimates of at
    least ``report_share`` finds every sku at ``report_share + error_share``
    or more and none below ``report_share``.
    """
    lines = tables(spark, source).txn_lines.where(is_purchase() & F.col("quantity").isNotNull())
    total = lines.agg(F.sum("quantity")).first()[0] or 0
    k = int(round(1 / error_share))
    summary = misra_gries(lines, "sku", "quantity", k)
    return summary.where(F.col("estimate") >= F.lit(report_share * total)).select("sku", F.col("estimate").alias("est_units"))


SKU_UNITS_EXACT_SQL = """
SELECT sku, sum(quantity) AS units, (SELECT sum(quantity) FROM txn_lines WHERE upper(trim(stype)) = 'P') AS total
FROM txn_lines WHERE upper(trim(stype)) = 'P' AND quantity IS NOT NULL GROUP BY sku
"""
