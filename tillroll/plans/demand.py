"""How many units of each sku every store will sell next month."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase
from tillroll.sources.storage import ensure_checkpoint_dir
from tillroll.sources.tables import tables


def _month_start(year: int, month: int) -> dt.date:
    return dt.date(year + (month - 1) // 12, (month - 1) % 12 + 1, 1)


def _expectations(pairs: DataFrame, units: str, sold: str, start: dt.date, days: int) -> DataFrame:
    """Two guesses of each pair's units in a month of ``days`` from ``start`` on, from its past ``units``.

    ``own`` carries on the pair's daily units; ``shared`` deals out the sku's units
    over all stores by the size of each store.  Pairs without a sale are left out.
    """
    past = pairs.where(F.col(sold) > 0)
    stores = past.groupBy("store").agg(
        F.sum(units).alias("store_units"), F.datediff(F.lit(start), F.min("first_sale")).alias("open_days")
    )
    stores = stores.withColumn("all_units", F.sum("store_units").over(Window.partitionBy()))
    with_sku = past.withColumn("sku_units", F.sum(units).over(Window.partitionBy("sku")))
    per_day = F.lit(float(days)) / F.col("open_days")
    expected = F.try_divide(F.col("sku_units").cast("double") * F.col("store_units"), F.col("all_units"))
    return with_sku.join(stores, "store").withColumns(
        {"own": F.col(units) * per_day, "shared": F.coalesce(expected, F.lit(0.0)) * per_day}
    )


def _weights(known: DataFrame, actual: str) -> tuple[float, float]:
    """The weights of ``own`` and ``shared``, none below 0, with the least squared error over ``known`` pairs.

    Only the five sums of the normal equations reach Spark's driver.
    """
    own, shared, real = F.col("own"), F.col("shared"), F.col(actual).cast("double")
    pairs = [own * own, own * shared, shared * shared, own * real, shared * real]
    oo, os, ss, oy, sy = (float(x or 0) for x in known.agg(*(F.sum(p) for p in pairs)).first())
    gram, target = np.array([[oo, os], [os, ss]]), np.array([oy, sy])
    tried = [np.array([oy / oo, 0.0])] if oo else []
    tried += [np.array([0.0, sy / ss])] if ss else []
    if abs(np.linalg.det(gram)) > 1e-9 * max(oo * ss, 1e-300):
        tried.append(np.linalg.solve(gram, target))
    tried = [w for w in tried if (w >= 0).all()] or [np.array([0.5, 0.5])]
    return tuple(min(tried, key=lambda w: w @ gram @ w - 2 * w @ target).tolist())


def demand_forecast(spark: SparkSession, source, year: int = 2005, month: int = 7) -> DataFrame:
    """Expected units per store and sku in one month, next to what was sold, to plan reorders.

    Most pairs sell a few units a year, so a pair's own past says little.  The
    forecast blends it with what the sku sells everywhere, dealt out by the size
    of the store.  How much each counts is learned on the month before: its units
    are forecast from the months before it and compared.  Lines dated in the
    forecast month or later never enter a prediction.

    One row per store and sku with a purchase before the month.  Skus that the
    catalogue lacks are forecast like others.
    """
    ensure_checkpoint_dir(spark)
    start, after, trial = _month_start(year, month), _month_start(year, month + 1), _month_start(year, month - 1)
    date, units = F.col("saledate"), F.col("quantity")

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, units)), F.lit(0)).cast("long")

    pairs = (
        tables(spark, source)
        .txn_lines.where(is_purchase() & (date < F.lit(after)))
        .groupBy("store", "sku")
        .agg(
            F.min("saledate").alias("first_sale"),
            F.count_if(date < F.lit(trial)).alias("sold_before_trial"),
            total(date < F.lit(trial)).alias("units_before_trial"),
            total((date >= F.lit(trial)) & (date < F.lit(start))).alias("trial_units"),
            F.count_if(date < F.lit(start)).alias("sold_before"),
            total(date < F.lit(start)).alias("units_before"),
            total(date >= F.lit(start)).alias("actual"),
        )
        .checkpoint()
    )
    own, shared = _weights(_expectations(pairs, "units_before_trial", "sold_before_trial", trial, (start - trial).days), "trial_units")
    forecast = _expectations(pairs, "units_before", "sold_before", start, (after - start).days)
    predicted = F.greatest(F.col("own") * own + F.col("shared") * shared, F.lit(0.0))
    return forecast.select("store", "sku", "actual", predicted.alias("predicted"))
