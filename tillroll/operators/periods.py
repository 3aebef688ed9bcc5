"""Monthly roll-ups, clean trading months, pooled rates and period comparisons.

Most of the chain's analyses start from the same store-by-month roll-up, so
it is built once here.  It aggregates straight to (entity, year, month) in
one shuffle: partial aggregation runs before the exchange, so even a store
that rings a large share of all lines sends only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import SKIPPED_MONTH, active_days, outside_months
from tillroll.functions.codes import is_purchase, is_return

DATE = "saledate"


def exclude_months(df: DataFrame, date: str = DATE, months=(SKIPPED_MONTH,)) -> DataFrame:
    """Drop rows dated in the given year-months; rows with a NULL date stay."""
    return df.where(outside_months(date, months))


def monthly_activity(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column] = (),
    date: str = DATE,
    days: str = "days",
    when: Column | None = None,
    min_days: int | None = None,
    max_days: int | None = None,
) -> DataFrame:
    """Per key, year and month: distinct active days plus the given measures.

    ``when`` restricts which rows count as active days (all dated rows by
    default).  ``min_days`` / ``max_days`` keep only months within the bounds.
    Rows with a NULL date belong to no month and are dropped.
    """
    out = (
        df.where(F.col(date).isNotNull())
        .groupBy(*keys, F.year(date).alias("yr"), F.month(date).alias("mth"))
        .agg(active_days(date, when).alias(days), *measures)
    )
    if min_days is not None:
        out = out.where(F.col(days) >= min_days)
    if max_days is not None:
        out = out.where(F.col(days) <= max_days)
    return out


def store_month_rollup(lines: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """The full store-month roll-up of transaction lines.

    Columns: keys, yr, mth, purchase_days, return_days, any_days,
    purchase_lines, purchase_revenue, purchase_units, return_units,
    returned_skus.  Every row counts, repeated rows included.  Unused columns
    are pruned by Catalyst, so callers that need only a few measures pay only
    for those.
    """
    p = is_purchase()
    r = is_return()
    return (
        lines.where(F.col(DATE).isNotNull())
        .groupBy(*keys, F.year(DATE).alias("yr"), F.month(DATE).alias("mth"))
        .agg(
            active_days(DATE, p).alias("purchase_days"),
            active_days(DATE, r).alias("return_days"),
            active_days(DATE).alias("any_days"),
            F.count(F.when(p, F.lit(1))).alias("purchase_lines"),
            F.sum(F.when(p, F.col("amt"))).alias("purchase_revenue"),
            F.coalesce(F.sum(F.when(p, F.col("quantity"))), F.lit(0)).cast("long").alias("purchase_units"),
            F.coalesce(F.sum(F.when(r, F.col("quantity"))), F.lit(0)).cast("long").alias("return_units"),
            F.count_distinct(F.when(r, F.col("sku"))).alias("returned_skus"),
        )
    )


def purchase_months(
    lines: DataFrame,
    keys: Sequence[str] = ("store",),
    skip=(SKIPPED_MONTH,),
) -> DataFrame:
    """Per key and month: purchase days and purchase revenue, skipped months left out."""
    purchases = lines.where(is_purchase() & F.col(DATE).isNotNull())
    if skip:
        purchases = exclude_months(purchases, DATE, skip)
    return monthly_activity(
        purchases,
        keys,
        [F.sum("amt").alias("purchase_revenue")],
        days="purchase_days",
    )


def clean_months(
    lines: DataFrame,
    min_days: int = 20,
    keys: Sequence[str] = ("store",),
    skip=(SKIPPED_MONTH,),
) -> DataFrame:
    """Clean trading months: at least ``min_days`` distinct purchase dates.

    Only purchase dates count, so a month with 19 purchase days and some
    return-only days is not clean.
    """
    return purchase_months(lines, keys, skip).where(F.col("purchase_days") >= min_days)


def pooled_daily_rate(
    monthly: DataFrame,
    by: Sequence[str],
    value: str = "purchase_revenue",
    days: str = "purchase_days",
    name: str = "daily_revenue",
    keep_totals: bool = False,
) -> DataFrame:
    """Total value over total active days per group; not a mean of monthly rates.

    Money is summed as decimal, then cast to double and divided.
    """
    total_value = F.sum(value)
    total_days = F.sum(days)
    aggs = [F.try_divide(total_value.cast("double"), total_days).alias(name)]
    if keep_totals:
        aggs += [total_value.alias(f"total_{value}"), total_days.alias(f"total_{days}")]
    return monthly.groupBy(*by).agg(*aggs)


def rate(value: str | Column, days: str | Column) -> Column:
    """Money over days as a double; NULL for NULL inputs or zero days."""
    v = F.col(value) if isinstance(value, str) else value
    d = F.col(days) if isinstance(days, str) else days
    return F.try_divide(v.cast("double"), d)


def period_sum(value: str | Column, period: str | Column, which: int) -> Column:
    """Aggregate: the sum of ``value`` over rows of one period; NULL if none."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(period) if isinstance(period, str) else period
    return F.sum(F.when(p == which, v))


def keep_covered_months(
    df: DataFrame,
    coverage: DataFrame,
    min_days: int = 20,
    keys: Sequence[str] = ("store",),
    date: str = DATE,
) -> DataFrame:
    """Keep rows of ``df`` whose entity-month has ``min_days`` active days in ``coverage``.

    Coverage counts rows of every type.  The covered months are few (entities
    times months), and the semi join on (keys, year, month) lets Spark pick a
    broadcast or a shuffle by their measured size.
    """
    covered = monthly_activity(coverage, keys, date=date, min_days=min_days).select(*keys, "yr", "mth")
    tagged = df.withColumn("yr", F.year(date)).withColumn("mth", F.month(date))
    return tagged.join(covered, [*keys, "yr", "mth"], "left_semi").drop("yr", "mth")


def measures_by_period(
    df: DataFrame,
    keys: Sequence[str],
    period: str | Column,
    periods: dict[str, int],
    measures: dict[str, tuple[Callable[[Column], Column], str | Column]],
) -> DataFrame:
    """Per key, several measures for each of several periods side by side.

    ``periods`` names the values of ``period``, and ``measures`` gives an
    aggregate and its column: ``{"nov": 11}`` and ``{"sales": (F.sum, "amt")}``
    make a column ``nov_sales``.  One aggregate covers everything; a key without
    rows in a period has NULL sums and zero counts there.
    """
    p = F.col(period) if isinstance(period, str) else period
    columns = [
        aggregate(F.when(p == value, F.col(column) if isinstance(column, str) else column)).alias(f"{name}_{measure}")
        for measure, (aggregate, column) in measures.items()
        for name, value in periods.items()
    ]
    return df.groupBy(*keys).agg(*columns)


def percent_change(before: str | Column, after: str | Column) -> Column:
    """The change from ``before`` to ``after`` in percent; NULL if either is NULL or ``before`` is 0."""
    b, a = (F.col(c) if isinstance(c, str) else c for c in (before, after))
    return F.try_divide(a - b, b) * 100


def compare_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str | Column,
    before: int,
    after: int,
    value: str | Column,
    names: tuple[str, str],
    change: str | None = None,
) -> DataFrame:
    """Per key, the sums of ``value`` in two periods side by side, with ``after - before`` as ``change``.

    A period without a non-NULL value is NULL, and so is the change.
    """
    out = measures_by_period(df, keys, period, {"before": before, "after": after}, {"value": (F.sum, value)})
    out = out.withColumnsRenamed({"before_value": names[0], "after_value": names[1]})
    if change:
        out = out.withColumn(change, F.col(names[1]) - F.col(names[0]))
    return out
