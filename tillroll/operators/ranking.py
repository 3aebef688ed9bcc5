"""Ranks with ties, top-k per group and extreme periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import ensure_checkpoint_dir


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """``rank()`` per group: 1 + the number of rows of the group that sort strictly first."""
    w = Window.partitionBy(*groups).orderBy(*_order(order))
    return df.withColumn(name, F.rank().over(w))


def top_k_with_ties(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` in their group, ties kept.

    Spark plans a filter on ``rank`` as a WindowGroupLimit, which trims each
    group before the shuffle as well as after it.
    """
    return rank_within(df, groups, order, name).where(F.col(name) <= k)


def first_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per group: the first in ``order`` (add tie-breakers to ``order``)."""
    w = Window.partitionBy(*groups).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def global_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """``rank()`` over the whole frame without gathering it into one task.

    Rows are range-partitioned on the value, so equal values share a
    partition.  Each partition ranks locally, and adds the number of rows in
    the partitions before it.  Only one count per partition goes through a
    single task.  The partitioned rows are checkpointed before both uses:
    range bounds come from a sample, and a second one would draw others.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, key).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_part").orderBy(key)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def extreme_period(
    monthly: DataFrame,
    keys: Sequence[str],
    metric: str,
    highest: bool,
    period: Sequence[str] = ("yr", "mth"),
) -> DataFrame:
    """Each entity's lowest or highest period by ``metric``; the earliest period wins a tie.

    Rows with a NULL metric never win.
    """
    rounded = F.round(metric, 9)  # equal rates over different day counts can differ in the last digits
    m = rounded.desc() if highest else rounded.asc()
    return first_per_group(monthly.where(F.col(metric).isNotNull()), keys, [m, *period])


def seasonality_counts(extremes: DataFrame, key: str = "store", month: str = "mth") -> DataFrame:
    """Number of entities whose extreme falls in each calendar month."""
    return extremes.groupBy(month).agg(F.count_distinct(key).alias("store_count"))


def running_totals(df: DataFrame, order: Sequence[Column | str], value: str) -> DataFrame:
    """Row numbers and exact running sums of ``value`` over the whole frame, without gathering it into one task.

    Adds ``row``, ``before`` (the sum of all rows that sort first), and
    ``total``; ``order`` has to settle ties.  Rows are range-partitioned in that
    order and each partition runs its own sums.  One count and sum per partition
    pass through a single task and give the others their start.  The dealt rows
    are checkpointed before both uses, since range bounds come from a sample.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*_order(order)).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier, every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    starts = sums.select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"),
        F.sum("_sum").over(every).alias("total"),
    )
    own = Window.partitionBy("_part").orderBy(*_order(order))
    preceding = F.coalesce(F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        dealt.withColumn("_row", F.row_number().over(own))
        .withColumn("_before", preceding)
        .join(F.broadcast(starts), "_part")
        .withColumn("row", F.col("_row") + F.col("_rows"))
        .withColumn("before", F.col("_before") + F.col("_sum"))
        .drop("_part", "_row", "_rows", "_before", "_sum")
    )
