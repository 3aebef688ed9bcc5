"""Keys missing from another table, and the keys whose values spread the most."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_unmatched(df: DataFrame, other: DataFrame, key: str, by: Sequence[str], name: str = "item_count") -> DataFrame:
    """Per group of ``by``: distinct ``key`` values of ``df`` that never appear in ``other``.

    ``other`` is cut to its distinct keys first (a partial aggregate), then
    the anti join keeps what it lacks.
    """
    missing = df.join(other.select(key).distinct(), key, "left_anti")
    return missing.groupBy(*by).agg(F.count_distinct(key).alias(name))


def most_dispersed(df: DataFrame, key: str, value: str, event: str, more_than: int, k: int = 1, name: str = "stddev") -> DataFrame:
    """The ``k`` keys with the largest sample deviation of ``value`` among keys with more than ``more_than`` distinct events.

    A NULL deviation never wins; the smaller key wins a tie.  The order comes
    from exact decimal sums, since the deviation's last digits depend on the
    order of rows.  The top ``k`` is taken from one row per key, so the sort
    sees keys, not lines.
    """
    money = F.col(value).cast("decimal(12,2)")
    n, total, squares = F.count(money), F.sum(money), F.sum(money * money)
    spread = (squares * n - total * total).cast("double") / (n * (n - 1))
    stats = (
        df.groupBy(key)
        .agg(F.count_distinct(event).alias("_events"), F.stddev_samp(value).alias(name), F.when(n > 1, spread).alias("_spread"))
        .where((F.col("_events") > more_than) & F.col(name).isNotNull())
    )
    return stats.orderBy(F.col("_spread").desc(), key).limit(k).select(key, name)
