"""Choosing among several deliveries of the same record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOADED = "loaded_at"


def latest_delivery(df: DataFrame, keys: Sequence[str | Column], value: str, loaded: str = LOADED) -> DataFrame:
    """One row per key with the ``value`` that was loaded last; of equal load times the greatest value wins.

    A hash aggregate, so copies collapse before the shuffle and their order
    never matters.
    """
    return df.groupBy(*keys).agg(F.max(F.struct(loaded, value)).getField(value).alias(value))
