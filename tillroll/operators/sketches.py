"""Bounded-memory summaries: heavy hitters by weighted Misra-Gries.

Each partition streams its Arrow batches through a summary of at most ``k``
counters.  Summaries merge by adding counters, and every estimate falls
short of the true weight by at most total weight / (k + 1), across all
partitions together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries(df: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """(key, estimate) summaries per partition, merged by summing; estimates are lower bounds."""
    schema = f"{key} long, estimate long"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Self-contained so that Python workers need nothing but pandas.
        def shrink(counts: pd.Series) -> pd.Series:
            # Keep at most k counters: subtract the (k+1)-th largest weight from all, drop the rest.
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts - cut
            return counts[counts > 0]

        counts = pd.Series(dtype="int64")
        for batch in batches:
            part = batch.groupby(key)[weight].sum()
            counts = shrink(counts.add(part, fill_value=0).astype("int64"))
        yield pd.DataFrame({key: counts.index.astype("int64"), "estimate": counts.values.astype("int64")})

    summaries = df.select(key, weight).mapInPandas(summarise, schema)
    return summaries.groupBy(key).agg(F.sum("estimate").alias("estimate"))
