"""Labelling numbers by upper-inclusive ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Median household income bands: each label covers (previous upper, upper].
# The first band starts at 1; incomes above the last upper bound get no label.
INCOME_BANDS = (1, [(20000, "low"), (30000, "med-low"), (40000, "med-high"), (60000, "high")])

# Metro population bands, same rule; "very large" has no upper bound.
POPULATION_BANDS = (
    1,
    [
        (100000, "very small"),
        (200000, "small"),
        (500000, "med_small"),
        (1000000, "med_large"),
        (5000000, "large"),
        (None, "very large"),
    ],
)


def label_bands(value: str | Column, lower, bands) -> Column:
    """Label ``value`` by upper-inclusive bands starting at ``lower``.

    ``bands`` is a list of ``(upper, label)``; an upper of ``None`` is open.
    Values below ``lower``, above the last bound, or NULL give NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    prev = None
    for upper, label in bands:
        cond = v >= lower if prev is None else v > prev
        if upper is not None:
            cond = cond & (v <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        prev = upper
    return expr.otherwise(F.lit(None).cast("string"))


def income_band(value: str | Column = "msa_income") -> Column:
    return label_bands(value, *INCOME_BANDS)


def population_band(value: str | Column = "msa_pop") -> Column:
    return label_bands(value, *POPULATION_BANDS)
