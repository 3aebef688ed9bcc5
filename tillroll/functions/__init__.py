"""Column expressions shared by the analyses (all built-in Spark functions)."""

from tillroll.functions.bands import INCOME_BANDS, POPULATION_BANDS, income_band, label_bands, population_band
from tillroll.functions.calendar import (
    SKIPPED_MONTH,
    active_days,
    days_in_month,
    in_month,
    month_of,
    outside_months,
    year_of,
)
from tillroll.functions.codes import is_purchase, is_return, norm_text, sale_type

__all__ = [
    "INCOME_BANDS",
    "POPULATION_BANDS",
    "SKIPPED_MONTH",
    "active_days",
    "days_in_month",
    "in_month",
    "income_band",
    "is_purchase",
    "is_return",
    "label_bands",
    "month_of",
    "norm_text",
    "outside_months",
    "population_band",
    "sale_type",
    "year_of",
]
