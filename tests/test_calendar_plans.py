import pytest

from tests.compare import assert_same
from tillroll.plans import daily, seasonality, stock

CASES = [
    (seasonality.weakest_month_counts, seasonality.WEAKEST_MONTH_COUNTS_SQL),
    (seasonality.common_weakest_months, seasonality.COMMON_WEAKEST_MONTHS_SQL),
    (seasonality.peak_return_month_counts, seasonality.PEAK_RETURN_MONTH_COUNTS_SQL),
    (seasonality.peak_return_unit_counts, seasonality.PEAK_RETURN_UNIT_COUNTS_SQL),
    (stock.stock_coverage_by_store, stock.STOCK_COVERAGE_BY_STORE_SQL),
    (stock.dead_stock, stock.DEAD_STOCK_SQL),
    (stock.inventory_value_by_department, stock.INVENTORY_VALUE_BY_DEPARTMENT_SQL),
    (daily.daily_store_revenue, daily.DAILY_STORE_REVENUE_SQL),
    (daily.weekday_revenue_profile, daily.WEEKDAY_REVENUE_PROFILE_SQL),
    (daily.rolling_7day_store_revenue, daily.ROLLING_7DAY_STORE_REVENUE_SQL),
    (daily.month_to_date_store_revenue, daily.MONTH_TO_DATE_STORE_REVENUE_SQL),
    (daily.register_activity, daily.REGISTER_ACTIVITY_SQL),
    (daily.store_week_revenue, daily.STORE_WEEK_REVENUE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), folder, sql)


def test_twelve_months_always(spark, sf001):
    rows = seasonality.common_weakest_months(spark, sf001).collect()
    assert [r.mth for r in sorted(rows)] == list(range(1, 13))
