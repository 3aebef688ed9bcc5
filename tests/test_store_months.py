import pytest

from tests.compare import assert_same
from tillroll.plans import store_months as sm

CASES = [
    (sm.store_month_activity, sm.STORE_MONTH_ACTIVITY_SQL),
    (sm.clean_store_months, sm.CLEAN_STORE_MONTHS_SQL),
    (sm.short_store_months, sm.SHORT_STORE_MONTHS_SQL),
    (sm.store_month_gap_days, sm.STORE_MONTH_GAP_DAYS_SQL),
    (sm.store_return_rate, sm.STORE_RETURN_RATE_SQL),
    (sm.basket_stats_by_store_month, sm.BASKET_STATS_BY_STORE_MONTH_SQL),
    (sm.store_month_revenue_series, sm.STORE_MONTH_REVENUE_SERIES_SQL),
    (sm.store_month_anomalies, sm.STORE_MONTH_ANOMALIES_SQL),
    (sm.new_store_ramp, sm.NEW_STORE_RAMP_SQL),
    (sm.holiday_peak_index, sm.HOLIDAY_PEAK_INDEX_SQL),
    (sm.clean_month_coverage, sm.CLEAN_MONTH_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), folder, sql)
