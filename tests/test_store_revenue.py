import pytest

from tests.compare import assert_same
from tillroll.plans import store_revenue as sr

CASES = [
    (sr.store_daily_revenue, sr.STORE_DAILY_REVENUE_SQL),
    (sr.store_revenue_by_income, sr.STORE_REVENUE_BY_INCOME_SQL),
    (sr.store_income_bands, sr.STORE_INCOME_BANDS_SQL),
    (sr.revenue_by_income_band, sr.REVENUE_BY_INCOME_BAND_SQL),
    (sr.revenue_by_population_band, sr.REVENUE_BY_POPULATION_BAND_SQL),
    (sr.band_revenue_per_store, sr.BAND_REVENUE_PER_STORE_SQL),
    (sr.income_extreme_stores, sr.INCOME_EXTREME_STORES_SQL),
    (sr.state_daily_revenue, sr.STATE_DAILY_REVENUE_SQL),
    (sr.msa_market_summary, sr.MSA_MARKET_SUMMARY_SQL),
    (sr.store_rank_within_state, sr.STORE_RANK_WITHIN_STATE_SQL),
    (sr.top_growth_store, sr.TOP_GROWTH_STORE_SQL),
    (sr.store_growth_ranking, sr.STORE_GROWTH_RANKING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), folder, sql)


def test_income_order_is_descending(spark, sf001):
    rows = sr.store_revenue_by_income(spark, sf001).collect()
    incomes = [r.msa_income for r in rows if r.msa_income is not None]
    assert incomes == sorted(incomes, reverse=True)
