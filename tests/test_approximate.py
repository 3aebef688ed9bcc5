"""Approximate answers stay within their stated bounds of the exact ones."""

import os

import pytest

from tests.compare import duck
from tillroll.plans import approximate as ap


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_skus_within_bounds(spark, folder):
    exact = {(r[0], r[1], r[2]): r[3] for r in duck(folder).execute(ap.APPROX_DISTINCT_EXACT_SQL).fetchall()}
    got = {(r.store, r.yr, r.mth): r.est_skus for r in ap.approx_distinct_skus_by_store_month(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_basket_quantiles_within_rank_bounds(spark, folder):
    values = {}
    for store, value in duck(folder).execute(ap.BASKET_VALUES_SQL).fetchall():
        values.setdefault(store, []).append(value)
    got = ap.approx_basket_value_quantiles(spark, folder).collect()
    assert {r.store for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.store])
        n = len(vals)
        assert r.baskets == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            # Some rank of the estimate (ties give a range) lies within 1% of n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_within_bounds(spark, folder):
    rows = duck(folder).execute(ap.SKU_UNITS_EXACT_SQL).fetchall()
    total = rows[0][2]
    exact = {sku: units for sku, units, _ in rows}
    got = {r.sku: r.est_units for r in ap.approx_heavy_hitter_skus(spark, folder).collect()}
    for sku, units in exact.items():
        if units >= 0.005 * total:
            assert sku in got
    for sku, est in got.items():
        assert exact[sku] >= 0.004 * total
        assert abs(est - exact[sku]) <= 0.001 * total
