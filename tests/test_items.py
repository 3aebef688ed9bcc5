import pytest

from tests.compare import assert_same
from tillroll.plans import items as it

CASES = [
    (it.catalog_item_count, it.CATALOG_ITEM_COUNT_SQL),
    (it.item_revenue_change, it.ITEM_REVENUE_CHANGE_SQL),
    (it.unsold_items_by_vendor, it.UNSOLD_ITEMS_BY_VENDOR_SQL),
    (it.unstocked_items_by_vendor, it.UNSTOCKED_ITEMS_BY_VENDOR_SQL),
    (it.volatile_item_lines, it.VOLATILE_ITEM_LINES_SQL),
    (it.volatile_item_brand, it.VOLATILE_ITEM_BRAND_SQL),
    (it.sku_return_rate, it.SKU_RETURN_RATE_SQL),
    (it.brand_revenue_change, it.BRAND_REVENUE_CHANGE_SQL),
    (it.markdown_events, it.MARKDOWN_EVENTS_SQL),
    (it.sku_sales_lifecycle, it.SKU_SALES_LIFECYCLE_SQL),
    (it.top_skus_per_store, it.TOP_SKUS_PER_STORE_SQL),
    (it.vendor_revenue_change, it.VENDOR_REVENUE_CHANGE_SQL),
    (it.markdown_sell_through, it.MARKDOWN_SELL_THROUGH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), folder, sql)


def test_revenue_change_nulls_last(spark, sf001):
    inc = [r.increase for r in it.item_revenue_change(spark, sf001).collect()]
    known = [v for v in inc if v is not None]
    assert known == sorted(known, reverse=True)
    assert all(v is None for v in inc[len(known):])
