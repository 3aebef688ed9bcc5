import pytest

from tests.compare import assert_same
from tillroll.plans import departments as dp

CASES = [
    (dp.department_growth, dp.DEPARTMENT_GROWTH_SQL),
    (dp.department_growth_inclusive, dp.DEPARTMENT_GROWTH_INCLUSIVE_SQL),
    (dp.department_decline, dp.DEPARTMENT_DECLINE_SQL),
    (dp.department_line_drop, dp.DEPARTMENT_LINE_DROP_SQL),
    (dp.department_unit_drop, dp.DEPARTMENT_UNIT_DROP_SQL),
    (dp.department_month_revenue, dp.DEPARTMENT_MONTH_REVENUE_SQL),
    (dp.vendor_department_share, dp.VENDOR_DEPARTMENT_SHARE_SQL),
    (dp.markdown_depth_by_department, dp.MARKDOWN_DEPTH_BY_DEPARTMENT_SQL),
    (dp.top_departments_per_state, dp.TOP_DEPARTMENTS_PER_STATE_SQL),
    (dp.department_share_shift, dp.DEPARTMENT_SHARE_SHIFT_SQL),
    (dp.department_return_rate, dp.DEPARTMENT_RETURN_RATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), folder, sql)
