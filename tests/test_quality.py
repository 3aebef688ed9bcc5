import pytest

from tests.compare import assert_same
from tillroll.plans import quality

CASES = [
    (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    (quality.orphan_reference_report, quality.ORPHAN_REFERENCE_REPORT_SQL),
    (quality.duplicate_line_report, quality.DUPLICATE_LINE_REPORT_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), folder, sql)
