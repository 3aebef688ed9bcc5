import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.plans import loading
from tillroll.sources.tables import Tables


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="tillroll-test-"), name)


CASES = [
    (loading.ingest_txn_lines, loading.INGEST_TXN_LINES_SQL),
    (loading.quarantine_txn_lines, loading.QUARANTINE_TXN_LINES_SQL),
    (loading.upsert_txn_lines, loading.UPSERT_TXN_LINES_SQL),
    (loading.load_sku_info, loading.LOAD_SKU_INFO_SQL),
    (loading.store_dimension, loading.STORE_DIMENSION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd, target=_fresh("out")), odd, sql)


def test_rerun_leaves_same_table(spark, sf001):
    target = _fresh("clean")
    first = loading.ingest_txn_lines(spark, sf001, target=target, quarantine=_fresh("q")).count()
    second = loading.ingest_txn_lines(spark, sf001, target=target, quarantine=_fresh("q")).count()
    assert first == second


def test_quarantine_plus_valid_is_input(spark, sf001):
    t = Tables(spark, root=sf001)
    rejected = loading.rejected_lines(t.txn_lines).count()
    valid = loading.valid_lines(t.txn_lines).count()
    assert rejected + valid == t.txn_lines.count()


def test_merge_in_load_order_splits_equals_one_pass(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = Tables(spark, root=odd).txn_lines
    cut1, cut2 = "2004-12-01", "2005-04-01"
    target = _fresh("current")
    batches = [
        lines.where(F.col("loaded_at") < cut1),
        lines.where((F.col("loaded_at") >= cut1) & (F.col("loaded_at") < cut2)),
        lines.where(F.col("loaded_at") >= cut2),
    ]
    for batch in batches:
        stepwise = loading.upsert_lines(spark, batch, target)
    # Rerunning the last batch changes nothing.
    again = loading.upsert_lines(spark, batches[-1], target)
    one_pass = loading.merge_lines(None, lines)
    assert stepwise.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(stepwise).count() == 0
    assert again.exceptAll(one_pass).count() == 0 and one_pass.count() == again.count()
