"""Streaming jobs converge to the same tables as a batch statement over the whole line table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.plans.store_months import STORE_MONTH_ACTIVITY_SQL
from tillroll.sources.schemas import TXN_LINES
from tillroll.streaming import dedup, store_days, store_months, tracker

CASES = [
    (store_months.incremental_store_month_activity, STORE_MONTH_ACTIVITY_SQL),
    (store_days.streaming_store_day_revenue, store_days.STREAMING_STORE_DAY_REVENUE_SQL),
    (store_days.streaming_return_alerts, store_days.STREAMING_RETURN_ALERTS_SQL),
    (dedup.streaming_line_dedup, dedup.STREAMING_LINE_DEDUP_SQL),
    (tracker.streaming_clean_month_tracker, tracker.STREAMING_CLEAN_MONTH_TRACKER_SQL),
]


def _fresh():
    return tempfile.mkdtemp(prefix="tillroll-stream-")


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_single_batch_matches_sql(spark, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd, target=_fresh()), odd, sql)


@pytest.fixture(scope="module")
def landing(spark):
    """The sf0.01 line table split into one file per load week, as deliveries would land."""
    folder = os.path.join(_fresh(), "landing")
    lines = spark.read.schema(TXN_LINES).parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "txn_lines.parquet"))
    weeks = [r[0] for r in lines.select(F.date_trunc("week", "loaded_at").alias("w")).distinct().orderBy("w").collect()]
    for i, week in enumerate(weeks):
        part = lines.where(F.date_trunc("week", "loaded_at") == F.lit(week))
        part.coalesce(1).write.parquet(os.path.join(folder, f"load={i:04d}"))
    return folder


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_many_batches_in_load_order_match_sql(spark, landing, fn, sql):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = _fresh()
    first = fn(spark, landing, target=target, max_files_per_trigger=8)
    assert_same(first, sf, sql)
    # A rerun finds nothing new and changes nothing.
    assert_same(fn(spark, landing, target=target, max_files_per_trigger=8), sf, sql)


@pytest.mark.parametrize("published", [False, True])
def test_batch_stopped_around_publishing_is_counted_once(spark, landing, monkeypatch, published):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = _fresh()
    publish, calls = store_months.publish_months, []

    def stop_third_batch(rows, path):
        calls.append(path)
        if len(calls) < 3 or published:
            publish(rows, path)
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(store_months, "publish_months", stop_third_batch)
    with pytest.raises(Exception, match="stopped for the test"):
        store_months.incremental_store_month_activity(spark, landing, target=target, max_files_per_trigger=12)
    monkeypatch.undo()
    again = store_months.incremental_store_month_activity(spark, landing, target=target, max_files_per_trigger=12)
    assert_same(again, sf, STORE_MONTH_ACTIVITY_SQL)


def test_late_line_rewrites_only_its_month(spark):
    folder, target = os.path.join(_fresh(), "landing"), _fresh()
    lines = spark.read.schema(TXN_LINES).parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "txn_lines.parquet"))

    def deliver(part, name):
        part.coalesce(1).write.parquet(os.path.join(folder, name))
        store_months.incremental_store_month_activity(spark, folder, target=target)
        files = [os.path.join(d, f) for d, _, fs in os.walk(os.path.join(target, "months")) for f in fs if f.startswith("part-")]
        return set(files)

    before = deliver(lines, "load=1")
    after = deliver(lines.where("saledate = DATE'2004-11-05'").limit(1), "load=2")
    changed = before ^ after
    assert changed and all(os.path.join("yr=2004", "mth=11") in path for path in changed)


def test_alert_table_holds_each_alert_once(spark, landing):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = _fresh()
    for _ in range(2):
        store_days.streaming_return_alerts(spark, landing, target=target, max_files_per_trigger=20)
        stored = spark.read.parquet(os.path.join(target, "alerts")).drop("batch_id")
        assert_same(stored, sf, store_days.STREAMING_RETURN_ALERTS_SQL)
