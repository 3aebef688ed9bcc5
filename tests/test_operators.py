"""Reusable operators on small made-up frames, checked against plain Python."""

import statistics

from pyspark.sql import functions as F

from tillroll.functions.calendar import in_months
from tillroll.operators.matching import count_unmatched, most_dispersed
from tillroll.operators.periods import compare_periods
from tillroll.operators.ranking import global_rank
from tillroll.sources.tables import Tables


def test_compare_periods_nulls_and_other_periods(spark):
    rows = [("a", 11, 5), ("a", 12, 7), ("a", 12, 1), ("b", 11, None), ("b", 12, 4), ("c", 3, 9), ("d", 11, 2)]
    df = spark.createDataFrame(rows, "k string, p int, v int")
    got = {r.k: (r.x, r.y, r.d) for r in compare_periods(df, ["k"], "p", 11, 12, "v", ("x", "y"), "d").collect()}
    assert got == {"a": (5, 8, 3), "b": (None, 4, None), "c": (None, None, None), "d": (2, None, None)}


def test_count_unmatched_counts_distinct_missing_keys(spark):
    items = spark.createDataFrame([(1, "v1"), (2, "v1"), (2, "v1"), (3, "v2"), (4, None), (5, "v2")], "sku int, vendor string")
    sold = spark.createDataFrame([(3,), (3,), (5,), (9,)], "sku int")
    got = {r.vendor: r.item_count for r in count_unmatched(items, sold, "sku", ["vendor"]).collect()}
    assert got == {"v1": 2, None: 1}


def test_most_dispersed_threshold_ties_and_nulls(spark):
    rows = []
    # Key 1: three events, large spread.  Key 2: same spread, larger key, loses the tie.
    # Key 3: one event only.  Key 4: every value NULL, so no deviation.
    for key, values in {1: [1.0, 5.0, 9.0], 2: [11.0, 15.0, 19.0], 3: [0.0, 100.0], 4: [None, None, None]}.items():
        for i, v in enumerate(values):
            rows.append((key, v, i if key != 3 else 0))
    df = spark.createDataFrame(rows, "k int, v double, e int")
    top = [(r.k, r.sd) for r in most_dispersed(df, "k", "v", "e", 1, k=2, name="sd").collect()]
    assert top == [(1, statistics.stdev([1.0, 5.0, 9.0])), (2, statistics.stdev([11.0, 15.0, 19.0]))]
    assert [r.k for r in most_dispersed(df, "k", "v", "e", 3).collect()] == []


def test_global_rank_matches_a_plain_rank_over_many_partitions(spark):
    rows = spark.range(0, 200_000, 1, 8).select("id", (F.xxhash64("id") % 50_000).alias("value"))
    ranked = global_rank(rows, "value").select("value", "rank").toPandas()
    expected = ranked["value"].rank(method="min", ascending=False).astype(int)
    assert (ranked["rank"] == expected).all()


def test_month_numbers_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        lines = Tables(spark, root=sf001).txn_lines
        found = lines.where(in_months("saledate", 11, 12))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(saledate,2004-12-01)" in plan[plan.index("PushedFilters") :]
    assert found.count() == lines.where(F.month("saledate").isin(11, 12)).count() > 0
    dates = spark.sql("SELECT explode(array(DATE '1999-11-03', DATE '1999-10-03', DATE '2031-12-01', DATE '2004-10-31')) AS d")
    assert dates.where(in_months("d", 11, 12)).count() == 2
