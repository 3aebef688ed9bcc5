"""Restated revenue, excess returns, sku classes, cube, margins, forecasts and the warehouse.

The hand-made rows are invented for these tests.
"""

import datetime as dt
import random
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.test_cases import D, days, lines, table
from tillroll.operators.ranking import running_totals
from tillroll.plans import comparisons, daily, deliveries, demand, margins, ranges, store_months, store_revenue, warehouse
from tillroll.sources.tables import Tables
from tillroll.streaming.store_months import incremental_store_month_activity

CASES = [
    (deliveries.revenue_restatement, deliveries.REVENUE_RESTATEMENT_SQL),
    (deliveries.excess_return_audit, deliveries.EXCESS_RETURN_AUDIT_SQL),
    (ranges.sku_abc_classes, ranges.SKU_ABC_CLASSES_SQL),
    (ranges.sales_cube, ranges.SALES_CUBE_SQL),
    (comparisons.period_comparison, comparisons.PERIOD_COMPARISON_SQL),
    (margins.department_gross_margin, margins.DEPARTMENT_GROSS_MARGIN_SQL),
    (margins.vendor_scorecard, margins.VENDOR_SCORECARD_SQL),
    (daily.register_utilisation, daily.REGISTER_UTILISATION_SQL),
    (warehouse.warehouse_load, warehouse.WAREHOUSE_LOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), folder, sql)


def loaded(month, day, hour=0):
    return dt.datetime(2005, month, day, hour)


def test_restated_revenue_adds_up(spark):
    line = dict(trannum=1, saledate=D(2005, 1, 30))
    rows = [
        dict(line, amt=M("10.00"), loaded_at=loaded(1, 31)),
        dict(line, amt=M("12.00"), loaded_at=loaded(2, 2)),
        dict(line, amt=M("11.00"), loaded_at=loaded(2, 2)),  # same load time: the greater amount counts
        dict(line, amt=M("9.00"), loaded_at=loaded(4, 1)),
        dict(line, trannum=2, amt=M("5.00"), loaded_at=loaded(2, 9), stype=" p"),
        dict(line, trannum=3, amt=M("7.00"), loaded_at=loaded(2, 9), stype="R"),
        dict(line, trannum=4, amt=None, loaded_at=loaded(3, 1)),
    ]
    expected = [
        (D(2005, 1, 1), 1, M("10.00"), 1, M("10.00"), M("0.00")),
        (D(2005, 2, 1), 2, M("17.00"), 1, M("5.00"), M("2.00")),
        (D(2005, 4, 1), 2, M("14.00"), 0, M("0.00"), M("-3.00")),
    ]
    for given in (rows, rows + rows, rows[::-1]):
        found = deliveries.revenue_restatement(spark, Tables(spark, txn_lines=lines(spark, given))).orderBy("load_month").collect()
        assert [tuple(r)[2:] for r in found] == expected


def test_restated_revenue_shuffles_lines_once(spark, sf001):
    plan = deliveries.revenue_restatement(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3  # lines by key, then store months twice


def test_excess_returns_by_day(spark):
    rows = [
        dict(trannum=1, saledate=D(2005, 1, 1), quantity=2),
        dict(trannum=2, saledate=D(2005, 1, 2), quantity=3, stype="R"),
        dict(trannum=3, saledate=D(2005, 1, 2), quantity=1),  # same day as the return: no excess yet
        dict(trannum=4, saledate=D(2005, 1, 5), quantity=9, stype="R", loaded_at=loaded(1, 6)),
        dict(trannum=4, saledate=D(2005, 1, 5), quantity=2, stype="r", loaded_at=loaded(1, 7)),  # corrects the line before
        dict(trannum=5, saledate=D(2005, 1, 6), quantity=2),
        dict(trannum=6, saledate=D(2005, 1, 7), quantity=2, stype="R"),
        dict(trannum=7, saledate=D(2005, 1, 8), quantity=5),
        dict(trannum=8, saledate=D(2005, 1, 1), quantity=1, stype="R", store=2),
    ]
    for given in (rows, (rows + rows)[::-1]):
        found = deliveries.excess_return_audit(spark, Tables(spark, txn_lines=lines(spark, given))).orderBy("store").collect()
        assert [tuple(r) for r in found] == [
            (1, 100, D(2005, 1, 5), 2, D(2005, 1, 5), -3),
            (2, 100, D(2005, 1, 1), 1, D(2005, 1, 1), 1),
        ]


def test_running_totals_over_many_partitions(spark):
    skus = spark.range(100_000).select("id", (F.col("id") % 97 + 1).cast("decimal(12,2)").alias("amount"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = running_totals(skus, [F.col("amount").desc(), "id"], "amount").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted(range(100_000), key=lambda i: (-(i % 97), i))
    found = found.sort_values("row")
    assert found["id"].tolist() == ordered and found["row"].tolist() == list(range(1, 100_001))
    so_far = 0
    for i, before in zip(ordered, found["before"]):
        assert before == so_far
        so_far += i % 97 + 1
    assert set(found["total"]) == {so_far}


def test_class_limits_are_exact(spark):
    # 80 of 100 are reached exactly before the second sku, 95 before the fourth.
    amounts = {1: "80.00", 2: "10.00", 3: "5.00", 4: "5.00", 5: "-1.00", 6: None}
    rows = [dict(sku=s, saledate=None, amt=a and M(a)) for s, a in amounts.items()]
    found = ranges.sku_abc_classes(spark, Tables(spark, txn_lines=lines(spark, rows))).orderBy("revenue_rank").collect()
    assert [(r.sku, r.revenue_rank, r.abc_class) for r in found] == [(1, 1, "A"), (2, 2, "B"), (3, 3, "B"), (4, 4, "C")]
    assert found[-1].cumulative_share == 1


def test_cube_counts_shared_transactions_once(spark):
    random.seed(1)
    rows = [
        dict(store=random.randint(1, 4), trannum=random.randint(1, 3), sku=random.randint(1, 5), saledate=D(2005, random.randint(1, 2), 1), stype=random.choice("PpR"))
        for _ in range(60)
    ]
    stores = {1: "TX", 2: "tx ", 3: "OK"}
    t = Tables(
        spark,
        txn_lines=lines(spark, rows),
        store_info=table(spark, "store_info", [(s, "C", state, None) for s, state in stores.items()]),
        sku_info=table(spark, "sku_info", [(s, s % 2, "S", None, None, 1, "B", 1) for s in range(1, 5)]),
    )
    cube = ranges.sales_cube(spark, t)
    sold = [r | {"state": stores[r["store"]].strip().upper(), "dept": r["sku"] % 2} for r in rows if r["stype"] in "Pp" and r["store"] in stores and r["sku"] < 5]
    for r in cube.collect():
        own = [x for x in sold if r.state in (None, x["state"]) and r.dept in (None, x["dept"]) and r.sale_month in (None, x["saledate"])]
        assert (r.units, r.revenue) == (len(own), 10 * len(own))
        assert r.transactions == len({(x["store"], x["trannum"], x["saledate"]) for x in own}) and r.stores == len({x["store"] for x in own})
    cells = {(s, d, m) for x in sold for s in (None, x["state"]) for d in (None, x["dept"]) for m in (None, x["saledate"])}
    assert cube.count() == len(cells)
    plan = ranges.sales_cube(spark, t)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Expand") == 1 and plan.index("Expand") < plan.index("Window")  # lines are summed before anything is copied


def test_margin_uses_the_own_stores_cost(spark):
    rows = [
        dict(saledate=D(2005, 3, 1), quantity=2, amt=M("20.00")),
        dict(saledate=D(2005, 3, 2), quantity=1, amt=M("8.00"), store=2),
        dict(saledate=D(2005, 3, 2), quantity=None, amt=M("8.00")),
    ]
    stock = table(spark, "sku_stock", [(100, 1, M("12.00"), None), (100, 1, M("12.00"), None), (100, 3, M("1.00"), None)])
    catalogue = table(spark, "sku_info", [(100, 7, "S", None, None, 4, "B", 1), (101, 7, "S", None, None, None, "B", 1)])
    t = Tables(spark, txn_lines=lines(spark, rows), sku_stock=stock, sku_info=catalogue)
    found = margins.department_gross_margin(spark, t).orderBy("store").collect()
    assert [tuple(r) for r in found] == [
        (1, 7, 2005, 3, M("20.00"), M("20.00"), M("24.00"), M("-4.00"), -0.2),
        (2, 7, 2005, 3, M("8.00"), M("0.00"), M("0.00"), M("0.00"), None),
    ]
    vendors = {r.vendor: r for r in margins.vendor_scorecard(spark, t).collect()}
    assert (vendors[4].skus, vendors[4].sold_skus, vendors[4].revenue, vendors[4].margin_rate) == (1, 1, M("36.00"), -0.2)
    assert tuple(vendors[None]) == (None, 1, 0, M("0.00"), M("0.00"), None, None, None)


def test_comparison_needs_clean_months(spark):
    rows = days(2004, 11, 20) + days(2004, 12, 20, amt=M("15.00")) + days(2004, 12, 19, store=2) + [dict(saledate=D(2004, 12, 3), sku=9)]
    t = Tables(
        spark,
        txn_lines=lines(spark, rows),
        sku_info=table(spark, "sku_info", [(100, 7, "S", None, None, 4, " b", 1)]),
        store_info=table(spark, "store_info", [(2, "C", "TX", None)]),
    )
    found = {(r.level, r.member): r for r in comparisons.period_comparison(spark, t).collect()}
    assert set(found) == {("store", "1"), ("dept", "7"), ("brand", "B")}
    assert found["brand", "B"].pct_change == 50
    assert (found["store", "1"].after_lines, found["dept", "7"].after_lines) == (21, 20)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_each_pairs_own_rate(spark, sf001, scale):
    source = sf001.replace("sf0.01", scale)
    found = demand.demand_forecast(spark, source)
    sold = Tables(spark, root=source).txn_lines.where((F.upper(F.trim("stype")) == "P") & (F.col("saledate") < "2005-07-01"))
    opened = sold.groupBy("store").agg(F.datediff(F.lit("2005-07-01").cast("date"), F.min("saledate")).alias("open_days"))
    simple = sold.groupBy("store", "sku").agg(F.sum("quantity").alias("units")).join(opened, "store")
    both = found.join(simple, ["store", "sku"], "full").withColumn("simple", 31 * F.coalesce("units", F.lit(0)) / F.col("open_days")).toPandas()
    assert both.notna()[["actual", "predicted", "open_days"]].all(axis=None) and (both["predicted"] >= 0).all()
    assert ((both["predicted"] - both["actual"]) ** 2).sum() < 0.97 * ((both["simple"] - both["actual"]) ** 2).sum()


def test_forecast_ignores_the_forecast_month(spark):
    rows = days(2005, 5, 20) + days(2005, 6, 20) + days(2005, 6, 3, sku=7)
    july = days(2005, 7, 25, quantity=50) + days(2005, 7, 5, sku=8)
    one, other = (
        {r.sku: r for r in demand.demand_forecast(spark, Tables(spark, txn_lines=lines(spark, given))).collect()} for given in (rows, rows + july)
    )
    assert {s: r.predicted for s, r in one.items()} == {s: r.predicted for s, r in other.items()}
    assert (one[100].actual, other[100].actual, set(other)) == (0, 1250, {100, 7})


def test_warehouse_serves_analyses_and_streams(spark, sf001, tmp_path):
    first = {tuple(r) for r in warehouse.warehouse_load(spark, sf001, "shop", str(tmp_path / "w")).collect()}
    held = {name: {tuple(r) for r in spark.table(f"shop.{name}").collect()} for name in ("txn_lines", "sku_stock", "store_months")}
    assert first == {tuple(r) for r in warehouse.warehouse_load(spark, sf001, "shop", str(tmp_path / "w")).collect()}
    assert held == {name: {tuple(r) for r in spark.table(f"shop.{name}").collect()} for name in held}
    assert spark.table("shop.txn_rejects").where("reason IS NULL").count() == 0

    shop = Tables(spark, database="shop")
    activity = {tuple(r) for r in store_months.store_month_activity(spark, shop, target=str(tmp_path / "a")).collect()}
    streamed = {tuple(r) for r in incremental_store_month_activity(spark, shop, target=str(tmp_path / "s")).collect()}
    assert activity == streamed and len(activity) == len(held["store_months"])
    assert store_revenue.revenue_by_income_band(spark, shop).count() > 0


def test_registers_of_one_store_share_its_trading_days(spark):
    rows = [
        dict(register=1, saledate=D(2005, 8, 1)),
        dict(register=1, saledate=D(2005, 7, 1)),
        dict(register=2, saledate=D(2005, 7, 1)),
        dict(register=3, saledate=None),
        dict(register=1, store=2, saledate=D(2005, 7, 1), stype="R"),
    ]
    found = daily.register_utilisation(spark, Tables(spark, txn_lines=lines(spark, rows))).orderBy("store", "register").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 2, 1.0), (1, 2, 1, 2, 0.5), (1, 3, 0, 2, 0.0), (2, 1, 0, 0, None)]
