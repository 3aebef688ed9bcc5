"""Hand-built cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.periods import exclude_months, pooled_daily_rate
from tillroll.plans import daily, departments, items, seasonality, store_months, store_revenue
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Tables

D = dt.date


def lines(spark, rows):
    """Transaction lines from dicts; unspecified columns get plain defaults."""
    out = []
    for i, r in enumerate(rows):
        amt = r.get("amt", Decimal("10.00"))
        out.append(
            (
                r.get("store", 1),
                r.get("register", 1),
                r.get("trannum", i + 1),
                r.get("seq", 1),
                r.get("saledate"),
                r.get("sku", 100),
                r.get("stype", "P"),
                r.get("quantity", 1),
                r.get("orgprice", amt),
                r.get("sprice", amt),
                amt,
                r.get("loaded_at", dt.datetime(2005, 9, 1)),
            )
        )
    return spark.createDataFrame(out, SCHEMAS["txn_lines"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def days(year, month, n, **kw):
    return [dict(saledate=D(year, month, d), **kw) for d in range(1, n + 1)]


def markets(spark, rows=((1, "CITY", "ST", "00001", 1, 1000, 25000),)):
    return table(spark, "store_msa", list(rows))


def test_day_boundary(spark):
    rows = []
    for store, n in ((1, 11), (2, 19), (3, 20)):
        rows += days(2004, 10, n, store=store) * 2
    t = Tables(spark, txn_lines=lines(spark, rows), store_msa=markets(spark, [(s, "C", "S", None, 1, 1, 1) for s in (1, 2, 3)]))
    assert [r.store for r in store_months.short_store_months(spark, t).collect()] == [1]
    assert [r.store for r in store_months.clean_store_months(spark, t).collect()] == [3]


def test_return_only_day_does_not_make_a_clean_month(spark, tmp_path):
    rows = days(2004, 10, 19) + [dict(saledate=D(2004, 10, 25), stype="R")]
    t = Tables(spark, txn_lines=lines(spark, rows))
    assert store_months.clean_store_months(spark, t).count() == 0
    activity = store_months.store_month_activity(spark, t, target=str(tmp_path / "months")).collect()[0]
    assert (activity.purchase_days, activity.return_days, activity.any_days) == (19, 1, 20)


def test_return_coverage_needs_return_days(spark):
    rows = days(2004, 10, 25) + days(2004, 10, 19, stype="R")
    t = Tables(spark, txn_lines=lines(spark, rows))
    assert seasonality.peak_return_month_counts(spark, t).count() == 0


def test_skipped_month_keeps_null_dates(spark):
    dates = [D(2004, 8, 15), D(2005, 7, 31), D(2005, 8, 1), D(2005, 8, 31), D(2005, 9, 1), None]
    df = lines(spark, [dict(saledate=d) for d in dates])
    kept = sorted((r.saledate for r in exclude_months(df).collect()), key=lambda d: (d is None, d))
    assert kept == [D(2004, 8, 15), D(2005, 7, 31), D(2005, 9, 1), None]


def test_pooled_rate_is_not_a_mean_of_rates(spark):
    monthly = spark.createDataFrame([(1, Decimal("2000.00"), 20), (1, Decimal("6000.00"), 30)], "store long, purchase_revenue decimal(22,2), purchase_days long")
    assert pooled_daily_rate(monthly, ["store"]).collect()[0].daily_revenue == 160.0


def _department_tables(spark, rows, depts=((10, "SHOES"),)):
    skus = [(100, 10, "S", None, None, 1, "B", 1), (200, 99, "S", None, None, 1, "B", 1)]
    skus += [(100 + d, d, "S", None, None, 1, "B", 1) for d, _ in depts if d != 10]
    return Tables(
        spark,
        txn_lines=lines(spark, rows),
        store_info=table(spark, "store_info", [(1, "CITY", "ST", None)]),
        sku_info=table(spark, "sku_info", skus),
        dept_info=table(spark, "dept_info", list(depts) + [(99, "FILLER")]),
    )


def _covered(year, month):
    # Filler sales of another department on 20 days make the store-month covered.
    return days(year, month, 20, sku=200, amt=Decimal("1.00"))


def test_department_rates_use_selling_days(spark):
    rows = _covered(2004, 11) + _covered(2004, 12)
    rows += [dict(saledate=D(2004, 11, d), amt=Decimal("1000.00")) for d in (3, 4)]
    rows += [dict(saledate=D(2004, 12, d), amt=Decimal("1500.00")) for d in (3, 4, 5)]
    t = _department_tables(spark, rows)
    shoes = [r for r in departments.department_growth(spark, t, floor=0).collect() if r.department == "SHOES"][0]
    assert (shoes.nov_rate, shoes.dec_rate, shoes.pct_change) == (1000.0, 1500.0, 50.0)


def test_floor_is_strict_unless_inclusive(spark):
    rows = _covered(2004, 11) + _covered(2004, 12)
    rows += [dict(saledate=D(2004, 11, 3), amt=Decimal("1000.00")), dict(saledate=D(2004, 12, 3), amt=Decimal("2000.00"))]
    t = _department_tables(spark, rows)
    strict = {r.department for r in departments.department_growth(spark, t).collect()}
    inclusive = {r.department for r in departments.department_growth_inclusive(spark, t).collect()}
    assert "SHOES" not in strict and "SHOES" in inclusive


def test_missing_month_gives_null_increase_last(spark):
    rows = [dict(sku=1, saledate=D(2004, 12, 1)), dict(sku=2, saledate=D(2005, 3, 1)), dict(sku=3, saledate=D(2004, 11, 1)), dict(sku=3, saledate=D(2004, 12, 1), amt=Decimal("30.00"))]
    out = items.item_revenue_change(spark, Tables(spark, txn_lines=lines(spark, rows))).collect()
    assert out[0].sku == 3 and out[0].increase == Decimal("20.00")
    assert {r.sku for r in out[1:]} == {1, 2} and all(r.increase is None for r in out[1:])


def test_months_of_different_years_merge(spark):
    rows = [
        dict(saledate=D(2003, 11, 5), amt=Decimal("10.00")),
        dict(saledate=D(2004, 11, 5), amt=Decimal("20.00")),
        dict(saledate=D(2004, 12, 5), amt=Decimal("50.00")),
    ]
    out = items.item_revenue_change(spark, Tables(spark, txn_lines=lines(spark, rows))).collect()
    assert out[0].increase == Decimal("20.00")


def test_income_band_edges(spark):
    incomes = [0, 1, 20000, 20001, 60000, 60001, None]
    msa = markets(spark, [(i, "C", "S", None, 1, 1, inc) for i, inc in enumerate(incomes)])
    got = {r.store: r.income_group for r in store_revenue.store_income_bands(spark, Tables(spark, store_msa=msa)).collect()}
    assert [got[i] for i in range(len(incomes))] == [None, "low", "low", "med-low", "high", None, None]


def test_type_code_case_and_blanks(spark, tmp_path):
    rows = [dict(saledate=D(2004, 10, 1), stype="P"), dict(saledate=D(2004, 10, 2), stype=" p "), dict(saledate=D(2004, 10, 3), stype="R"), dict(saledate=D(2004, 10, 4), stype=None), dict(saledate=D(2004, 10, 5), stype="X")]
    row = store_months.store_month_activity(spark, Tables(spark, txn_lines=lines(spark, rows)), target=str(tmp_path / "months")).collect()[0]
    assert (row.purchase_lines, row.purchase_days, row.return_days, row.any_days) == (2, 2, 1, 5)


def test_lines_or_units(spark):
    rows = [dict(saledate=D(2004, 8, 2), quantity=q) for q in (5, 1, None)] + [dict(saledate=D(2004, 9, 2), quantity=2)]
    t = _department_tables(spark, rows)
    line_drop = departments.department_line_drop(spark, t).collect()[0]
    unit_drop = departments.department_unit_drop(spark, t).collect()[0]
    assert (line_drop.lines_aug, line_drop.lines_sep, line_drop.decrease) == (2, 1, 1)
    assert (unit_drop.units_aug, unit_drop.units_sep, unit_drop.decrease) == (6, 2, 4)


def test_unmatched_items(spark):
    catalogue = table(spark, "sku_info", [(s, 1, "S", None, None, 7, "B", 1) for s in (1, 2, 3)])
    rows = [dict(sku=2, saledate=D(2004, 10, 1)), dict(sku=3, saledate=D(2004, 10, 1), stype="R")]
    stock = table(spark, "sku_stock", [(3, 1, Decimal("1.00"), Decimal("2.00"))])
    t = Tables(spark, txn_lines=lines(spark, rows), sku_info=catalogue, sku_stock=stock)
    assert [(r.vendor, r.item_count) for r in items.unsold_items_by_vendor(spark, t).collect()] == [(7, 1)]
    assert [(r.vendor, r.item_count) for r in items.unstocked_items_by_vendor(spark, t).collect()] == [(7, 1)]


def test_dispersion_threshold_is_strict(spark):
    rows = [dict(trannum=i, saledate=D(2004, 10, 1), sprice=Decimal(p), amt=Decimal(p)) for i, p in enumerate(("10.00", "20.00", "30.00"))]
    rows.append(dict(trannum=9, saledate=D(2004, 10, 2), stype="R", sprice=Decimal("99.00")))
    catalogue = table(spark, "sku_info", [(100, 1, "S", None, None, 7, "BRAND", 1)])
    t = Tables(spark, txn_lines=lines(spark, rows), sku_info=catalogue)
    out = items.volatile_item_lines(spark, t, more_than=2).collect()
    assert len(out) == 4 and all(r.price_stddev == 10.0 and r.brand == "BRAND" for r in out)
    assert items.volatile_item_lines(spark, t, more_than=3).count() == 0


def test_return_measure_distinct_skus_or_units(spark):
    rows = [dict(saledate=D(2005, 3, 1), stype="R", sku=s) for s in (1, 2, 3)]
    rows.append(dict(saledate=D(2005, 4, 1), stype="R", sku=4, quantity=10))
    t = Tables(spark, txn_lines=lines(spark, rows))
    assert [(r.mth, r.store_count) for r in seasonality.peak_return_month_counts(spark, t, min_days=1).collect()] == [(3, 1)]
    assert [(r.mth, r.store_count) for r in seasonality.peak_return_unit_counts(spark, t, min_days=1).collect()] == [(4, 1)]


def test_earliest_month_wins_a_tie(spark):
    rows = days(2005, 3, 20) + days(2005, 5, 20) + days(2005, 4, 20, amt=Decimal("50.00"))
    t = Tables(spark, txn_lines=lines(spark, rows))
    assert [(r.mth, r.store_count) for r in seasonality.weakest_month_counts(spark, t).collect()] == [(3, 1)]


def test_no_runner_up_when_winner_has_no_market(spark):
    rows = days(2004, 11, 20, store=1) + days(2004, 12, 20, store=1, amt=Decimal("90.00"))
    rows += days(2004, 11, 20, store=2) + days(2004, 12, 20, store=2, amt=Decimal("20.00"))
    msa = markets(spark, [(2, "C", "S", None, 1, 1, 1)])
    t = Tables(spark, txn_lines=lines(spark, rows), store_msa=msa)
    assert store_revenue.top_growth_store(spark, t).count() == 0


def test_shared_department_name_is_one_group(spark):
    rows = [dict(saledate=D(2004, 8, 2), sku=100), dict(saledate=D(2004, 8, 3), sku=111)]
    t = _department_tables(spark, rows, depts=((10, "SHOES"), (11, "SHOES")))
    out = departments.department_line_drop(spark, t).collect()
    assert [(r.department, r.lines_aug) for r in out] == [("SHOES", 2)]


def test_empty_tables(spark, tmp_path):
    empty = Tables(
        spark,
        txn_lines=lines(spark, []),
        sku_info=table(spark, "sku_info", []),
        store_msa=table(spark, "store_msa", []),
    )
    assert [r.item_count for r in items.catalog_item_count(spark, empty).collect()] == [0]
    assert [r.store_count for r in seasonality.common_weakest_months(spark, empty).collect()] == [0] * 12
    assert store_revenue.revenue_by_income_band(spark, empty).count() == 0
    assert store_months.store_month_activity(spark, empty, target=str(tmp_path / "months")).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_repartitioning_changes_nothing(spark, sf001, parts):
    base = Tables(spark, root=sf001)
    shuffled = Tables(spark, txn_lines=base.txn_lines.repartition(parts), store_msa=base.store_msa)
    a = {tuple(r) for r in store_revenue.store_daily_revenue(spark, base).collect()}
    b = {tuple(r) for r in store_revenue.store_daily_revenue(spark, shuffled).collect()}
    assert a == b


def test_store_week_spans_the_year_end(spark):
    # Friday 31 December 2004 to Monday 3 January 2005: the first three dates
    # are ISO week 53 of 2004; the Monday starts week 1 of 2005.  A return, a
    # line without a date and a lower-case purchase code are mixed in.
    rows = [
        dict(saledate=D(2004, 12, 31), amt=Decimal("5.00")),
        dict(saledate=D(2004, 12, 31), amt=Decimal("1.00"), stype="p"),
        dict(saledate=D(2005, 1, 2), amt=None),
        dict(saledate=D(2005, 1, 2), amt=Decimal("7.00"), stype="R"),
        dict(saledate=None, amt=Decimal("9.00")),
        dict(saledate=D(2005, 1, 3), amt=Decimal("2.50")),
    ]
    t = Tables(spark, txn_lines=lines(spark, rows))
    got = sorted(
        (r.week_start, r.iso_year, r.iso_week, r.revenue, r.trading_days, r.purchase_lines)
        for r in daily.store_week_revenue(spark, t).collect()
    )
    assert got == [
        (D(2004, 12, 27), 2004, 53, Decimal("6.00"), 2, 3),
        (D(2005, 1, 3), 2005, 1, Decimal("2.50"), 1, 1),
    ]


def test_markdown_sell_through_splits_at_first_markdown(spark):
    # Sku 100: full price on the 1st, first markdown on the 2nd, full price
    # again on the 3rd (still counted after the markdown).  Sku 200: never
    # below ticket.  A return and a NULL quantity are mixed in; sku 300 has
    # no catalogue row.
    full, cut = Decimal("10.00"), Decimal("6.00")
    rows = [
        dict(sku=100, saledate=D(2005, 3, 1), orgprice=full, sprice=full, quantity=2),
        dict(sku=100, saledate=D(2005, 3, 2), orgprice=full, sprice=cut, quantity=1),
        dict(sku=100, saledate=D(2005, 3, 3), orgprice=full, sprice=full, quantity=4),
        dict(sku=100, saledate=D(2005, 3, 3), orgprice=full, sprice=cut, quantity=5, stype="R"),
        dict(sku=200, saledate=D(2005, 3, 1), orgprice=full, sprice=full, quantity=3),
        dict(sku=200, saledate=D(2005, 3, 4), orgprice=full, sprice=full, quantity=None),
        dict(sku=300, saledate=D(2005, 3, 5), orgprice=full, sprice=cut, quantity=1),
    ]
    catalogue = table(spark, "sku_info", [(100, 7, "S", "C", "Z", 1, "B", 1), (200, 8, "S", "C", "Z", 1, "B", 1)])
    t = Tables(spark, txn_lines=lines(spark, rows), sku_info=catalogue)
    got = {r.sku: (r.dept, r.first_markdown, r.full_price_units, r.markdown_units) for r in items.markdown_sell_through(spark, t).collect()}
    assert got == {100: (7, D(2005, 3, 2), 2, 5), 200: (8, None, 3, 0), 300: (None, D(2005, 3, 5), 0, 1)}
