"""Price response, causes of revenue changes, stock transfers, stockouts and market potential.

The hand-made rows are invented for these tests.
"""

import math
from decimal import Decimal as M

import pytest
from tests.test_cases import D, days, lines, table
from tillroll.plans import pricing, replenishment
from tillroll.sources.tables import Tables


def goods(spark, *skus):
    return table(spark, "sku_info", [(s, 7, "S", None, None, 1, "B", 1) for s in skus])


def sale(sku, date, units, price, **more):
    return dict(sku=sku, saledate=date, quantity=units, sprice=M(price), orgprice=M("10.00"), amt=units * M(price), **more)


def test_response_to_a_halved_price(spark):
    # Sku 1 goes from a fifth of all units to a third when its price is halved; sku 2 never changes.
    rows = [sale(1, D(2005, 1, 3), 10, "10.00"), sale(2, D(2005, 1, 3), 40, "8.00"), sale(1, D(2005, 2, 3), 20, "5.00"), sale(2, D(2005, 2, 3), 40, "8.00")]
    (found,) = pricing.markdown_response(spark, Tables(spark, txn_lines=lines(spark, rows), sku_info=goods(spark, 1, 2))).collect()
    assert (found.skus, found.sku_months) == (2, 4)
    assert math.isclose(found.response, math.log((1 / 3) / (1 / 5)) / math.log(1 / 2))
    (still,) = pricing.markdown_response(spark, Tables(spark, txn_lines=lines(spark, rows[1::2]), sku_info=goods(spark, 2))).collect()
    assert still.response is None


def test_causes_sum_to_the_change(spark):
    nov, dec = D(2004, 11, 5), D(2004, 12, 5)
    rows = [sale(1, nov, 10, "2.00"), sale(1, dec, 5, "3.00"), sale(2, nov, 10, "4.00"), sale(2, dec, 20, "4.00"), sale(3, nov, 1, "9.00"), sale(4, dec, 1, "8.00")]
    (r,) = pricing.revenue_change_drivers(spark, Tables(spark, txn_lines=lines(spark, rows), sku_info=goods(spark, 1, 2, 3, 4))).collect()
    assert tuple(r) == (7, M("69.00"), M("103.00"), M("8.00"), M("-9.00"), 15.0, 15.0, 5.0)


def test_transfers_pair_the_best_seller_with_the_dearest_piece(spark):
    sold = [dict(store=s, sku=1, quantity=q, saledate=None) for s, q in ((1, 2), (2, 5), (3, 5), (4, 0), (5, 9))]
    stock = [(1, s, M(c), None) for s, c in ((5, "3.00"), (6, "3.00"), (7, "4.00"), (7, "4.00"))] + [(2, 9, M("1.00"), None)]
    t = Tables(spark, txn_lines=lines(spark, [*sold, dict(store=6, sku=1, stype="R")]), sku_stock=table(spark, "sku_stock", stock))
    found = replenishment.stock_transfer_plan(spark, t).orderBy("to_store").collect()
    assert [tuple(r) for r in found] == [(1, 7, 2, 5, M("4.00")), (1, 6, 3, 5, M("3.00"))]


def test_stockout_counts_trading_days_only(spark):
    # The store trades on 1-10 and 21-30 March.  Sku 5 misses ten of these 20 days and sells on the others: exactly
    # five are expected.  Sku 6 sells on one day less and stays just below.
    open_days = [*range(1, 11), *range(21, 31)]
    rows = [dict(sku=9, saledate=D(2005, 3, d)) for d in open_days]
    rows += [dict(sku=5, saledate=D(2005, 3, d), amt=M("4.00")) for d in open_days if not 5 < d < 26]
    rows += [dict(sku=6, saledate=D(2005, 3, d)) for d in open_days if not 5 < d < 27]
    (r,) = replenishment.suspected_stockouts(spark, Tables(spark, txn_lines=lines(spark, rows))).collect()
    assert tuple(r) == (1, 5, D(2005, 3, 6), D(2005, 3, 25), 10, 5.0, 20.0)
