import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.operators.baskets import connected_components
from tillroll.plans import baskets

CASES = [
    (baskets.department_affinity_pairs, baskets.DEPARTMENT_AFFINITY_PAIRS_SQL),
    (baskets.frequent_sku_itemsets, baskets.FREQUENT_SKU_ITEMSETS_SQL),
    (baskets.sku_association_rules, baskets.SKU_ASSOCIATION_RULES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    rows = assert_same(fn(spark, folder), folder, sql)
    assert rows


def test_itemset_subsets_are_frequent(spark, sf001):
    sets = {tuple(r.items): r.support for r in baskets.frequent_sku_itemsets(spark, sf001).collect()}
    for items, support in sets.items():
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1 :]
            if sub:
                assert sets[sub] >= support


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    # A long chain, a star, a pair and a self-contained triangle.
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, j) for j in range(8, 20)] + [(3, 1000)] + [(50, 51), (51, 52), (50, 52)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_co_purchase_components_are_consistent(spark, sf001):
    rows = baskets.sku_co_purchase_components(spark, sf001).collect()
    by_component = {}
    for r in rows:
        by_component.setdefault(r.component, []).append(r)
    for component, members in by_component.items():
        assert min(m.sku for m in members) == component
        assert all(m.component_size == len(members) for m in members)


def test_co_purchase_links_match_brute_force(spark, sf001):
    from tillroll.operators.baskets import basket_items, pair_support
    from tillroll.sources.tables import Tables

    items = basket_items(Tables(spark, root=sf001).txn_lines)
    links = {(r.a, r.b) for r in pair_support(items, 3).collect()}
    baskets_of = {}
    for r in items.groupBy("store", "register", "trannum", "saledate").agg(F.collect_set("sku").alias("s")).collect():
        s = sorted(r.s)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                baskets_of[(s[i], s[j])] = baskets_of.get((s[i], s[j]), 0) + 1
    assert links == {p for p, n in baskets_of.items() if n >= 3}
    got = {r.sku: r.component for r in baskets.sku_co_purchase_components(spark, sf001).collect()}
    assert got == _brute_components(sorted(links))


def _brute_sets(baskets_rows):
    counts = {}
    for items in baskets_rows.values():
        s = sorted(set(items))
        for i in range(len(s)):
            counts[(s[i],)] = counts.get((s[i],), 0) + 1
            for j in range(i + 1, len(s)):
                counts[(s[i], s[j])] = counts.get((s[i], s[j]), 0) + 1
                for k in range(j + 1, len(s)):
                    key = (s[i], s[j], s[k])
                    counts[key] = counts.get(key, 0) + 1
    return counts


@pytest.mark.parametrize("block", [1, 2, 3, 32])
def test_blocked_itemsets_match_brute_force(spark, block):
    from tillroll.operators.baskets import frequent_itemsets, pair_support

    # Made-up baskets: one very large basket (cut into many blocks for small
    # ``block``), a few ordinary ones, a single-item basket and repeated skus.
    baskets_rows = {
        (1, 1, 1): list(range(1, 41)),
        (1, 1, 2): [1, 2, 3, 4],
        (1, 2, 1): [2, 3, 5, 40, 40],
        (2, 1, 1): [1, 3, 5, 7, 9, 11],
        (2, 1, 2): [9],
        (3, 5, 8): [1, 2, 3, 5, 7, 11, 13],
    }
    rows = [(s, r, t, 20050101, sku) for (s, r, t), skus in baskets_rows.items() for sku in skus]
    items = spark.createDataFrame(rows, "store int, register int, trannum int, saledate int, sku int").distinct()
    expected = _brute_sets(baskets_rows)
    for min_count in (1, 2, 3):
        got = {tuple(r.items): r.support for r in frequent_itemsets(items, min_count, block=block).collect()}
        assert got == {k: v for k, v in expected.items() if v >= min_count}
        links = {(r.a, r.b): r.support for r in pair_support(items, min_count, block=block).collect()}
        assert links == {k: v for k, v in expected.items() if len(k) == 2 and v >= min_count}
