"""Basket analyses: department affinity, frequent sku sets, association rules, co-purchase clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.baskets import (
    BASKET,
    basket_count,
    basket_items,
    connected_components,
    frequent_itemsets,
    item_support,
    min_support,
    pair_support,
)
from tillroll.sources.storage import ensure_checkpoint_dir
from tillroll.sources.tables import tables


def department_affinity_pairs(spark: SparkSession, source, min_together: int = 20) -> DataFrame:
    """Department pairs bought together in one transaction more often than chance (lift).

    A basket holds at most one row per department, and departments are a
    fixed short list, so the pairs per basket are bounded however large the
    basket.
    """
    t = tables(spark, source)
    skus = basket_items(t.txn_lines, "sku")
    ensure_checkpoint_dir(spark)
    # Counted, supported and paired from one written copy.
    depts = skus.join(t.sku_info.select("sku", "dept"), "sku").select(*BASKET, "dept").distinct().checkpoint()
    n = basket_count(depts)
    single = item_support(depts, "dept")
    pairs = pair_support(depts, min_together, "dept")
    return (
        pairs.join(single.select(F.col("dept").alias("a"), F.col("support").alias("tx_a")), "a")
        .join(single.select(F.col("dept").alias("b"), F.col("support").alias("tx_b")), "b")
        .select(
            F.col("a").alias("dept_a"),
            F.col("b").alias("dept_b"),
            F.col("support").alias("together"),
            "tx_a",
            "tx_b",
            (F.col("support") * F.lit(float(n)) / (F.col("tx_a") * F.col("tx_b"))).alias("lift"),
        )
    )


_BASKET_SKUS_SQL = """
SELECT DISTINCT store, register, trannum, saledate, sku FROM txn_lines
WHERE upper(trim(stype)) = 'P' AND saledate IS NOT NULL
"""

DEPARTMENT_AFFINITY_PAIRS_SQL = f"""
WITH bd AS (SELECT DISTINCT b.store, b.register, b.trannum, b.saledate, k.dept
            FROM ({_BASKET_SKUS_SQL}) b JOIN sku_info k ON b.sku = k.sku),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT store, register, trannum, saledate FROM bd)),
tx AS (SELECT dept, count(*) AS tx FROM bd GROUP BY dept),
p AS (SELECT x.dept AS dept_a, y.dept AS dept_b, count(*) AS together FROM bd x JOIN bd y
      ON x.store = y.store AND x.register = y.register AND x.trannum = y.trannum AND x.saledate = y.saledate
      AND x.dept < y.dept GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.dept_a, p.dept_b, p.together, ta.tx AS tx_a, tb.tx AS tx_b,
  CAST(p.together AS DOUBLE) * n.n / (ta.tx * tb.tx) AS lift
FROM p JOIN tx ta ON p.dept_a = ta.dept JOIN tx tb ON p.dept_b = tb.dept, n
"""


def _checkpointed_items(spark: SparkSession, source) -> DataFrame:
    """Distinct (basket, sku) of purchase lines, written once to the shared folder.

    The basket count and every level of the mining read them, so the line
    table is scanned once.
    """
    ensure_checkpoint_dir(spark)
    return basket_items(tables(spark, source).txn_lines).checkpoint()


def frequent_sku_itemsets(spark: SparkSession, source, fraction: float = 0.0005) -> DataFrame:
    """Every set of one to three skus bought together in enough baskets."""
    items = _checkpointed_items(spark, source)
    return frequent_itemsets(items, min_support(basket_count(items), fraction))


def _itemsets_sql(min_sup: str) -> str:
    return f"""
WITH b AS ({_BASKET_SKUS_SQL}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT store, register, trannum, saledate FROM b)),
ms AS (SELECT greatest(2, CAST(ceil({min_sup} * n) AS BIGINT)) AS m FROM n),
s1 AS (SELECT sku, count(*) AS support FROM b GROUP BY sku HAVING count(*) >= (SELECT m FROM ms)),
b1 AS (SELECT b.* FROM b JOIN s1 USING (sku)),
s2 AS (SELECT x.sku AS a, y.sku AS c, count(*) AS support FROM b1 x JOIN b1 y
       ON x.store = y.store AND x.register = y.register AND x.trannum = y.trannum AND x.saledate = y.saledate AND x.sku < y.sku
       GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM ms)),
s3 AS (SELECT x.sku AS a, y.sku AS b, z.sku AS c, count(*) AS support FROM b1 x
       JOIN b1 y ON x.store = y.store AND x.register = y.register AND x.trannum = y.trannum AND x.saledate = y.saledate AND x.sku < y.sku
       JOIN b1 z ON x.store = z.store AND x.register = z.register AND x.trannum = z.trannum AND x.saledate = z.saledate AND y.sku < z.sku
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM ms))
SELECT [sku] AS items, 1 AS size, support FROM s1
UNION ALL SELECT [a, c], 2, support FROM s2
UNION ALL SELECT [a, b, c], 3, support FROM s3
"""


FREQUENT_SKU_ITEMSETS_SQL = _itemsets_sql("0.0005")


def sku_association_rules(spark: SparkSession, source, fraction: float = 0.0005, min_confidence: float = 0.1) -> DataFrame:
    """Rules 'baskets with these skus also hold that sku' from frequent itemsets of two or three skus."""
    items = _checkpointed_items(spark, source)
    n = basket_count(items)
    # The itemsets feed three joins below; checkpointed so they are mined once.
    sets = frequent_itemsets(items, min_support(n, fraction)).checkpoint()
    rules = (
        sets.where(F.col("size") >= 2)
        .select("items", "support", F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_except("items", F.array("consequent")))
    )
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("_ant_support"))
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_con_support"))
    return (
        rules.join(antecedents, "antecedent")
        .join(singles, "consequent")
        .withColumn("confidence", F.col("support") / F.col("_ant_support"))
        .where(F.col("confidence") >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "support",
            "confidence",
            (F.col("confidence") * F.lit(float(n)) / F.col("_con_support")).alias("lift"),
        )
    )


SKU_ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_SKU_ITEMSETS_SQL}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT store, register, trannum, saledate FROM ({_BASKET_SKUS_SQL}))),
r AS (SELECT f.items, f.support, unnest(f.items) AS consequent FROM f WHERE size >= 2)
SELECT list_filter(r.items, lambda x: x <> r.consequent) AS antecedent, r.consequent, r.support,
  CAST(r.support AS DOUBLE) / a.support AS confidence,
  CAST(r.support AS DOUBLE) / a.support * n.n / c.support AS lift
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.consequent)
JOIN f c ON c.size = 1 AND c.items[1] = r.consequent, n
WHERE CAST(r.support AS DOUBLE) / a.support >= 0.1
"""


def sku_co_purchase_components(spark: SparkSession, source, min_baskets: int = 3) -> DataFrame:
    """Skus grouped into clusters connected by pairs bought together in at least ``min_baskets`` baskets."""
    items = basket_items(tables(spark, source).txn_lines)
    links = pair_support(items, min_baskets).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(F.col("node").alias("sku"), "component", "component_size")
