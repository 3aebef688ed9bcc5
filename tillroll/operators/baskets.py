"""Shopping baskets, co-occurrence counts, frequent itemsets and connected components.

A basket is one register transaction: (store, register, trannum, saledate).
Its items are the distinct skus (or departments) of its purchase lines.
Pair and triple counts are level-wise (Apriori): only items that are
frequent on their own can be in a frequent pair, and only pairs whose
sub-pairs are frequent can grow into a triple, so the joins only ever see
candidates that can still reach the threshold.  Pairs and triples are formed
per block of a basket (see ``basket_pairs``), so no join key ever holds a whole
large basket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.codes import is_purchase
from tillroll.sources.storage import ensure_checkpoint_dir

BASKET = ["store", "register", "trannum", "saledate"]


def basket_items(lines: DataFrame, item: str = "sku") -> DataFrame:
    """Distinct (basket, item) of purchase lines with a sale date."""
    return lines.where(is_purchase() & F.col("saledate").isNotNull()).select(*BASKET, item).distinct()


def basket_count(items: DataFrame) -> int:
    """Number of baskets; a single number brought back to the Spark driver."""
    return items.select(*BASKET).distinct().count()


def min_support(baskets: int, fraction: float = 0.0005, floor: int = 2) -> int:
    """The larger of ``floor`` and ``fraction`` of the baskets, rounded up."""
    return max(floor, math.ceil(fraction * baskets))


def item_support(items: DataFrame, item: str = "sku") -> DataFrame:
    return items.groupBy(item).agg(F.count(F.lit(1)).alias("support"))


def _cut(items: DataFrame, item: str, block: int) -> DataFrame:
    """Items with their basket's block count ``_nb`` and their own hash block ``_blk``.

    A basket of ``n`` items is cut into ``ceil(n / block)`` blocks by a hash of
    the item, so a basket of ordinary size is one block and a very large one is
    many blocks of about ``block`` items each.  Basket sizes come from a
    partial aggregate, so even a basket holding a third of all lines sends one
    partial count per task.  Only baskets larger than one block are joined
    back; there are at most ``1 / block`` as many of them as there are item
    rows, and adaptive execution broadcasts them when they are few.
    """
    sizes = items.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > block).select(*BASKET, F.ceil(F.col("_n") / F.lit(block)).cast("int").alias("_nb"))
    nb = F.coalesce(F.col("_nb"), F.lit(1))
    return items.join(large, BASKET, "left").select(
        *BASKET, item, nb.alias("_nb"), F.pmod(F.xxhash64(item), nb).cast("int").alias("_blk")
    )


def _block_range(start) -> F.Column:
    return F.explode(F.sequence(start, F.col("_nb") - 1))


def basket_pairs(items: DataFrame, item: str = "sku", block: int = 32) -> DataFrame:
    """(basket, a, b) for every two different items of a basket, a < b.

    The self join is keyed by the basket and a pair of its blocks ``(lo, hi)``:
    every item is sent to each block pair that holds its own block, and a pair
    of items is kept only in the key matching its two blocks.  Each join key
    then holds at most about two blocks of items, however large the basket, and
    the keys of one very large basket spread over many tasks.
    """
    return _pairs_of(_cut(items, item, block), item)


def _pairs_of(cut: DataFrame, item: str) -> DataFrame:
    keyed = cut.select(*BASKET, item, "_blk", _block_range(F.lit(0)).alias("_o")).select(
        *BASKET, item, "_blk", F.least("_blk", "_o").alias("_lo"), F.greatest("_blk", "_o").alias("_hi")
    )
    key = BASKET + ["_lo", "_hi"]
    left = keyed.select(*key, F.col(item).alias("a"), F.col("_blk").alias("_ba"))
    right = keyed.select(*key, F.col(item).alias("b"), F.col("_blk").alias("_bb"))
    lo, hi, ba, bb = F.col("_lo"), F.col("_hi"), F.col("_ba"), F.col("_bb")
    return (
        left.join(right, key)
        .where((F.col("a") < F.col("b")) & (F.least(ba, bb) == lo) & (F.greatest(ba, bb) == hi))
        .select(*BASKET, "a", "b")
    )


def basket_triples(items: DataFrame, pairs: DataFrame, item: str = "sku", block: int = 32) -> DataFrame:
    """(basket, a, b, c), a < b < c, for every three items of a basket whose pair (a, b) is in ``pairs``.

    Keyed like ``basket_pairs`` but by a sorted triple of blocks: an item of
    block ``x`` goes to every sorted block triple that holds ``x`` (one per
    pair of other blocks), and a triple of items is kept only in the key
    matching its three blocks.
    """
    return _triples_of(_cut(items, item, block), pairs, item)


def _triples_of(cut: DataFrame, pairs: DataFrame, item: str) -> DataFrame:
    o1, o2, blk = F.col("_o1"), F.col("_o2"), F.col("_blk")
    keyed = (
        cut.select(*BASKET, item, "_blk", "_nb", _block_range(F.lit(0)).alias("_o1"))
        .select(*BASKET, item, "_blk", "_o1", _block_range(F.col("_o1")).alias("_o2"))
        .select(
            *BASKET,
            item,
            "_blk",
            F.least(blk, o1, o2).alias("_lo"),
            (blk + o1 + o2 - F.least(blk, o1, o2) - F.greatest(blk, o1, o2)).alias("_mid"),
            F.greatest(blk, o1, o2).alias("_hi"),
        )
    )
    key = BASKET + ["_lo", "_mid", "_hi"]
    first = keyed.select(*key, F.col(item).alias("a"), F.col("_blk").alias("_ba"))
    second = keyed.select(*key, F.col(item).alias("b"), F.col("_blk").alias("_bb"))
    third = keyed.select(*key, F.col(item).alias("c"), F.col("_blk").alias("_bc"))
    ba, bb, bc = F.col("_ba"), F.col("_bb"), F.col("_bc")
    low, high = F.least(ba, bb, bc), F.greatest(ba, bb, bc)
    return (
        first.join(second, key)
        .where(F.col("a") < F.col("b"))
        .join(pairs.select("a", "b"), ["a", "b"], "left_semi")
        .join(third, key)
        .where(
            (F.col("c") > F.col("b"))
            & (low == F.col("_lo"))
            & (ba + bb + bc - low - high == F.col("_mid"))
            & (high == F.col("_hi"))
        )
        .select(*BASKET, "a", "b", "c")
    )


def pair_support(items: DataFrame, min_count: int, item: str = "sku", block: int = 32) -> DataFrame:
    """(a, b, support) for item pairs in at least ``min_count`` baskets.

    Items in fewer than ``min_count`` baskets cannot be in such a pair and are
    dropped before the self join.  Pairs are counted partially within each
    task before the shuffle on (a, b).
    """
    frequent = item_support(items, item).where(F.col("support") >= min_count).select(item)
    kept = items.join(frequent, item, "left_semi")
    return (
        basket_pairs(kept, item, block)
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_count)
    )


def frequent_itemsets(items: DataFrame, min_count: int, item: str = "sku", block: int = 32) -> DataFrame:
    """Itemsets of one to three items in at least ``min_count`` baskets: items (ascending), size, support."""
    ensure_checkpoint_dir(items.sparkSession)
    singles = item_support(items, item).where(F.col("support") >= min_count)
    # The cut items feed five joins and the frequent pairs four; each is
    # checkpointed so the line table is not read again for every join.
    kept = _cut(items.join(singles.select(item), item, "left_semi"), item, block).checkpoint()
    pairs = (
        _pairs_of(kept, item)
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_count)
        .checkpoint()
    )
    frequent_pairs = pairs.select("a", "b")
    grown = (
        _triples_of(kept, frequent_pairs, item)
        .join(frequent_pairs.select(F.col("a"), F.col("b").alias("c")), ["a", "c"], "left_semi")
        .join(frequent_pairs.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    )
    triples = grown.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_count)
    return (
        singles.select(F.array(F.col(item)).alias("items"), F.lit(1).alias("size"), "support")
        .unionByName(pairs.select(F.array("a", "b").alias("items"), F.lit(2).alias("size"), "support"))
        .unionByName(triples.select(F.array("a", "b", "c").alias("items"), F.lit(3).alias("size"), "support"))
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node connected to it.

    Minimum-label propagation with pointer jumping, one round per loop until
    no label changes.  Each round is a join and an aggregate over edges and
    labels; the labels are checkpointed every round to keep the plan short
    and to survive lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).unionByName(
        edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))
    )
    both = both.checkpoint()
    labels = both.select(F.col("u").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        from_neighbours = both.join(labels.withColumnRenamed("node", "u"), "u").select(F.col("v").alias("node"), "label")
        candidate = from_neighbours.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        parent = candidate.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = candidate.join(parent, "label").select("node", F.least("label", "grand").alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
