"""Mixing sources to target weights by repeating documents.

The words of every source are summed, each source gets a target number of
words, and the ratio of the two is its repetition rate.  A document is emitted
``floor(rate)`` times, plus one more copy with probability ``rate -
floor(rate)``.

The random copies are drawn from hashes, so a rerun takes the same documents.
Within a stratum (a few hundred documents of one source, chosen by hash and
ordered by size) all draws share one offset, as in systematic sampling.  It is
the one of a few hash-seeded offsets whose words taken come closest to what
the rate asks for, so even a small source ends near its target.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_rank
from tillroll.sources.storage import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
STRATUM_ROWS = 500
OFFSETS = 16


def word_count(text: str | Column) -> Column:
    """Number of words in a text: runs without ASCII white space.  Null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, documents, target) from rows of (source, size).

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total size in that proportion.  No target exceeds ``most`` times
    its source's size: what lies above is shared out again by weight among the
    others, until none is above.  The loop only brings three sums to the
    driver per pass; sources stay distributed.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    keyed = per_source.withColumn("_order", F.struct(F.col("source").isNull().alias("last"), F.col("source").alias("name")))
    turn = (F.col("_position") - 1) % len(weights)
    ranked = (
        global_rank(keyed, "_order", "_position", descending=False)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .drop("_order", "_position")
        .checkpoint()
    )
    limit = F.col("source_size") * most
    level, held = 0.0, -1
    while True:
        full = F.col("weight") * level >= limit if held >= 0 else F.lit(False)
        now = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("capped"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("free"),
            F.count(F.when(full, 1)).alias("held"),
        ).first()
        if now["held"] == held or not now["free"]:
            break
        held, level = now["held"], (now["total"] - now["capped"]) / now["free"]
    target = F.least(F.col("weight") * level, limit)
    return ranked.select("source", "source_size", "documents", target.alias("target"))


def _copies(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Adds ``copies`` to rows of (row, key, size, source), where ``key`` tells documents apart."""
    joined = rows.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")
    strata = F.ceil(F.col("documents") / STRATUM_ROWS)
    stratum = F.xxhash64(F.lit(seed), "source", F.pmod(F.xxhash64(F.lit(seed), "key"), strata))
    within = Window.partitionBy("_stratum")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = F.pmod(F.xxhash64(F.lit(seed), "_stratum"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def extra(i: int) -> Column:
        offset = start + i / OFFSETS
        return F.floor(F.col("_part") * F.col("_place") + offset) - F.floor(F.col("_part") * (F.col("_place") - 1) + offset)

    def miss(i: int) -> Column:
        return F.abs(F.sum(F.col("size") * (extra(i) - F.col("_part"))).over(within))

    best = F.array_min(F.array(*[F.struct(miss(i).alias("miss"), F.lit(i).alias("i")) for i in range(OFFSETS)]))["i"]
    return (
        joined.withColumn("_stratum", stratum)
        .withColumn("_place", F.row_number().over(within.orderBy(F.col("size").desc(), "key")))
        .withColumn("_rate", rate)
        .withColumn("_part", F.col("_rate") - F.floor("_rate"))
        .withColumn("_best", best)
        .withColumn("copies", (F.floor("_rate") + F.get(F.array(*[extra(i) for i in range(OFFSETS)]), F.col("_best"))).cast("int"))
        .drop("_stratum", "_place", "_rate", "_part", "_best")
    )


def _rows(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.xxhash64("doc_id", "text").alias("key"),
        word_count("text").alias("size"),
        "source",
    )


def document_copies(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mixture takes each document.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, and ``copies``: 0 to ``ceil(most)``.  One row per input row.  A
    null source is a source of its own; a source without words has target 0
    and none of its documents is taken.  Rows that are equal count separately.
    """
    rows = _rows(docs, ["doc_id"])
    return _copies(rows, source_targets(rows, weights, most), seed).select("row.*", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixture itself: every document of ``docs``, repeated as ``document_copies`` says, with all its columns."""
    rows = _rows(docs, docs.columns)
    taken = _copies(rows, source_targets(rows.select("source", "size"), weights, most), seed).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture with source weights 1, 2, 3 takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return document_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
