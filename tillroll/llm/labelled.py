"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARES = 32


def in_fold(doc_id: str, folds: int, fold: int) -> F.Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``.  Null ids are in no fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(doc_id, text, label) for at most ``per_class`` documents of each label, chosen by hash of the id.

    ``labels`` has (doc_id, label).  Null labels and ids are left out, and a
    document with several labels takes the greatest.  Each of ``SHARES`` hash
    shares of a label is cut to ``per_class`` first, so no task sorts a whole
    label.  The ids chosen are few (``per_class`` per label), so they are
    broadcast to the one scan of texts.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.withColumn("_share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    for keys in (["label", "_share"], ["label"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_class)
    chosen = chosen.select("doc_id", "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).select("doc_id", "text", "label")
