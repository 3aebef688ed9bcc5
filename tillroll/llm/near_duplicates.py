"""Near-duplicate documents, from bottom-k sketches of one hash function.

A document is the set of its distinct five-word shingles.  Documents with
equal sets count as one from the start.  Each set keeps its 16 least hashes.
Two sets as similar as asked share several of these (at 85%, five; at 80%,
four), so it is enough to look each set up under its rarest retained values:
passages that very many documents share are hardly ever among them, and need
no cut-off.

Sets that meet in the list of a value are compared in blocks.  The overlap of
larger sketches weeds out most pairs; the rest are verified on their full sets.
A block reports one link per document it connects, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_hashing import mix, shingles, word_hashes
from tillroll.llm.workers import with_package
from tillroll.operators.baskets import connected_components
from tillroll.sources.storage import ensure_checkpoint_dir

SHINGLE = 5
SIMILAR_PERCENT = 85
RETAINED = 16
MISSED = 2.5e-7
BLOCK_SETS = 1024
BUNDLED_SETS = 256
COMPARED = 64
COMPARED_SHARE = 0.5
COLUMNS = 1024
HASHED_TOGETHER = 500


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The shingles of each text in turn; only a few texts are hashed at a time."""
    for at in range(0, len(texts), HASHED_TOGETHER):
        words, offsets = word_hashes(texts[at : at + HASHED_TOGETHER], fold_case=True)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield shingles(words[start:end], SHINGLE)


def set_id(values: np.ndarray) -> int:
    """A 64-bit name of a set of hashes."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))]))[0].astype(np.int64))


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, retained): the set of each document and its least hashes."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s), s[:RETAINED].astype(np.int64)) for s in shingle_sets(batch["text"].to_pylist())]
            sizes, names, retained = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array(retained, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "retained"],
            )

    texts = with_package(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(summarise, "doc_id long, n_shingles long, set_id long, retained array<long>")


def shared_values(percent: int) -> int:
    """How many retained values two sets of that similarity share, but for a part ``MISSED`` of such pairs.

    They share fewest when one set holds the other: then each value that the
    larger one retains is shared with a chance of ``percent``.
    """
    share, below = percent / 100, 0.0
    for count in range(RETAINED + 1):
        below += comb(RETAINED, count) * share**count * (1 - share) ** (RETAINED - count)
        if below > MISSED:
            break
    return max(1, count)


def meeting_places(sets: DataFrame, least: int) -> DataFrame:
    """(value, set_id, doc_id): each set under the rarest of its retained values, where others are too.

    Of ``c`` values that other sets retain as well, the ``c - s + 1`` rarest
    are enough to meet every set that shares ``s`` of them: ``least``, or its
    part for a set that retains fewer than ``RETAINED``.  Values under which
    the same sets meet are listed once.
    """
    single = sets.select("set_id", "doc_id", F.size("retained").alias("size"), F.explode("retained").alias("value"))
    counts = single.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = F.greatest(F.lit(1), F.floor(F.col("size") * least / RETAINED)).cast("int")
    rarest = (
        single.join(counts, "value")
        .groupBy("set_id", "doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "value"))).alias("values"))
        .withColumn("values", F.slice("values", F.lit(1), F.greatest(F.lit(0), F.size("values") - shared + 1)))
        .select("set_id", "doc_id", F.explode("values.value").alias("value"))
        .checkpoint()
    )
    lists = rarest.groupBy("value").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    distinct = lists.where("sets > 1").groupBy("sets", "members").agg(F.min("value").alias("value"))
    return rarest.join(distinct.select("value", "sets"), "value")


def in_blocks(places: DataFrame, bundles: int) -> DataFrame:
    """Deal out the sets of each value so that any two meet in a group of bounded size.

    A long list is cut into blocks by hash, and every pair of blocks is a group.
    Short lists are bundled, to keep the number of groups in proportion.
    """
    blocks = F.ceil(F.col("sets") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = places.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("value"), F.lit(bundles))).otherwise(F.xxhash64("value", "low", "high"))
    return (
        paired.where("own != other OR blocks = 1")
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select(bundle.alias("bundle"), "value", "set_id", "doc_id")
    )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by products of their membership columns."""
    values, member = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(member) > 1
    column = np.cumsum(common) - 1
    kept = common[member]
    column, owner = column[member[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        rows = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        rows[owner[low:high], column[low:high] - start] = 1
        total += rows @ rows.T
    return total


def _connected(near: np.ndarray) -> Iterator[np.ndarray]:
    """Members of each connected group of two or more in a symmetric matrix of links."""
    left = near.any(axis=1)
    while left.any():
        group = np.zeros(len(near), dtype=bool)
        edge = np.array([int(left.argmax())])
        while len(edge):
            group[edge] = True
            edge = np.flatnonzero(near[edge].any(axis=0) & ~group)
        left &= ~group
        yield np.flatnonzero(group)


def links_among(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect the sets just as all pairs of at least the asked similarity would."""
    found = []
    sketches = [s[:COMPARED] for s in sets]
    size = np.array([len(s) for s in sketches], dtype=np.float32)
    likely = _overlaps(sketches) >= COMPARED_SHARE * np.maximum.outer(size, size)
    np.fill_diagonal(likely, False)
    for group in _connected(likely):
        full = [sets[i] for i in group]
        size = np.array([len(s) for s in full], dtype=np.float64)
        similar = np.zeros((len(full), len(full)), dtype=bool)
        for row, shared in enumerate(_overlaps(full)):  # row by row, as whole matrices of doubles would be large
            similar[row] = (100 + percent) * shared.astype(np.float64) >= percent * (size + size[row])
        np.fill_diagonal(similar, False)
        for members in _connected(similar):
            found += [(int(group[members[0]]), int(group[i])) for i in members[1:]]
    return found


def similar_sets(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between set ids that connect all sets of at least the asked similarity."""
    bundles = int(sets.count() // BUNDLED_SETS) + 1
    placed = in_blocks(meeting_places(sets, shared_values(percent)), bundles)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, members in group.groupby("value", sort=False):
            unique = {}
            for name, values in zip(members["set_id"], shingle_sets(members["text"].tolist())):
                if set_id(values) == name:  # not another text with the same doc_id
                    unique[name] = values
            if len(unique) > 1:
                names = list(unique)
                edges += [(names[i], names[j]) for i, j in links_among(list(unique.values()), percent)]
        return pd.DataFrame(edges, columns=["a", "b"]).astype("int64")

    return placed.join(texts, "doc_id").groupBy("bundle").applyInPandas(verify, "a long, b long").distinct()


def near_duplicate_components(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` similarity; the document of that id is ``kept``.  Texts without
    words are linked with nothing.  A row without an id takes the component of
    documents with the same shingles; if there are none, it has none and is
    kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = sketch(docs).checkpoint()
    sets = (
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("retained").alias("retained"))
        .checkpoint()
    )
    labels = connected_components(similar_sets(docs, sets, percent), "a", "b")
    named = sets.select("set_id", "doc_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = named.join(least, "component").select("set_id", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.drop("retained")
        .join(known, "set_id", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and which one of each group stays."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
