"""Document fingerprints that follow edit distance: Order MinHash.

Every run of eight bytes of a text is numbered by its occurrence.  For each of
64 hash orders the two smallest numbered runs of the whole text are selected,
put back in text order and hashed together.  Two texts agree on such a signature when they
share the runs and keep their order, so moving a passage lowers the likeness
as deleting it does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_hashing import mix
from tillroll.llm.workers import with_package

RUN = 8
ORDERS = 64
CHOSEN = 2
BLOCK_RUNS = 2048
BLOCK_CHARS = 8_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
# An order ranks 32-bit names by ``name * factor + shift``, which maps no two names to one rank.
_FACTORS, _SHIFTS = mix(np.arange(1, 2 * ORDERS + 1, dtype=np.uint64)).astype(np.uint32).view(np.int32).reshape(2, ORDERS, 1)
_FACTORS = _FACTORS | np.int32(1)
_LAST = np.iinfo(np.int32).max


def numbered_runs(data: np.ndarray) -> np.ndarray:
    """A hash of each run of ``RUN`` bytes and of how often it came before, in text order."""
    count = len(data) - RUN + 1
    runs = mix(np.ndarray(count, "<u8", data, strides=(1,)) + np.uint64(1))
    # Sorted by their leading bits and, in the bits below, their place.
    bits = np.uint64(count.bit_length())
    ranked = np.sort((runs >> bits << bits) | np.arange(count, dtype=np.uint64))
    again = np.flatnonzero((ranked[1:] ^ ranked[:-1]) >> bits == 0) + 1
    if len(again):
        steps = np.arange(len(again))
        second = np.concatenate(([True], again[1:] != again[:-1] + 1))
        before = steps - np.maximum.accumulate(np.where(second, steps, 0)) + 1
        place = (ranked[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        runs[place] = mix(runs[place] + before.astype(np.uint64) * _STEP)
    return runs


def least_runs(numbered: np.ndarray) -> np.ndarray:
    """Places of the ``CHOSEN`` least runs of each order, one row per order, in text order."""
    names = (numbered >> np.uint64(32)).astype(np.uint32).view(np.int32)
    count = min(CHOSEN, len(names))
    orders = np.arange(ORDERS)
    ranks, places = np.empty((ORDERS, 0), np.int32), np.empty((ORDERS, 0), np.int64)
    for start in range(0, len(names), BLOCK_RUNS):
        block = names[start : start + BLOCK_RUNS] * _FACTORS
        block += _SHIFTS
        for _ in range(min(CHOSEN, block.shape[1])):
            least = block.argmin(axis=1)
            ranks = np.column_stack((ranks, block[orders, least]))
            places = np.column_stack((places, start + least))
            block[orders, least] = _LAST
        best = np.argsort(ranks, axis=1, kind="stable")[:, :count]
        ranks, places = np.take_along_axis(ranks, best, axis=1), np.take_along_axis(places, best, axis=1)
    return np.sort(places, axis=1)


def order_minhash(text: str) -> np.ndarray:
    """The text's signatures: ``ORDERS`` 16-bit numbers."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(data) < RUN:
        data = np.concatenate((data, np.zeros(RUN - len(data), np.uint8)))
    numbered = numbered_runs(data)
    signature = np.zeros(ORDERS, dtype=np.uint64)
    for chosen in least_runs(numbered).T:
        signature = mix(signature * np.uint64(31) + numbered[chosen])
    return (signature >> np.uint64(48)).astype(">u2")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of two texts that is alike and in the same order (0 to 1)."""
    return float(np.mean(one == other) ** (1 / CHOSEN))


def with_next_quarter(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``, or all of it."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def in_order(docs: DataFrame, size: int = BLOCK_CHARS) -> DataFrame:
    """(block, doc_id, text, borrowed): documents dealt out in blocks of consecutive ids.

    Each block also borrows the first document of the next one (the last block
    that of the first), so every document meets its successor inside a block.
    Bounds are quantiles of the ids; only they and the first id of each block
    are gathered, and texts move once.  Rows without an id are spread by hash
    over blocks of their own, below 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.length("text")).alias("chars")).first()["chars"] or 0
    blocks = int(total // size) + 1
    marks = texts.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 10000).alias("marks")).first()["marks"]
    marks = sorted(set(marks or [])) if blocks > 1 else []
    # The number of bounds up to an id is its block, found by halving.
    bounds = F.array(*[F.lit(m) for m in marks]) if marks else F.array().cast("array<long>")
    spread = -1 - F.pmod(F.xxhash64("text"), F.lit(blocks))
    block = F.when(F.col("doc_id").isNull(), spread).otherwise(F.size(F.filter(bounds, lambda m: m <= F.col("doc_id"))))
    placed = texts.withColumn("block", block.cast("long"))
    heads = placed.where("block >= 0").groupBy("block").agg(F.min("doc_id").alias("doc_id")).orderBy("block").collect()
    before = {row["doc_id"]: heads[i - 1]["block"] for i, row in enumerate(heads)}
    lent = docs.sparkSession.createDataFrame(list(before.items()) or [(None, None)], "doc_id long, lender long")
    first = placed.join(F.broadcast(lent), "doc_id", "left")
    rows = F.array(F.struct("block", F.lit(False).alias("borrowed")), F.struct(F.col("lender").alias("block"), F.lit(True).alias("borrowed")))
    return (
        first.select("doc_id", "text", F.explode(rows).alias("row"))
        .select("row.block", "doc_id", "text", "row.borrowed")
        .where("block IS NOT NULL")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited text, and compare it with the next document.

    The next document is the one with the next greater ``doc_id`` (after the
    last, the first); rows that share an id are ordered by text.  A row without
    an id is its own successor.  A null text counts as empty.  Equal texts have
    equal fingerprints and likeness 1.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["borrowed", "doc_id", "text"], kind="stable").reset_index(drop=True)
        own = int((~group["borrowed"]).sum())
        texts = group["text"].tolist()[: own + 1]
        prints = [order_minhash(text) for text in texts]
        rows = []
        for i in range(own):
            after = i if pd.isna(group["doc_id"][i]) else min(i + 1, len(texts) - 1)
            edited = with_next_quarter(texts[i], texts[after])
            edited_print = order_minhash(edited)
            rows.append(
                (
                    group["doc_id"][i],
                    len(texts[i]),
                    hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                    prints[i].tobytes().hex(),
                    edited_print.tobytes().hex(),
                    likeness(prints[i], edited_print),
                    likeness(prints[i], prints[after]),
                )
            )
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return in_order(with_package(docs)).groupBy("block").applyInPandas(compare, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))
