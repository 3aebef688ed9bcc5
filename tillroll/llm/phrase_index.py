"""Finding the phrases of a test set in a corpus, with a positional inverted index.

The index has one row per shard of documents: the distinct terms of the shard
and, for each term, the places where it stands.  It is written once and serves
any number of test sets.  Postings stay with their shard, so nothing is
shuffled and a term that is everywhere burdens no single task.

A phrase is looked up from its rarest term in the shard.  Each place of that
term says where the phrase would begin; the lists of the other terms, moved by
their offsets in the phrase, are intersected with it from the rarest on.  The
first few allow for some slack, which gives near matches, such as quotations
with a word added or left out.  Exact matches have every term in its place.

Terms are compared by 64 bits of hash.  A phrase of several words is only taken
for another one if all words that differ collide at once.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_hashing import word_hashes
from tillroll.llm.workers import with_package
from tillroll.sources.storage import shared_dir, write_table

PHRASE_WORDS = 10
SHARD_WORDS = 1 << 18
# A near match has this many of its rarest terms at most SLACK words from their places.
NEAR_TERMS, SLACK = 4, 3
# Between documents, so that no match reaches from one into the next.
GAP = PHRASE_WORDS + 2 * SLACK
TEST_BLOCK_BYTES = 1 << 21

INDEX = "doc_ids array<long>, n_words array<long>, terms binary, counts binary, places binary"
MATCH = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])
FOUND = "shard binary, nth long, doc_id long, n_words long, matches array<struct<item_id: long, start: long, end: long, exact: boolean>>"


def _postings(doc_ids: list, n_words: np.ndarray, words: np.ndarray) -> dict:
    """One index row: terms in order of hash, and each term's places as differences."""
    places = np.arange(len(words)) + np.repeat(np.arange(len(n_words)) * GAP, n_words)
    terms, which, counts = np.unique(words, return_inverse=True, return_counts=True)
    ordered = places[np.argsort(which, kind="stable")]
    steps = np.diff(ordered, prepend=0)
    firsts = np.cumsum(counts) - counts
    steps[firsts] = ordered[firsts]
    packed = (terms, counts.astype(np.uint32), steps.astype(np.uint32))
    return {"doc_ids": doc_ids, "n_words": n_words.tolist()} | dict(zip(("terms", "counts", "places"), (x.tobytes() for x in packed)))


def _index(batches):
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("terms", "counts", "places"))])
    doc_ids, counts, words, size = [], [], [], 0

    def row():
        return pa.RecordBatch.from_pylist([_postings(doc_ids, np.array(counts), np.concatenate(words))], schema)

    for batch in batches:
        for at in range(0, len(batch), 64):
            part = batch.slice(at, 64)
            hashes, offsets = word_hashes(part.column(1).to_pylist(), fold_case=True, skip_marks=True)
            doc_ids += part.column(0).to_pylist()
            counts += np.diff(offsets).tolist()
            words.append(hashes)
            size += len(hashes) + len(part)
            if size >= SHARD_WORDS:
                yield row()
                doc_ids, counts, words, size = [], [], [], 0
    if doc_ids:
        yield row()


def phrase_index(docs: DataFrame) -> DataFrame:
    """The index of ``doc_id`` and ``text``, one row per shard of about ``SHARD_WORDS`` words.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z
    count as a-z.  A null text has no words.  Every row of ``docs`` is kept,
    whether its id is null, repeated or neither.
    """
    return with_package(docs.select("doc_id", "text")).mapInArrow(_index, INDEX)


class _Phrases:
    """The phrases of some test items: all runs of ``PHRASE_WORDS`` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple]):
        self.words, offsets = word_hashes([text for _, text in items], fold_case=True, skip_marks=True)
        sizes = np.diff(offsets)
        phrases = np.where(sizes > 0, np.maximum(sizes - PHRASE_WORDS + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), phrases)
        self.first = offsets[item] + np.arange(len(item)) - (np.cumsum(phrases) - phrases)[item]
        self.width = np.minimum(sizes, PHRASE_WORDS)[item]
        self.item_ids = np.array([item_id for item_id, _ in items], object)[item]
        self.items = item


def _held(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether the sorted ``keys`` have one in each closed range."""
    at = np.searchsorted(keys, low)
    return (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= high)


def _matches(phrases: _Phrases, terms: np.ndarray, counts: np.ndarray, places: np.ndarray):
    """All near matches in one shard: phrases, where they begin, where their rarest term stands, and whether they are exact."""
    ends = np.cumsum(counts)
    steps = places.astype(np.int64)
    total = np.cumsum(steps)
    firsts = ends - counts
    places = total - np.repeat(total[firsts] - steps[firsts], counts)
    keys = (np.repeat(np.arange(len(terms)), counts) << 32) + places + GAP

    known = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    known = np.where(terms[known] == phrases.words, known, -1)
    offsets = np.arange(PHRASE_WORDS)
    inside = offsets < phrases.width[:, None]
    term = known[np.where(inside, phrases.first[:, None] + offsets, 0)]
    # Only phrases of which the shard has every word.
    phrase = np.flatnonzero(((term >= 0) | ~inside).all(axis=1))
    term, inside = term[phrase], inside[phrase]
    rarest = np.argsort(np.where(inside, counts[term], np.iinfo(np.int64).max), axis=1, kind="stable")
    term = np.take_along_axis(term, rarest, axis=1)

    listed = counts[term[:, 0]]
    row = np.repeat(np.arange(len(phrase)), listed)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(listed) - listed, listed)
    start = places[firsts[term[row, 0]] + nth] - rarest[row, 0]

    def meet(k, slack):
        """Keeps the beginnings for which the ``k``-th rarest term stands where it should."""
        nonlocal row, start
        used = k < phrases.width[phrase[row]]
        key = (term[row, k] << 32) + start + rarest[row, k] + GAP
        kept = ~used | _held(keys, key - slack, key + slack)
        row, start = row[kept], start[kept]
        return kept

    for k in range(1, NEAR_TERMS):
        meet(k, SLACK)
    near, near_start = row, start
    exact = np.arange(len(near))
    for k in range(1, PHRASE_WORDS):
        exact = exact[meet(k, 0)]
    is_exact = np.zeros(len(near), bool)
    is_exact[exact] = True
    return phrase[near], near_start, near_start + rarest[near, 0], is_exact


def _stretches(phrases: _Phrases, n_words: np.ndarray, phrase, start, place, exact) -> list[list[dict]]:
    """Each document's matches, with overlapping phrases of one item as one stretch of words."""
    matches = [[] for _ in n_words]
    order = np.lexsort((start, exact, phrases.items[phrase]))
    phrase, start, place, exact = phrase[order], start[order], place[order], exact[order]
    item, end = phrases.items[phrase], start + phrases.width[phrase]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1])
    firsts = np.flatnonzero(fresh)
    begins = np.cumsum(n_words + GAP) - n_words - GAP
    docs = np.searchsorted(begins, place[firsts], "right") - 1
    for doc, first, after in zip(docs, firsts, np.append(firsts[1:], len(start))):
        found = max(start[first] - begins[doc], 0), min(end[after - 1] - begins[doc], n_words[doc])
        matches[doc].append({"item_id": phrases.item_ids[phrase[first]], "start": found[0], "end": found[1], "exact": exact[first]})
    return matches


def _search(batches, phrases: _Phrases):
    """One row per document of each shard, with the stretches that match an item."""
    schema = pa.schema([("shard", pa.binary()), ("nth", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("matches", pa.list_(MATCH))])
    for batch in batches:
        for row in range(len(batch)):
            shard = {name: batch.column(name)[row] for name in batch.schema.names}
            terms, counts, places = (np.frombuffer(shard[c].as_py(), kind) for c, kind in (("terms", "u8"), ("counts", "u4"), ("places", "u4")))
            n_words = np.array(shard["n_words"].as_py(), np.int64)
            matches = [[] for _ in n_words]
            if len(terms) and len(phrases.words):
                matches = _stretches(phrases, n_words, *_matches(phrases, terms, counts.astype(np.int64), places))
            name = hashlib.blake2b(places, digest_size=16).digest()
            columns = [[name] * len(n_words), range(len(n_words)), shard["doc_ids"].values, n_words, matches]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, schema.types)], schema=schema)


def find_phrases(index: DataFrame, items: DataFrame) -> DataFrame:
    """Where the documents of an index quote the items in ``item_id`` and ``text``.

    Returns one row per indexed document: ``doc_id``, ``n_words`` and ``matches``,
    stretches of words from ``start`` to before ``end``.  In an exact match every
    word lies in a run of ``PHRASE_WORDS`` words that the item has too; an item with
    fewer words has to occur as a whole.  Items without words match nothing.

    Items are sent to the tasks in blocks of about ``TEST_BLOCK_BYTES``, so a test
    set may have any size; each block searches the stored index once.
    """
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // TEST_BLOCK_BYTES
    found = None
    for block in range(blocks):
        phrases = _Phrases(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect())
        part = with_package(index).mapInArrow(partial(_search, phrases=phrases), FOUND)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("shard", "nth").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        )
    return found.select("doc_id", "n_words", "matches")


def contamination(found: DataFrame) -> DataFrame:
    """Per document of :func:`find_phrases`: the words in exact matches, the items they come from, and items that only come near."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    exact = F.sort_array(F.transform(F.filter("matches", lambda m: m.exact), lambda m: F.struct(m.start.alias("start"), m.end.alias("end"))))

    def covered(so_far, match):
        more = F.greatest(match.end - F.greatest(match.start, so_far.end), F.lit(0).cast("long"))
        return F.struct((so_far.hit + more).alias("hit"), F.greatest(so_far.end, match.end).alias("end"))

    def items(wanted):
        return F.array_sort(F.array_distinct(F.transform(F.filter("matches", wanted), lambda m: m.item_id.cast("string"))))

    near = F.array_except(items(lambda m: ~m.exact), F.col("items"))
    return (
        found.withColumn("items", items(lambda m: m.exact))
        .withColumn("n_hit", F.aggregate(exact, start, covered).hit)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            F.size(near).cast("long").alias("n_near_items"),
        )
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is quoted from the ``benchmark`` items; the index stays in the shared folder."""
    target = os.path.join(shared_dir(spark), f"phrase-index-{uuid.uuid4().hex}")
    write_table(phrase_index(spark.read.parquet(f"{sf_dir}/documents.parquet")), target)
    return contamination(find_phrases(spark.read.parquet(target), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
