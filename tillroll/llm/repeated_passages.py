"""Removing passages that an earlier document already has, byte by byte.

A byte goes when it lies in a run of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Looking up every such run would move many times
the corpus, so the suffixes of a text are indexed sparsely:

1. Each run has an anchor, its 24-byte piece with the least hash.  Neighbouring
   runs mostly share one, so a text falls into segments of runs with the same
   anchor.  A batch of documents gets a suffix array of its segments, sorted by
   anchor and content, which settles long matches within the batch.
2. What is first in its batch goes to the index, dealt out by anchor.  There
   the batches' arrays merge in levels of doubling size.  An anchor found
   once matches nothing.  A segment whose content has an earlier owner is
   removed whole.
3. Only where one anchor has several contents - at the edges of shared
   passages - are single runs compared, through an index of the same kind.

A passage that very many documents share sends one entry per batch, so no part
of the index grows with the copies.  Texts are needed twice more, to find and
to cut runs; they are dealt out once, compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_hashing import mix
from tillroll.llm.workers import with_package

LENGTH = 50
CONTENT_BYTES = 6
ANCHOR = 24
INDEX_PART_BYTES = 24_000_000
BATCH_BYTES = 6_000_000
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, np.ndarray] = {}
KINDS = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
FOUND_COLUMNS = ["bucket", "row_key", "removed", "open"]
ENTRY = "part long, row_key binary, doc_id binary, count binary, anchor binary, content binary, place binary"


def _powers(base: np.uint64, size: int) -> np.ndarray:
    table = _POWERS.get(int(base))
    if table is None or len(table) < size:
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = _POWERS[int(base)] = np.multiply.accumulate(table)
    return table


class Runs:
    """Hashes of the runs of one block of bytes; a block is at most ``BLOCK`` runs long."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, BLOCK + 2 * LENGTH)[: len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers(_INVERSE, BLOCK + 2 * LENGTH)[start] + (end - start).astype(np.uint64))

    def anchors(self) -> np.ndarray:
        """For each run of ``LENGTH`` bytes the least hash among its pieces of ``ANCHOR`` bytes."""
        starts = np.arange(len(self.sums) - ANCHOR)
        least, width = self.hashes(starts, starts + ANCHOR), 1
        pieces = LENGTH - ANCHOR + 1
        while width * 2 <= pieces:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        count = len(self.sums) - LENGTH
        return np.minimum(least[:count], least[pieces - width : pieces - width + count])


def text_blocks(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """(place, bytes) of blocks that together hold every run of ``LENGTH`` bytes of a text once."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        yield at, data[at : at + BLOCK + LENGTH - 1]


def segments(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, content, first run, number of runs) of each segment of a text."""
    found = [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2]
    for at, data in text_blocks(text):
        runs = Runs(data)
        anchors = runs.anchors()
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        after = np.append(first[1:], len(anchors))
        found.append((anchors[first], runs.hashes(first, after + LENGTH - 1), first + at, after - first))
    return tuple(np.concatenate(part) for part in zip(*found))


class Levels:
    """Suffix arrays as columns (anchor, content, position), merged whenever two are of like size."""

    def __init__(self):
        self.arrays = []

    def add(self, *columns: np.ndarray) -> None:
        self.arrays.append(self._sorted(columns))
        while len(self.arrays) > 1 and len(self.arrays[-2][0]) < 2 * len(self.arrays[-1][0]):
            self._merge()

    def whole(self) -> tuple[np.ndarray, ...]:
        while len(self.arrays) > 1:
            self._merge()
        return self.arrays[0]

    def _merge(self) -> None:
        newer, older = self.arrays.pop(), self.arrays.pop()
        self.arrays.append(self._sorted([np.concatenate(pair) for pair in zip(older, newer)]))

    @staticmethod
    def _sorted(columns) -> tuple[np.ndarray, ...]:
        """In order of anchor and content.  Contents only matter where an anchor occurs more than once."""
        anchor, content = columns[:2]
        order = np.argsort(anchor)
        again = anchor[order[1:]] == anchor[order[:-1]]
        tied = np.flatnonzero(np.append(again, False) | np.insert(again, 0, False))
        entries = order[tied]
        order[tied] = entries[np.lexsort((content[entries], anchor[entries]))]
        return tuple(column[order] for column in columns)


def judge(anchor: np.ndarray, content: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Over sorted entries: which have an earlier owner, and whose anchor has several contents.

    Content 0 stands for several contents at once and never matches.
    """
    new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    new_content = new_anchor | np.concatenate(([True], content[1:] != content[:-1]))
    start = np.flatnonzero(new_content)
    owner = np.repeat(np.minimum.reduceat(doc_id, start), np.diff(np.append(start, len(doc_id))))
    removed = (owner < doc_id) & (content != 0)
    start = np.flatnonzero(new_anchor)
    contents = np.add.reduceat(new_content + 2 * (content == 0).astype(np.int32), start)
    return removed, np.repeat(contents > 1, np.diff(np.append(start, len(doc_id))))


def _packs(rows: list[tuple[int, int]], parts: int, anchor, content, place, owner) -> Iterator[tuple]:
    """Entries grouped by index part; ``owner`` is each entry's row in ``rows`` (row_key, doc_id).

    The part is a function of the whole anchor, so half of its bits are enough within a part.
    """
    keys, ids = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
    part = (mix(anchor) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((place, owner, part))
    part, owner = part[order], owner[order]
    for chunk in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        if len(chunk):
            own, count = np.unique(owner[chunk], return_counts=True)
            take = order[chunk]
            yield int(part[chunk[0]]), keys[own], ids[own], count.astype("<u4"), anchor[take].astype("<u4"), _narrow(content[take]), _steps(place[take])


def _steps(places: np.ndarray) -> np.ndarray:
    """Differences of 32-bit places, their low bytes first and their high ones, mostly zero, last."""
    steps = np.diff(places.astype("<u4"), prepend=np.uint32(0)).astype("<u4")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T)


def _from_steps(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _narrow(content: np.ndarray) -> np.ndarray:
    """The low six bytes of each 64-bit content, which is only compared under one anchor; shorter ones stay."""
    if content.itemsize < 8:
        return content
    return np.ascontiguousarray(content.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CONTENT_BYTES])


def _widen(packed: bytes, count: int) -> np.ndarray:
    rows = np.zeros((count, 8), dtype=np.uint8)
    stored = np.frombuffer(packed, np.uint8).reshape(count, -1)
    rows[:, : stored.shape[1]] = stored
    return rows.view("<u8").ravel()


def _entries(packs: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*packs)) or [()] * 7
    arrays = [pa.array(columns[0], pa.int64())] + [pa.array([a.tobytes() for a in c], pa.binary()) for c in columns[1:]]
    return pa.RecordBatch.from_arrays(arrays, names=[field.split()[0] for field in ENTRY.split(", ")])


_NONE = np.empty(0, np.uint64)


def _settled(row: tuple[int, int], parts: int, removed: bytes, open_: bytes) -> tuple:
    """A row that is already settled: it passes the index unchanged, in one of the parts below 0."""
    packed = np.frombuffer(removed, "<u4"), np.frombuffer(open_, "<u4")
    return -1 - row[0] % parts, np.array([row[0]]), np.array([row[1]]), np.empty(0, "<u4"), *packed, _NONE


def _by_row(row: np.ndarray, place: np.ndarray, removed: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """(row, its removed places, its other places), packed as ranges.

    Places that follow each other take one range, so a long repeat costs as
    much as a short one.  All first places come before all lengths.
    """
    if not len(row):
        return
    order = np.lexsort((place, removed, row))
    row, place, removed = row[order], place[order].astype(np.int64), removed[order]
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (removed[1:] != removed[:-1]) | (place[1:] != place[:-1] + 1))))
    length = np.diff(np.append(first, len(row))).astype("<u4")
    row, place, removed = row[first], place[first].astype("<u4"), removed[first]
    start = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
    middle = start + np.add.reduceat((~removed).astype(np.int64), start)
    for a, b, c in zip(start.tolist(), middle.tolist(), [*start[1:].tolist(), len(row)]):
        yield int(row[a]), place[b:c].tobytes() + length[b:c].tobytes(), place[a:b].tobytes() + length[a:b].tobytes()


def _ranges(packed) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of all ranges in a list of packed ones."""
    parts = [np.frombuffer(part, "<u4").reshape(2, -1) for part in packed or []]
    first, length = np.concatenate([np.empty((2, 0), "<u4"), *parts], axis=1).astype(np.int64)
    return first, length


def _spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Every place of some ranges."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def _scan_batch(rows, parts, anchor, content, place, owner) -> Iterator[tuple]:
    """Settle a batch's own matches with its suffix array; yield entries for the index and what is settled."""
    ids = np.array([r[1] for r in rows], np.int64)
    level = Levels()
    level.add(anchor, content, np.arange(len(anchor)))
    anchor, content, position = level.whole()
    removed, several = judge(anchor, content, ids[owner[position]])
    marker = np.concatenate(([True], anchor[1:] != anchor[:-1])) & several
    sent = (~removed & ~several) | marker
    yield from _packs(rows, parts, anchor[sent], np.where(marker, 0, content)[sent].astype(content.dtype), place[position[sent]], owner[position[sent]])
    done = removed | several
    for own, gone, open_ in _by_row(owner[position[done]], place[position[done]], removed[done]):
        yield _settled(rows[own], parts, gone, open_)


def _index(entries: DataFrame, buckets: int) -> DataFrame:
    """What the index says of each row: places of entries that have an earlier owner, and of those whose anchor has several contents.

    Rows are bundled by bucket, so their number follows the index parts and
    buckets, not the documents that have something in each part.
    """

    def bundled(rows) -> pd.DataFrame:
        buckets_of = {}
        for row in rows:
            buckets_of.setdefault(row[0] % buckets, []).append(row)
        return pd.DataFrame([(bucket, *map(list, zip(*own))) for bucket, own in buckets_of.items()], columns=FOUND_COLUMNS)

    def merge(packs: pd.DataFrame) -> pd.DataFrame:
        if packs["part"].iloc[0] < 0:
            return bundled(zip((int(np.frombuffer(k, np.int64)[0]) for k in packs["row_key"]), packs["anchor"], packs["content"]))
        levels, keys, ids, owners, places, at, rows = Levels(), [], [], [], [], 0, 0
        for pack in packs.itertuples(index=False):
            count = np.frombuffer(pack.count, "<u4")
            anchor = np.frombuffer(pack.anchor, "<u4")
            content = _widen(pack.content, len(anchor))
            keys.append(np.frombuffer(pack.row_key, np.int64))
            owners.append(np.repeat(np.arange(rows, rows + len(count), dtype=np.uint32), count))
            places.append(_from_steps(pack.place))
            ids.append(np.frombuffer(pack.doc_id, np.int64))
            levels.add(anchor, content, np.arange(at, at + len(anchor), dtype=np.uint32))
            at, rows = at + len(anchor), rows + len(count)
        anchor, content, position = levels.whole()
        owner = np.concatenate(owners)[position]
        removed, several = judge(anchor, content, np.concatenate(ids)[owner])
        told = removed | (several & (content != 0))
        return bundled(_by_row(np.concatenate(keys)[owner[told]], np.concatenate(places)[position[told]], removed[told]))

    return entries.groupBy("part").applyInPandas(merge, "bucket long, row_key array<long>, removed array<binary>, open array<binary>")


def _told(found: pa.Table) -> dict[int, tuple[list, list]]:
    """For each row of one bucket, all its packed removed and open places."""
    rows = {}
    for keys, removed, open_ in zip(*(found[name].to_pylist() for name in FOUND_COLUMNS[1:])):
        for key, *places in zip(keys, removed, open_):
            for gathered, packed in zip(rows.setdefault(key, ([], [])), places):
                gathered.append(packed)
    return rows


def removed_bytes(text: str, removed) -> np.ndarray:
    """Mask of the bytes covered by the runs whose starts ``removed`` packs."""
    first, length = _ranges(removed)
    depth = np.zeros(len(text.encode("utf-8", "surrogatepass")) + 1, dtype=np.int32)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + length - 1 + LENGTH, -1)
    return np.cumsum(depth[:-1]) > 0


def without_repeats(docs: DataFrame, cut: Callable[[str, np.ndarray], tuple], schema: str) -> DataFrame:
    """Each document as ``cut`` makes it of its text and the mask of its repeated bytes, with ``rest``, a struct of its other columns.

    ``schema`` names what ``cut`` returns.  Documents that share an id do not count
    against each other, and a row without an id neither loses bytes nor counts
    against others.

    Texts are dealt out once, compressed, in buckets of about ``BATCH_BYTES``.  They
    meet there first with what the index says of their segments, then with what it
    says of single runs.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.struct(F.lit(0).alias("none"))
    texts = with_package(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), rest.alias("rest"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    total = texts.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    parts, buckets = int(total // INDEX_PART_BYTES) + 1, int(total // BATCH_BYTES) + 1

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found, size = [], [], 0
        for batch in batches:
            for key, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append((key, doc_id))
                found.append(segments(text)[:3])
                size += len(text)
                if size >= BATCH_BYTES:
                    yield _entries(_scanned(rows, parts, found))
                    rows, found, size = [], [], 0
        yield _entries(_scanned(rows, parts, found))

    def index_runs(own: pa.Table, found: pa.Table) -> pa.Table:
        told, rows, runs, settled = _told(found), [], [], []
        for key, doc_id, packed in zip(*(own[name].to_pylist() for name in ("row_key", "doc_id", "text"))):
            if key in told:
                text, (removed, open_) = _plain(packed), (_spread(*_ranges(places)) for places in told[key])
                whole, *open_runs = _known_runs(text, removed, open_)
                settled += [_settled((key, doc_id), parts, gone, kept) for _, gone, kept in _by_row(np.zeros_like(whole), whole, whole >= 0)]
                rows.append((key, doc_id))
                runs.append(open_runs)
        return pa.Table.from_batches([_entries(settled + _scanned(rows, parts, runs))])

    out = pa.schema([(name, KINDS[kind]) for name, kind in (column.split() for column in schema.split(", "))])

    def cut_runs(own: pa.Table, found: pa.Table) -> pa.Table:
        told, made = _told(found), []
        for key, packed in zip(own["row_key"].to_pylist(), own["text"].to_pylist()):
            text = _plain(packed)
            made.append(cut(text, removed_bytes(text, told.get(key, ([],))[0])))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*made) if made else [()] * len(out), out.types)]
        return pa.table([own["doc_id"], *columns, own["rest"]], ["doc_id", *out.names, "rest"])

    keyed = texts.where("doc_id IS NOT NULL")
    found = _index(keyed.select("row_key", "doc_id", "text").mapInArrow(index_segments, ENTRY), buckets)
    bucket = F.pmod("row_key", F.lit(buckets)).alias("bucket")
    # Both passes take every column, so that they share one exchange of the texts.
    packed = texts.select(bucket, "row_key", "doc_id", "text", "rest")
    dealt = packed.mapInArrow(_compress, packed.withColumn("text", F.encode("text", "utf-8")).schema).groupBy("bucket")
    runs = _index(dealt.cogroup(found.groupBy("bucket")).applyInArrow(index_runs, ENTRY), buckets)
    made = docs.sparkSession.createDataFrame([], f"doc_id long, {schema}").schema.add("rest", packed.schema["rest"].dataType)
    return dealt.cogroup(runs.groupBy("bucket")).applyInArrow(cut_runs, made)


def _known_runs(text: str, removed: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts of all runs in the segments that begin at ``removed``; then hash, its upper half and start of those that begin at ``open_``."""
    _, _, first, count = segments(text)

    def starts(begin):
        taken = np.isin(first, begin)
        return _spread(first[taken], count[taken])

    whole, single = starts(removed), starts(open_)
    hashes = [_NONE]
    for at, data in text_blocks(text) if len(single) else ():
        inside = single[(single >= at) & (single < at + BLOCK)] - at
        if len(inside):
            hashes.append(Runs(data).hashes(inside, inside + LENGTH))
    hashes = np.concatenate(hashes)
    return whole, hashes, np.maximum(1, hashes >> np.uint64(32)).astype("<u4"), single


def _scanned(rows: list[tuple[int, int]], parts: int, found: list) -> list[tuple]:
    """The index entries of one batch of rows, each with its (anchor, content, place)."""
    if not any(len(own[0]) for own in found):
        return []
    anchor, content, place = (np.concatenate(part) for part in zip(*found))
    return list(_scan_batch(rows, parts, anchor, content, place, np.repeat(np.arange(len(rows)), [len(own[0]) for own in found])))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = [pack(text.encode("utf-8", "surrogatepass")) for text in batch["text"].to_pylist()]
        columns = [pa.array(packed, pa.binary()) if name == "text" else batch[name] for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _plain(text: str | bytes) -> str:
    """A text as it was before ``_compress``."""
    return text if isinstance(text, str) else zstandard.ZstdDecompressor().decompress(text).decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every document without its repeated passages.

    ``kept`` holds the remaining bytes; cuts may fall inside a character.
    """

    def cut(text: str, gone: np.ndarray) -> tuple:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        return len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()

    return without_repeats(docs.select("doc_id", "text"), cut, "n_bytes long, n_removed long, n_spans long, kept binary").drop("rest")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars``, where there is one, set to what is left.

    Characters that a cut splits go whole.  Null texts become empty; rows
    without an id stay as they are.
    """

    def cut(text: str, gone: np.ndarray) -> tuple:
        left = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)[~gone]
        return (left.tobytes().decode("utf-8", "ignore"),)

    rest = without_repeats(docs, cut, "text string").select("doc_id", "text", "rest.*")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are cut, with a digest of the rest."""
    rest = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
