"""Packing documents into training sequences of several context sizes.

Every document is cut into token ids and routed by length to the smallest
context size that holds it.  Each size is packed on its own.  When the next
document does not fit a window, the gap is filled from the documents waiting
in shorter sizes, and failing these with the head of the document itself, so
windows close exactly full.  Closed windows of one size are ordered by
attention cost and dealt out in step groups of equal token count, so that the
workers of a training step finish together.

Packing happens where a partition is read: nothing is shuffled, memory holds a
few step groups, and only what is left at the end of a partition is padded.
Give it frames that read the same rows again after a retry, such as stored
tables.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.workers import with_package

CONTEXTS = (512, 1024, 2048)
STEP_TOKENS = 1 << 16
BALANCED_STEPS = 8
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long, "
    "sequence_id long, offset long, context long, step_group long"
)
_encodings: dict = {}


def load_encoding(ranks_file: str | None = None):
    """The byte-level BPE of a rank file (default: the 50k vocabulary in $TOKENIZER_DIR), kept per process.

    Tokens that stand for a whole marker, such as the end of a text, are those of
    the JSON file beside it, if there is one.
    """
    import tiktoken

    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        described, markers = Path(path).with_suffix(".json"), {}
        if described.exists():
            markers = {token["content"]: token["id"] for token in json.loads(described.read_text("utf-8"))["added_tokens"]}
        _encodings[path] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=markers)
    return _encodings[path]


class HierarchicalPacker:
    """Fills windows of several context sizes with documents' token ids.

    A piece is (doc_id, start, ids, tokens of the document).  Closed windows
    are lists of pieces, gathered per size until they make whole step groups.
    """

    def __init__(self, contexts: Sequence[int], step_tokens: int, first_id: int = 0):
        self.contexts = sorted(contexts)
        self.step_tokens = step_tokens
        self.waiting = {c: [] for c in self.contexts}
        self.filled = {c: 0 for c in self.contexts}
        self.closed = {c: [] for c in self.contexts}
        self.next_sequence = self.next_step = first_id

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        largest, at = self.contexts[-1], 0
        while len(ids) - at >= largest:
            yield from self._close(largest, [(doc_id, at, ids[at : at + largest], len(ids))])
            at += largest
        if at < len(ids):
            context = next(c for c in self.contexts if len(ids) - at <= c)
            yield from self._place(context, (doc_id, at, ids[at:], len(ids)))

    def _place(self, context: int, piece: tuple) -> Iterator[tuple]:
        room = context - self.filled[context]
        if len(piece[2]) > room:
            room = self._fill_from_shorter(context, room)
        if len(piece[2]) >= room:
            head, piece = _cut(piece, room)
            window = self.waiting[context] + ([head] if room else [])
            self.waiting[context], self.filled[context] = [], 0
            yield from self._close(context, window)
        if piece is not None:
            self.waiting[context].append(piece)
            self.filled[context] += len(piece[2])

    def _fill_from_shorter(self, context: int, room: int) -> int:
        for shorter in reversed([c for c in self.contexts if c < context]):
            while room and self.waiting[shorter]:
                piece = self.waiting[shorter].pop()
                self.filled[shorter] -= len(piece[2])
                head, rest = _cut(piece, min(room, len(piece[2])))
                self.waiting[context].append(head)
                self.filled[context] += len(head[2])
                room -= len(head[2])
                if rest is not None:
                    self.waiting[shorter].append(rest)
                    self.filled[shorter] += len(rest[2])
        return room

    def _close(self, context: int, window: list) -> Iterator[tuple]:
        self.closed[context].append(window)
        if len(self.closed[context]) * context >= self.step_tokens * BALANCED_STEPS:
            yield from self._deal(context)

    def _deal(self, context: int) -> Iterator[tuple]:
        """Number the closed windows of one size, those of like attention cost in the same step group."""
        windows, self.closed[context] = self.closed[context], []
        windows.sort(key=lambda window: sum(len(piece[2]) ** 2 for piece in window))
        per_step = max(1, self.step_tokens // context)
        for i, window in enumerate(windows):
            offset = 0
            for doc_id, start, ids, doc_tokens in window:
                yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_sequence, offset, context, self.next_step + i // per_step
                offset += len(ids)
            self.next_sequence += 1
        self.next_step += -(-len(windows) // per_step)

    def finish(self) -> Iterator[tuple]:
        """Join what still waits, in windows of the largest size; only the last can be short."""
        left = [piece for context in self.contexts for piece in self.waiting[context]]
        largest, window, room = self.contexts[-1], [], self.contexts[-1]
        for piece in left:
            while piece is not None:
                head, piece = _cut(piece, min(room, len(piece[2])))
                window.append(head)
                room -= len(head[2])
                if not room:
                    self.closed[largest].append(window)
                    window, room = [], largest
        if window:
            self.closed[largest].append(window)
        for context in self.contexts:
            yield from self._deal(context)


def _cut(piece: tuple, length: int) -> tuple:
    """The first ``length`` ids of a piece, and the rest (None if nothing is left)."""
    doc_id, start, ids, doc_tokens = piece
    rest = (doc_id, start + length, ids[length:], doc_tokens) if length < len(ids) else None
    return (doc_id, start, ids[:length], doc_tokens), rest


def pack_documents(
    docs: DataFrame,
    contexts: Sequence[int] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = 1,
    ranks_file: str | None = None,
) -> DataFrame:
    """Pack (doc_id, text) into sequences; one row per piece of a document.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` its place in the document and ``offset`` its place in the
    sequence.  Every document ends with ``end_id``; an empty or null text is
    that id alone.  Each id lies in exactly one piece.  ``context`` is the size
    a sequence is meant for: it is full, except for at most one sequence per
    partition, which is to be padded.  Repeated rows are packed as often as
    they occur, a null ``doc_id`` stays null, and other columns are ignored.
    """
    contexts = tuple(contexts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        packer = HierarchicalPacker(contexts, step_tokens, TaskContext.get().partitionId() << 36)
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                rows.extend(packer.add(doc_id, ids))
                if len(rows) >= 4096:
                    yield _batch(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield _batch(rows)

    return with_package(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


_ARROW = {"long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in SCHEMA.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(zip(*rows), kinds)], names=list(names))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group"
    )
