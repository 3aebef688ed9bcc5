"""Repairing the turn structure of conversations at least cost.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant.  Turns that break this are kept,
given another role, deleted or supplemented, whichever costs least in total.

The repair is a lightest derivation.  An item says that the first ``i`` turns
are dealt with and what the repaired conversation ends with; a deduction
applies one edit to an item and gives the next one.  Items wait on an agenda
ordered by (cost, edits so far) and are final when popped: no edit lowers
either, so nothing that is popped later can lead to a better value.  The search
ends when the goal, a sound conversation of all turns, is popped.

Faults are found with Spark's own functions.  The turns of a conversation then
pass through one task in order; long conversations are repaired in blocks, so
the task holds a block of turns, one letter per edit and four running hashes.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.workers import with_package

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK_TURNS, BLOCK_CHARACTERS = 512, 1 << 23
BLANKS = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
# What a repaired conversation may go on with after its last role; "" is its beginning.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SOUND = ("", "a")

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``text``) with their first ``fault``: blank, duplicate, truncated or none.

    A blank turn has no text but white space, a duplicate has the role and text
    of an earlier turn of its conversation, and a truncated one does not end with
    a full stop, an exclamation mark or a question mark.  ``nth`` numbers turns
    of equal role and text; it settles the order of turns with equal numbers,
    which otherwise follow role and text.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rest = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(rest == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return turns.withColumn("nth", F.row_number().over(same)).withColumn("fault", fault)


def lightest_repair(turns: list[tuple[str, str | None]], heads: dict[str, tuple[int, int]], last: bool) -> dict[str, tuple[int, int, str]]:
    """The cheapest edits of ``turns`` (first letter of the role, fault), continuing from ``heads``.

    ``heads`` has the cost and rank of the best repair so far for each role it
    may end with.  Returns, for each role that the repair may end with now, its
    cost, the rank of the repair it continues and its edits, one letter each:
    Keep, Rerole, Delete, Insert.  Of equally cheap repairs the alphabetically
    first wins.  The ``last`` turns give the goal alone.

    A turn is inserted only before another one or at the very end.  So no
    repair that is handed on begins with another one, and their ranks order
    whatever follows them.
    """
    agenda = [(cost, rank, "", 0, role, False) for role, (cost, rank) in heads.items()]
    heapq.heapify(agenda)
    final, found = set(), {}
    while agenda:
        cost, rank, edits, at, role, inserted = heapq.heappop(agenda)
        if (at, role, inserted) in final:
            continue
        final.add((at, role, inserted))
        if at == len(turns):
            if last and role in SOUND:
                return {role: (cost, rank, edits)}
            if not last:
                found[role] = (cost, rank, edits)
                if len(found) == len(FOLLOWS):
                    break
                continue
        steps = FOLLOWS[role]
        for letter in NAMES:
            if letter in steps:
                heapq.heappush(agenda, (cost + INSERT, rank, edits + "I", at, letter, True))
        if at == len(turns):
            continue
        own, fault = turns[at]
        heapq.heappush(agenda, (cost + DELETE, rank, edits + "D", at + 1, role, False))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            if own in steps:
                heapq.heappush(agenda, (cost + extra, rank, edits + "K", at + 1, own, False))
            for letter in NAMES:
                if letter in steps and letter != own:
                    heapq.heappush(agenda, (cost + REROLE + extra, rank, edits + "R", at + 1, letter, False))
    return found


class _Conversation:
    """The turns of one conversation as they arrive, repaired block by block."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.first = self.latest = None
        self.before = ""
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.distinct = self.illegal = self.characters = 0
        self.block = []
        # For each role that the repair may end with: cost, edits of the blocks so far, hash of the repaired turns.
        self.heads = {"": (0, (), None)}

    def add(self, turn, role, text, fault):
        if len(self.block) == BLOCK_TURNS or self.characters > BLOCK_CHARACTERS:
            self.repair(last=False)
        if turn is not None and (self.first is None or turn != self.latest):
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.distinct += 1
        if fault:
            self.counts[fault] += 1
        letter = role[:1] or " "
        self.illegal += self.before != "" and self.before + letter not in ("su", "ua", "au")
        self.before = letter
        self.block.append((role, text, letter, fault))
        self.characters += len(text)

    def repair(self, last):
        ranked = sorted(self.heads, key=lambda role: self.heads[role][1])
        heads = {role: (self.heads[role][0], rank) for rank, role in enumerate(ranked)}
        found = lightest_repair([turn[2:] for turn in self.block], heads, last)
        after = {}
        for role, (cost, rank, edits) in found.items():
            _, earlier, digest = self.heads[ranked[rank]]
            after[role] = (cost, (*earlier, edits), self._hashed(ranked[rank], edits, digest))
        self.heads, self.block, self.characters = after, [], 0

    def _hashed(self, role, edits, digest):
        """The hash of the repaired turns, carried on over one block."""
        digest, at = digest and digest.copy(), 0
        for edit in edits:
            own, text, letter, _ = self.block[at] if edit != "I" else ("", "", "", None)
            at += edit != "I"
            if edit == "D":
                continue
            role = letter if edit == "K" else "a" if role == "u" else "u"
            line = f"{own if edit == 'K' else NAMES[role]}:{text}".encode("utf-8", "surrogatepass")
            if digest:
                digest.update(b"\n" + line)
            else:
                digest = hashlib.sha256(line)
        return digest

    def row(self):
        self.repair(last=True)
        ((cost, edits, digest),) = self.heads.values()
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        digest = digest or hashlib.sha256()
        return (self.conv_id, gaps, *self.counts.values(), self.illegal, cost, "".join(edits), digest.hexdigest())


def _repaired(batches):
    """One row per conversation, from its turns in order."""
    schema = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in RESULT.split()[::2]])
    current, done = None, []

    def ready():
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*done), schema.types)], schema=schema)

    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.row())
                current = _Conversation(conv_id)
            current.add(*turn)
        if len(done) > 1000:
            yield ready()
            done = []
    if current:
        done.append(current.row())
        yield ready()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and its cheapest repair, from ``conv_id``, ``turn``, ``role`` and ``text``.

    A null role or text counts as one space, and a role that begins with none of
    s, u and a has to be changed or deleted.  Turns without a number come first.
    Turns without a ``conv_id`` are one conversation.

    Columns: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated`` (turns by their first fault), ``illegal`` (pairs of adjacent
    roles that no sound conversation has), ``cost``, ``audit`` (the edits, one
    letter each) and ``repaired_sha256`` (of the repaired lines ``role:text``).
    """
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    marked = faulty_turns(turns.select("conv_id", "turn", role, text))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "nth"]
    ordered = marked.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault")
    return with_package(ordered).mapInArrow(_repaired, RESULT)
