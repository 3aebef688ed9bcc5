"""A trie of conversations: what they share from the first turn on, and what sharing saves.

Conversations are sorted by their turns, so the members of every node stand
together.  A task reads one stretch of that order after another.  Each stretch,
a shard, is a trie of its own, written as balanced parentheses: one opens where
a node begins and closes where its subtree ends.

* The excess (open minus closed) falls below its value at a node's opening
  exactly where the node closes.  ``find_close`` looks for that place in blocks
  of known least excess, so each subtree is a range.
* The number of pairs ``()`` up to a place ranks the leaves; two ranks give the
  leaves of a subtree.
* Sums over nodes in the order of opening give the savings of a subtree.

Only the first and the last path of a shard can go on in the neighbouring shards.
The nodes on these spines are merged afterwards; all others are complete.  So a
beginning or a whole conversation that very many share is dealt out over tasks.

Turns are compared by 128 bits of SHA-256.  A conversation is one row of 24
bytes a turn when it is sorted; texts are never gathered.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.workers import with_package
from tillroll.sources.storage import ensure_checkpoint_dir

SHARD_TURNS = 1 << 18
BLOCK = 64
NO_ENDS = hashlib.sha256().hexdigest()

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = "node binary, parent binary, conv_id long, depth long, " + ", ".join(f"{name} long" for name in SUMS) + ", ends_sha256 string"
# A node that other shards may share has a name, and lists the members that end there; a shard's edges are its outer paths.
PART = f"shard long, {NODE}, parent_conv_id long, ends string, first_path binary, last_path binary"
KINDS = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, KINDS[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis, the place of its closing one: the next place of lower excess.

    Looks through the rest of the own block first, then climbs a tree of the
    blocks' least excess to the next one that is low enough, and goes down again.
    """
    least = [np.append(excess, np.full(-len(excess) % BLOCK, excess.max() + 1)).reshape(-1, BLOCK).min(axis=1)]
    while len(least[-1]) > 1:
        row = least[-1]
        least.append(np.append(row, row[-1:])[: len(row) + len(row) % 2].reshape(-1, 2).min(axis=1))
    closes, wanted = np.full(len(opens), -1), excess[opens]

    def scan(open_at, at):
        """From ``at`` to the end of its block, for those of ``open_at`` still looking."""
        end = np.minimum((at // BLOCK + 1) * BLOCK, len(excess))
        while len(open_at):
            inside = at < end
            open_at, at, end = open_at[inside], at[inside], end[inside]
            found = excess[at] < wanted[open_at]
            closes[open_at[found]] = at[found]
            open_at, at, end = open_at[~found], at[~found] + 1, end[~found]

    scan(np.arange(len(opens)), opens + 1)
    left = np.flatnonzero(closes < 0)
    block, level = opens[left] // BLOCK, np.zeros(len(left), np.int64)
    climbing = np.ones(len(left), bool)
    for height, row in enumerate(least):
        if height:
            block[climbing] >>= 1
        beside = np.minimum(block + 1, len(row) - 1)
        ready = climbing & (block % 2 == 0) & (block + 1 < len(row)) & (row[beside] < wanted[left])
        block[ready], level[ready] = block[ready] + 1, height
        climbing &= ~ready
    for height in range(len(least) - 1, 0, -1):
        down = level == height
        first = block[down] * 2
        low = least[height - 1][first] < wanted[left[down]]
        block[down], level[down] = np.where(low, first, first + 1), height - 1
    scan(left, block * BLOCK)
    return closes


def _least_between(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[first:end]`` for each of many ranges, none of them empty."""
    out, width, row = np.empty(len(first), values.dtype), 1, values
    while True:
        own = (end - first >= width) & (end - first < 2 * width)
        out[own] = np.minimum(row[first[own]], row[end[own] - width])
        if len(row) <= width:
            return out
        row, width = np.minimum(row[:-width], row[width:]), 2 * width


def shard_trie(conv_ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray) -> dict[str, np.ndarray]:
    """The nodes of one shard in the order of opening, from its sorted conversations.

    ``turns`` has the turns of all conversations, one row each: two numbers that
    tell them apart, and the bytes of the text.
    """
    count, starts = len(conv_ids), np.concatenate(([0], np.cumsum(lengths)))
    path = np.repeat(np.arange(count), lengths)
    depth = np.arange(starts[-1]) - starts[path]
    # A path shares the nodes of the one before up to the first turn that differs.
    same = (path > 0) & (depth < lengths[path - 1])
    at = np.flatnonzero(same)
    same[at] = (turns[starts[path[at] - 1] + depth[at], :2] == turns[at, :2]).all(axis=1)
    differs = np.append(np.where(same, starts[-1], depth), starts[-1])
    shared = np.minimum(lengths, np.where(lengths > 0, np.minimum.reduceat(differs, starts[:-1]), 0))
    new = depth >= shared[path]
    depths, opened_by = np.concatenate(([0], depth[new] + 1)), np.concatenate(([0], path[new]))
    sizes = np.concatenate(([0], turns[new, 2]))

    # Each path closes what it does not share with the one before, then opens its own nodes.
    steps = np.zeros((count + 1, 2), np.int64)
    steps[1:, 0] = lengths
    steps[:-1, 0] -= shared
    steps[:-1, 1] = lengths - shared
    steps[0, 1] += 1
    steps[-1, 0] += 1
    is_open = np.repeat(np.tile([False, True], count + 1), steps.ravel())
    opens = np.flatnonzero(is_open)
    closes = find_close(np.cumsum(np.where(is_open, 1, -1)), opens)

    closed_by = np.repeat(np.arange(count + 1), steps.sum(axis=1))[closes]
    members = closed_by - opened_by
    leaves = np.concatenate(([0], np.cumsum(is_open[:-1] & ~is_open[1:])))
    saved = np.concatenate(([0], np.cumsum((members - 1) * sizes)))
    order, width = np.arange(len(opens)), len(opens)
    places = np.sort(depths * width + order)
    parent = places[np.searchsorted(places, (depths - 1) * width + order, "right") - 1] % width
    parent[0] = -1
    return {
        "conv_id": _least_between(conv_ids, opened_by, closed_by),
        "depth": depths,
        "n_convs": members,
        "n_children": np.bincount(parent[1:], minlength=width),
        "n_leaves": leaves[closes] - leaves[opens],
        "saved_tokens": saved[order + (closes - opens + 1) // 2] - saved[order],
        "parent": parent,
        "end": np.cumsum(lengths - shared),  # for each path, the node where it ends
    }


def _named_path(turns: np.ndarray) -> list[bytes]:
    """A name for every node of a path, the root first; it depends on all turns up to the node."""
    names = [b""]
    for turn in turns:
        names.append(hashlib.blake2b(names[-1] + turn[:2].tobytes(), digest_size=16).digest())
    return names


def _shard_parts(shard: int, conv_ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray) -> pa.Table:
    """All nodes of a shard, and one row with its first and last path."""
    trie = shard_trie(conv_ids, lengths, turns)
    parent, end, count = trie.pop("parent"), trie.pop("end"), len(trie["depth"])
    outer = turns[: lengths[0]], turns[len(turns) - lengths[-1] :]
    names = np.full(count + 1, None, object)
    for node, path in zip((end[0], end[-1]), outer):
        for name in reversed(_named_path(path)):
            names[node] = name
            node = parent[node]
    names[-1] = None  # the parent of the root
    ends, hashes = np.full(count, None, object), np.full(count, NO_ENDS, object)
    firsts = np.flatnonzero(np.diff(end, prepend=-1))
    for node, first, after in zip(end[firsts], firsts, np.append(firsts[1:], len(end))):
        text = ",".join(map(str, conv_ids[first:after].tolist()))
        if names[node] is None:
            hashes[node] = hashlib.sha256(text.encode()).hexdigest()
        else:
            ends[node] = text
    columns = {name: pa.array(values) for name, values in trie.items()}
    columns |= {
        "shard": pa.array(np.full(count, shard)),
        "node": pa.array(names[:-1], pa.binary()),
        "parent": pa.array(names[parent], pa.binary()),
        "parent_conv_id": pa.array(trie["conv_id"][parent]),
        "ends": pa.array(ends, pa.string()),
        "ends_sha256": pa.array(hashes, pa.string()),
    }
    schema = _schema(PART)
    nodes = pa.table({name: columns.get(name, pa.nulls(count, schema.field(name).type)) for name in schema.names}, schema)
    edges = {"shard": shard, "first_path": outer[0].tobytes(), "last_path": outer[1].tobytes()}
    return pa.concat_tables([nodes, pa.Table.from_pylist([edges], schema)])


def _parts(batches):
    """The tries of one task's sorted conversations, a shard of bounded size after the other."""
    shard, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        conv_ids, paths = batch.columns
        turns = paths.flatten()
        table = np.empty((len(turns), 3), np.int64)
        table[:, :2] = np.frombuffer(b"".join(turns.field("digest").to_pylist()), np.int64).reshape(-1, 2)
        table[:, 2] = turns.field("size")
        held.append((np.asarray(conv_ids), np.diff(np.asarray(paths.offsets)), table))
        size += len(conv_ids) + len(table)
        if size >= SHARD_TURNS:
            yield from _shard_parts(shard, *map(np.concatenate, zip(*held))).to_batches()
            shard, held, size = shard + 1, [], 0
    if size:
        yield from _shard_parts(shard, *map(np.concatenate, zip(*held))).to_batches()


def _overlaps(batches):
    """What the sums of neighbouring shards count twice: the nodes that one's last and the other's first path share."""
    schema = _schema(PART)
    for batch in batches:
        for row in batch.to_pylist():
            last, first = (np.frombuffer(row[name], np.int64).reshape(-1, 3) for name in ("last_path", "next_path"))
            most = min(len(last), len(first))
            same = (last[:most, :2] == first[:most, :2]).all(axis=1)
            depth = most if same.all() else int(np.argmin(same))
            names = _named_path(last[:depth])
            saved = np.append(np.cumsum(last[:depth, 2][::-1])[::-1], 0)
            found = [
                {
                    "node": names[d],
                    "depth": d,
                    "n_convs": 0,
                    "n_children": -int(d < depth),
                    "n_leaves": -int(depth == len(last)),
                    "saved_tokens": int(saved[max(d - 1, 0)]),
                }
                for d in range(depth + 1)
            ]
            yield from pa.Table.from_pylist(found, schema).to_batches()


def _merged(batches):
    """One row per named node from its parts, sorted by node and shard."""
    schema, done, node, digest = _schema(NODE), [], None, None
    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest, any_ends = dict.fromkeys(SUMS, 0) | {"node": part["node"], "depth": part["depth"]}, hashlib.sha256(), False
            for name in SUMS:
                node[name] += part[name]
            node["parent"] = node.get("parent") if part["parent"] is None else part["parent"]
            node["conv_id"] = min((part[c] for part in (node, part) for c in ["conv_id"] if part.get(c) is not None), default=None)
            if part["ends"] is not None:
                digest.update(("," * any_ends + part["ends"]).encode())
                any_ends = True
        if len(done) > 1000:
            yield from pa.Table.from_pylist(done, schema).to_batches()
            done = []
    if node:
        yield from pa.Table.from_pylist([*done, node | {"ends_sha256": digest.hexdigest()}], schema).to_batches()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, as digests and text sizes."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turn = F.struct("turn", F.unhex(F.substring(content, 1, 32)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t.digest.alias("digest"), t["size"].alias("size")))
    return rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("path"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns without a number come first; turns of equal number stand in an order
    that their content fixes.  A null role or text counts as empty, and rows
    without a ``conv_id`` are left out.  ``conversations`` may name further ones,
    which have no turns.  Without any conversation there is no node.

    Columns: ``conv_id`` (the smallest member, a conversation that begins so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (text bytes
    that the subtree saves by storing shared turns once) and ``ends_sha256`` (of
    the ids of the members that end here, ascending, with commas).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = _paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    # Written once: another run could draw other bounds between the tasks, and so other shards.
    parts = with_package(paths).mapInArrow(_parts, PART).checkpoint()

    edges = parts.where(F.col("first_path").isNotNull())
    following = F.lead("first_path").over(Window.orderBy("shard")).alias("next_path")
    twice = edges.select("last_path", following).where(F.col("next_path").isNotNull()).mapInArrow(_overlaps, PART)
    spines = parts.where(F.col("node").isNotNull()).unionByName(twice)
    merged = spines.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_merged, NODE)

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    inner = parts.where(F.col("node").isNull() & F.col("first_path").isNull())
    below = inner.drop("parent_conv_id").where(F.col("parent").isNotNull()).select(merged.columns).unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where(F.col("parent").isNull()).select(columns).unionByName(below.join(parents, "parent", "left").select(columns))
