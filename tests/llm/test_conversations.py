"""Conversation repair and the trie of conversations against brute force.

All conversations are made up for these tests, their faults on purpose.
"""

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import conversation_repair, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
FAULTY = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "What is a tuple?"),
    (1, 2, "assistant", "A fixed list."),
    (2, 3, "user", "One?"),
    (2, 3, "user", "One?"),
    (2, 5, "assistant", " \n"),
    (2, 9, "assistant", "It goes on and"),
    (3, None, None, None),
    (3, 1, "assistant", "Yes."),
    (3, 1, "tool", "4"),
    (4, 0, "", "!"),
    (5, 0, "user", "é." * 4000),
    (None, 0, "user", "Who?"),
]


def sound_edits(roles, faults):
    """The cheapest edits of a few turns, by trying all of them with at most two insertions in a place."""
    found = []
    inserts = ["", "u", "a", "ua", "au"]
    for gaps in itertools.product(inserts, repeat=len(roles) + 1):
        for edits in itertools.product("DKua", repeat=len(roles)):
            out, audit, cost = gaps[0], "I" * len(gaps[0]), 2 * len("".join(gaps))
            for edit, role, fault, gap in zip(edits, roles, faults, gaps[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 3, "K": 0}.get(edit, 2) + (edit != "D" and fault == "truncated")
                out += {"D": "", "K": role}.get(edit, edit) + gap
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
            else:
                rest = out[1:] if out[:1] == "s" else out
                if not out or rest and rest == "ua" * (len(rest) // 2):
                    found.append((cost, audit))
    return min(found)


def test_lightest_repair_is_the_cheapest_of_all():
    random.seed(3)
    for _ in range(40):
        turns = [(random.choice("suat"), random.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(random.randint(0, 3))]
        ((cost, _, edits),) = conversation_repair.lightest_repair(turns, {"": (0, 0)}, last=True).values()
        assert (cost, edits) == sound_edits(*zip(*turns)) if turns else (cost, edits) == (0, "")


def test_blocks_change_no_repair(monkeypatch):
    random.seed(4)
    turns = [(i, random.choice(["user", "assistant", "system"]), f"{i}{random.choice('.!,')}", random.choice([None, None, None, "blank", "truncated"])) for i in range(300)]
    rows = []
    for size in (512, 1, 2, 7):
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", size)
        conversation = conversation_repair._Conversation(1)
        for turn in turns:
            conversation.add(*turn)
        rows.append(conversation.row())
    assert rows[0] == rows[1] == rows[2] == rows[3]


def test_repairs_of_faulty_conversations(spark):
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(spark.createDataFrame(FAULTY, TURNS)).collect()}
    assert {i: tuple(r)[1:8] for i, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 1, 2, 7, "KDDK"),
        3: (0, 1, 0, 1, 2, 8, "DIKD"),
        4: (0, 0, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 0, 0, 2, "KI"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert found[2].repaired_sha256 == hashlib.sha256(b"user:One?\nassistant:It goes on and").hexdigest()
    assert found[5].repaired_sha256 == hashlib.sha256(f"user:{'é.' * 4000}\nassistant:".encode()).hexdigest()
    assert conversation_repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_find_close_matches_a_stack():
    random.seed(5)
    for size in (1, 2, 40, 3000):
        marks, depth, closing, stack = [], 0, {}, []
        while len(marks) < 2 * size or depth:
            up = not depth or (len(marks) < 2 * size and random.random() < 0.52)
            if up:
                stack.append(len(marks))
            else:
                closing[stack.pop()] = len(marks)
            marks.append(1 if up else -1)
            depth += marks[-1]
        opens = np.array(sorted(closing))
        assert prefix_trie.find_close(np.cumsum(marks), opens).tolist() == [closing[i] for i in opens]


def trie(paths):
    """All nodes from their definition."""
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(own) if paths[i] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("one_shard", [True, False])
def test_trie_matches_brute_force(spark, one_shard):
    random.seed(6)
    paths = {i: tuple((random.choice("ua"), random.choice(["é", "yes", ""])) for _ in range(random.randint(0, 5))) for i in range(1, 90)}
    paths |= {i: (("u", "hot"), ("a", "é"), ("u", "again")) for i in range(200, 260)}  # many copies
    rows = [(i, turn if turn else None, role or None, text or None, "x") for i, path in paths.items() for turn, (role, text) in enumerate(path)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], TURNS + ", path string")
    ids = spark.createDataFrame([(i,) for i in paths], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", one_shard)
    try:
        found = prefix_trie.conversation_trie(turns, ids).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found), key=str) == trie(paths)
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0
