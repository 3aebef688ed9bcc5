"""Phrase search against a scan of every text.  All texts are made up."""

import hashlib
import random
import re

import pytest

from tillroll.llm import phrase_index

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(docs, items):
    rows = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            phrase = words(item)
            for at in range(max(len(phrase) - 9, 1) if phrase else 0):
                run = phrase[at : at + 10]
                for start in range(len(own) - len(run) + 1):
                    if own[start : start + len(run)] == run:
                        hit.update(range(start, start + len(run)))
                        found.add(str(item_id))
        rows.append((doc_id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 21, 200])
def test_contamination_matches_a_scan(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(phrase_index, "TEST_BLOCK_BYTES", block_bytes)
    random.seed(7)

    def text(size):
        return " ".join(random.choice(["the", "of", "Été", "a1", "漢字", *map(str, range(30))]) for _ in range(size))

    items = [(i, text(25)) for i in range(12)] + [(20, "Short one!"), (21, None), (22, " ..."), (0, text(12)), (11, "the"), (30, "no such words anywhere")]
    docs = [(i, f"{text(30)}, {items[i % 12][1].upper()[: 20 + 5 * i]} {text(9)}") for i in range(14)]
    docs += [(50, None), (51, ""), (52, "SHORT-ONE"), (52, "SHORT-ONE"), (None, items[3][1]), (53, "the " * 3000 + items[5][1])]
    index = phrase_index.phrase_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found = phrase_index.find_phrases(index, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r)[:6] for r in phrase_index.contamination(found).collect()), key=str) == expected(docs, items)


def test_near_matches_allow_for_an_inserted_word(spark):
    item = "red orange yellow green blue indigo violet black white grey"
    docs = [(1, f"so {item} it is"), (2, f"so {item.replace('blue', 'light blue')} it is"), (3, "violet blue green yellow orange red grey white black indigo")]
    index = phrase_index.phrase_index(spark.createDataFrame(docs, "doc_id long, text string"))
    found = phrase_index.find_phrases(index, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: [(m.item_id, m.start, m.end, m.exact) for m in r.matches] for r in found}[1] == [(7, 1, 11, True)]
    assert {r.doc_id: {m.exact for m in r.matches} for r in found} == {1: {True}, 2: {False}, 3: set()}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert all(r.matches == [] for r in phrase_index.find_phrases(index, empty).collect())
