"""The set join against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from thresher.llm import decontamination as d

WORDS = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        n = min(10, len(w))
        for s in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[s : s + n]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for s in range(len(w)):
            for n in range(1, 11):
                if s + n <= len(w) and (found := windows.get(tuple(w[s : s + n]))):
                    hit |= set(range(s, s + n))
                    ids |= found
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [d.BLOCK_BYTES, 400])
def test_same_as_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(d, "BLOCK_BYTES", block)
    monkeypatch.setattr(d, "CANDIDATES", 50)
    rng = random.Random(3)
    make = lambda n, of: " ".join(rng.choices(of, k=n))
    few, many = ["a", "The", "café", "x1"], [f"w{i}" for i in range(300)] + ["ÀB", "c-d", "日本"]
    items = [(i, make(rng.randint(0, 25), many)) for i in range(25)]
    items += [(30, make(12, few)), (31, "the"), (32, "a a"), (33, None), (None, "w1 w2 w3 w4"), (34, items[3][1]), (3, items[3][1])]
    docs = []
    for i in range(120):
        text = make(rng.randint(0, 60), many if i % 3 else few)
        passage = (rng.choice(items)[1] or "").split()
        cut = rng.randint(0, 3)
        docs.append((i, f"{text}, {' '.join(passage[cut:])} {make(5, many)}"))
    docs += [(200, None), (201, ""), (5, docs[5][1]), (None, docs[6][1])]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, hits int")
    found = d.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), ["doc_id", "hits"])
    got = sorted(((r.doc.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=repr)
    assert got == by_search(docs, items)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.item_ids) for r in d.find_passages(docs, items, ["doc_id"]).collect()] == [(2, 0, [])]
    assert d.find_passages(docs.limit(0), items, ["doc_id"]).count() == 0
