"""Ranks and scores against a plain computation over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from thresher.llm import lexical_search as s


def words(text):
    return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k=20):
    held = [(i, Counter(words(t))) for i, t in docs]
    n = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(int(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text))
            scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -x) for r, (x, _, i) in enumerate(sorted(scores, key=lambda v: (v[0], v[1], v[2] or 0))[:k]) if x < 0]
    return sorted(out, key=repr)


@pytest.mark.parametrize("limits", [(s.SEGMENT, s.BLOCK_BYTES), (200, 100)])
def test_same_as_plain_ranking(spark, monkeypatch, limits):
    monkeypatch.setattr(s, "SEGMENT", limits[0])
    monkeypatch.setattr(s, "BLOCK_BYTES", limits[1])
    rng = random.Random(6)
    said = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["É", "x1", "The", "the"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(said, k=rng.choice([1, 5, 40, 40, 300])))) for i in range(400)]
    docs += [(500, docs[3][1]), (501, docs[3][1]), (None, docs[3][1]), (502, None), (503, " .,"), (504, "")]
    items = [(i, " ".join(rng.choices(said, k=rng.randint(1, 30)))) for i in range(12)] + [(20, docs[3][1]), (20, docs[3][1]), (21, None), (22, "--"), (23, "unheard"), (None, "the the")]
    got = s.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(docs, items)


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "a")], "doc_id long, text string, n long, terms string")
    items = spark.createDataFrame([("q", "Two", 1)], "item_id string, text string, score int")
    assert [tuple(r)[:3] for r in s.search(docs, items).collect()] == [("q", 1, 1)]
    assert s.search(docs.limit(0), items).count() == 0
    assert s.search(docs, items.limit(0)).count() == 0
