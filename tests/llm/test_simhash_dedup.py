"""Fingerprints, links and groups against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from thresher.llm import simhash_dedup as s
from thresher.llm.components import components


def plain_print(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def smallest(nodes, near):
    """The smallest node that each can reach."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return group


def test_fingerprints():
    rng = random.Random(2)
    texts = ["".join(rng.choices(["Aa", "É", " ", "\n", "\t ", "b", "\x0b", "日"], k=rng.randint(0, 60))) for _ in range(500)] + [None, "", " ", "one", "ONE two"]
    assert s.fingerprints(pa.array(texts), 3).view(np.uint64).tolist() == [plain_print(t) for t in texts]


@pytest.mark.parametrize("limit", [5000, 3])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, limit):
    monkeypatch.setattr(s, "CELL_POINTS", limit)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 60, np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, n, np.uint64)) for n in rng.integers(1, 6, 600)]
    prints = np.unique(np.concatenate([base, base[rng.integers(0, 12, 600)] ^ np.array(flips, np.uint64)]))
    frame = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node long, fingerprint long")
    got = {r.node: r.component for r in components(s.fingerprint_links(frame, 3)).collect()}
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 3).tolist()
    want = smallest(range(len(prints)), near)
    assert {i: got.get(i, i) for i in want} == want


def test_long_chains_and_hubs(spark):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(250)]
    want = smallest({n for e in edges for n in e}, edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in want} == want


def test_odd_rows(spark):
    rows = [(5, "a b c d e", 1), (3, "A b  c d e", 2), (3, "A b  c d e", 2), (9, None, 3), (None, " ", 4), (None, "other words here", 5), (None, "and yet more of them", 7), (2, "own words are here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = s.near_duplicate_groups(docs, ["doc_id"])
    assert sorted(((r.doc_id, r.component_id) for r in found.collect()), key=repr) == sorted([(5, 3), (3, 3), (3, 3), (9, 9), (None, 9), (None, None), (None, None), (2, 2)], key=repr)
    left = s.without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.fingerprint for r in left.collect())) == [2, 3, 5, 6, 7]
    assert s.without_near_copies(docs.limit(0)).count() == 0
