"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from thresher.llm import minhash_forest as m


def shingles(text, size=4):
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_pairs(rows):
    """Number of shingles and smallest reachable id of each row, by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    group = [i for i, _ in rows]
    changed = True
    near = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in near:
            changed |= group[a] != group[b]
            group[a] = group[b] = min(group[a], group[b])
    return sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 16])
def test_same_groups_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(m, "BLOCK", block)
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(30, 200))]
        texts += [edited(rng, base, rng.randint(0, 6)) for _ in range(rng.randint(1, 7))]
    base = [f"w{i}" for i in range(120)]
    texts += [edited(rng, base, rng.randint(0, 3)) for _ in range(80)]
    texts += ["", None, " \n ", "One", "one", "a b c", "A  b\tc", "a b c d", "É é", "É É"]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    got = [(r.doc.doc_id, r.n_shingles, r.component_id) for r in m.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()]
    assert sorted(got) == by_pairs(rows)


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(50000))
    rows = [(5, "a b c d e", 1), (3, "A b  c d e", 2), (3, "A b  c d e", 2), (3, "other words under an id", 3), (9, None, 4), (None, "only one without id", 5),
            (None, "a b c d e", 6), (2, long, 7), (8, long + " more", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = {(r.doc.n_shingles, r.component_id) for r in m.similar_groups(docs, ["doc_id", "n_shingles"]).collect()}
    assert got == {(1, 3), (2, 3), (3, 3), (4, 9), (5, None), (6, 3), (7, 2), (8, 2)}
    assert m.similar_groups(docs.limit(0), ["doc_id"]).count() == 0
