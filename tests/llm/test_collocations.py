"""Phrases, counts and scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from thresher.llm import collocations as c


def plain(docs, best, least, longest=4):
    count, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\\x20\\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        many = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in many.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], a)
        rows = []
        for p, a in many.items():
            if 100 * inner[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:best])]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 20, 64])
def test_same_as_plain_counting(spark, monkeypatch, cells):
    monkeypatch.setattr(c, "SLICE_BYTES", 3000)
    rng = random.Random(9)
    said = ["New York", "of the", "per\tse", "a b  c d", "in spite of", "É é", "x", "y", "z", "Z", "\x0b", " ", *[f"w{i}" for i in range(40)]]
    docs = [(rng.choice(["en", "en", "fr", None]), "".join(rng.choice(said) + rng.choice([" ", " ", " ", "  ", ", ", ".\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(500)]
    docs += [("en", None), ("de", ""), ("de", "too few here")]
    frame = spark.createDataFrame(docs, "lang string, text string")
    for best, least in ((50, 12), (7, 5)):
        got = c.collocations(frame, best=best, least=least, cells=cells)
        assert sorted(map(tuple, got.collect())) == plain(docs, best, least)


def test_phrases_that_the_sample_missed(spark, monkeypatch):
    monkeypatch.setattr(c, "SAMPLE", 1e-9)
    docs = [("en", "one two three four five")] * 8
    frame = spark.createDataFrame([(*d, 1, "clash") for d in docs], "lang string, text string, n int, phrase string")
    assert sorted(map(tuple, c.collocations(frame, least=8, cells=1 << 16).collect())) == plain(docs, 2000, 8)
    assert c.collocations(frame.limit(0)).count() == 0
