"""The toxicity model against direct counts, and insults that no single word gives away."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import pyarrow as pa
import pytest

from thresher.llm import toxicity

# Made-up texts: "drop dead" stands for an insult of two ordinary words.
TOXIC = [f"please {w} drop dead now" for w in ("just", "do", "go and", "then")]
ORDINARY = ["the dead leaves drop now", "please drop the box", "a dead end, please", "go and drop it then", "just do it now"]


def rows_of(n: int) -> list[tuple]:
    return [(i, (TOXIC[i // 4 % 4] if i % 4 == 0 else ORDINARY[i % 5]) + f" {i % 7}", int(i % 4 == 0)) for i in range(n)]


def direct_ratios(rows: list[tuple]) -> dict[bytes, float]:
    """Log-likelihood ratio of each byte after the four before it, by the definition of the model."""
    counts = (Counter(), Counter())
    for _, text, label in rows:
        for word in text.lower().encode().split():
            for i in range(len(word)):
                counts[label][(b"\0\0\0 " + word)[i:i + 5]] += 1
    seen = set(counts[0]) | set(counts[1])
    before, after, last = Counter(s[2:] for s in seen), defaultdict(set), Counter()
    for s in before:
        after[s[:2]].add(s)
        last[s[2:]] += 1
    d = toxicity.DISCOUNT

    def p(s: bytes, label: int) -> float:
        single = (last[s[4:]] + 1) / (sum(last.values()) + 256)
        total = sum(before[x] for x in after[s[2:4]])
        back = (before[s[2:]] - d + d * len(after[s[2:4]]) * single) / total
        same = [n for x, n in counts[label].items() if x[:4] == s[:4]]
        return max(counts[label][s] - d, 0) / sum(same) + d * len(same) / sum(same) * back if same else back

    return {s: log(p(s, 1) / p(s, 0)) for s in seen}


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_ratios_equal_direct_counts(spark):
    rows = rows_of(60)
    found = toxicity.sequence_ratios(toxicity.sequence_counts(table(spark, rows))).filter(f"key < {toxicity.CONTEXT}").collect()
    assert {r.key.to_bytes(5, "big"): r.ratio for r in found} == pytest.approx(direct_ratios(rows), abs=1e-5)


def test_pairs_count_documents(spark):
    rows = rows_of(80)
    found = {r.key: r.ratio for r in toxicity.pair_ratios(table(spark, rows)).collect()}
    key = int(toxicity.sequences(pa.array(["Drop, DEAD"])).pairs[0])
    assert found[key] == pytest.approx(log(((20 - 0.75) / 20 + 5 / 80) / (5 / 80)), abs=1e-5)
    assert int(toxicity.sequences(pa.array(["dead drop"])).pairs[0]) not in found
    assert len(toxicity.sequences(pa.array(["drop", None, "", "dead"])).pairs) == 0


def test_more_text_changes_no_count_of_other_sequences(spark):
    rows = rows_of(40)
    more = rows + [(100 + i, f"{chr(0x4e00 + i)}{i * 7919:x} {i * 104729:x}", i % 2) for i in range(3000)]
    before = {r.code: r for r in toxicity.sequence_counts(table(spark, rows)).collect()}
    after = {r.code: r for r in toxicity.sequence_counts(table(spark, more)).collect()}
    letters = [c for c in before if min(c.to_bytes(5, "big").strip(b"\0 ")) > ord("f")]
    assert len(letters) > 10 and all(before[c] == after[c] for c in letters)


def test_insult_of_ordinary_words(spark):
    rows = rows_of(1200)
    docs = table(spark, rows)
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    long = "the box and the leaves. " * 40_000
    unseen = [(1, "oh drop dead you", 1), (2, "the box, dead leaves drop", 0), (3, long, 0), (4, long + "Drop dead!", 1), (5, None, 0), (6, "", 0)]
    found = {r.doc.doc_id: r.score for r in toxicity.score_toxicity(table(spark, unseen), ["doc_id"], model).collect()}
    assert {i for i, score in found.items() if score >= toxicity.THRESHOLD} == {1, 4}


def test_long_tables_are_joined_with_the_same_result(spark):
    docs = table(spark, rows_of(200) + [(None, None, 0), (7, "", 0), (7, "new words", 0), (7, "new words", 0)])
    ratios = toxicity.sequence_ratios(toxicity.sequence_counts(docs)).unionByName(toxicity.pair_ratios(docs))
    sent, joined = (sorted(map(repr, toxicity.text_features(docs, ["doc_id", "text"], ratios, n).collect())) for n in (10**9, 0))
    assert len(sent) == 204 and sent == joined
    nothing = ratios.limit(0)
    for n in (10, -1):
        assert {(r.expression, r.whole) for r in toxicity.text_features(docs, [], nothing, n).collect()} == {(0.0, 0.0)}
        assert toxicity.text_features(docs.limit(0), [], ratios, n).count() == 0
