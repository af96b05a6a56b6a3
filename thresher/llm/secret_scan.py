"""Secrets in texts: all rules in one automaton, one pass over the bytes.

The rules are compiled backwards into one minimal automaton, so that a pass from the end of the
buffer to its start marks every byte where a match of any rule begins. Only from those places does
a rule's own forward automaton read on to the end of its match.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.automaton import Automaton, backwards, parse
from thresher.llm.shared import read_table
from thresher.llm.text_bytes import beside_texts, joined


class Rule(NamedTuple):
    """A secret is ``head`` and then ``body``; a match whose body has under ``least`` characters is dropped."""

    kind: str
    head: str
    body: str
    least: int
    ignore_case: bool = False


#: Hex strings have no head to tell them from words, so their least length is part of the pattern.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}", 24),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abeoprs]-", "[A-Za-z0-9-]+", 20),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:long,end:long>>"


@cache
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, Automaton]]]:
    whole = [parse(r.head + r.body, r.ignore_case) for r in rules]
    heads = [parse(r.head, r.ignore_case) for r in rules]
    every = Automaton([backwards(p) for p in whole], anywhere=True)
    if every.step[:, every.group[ord("\n")]].any():
        raise ValueError("a rule must not match a line feed, which parts the texts")
    return every, [(Automaton([w], anywhere=False), Automaton([h], anywhere=False)) for w, h in zip(whole, heads)]


def spans_in(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """The secrets of each text by start, then rule: leftmost matches of each rule that do not overlap."""
    data, offsets = joined(texts)
    every, single = _compiled(rules)
    marks = every.accepts[every.states(data[::-1])][::-1]
    begins = np.flatnonzero(marks)
    found = []
    for k, (rule, (whole, head)) in enumerate(zip(rules, single)):
        end = 0
        for start in begins[(marks[begins] >> k) & 1 == 1].tolist():
            if start >= end:
                end = whole.longest(data, start)
                if end - head.longest(data, start) >= rule.least:
                    found.append((start, k, end))
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    if found:
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
        found.sort()
        for (start, k, end), i in zip(found, np.searchsorted(offsets, [f[0] for f in found], "right") - 1):
            first = points[offsets[i]]
            out[i].append({"kind": rules[k].kind, "start": int(points[start] - first), "end": int(points[end] - first)})
    return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``secrets``, the kind, start and end (in code points, end exclusive) of every secret.

    Every row of ``docs(doc_id, text)`` gives a row, repeated ones too; a null or empty text has no
    secrets. Other columns are not read.
    """
    found = beside_texts(docs, ["doc_id"], f"secrets {SPANS}", lambda texts, _: [spans_in(texts, rules)])
    return found.select("doc.doc_id", "secrets")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans of the base kinds, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
