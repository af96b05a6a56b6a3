"""Exact copies against SQL, and with many small filters."""

from __future__ import annotations

import random

from tests.conftest import assert_same, duck_for
from thresher.llm import exact_dedup as d


def test_same_as_sql(spark, sf_dir):
    con = duck_for(sf_dir)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf_dir}/documents.parquet')")
    assert_same(d.exact_duplicates(spark, sf_dir), con, d.EXACT_DUPLICATES_SQL)


def odd_rows():
    rng = random.Random(1)
    rows = [(i, rng.choice(["a b", "ab ", "a\tb\n", "c", "", None, " ", f"own {i}"]), "x") for i in range(400)]
    return rows + [(7, "same id", "x"), (7, "same  id", "x"), (7, "same  id", "y"), (None, "c", None), (None, "same id", None)]


def expected_keep(rows):
    groups = {}
    for doc_id, text, _ in rows:
        key = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id or 0))
    return {k: (None if min(v)[1] else min(v)[2], len(v)) for k, v in groups.items()}


def test_slices_nulls_and_repeated_rows(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    want = sorted(expected_keep(rows).values(), key=repr)
    for slice_rows in (1 << 20, 90):
        got = d.duplicate_groups(docs, slice_rows).collect()
        assert len(got) == len(rows)
        assert sorted(((r.keep_id, r.group_size) for r in got if r.kept), key=repr) == want
        kept = d.without_copies(docs, slice_rows)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted((k for k, _ in want), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert d.duplicate_groups(docs).count() == 0 == d.without_copies(docs).count()
