"""Each stage keeps clean documents and does its own work; the whole run ends in decodable pieces."""

from __future__ import annotations

import corpus_pipeline
from thresher.llm import piece_encoding
from thresher.llm.shared import read_table


def test_whole_run(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    left, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), stage(spark, left, sf_dir).cache()
        assert left.columns == columns
        assert 0.5 * before < left.count() <= before, name
        assert left.select("doc_id").distinct().count() == left.count()
    found = corpus_pipeline.run(spark, sf_dir)
    said = piece_encoding.decode(found, piece_encoding.read_model()).select("doc_id", "text")
    assert said.exceptAll(left.select("doc_id", "text")).isEmpty()
    assert said.count() == left.count()


def test_odd_rows(spark, sf_dir):
    rows = [(1, None, None, None, None), (None, "only words here", "en", "s", 5), (2, "", "de", None, 0), (3, "only words here", "en", "s", 5), (3, "only words here", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table, ids in ((docs, [3]), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, sf_dir)
        assert [r.doc_id for r in table.collect()] == ids


def test_missing_languages_are_predicted(spark):
    rows = [(i, f"der die und {i}" if i % 2 else f"the and of {i}", None if i < 4 else "de" if i % 2 else "en", 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int")
    found = corpus_pipeline.with_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {i: "de" if i % 2 else "en" for i in range(60)}


def test_languages_unknown(spark):
    rows = [(1, "only words here", None), (2, "noch ein Text", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.with_language(spark, docs, "").collect()) == [1, 2]
