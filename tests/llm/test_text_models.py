"""Language and toxicity models on held-out documents and on odd rows."""

from __future__ import annotations

import os

from tests.conftest import data_root
from thresher.llm import language_id, toxicity
from thresher.llm.shared import read_table


def test_languages_of_unseen_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    found = language_id.document_languages(spark, sf_dir).filter("held_out").join(docs, "doc_id").toPandas()
    assert len(found) > 200
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_language_of_odd_rows(spark):
    some = [(i, f"der die und {i}" if i % 2 else f"the and of {i}", "de" if i % 2 else "en", 1) for i in range(40)]
    docs = spark.createDataFrame([*some, (50, None, "en", 1), (None, "the", None, 1), (51, "", "de", 1), (51, "12 !?", None, 1)], "doc_id long, text string, lang string, score int")
    model = language_id.fit_languages(docs)
    found = language_id.predict_languages(docs, ["doc_id", "text", "score"], model).collect()
    assert len(found) == 44
    assert {r.doc.text: r.lang_pred for r in found if r.doc.doc_id in (None, 2, 3, 50, 51)} == {
        None: "und", "the": "en", "": "und", "12 !?": "und", "the and of 2": "en", "der die und 3": "de"}
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(docs, [], nothing).collect()} == {"und"}


def test_toxicity_of_unseen_documents(spark):
    """Only English documents are tested: in the others, what makes them toxic doesn't show in the text."""
    data_dir = os.path.join(data_root(), "sf0.1")  # smaller tables mark too few toxic documents to learn from
    known = read_table(spark, data_dir, "labels").join(read_table(spark, data_dir, "documents").filter("lang = 'en'"), "doc_id")
    found = toxicity.document_toxicity(spark, data_dir).filter("held_out").join(known, "doc_id").toPandas()
    toxic = found["toxic"] == 1
    assert toxic.sum() > 50
    assert found[toxic]["predicted"].mean() > 0.9
    assert found[~toxic]["predicted"].mean() < 0.02


def test_toxicity_of_odd_rows(spark):
    # Made-up texts: "zork" stands for an insult.
    docs = spark.createDataFrame([(i, "you zork" if i % 4 == 0 else "you there", None) for i in range(200)] + [(None, "zork", None), (900, None, None), (901, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, ["doc_id", "score"], toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scores) == 203
    of = {r.doc.doc_id: r.score for r in scores}
    assert min(of[None], of[4]) >= 0.7 > 0.5 > max(of[900], of[901], of[1])
    clean = toxicity.fit_toxicity(docs, labels.filter("toxic = 0"))
    assert max(r.score for r in toxicity.score_toxicity(docs, [], clean).collect()) < 0.1
    assert toxicity.score_toxicity(docs.limit(0), [], toxicity.fit_toxicity(docs.limit(0), labels.limit(0))).count() == 0
