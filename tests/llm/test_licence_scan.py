"""Licence notices in documents, with and without changes; the texts are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from thresher.llm import licence_scan as s
from thresher.llm.shared import read_table


@pytest.fixture(scope="module")
def model(spark, sf_dir):
    return s.fit_licences(read_table(spark, sf_dir, "documents"))


def test_notices_in_corpus(spark, sf_dir, model):
    marks = {"mit": "the MIT License", "apache": "the Apache License", "gpl": "GNU General Public License", "cc-by-nc": "CC BY-NC"}
    docs = read_table(spark, sf_dir, "documents")
    found = s.find_licences(docs, ["doc_id", "text"], model).select("doc.text", "licences.family").collect()
    assert len(found) == docs.count()
    for row in found:
        assert set(row.family) == {k for k, v in marks.items() if v in row.text}


def test_changed_notices_and_odd_rows(spark, model):
    texts = {
        1: "Some tool\n\nlicensed under the apache license version 2.0 by its authors\nmore",
        2: "This program is free software: you can redistribute it under the terms of the GNU General Public License",
        3: "His driving license was under the seat.\nThe general public may use the copy.",
        4: None, 5: "", 6: "\n\n", 7: "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(7, texts[7], "x"), (None, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    got = s.find_licences(docs, ["doc_id", "licences"], model).select("doc.doc_id", F.col("licences.family").alias("f"), F.col("licences.paragraph").alias("p")).collect()
    both = (["mit", "cc-by-nc"], [0, 1])
    want = [(1, ["apache"], [2]), (2, ["gpl"], [0]), (3, [], []), (4, [], []), (5, [], []), (6, [], []), (7, *both), (7, *both), (None, *both)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert s.find_licences(docs.limit(0), ["doc_id"], s.fit_licences(docs.limit(0))).count() == 0


def test_wrapped_notices(spark, model):
    """Notices as they stand at the top of source files, wrapped and behind comment signs."""
    gpl = """/* frob.c
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    lgpl = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
    texts = [gpl, lgpl, bsd, "Released under the\nMIT License.", f"Released under the BSD 3-Clause License.\n{bsd}\n\n{gpl}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = s.find_licences(docs, ["doc_id"], model).select("doc.doc_id", "licences.family", "licences.paragraph").collect()
    assert {r.doc_id: list(zip(r.family, r.paragraph)) for r in found} == {
        0: [("gpl", 2)], 1: [("lgpl", 0)], 2: [("bsd", 0)], 3: [("mit", 0)], 4: [("bsd", 0), ("bsd", 1), ("gpl", 7)]}


def test_notice_of_common_words(spark):
    """Made-up corpus in which each word of a short notice is common by itself."""
    common = ["Er fuhr mit dem Rad nach Hause", "The band released a new record", "His driving license was lost", "They sat under the old tree"]
    docs = spark.createDataFrame([(i, f"{common[i % 4]} {i}") for i in range(400)] + [(400, "Released under the MIT License.")], "doc_id long, text string")
    found = s.find_licences(docs, ["doc_id"], s.fit_licences(docs)).filter("size(licences) > 0").select("doc.doc_id", "licences.family").collect()
    assert [tuple(r) for r in found] == [(400, ["mit"])]


def test_notice_in_a_long_log(spark, model):
    """A made-up log of 100,000 lines. If time grew with the square of its lines, this would take far longer."""
    text = "\n".join([*(f"{i} the job was started under load" for i in range(100_000)), "Released under the MIT License."])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    found = s.find_licences(docs, ["doc_id"], model).select("licences.family", "licences.paragraph").collect()
    assert [tuple(r) for r in found] == [(["mit"], [100_000])]
    assert time.monotonic() - start < 300
