"""Licence notices in texts: a paragraph classifier, confirmed by comparison with known notices.

Notices stand on one line or are wrapped over several, so every line is a passage, and so are
neighbouring lines joined together as far as a notice can reach. A passage is a sparse vector of the
words and word pairs that it holds. A logistic regression, trained on windows of known notices and on ordinary passages of the corpus,
names its licence family or none. How likely a family must be is calibrated on ordinary passages
that the fit didn't see. A named family stands only if the passage also holds most of one of the
family's notices. Everything runs as DataFrame expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.shared import read_table, stored

#: Notices by licence family, as they stand in files and on pages.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "Released under the GPL v2 or later."),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl", "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License"),
    ("agpl", "Licensed under the GNU Affero General Public License, version 3."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc0", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)
#: No notice has more words.
LONGEST = max(len(re.findall("[a-z0-9]+", notice.lower())) for _, notice in NOTICES)
NONE = "none"
FEATURES = 1 << 14
#: Passages of the corpus that teach and calibrate what is no notice.
ORDINARY_ROWS = 6000
#: Share of a notice's words and word pairs that confirms its family.
CONFIRMED = 0.6


class LicenceModel(NamedTuple):
    families: list[str]
    words: list[str]  # a passage without any of these is no notice
    classifier: LogisticRegressionModel
    least: float  # probability


def words_in(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def grams(words: Column) -> Column:
    """The distinct words and word pairs."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _lines(text: str) -> Column:
    """The lines that hold words, with their numbers."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), words_in(line).alias("words")))
    return F.filter(lines, lambda x: F.size(x.words) > 0)


def _last(words: Column) -> Column:
    return F.slice(words, F.greatest(F.lit(1), F.size(words) - LONGEST + 1), LONGEST)


def _passages(lines: Column, worth: Callable[[Column], Column]) -> Column:
    """Passages whose words are ``worth`` it: each line, and each joined to the next ones.

    ``lines`` must be a column, not an expression, as it is read for every line. Joining goes on until
    the lines in between are longer than any notice; of the two outer lines, only the words nearest to the others count.
    """
    def reach(i: Column) -> Column:
        step = lambda s, x: F.when(s.words < LONGEST, F.struct((s.words + F.size(x.words)).alias("words"), (s.lines + 1).alias("lines"))).otherwise(s)
        return F.aggregate(F.slice(lines, i + 2, LONGEST), F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), step, lambda s: s.lines)

    def passage(x: Column, i: Column, more: Column) -> Column:
        wrapped = F.concat(_last(x.words), F.flatten(F.slice(lines, i + 2, F.greatest(more - 1, F.lit(0)))["words"]), F.slice(lines[i + more].words, 1, LONGEST))
        return F.struct(x["at"].alias("first"), lines[i + more]["at"].alias("last"), F.when(more == 0, x.words).otherwise(wrapped).alias("words"))

    return F.flatten(F.transform(lines, lambda x, i: F.filter(
        F.transform(F.sequence(F.lit(0), reach(i)), lambda more: passage(x, i, more)), lambda p: worth(p.words))))


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(NOTICES), "family string, notice string").select("family", words_in(F.col("notice")).alias("words"))


def _likeness(notices: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each row with ``grams``, the greatest share of a notice (of ``family``, if ``keys`` says so) that it holds."""
    known = F.broadcast(notices.select(*keys, grams(F.col("words")).alias("known")).groupBy(*keys).agg(F.collect_list("known").alias("known")))
    share = lambda k: F.size(F.array_intersect("grams", k)) / F.size(k)
    joined = rows.join(known, keys) if keys else rows.crossJoin(known)  # one row if there are no keys
    return joined.withColumn("likeness", F.array_max(F.transform("known", share))).drop("known")


def _features(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)


def telling_words(seen: dict[str, int]) -> list[str]:
    """Words of which every passage that can be confirmed holds one, the rarest by the counts in ``seen``.

    A word that is missing from a notice takes at least one word pair with it. So no more than a certain
    number of words can be missing, and one of any larger set of the notice's words is always there.
    """
    told = set()
    for _, notice in NOTICES:
        words = re.findall("[a-z0-9]+", notice.lower())
        missing = int((1 - CONFIRMED) * len({*words, *zip(words, words[1:])}) / 2 + 1e-9)
        told.update(sorted(set(words), key=lambda w: (seen.get(w, 0), w))[: missing + 1])
    return sorted(told)


def fit_licences(docs: DataFrame, ordinary_rows: int = ORDINARY_ROWS) -> LicenceModel:
    """Fit on the known notices and on about ``ordinary_rows`` passages of ``docs(doc_id, text)``.

    The passages are drawn by a hash, each from another document, and those that hold half of a notice,
    by themselves or with the words around them, are left out. Without any documents the notices alone teach.
    """
    spark, notices = docs.sparkSession, _notices(docs.sparkSession)
    families = sorted({f for f, _ in NOTICES})
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = docs.filter(draw < min(1.0, ordinary_rows / max(1, docs.count()))).groupBy("doc_id").agg(F.min("text").alias("text")).select("text", _lines("text").alias("lines"))
    drawn = drawn.filter(F.size("lines") > 0).withColumn("passages", _passages(F.col("lines"), lambda words: F.lit(True)))
    drawn = drawn.select("lines", F.col("passages")[F.pmod(F.xxhash64("text", F.lit("passage")), F.size("passages")).cast("int")].alias("drawn"))
    before = F.flatten(F.filter("lines", lambda x: x["at"] < F.col("drawn.first")).words)
    after = F.flatten(F.filter("lines", lambda x: x["at"] > F.col("drawn.last")).words)
    drawn = drawn.select("drawn.words", grams(F.concat(_last(before), "drawn.words", F.slice(after, 1, LONGEST))).alias("grams"))
    drawn = _likeness(notices, drawn, []).filter("likeness < 0.5").withColumn("grams", grams(F.col("words")))
    ordinary = stored(drawn.withColumn("seen", F.pmod(F.xxhash64("words"), F.lit(2)) == 0))

    total = ordinary.count()
    seen = ordinary.select(F.explode(F.array_distinct("words")).alias("word")).join(F.broadcast(notices.select(F.explode("words").alias("word")).distinct()), "word")
    words = telling_words({r.word: r["count"] for r in seen.groupBy("word").count().collect()})

    # Windows of a notice stand for notices that are cut, changed or continued.
    size = F.greatest(F.lit(4), F.ceil(F.size("words") * 0.7)).cast("int")
    windows = notices.select("family", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))).alias("at"), size.alias("size"))
    taught = windows.select("family", F.slice("words", F.col("at"), F.col("size")).alias("words")).union(notices)
    labels = F.create_map(*[F.lit(x) for i, f in enumerate(families) for x in (f, float(i + 1))])
    taught = taught.select(labels[F.col("family")].alias("label"), grams(F.col("words")).alias("grams"), F.lit(1.0).alias("weight"))
    nothing = spark.range(1).select(F.lit(0.0).alias("label"), F.lit([]).cast("array<string>").alias("grams"), F.lit(1.0).alias("weight"))
    plain = ordinary.filter("seen").select(F.lit(0.0).alias("label"), "grams", F.lit(min(1.0, 400 / max(1, total))).alias("weight"))
    rows = stored(taught.union(nothing).union(plain))
    classifier = LogisticRegression(maxIter=40, regParam=1e-3, weightCol="weight", family="multinomial").fit(_features(rows))

    unseen = classifier.transform(_features(ordinary.filter("NOT seen")))
    worst = unseen.select((1 - vector_to_array("probability")[0]).alias("p")).agg(F.percentile_approx("p", 0.999)).first()[0]
    return LicenceModel(families, words, classifier, max(0.5, worst or 0.0))


def _apart(ends: Column) -> Column:
    """Notices of one family that share no line, from passages in the order of their ends, short ones first."""
    none = F.filter(F.transform(ends, lambda x: x.notice), lambda x: F.lit(False))
    take = lambda s, x: F.when(x.notice.paragraph > s.last, F.struct(x["last"].alias("last"), F.concat(s.notices, F.array(x.notice)).alias("notices"))).otherwise(s)
    return F.aggregate(ends, F.struct(F.lit(-1).alias("last"), none.alias("notices")), take, lambda s: s.notices)


def find_licences(docs: DataFrame, keep: list[str], model: LicenceModel) -> DataFrame:
    """Licence notices in every row of ``docs(text)``, beside the columns in ``keep`` as a struct ``doc``.

    ``licences`` lists for each notice the number of the line where it begins (``paragraph``, from 0), the
    family, its probability, and the share of a known notice that the passage holds, in order of the
    text. Null and empty texts have none; repeated rows each give a row.
    """
    known = F.lit(model.words)
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), _lines("text").alias("lines"))
    found = F.when(F.exists("lines", lambda x: F.arrays_overlap(x.words, known)), _passages(F.col("lines"), lambda words: F.arrays_overlap(words, known)))
    marked = stored(split.select("doc", F.monotonically_increasing_id().alias("row"), F.coalesce(found, F.lit([])).alias("passages")))
    rows = marked.select("row", F.inline("passages")).withColumn("grams", grams(F.col("words")))
    scored = model.classifier.transform(_features(rows)).withColumn("p", vector_to_array("probability"))
    named = scored.filter("prediction > 0").select(
        "row", "first", "last", "grams", F.lit(model.families)[(F.col("prediction") - 1).cast("int")].alias("family"),
        F.col("p")[F.col("prediction").cast("int")].alias("probability"), (1 - F.col("p")[0]).alias("any"))
    sure = _likeness(_notices(docs.sparkSession), named.filter(F.col("any") >= model.least), ["family"]).filter(F.col("likeness") >= CONFIRMED)
    notice = F.struct(F.col("first").alias("paragraph"), "family", "probability", "likeness")
    ends = sure.groupBy("row", "family").agg(F.sort_array(F.collect_list(F.struct("last", (-F.col("first")).alias("back"), notice.alias("notice")))).alias("ends"))
    found = ends.select("row", F.explode(_apart(F.col("ends"))).alias("notice")).groupBy("row").agg(F.sort_array(F.collect_list("notice")).alias("licences"))
    return marked.join(found, "row", "left").select("doc", F.coalesce("licences", F.lit([])).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families and notices of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_licences(docs, ["doc_id"], fit_licences(docs))
    return found.select("doc.doc_id", F.size("licences").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")
