"""Ranked search for words: an index whose strata hold documents of equal length normaliser.

Documents of about the same length share one normaliser, so within a stratum a word's share in the
score depends on its number of occurrences alone, and is computed once for each such number. The
postings of a word are sorted by that number in every stratum, so the first one bounds what the word
can add there. The bounds of a query's words order the strata, and a search ends at the first stratum
that can't reach the k-th best score so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window

from thresher.llm.decontamination import Members, words_of
from thresher.llm.shared import read_table, stored
from thresher.llm.text_bytes import beside_texts

#: Query text that is answered in one pass over the documents. More queries take further passes.
BLOCK_BYTES = 16 << 20
#: Postings that one task holds at once.
SEGMENT = 4 << 20
#: Stands for a missing doc_id, which ranks last among equal scores.
NO_ID = np.iinfo(np.int64).max


class Query(NamedTuple):
    """The distinct words of a query, as places in the vocabulary, and how often it holds each."""

    item: object
    terms: np.ndarray
    counts: np.ndarray


def _query_blocks(items: DataFrame) -> Iterator[list]:
    rows, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        rows.append(row)
        size += len(row.text or "")
        if size >= BLOCK_BYTES:
            yield rows
            rows, size = [], 0
    yield rows


def _vocabulary(rows: list) -> tuple[Members, list[Query]]:
    words, first = words_of(pa.array([r.text for r in rows], pa.string()))
    members = Members(words)
    place = np.searchsorted(members.keys, words)
    return members, [Query(r.item_id, *np.unique(place[a:b], return_counts=True)) for r, a, b in zip(rows, first, first[1:]) if b > a]


def word_counts(docs: DataFrame, members: Members) -> DataFrame:
    """``doc_id``, the number of words, and the known words with their occurrences, for every document."""
    known = docs.sparkSession.sparkContext.broadcast(members)

    def count(texts: pa.Array, _) -> list:
        words, first = words_of(texts)
        at = known.value.places(words)
        text = np.searchsorted(first, at, "right") - 1
        size = max(1, len(known.value.keys))
        both, times = np.unique(text * size + np.searchsorted(known.value.keys, words[at]), return_counts=True)
        bound = pa.array(np.searchsorted(both, np.arange(len(texts) + 1) * size), pa.int32())
        return [np.diff(first), *(pa.ListArray.from_arrays(bound, pa.array(x, pa.int32())) for x in (both % size, times))]

    found = beside_texts(docs, ["doc_id"], "n long, terms array<int>, times array<int>", count)
    return found.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "n", "terms", "times")


class Segment:
    """Postings of some documents by word, stratum and falling number of occurrences."""

    def __init__(self, ids: np.ndarray, norm: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray):
        self.ids = ids
        norms, stratum = np.unique(norm, return_inverse=True)
        self.strata, most = len(norms), int(times.max(initial=0)) + 1
        key = (term.astype(np.int64) * self.strata + stratum[doc]) * most + (most - 1 - times)
        order = np.argsort(key)
        key, self.doc = key[order], doc[order]
        runs = np.flatnonzero(np.diff(key, prepend=-1))  # equal word, stratum and number of occurrences
        lists, tf = key[runs] // most, most - 1 - key[runs] % most
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * norms[lists % self.strata])
        self.impact = np.repeat(impact, np.diff(runs, append=len(key)))
        self.stratum = stratum[self.doc]
        heads = np.flatnonzero(np.diff(lists, prepend=-1))
        self.head_term, self.head_stratum = np.divmod(lists[heads], self.strata)
        self.head_impact, self.term = impact[heads], key // (most * self.strata)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, doc_ids) of ``found`` and this segment."""
        bound = np.zeros(self.strata, np.int64)
        for a, b, w in zip(np.searchsorted(self.head_term, terms), np.searchsorted(self.head_term, terms, "right"), weights):
            bound[self.head_stratum[a:b]] += w * self.head_impact[a:b]
        order = np.argsort(-bound)
        lists = [*zip(np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right"), weights)]
        at, step = 0, max(1, self.strata // 16)
        while at < self.strata:
            least = max(1, found[0][k - 1] if len(found[0]) >= k else 1)
            visit = order[at : at + step]
            visit = visit[bound[visit] >= least]
            if not len(visit):
                break
            chosen = np.zeros(self.strata, bool)
            chosen[visit] = True
            scores = np.zeros(len(self.ids), np.int64)
            for a, b, w in lists:
                post = a + np.flatnonzero(chosen[self.stratum[a:b]])
                scores[self.doc[post]] += w * self.impact[post]
            near = np.flatnonzero(scores >= least)
            if len(near) > k:
                near = near[scores[near] >= np.partition(scores[near], len(near) - k)[len(near) - k]]
            score, ids = np.concatenate([found[0], scores[near]]), np.concatenate([found[1], self.ids[near]])
            first = np.lexsort((ids, -score))[:k]
            found = score[first], ids[first]
            at, step = at + step, 2 * step
        return found


def _searched(queries: list[Query], weights: np.ndarray, total: int, words: int, k: int, names: list[str], id_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        held: list[pa.RecordBatch] = []

        def look() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            column = {c: table.column(c).combine_chunks() for c in table.column_names}
            n = column["n"].to_numpy()
            doc = np.repeat(np.arange(len(n)), column["terms"].value_lengths().to_numpy())
            part = Segment(column["doc_id"].fill_null(NO_ID).to_numpy(), 75 + 25 * n * total // words, doc,
                           column["terms"].flatten().to_numpy(), column["times"].flatten().to_numpy())
            for i, q in enumerate(queries):
                best[i] = part.best(q.terms, weights[q.terms] * q.counts, k, best[i])

        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= SEGMENT:
                look()
                held, size = [], 0
        if size:
            look()
        for i, (q, (score, ids)) in enumerate(zip(queries, best)):
            if len(score):
                yield pa.RecordBatch.from_arrays([pa.array([q.item] * len(score), id_type), pa.array(np.full(len(score), i)),
                                                  pa.array(ids, mask=ids == NO_ID), pa.array(score)], names)

    return search


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents of ``docs(doc_id, text)`` that score highest for each of ``items(item_id, text)``.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, lower-cased in ASCII.
    Returns item_id, rank (from 1), doc_id and score for all documents with a score above 0. Equal scores
    rank by doc_id, a missing one last. A repeated item counts once, and two texts under one item_id
    are ranked each on its own. A repeated document ranks as often as it occurs. Null texts have no words.
    """
    spark = docs.sparkSession
    from_type = StructType([StructField("item_id", items.schema["item_id"].dataType), *StructType.fromDDL("query long, doc_id long, score long")])
    out = spark.createDataFrame([], StructType([from_type[0], *StructType.fromDDL("rank int, doc_id long, score long")]))
    for rows in _query_blocks(items):
        members, queries = _vocabulary(rows)
        if not queries:
            continue
        index = stored(word_counts(docs, members))
        total, words = index.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(members.keys), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            df[row[0]] = row[1]
        weights = np.array([int(1000 * math.log((2 * total + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        id_type = spark.createDataFrame([], StructType([from_type[0]])).toArrow().schema.field(0).type
        found = index.filter(F.size("terms") > 0).mapInArrow(_searched(queries, weights, total, words, k, from_type.names, id_type), from_type)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        out = out.unionByName(found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item in their words."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
