"""Toxicity of texts by two Kneser-Ney models, one of toxic and one of ordinary documents.

Both models predict each byte of a word from the four before it, and both count pairs of
neighbouring words, so that an insult made of ordinary words is found as well. Each class has counts
of its own, kept by exact sequence in a table that grows with the corpus. What a class has rarely or
never seen is smoothed by shorter sequences, whose continuation counts both classes share, so a rare
expression counts for neither side.

A text is compared by two length-normalised log-likelihood ratios: that of its most toxic word or pair
of words, and that of the whole text. A few insults in a long text are no less toxic for its length.
A logistic regression turns both into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from thresher.llm.language_id import held_out
from thresher.llm.shared import read_table, stored
from thresher.llm.text_bytes import SLICE_BYTES, beside_texts, joined, mixed, prefix_sums, runs, span_hash

DISCOUNT = 0.75
#: A pair of words tells something once so many toxic documents hold it.
PAIR_DOCUMENTS = 5
#: A pair is one choice, not one for each byte, so its ratio is divided as that of a word of two bytes.
PAIR_LENGTH = 4
#: A table of up to so many ratios (12 bytes each) is sent to every executor; a longer one is joined.
SENT_RATIOS = 8_000_000
THRESHOLD = 0.7

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: Keys of the ratio table: five-byte sequences as they are, their contexts and pairs of words marked by a bit.
CONTEXT, PAIR = 1 << 40, 1 << 62
FEATURES = ["expression", "whole"]


class ToxicityModel(NamedTuple):
    ratios: DataFrame  # key, ratio: log-likelihood ratio of every known sequence, context and pair of words
    weights: list[float]  # of each feature and the intercept, for the log-odds of a score


class Sequences(NamedTuple):
    codes: np.ndarray  # the last five bytes at each byte, without what stands before the word
    starts: np.ndarray  # of words
    ends: np.ndarray
    first: np.ndarray  # the first word of each text, and the number of words
    pairs: np.ndarray  # key of each pair of neighbouring words
    pair_texts: np.ndarray  # and its text


def sequences(texts: pa.Array) -> Sequences:
    data, offsets = joined(texts, before="\n")
    space = SPACE[data]
    lower = np.where(space, np.uint8(32), LOWER[data])
    data = lower.astype(np.int64)
    code, alive = data.copy(), np.ones(len(data), bool)
    for back in range(1, 5):
        code[back:] += (data[:-back] * alive[back:]) << (8 * back)
        alive[back:] &= ~space[:-back]
        alive[:back] = False
    starts, ends = runs(~space)

    a, b = runs(LETTER[lower])  # pairs look past punctuation
    text = np.searchsorted(offsets, a, side="right") - 1
    words = span_hash(prefix_sums(lower), a, b)
    pairs = (mixed(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(2)).astype(np.int64) | PAIR
    same = text[1:] == text[:-1]
    return Sequences(code, starts, ends, np.searchsorted(starts, offsets), pairs[same], text[1:][same])


def sequence_counts(docs: DataFrame) -> DataFrame:
    """How often each five-byte sequence occurs in toxic and in ordinary rows of ``docs(text, toxic)``."""
    def count(texts: pa.Array, doc: pa.StructArray) -> list:
        toxic = doc.field("toxic").to_numpy(zero_copy_only=False).astype(bool)
        found = []
        for label in (True, False):
            part = texts.filter(pa.array(toxic == label))
            if len(part):
                seen = sequences(part)
                inside = np.zeros(len(seen.codes) + 1, np.int8)
                inside[seen.starts] += 1
                inside[seen.ends] -= 1
                codes, n = np.unique(seen.codes[np.cumsum(inside[:-1]) > 0], return_counts=True)
                found += [{"code": c, "label": label, "n": k} for c, k in zip(codes.tolist(), n.tolist())]
        return [[found] + [[]] * (len(texts) - 1)]

    rows = beside_texts(docs, ["toxic"], "found array<struct<code:long,label:boolean,n:long>>", count).select(F.inline("found"))
    return rows.groupBy("code").agg(F.sum(F.when(F.col("label"), F.col("n")).otherwise(0)).alias("toxic"),
                                    F.sum(F.when(F.col("label"), 0).otherwise(F.col("n"))).alias("ordinary"))


def sequence_ratios(counts: DataFrame) -> DataFrame:
    """``key, ratio`` of every counted sequence, and of its context for sequences that neither class has seen.

    Where neither has, both fall back on the same shorter sequences, so only the shares that they leave to them differ.
    """
    code = F.col("code")
    own = lambda n, total: F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(total), F.lit(1))
    left = lambda kinds, total: F.when(F.col(total) > 0, DISCOUNT * F.col(kinds) / F.col(total)).otherwise(1.0)
    contexts = (counts.groupBy(F.shiftright(code, 8).alias("context"))
                .agg(F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"),
                     F.count_if(F.col("toxic") > 0).alias("kinds_toxic"), F.count_if(F.col("ordinary") > 0).alias("kinds_ordinary"))
                .withColumn("left_toxic", left("kinds_toxic", "all_toxic")).withColumn("left_ordinary", left("kinds_ordinary", "all_ordinary")))

    short = counts.groupBy(code.bitwiseAND(0xFFFFFF).alias("short")).agg(F.count("*").alias("n"))
    short = short.withColumn("two", F.shiftright("short", 8)).withColumn("last", F.col("short").bitwiseAND(255))
    twos = short.groupBy("two").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))  # 65,536 at most
    lasts = short.groupBy("last").agg(F.count("*").alias("before"))  # 256 at most
    every = lasts.agg(F.sum("before").alias("every"))
    single = (F.col("before") + 1) / (F.col("every") + 256)
    shared = (short.join(F.broadcast(twos), "two").join(F.broadcast(lasts), "last").join(F.broadcast(every))
              .select("short", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * single) / F.col("total")).alias("shared")))

    known = (counts.withColumn("context", F.shiftright(code, 8)).withColumn("short", code.bitwiseAND(0xFFFFFF))
             .join(contexts, "context").join(shared, "short"))
    side = lambda c: own(c, f"all_{c}") + F.col(f"left_{c}") * F.col("shared")
    return (known.select(code.alias("key"), F.ln(side("toxic") / side("ordinary")).cast("float").alias("ratio"))
            .unionByName(contexts.select((F.col("context") + CONTEXT).alias("key"),
                                         F.ln(F.col("left_toxic") / F.col("left_ordinary")).cast("float").alias("ratio"))))


def pair_ratios(docs: DataFrame, least: int = PAIR_DOCUMENTS) -> DataFrame:
    """``key, ratio`` of pairs of neighbouring words that ``least`` toxic rows of ``docs(text, toxic)`` hold.

    A pair counts once for each document. Both classes fall back on the same share, that of ``least`` documents
    among all, so a pair needs far more toxic documents than that to stand out.
    """
    def distinct(texts: pa.Array, _) -> list:
        seen = sequences(texts)
        cuts = np.searchsorted(seen.pair_texts, np.arange(len(texts) + 1))
        return [[np.unique(seen.pairs[a:b]) for a, b in zip(cuts, cuts[1:])]]

    def pairs(label: int) -> DataFrame:
        rows = beside_texts(docs.filter((F.col("toxic") == 1) == bool(label)), [], "pairs array<long>", distinct)
        return rows.select(F.explode("pairs").alias("key"))

    toxic = stored(pairs(1).groupBy("key").agg(F.count("*").alias("toxic")).filter(F.col("toxic") >= least))
    # Few pairs are left, and Spark sends them to the ordinary pairs while they are small.
    ordinary = pairs(0).join(toxic.select("key"), "key").groupBy("key").agg(F.count("*").alias("ordinary"))
    sizes = docs.agg(F.count_if(F.col("toxic") == 1).alias("all_toxic"), F.count_if(F.col("toxic") != 1).alias("all_ordinary"))
    both = toxic.join(ordinary, "key", "left").fillna(0, ["ordinary"]).join(F.broadcast(sizes))
    shared = least / (F.col("all_toxic") + F.col("all_ordinary"))
    side = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all_{c}"), F.lit(1)) + shared
    return both.select("key", F.ln(side("toxic") / side("ordinary")).cast("float").alias("ratio"))


def _looked_up(keys: np.ndarray, ratios: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ratios of the wanted keys, 0 for unknown ones, and which are known; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted), np.float32), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return ratios[at] * known, known


def _features(texts: pa.Array, keys: np.ndarray, ratios: np.ndarray) -> list[np.ndarray]:
    seen = sequences(texts)
    codes, place = np.unique(seen.codes, return_inverse=True)
    found, known = _looked_up(keys, ratios, codes)
    found[~known] = _looked_up(keys, ratios, (codes[~known] >> 8) + CONTEXT)[0]
    sums = np.concatenate([[0], np.cumsum(found[place], dtype=np.float64)])
    words, sizes = sums[seen.ends] - sums[seen.starts], seen.ends - seen.starts
    text = np.repeat(np.arange(len(texts)), np.diff(seen.first))
    most = np.zeros(len(texts))
    # Two more bytes for the length keep very short words from standing out.
    np.maximum.at(most, text, words / (sizes + 2))
    np.maximum.at(most, seen.pair_texts, _looked_up(keys, ratios, seen.pairs)[0] / PAIR_LENGTH)
    whole = np.bincount(text, words, len(texts)) / (np.bincount(text, sizes, len(texts)) + 2)
    return [most, np.maximum(whole, 0)]  # ordinary words don't make up for an insult


def text_features(docs: DataFrame, keep: list[str], ratios: DataFrame, sent: int = SENT_RATIOS) -> DataFrame:
    """Both ratios of every row of ``docs(text)``, beside the columns in ``keep`` as a struct ``doc``.

    A table of more than ``sent`` ratios doesn't go to every task: each block of texts gets those of its own
    sequences by a join. The results are the same.
    """
    results = ", ".join(f"{name} double" for name in FEATURES)
    if ratios.count() > sent:
        return _joined_features(docs, keep, ratios, results)
    table = ratios.orderBy("key").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((table["key"].to_numpy(), table["ratio"].to_numpy()))
    return beside_texts(docs, keep, results, lambda texts, _: _features(texts, *shared.value))


def _joined_features(docs: DataFrame, keep: list[str], ratios: DataFrame, results: str) -> DataFrame:
    if not keep:  # files can't hold an empty struct
        docs = docs.select("text")
        return _joined_features(docs, ["text"], ratios, results).withColumn("doc", F.struct())
    source = docs.select(F.monotonically_increasing_id().alias("block"),
                         F.struct(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), "text").alias("row"))
    packed = StructType([StructField("block", LongType()), StructField("rows", ArrayType(source.schema["row"].dataType)),
                         StructField("keys", ArrayType(LongType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            texts = rows.field("text")
            ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.large_binary())]) // (4 * SLICE_BYTES)
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(rows)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    seen = sequences(texts[a:b])
                    codes = np.unique(seen.codes)
                    keys = np.concatenate([codes, np.unique(codes >> 8) + CONTEXT, np.unique(seen.pairs)])
                    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                    yield pa.RecordBatch.from_arrays([batch.column("block")[a:a + 1], one(rows[a:b]), one(pa.array(keys))], packed.names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, known = batch.column("rows")[i].values, batch.column("known")[i].values
                keys, values = (known.field(c).to_numpy() for c in ("key", "ratio")) if known is not None else (np.zeros(0, np.int64), np.zeros(0))
                order = np.argsort(keys)
                found = _features(rows.field("text"), keys[order], values[order])
                yield pa.RecordBatch.from_arrays([rows.field("doc"), *map(pa.array, found)], ["doc", *FEATURES])

    blocks = stored(source.mapInArrow(pack, packed))
    known = (blocks.select("block", F.explode("keys").alias("key")).join(ratios, "key")
             .groupBy("block").agg(F.collect_list(F.struct("key", "ratio")).alias("known")))  # no more than a block's own keys
    schema = StructType([source.schema["row"].dataType["doc"], *StructType.fromDDL(results)])
    return blocks.select("block", "rows").join(known, "block", "left").select("rows", "known").mapInArrow(work, schema)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> list[float]:
    """Weights of a logistic regression, the intercept last. None is negative: toxic words make no text less toxic."""
    if y.all() or not y.any():
        return [0.0] * x.shape[1] + [20.0 * (2 * bool(len(y) and y.all()) - 1)]
    rows = np.column_stack([x, np.ones(len(x))])
    penalty = ridge * np.diag([1.0] * x.shape[1] + [1e-3])
    w = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -500, 500)))
        w += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (y - p) - penalty @ w)
    if (w[:-1] < 0).any():
        kept = w[:-1] >= 0
        *some, start = _logistic(x[:, kept], y, ridge)
        w = np.zeros(len(w))
        w[:-1][kept], w[-1] = some, start
    return w.tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, scale_rows: int = 20000) -> ToxicityModel:
    """Learn from all ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks.

    Four fifths of the rows are counted. The others, about ``scale_rows`` at most, set the scale of
    the scores, as only on unseen texts are ratios like those of texts to be scored. A repeated row
    counts each time; of several labels of one document, the highest holds.
    """
    marks = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = marks.hint("merge")  # labels grow with the corpus, so they are never broadcast
    fifth = F.pmod(F.xxhash64("doc_id"), F.lit(5_000_000))
    share = min(1.0, scale_rows / max(1, marks.count() / 5))
    docs = docs.select("doc_id", "text")
    counted = docs.filter(fifth >= 1_000_000).join(marks, "doc_id").select("text", "toxic")
    ratios = stored(sequence_ratios(stored(sequence_counts(counted))).unionByName(pair_ratios(counted)))
    rest = docs.filter(fifth < int(share * 1_000_000)).join(marks, "doc_id")
    known = text_features(rest, ["toxic"], ratios).select(*FEATURES, "doc.toxic").toArrow()
    return ToxicityModel(ratios, _logistic(np.column_stack([known[c].to_numpy() for c in FEATURES]), known["toxic"].to_numpy() == 1))


def _log_odds(weights: list[float]) -> Column:
    return sum((F.col(name) * w for name, w in zip(FEATURES, weights)), F.lit(weights[-1]))


def score_toxicity(docs: DataFrame, keep: list[str], model: ToxicityModel) -> DataFrame:
    """``score`` from 0 to 1 for every row of ``docs(text)``, beside the columns in ``keep`` as a struct ``doc``.

    Null and empty texts score like a text of ordinary words. If nothing toxic was learned from, all score near 0.
    Repeated rows are scored each time, equally. One text is one piece of work, in arrays of about 60 times its size.
    """
    return text_features(docs, keep, model.ratios).select("doc", (1 / (1 + F.exp(-_log_odds(model.weights)))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs.filter(~held_out("doc_id", 3, 1)), read_table(spark, data_dir, "labels"))
    found = score_toxicity(docs, ["doc_id"], model)
    return found.select("doc.doc_id", held_out("doc.doc_id", 3, 1).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
