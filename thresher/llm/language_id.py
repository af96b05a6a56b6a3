"""Language of texts by a string kernel.

Two texts are as similar as the sets of byte n-grams that they hold (one to three bytes, present or
not, blended into one spectrum) overlap. Similarities to a few hundred landmark texts span the
feature space (the Nyström method), in which ridge regression fits one language against the rest.
A text's similarities to all landmarks are one matrix product of its n-gram bits, and so are its
scores; the two products are multiplied out once after the fit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.shared import read_table
from thresher.llm.text_bytes import beside_texts, joined

#: n-grams are hashed into so many bits.
BITS = 1 << 13
#: Texts scored by one matrix product.
BATCH = 512
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram bits x languages
    bias: np.ndarray


def ngram_bits(texts: pa.Array) -> np.ndarray:
    """Which n-grams of one to three bytes each text holds, as a 0/1 matrix; ASCII letters count in lower case."""
    data, offsets = joined(pc.ascii_lower(texts), before="\n")
    text = np.repeat(np.arange(len(texts), dtype=np.int64) * BITS, np.diff(offsets))
    found = np.zeros(len(texts) * BITS, bool)
    code = data.astype(np.uint32)
    pair = code[:-1] << 8 | code[1:]
    triple = pair[:-1] << 8 | code[2:]
    for n, grams in enumerate((code, pair, triple)):  # a gram of the next text's line feed says nothing
        h = (grams + np.uint32(n << 24)) * np.uint32(2654435761)
        found[text[: len(h)] + (h >> np.uint32(33 - BITS.bit_length()))] = True
    return found.reshape(len(texts), BITS)


def _unit(bits: np.ndarray) -> np.ndarray:
    bits = bits.astype(np.float32)
    return bits / np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))


def fit_languages(docs: DataFrame, rows_each: int = 800, landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Fit on a sample of ``docs(doc_id, text, lang)`` of about ``rows_each`` rows for each language.

    The sample is drawn by a hash of doc_id, so it doesn't depend on the partitioning. Rows without
    a language or text teach nothing.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = F.broadcast(known.groupBy("lang").agg((F.lit(float(rows_each)) / F.count("*")).alias("share")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.join(share, "lang").filter(draw < F.col("share"))
    packed = beside_texts(sample, ["doc_id", "lang"], "bits binary",
                          lambda t, _: [[np.packbits(b).tobytes() for i in range(0, len(t), BATCH) for b in ngram_bits(t[i : i + BATCH])]])
    rows = packed.select("doc.lang", "bits").orderBy(F.xxhash64("doc.doc_id", "bits")).toPandas()
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BITS, 0), np.float32), np.zeros(0))
    x = _unit(np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8)).reshape(len(rows), BITS))
    y = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    place = rows.groupby("lang").cumcount().to_numpy()  # every language gives landmarks in turn
    marks = x[np.argsort(place, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.column_stack([(x @ marks.T) @ root, np.ones(len(x))])
    weight = len(x) / (len(languages) * np.array([(rows["lang"] == v).sum() for v in rows["lang"]]))[:, None]
    fitted = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(features.shape[1]), features.T @ (weight * y))
    return LanguageModel(languages, (marks.T @ (root @ fitted[:-1])).astype(np.float32), fitted[-1])


def predict_languages(docs: DataFrame, keep: list[str], model: LanguageModel) -> DataFrame:
    """The language of every row of ``docs(text)``, beside the columns in ``keep`` as a struct ``doc``.

    ``score`` is from 0 to 1; under 0.5 the text is unlike every learned language. A null text, one
    without a letter, and any text if nothing was learned get the language ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array, _) -> list:
        languages, weights, bias = shared.value
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        margin = np.concatenate([_unit(ngram_bits(texts[i : i + BATCH])) @ weights + bias for i in range(0, len(texts), BATCH)])
        names = np.where(letters, np.array(languages, object)[margin.argmax(axis=1)], UNKNOWN)
        return [names, np.where(letters, np.clip((margin.max(axis=1) + 1) / 2, 0, 1), 0.0)]

    return beside_texts(docs, keep, "lang_pred string, score double", predict)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a row stays out of training: its id's CRC-32 leaves the remainder ``part``, or it has no id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out("doc_id", 4, 2)))
    found = predict_languages(docs, ["doc_id"], model)
    return found.select("doc.doc_id", held_out("doc.doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
