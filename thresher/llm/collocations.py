"""Phrases whose words belong together, mined from a sample and counted exactly in all texts.

A phrase can be frequent only if the phrases within it are. So a sample first proposes frequent phrases, and
a pass over all texts counts those and their negative border: every phrase that is not proposed itself,
but whose two parts of one word less are. Where a phrase of the border turns out frequent, longer
phrases with it have not been counted yet; further passes count just these, until none is left.

These passes count hashes, and know proposed phrases by bits in a table of bounded size. Where two phrases
share a hash or a bit, some more are counted than needed. A last pass counts the phrases found by their
text, so counts and results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.llm.shared import read_table, stored
from thresher.llm.text_bytes import joined, mixed, prefix_sums, runs, span_hash

#: Bits that tell proposed phrases, at most, and bits for each phrase; tasks hold two tables of up to 32 MiB.
CELLS, CELLS_EACH = 1 << 28, 16
#: Text that is worked on at once.
SLICE_BYTES = 1 << 20
#: Share of the texts in the sample, and how far the bound on counts is lowered there.
SAMPLE, LOWERED = 1 / 8, 0.8
#: Parts of a language that are ranked before its best phrases meet.
PARTS = 64
BITMAP = 1 << 15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STOP = np.zeros(256, bool)
STOP[[*b".,;:!?\n\x0b\x0c\r"]] = True
BLANK = np.zeros(256, bool)
BLANK[[32, 9]] = True


def _is_known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of UTF-8 bytes as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


class Words(NamedTuple):
    """The words of some texts, one space after each: where they stand, and their piece, language and hash."""

    plain: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    langs: pa.Array
    h: np.ndarray

    def longer(self, h: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words, from those of one word less."""
        return mixed(h[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.h[size - 1 :])

    def whole(self, size: int) -> np.ndarray:
        """Whether the phrases of ``size`` words lie within a piece."""
        return self.piece[size - 1 :] == self.piece[: len(self.piece) - size + 1]


def _words(langs: pa.Array, texts: pa.Array) -> Words:
    data, offsets = joined(texts)
    data = LOWER[data]
    inside = ~(STOP[data] | BLANK[data])
    starts, ends = runs(inside)
    named = langs.dictionary_encode()
    lang = np.repeat(named.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets)))
    own = np.array([xxhash.xxh64_intdigest(name) for name in named.dictionary.to_pylist()], np.uint64)
    piece = np.cumsum(STOP[data], dtype=np.int32)[starts]
    inside[ends] = True  # one separator stays after each word
    plain = data[inside]
    plain = np.where(BLANK[plain], np.uint8(32), plain)
    length = ends - starts
    ends = np.cumsum(length + 1) - 1
    starts = ends - length
    return Words(plain, starts, ends, piece, lang, named.dictionary, mixed(span_hash(prefix_sums(plain), starts, ends) ^ own[lang]))


def _proposed(words: Words, longest: int, known: np.ndarray, earlier: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Hashes of the phrases to count, with their sizes and how often these texts hold them."""
    h = words.h
    for size in range(1, min(longest, len(h)) + 1):
        if size > 1:
            parts = _is_known(known, h)
            count = parts[:-1] & parts[1:] & words.whole(size)
            if earlier is not None:
                parts = _is_known(earlier, h)
                count &= ~(parts[:-1] & parts[1:])
            h = words.longer(h, size)
            if not count.any():
                continue
            keys, n = np.unique(h[count], return_counts=True)
        elif earlier is None:  # the first pass counts all words
            keys, n = np.unique(h, return_counts=True)
        else:
            continue
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size, np.int32)), pa.array(n)], ["h", "size", "n"])


def _spelled(words: Words, longest: int, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The known phrases of these texts as (lang, size, phrase, n); the phrase of size 0 counts all words."""

    def told(size: int, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        text = _spans(words.plain, words.starts[at], words.ends[at + size - 1]) if size else pa.array([""] * len(at))
        return pa.RecordBatch.from_arrays([words.langs.take(pa.array(words.lang[at])), pa.array(np.full(len(at), size, np.int32)), text, pa.array(n)],
                                          ["lang", "size", "phrase", "n"])

    _, first, n = np.unique(words.lang, return_index=True, return_counts=True)
    yield told(0, first, n)
    h = words.h
    for size in range(1, min(longest, len(h)) + 1):
        h = words.longer(h, size) if size > 1 else h
        at = np.flatnonzero(_is_known(known, h) & words.whole(size))
        if len(at):
            _, first, n = np.unique(h[at], return_index=True, return_counts=True)
            yield told(size, at[first], n)


def _over_texts(docs: DataFrame, work: Callable[..., Iterator[pa.RecordBatch]], longest: int, bits: Broadcast, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                words = _words(batch.column("lang")[a:b], batch.column("text")[a:b])
                if len(words.h):
                    yield from work(words, longest, *bits.value)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(run, schema)


def _with_bits(known: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """``known`` with the bits of all ``phrases(h)``; Spark builds them in blocks, so their size is bounded."""
    cell = F.col("h").bitwiseAND(len(known) * 8 - 1) + 1
    blocks = (phrases.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    out = known.copy()
    for row in blocks.toLocalIterator():
        start = (row.block - 1) * BITMAP // 8
        part = out[start : start + BITMAP // 8]
        part |= np.frombuffer(row.bits, np.uint8)[: len(part)]
    return out


def _table(phrases: int, cells: int) -> np.ndarray:
    """An empty table of bits for so many phrases."""
    return np.zeros(min(cells, max(64, 1 << (CELLS_EACH * phrases).bit_length())) // 8, np.uint8)


def frequent_hashes(docs: DataFrame, least: int, longest: int, known: np.ndarray, cells: int) -> DataFrame:
    """Hashes (h, size, n) of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    ``known`` holds the bits of phrases that are proposed as frequent.
    """
    earlier, found = None, None
    while True:
        bits = docs.sparkSession.sparkContext.broadcast((known, earlier))
        counts = _over_texts(docs, _proposed, longest, bits, "h long, size int, n long").groupBy("h").agg(F.max("size").alias("size"), F.sum("n").alias("n"))
        counted = stored(counts.filter(F.col("n") >= least))
        bits.destroy()
        found = counted if found is None else found.unionByName(counted)
        parts = counted.filter(F.col("size") < longest)
        if not known.any():  # an empty table says the same at any size
            known = _table(parts.count(), cells)
        now = _with_bits(known, parts)
        if (now == known).all():
            return found
        earlier, known = known, now


def frequent_phrases(docs: DataFrame, least: int, longest: int, cells: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language: (lang, size, phrase, n).

    A row of size 0 holds the number of all words of a language.
    """
    sample = stored(docs.select("lang", "text").sample(SAMPLE, seed=11))
    proposed = frequent_hashes(sample, max(2, int(least * SAMPLE * LOWERED)), longest, _table(0, cells), cells).filter(F.col("size") < longest)
    found = frequent_hashes(docs, least, longest, _with_bits(_table(proposed.count(), cells), proposed), cells)
    bits = docs.sparkSession.sparkContext.broadcast((_with_bits(_table(found.count(), cells), found),))
    spelled = _over_texts(docs, _spelled, longest, bits, "lang string, size int, phrase string, n long")
    counts = stored(spelled.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0)))
    bits.destroy()
    return counts


def _cut(words: str, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, best: int = 2000, least: int = 30, longest: int = 4, covered: int = 80, cells: int = CELLS) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language of ``docs(lang, text)``.

    Texts are lower-cased in ASCII, cut into pieces at punctuation and line ends, and those into words at
    blanks. A phrase that occurs a >= ``least`` times is cut in two where its parts, which occur l and r
    times, bind least; its score is 2,000,000 a / (l + r), rounded down. Phrases that a longer one holds in
    ``covered`` percent of their occurrences or more are left out. Returns lang, rank, phrase, a, l, r,
    n (all words of the language) and score; equal scores rank by a, then by the phrase. ``cells`` is the
    highest number of bits that tell proposed phrases, a power of two.

    A null lang is the language ``und``; null texts have no words; repeated rows count again; an empty table
    gives no rows. Other columns are not read. A text is worked on whole, in arrays many times its size.
    """
    found = frequent_phrases(docs, least, longest, cells)
    of = found.filter("size > 0").select("lang", "phrase", "n")
    phrases = found.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _cut("words", F.lit(1), F.col("k")).alias("left"), _cut("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = (cuts.join(of.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(of.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    places = F.expr(f"""flatten(transform(sequence(2, {longest}), m -> transform(
        filter(sequence(1, {longest}), s -> m < size AND s + m - 1 <= size), s -> array_join(slice(words, s, m), ' '))))""")
    longer = phrases.select("lang", F.explode(places).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = weakest.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(PARTS))
    ranked = (left.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("place") <= best)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best))
    words = found.filter("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that belong together most closely in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
