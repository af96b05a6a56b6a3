"""Benchmark passages inside documents: a prefix-filtered set join over windows of words.

A window of an item occurs in a document only if all its shingles do, so it is enough to look for
one of them, and the rarest in the corpus brings the fewest candidates. Where a document holds that
shingle, its place fixes where the window would begin; windows that would reach over an end of the
document fall away, and the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.shared import read_table, stored
from thresher.llm.text_bytes import beside_texts, joined, mixed, prefix_sums, runs, span_hash

#: Consecutive words of an item that count as copied.
WINDOW = 10
#: Words in a shingle; windows of fewer words are one shingle.
SHINGLE = 3
#: Item text that is indexed and broadcast at once. More items take further passes over the documents.
BLOCK_BYTES = 32 << 20
#: Candidates that are compared at once.
CANDIDATES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the n + 1 places where the words of each text begin."""
    data, offsets = joined(texts)
    data = LOWER[data]
    starts, ends = runs(WORD[data])
    return span_hash(prefix_sums(data), starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` words in a row."""
    count = max(0, len(words) - size + 1)
    h = words[:count]
    for i in range(1, size):
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count])
    return h


class Part(NamedTuple):
    """Windows of one length: their words, their items, and the shingle by which each is found."""

    length: int
    words: np.ndarray  # a row for each distinct window
    items: list[list[str]]
    keys: np.ndarray  # sorted
    window: np.ndarray  # of each key
    offset: np.ndarray  # of the key in its window


class Members:
    """A sorted set of hashes with a bit table before it, as few words of a text are in it."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << max(16, int(8 * len(self.keys)).bit_length()), bool)
        self.table[self.keys & np.uint64(len(self.table) - 1)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` holds members."""
        at = np.flatnonzero(self.table[hashes & np.uint64(len(self.table) - 1)])
        if not len(at):
            return at
        near = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        return at[self.keys[near] == hashes[at]]


def _blocks(items: DataFrame) -> Iterator[list]:
    rows, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        rows.append(row)
        size += len(row.text or "")
        if size >= BLOCK_BYTES:
            yield rows
            rows, size = [], 0
    yield rows


def _windows(rows: list, window: int) -> dict[int, tuple[np.ndarray, list[list[str]]]]:
    """For each length of a window, the distinct windows and their items."""
    words, first = words_of(pa.array([r.text for r in rows], pa.string()))
    found: dict[int, dict[bytes, set]] = {}
    for row, a, b in zip(rows, first, first[1:]):
        length = min(window, b - a)
        for s in range(a, b - length + 1) if length else ():
            found.setdefault(int(length), {}).setdefault(words[s : s + length].tobytes(), set()).add(row.item_id)
    return {n: (np.frombuffer(b"".join(w), np.uint64).reshape(-1, n), [sorted(i - {None}) for i in w.values()])
            for n, w in found.items()}


def shingle_counts(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """How often each wanted shingle occurs in all documents, by size: sorted hashes and counts."""
    members = {size: Members(keys) for size, keys in wanted.items()}

    def count(texts: pa.Array, _) -> list:
        words, _ = words_of(texts)
        out = []
        for size, m in members.items():
            h = shingles(words, size)
            out += [{"size": size, "h": int(k), "n": int(n)} for k, n in zip(*np.unique(h[m.places(h)].view(np.int64), return_counts=True))]
        return [[out] + [[]] * (len(texts) - 1)]

    rows = (beside_texts(docs, [], "found array<struct<size:int,h:long,n:long>>", count)
            .select(F.inline("found")).groupBy("size", "h").agg(F.sum("n").alias("n")).toPandas())
    out = {}
    for size, m in members.items():
        own = rows[rows["size"] == size]
        counts = np.zeros(len(m.keys), np.int64)
        counts[np.searchsorted(m.keys, own["h"].to_numpy(np.int64).view(np.uint64))] = own["n"]
        out[size] = m.keys, counts
    return out


def _index(docs: DataFrame, rows: list, window: int) -> list[Part]:
    windows = _windows(rows, window)
    own = {n: np.stack([shingles(row, min(SHINGLE, n)) for row in w]) for n, (w, _) in windows.items()}
    wanted: dict[int, np.ndarray] = {}
    for n, h in own.items():
        size = min(SHINGLE, n)
        wanted[size] = np.union1d(wanted.get(size, h[:0].ravel()), h)
    counts = shingle_counts(docs, wanted) if wanted else {}
    parts = []
    for n, h in own.items():
        keys, count = counts[min(SHINGLE, n)]
        rarest = count[np.searchsorted(keys, h)].argmin(axis=1)
        key = h[np.arange(len(h)), rarest]
        order = np.argsort(key, kind="stable")
        parts.append(Part(n, *windows[n], key[order], order, rarest[order]))
    return parts


def _matches(words: np.ndarray, first: np.ndarray, part: Part, members: Members) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words in the texts, and numbers, of the windows that occur."""
    h = shingles(words, min(SHINGLE, part.length))
    place = members.places(h)
    low, high = np.searchsorted(part.keys, h[place]), np.searchsorted(part.keys, h[place], "right")
    bound = np.cumsum(high - low)
    for cut in range(0, int(bound[-1]) if len(bound) else 0, CANDIDATES):  # candidate j belongs to place i
        j = np.arange(cut, min(cut + CANDIDATES, bound[-1]))
        i = np.searchsorted(bound, j, "right")
        entry = high[i] - (bound[i] - j)
        start, which = place[i] - part.offset[entry], part.window[entry]
        text = np.searchsorted(first, place[i], "right") - 1
        fits = (start >= first[text]) & (start + part.length <= first[text + 1])
        start, which = start[fits], which[fits]
        for w in range(part.length):
            same = words[start + w] == part.words[which, w]
            start, which = start[same], which[same]
        yield start, which


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Occurrences of ``items(item_id, text)`` in ``docs(text)``.

    Returns for each row of ``docs`` the columns in ``keep`` as a struct ``doc``, the number of its
    words, that of words inside any occurring window, ``hits`` (a bit for each word, set for those)
    and ``item_ids`` (as strings, sorted, without repeats). An item of fewer words than a window is one window; an item
    without words never occurs. Null texts have no words. Hits of an item with a null id count, but
    the null is not listed. Without items nothing is hit.
    """
    several = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) >= BLOCK_BYTES
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), "text",
                        F.lit(b"").alias("hits"), F.lit([]).cast("array<string>").alias("item_ids"))
    for rows in _blocks(items):
        parts = docs.sparkSession.sparkContext.broadcast([(p, Members(p.keys)) for p in _index(docs, rows, window)])

        def search(texts: pa.Array, earlier: pa.StructArray, parts=parts) -> list:
            words, first = words_of(texts)
            edges = np.zeros(len(words) + 1, np.int64)
            ids = [set(x) for x in earlier.field("item_ids").to_pylist()]
            for part, members in parts.value:
                for start, which in _matches(words, first, part, members):
                    edges += np.bincount(start, minlength=len(edges)) - np.bincount(start + part.length, minlength=len(edges))
                    text = np.searchsorted(first, start, "right") - 1
                    for t, w in np.unique(np.column_stack([text, which]), axis=0).tolist():
                        ids[t].update(part.items[w])
            hit = np.cumsum(edges[:-1]) > 0
            bits = [np.packbits(hit[a:b]) for a, b in zip(first, first[1:])]
            for b, old in zip(bits, earlier.field("hits").to_pylist()):
                b |= np.frombuffer(old or bytes(len(b)), np.uint8)
            return [np.diff(first), [int(np.bitwise_count(b).sum()) for b in bits], [b.tobytes() for b in bits], [sorted(i) for i in ids]]

        found = beside_texts(found, ["doc", "hits", "item_ids", *["text"] * several],
                             "n_words long, n_hit long, hits binary, item_ids array<string>", search)
        found = found.select("doc.doc", *["doc.text"] * several, "n_words", "n_hit", "hits", "item_ids")
        if several:  # the next items add to what these have found
            found = stored(found)
    return found.drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
