"""Near-duplicate texts by shared word shingles: a forest of sorted MinHash signatures.

The signature of a text holds the smallest hashes of its shingles. A tree of the forest is one sorted
order of all signatures, each read from another place on, so similar texts stand side by side: they
share a long prefix. Texts that agree in the first value are a region. A crowded region is cut where
neighbours share the least, so its blocks agree to a greater depth than those of a thin one. Texts whose
signatures look similar within a block are candidates, and whole shingle sets decide on every link.

Candidates that hang together are compared in one group. Where more texts hang together than one task
should hold, those of each block are a group, and the trees connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.components import components
from thresher.llm.shared import join_groups, read_table, stored
from thresher.llm.text_bytes import beside_texts, joined, mixed, prefix_sums, runs, span_hash

#: Values of a signature, and sorted orders of all signatures.
VALUES, TREES = 96, 12
#: Texts that are compared with each other at once.
BLOCK = 512
#: How far the estimate from a signature may lie below the similarity of a pair: over four standard errors.
MARGIN = 0.17
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_FACTORS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeats included, and the n + 1 places where those of each text begin.

    Texts are lower-cased in ASCII and split at ASCII white space; a text of fewer words than a
    shingle is one shingle, and one without words has none.
    """
    data, offsets = joined(texts)
    inside = ~SPACE[data]
    starts, ends = runs(inside)
    first = np.searchsorted(starts, offsets)
    inside[ends] = True  # one separator stays after each word
    plain = data[inside]
    plain = np.where(SPACE[plain], np.uint8(32), LOWER[plain])
    length = ends - starts
    ends = np.cumsum(length + 1) - 1
    starts = ends - length
    words = np.diff(first)
    count = np.where(words, np.maximum(words - size + 1, 1), 0)
    bound = np.concatenate([[0], np.cumsum(count)])
    word = np.arange(bound[-1]) + np.repeat(first[:-1] - bound[:-1], count)
    last = np.minimum(word + size, np.repeat(first[1:], count)) - 1
    return span_hash(prefix_sums(plain), starts[word], ends[last]), bound


def signatures(hashes: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """The smallest shingle hash of each text under each of VALUES orders, one row for each text."""
    out = np.zeros((len(bound) - 1, VALUES), np.uint32)
    some = np.flatnonzero(np.diff(bound))
    if len(some):
        for i, factor in enumerate(_FACTORS):
            out[some, i] = np.minimum.reduceat(hashes * factor, bound[some]).astype(np.uint32)
    return out


def _described(size: int):
    def work(texts: pa.Array, _) -> list:
        hashes, bound = shingle_hashes(texts, size)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bound, bound[1:])]
        return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                [row.tobytes() for row in signatures(hashes, bound)]]

    return work


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature once for every tree: its first value, and all values from there on and round."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, VALUES)
        for tree in range(TREES):
            order = np.roll(values, -tree * (VALUES // TREES), axis=1)
            region = (np.int64(tree) << 32) + order[:, 0]
            yield pa.RecordBatch.from_arrays([pa.array(region), pa.array([r.tobytes() for r in order.astype(np.uint16)], pa.binary()),
                                              batch.column("node")], ["region", "prefix", "node"])


def _blocks(order: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cut a region into blocks where neighbours share the shortest prefix; blocks share one row."""
    while end - start > BLOCK:
        low, high = start + BLOCK // 2, start + BLOCK
        same = order[low:high] == order[low - 1 : high - 1]
        depth = np.where(same.all(axis=1), VALUES, same.argmin(axis=1))
        cut = low + int(depth.argmin())
        yield start, cut
        start = cut - 1
    yield start, end


def _clusters(order: np.ndarray, least: float) -> np.ndarray:
    """For each row, the first row that it reaches over pairs of signatures with ``least`` equal values."""
    lead = np.full(len(order), -1)
    for i in range(len(order)):
        if lead[i] < 0:
            lead[i], front, rest = i, [i], np.flatnonzero(lead < 0)
            rest = rest[rest != i]
            while front and len(rest):
                near = (order[rest] == order[front.pop()]).sum(axis=1) >= least
                lead[rest[near]] = i
                front.extend(rest[near].tolist())
                rest = rest[~near]
    return lead


def _candidates(least: float):
    """Rows (region, lead, node) for each text beside similar ones in a sorted order of signatures."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, order, node = np.zeros(0, np.int64), np.zeros((0, VALUES), np.uint16), np.zeros(0, np.int64)

        def found(upto: int, whole: bool) -> tuple[list, int]:
            """Candidates of the rows before ``upto``, and the row from which on more are to come."""
            cuts = np.flatnonzero(np.diff(region[:upto], prepend=-1, append=-1))
            out, rest = [], upto
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if b == upto and not whole:
                    *full, (rest, _) = _blocks(order, a, b)
                elif b - a > 1:
                    full = [*_blocks(order, a, b)]
                else:
                    continue
                for s, e in full:
                    lead = _clusters(order[s:e], least)
                    many = np.flatnonzero(np.bincount(lead, minlength=e - s)[lead] > 1)
                    out.append(np.stack([region[s + many], node[s + lead[many]], node[s + many]]))
            return out, rest

        def told(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], ["region", "lead", "node"])

        for batch in batches:
            region = np.concatenate([region, batch.column("region").to_numpy()])
            order = np.concatenate([order, np.frombuffer(b"".join(batch.column("prefix").to_pylist()), np.uint16).reshape(-1, VALUES)])
            node = np.concatenate([node, batch.column("node").to_numpy()])
            rows, rest = found(len(region), False)
            region, order, node = region[rest:], order[rest:], node[rest:]
            if rows:
                yield told(rows)
        if len(region) and (rows := found(len(region), True)[0]):
            yield told(rows)

    return look


def set_links(texts: pa.Array, size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all texts that pairs with ``percent`` of their shingles in common connect."""
    hashes, bound = shingle_hashes(texts, size)
    known, at = np.unique(hashes, return_inverse=True)
    both = np.unique(np.repeat(np.arange(len(texts)), np.diff(bound)) * len(known) + at)
    text, at = both // max(1, len(known)), both % max(1, len(known))
    count = np.bincount(text, minlength=len(texts))
    start = np.concatenate([[0], np.cumsum(count)])
    rest = count > 0
    for i in range(len(texts)):
        front = [i] if rest[i] else []
        rest[i] = False
        while front and rest.any():
            one = front.pop()
            mark = np.zeros(len(known), bool)
            mark[at[start[one] : start[one + 1]]] = True
            shared = np.bincount(text[mark[at]], minlength=len(texts))
            near = np.flatnonzero(rest & (100 * shared >= percent * (count[one] + count - shared)))
            rest[near] = False
            front.extend(near.tolist())
            yield from ((one, n) for n in near.tolist())


def _confirmed(size: int, percent: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, texts = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if found := [*set_links(pa.array(texts, pa.large_string()), size, percent)] if len(texts) > 1 else []:
                yield pa.RecordBatch.from_pydict({"a": [nodes[i] for i, _ in found], "b": [nodes[j] for _, j in found]})

        for batch in batches:
            for region, lead, node, text in zip(*(batch.column(c).to_pylist() for c in ("region", "lead", "node", "text"))):
                if (region, lead) != key:
                    yield from links()
                    key, nodes, texts = (region, lead), [], []
                nodes.append(node)
                texts.append(text)
        yield from links()

    return look


def similar_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the nodes of ``sets(node, signature, doc_id, print)`` with similar shingles.

    ``doc_id`` and ``print``, the text's hash, name a row of ``docs`` that holds the set.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees = sets.select("node", "signature").mapInArrow(_orders, "region long, prefix binary, node long")
    ordered = trees.repartitionByRange(parts, "region", "prefix", "node").sortWithinPartitions("region", "prefix", "node")
    near = stored(ordered.mapInArrow(_candidates((percent / 100 - MARGIN) * VALUES), "region long, lead long, node long"))
    together = components(near.select(F.col("lead").alias("a"), F.col("node").alias("b")))
    together = stored(together.union(together.select(F.col("component").alias("node"), "component")).distinct())
    held = together.groupBy("component").agg(F.count("*").alias("size"))
    sized = join_groups(together, held, "component", "size", max(1, together.count()))
    small = sized.filter(F.col("size") <= BLOCK).select(F.lit(-1).cast("long").alias("region"), F.col("component").alias("lead"), "node")
    large = near.join(sized.filter(F.col("size") > BLOCK).select("node"), "node").select("region", "lead", "node")
    groups = small.unionByName(large).join(sets.select("node", "doc_id", "print"), "node")
    rows = docs.select(F.col("doc_id").alias("_id"), "text", F.xxhash64("text").alias("_print"))
    texts = rows.join(groups, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_print") == F.col("print")))
    dealt = texts.select("region", "lead", "node", "text").repartition(parts, "region", "lead").sortWithinPartitions("region", "lead", "node")
    return dealt.mapInArrow(_confirmed(size, percent), "a long, b long").distinct()


def similar_groups(docs: DataFrame, keep: list[str], size: int = 4, percent: int = 80) -> DataFrame:
    """Groups of texts linked by shared shingles, for every row of ``docs(doc_id, text)``.

    Two texts are linked when the shingles that both hold are at least ``percent`` of those that either
    holds; ``size`` words in a row are a shingle, and each counts once. Returns the columns in ``keep``
    as a struct ``doc``, ``n_shingles`` and ``component_id``: the smallest doc_id that can be reached
    over links, the row's own included, or null where all are null. Null texts and those without words
    have no shingles and no links. Repeated rows stay and share a group, and other columns of any name
    may be kept. A pair at the limit is missed with a chance below one in a million in thin regions; a
    pair in a region of thousands of texts is found in fewer trees, and mostly over others as well.
    A text and its hashes are held in memory whole.
    """
    source = docs.withColumn("_print", F.xxhash64("text"))
    described = stored(beside_texts(source, [*dict.fromkeys([*keep, "doc_id", "_print"])],
                                    "n_shingles int, digest binary, signature binary", _described(size)))
    row = F.struct(F.col("doc.doc_id").isNull().alias("none"), F.col("doc.doc_id").alias("doc_id"), F.col("doc._print").alias("print"))
    sets = stored(described.filter("n_shingles > 0").groupBy("digest")
                  .agg(F.count("*").alias("size"), F.min(row).alias("row"), F.first("signature").alias("signature"))
                  .select("digest", F.xxhash64("digest").alias("node"), "size", "row.doc_id", "row.print", "signature"))
    together = stored(components(similar_sets(docs, sets, size, percent)))
    group = sets.select("digest", "node", "size", "doc_id").join(together, "node", "left").withColumn("component", F.coalesce("component", "node"))
    group = stored(group)
    least = group.groupBy("component").agg(F.count("*").alias("sets"), F.min("doc_id").alias("component_id"))
    group = join_groups(group, least, "component", "sets", max(1, group.count())).select("digest", "size", "component_id")
    found = join_groups(described.filter("n_shingles > 0").select("doc", "n_shingles", "digest"), stored(group), "digest", "size", max(1, described.count()))
    alone = described.filter("n_shingles = 0").select("doc", "n_shingles", F.col("doc.doc_id").alias("component_id"))
    return found.select("doc", "n_shingles", "component_id").unionByName(alone)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    found = similar_groups(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc.doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                        (F.col("doc.doc_id") == F.col("component_id")).alias("kept"))
