"""Near-duplicate texts: SimHash fingerprints that differ in a few bits, and the groups they link.

A fingerprint becomes a point: the bit counts of its 32 two-bit segments. The Manhattan distance of
two points is never more than the number of bits in which the fingerprints differ, so points farther
apart than the allowed bits need no further look. The points are joined on grids: the segments are
dealt into groups, and as each allowed bit can change one group only, linked points share all
coordinates of some ``groups - bits`` groups. Each choice of groups is a grid, and points are compared
where they share a cell. Cells that hold too many points for one look are joined again on finer
grids, so no cell is cut short. What the lower bound lets through is verified on the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.components import components
from thresher.llm.shared import join_groups, read_table, stored
from thresher.llm.text_bytes import beside_texts, joined, runs

SEED = 42
#: Segments of a fingerprint, and the group counts of successively finer grids.
SEGMENTS = 32
GROUPS = (6, 9, 13)
#: Points that one cell may hold before its points move on to the next finer grid.
CELL_POINTS = 5000
#: Stands for the smallest doc_id where all are null; below it are real ids.
NO_ID = 1 << 62
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Texts are lower-cased in ASCII and split at ASCII white space; a text of fewer words than a
    shingle is one shingle, and one without words has fingerprint 0. Repeated shingles count again.
    """
    data, offsets = joined(texts)
    inside = ~SPACE[data]
    starts, ends = runs(inside)
    first = np.searchsorted(starts, offsets)
    inside[ends] = True  # one separator stays after each word; the last text ends in one too
    plain = np.where(SPACE[data[inside]], np.uint8(32), LOWER[data[inside]]).tobytes()
    size = ends - starts
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    words = np.diff(first)
    count = np.where(words, np.maximum(words - shingle + 1, 1), 0)
    bound = np.concatenate([[0], np.cumsum(count)])
    word = np.arange(bound[-1]) + np.repeat(first[:-1] - bound[:-1], count)
    last = np.minimum(word + shingle, np.repeat(first[1:], count)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[a:b], SEED) for a, b in zip(starts[word].tolist(), ends[last].tolist())), np.uint64, bound[-1])
    out = np.zeros(len(texts), np.uint64)
    for i in np.flatnonzero(count):
        votes = np.unpackbits(hashes[bound[i] : bound[i + 1]].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(2 * votes > count[i], bitorder="little").view(np.uint64)[0]
    return out.view(np.int64)


def points(prints: np.ndarray) -> np.ndarray:
    """The bit count of each two-bit segment, one row for each fingerprint."""
    low = np.uint64(0x5555555555555555)
    counts = (prints & low) + ((prints >> np.uint64(1)) & low)
    return ((counts[:, None] >> np.arange(0, 64, 2, dtype=np.uint64)) & np.uint64(3)).astype(np.int8)


def _cells(prints: np.ndarray, bits: int, groups: int) -> np.ndarray:
    """The cell of each fingerprint on every grid, one row for each fingerprint."""
    at = points(prints).astype(np.uint64)
    weights = np.uint64(3) ** np.arange(SEGMENTS, dtype=np.uint64)
    parts = np.stack([(at[:, g::groups] * weights[g::groups]).sum(axis=1, dtype=np.uint64) for g in range(groups)], axis=1)
    grids = list(combinations(range(groups), groups - bits))
    return np.stack([parts[:, g].sum(axis=1, dtype=np.uint64) * np.uint64(len(grids)) + np.uint64(i) for i, g in enumerate(grids)], axis=1)


def _cell_links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a cell that are connected inside it, one for each at most."""
    at, rest = points(prints), np.arange(len(prints))
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            one, front = front[0], front[1:]
            near = rest[np.abs(at[rest] - at[one]).sum(axis=1) <= bits]
            near = near[np.bitwise_count(prints[near] ^ prints[one]) <= bits]
            if len(near):
                yield np.full(len(near), one), near
                front, rest = np.concatenate([front, near]), np.setdiff1d(rest, near, assume_unique=True)


def fingerprint_links(prints: DataFrame, bits: int, groups: tuple[int, ...] = GROUPS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``bits`` bits.

    ``prints(node, fingerprint)`` has distinct fingerprints. Not every such pair is listed, but any
    two nodes that a chain of such pairs connects are connected by the links.
    """
    last = len(groups) == 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                cells = _cells(part.column("fingerprint").to_numpy().view(np.uint64), bits, groups[0])
                row = np.repeat(np.arange(len(part)), cells.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel().view(np.int64)), part.column("node").take(pa.array(row)),
                                                  part.column("fingerprint").take(pa.array(row))], ["cell", "node", "fingerprint"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "fingerprint"]
        kept: list[np.ndarray] = []  # rows of a cell that may go on in the next batch
        crowded = None  # the cell whose points have begun to move on

        def told(a, b=None, moved=None):
            nulls = pa.nulls(len(a), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(a), nulls if b is None else pa.array(b), nulls if moved is None else pa.array(moved)], names)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """``rows`` holds whole cells: cell, node and fingerprint by column."""
            cuts = np.flatnonzero(np.diff(rows[0], prepend=rows[0][:1] - 1, append=rows[0][-1:] + 1))
            many = np.flatnonzero(np.diff(cuts) > 1)
            for start, end in zip(cuts[many].tolist(), cuts[many + 1].tolist()):
                node, found = rows[1, start:end], [*_cell_links(rows[2, start:end].view(np.uint64), bits)]
                if found:
                    yield told(node[np.concatenate([f[0] for f in found])], node[np.concatenate([f[1] for f in found])])

        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
            if crowded is not None:
                same = int(np.searchsorted(rows[0], crowded, "right"))
                yield told(rows[1, :same], moved=rows[2, :same])
                rows = rows[:, same:]
                crowded = None if rows.shape[1] else crowded
            rows = np.concatenate([*kept, rows], axis=1)
            if not rows.shape[1]:
                continue
            open_at = int(np.searchsorted(rows[0], rows[0, -1]))
            if open_at:
                yield from links(rows[:, :open_at])
            kept = [rows[:, open_at:]]
            if not last and kept[0].shape[1] > CELL_POINTS:
                yield told(kept[0][1], moved=kept[0][2])
                crowded, kept = rows[0, -1], []
        if kept and kept[0].shape[1]:
            yield from links(kept[0])

    cells = prints.select("node", "fingerprint").mapInArrow(place, "cell long, node long, fingerprint long")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(cells.repartition(parts, "cell").sortWithinPartitions("cell").mapInArrow(look, "a long, b long, fingerprint long"))
    links = found.filter("b IS NOT NULL").select("a", "b").distinct()
    moved = found.filter("b IS NULL").select(F.col("a").alias("node"), "fingerprint").distinct()
    return links if last or moved.isEmpty() else links.union(fingerprint_links(moved, bits, groups[1:]))


def near_duplicate_groups(docs: DataFrame, keep: list[str], shingle: int = 3, bits: int = 3) -> DataFrame:
    """The columns in ``keep``, ``fingerprint``, ``group`` and ``component_id`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``bits`` bits,
    the row's own included; it is null where all of them are null, but ``group`` tells those apart too. Texts without words, null ones
    too, have fingerprint 0 and link like others. Repeated rows stay and share a group.
    """
    prints = stored(beside_texts(docs, [*dict.fromkeys([*keep, "doc_id"])], "fingerprint long", lambda t, _: [fingerprints(t, shingle)]))
    alike = stored(prints.groupBy("fingerprint").agg(F.count("*").alias("size"), F.min("doc.doc_id").alias("first"))
                   .withColumn("node", F.coalesce("first", F.lit(NO_ID) + F.pmod("fingerprint", F.lit(NO_ID - 1)))))
    group = components(fingerprint_links(alike, bits))
    alike = alike.join(group, "node", "left").select("fingerprint", "size", F.coalesce("component", "node").alias("group"))
    found = join_groups(prints, stored(alike), "fingerprint", "size", prints.count())
    return found.select(*[F.col(f"doc.`{c}`") for c in keep], "fingerprint", "group",
                        F.when(F.col("group") < NO_ID, F.col("group")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group: the smallest doc_id, then the smallest hash of the text."""
    print_of = F.xxhash64("text")
    found = near_duplicate_groups(docs.select("doc_id", "text", print_of.alias("print")), ["doc_id", "print"], shingle, bits)
    stay = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "print")).alias("row"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", print_of.alias("print"))
    stay = stay.select(F.col("row.doc_id").alias("stay_id"), F.col("row.print").alias("stay_print"))
    same = rows["doc_id"].eqNullSafe(stay["stay_id"]) & (rows["print"] == stay["stay_print"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["doc_id", "print"]).select("doc.*")
