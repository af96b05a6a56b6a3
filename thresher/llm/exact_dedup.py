"""Exact copies among texts: a Bloom filter singles out possible repeats, and only those shuffle.

The first pass marks filter cells that rows hit once and cells that rows hit again. A text whose
cells were all hit again may be repeated; any other text is certainly unique and passes straight
through the second pass. Possible repeats are grouped by the SHA-256 of their text, so a false
alarm of the filter costs a little shuffling and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.shared import join_groups, read_table, stored

#: Filter cells for each row, and cells that each row hits.
CELLS_PER_ROW, PROBES = 8, 3
#: Rows that share one filter; its bits then take 128 MiB at most. More rows are split by hash into
#: slices with a filter each.
SLICE_ROWS = 1 << 27
#: Cells in one block of the filter; partial filters are merged block by block.
BLOCK_CELLS = 1 << 20


def normal_text(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The filter cells of each hash, one row of the result for each probe."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) % np.uint64(cells) for i in range(PROBES)]).astype(np.int64)


def repeated_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """Packed bits of the filter cells that at least two hits reached, over all rows of ``hashes(h)``."""
    block_bytes = BLOCK_CELLS // 8

    def hits(batches):
        own = [_cells(b.column(0).to_numpy(), cells).ravel() for b in batches]
        if not own:
            return
        cell, n = np.unique(np.concatenate(own), return_counts=True)
        edges = np.searchsorted(cell, np.arange(0, cells + BLOCK_CELLS, BLOCK_CELLS))
        for block, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                bits = np.zeros((2, BLOCK_CELLS), bool)
                bits[0, cell[a:b] - block * BLOCK_CELLS] = True
                bits[1, cell[a:b] - block * BLOCK_CELLS] = n[a:b] > 1
                once, again = np.packbits(bits, axis=1)
                yield pa.RecordBatch.from_pydict({"block": [block], "once": [once.tobytes()], "again": [again.tobytes()]})

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, block_bytes), np.uint8)
        for batch in batches:
            for a, b in zip(batch.column("once"), batch.column("again")):
                a, b = (np.frombuffer(x.as_py(), np.uint8) for x in (a, b))
                again |= b | (once & a)
                once |= a
        yield pa.RecordBatch.from_pydict({"block": [key[0].as_py()], "again": [again.tobytes()]})

    merged = (hashes.mapInArrow(hits, "block long, once binary, again binary")
              .groupBy("block").applyInArrow(merge, "block long, again binary"))
    out = np.zeros(-(-cells // BLOCK_CELLS) * block_bytes, np.uint8)
    for row in merged.toLocalIterator():
        out[row.block * block_bytes : (row.block + 1) * block_bytes] = np.frombuffer(row.again, np.uint8)
    return out


def maybe_repeated(spark: SparkSession, hashes: DataFrame, rows: int):
    """A function from a hash column to a boolean column: false only for hashes that occur once in ``hashes(h)``."""
    cells = max(1024, rows * CELLS_PER_ROW)
    bits = spark.sparkContext.broadcast(repeated_cells(hashes, cells))

    @F.pandas_udf("boolean")
    def test(h: pd.Series) -> pd.Series:
        at = _cells(h.to_numpy(), cells)
        return pd.Series(((bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0))

    return test


def _split(rows: DataFrame, slice_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Rows with hash column ``h``: (certainly unique, possibly repeated, number of rows).

    ``rows`` are read more than once, and written again only if they need several filters.
    """
    spark, total = rows.sparkSession, rows.count()
    slices = max(1, -(-total // slice_rows))
    if slices > 1:
        rows = stored(rows.withColumn("_slice", F.pmod("h", F.lit(slices)).cast("int")), "_slice")
    parts = []
    for i in range(slices):
        part = rows.filter(F.col("_slice") == i).drop("_slice") if slices > 1 else rows
        test = maybe_repeated(spark, part.select("h"), -(-total // slices))
        parts.append(part.withColumn("_again", test("h")))
    tested = parts[0]
    for part in parts[1:]:
        tested = tested.unionByName(part)
    return tested.filter(~F.col("_again")).drop("_again"), tested.filter("_again").drop("_again"), total


def duplicate_groups(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """For every row of ``docs(doc_id, text)``, the row of its group of equal texts that stays.

    Texts are equal when they are the same after white space is deleted; null counts as empty. The
    row with the longest original text stays, then the smallest doc_id (null last), then one of the
    rows that repeat both. Returns doc_id, keep_id, group_size, kept, text_sha256. An empty table
    gives no rows; other columns are not read.
    """
    prints = stored(docs.select("doc_id", F.sha2(normal_text(F.col("text")), 256).alias("text_sha256"),
                                F.char_length(F.coalesce("text", F.lit(""))).alias("length"))
                    .withColumn("h", F.xxhash64("text_sha256"))
                    .withColumn("row", F.monotonically_increasing_id()))
    unique, again, total = _split(prints, slice_rows)
    best = F.struct(F.col("length"), F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row"))
    groups = again.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.max_by(F.struct("doc_id", "row"), best).alias("keep"))
    known = join_groups(again, groups, "text_sha256", "group_size", total)
    return (unique.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.lit(True).alias("kept"), "text_sha256")
            .unionByName(known.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                                      (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")))


def without_copies(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``duplicate_groups`` keeps, with all their columns.

    Unique texts never move; of possible repeats, each task sends on one row for each distinct text.
    """
    digest = F.sha2(normal_text(F.col("text")), 256)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), digest.alias("_digest"))
    unique, again, _ = _split(rows.withColumn("h", F.xxhash64("_digest")), slice_rows)
    best = F.struct(F.char_length(F.coalesce("_row.text", F.lit(""))), F.col("_row.doc_id").isNotNull(),
                    -F.col("_row.doc_id"))
    last = again.groupBy("_digest").agg(F.max_by("_row", best).alias("_row"))
    return unique.select("_row.*").unionByName(last.select("_row.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER g AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
