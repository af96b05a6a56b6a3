"""Exact medians of many columns in two passes over the rows.

The first pass counts the values of every column by their leading bits, whose order is that of the values.
Only values in the range of bits that holds a median are then counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.operators.ranges import exact_quantiles

#: Trailing bits of a number that the first pass ignores; sign, exponent and five more bits remain.
IGNORED_BITS = 47


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of at least -1, and their leading bits as integers in the same order."""
    x = column.to_numpy(zero_copy_only=False)
    x = x[x >= -1] + 0.0  # makes -0.0 equal to 0.0
    bits = x.view(np.int64)
    return x, (bits ^ (bits >> 63 & np.int64(2**63 - 1))) >> IGNORED_BITS


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, column in enumerate(batch.columns):
            x, leading = _values(column)
            if len(x):
                found, n = np.unique(leading, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), v)) for v in (np.int32(i), x.min(), x.max())] + [pa.array(found), pa.array(n)],
                                                 ["i", "lo", "hi", "leading", "freq"])


def _within(bounds: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (first, last) in bounds.items():
                x, leading = _values(batch.column(i))
                found, n = np.unique(x[(leading >= first) & (leading <= last)], return_counts=True)
                if len(n):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), np.int32(i))), pa.array(found), pa.array(n)], ["i", "value", "freq"])

    return run


def log_medians(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, median, varies) of ln(1 + x): the interpolated median, and whether a column has two different values.

    Null, NaN and values below -1 count as missing; a column without others has no row.
    """
    wide = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    counts = (wide.mapInArrow(_ranges, "i int, lo double, hi double, leading long, freq long").groupBy("i", "leading")
              .agg(F.sum("freq").alias("freq"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    column = Window.partitionBy("i")
    upto = counts.select("i", "leading", "freq", F.sum("freq").over(column.orderBy("leading")).alias("upto"), F.sum("freq").over(column).alias("n"),
                         F.min("lo").over(column).alias("lo"), F.max("hi").over(column).alias("hi"))
    middle = (F.col("upto") > F.floor((F.col("n") - 1) / 2)) & (F.col("upto") - F.col("freq") <= F.ceil((F.col("n") - 1) / 2))
    bounds = upto.filter(middle).groupBy("i").agg(
        F.min("leading").alias("first"), F.max("leading").alias("last"), F.min(F.col("upto") - F.col("freq")).alias("below"),
        F.min(F.col("n") - F.col("upto")).alias("above"), (F.log1p(F.max("hi")) > F.log1p(F.min("lo"))).alias("varies")).collect()
    spark = rows.sparkSession
    near = wide.mapInArrow(_within({r["i"]: (r["first"], r["last"]) for r in bounds}), "i int, value double, freq long")
    beyond = [(r["i"], v, r[side]) for r in bounds for side, v in (("below", float("-inf")), ("above", float("nan"))) if r[side]]
    counted = (near.select("i", F.log1p("value").alias("value"), "freq").unionByName(spark.createDataFrame(beyond, "i int, value double, freq long"))
               .groupBy(F.col("i").alias("feature"), "value").agg(F.sum("freq").alias("freq")))
    known = spark.createDataFrame([(r["i"], features[r["i"]], r["varies"]) for r in bounds], "i int, name string, varies boolean")
    found = exact_quantiles(counted, (0.5,)).withColumnRenamed("feature", "i")
    return found.join(F.broadcast(known), "i").select(F.col("name").alias("feature"), F.col("q")[0].alias("median"), "varies")
