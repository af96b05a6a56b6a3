"""Ranks, running sums and exact quantiles of groups of any size.

Rows are dealt to tasks by ranges of their order, so one huge group is spread over many tasks. Each
task numbers or adds up its own range, and starts from the totals of the ranges before it: a table
of one row for each task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.session import checkpoint_root


def _in_ranges(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Rows dealt by ranges; checkpointed, as later steps must see the same ranges."""
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()


def numbered(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Adds the place of each row in the whole table, from 1."""
    dealt = _in_ranges(rows, order)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
              .select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.join(F.broadcast(before), "_range").withColumn(name, (F.col("_before") + place).cast("int"))
            .drop("_range", "_before"))


def running_sums(counts: DataFrame, group: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Adds ``<column>_upto``: the sum over the rows of a group up to each row, which is included.

    ``order`` holds no value twice in a group.
    """
    dealt = _in_ranges(counts, [group, order])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in columns])
              .select(group, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns]))
    own = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(F.broadcast(before), [group, "_range"])
            .withColumns({f"{c}_upto": F.col(f"_{c}") + F.sum(c).over(own) for c in columns})
            .drop("_range", *[f"_{c}" for c in columns]))


def exact_quantiles(counts: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Quantiles ``q`` of each ``feature``, interpolated at position 1 + (n - 1) p.

    ``counts`` holds each present ``value`` of a feature once, with its frequency ``freq``.
    """
    upto = running_sums(counts, "feature", "value", ["freq"])
    totals = upto.groupBy("feature").agg(F.max("freq_upto").alias("n"))
    rows = upto.join(F.broadcast(totals), "feature")

    def at(place: Column) -> Column:
        """The value at a place from 0."""
        return F.max(F.when((F.col("freq_upto") > place) & (F.col("freq_upto") - F.col("freq") <= place), F.col("value")))

    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ends = [a for i, x in enumerate(places) for a in (at(F.floor(x)).alias(f"lo{i}"), at(F.ceil(x)).alias(f"hi{i}"))]
    found = rows.groupBy("feature", "n").agg(*ends)
    q = [F.when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.col(f"lo{i}"))
         .otherwise((F.ceil(x) - x) * F.col(f"lo{i}") + (x - F.floor(x)) * F.col(f"hi{i}")) for i, x in enumerate(places)]
    return found.select("feature", F.array(*q).alias("q"))
