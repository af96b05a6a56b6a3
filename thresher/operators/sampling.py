"""Reproducible sampling, rebalancing, splitting and fold assignment.

Every draw is :func:`thresher.functions.random.uniform` of a seed and the row
key, so results do not depend on partitioning or retries.  Exact per-class
counts need each row's rank among its class by draw; that rank is computed
without putting a whole class into one task: rows are bucketed by their draw,
bucket sizes are counted (a small table), and rows are ranked only within
their bucket, offset by the sizes of the buckets before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.functions.random import uniform

#: Target rows per draw bucket when ranking rows by their draw.
ROWS_PER_BUCKET = 50_000


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def draw_rank(df: DataFrame, groups: Sequence[str], draw: str, key: str, total_rows: int) -> DataFrame:
    """Adds ``rank`` (1-based) of each row within its group by (draw, key)."""
    buckets = max(1, min(1 << 20, total_rows // ROWS_PER_BUCKET + 1))
    g = list(groups)
    with_bucket = df.withColumn("_bucket", F.floor(F.col(draw) * F.lit(buckets)).cast("int"))
    sizes = with_bucket.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    within = Window.partitionBy(*g, "_bucket").orderBy(draw, key)
    return (with_bucket.join(offsets, [*g, "_bucket"])
            .withColumn("rank", (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_bucket", "_offset"))


def sample_n(df: DataFrame, n: int, seed: str, key: str = "record_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement: the n smallest draws (a top-n, not a sort)."""
    u = uniform(f"sample:{seed}", key)
    return df.withColumn("_u", u).orderBy("_u", key).limit(n).drop("_u")


def oversample(df: DataFrame, p: float = 0.5, seed: str = "1", label: str = "label",
               key: str = "record_id") -> DataFrame:
    """Repeats minority (label 1) rows until they are about ``p`` of the sample; adds ``copy``."""
    counts = class_counts(df, label)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if pos == 0:
        return df.filter(F.col(label) == 0).withColumn("copy", F.lit(1))
    c = p / (1 - p) * neg / pos
    whole, frac = math.floor(c), c - math.floor(c)
    extra = (uniform(f"oversample:{seed}", key) < F.lit(frac)).cast("int")
    copies = F.when(F.col(label) == 1, F.lit(whole) + extra).otherwise(F.lit(1))
    return (df.withColumn("_copies", copies).filter(F.col("_copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copies"))


def undersample(df: DataFrame, p: float = 0.5, seed: str = "1", label: str = "label",
                key: str = "record_id") -> DataFrame:
    """Keeps every positive and each negative with probability min(1, P(1-p)/(pN))."""
    counts = class_counts(df, label)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    q = 1.0 if neg == 0 else min(1.0, pos * (1 - p) / (p * neg))
    keep = (F.col(label) == 1) | (uniform(f"undersample:{seed}", key) < F.lit(q))
    return df.filter(keep)


def stratified_split(df: DataFrame, p: float = 0.4, seed: str = "1", label: str = "label",
                     key: str = "record_id") -> DataFrame:
    """``part`` = fit for exactly ceil(p * n) random rows of each label, else valid."""
    counts = class_counts(df, label)
    quota = F.create_map(*[x for lab, n in counts.items() for x in (F.lit(lab), F.lit(math.ceil(p * n)))])
    ranked = draw_rank(df.withColumn("_u", uniform(f"split:{seed}", key)), [label], "_u", key,
                       sum(counts.values()))
    part = F.when(F.col("rank") <= F.element_at(quota, F.col(label)), F.lit("fit")).otherwise(F.lit("valid"))
    return ranked.withColumn("part", part).drop("_u", "rank")


def assign_folds(df: DataFrame, k: int = 5, repeats: int = 3, seed: str = "1", label: str = "label",
                 key: str = "record_id") -> DataFrame:
    """One row per record and repeat with a fold 1..k; per repeat and label sizes differ by <= 1."""
    n = df.count()
    reps = df.withColumn("rep", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    drawn = reps.withColumn("_u", uniform(F.concat(F.lit(f"folds:{seed}:"), F.col("rep").cast("string")), key))
    ranked = draw_rank(drawn, ["rep", label], "_u", key, n * repeats)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k + 1).cast("int")).drop("_u", "rank")


def shuffled(df: DataFrame, fields: Sequence[str], key: str, seed: str = "1") -> DataFrame:
    """(key, field, value): the values of each field, as text, dealt anew to the rows.

    The rows of a field are ranked by two independent draws; the value at a place of one ranking goes to
    the row at the same place of the other.
    """
    total = df.count() * len(fields)
    long = df.select(key, *[F.col(c).cast("string").alias(c) for c in fields]).unpivot([key], list(fields), "field", "value")
    ranks = [draw_rank(long.withColumn("_u", uniform(F.concat(F.lit(f"shuffle-{way}:{seed}:"), "field"), key)), ["field"], "_u", key, total) for way in ("to", "from")]
    return ranks[0].select(key, "field", "rank").join(ranks[1].select("field", "rank", "value"), ["field", "rank"]).drop("rank")
