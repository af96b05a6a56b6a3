"""Null-safe statistical expressions shared by the profiling operators.

Spark's ANSI mode raises on a division by zero; every ratio and correlation
here yields NULL instead when it is undefined (a constant column, fewer than
two rows, an empty group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate over rows where both sides are present.

    NULL when either side is constant or fewer than two rows take part.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def corr_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from raw sums, NULL when undefined."""
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    r = F.try_divide(cov, F.sqrt(vx * vy))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def interpolated_quantiles(value: Column, probs=QUARTILES, frequency: Column | None = None) -> Column:
    """Exact quantiles with linear interpolation at position 1 + (n - 1) p.

    Spark's ``percentile`` keeps a value-to-count map per group, so inputs
    already counted by distinct value (``frequency``) stay compact.
    """
    if frequency is None:
        return F.percentile(value, F.array(*[F.lit(p) for p in probs]))
    return F.percentile(value, F.array(*[F.lit(p) for p in probs]), frequency)


def long_form(df: DataFrame, ids: list[str], columns: list[str], name: str = "feature",
              value: str = "value") -> DataFrame:
    """One row per id and column, nulls kept, in column order."""
    return df.unpivot(ids, list(columns), name, value)


def distinct_value_counts(long_df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Present values counted per key and distinct value (a map-side combine)."""
    return long_df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("freq"))
