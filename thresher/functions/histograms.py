"""Row-wise histogram features, as array expressions that stay in codegen.

A histogram variable is ten sibling bin columns.  Packing them into an
``array<double>`` lets one expression compute a peak or a mean per row with
Spark's higher-order array functions instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(bins: Sequence[str]) -> Column:
    """The bin columns of one histogram as an ordered array (nulls kept)."""
    return F.array(*[F.col(c).cast("double") for c in bins])


def pack_histograms(df: DataFrame, histograms: Mapping[str, Sequence[str]],
                    keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per kept key and histogram with its ``bins`` array."""
    entries = [F.struct(F.lit(h).alias("histogram"), pack(cols).alias("bins"))
               for h, cols in histograms.items()]
    return (df.select(*keep, F.explode(F.array(*entries)).alias("_h"))
            .select(*keep, "_h.histogram", "_h.bins"))


def unpack_histograms(packed: DataFrame, histograms: Mapping[str, Sequence[str]],
                      key: Sequence[str] = ("record_id",)) -> DataFrame:
    """Inverse of :func:`pack_histograms`: back to one column per bin."""
    wide = packed.groupBy(*key).pivot("histogram", list(histograms)).agg(F.first("bins"))
    cols = [F.col(f"`{h}`")[i].alias(c) for h, names in histograms.items()
            for i, c in enumerate(names)]
    return wide.select(*key, *cols)


def any_first_bin_missing(histograms: Mapping[str, Sequence[str]]) -> Column:
    """True when the first bin of any histogram is null in the row."""
    firsts = [F.col(cols[0]).isNull() for cols in histograms.values()]
    out = firsts[0]
    for c in firsts[1:]:
        out = out | c
    return out


def argmax(bins: Sequence[str], zero_when: Column | None = None,
           numbers: Sequence[int] | None = None) -> Column:
    """Bin number holding the largest value, lowest on ties, null bins skipped.

    Bins are numbered 1, 2, ... in order unless ``numbers`` gives their
    numbers.  All-zero bins give the first.  Where ``zero_when`` holds the
    result is 0.
    """
    arr = pack(bins)
    peak = F.array_position(arr, F.array_max(arr)).cast("int")
    if numbers is not None and list(numbers) != list(range(1, len(bins) + 1)):
        peak = F.element_at(F.array(*[F.lit(int(n)) for n in numbers]), peak)
    if zero_when is not None:
        peak = F.when(zero_when, F.lit(0)).otherwise(peak)
    return peak


def log_mean(bins: Sequence[str]) -> Column:
    """Mean of ln(1 + b) over the bins; null when any bin is null."""
    logs = F.transform(pack(bins), lambda b: F.log1p(b))
    total = F.aggregate(logs, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.forall(logs, lambda v: v.isNotNull()), total / F.lit(float(len(bins))))
