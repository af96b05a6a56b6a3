"""Profiles, associations and model inputs of census person rows.

Categorical fields keep their exact text: case, inner white space and Unicode
matter, and a null is a level of its own.  Many-field reports unpivot the
fields inside the scan stage and aggregate per field with map-side partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.functions.stats import ratio, safe_corr
from thresher.sources.census import CATEGORICAL_FIELDS, NUMERIC_FIELDS, PREDICTORS


def field_levels(persons: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., field, level) with every field's value as a string."""
    cols = [F.col(f).cast("string").alias(f) for f in fields]
    return persons.select(*keep, *cols).unpivot(list(keep), list(fields), "field", "level")


def class_share(persons: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS) -> DataFrame:
    """Income counts and shares within each level of each categorical field."""
    counts = field_levels(persons, fields, ("income",)).groupBy("field", "level", "income").agg(
        F.count(F.lit(1)).alias("n"))
    level_total = F.sum("n").over(Window.partitionBy("field", "level"))
    return counts.withColumn("share", ratio(F.col("n"), level_total))


def correlation_matrix(persons: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric fields over complete rows."""
    f = list(fields)
    complete = persons.select(*[F.col(c).cast("double").alias(c) for c in f]).dropna()
    pairs = [(a, b) for i, a in enumerate(f) for b in f[i:]]
    wide = complete.agg(*[safe_corr(F.col(a), F.col(b)).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"r{i}").alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"r{i}").alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def goodman_kruskal_tau(persons: DataFrame, fields: Sequence[str] = PREDICTORS) -> DataFrame:
    """Goodman-Kruskal tau from each field to each other; distinct counts on the diagonal.

    Each row emits one (pair, x value, y value) record per unordered field
    pair, counted per cell with a map-side combine; marginals come from the
    same scan.  tau(x -> y) = (sum n_ij^2 / (n_i N) - sum n_j^2 / N^2) /
    (1 - sum n_j^2 / N^2).
    """
    f = list(fields)
    strs = persons.select(*[F.col(c).cast("string").alias(c) for c in f])
    pairs = [(a, b) for i, a in enumerate(f) for b in f[i + 1:]]
    entries = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("va"), F.col(b).alias("vb"))
               for a, b in pairs]
    cells = (strs.select(F.explode(F.array(*entries)).alias("c")).select("c.*")
             .groupBy("a", "b", "va", "vb").agg(F.count(F.lit(1)).alias("n")))
    marg = field_levels(persons, f).groupBy("field", "level").agg(F.count(F.lit(1)).alias("m"))
    total = marg.groupBy("field").agg(F.sum("m").alias("N"), F.sum(F.col("m").cast("double") * F.col("m")).alias("sq"),
                                      F.count(F.lit(1)).alias("levels"))

    def direction(x: str, vx: str, y: str) -> DataFrame:
        mx = marg.withColumnsRenamed({"field": x, "level": vx, "m": "n_i"})
        joined = cells.join(mx, [cells[x] == mx[x], cells[vx].eqNullSafe(mx[vx])]).drop(mx[x]).drop(mx[vx])
        part = joined.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
            F.sum(F.col("n").cast("double") * F.col("n") / F.col("n_i")).alias("s"))
        return part

    both = direction("a", "va", "b").unionByName(direction("b", "vb", "a"))
    ty = total.withColumnsRenamed({"field": "y"})
    pe = F.col("sq").cast("double") / (F.col("N").cast("double") * F.col("N"))
    tau = both.join(ty, "y").select(
        "x", "y", F.when(F.lit(1.0) - pe > 0, (F.col("s") / F.col("N") - pe) / (F.lit(1.0) - pe))
        .alias("value"))
    diag = total.select(F.col("field").alias("x"), F.col("field").alias("y"),
                        F.col("levels").cast("double").alias("value"))
    return tau.unionByName(diag)


def crosstab(persons: DataFrame, row: str = "education", col: str = "income",
             col_levels: Sequence = (0, 1)) -> DataFrame:
    """Counts for every present ``row`` level crossed with ``col_levels``, zeros included."""
    counts = persons.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    grid = (persons.select(row).distinct()
            .select(row, F.explode(F.array(*[F.lit(v) for v in col_levels])).alias(col)))
    cond = [grid[row].eqNullSafe(counts[row]), grid[col] == counts[col]]
    return grid.join(counts, cond, "left").select(
        grid[row], grid[col], F.coalesce(counts["n"], F.lit(0)).alias("n"))


def missing_patterns(persons: DataFrame, fields: Sequence[str] = PREDICTORS) -> DataFrame:
    """Person count and share per combination of null fields (in field order)."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    pattern = F.filter(flagged, lambda x: x.isNotNull())
    counts = persons.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", ratio(F.col("n"), F.sum("n").over(Window.partitionBy())))


def frequent_groups(persons: DataFrame, key: str = "country", n: int = 100) -> DataFrame:
    """Persons whose ``key`` group (null a group of its own) has more than ``n`` members.

    Group sizes are counted with a map-side combine and joined back, so a hot
    group never has to fit one task.
    """
    sizes = (persons.groupBy(key).agg(F.count(F.lit(1)).alias("group_size"))
             .filter(F.col("group_size") > n).withColumnRenamed(key, "_key"))
    return (persons.select("line_id", key).join(sizes, F.col(key).eqNullSafe(F.col("_key")))
            .select("line_id", key, "group_size"))


def training_levels(train: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS) -> DataFrame:
    """(field, level, code): distinct non-null training values in code-point order, 0-based."""
    levels = field_levels(train, fields).filter(F.col("level").isNotNull()).distinct()
    return levels.withColumn("code", (F.row_number().over(
        Window.partitionBy("field").orderBy("level")) - 1).cast("int"))


def align_categories(persons: DataFrame, levels: DataFrame,
                     fields: Sequence[str] = CATEGORICAL_FIELDS) -> DataFrame:
    """Training codes of every person's categorical values; unseen values get the level count."""
    counts = levels.groupBy("field").agg(F.count(F.lit(1)).cast("int").alias("levels"))
    long = field_levels(persons, fields, ("line_id",))
    coded = long.join(levels, ["field", "level"], "left").join(counts, "field", "left")
    code = F.when(F.col("level").isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col("code"), F.col("levels"), F.lit(0)))
    return coded.select("line_id", "field", F.col("level").alias("value"), code.alias("code"))


def indicator_columns(levels: dict[str, list[str]], fields: Sequence[str] = CATEGORICAL_FIELDS,
                      baseline: bool = True) -> tuple[list[Column], list[str]]:
    """0/1 columns for each field's levels, the first level dropped as baseline."""
    cols, names = [], []
    for f in fields:
        lv = levels.get(f, [])
        for lvl in (lv[1:] if baseline else lv):
            cols.append((F.col(f) == F.lit(lvl)).cast("double"))
            names.append(f"{f}={lvl}")
    return cols, names


def collect_levels(levels: DataFrame) -> dict[str, list[str]]:
    """Training level lists per field (the model's width, kept on the driver)."""
    out: dict[str, list[tuple[int, str]]] = {}
    for r in levels.collect():
        out.setdefault(r["field"], []).append((r["code"], r["level"]))
    return {f: [v for _, v in sorted(vals)] for f, vals in out.items()}


def design_matrix(persons: DataFrame, levels: dict[str, list[str]],
                  numeric: Sequence[str] = NUMERIC_FIELDS,
                  categorical: Sequence[str] = CATEGORICAL_FIELDS) -> tuple[DataFrame, list[str]]:
    """Complete persons with ``features``: numerics then level indicators; and the term names."""
    ind, names = indicator_columns(levels, categorical)
    complete = persons.dropna(subset=[*numeric, *categorical])
    feats = F.array(*[F.col(c).cast("double") for c in numeric], *ind)
    return complete.select("line_id", "is_test", "income", feats.alias("features")), [*numeric, *names]
