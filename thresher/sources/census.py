"""Census person records parsed from raw, headerless comma-separated lines.

Each input row is one line of a text file.  Holdout files open with a banner
line starting with ``|`` and mark income with a trailing full stop; every file
may carry blank lines, padded fields, carriage returns, repeated and malformed
lines.  Parsing is a pure projection, so it runs where the lines are stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Field names of a census line, in file order.
FIELDS = ("age", "workclass", "fnlwgt", "education", "edunum", "maritalstatus",
          "occupation", "relationship", "race", "sex", "capitalgain", "capitalloss",
          "hpw", "country", "income")
INTEGER_FIELDS = ("age", "fnlwgt", "edunum", "capitalgain", "capitalloss", "hpw")
CATEGORICAL_FIELDS = ("workclass", "education", "maritalstatus", "occupation",
                      "relationship", "race", "sex", "country")
NUMERIC_FIELDS = INTEGER_FIELDS
#: The 14 predictors, in file order.
PREDICTORS = FIELDS[:-1]

PERSON_COLUMNS = ("line_id", "source_file", "is_test", *FIELDS)


def _annotate(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("raw_line"), "\r$", "")
    parts = F.split(text, ",", -1)
    df = (
        lines.withColumn("_text", text)
        .withColumn("_skip", (F.trim(F.regexp_replace("_text", r"\s", " ")) == "")
                    | F.col("_text").startswith("|"))
        .withColumn("_parts", F.transform(parts, lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")))
        .withColumn("_nf", F.size("_parts"))
    )
    cells = {name: F.when(F.col("_nf") == len(FIELDS), F.col("_parts")[i])
             for i, name in enumerate(FIELDS)}
    df = df.withColumns({f"_{k}": v for k, v in cells.items()})
    int_ok = [(F.col(f"_{c}").rlike(r"^[+-]?[0-9]+$") & F.col(f"_{c}").try_cast("int").isNotNull())
              | (F.col(f"_{c}") == "?") for c in INTEGER_FIELDS]
    income = F.regexp_replace(F.col("_income"), r"\.$", "")
    df = df.withColumn("_income_norm", income)
    reason = (
        F.when(F.col("_nf") != len(FIELDS), F.lit("field_count"))
        .when(~reduce(lambda a, b: a & b, int_ok), F.lit("bad_integer"))
        .when(~F.col("_income_norm").isin("<=50K", ">50K"), F.lit("bad_income"))
    )
    return df.withColumn("_reason", F.when(~F.col("_skip"), reason))


def _value(name: str):
    raw = F.col(f"_{name}")
    cell = F.when(raw != "?", raw)
    if name in INTEGER_FIELDS:
        return cell.cast("int").alias(name)
    if name == "income":
        return (F.col("_income_norm") == ">50K").cast("int").alias(name)
    return cell.alias(name)


def parse_census(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits raw lines into (persons, quarantine).

    Persons carry ``line_id``, ``source_file``, ``is_test`` and the 15 typed
    fields, ``?`` becoming null and income 1 for ``>50K``.  The quarantine holds
    ``line_id``, ``source_file``, ``reason`` and the raw line.
    """
    df = _annotate(lines)
    persons = (
        df.filter(~F.col("_skip") & F.col("_reason").isNull())
        .select("line_id", "source_file",
                F.col("source_file").contains("holdout").alias("is_test"),
                *[_value(n) for n in FIELDS])
    )
    quarantine = (
        df.filter(F.col("_reason").isNotNull())
        .select("line_id", "source_file", F.col("_reason").alias("reason"), "raw_line")
    )
    return persons, quarantine


def census_persons(spark: SparkSession, lines_path: str) -> DataFrame:
    """Parsed person rows of a census line table."""
    return parse_census(spark.read.parquet(lines_path))[0]


def ingest_census(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Parses census lines, writes ``<out_dir>/persons`` and ``<out_dir>/quarantine``.

    Both are overwritten on rerun.  Returns the staged person table.
    """
    persons, quarantine = parse_census(spark.read.parquet(lines_path))
    persons.write.mode("overwrite").parquet(f"{out_dir}/persons")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/persons")
