"""Truck snapshots from comma-separated files, with the lines that don't fit set aside.

Each file starts with a header line and may order its columns in its own way. A bare ``na`` is a
missing value in every column; quoted text keeps white space, commas, quotes and line breaks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thresher.sources.trucks import KEY_COLUMNS, FeatureCatalog

MISSING = "na"


class LoadedTrucks(NamedTuple):
    rows: DataFrame  # record_id, split, class, truck_id, features in catalog order
    set_aside: DataFrame  # file, reason, line


def read_truck_files(spark: SparkSession, paths: str | list[str], catalog: FeatureCatalog) -> LoadedTrucks:
    """Typed snapshots of all files, one for each record, and the lines set aside.

    A line is set aside with its reason: ``no_header`` if its file has no line naming every column,
    ``wrong_width`` if it has too few or too many cells, ``no_record`` without a record id, and
    ``bad_number`` if a number can't be read. Of lines with the same record id one is kept.

    Quoted line breaks keep Spark from splitting a file, so one task streams one file: many files
    of moderate size load faster than a few huge ones. The headers take a pass of their own.
    """
    fields = catalog.schema().fields
    names = [f.name for f in fields]
    cells = T.StructType([T.StructField(f"cell_{i}", T.StringType()) for i in range(len(names))] + [T.StructField("broken", T.StringType())])
    lines = (spark.read.schema(cells)
             .csv(paths, header=False, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue=MISSING, emptyValue="",
                  mode="PERMISSIVE", columnNameOfCorruptRecord="broken")
             .select(F.col("_metadata.file_path").alias("file"), "broken", F.array(*cells.names[:-1]).alias("cells")))
    is_header = F.sort_array("cells") == F.array(*map(F.lit, sorted(names)))
    headers = lines.filter(is_header).groupBy("file").agg(F.min("cells").alias("header"))
    places = F.transform(F.array(*map(F.lit, names)), lambda name: F.array_position("header", name).cast("int"))
    found = (lines.filter(~F.coalesce(is_header, F.lit(False)))
             .join(headers.select("file", places.alias("places")), "file", "left")
             .withColumn("cells", F.transform("places", lambda place: F.get("cells", place - 1))))

    first = names.index(catalog.features[0])
    numbers = F.slice("cells", first + 1, len(catalog.features))
    typed = found.select(
        "file", "broken", "places", "cells",
        *[F.get("cells", F.lit(names.index(c))).try_cast(catalog.schema()[c].dataType).alias(c) for c in KEY_COLUMNS],
        F.transform(numbers, lambda x: x.try_cast("double")).alias("features"),
        (F.size(F.filter(numbers, lambda x: x.isNotNull() & x.try_cast("double").isNull())) > 0).alias("bad_feature"))
    unread = lambda c: F.get("cells", F.lit(names.index(c))).isNotNull() & F.col(c).isNull()
    reason = (F.when(F.col("places").isNull(), "no_header")
              .when(F.col("broken").isNotNull(), "wrong_width")
              .when(unread("record_id") | unread("truck_id") | F.col("bad_feature"), "bad_number")
              .when(F.col("record_id").isNull(), "no_record"))
    typed = typed.withColumn("reason", reason)
    line = F.coalesce("broken", F.concat_ws(",", F.transform("cells", lambda x: F.coalesce(x, F.lit(MISSING)))))
    return LoadedTrucks(typed.filter("reason IS NULL").select(*KEY_COLUMNS, "features").dropDuplicates(["record_id"]),
                        typed.filter("reason IS NOT NULL").select("file", "reason", line.alias("line")))
