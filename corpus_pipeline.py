"""From raw documents to training tokens: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.decontamination import find_passages
from thresher.llm.exact_dedup import without_copies
from thresher.llm.language_id import UNKNOWN, fit_languages, predict_languages
from thresher.llm.piece_encoding import encode, read_model
from thresher.llm.shared import read_table, stored
from thresher.llm.simhash_dedup import without_near_copies


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; those without a letter go, and no others if no language is known to learn from.

    Documents whose language isn't known get the one that the model predicts.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, docs.columns, model)
    found = found.filter(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return without_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints of three-word shingles, three bits apart at most."""
    return without_near_copies(docs, shingle=3, bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"), docs.columns)
    return found.filter("n_hit = 0").select("doc.*")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids and the most probable segmentations in place of the text; the other columns stay in ``doc``."""
    found = encode(docs, [c for c in docs.columns if c != "text"], read_model())
    return found.select("doc.doc_id", "doc", "ids", F.size("ids").alias("n_pieces"), "likeliest", "scores", "others")


STAGES = [
    ("language", with_language),
    ("exact copies", without_exact_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
