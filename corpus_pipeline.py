"""Cleans a document table and packs it into training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of ``docs``; the last returns where each piece of each
document lies in the sequences.  Stages are written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpath.llm.decontamination import SHINGLE, contaminated
from claimpath.llm.language import dictionaries, identified
from claimpath.llm.near_duplicates import duplicate_classes
from claimpath.llm.packing import placed, token_pieces
from claimpath.llm.passages import without_repeats
from claimpath.session import run_dir
from claimpath.sources.tables import read_table

# A few common words, such as the answer "in the end", stand in many clean documents, so an item
# shorter than a shingle shows no leak.  Set this to 1 to drop documents for such items too.
SHORTEST_LEAK = SHINGLE


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text under names that no operator uses."""
    return docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(f"_own_{i}") for i, c in enumerate(docs.columns)
                                           if c not in ("doc_id", "text")])


def _back(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Columns set apart by :func:`_apart`, under their own names and in their order."""
    return kept.select(*[c if c in ("doc_id", "text") else F.col(f"_own_{i}").alias(c)
                         for i, c in enumerate(docs.columns)])


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told, and those without any letter."""
    return _back(identified(_apart(docs), dictionaries(docs)).where("accepted"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each duplicate class."""
    repeated = duplicate_classes(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents of which nothing is left.

    A column ``n_chars`` gets the length of what stays.  Of rows with equal ids, the
    other columns come from one.
    """
    cut = without_repeats(docs).where("n_removed < n_words or n_removed = 0") \
        .select(F.col("doc_id").alias("_id"), "text")
    rest = _apart(docs).drop("text").dropDuplicates(["doc_id"])
    whole = _back(cut.join(rest, F.col("_id").eqNullSafe(F.col("doc_id"))), docs)
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item of ``SHORTEST_LEAK`` words or more."""
    found = contaminated(docs, read_table(spark, data_dir, "benchmark"), shortest=SHORTEST_LEAK).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every piece of every tokenised document in a training sequence."""
    return placed(token_pieces(docs).drop("ids"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's table lies in a new shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
