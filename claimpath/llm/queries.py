"""The corpus jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator with its production settings to a whole table and
returns one row per document, page, conversation, query or sequence piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpath.llm import quality, secret_scan, webpages, whitening
from claimpath.llm.chat import read_back, training_examples
from claimpath.llm.decontamination import contaminated
from claimpath.llm.language import dictionaries, identified
from claimpath.llm.near_duplicates import duplicate_classes
from claimpath.llm.neighbours import nearest_neighbours
from claimpath.llm.packing import placed, token_pieces
from claimpath.llm.passages import squeezed, without_repeats
from claimpath.llm.prefix_tree import COUNTS, SHARD_TURNS, ending_digests, paths, prefix_tree
from claimpath.llm.substrings import without_repeated_strings
from claimpath.session import shared_dir
from claimpath.sources.tables import read_table


def _fold(folds: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return placed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four of five labelled folds."""
    docs = read_table(spark, data_dir, "documents")
    content = dictionaries(docs.where(_fold(5) != 0))
    return identified(docs.select("doc_id", "text"), content) \
        .select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(read_table(spark, data_dir, "documents"),
                        read_table(spark, data_dir, "benchmark"))


def formatted_conversations(talks: DataFrame) -> DataFrame:
    """Digests of every conversation ``conv_id, turn, role, text``, read back from its training examples."""
    back = read_back(training_examples(talks))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two of three labelled folds."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1) \
        .select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels)
    return quality.scored(docs, model) \
        .select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate class of every document, and whether the document stays."""
    docs = read_table(spark, data_dir, "documents")
    return duplicate_classes(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and digest after passages of earlier documents are cut."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(squeezed(F.col("text")), 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return webpages.extracted(pages, webpages.fit(pages)) \
        .withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and digest after byte strings of earlier documents are cut."""
    return without_repeated_strings(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each pattern every document holds, and where all secrets lie."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.secret_spans(docs, secret_scan.fit(secret_scan.labelled_strings(docs)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(fixed), 256).alias("base_sha256"), places("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most."""
    vectors = whitening.sound_vectors(read_table(spark, data_dir, "embeddings"))
    return whitening.whitened(vectors, whitening.fit(vectors))


def conversation_tree(talks: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The prefix tree of conversations ``conv_id, turns``, with a digest of those that end at each node."""
    shared_dir(talks.sparkSession)
    known = paths(talks).checkpoint()
    nodes = prefix_tree(known, shard_turns)
    ending = nodes.where("path_id is not null").join(ending_digests(known), "path_id")
    passing = nodes.where("path_id is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return passing.unionByName(ending).select("conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256")
