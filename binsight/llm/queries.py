"""The training-data operators applied to the tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.llm import cross_polytope, inner_product, lexical_search, line_dedup, minhash, packing, simhash, source_mix, surrogates, toxicity, warc
from binsight.llm.shared import table

#: Surrogates stay the same as long as this does; a deployment passes a secret of its own.
SURROGATE_KEY = "binsight"


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labels that are not held out."""
    documents = table(spark, tables_dir, "documents")
    known = toxicity.learning_rows(documents, table(spark, tables_dir, "labels"))
    return toxicity.toxicity_scores(documents, known).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all pages hold for each page after a round trip."""
    return warc.archive_round_trip(table(spark, tables_dir, "pages")).select(
        "page_id", F.col("payload_bytes").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many it lost."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_dropped")


def source_mix_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return source_mix.words_taken(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal_data(table(spark, tables_dir, "documents"), SURROGATE_KEY).select("doc_id", "text", "replaced")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing.packed_piece_digests(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for each query vector."""
    return cross_polytope.cosine_neighbours(table(spark, tables_dir, "embeddings"))


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for each query vector."""
    return inner_product.top_inner_products(table(spark, tables_dir, "embeddings"))


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document, and whether it is the one to keep."""
    return minhash.near_duplicates(table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
