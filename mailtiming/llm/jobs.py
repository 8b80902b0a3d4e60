"""The corpus operators applied to the whole tables of a data folder.

Every function takes ``(spark, data_folder)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtiming.llm import centroids, identifiers, language, nearest, packing, set_join, sharding, substring_dedup, subwords, warc
from mailtiming.llm.storage import scratch_path
from mailtiming.sources.tables import table_path

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 24, and its shard once a 25th is added."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in a batch of similar lengths with the least padding."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page with each payload stored once, then list the records read back."""
    path = scratch_path(spark, "page-archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of the fit."""
    docs = _table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4) == 2
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and how many documents it is linked with."""
    return set_join.near_duplicates(_table(spark, data_dir, "documents"), count_links=True)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every passage of 50 bytes or more that an earlier document holds, and sum up what is left."""
    return substring_dedup.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report the digest of the decoded text."""
    model = subwords.default_model()
    encoded = subwords.encode_texts(_table(spark, data_dir, "documents"), model)
    return subwords.decode_texts(encoded, model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster out of 40, starting from vectors that a digest of their ids picks."""
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"), first)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document; the counts and the digest are of the spans of a strict form."""
    found = identifiers.find_identifiers(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[identifiers.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in identifiers.KINDS],
        F.sha2(identifiers.span_text(F.col("base")), 256).alias("base_sha256"),
        identifiers.span_text(F.col("spans")).alias("spans"))
