"""Prepare a document table for training: four stages, each stored before the next reads it.

Every stage takes ``(spark, docs, data_dir)``. All but the last return the
columns of ``docs``; the last returns the batches that the documents go into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtiming.llm import language, packing, set_join, substring_dedup
from mailtiming.llm.storage import stored
from mailtiming.sources.tables import table_path


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` and ``_row``: a key without NULLs or repeats, in the order of ``doc_id`` with NULL last.

    That is ``doc_id`` itself where it can serve. Otherwise the documents are
    sorted, numbered and stored, so every later read finds the same numbers.
    """
    unfit = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if unfit.isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _without(docs: DataFrame, found: DataFrame, condition: str) -> DataFrame:
    """``docs`` without the documents whose row in ``found`` (``_row`` and more) meets the condition.

    The rejected keys are stored first, so Spark knows their number when it chooses
    the join and moves the texts only if they are too many to broadcast.
    """
    rejected = stored(found.where(condition).select(F.col("_row").alias("_rejected")), "rejected")
    return docs.join(rejected, F.col("_row") == F.col("_rejected"), "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those whose text is NULL or has no letter.

    Any text with a letter gets one of the languages that the labelled documents
    teach, however low its score, and stays. It also stays if they teach none.
    """
    docs = _with_row_keys(docs)
    model = language.fit_language_model(docs, key="_row")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).drop("_row")
    found = language.identify_languages(docs, model, key="_row")
    return _without(docs, found, "lang_pred = 'und'")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Of rows with the same id and text one is kept, and a NULL id counts as the
    largest. Texts without words are copies of nothing, so all of them stay.
    """
    docs = _with_row_keys(docs)
    return _without(docs, set_join.near_duplicates(docs, key="_row"), "_row <> component_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left.

    In a text with cuts, characters that a cut went through are dropped, as are
    replacement characters. ``n_chars`` is counted anew. Documents are ordered
    by id, those without one last; rows that share an id are documents of their own.
    """
    docs = _with_row_keys(docs)
    kept = (substring_dedup.remove_repeats(docs, key="_row").where("n_removed < n_bytes")
            .select(F.col("_row").alias("_cut"), F.col("n_removed").alias("_removed"), F.col("kept").alias("_kept")))
    text = F.make_valid_utf8(F.col("_kept").cast("string"))
    text = F.when(F.col("_removed") > 0, F.replace(text, F.lit("\ufffd"), F.lit(""))).otherwise(text)
    rest = docs.drop("text", "n_chars").join(kept, F.col("_row") == F.col("_cut"))
    columns = [c for c in docs.columns if c != "_row"]
    return rest.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the remaining documents into batches of similar lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
