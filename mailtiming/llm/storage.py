"""Intermediate tables of a run, in the folder shared by driver and executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mailtiming.sinks.storage import storage_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job; never reused, so reruns cannot mix."""
    return f"{storage_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
