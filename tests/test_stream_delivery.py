"""Streaming jobs read a dataset folder, in whatever order its files arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from mailtiming.functions.time import mean_timestamp


def test_mean_just_under_a_whole_microsecond(spark):
    rows = spark.range(3_000_000).select(F.expr("timestamp_ntz'1970-01-01 00:00:00'").alias("zero"), "id")
    near_two = F.when(F.col("id") == 0, F.expr("timestamp_ntz'1970-01-01 00:00:00.000001'")).otherwise(
        F.expr("timestamp_ntz'1970-01-01 00:00:00.000002'"))
    assert rows.select(near_two.alias("ts")).agg(mean_timestamp("ts")).first()[0].microsecond == 1
