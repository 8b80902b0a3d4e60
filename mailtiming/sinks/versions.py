"""Tables that a run replaces as a whole while others may still read them.

Every run writes a new folder and names it in a small log once it is complete. Readers take the
last one named, so they never find half a table, and a table that is being read stays as it
is. Folders of earlier runs stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mailtiming.sinks.storage import append_table, table_exists


def _last(spark: SparkSession, location: str):
    log = f"{location}/_versions"
    if not table_exists(spark, log):
        return None
    return spark.read.parquet(log).orderBy(F.desc("number")).first()


def current_version(spark: SparkSession, location: str, label: str | None = None) -> str | None:
    """The folder of the last complete version; None without one, or if its label differs from ``label``."""
    last = _last(spark, location)
    return None if last is None or label not in (None, last["label"]) else f"{location}/v{last['number']}"


def publish_version(spark: SparkSession, location: str, label: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the current version.

    A folder that a stopped run left unnamed is written again.
    """
    last = _last(spark, location)
    number = 1 if last is None else last["number"] + 1
    write(f"{location}/v{number}")
    append_table(spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(label).alias("label")),
                 f"{location}/_versions")
    return f"{location}/v{number}"
