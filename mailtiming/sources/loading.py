"""Load raw extracts into clean tables.

The event log is read with its declared schema, unusable rows go to a
quarantine table with the rule they broke, tracker replays (copies of one
event id) are dropped, and the clean table is written partitioned by event
date. Subscriber extracts lose their exact repeated rows and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtiming.sinks.storage import overwrite_partitions, read_back, write_table
from mailtiming.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "user_id", "list_id", "campaign_id", "probe_id", "event_ts",
                 "logged_ts", "agent"]

def event_rules() -> list[tuple[str, F.Column]]:
    """Rules that make an event unusable, checked in this order."""
    return [
        ("event_id_missing", F.col("event_id").isNull()),
        ("user_id_missing", F.col("user_id").isNull()),
        ("campaign_id_missing", F.col("campaign_id").isNull()),
        ("event_ts_missing", F.col("event_ts").isNull()),
        ("logged_before_event", F.col("logged_ts") < F.col("event_ts")),
    ]


def broken_rule() -> F.Column:
    """Name of the first rule a row breaks, NULL when usable."""
    expr = None
    for name, cond in event_rules():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean events (one row per event id, with ``event_date``) and quarantined rows."""
    ruled = raw.select(*EVENT_COLUMNS, broken_rule().alias("rule"))
    quarantine = ruled.where(F.col("rule").isNotNull())
    clean = (ruled.where(F.col("rule").isNull()).drop("rule")
             .dropDuplicates(["event_id"])
             .withColumn("event_date", F.to_date("event_ts")))
    return clean, quarantine


def load_mail_events(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Write the clean event table and the quarantine; return the clean table.

    Clean partitions are replaced one by one, so a rerun after a stop
    rewrites the same partitions and leaves the same table.
    """
    raw = read_table(spark, data_dir, "mail_events")
    clean, quarantine = split_events(raw)
    write_table(quarantine, f"{location}/quarantine")
    overwrite_partitions(clean, f"{location}/events", ["event_date"])
    return read_back(spark, f"{location}/events", [*EVENT_COLUMNS, "event_date"])


SUBSCRIBER_EXTRACTS = ["subscribers", "subscriber_locales", "optin_prefs", "view_totals",
                       "customer_accounts"]


def stage_table(spark: SparkSession, data_dir: str, name: str, location: str) -> DataFrame:
    """Write one extract without exact repeated rows; return its load statistics."""
    raw = read_table(spark, data_dir, name)
    write_table(raw.distinct(), f"{location}/{name}")
    kept = read_back(spark, f"{location}/{name}").agg(F.count(F.lit(1)).alias("rows_kept"))
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                   F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_first"))
    return read.select(F.lit(name.lower()).alias("table_name"), "rows_read",
                       kept.select("rows_kept").scalar().alias("rows_kept"), "null_first")


def stage_subscriber_tables(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Stage every subscriber extract; one statistics row per table."""
    for name in SUBSCRIBER_EXTRACTS:
        read_table(spark, data_dir, name)
    stats = [stage_table(spark, data_dir, name, location) for name in SUBSCRIBER_EXTRACTS]
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    write_table(out, f"{location}/_stats")
    return read_back(spark, f"{location}/_stats", ["table_name", "rows_read", "rows_kept", "null_first"])
