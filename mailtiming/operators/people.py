"""Subscribers who are one person, and tables in which each person is one user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replaced_users(subscribers: DataFrame) -> DataFrame:
    """Users who share an e-mail address with one of a lower id: ``user_id, kept_user_id``.

    Addresses are compared without case and surrounding spaces; an empty one is shared with nobody. The lowest
    id of each address is found in partial aggregates, so an address of many users is no burden.
    """
    address = F.lower(F.trim("email"))
    known = subscribers.where(F.length(address) > 0).select("user_id", address.alias("address"))
    kept = known.groupBy("address").agg(F.min("user_id").alias("kept_user_id"), F.max("user_id").alias("last"))
    return (known.join(kept.where("last > kept_user_id"), "address").where("user_id > kept_user_id")
            .select("user_id", "kept_user_id").distinct())


def with_kept_users(table: DataFrame, replaced: DataFrame, one_row_each: bool) -> DataFrame:
    """``table`` with every replaced user id changed to the kept one.

    With ``one_row_each`` a person's row with the lowest user id stays and their others go, which is the kept
    user's own row if there is one. Other users' rows are left as they are.
    """
    rows = table.join(replaced, "user_id", "left")
    if one_row_each:
        merged = replaced.select("kept_user_id", "user_id").unionByName(
            replaced.select("kept_user_id", F.col("kept_user_id").alias("user_id")).distinct())
        first = table.select("user_id").join(merged, "user_id").groupBy("kept_user_id").agg(F.min("user_id").alias("first"))
        dropped = merged.join(first, "kept_user_id").where("user_id <> first").select("user_id")
        rows = rows.join(dropped, "user_id", "left_anti")
    return rows.withColumn("user_id", F.coalesce("kept_user_id", "user_id")).select(*table.columns)
