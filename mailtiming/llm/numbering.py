"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells that each group is cut into, so no task orders a whole group.
CELLS = 256


def with_slots(df: DataFrame, group: str, key: Column, name: str = "slot") -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps inside each value of ``group``.

    Rows are spread over ``CELLS`` cells per group by a hash of ``key``; cells
    are counted first and each row's number is its place in its cell plus the
    rows of the cells before it. Only the counts (at most groups times
    ``CELLS`` rows) are broadcast. Rows with equal keys take neighbouring
    numbers in any order; a NULL group is numbered like any other.
    """
    cells = df.withColumn("_key", key).withColumn("_cell", F.pmod(F.xxhash64("_key"), F.lit(CELLS)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_in"))
              .agg(F.count("*").alias("_rows"))
              .select("_group", "_in", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(group, "_cell").orderBy("_key"))
    placed = cells.withColumn("_place", place.cast("long"))
    same = placed[group].eqNullSafe(starts["_group"]) & (placed["_cell"] == starts["_in"])
    return (placed.join(F.broadcast(starts), same)
            .withColumn(name, F.col("_start") + F.col("_place") - 1)
            .drop("_key", "_cell", "_place", "_group", "_in", "_start"))
