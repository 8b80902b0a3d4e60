"""Exact and approximate order statistics per group, without gathering a group.

``percentile_approx`` merges small quantile summaries map-side, so a hot
group never reaches one task whole. :func:`exact_lower_quantile` uses those
summaries to bracket the wanted rank, counts the values below the bracket,
and ranks only the values inside it, which the summary's error bound keeps
to a small share of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtiming.sinks.storage import fits_broadcast

ACCURACY = 10_000


def _band_pick(vals: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the k-th smallest value, given a bracket ``[lo, hi]`` holding it.

    One aggregation counts the values below ``lo`` (as a single row that
    sorts first) and the values inside the bracket by value; a running sum
    over those few rows finds the k-th. Also returns whether the bracket
    really held the k-th value.
    """
    tagged = vals.join(bounds, keys).where(F.col("v") <= F.col("hi"))
    below = F.col("v") < F.col("lo")
    counted = (tagged.groupBy(*keys, "n", "k", below.alias("is_below"),
                              F.when(~below, F.col("v")).alias("value"))
               .agg(F.count(F.lit(1)).alias("c")))
    w = (Window.partitionBy(*keys).orderBy(F.desc("is_below"), "value")
         .rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("cum", F.sum("c").over(w)).withColumn(
        "before", F.col("cum") - F.col("c"))
    hit = ranked.where(~F.col("is_below") & (F.col("before") < F.col("k")) & (F.col("cum") >= F.col("k")))
    return hit.select(*keys, "n", F.col("value").alias("q"))


def exact_lower_quantile(df: DataFrame, keys: list[str], value: str, q: float,
                         count_name: str = "n", out_name: str = "quantile",
                         accuracy: int = ACCURACY) -> DataFrame:
    """The ``ceil(q * n)``-th smallest ``value`` per group (the lower median at 0.5).

    Columns: ``*keys, count_name, out_name``. Groups with no values have no
    row; NULL values are ignored. Reads the input four times (number of groups,
    summaries, bracket, and the rare groups whose bracket missed); store an
    expensive input first. The brackets are broadcast when the groups are
    counted to be few, so that a hot group's values stay where they are.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    shared = F.broadcast if fits_broadcast(vals.select(*keys).distinct()) else (lambda bounds: bounds)
    margin = 4.0 / accuracy
    stats = (vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy).alias("b"),
        F.min("v").alias("lo_all"), F.max("v").alias("hi_all"))
        .select(*keys, "n", F.greatest(F.ceil(F.col("n") * q), F.lit(1)).cast("long").alias("k"),
                F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"), "lo_all", "hi_all"))
    bracketed = _band_pick(vals, shared(stats.select(*keys, "n", "k", "lo", "hi")), keys)
    # The summary's rank error bound keeps the k-th value inside the bracket;
    # any group where it did not is answered again over its whole range.
    missed = stats.join(bracketed.select(*keys), keys, "left_anti").select(
        *keys, "n", "k", F.col("lo_all").alias("lo"), F.col("hi_all").alias("hi"))
    whole = _band_pick(vals, shared(missed), keys)
    return bracketed.unionByName(whole).select(
        *keys, F.col("n").alias(count_name), F.col("q").alias(out_name))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float],
                     accuracy: int = ACCURACY) -> DataFrame:
    """Count and ``percentile_approx`` values per group: ``*keys, n, q``."""
    return df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"),
                                 F.percentile_approx(value, qs, accuracy).alias("q"))
