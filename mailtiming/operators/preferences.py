"""Choosing each user's send time from their cells, and the defaults.

``pick="strongest"`` ranks weekdays and hours by their largest cell,
largest first. ``pick="weakest"`` keeps the legacy ascending order, which picks
the weakest observed time, for comparison with older tables; it ranks by the largest
cell too, so the chosen weekday is the one whose peak is lowest, not the
lowest cell. Ties always go to the lowest weekday (Sunday = 1), then the
lowest hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.functions.slots import (
    HOUR_BITS, SLOT_BITS, WEEKDAY_BITS, hour_of_slot, pack_high_first, pack_low_first,
    slot_index, unpack_high_first, unpack_low, weekday_of_slot, count_of,
)
from mailtiming.functions.time import ts_lit
from mailtiming.schemas import PROFILE_COLUMNS

PICKS = ("strongest", "weakest")


def _check_pick(pick: str) -> None:
    if pick not in PICKS:
        raise ValueError(f"pick must be one of {PICKS}, not {pick!r}")


def preferences(cells: DataFrame, pick: str = "strongest", by: tuple[str, ...] = ()) -> DataFrame:
    """Preferred weekday, hour on that weekday, and best hour per user.

    Columns: ``*by, user_id, preferred_weekday, preferred_hour, best_hour``;
    one row per user with at least one cell.
    """
    _check_pick(pick)
    keys = [*by, "user_id"]
    if pick == "strongest":
        # The strongest weekday's peak is the user's largest cell, so the
        # preferred slot is simply the largest cell; the best hour is the
        # hour of the largest cell, ties to the lowest hour.
        packed = (cells.groupBy(*keys).agg(
            F.max(pack_high_first("opens", slot_index("weekday", "hour"), SLOT_BITS)).alias("slot_key"),
            F.max(pack_high_first("opens", "hour", HOUR_BITS)).alias("hour_key"),
        ))
        slot = unpack_high_first(F.col("slot_key"), SLOT_BITS)
        return packed.select(
            *keys,
            weekday_of_slot(slot).alias("preferred_weekday"),
            hour_of_slot(slot).alias("preferred_hour"),
            unpack_high_first(F.col("hour_key"), HOUR_BITS).alias("best_hour"),
        )
    # Weakest: rank weekdays (and hours) by their peak cell, ascending.
    weekday_peaks = cells.groupBy(*keys, "weekday").agg(F.max("opens").alias("peak"))
    weekday = (weekday_peaks.groupBy(*keys)
               .agg(F.min(pack_low_first("peak", "weekday", WEEKDAY_BITS)).alias("k"))
               .select(*keys, unpack_low(F.col("k"), WEEKDAY_BITS).alias("preferred_weekday")))
    on_day = (cells.join(weekday, keys)
              .where(F.col("weekday") == F.col("preferred_weekday"))
              .groupBy(*keys, "preferred_weekday", "hour").agg(F.max("opens").alias("peak"))
              .groupBy(*keys, "preferred_weekday")
              .agg(F.min(pack_low_first("peak", "hour", HOUR_BITS)).alias("k"))
              .select(*keys, "preferred_weekday",
                      unpack_low(F.col("k"), HOUR_BITS).alias("preferred_hour")))
    best = (cells.groupBy(*keys, "hour").agg(F.max("opens").alias("peak"))
            .groupBy(*keys).agg(F.min(pack_low_first("peak", "hour", HOUR_BITS)).alias("k"))
            .select(*keys, unpack_low(F.col("k"), HOUR_BITS).alias("best_hour")))
    return on_day.join(best, keys).select(*keys, "preferred_weekday", "preferred_hour", "best_hour")


def preferred_weekday(cells: DataFrame, pick: str = "strongest") -> DataFrame:
    """Per user, the weekday whose largest cell ranks first."""
    return preferences(cells, pick).select("user_id", "preferred_weekday")


def preferred_hour(cells: DataFrame, pick: str = "strongest") -> DataFrame:
    """Per user, the preferred weekday and the first-ranked hour on it."""
    return preferences(cells, pick).select("user_id", "preferred_weekday", "preferred_hour")


def best_hour(cells: DataFrame, pick: str = "strongest") -> DataFrame:
    """Per user, the hour whose largest cell over all weekdays ranks first."""
    return preferences(cells, pick).select("user_id", "best_hour")


def default_slot(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The slot holding the most cells (users), ties to the lowest slot.

    Without ``by`` this is a global aggregate: exactly one row, NULL in both
    columns when there are no cells. Columns: ``*by, weekday, hour``.
    """
    per_slot = (cells.groupBy(*by, "weekday", "hour").agg(F.count(F.lit(1)).alias("cells")))
    top = per_slot.groupBy(*by).agg(
        F.max(pack_high_first("cells", slot_index("weekday", "hour"), SLOT_BITS)).alias("k"))
    slot = unpack_high_first(F.col("k"), SLOT_BITS)
    return top.select(*by, weekday_of_slot(slot).alias("weekday"), hour_of_slot(slot).alias("hour"))


def default_hour(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The hour holding the most cells over all weekdays, ties to the lowest.

    Exactly one row without ``by``; NULL when there are no cells.
    """
    per_hour = cells.groupBy(*by, "hour").agg(F.count(F.lit(1)).alias("cells"))
    top = per_hour.groupBy(*by).agg(F.max(pack_high_first("cells", "hour", HOUR_BITS)).alias("k"))
    return top.select(*by, unpack_high_first(F.col("k"), HOUR_BITS).alias("hour"))


def defaults(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Default slot and hour together: ``*by, weekday, hour, best_hour``."""
    slot = default_slot(cells, by)
    hour = default_hour(cells, by).withColumnRenamed("hour", "best_hour")
    if not by:
        return slot.select(
            "weekday", "hour", hour.select(F.col("best_hour")).scalar().alias("best_hour"))
    return slot.join(hour, list(by), "full_outer")


def default_slot_by_segment(visits: DataFrame, accounts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Defaults per customer country and per campaign kind.

    ``visits`` hold a user's ``user_id, campaign_id, weekday, hour``. A user counts
    once per slot and segment; visits without a country or kind are left out of
    that segmentation only. Columns: ``segment_by, segment, weekday, hour, best_hour``.
    """
    def segmented(name: str, side: DataFrame, key: str, value: str) -> DataFrame:
        known = side.where(F.col(value).isNotNull()).select(key, F.col(value).cast("string").alias("segment"))
        slots = visits.select(*{"user_id": 0, key: 0, "weekday": 0, "hour": 0}).distinct()
        return slots.join(known, key).select(F.lit(name).alias("segment_by"), "segment", "user_id", "weekday", "hour")

    cells = (segmented("customer_country", accounts, "user_id", "country_id")
             .unionByName(segmented("campaign_kind", campaigns, "campaign_id", "kind")).distinct())
    return defaults(cells, ("segment_by", "segment"))


def top_cell(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The slot with the most cells and its count, as ``count_of`` decodes it."""
    per_slot = cells.groupBy(*by, "weekday", "hour").agg(F.count(F.lit(1)).alias("cells"))
    top = per_slot.groupBy(*by).agg(
        F.max(pack_high_first("cells", slot_index("weekday", "hour"), SLOT_BITS)).alias("k"))
    slot = unpack_high_first(F.col("k"), SLOT_BITS)
    return top.select(*by, weekday_of_slot(slot).alias("weekday"), hour_of_slot(slot).alias("hour"),
                      count_of(F.col("k"), SLOT_BITS).alias("cells"))


def apply_preferences(profiles: DataFrame, prefs: DataFrame, as_of) -> DataFrame:
    """Write preferences into profiles of users that have them.

    Those profiles take the three choices, ``has_default = false`` and
    ``modified_ts = as_of``; every other profile keeps its values.
    """
    p = prefs.select("user_id",
                     F.col("preferred_weekday").alias("p_weekday"),
                     F.col("preferred_hour").alias("p_hour"),
                     F.col("best_hour").alias("p_best"),
                     F.lit(True).alias("scored"))
    hit = F.col("scored").isNotNull()
    return (profiles.join(p, "user_id", "left")
            .select(
                "user_id", "list_id", "locale_id",
                F.when(hit, F.col("p_weekday")).otherwise(F.col("preferred_weekday")).alias("preferred_weekday"),
                F.when(hit, F.col("p_hour")).otherwise(F.col("preferred_hour")).alias("preferred_hour"),
                F.when(hit, F.col("p_best")).otherwise(F.col("best_hour")).alias("best_hour"),
                F.when(hit, F.lit(False)).otherwise(F.col("has_default")).alias("has_default"),
                "created_ts",
                F.when(hit, ts_lit(as_of)).otherwise(F.col("modified_ts")).alias("modified_ts"),
            ))


def fill_defaults(profiles: DataFrame, cells: DataFrame, as_of) -> DataFrame:
    """Give profiles of users without cells the population defaults.

    Those rows get the default slot and hour, ``has_default = true`` and
    ``modified_ts = as_of``, whatever they held; other rows are unchanged.
    The defaults are a one-row aggregate used as a scalar subquery, so no
    join is needed; with no cells at all they are NULL.
    """
    d = defaults(cells).select(F.struct("weekday", "hour", "best_hour").alias("d")).scalar()
    counted = cells.select("user_id").distinct().withColumn("has_cells", F.lit(True))
    lacking = F.col("has_cells").isNull()
    return (profiles.join(counted, "user_id", "left")
            .select(
                "user_id", "list_id", "locale_id",
                F.when(lacking, d.getField("weekday")).otherwise(F.col("preferred_weekday")).alias("preferred_weekday"),
                F.when(lacking, d.getField("hour")).otherwise(F.col("preferred_hour")).alias("preferred_hour"),
                F.when(lacking, d.getField("best_hour")).otherwise(F.col("best_hour")).alias("best_hour"),
                F.when(lacking, F.lit(True)).otherwise(F.col("has_default")).alias("has_default"),
                "created_ts",
                F.when(lacking, ts_lit(as_of)).otherwise(F.col("modified_ts")).alias("modified_ts"),
            ))


def build_profiles(members: DataFrame, cells: DataFrame, list_id: int, as_of,
                   pick: str = "strongest") -> DataFrame:
    """One profile per audience member from its cells, in a single plan.

    Equals enrolling ``members`` into an empty table, applying the
    preferences and filling the defaults, with both stamps at ``as_of``.
    """
    prefs = preferences(cells, pick).withColumn("scored", F.lit(True))
    d = defaults(cells).select(F.struct("weekday", "hour", "best_hour").alias("d")).scalar()
    hit = F.col("scored").isNotNull()
    stamp = ts_lit(as_of)
    return (members.select("user_id", "locale_id").join(prefs, "user_id", "left")
            .select(
                F.col("user_id").cast("long"),
                F.lit(list_id).cast("long").alias("list_id"),
                F.col("locale_id").cast("int"),
                F.when(hit, F.col("preferred_weekday")).otherwise(d.getField("weekday")).alias("preferred_weekday"),
                F.when(hit, F.col("preferred_hour")).otherwise(d.getField("hour")).alias("preferred_hour"),
                F.when(hit, F.col("best_hour")).otherwise(d.getField("best_hour")).alias("best_hour"),
                (~hit).alias("has_default"),
                stamp.alias("created_ts"),
                stamp.alias("modified_ts"),
            ).select(*PROFILE_COLUMNS))


def build_profiles_by(members: DataFrame, cells: DataFrame, by: list[str], list_id: int,
                      as_of, pick: str = "strongest") -> DataFrame:
    """:func:`build_profiles` for several groups at once (countries, runs).

    ``members`` and ``cells`` both carry the ``by`` columns; each group is
    scored and defaulted from its own cells. The defaults hold one row
    per group (a country, a run date) and are broadcast, so that profiles never
    shuffle on the few group values.
    """
    keys = tuple(by)
    prefs = preferences(cells, pick, keys).withColumn("scored", F.lit(True))
    dflt = defaults(cells, keys).select(
        *keys, F.col("weekday").alias("d_weekday"), F.col("hour").alias("d_hour"),
        F.col("best_hour").alias("d_best"))
    hit = F.col("scored").isNotNull()
    stamp = ts_lit(as_of) if as_of is not None else None
    out = (members.join(prefs, [*keys, "user_id"], "left")
           .join(F.broadcast(dflt), list(keys), "left")
           .select(
               *keys,
               F.col("user_id").cast("long"),
               F.lit(list_id).cast("long").alias("list_id"),
               F.col("locale_id").cast("int"),
               F.when(hit, F.col("preferred_weekday")).otherwise(F.col("d_weekday")).alias("preferred_weekday"),
               F.when(hit, F.col("preferred_hour")).otherwise(F.col("d_hour")).alias("preferred_hour"),
               F.when(hit, F.col("best_hour")).otherwise(F.col("d_best")).alias("best_hour"),
               (~hit).alias("has_default"),
           ))
    if stamp is not None:
        out = out.withColumn("created_ts", stamp).withColumn("modified_ts", stamp)
    return out
