"""Learned send-time models: slot propensities, behaviour clusters, adaptive allocation.

All three start from the weekday-hour cells of
:mod:`mailtiming.operators.activity` and stay in Spark: smoothing and
ranking are aggregates and windows over at most 168 cells per user, the
clustering is MLlib's distributed k-means, and allocation draws its random
numbers from a hash, so results are reproducible.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.functions.slots import hour_of_slot, slot_index, weekday_of_slot
from mailtiming.functions.time import event_window
from mailtiming.settings import parse_ts
from mailtiming.operators.preferences import default_slot
from mailtiming.operators.triggers import (
    SEND_END_HOUR, SEND_START_HOUR, mode_is, random_slot, with_requests,
)

SLOTS = 168


def population_slot_share(cells: DataFrame) -> DataFrame:
    """Share of all counted events per slot, add-one smoothed over all 168 slots."""
    spark = cells.sparkSession
    grid = spark.range(SLOTS).select(weekday_of_slot(F.col("id")).alias("weekday"),
                                     hour_of_slot(F.col("id")).alias("hour"))
    per = cells.groupBy("weekday", "hour").agg(F.sum("opens").alias("n"))
    total = per.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    return (grid.join(per, ["weekday", "hour"], "left")
            .select("weekday", "hour",
                    ((F.coalesce(F.col("n"), F.lit(0)) + 1) / (total + F.lit(SLOTS))).alias("share")))


def open_propensity(members: DataFrame, cells: DataFrame, prior_strength: float = 8.0,
                    top_k: int = 3) -> DataFrame:
    """Each member's probability of opening in each weekday-hour slot, top ``top_k``.

    The probability that a member's next open falls in slot s is the
    Dirichlet-smoothed share ``(c_us + a * pi_s) / (C_u + a)``: the member's
    own count ``c_us`` out of ``C_u``, pulled toward the population share
    ``pi_s`` with strength ``a``. Members without cells get the population
    ranking. A slot the member never used can only rank by ``pi_s``, so the
    candidates are the member's cells plus the population's top slots,
    which avoids expanding every member to all 168 slots. A member's candidates
    stay in one row until they are ranked, so no task sorts or compares them all.

    Columns: ``user_id, rank, weekday, hour, probability, history_opens``.
    """
    pop = population_slot_share(cells).withColumn("slot", slot_index("weekday", "hour"))
    shares = pop.agg(F.array_sort(F.collect_list(F.struct("slot", "share")))["share"]).scalar()
    top = (pop.orderBy(F.desc("share"), "slot").limit(top_k).agg(F.collect_list("slot"))).scalar()
    own = (cells.groupBy("user_id", slot_index("weekday", "hour").alias("slot")).agg(F.sum("opens").alias("c"))
           .groupBy("user_id").agg(F.collect_list(F.struct("slot", "c")).alias("own"), F.sum("c").alias("total")))
    base = members.select("user_id").join(own, "user_id", "left").select(
        "user_id", F.coalesce("own", F.array().cast("array<struct<slot: int, c: bigint>>")).alias("own"),
        F.coalesce("total", F.lit(0)).alias("total"), shares.alias("shares"), top.alias("top"))
    unused = F.transform(F.array_except("top", F.col("own")["slot"]), lambda slot: F.struct(slot.alias("slot"), F.lit(0).cast("long").alias("c")))
    a = F.lit(prior_strength)

    def scored(x: F.Column) -> F.Column:
        probability = (x["c"] + a * F.get("shares", x["slot"])) / (F.col("total") + a)
        return F.struct((-probability).alias("order"), x["slot"].alias("slot"))

    ranked = F.slice(F.array_sort(F.transform(F.concat("own", unused), scored)), 1, top_k)
    return (base.select("user_id", "total", F.posexplode(ranked).alias("pos", "s"))
            .select("user_id", (F.col("pos") + 1).alias("rank"), weekday_of_slot(F.col("s.slot")).alias("weekday"),
                    hour_of_slot(F.col("s.slot")).alias("hour"), (-F.col("s.order")).alias("probability"),
                    F.col("total").cast("long").alias("history_opens")))


def slot_vectors(cells: DataFrame) -> DataFrame:
    """Per user a dense 168-slot vector of their share of counted events."""
    from pyspark.ml.functions import array_to_vector

    per = cells.groupBy("user_id", "weekday", "hour").agg(F.sum("opens").alias("c"))
    tot = per.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct(slot_index("weekday", "hour"), F.col("c"))))
        .alias("m"), F.sum("c").alias("total"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0)).cast("double")
                        / F.col("total"))
    return tot.select("user_id", array_to_vector(dense).alias("features"))


def send_time_clusters(cells: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster users by their normalised weekday-hour activity with k-means.

    Each cluster's send-time default is its slot with the most cells, as
    for the population default. Columns: ``user_id, cluster,
    cluster_weekday, cluster_hour``.
    """
    from pyspark.ml.clustering import KMeans

    vectors = slot_vectors(cells)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).select("user_id", F.col("cluster").cast("int"))
    defaults = default_slot(cells.join(assigned, "user_id"), by=("cluster",)).select(
        "cluster", F.col("weekday").alias("cluster_weekday"), F.col("hour").alias("cluster_hour"))
    return assigned.join(F.broadcast(defaults), "cluster", "left").select(
        "user_id", "cluster", "cluster_weekday", "cluster_hour")


def send_outcomes(events: DataFrame, start, end, response_hours: int = 72) -> DataFrame:
    """First sends and whether the same user opened that campaign within ``response_hours``.

    Only sends whose response time is over by ``end`` count, so nothing after
    ``end`` is read and a recent send is no failure: they fall in
    ``(start, end - response_hours]``. Columns: ``user_id, campaign_id, weekday, hour, opened``.

    Each (user, campaign) keeps its first send; the opens of the pair at or
    after it join on the pair and reduce to the first such open.
    """
    last_send = parse_ts(end) - timedelta(hours=response_hours)
    sends = (events.where((F.col("probe_id") == 0) & event_window(events, start, last_send))
             .groupBy("user_id", "campaign_id").agg(F.min("event_ts").alias("sent_ts")))
    opens = events.where((F.col("probe_id") < 0) & event_window(events, start, end)).select(
        "user_id", "campaign_id", F.col("event_ts").alias("open_ts"))
    first = (sends.join(opens, ["user_id", "campaign_id"], "left")
             .groupBy("user_id", "campaign_id", "sent_ts")
             .agg(F.min(F.when(F.col("open_ts") >= F.col("sent_ts"), F.col("open_ts"))).alias("first_open")))
    horizon = F.col("sent_ts") + F.make_dt_interval(F.lit(0), F.lit(response_hours))
    opened = F.coalesce(F.col("first_open") <= horizon, F.lit(False))
    return first.select("user_id", "campaign_id", F.dayofweek("sent_ts").alias("weekday"),
                        F.hour("sent_ts").alias("hour"), opened.alias("opened"))


def slot_uplift(profiles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Open rate of sends in the recipient's preferred slot against all other sends.

    Always two rows, ``preferred`` and ``other``: ``arm, sends, opened, open_rate``.
    """
    p = profiles.select("user_id", "preferred_weekday", "preferred_hour")
    in_pref = (F.col("weekday") == F.col("preferred_weekday")) & (F.col("hour") == F.col("preferred_hour"))
    per = (outcomes.join(p, "user_id")
           .groupBy(F.when(F.coalesce(in_pref, F.lit(False)), "preferred").otherwise("other").alias("arm"))
           .agg(F.count(F.lit(1)).alias("sends"), F.count(F.when(F.col("opened"), 1)).alias("opened")))
    arms = profiles.sparkSession.createDataFrame([("preferred",), ("other",)], "arm string")
    j = arms.join(per, "arm", "left")
    return j.select("arm", F.coalesce("sends", F.lit(0)).alias("sends"),
                    F.coalesce("opened", F.lit(0)).alias("opened"),
                    F.when(F.col("sends") > 0, F.col("opened") / F.col("sends")).alias("open_rate"))


def arm_rates(profiles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per user, sends and opens of sends in the preferred slot and elsewhere."""
    j = outcomes.join(profiles.select("user_id", "preferred_weekday", "preferred_hour"), "user_id")
    in_pref = (F.col("weekday") == F.col("preferred_weekday")) & (F.col("hour") == F.col("preferred_hour"))
    return j.groupBy("user_id").agg(
        F.count(F.when(in_pref, 1)).alias("pref_sends"),
        F.count(F.when(in_pref & F.col("opened"), 1)).alias("pref_opens"),
        F.count(F.when(~in_pref, 1)).alias("other_sends"),
        F.count(F.when(~in_pref & F.col("opened"), 1)).alias("other_opens"))


def _uniform(user_id: str, campaign_id: str, seed: int) -> F.Column:
    """A reproducible number in [0, 1) from a hash of user, campaign and seed."""
    text = F.concat_ws(":", F.col(user_id).cast("string"), F.col(campaign_id).cast("string"),
                       F.lit(f"explore-{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))


def adaptive_allocation(profiles: DataFrame, rates: DataFrame, requests: DataFrame, seed: int,
                        min_explore: float = 0.05, max_explore: float = 0.5) -> DataFrame:
    """Send each member either at their preferred slot or at a random exploration slot.

    With Beta(1 + opens, 1 + misses) posteriors for the two arms, the
    exploration probability is the chance that exploring beats the
    preferred slot, from a normal approximation (logistic form), clipped to
    ``[min_explore, max_explore]``. A member whose preferred slot lies
    outside the 9-21 sending grid always explores. The draw is a hash of
    member, campaign and seed, so a rerun allocates the same way.

    Columns: ``request_id, campaign_id, user_id, start_ts, arm, explore_probability``.
    """
    def beta(opens, sends):
        a = F.col(opens) + 1
        b = F.col(sends) - F.col(opens) + 1
        return a / (a + b), a * b / ((a + b) * (a + b) * (a + b + 1))

    r = profiles.select("user_id", "preferred_weekday", "preferred_hour").join(rates, "user_id", "left")
    r = r.fillna(0, ["pref_sends", "pref_opens", "other_sends", "other_opens"])
    mp, vp = beta("pref_opens", "pref_sends")
    mo, vo = beta("other_opens", "other_sends")
    z = (mo - mp) / F.sqrt(vp + vo)
    p_explore = F.least(F.greatest(1 / (1 + F.exp(-1.702 * z)), F.lit(min_explore)), F.lit(max_explore))
    in_grid = F.col("preferred_hour").between(SEND_START_HOUR, SEND_END_HOUR)
    r = r.select("user_id", "preferred_weekday", "preferred_hour",
                 F.when(in_grid, p_explore).otherwise(F.lit(1.0)).alias("explore_probability"))
    weekly = requests.where(mode_is("week") & F.col("start_date").isNotNull()).select(
        "request_id", "campaign_id", "start_date")
    rows = with_requests(r, weekly)
    explore = _uniform("user_id", "campaign_id", seed) < F.col("explore_probability")
    s = random_slot("user_id", "campaign_id", seed)
    hours = SEND_END_HOUR - SEND_START_HOUR + 1
    random_ts = F.timestamp_add("HOUR", F.lit(SEND_START_HOUR) + F.pmod(s, F.lit(hours)),
                                F.date_add("start_date", F.floor(s / hours).cast("int")).cast("timestamp_ntz"))
    # The preferred weekday's first date on or after the start date.
    offset = F.pmod(F.col("preferred_weekday") - F.dayofweek("start_date"), F.lit(7))
    pref_ts = F.timestamp_add("HOUR", F.col("preferred_hour"),
                              F.date_add("start_date", offset.cast("int")).cast("timestamp_ntz"))
    return rows.select(
        "request_id", F.col("campaign_id").cast("long"), F.col("user_id").cast("long"),
        F.when(explore, random_ts).otherwise(pref_ts).alias("start_ts"),
        F.when(explore, F.lit("explore")).otherwise(F.lit("preferred")).alias("arm"),
        "explore_probability")
