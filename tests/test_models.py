"""Learned models: held-out accuracy, brute-force assignment and reproducible allocation."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from mailtiming.operators import models
from mailtiming.operators.activity import cells_for_members
from mailtiming.plans import modeling
from mailtiming.plans.common import country_audience, scoring_cells, tables
from mailtiming.settings import DEFAULT_SETTINGS


def test_propensity_beats_population_on_held_out_month(spark, sf01):
    s = replace(DEFAULT_SETTINGS, as_of="2026-11-01 00:00:00")
    t = tables(spark, sf01)
    members = country_audience(t, s)
    train = scoring_cells(t, s)
    model = models.open_propensity(members, train, top_k=168)
    later = cells_for_members(t.mail_events, members, t.view_totals, 1, "2026-12-01 00:00:00", 30)
    pop = models.population_slot_share(train)
    j = (later.join(model, ["user_id", "weekday", "hour"], "left")
         .join(pop, ["weekday", "hour"], "left")
         .join(train.groupBy("user_id").agg(F.sum("opens").alias("hist")), "user_id"))
    rows = j.select("opens", "probability", "share").collect()
    assert rows
    floor = 1e-6
    ll_model = sum(r["opens"] * math.log(max(r["probability"] or floor, floor)) for r in rows)
    ll_pop = sum(r["opens"] * math.log(max(r["share"] or floor, floor)) for r in rows)
    assert ll_model > ll_pop


def test_propensity_top_slots_are_ranked_distributions(spark, sf01):
    got = modeling.open_propensity_model(spark, sf01)
    assert got.groupBy("user_id").count().where("count != 3").count() == 0
    full = models.open_propensity(country_audience(tables(spark, sf01), DEFAULT_SETTINGS),
                                  scoring_cells(tables(spark, sf01), DEFAULT_SETTINGS), top_k=168)
    sums = full.groupBy("user_id").agg(F.sum("probability").alias("p")).collect()
    assert all(abs(r["p"] - 1.0) < 1e-6 for r in sums if r["p"] is not None)


def test_cluster_assignment_is_nearest_center(spark, sf01):
    from pyspark.ml.clustering import KMeans

    cells = scoring_cells(tables(spark, sf01), DEFAULT_SETTINGS)
    vectors = models.slot_vectors(cells)
    model = KMeans(k=4, seed=7, maxIter=30, predictionCol="cluster").fit(vectors)
    centers = np.array(model.clusterCenters())
    got = {r["user_id"]: r["cluster"] for r in models.send_time_clusters(cells).collect()}
    for r in vectors.collect():
        x = r["features"].toArray()
        assert got[r["user_id"]] == int(np.argmin(((centers - x) ** 2).sum(axis=1)))
    assert len(got) == cells.select("user_id").distinct().count()


def test_clusters_recover_separated_groups(spark):
    rows = [(u, 1, 2 if u < 50 else 6, 9 if u < 50 else 20, 5) for u in range(100)]
    cells = spark.createDataFrame(rows, "user_id long, list_id long, weekday int, hour int, opens long")
    got = models.send_time_clusters(cells, k=2).collect()
    by = {r["user_id"]: (r["cluster"], r["cluster_weekday"], r["cluster_hour"]) for r in got}
    assert len({by[u] for u in range(50)}) == 1 and len({by[u] for u in range(50, 100)}) == 1
    assert by[0][1:] == (2, 9) and by[99][1:] == (6, 20)


def test_allocation_is_reproducible_and_complete(spark, sf01):
    a = modeling.adaptive_send_slot_allocation(spark, sf01)
    first = sorted(a.collect())
    again = sorted(modeling.adaptive_send_slot_allocation(spark, sf01).collect())
    assert first == again
    a = spark.createDataFrame(first, a.schema)
    weekly = tables(spark, sf01).trigger_requests.where(
        "lower(trim(mode)) = 'week' AND start_date IS NOT NULL").count()
    members = country_audience(tables(spark, sf01), DEFAULT_SETTINGS).count()
    assert a.count() == weekly * members
    assert a.groupBy("request_id", "user_id").count().where("count > 1").count() == 0
    share = a.where(F.col("arm") == "explore").count() / a.count()
    mean_p = a.agg(F.avg("explore_probability")).collect()[0][0]
    assert abs(share - mean_p) < 0.05
    hours = {r["h"] for r in a.select(F.hour("start_ts").alias("h")).distinct().collect()}
    assert hours <= set(range(9, 22))


def test_outcomes_do_not_change_when_later_events_are_added(spark, sf001):
    events = tables(spark, sf001).mail_events
    end = "2026-11-15 00:00:00"
    known = events.where(F.col("event_ts") <= F.lit(end).cast("timestamp_ntz"))
    got = [sorted(models.send_outcomes(e, "2026-09-01 00:00:00", end).collect()) for e in (events, known)]
    assert got[0] and got[0] == got[1]


def test_propensity_ranks_each_members_candidates_in_one_row(spark):
    rows = [(1, 1, 2, 9, 5), (1, 2, 2, 9, 1), (1, 1, 3, 9, 6), (2, 1, 6, 20, 9), (2, 1, 7, 8, 1), (9, 1, 1, 0, 2)]
    cells = spark.createDataFrame(rows, "user_id long, list_id long, weekday int, hour int, opens long")
    got = models.open_propensity(spark.createDataFrame([(1,), (2,), (3,)], "user_id long"), cells)
    share = {(w, h): (1 + sum(r[4] for r in rows if r[2:4] == (w, h))) / (24 + 168) for w in range(1, 8) for h in range(24)}
    expected = []
    for user in (1, 2, 3):
        total = sum(r[4] for r in rows if r[0] == user)
        p = {slot: (sum(r[4] for r in rows if r[0] == user and r[2:4] == slot) + 8 * share[slot]) / (total + 8) for slot in share}
        expected += [(user, i + 1, *slot, p[slot], total) for i, slot in enumerate(sorted(p, key=lambda slot: (-p[slot], slot))[:3])]
    assert [tuple(r)[:4] + (round(r.probability, 9), r.history_opens) for r in sorted(got.collect())] == [
        (*e[:4], round(e[4], 9), e[5]) for e in expected]
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
