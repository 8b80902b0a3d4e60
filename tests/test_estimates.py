"""Order statistics and distinct-count estimates against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from mailtiming.operators.quantiles import exact_lower_quantile
from mailtiming.plans import quality
from tests.oracle import duck


def test_exact_lower_quantile_with_a_hot_group_and_ties(spark):
    rnd = random.Random(5)
    rows = [(0, rnd.randint(-50, 5000)) for _ in range(30000)]  # one group with most rows
    rows += [(g, rnd.choice([1, 1, 2, 3, 7])) for g in range(1, 40) for _ in range(rnd.randint(1, 60))]
    rows += [(99, 5)]
    df = spark.createDataFrame(rows, "g int, v long")
    for q in (0.5, 0.9, 0.01, 1.0):
        got = {r["g"]: (r["n"], r["quantile"]) for r in exact_lower_quantile(df, ["g"], "v", q).collect()}
        by = {}
        for g, v in rows:
            by.setdefault(g, []).append(v)
        want = {g: (len(vs), sorted(vs)[max(math.ceil(q * len(vs)), 1) - 1]) for g, vs in by.items()}
        assert got == want


def test_open_delay_quantiles_are_within_one_percent_in_rank(spark, sf01):
    got = {r["campaign_id"]: r for r in quality.open_delay_quantiles(spark, sf01).collect()}
    delays = duck(sf01).sql("""
        SELECT e.campaign_id, list(epoch(e.event_ts) - epoch(c.run_ts) ORDER BY 1) FROM
          (SELECT DISTINCT event_id, campaign_id, event_ts FROM mail_events WHERE probe_id < 0) e
          JOIN campaigns c USING (campaign_id)
        WHERE c.run_ts IS NOT NULL AND c.run_ts <> TIMESTAMP '1900-01-01' GROUP BY 1""").fetchall()
    assert len(got) == len(delays)
    for cid, values in delays:
        values = sorted(values)
        n = len(values)
        row = got[cid]
        assert row["opens"] == n
        for q, v in ((0.5, row["p50_seconds"]), (0.9, row["p90_seconds"])):
            target = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - target) <= tol for r in ranks), (cid, q)


def test_reach_estimates_within_five_percent(spark, sf01):
    slots = {(r["weekday"], r["hour"]): r["users"] for r in quality.approx_slot_reach(spark, sf01).collect()}
    exact = duck(sf01).sql("""
        SELECT dayofweek(event_ts) + 1, hour(event_ts), count(DISTINCT user_id) FROM mail_events
        WHERE probe_id < 0 AND event_ts > TIMESTAMP '2026-09-02' AND event_ts <= TIMESTAMP '2026-12-01'
        GROUP BY 1, 2""").fetchall()
    assert len(slots) == len(exact)
    for w, h, n in exact:
        assert abs(slots[(w, h)] - n) <= 0.05 * n
    camps = {r["campaign_id"]: r["openers"] for r in quality.approx_campaign_reach(spark, sf01).collect()}
    exact = duck(sf01).sql("SELECT campaign_id, count(DISTINCT user_id) FROM mail_events "
                           "WHERE probe_id < 0 GROUP BY 1").fetchall()
    assert set(camps) == {c for c, _ in exact}
    for c, n in exact:
        assert abs(camps[c] - n) <= 0.05 * n


def test_replays_never_raise_reach(spark):
    rows = [(1, 1, 10, -1), (1, 1, 10, -1), (2, 1, 10, -1), (3, 2, 10, -1)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, campaign_id long, probe_id int")
    from mailtiming.operators.quality import approx_campaign_reach
    got = {r["campaign_id"]: r["openers"] for r in approx_campaign_reach(df.where(F.col("probe_id") < 0)).collect()}
    assert got == {10: 2.0}


def test_bracket_that_misses_gives_no_answer_so_the_whole_range_is_used(spark):
    from mailtiming.operators.quantiles import _band_pick

    vals = spark.createDataFrame([(1, v) for v in range(1, 11)], "g int, v long")
    bad = spark.createDataFrame([(1, 10, 5, 7, 9)], "g int, n long, k long, lo long, hi long")
    assert _band_pick(vals, bad, ["g"]).count() == 0
    good = spark.createDataFrame([(1, 10, 5, 1, 10)], "g int, n long, k long, lo long, hi long")
    assert [(r["n"], r["q"]) for r in _band_pick(vals, good, ["g"]).collect()] == [(10, 5)]
