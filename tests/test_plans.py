"""Plan checks: filters reach the scan, only needed columns are read, no Python in the plan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mailtiming.plans import quality, reporting, scoring


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scans(plan: str, table: str) -> list[str]:
    """The detail blocks of the plan's scans of ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if b.split("\n")[0].endswith("Scan parquet ")
            and (f"/{table}.parquet" in b or f"/{table}]" in b)]


@pytest.mark.parametrize("job", [scoring.slot_counts, scoring.engagement_summary,
                                 reporting.campaign_hourly_opens, quality.approx_slot_reach])
def test_time_window_is_pushed_into_the_scan(spark, sf001, job):
    scans = _scans(_plan(job(spark, sf001)), "mail_events")
    assert scans and all("GreaterThan(event_ts," in s for s in scans), scans
    assert all("agent" not in s.split("ReadSchema")[1] for s in scans)


@pytest.mark.parametrize("job", [scoring.send_time_refresh, reporting.open_heatmap_mean_run,
                                 quality.orphan_event_report, quality.campaign_open_rates])
def test_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_event_table_is_pruned_by_date(spark, sf001, tmp_path):
    from mailtiming.operators import activity
    from mailtiming.sources import loading

    clean = loading.load_mail_events(spark, sf001, str(tmp_path))
    raw = spark.read.parquet(f"{sf001}/mail_events.parquet")
    from_clean = activity.slot_counts(activity.scoring_events(clean, 1, "2026-12-01 00:00:00"))
    from_raw = activity.slot_counts(activity.scoring_events(raw, 1, "2026-12-01 00:00:00"))
    scans = _scans(_plan(from_clean), "events")
    assert sorted(from_clean.collect()) == sorted(from_raw.collect())
    assert scans and "PartitionFilters: [isnotnull(event_date" in scans[0]
    assert ">= 2026-09-02" in scans[0].split("PartitionFilters")[1].split("\n")[0]


def test_jobs_read_a_named_clean_event_table(spark, sf001, tmp_path):
    from dataclasses import replace

    from mailtiming.plans import quality, reporting
    from mailtiming.settings import DEFAULT_SETTINGS

    quality.load_mail_events(spark, sf001, replace(DEFAULT_SETTINGS, location=str(tmp_path)))
    s = replace(DEFAULT_SETTINGS, events_path=str(tmp_path / "load_mail_events" / "events"))
    for job in (scoring.send_time_refresh, reporting.campaign_hourly_opens, quality.orphan_event_report):
        assert sorted(job(spark, sf001, s).collect()) == sorted(job(spark, sf001).collect())
    scans = _scans(_plan(scoring.slot_counts(spark, sf001, s)), "events")
    assert scans and "PartitionFilters: [isnotnull(event_date" in scans[0]


def test_heat_maps_restrict_users_before_removing_copies(spark, sf001):
    from mailtiming.operators import reports

    opens = (spark.read.parquet(f"{sf001}/mail_events.parquet").where("probe_id < 0")
             .selectExpr("event_id", "user_id", "event_ts", "event_ts AS run_ts"))
    users = spark.read.parquet(f"{sf001}/subscribers.parquet").where("user_id % 2 = 0").select("user_id")
    many = reports.open_heatmap(opens, users, max_broadcast_rows=0)
    assert many.collect() == reports.open_heatmap(opens, users).collect()
    plan = _plan(many).split("\n\n")[0]
    # The tree is printed from the top: copies are removed above the join that picks the users.
    assert plan.index("HashAggregate") < plan.index("LeftSemi") and "Aggregate" not in plan[plan.index("LeftSemi"):].split("Scan")[0]
