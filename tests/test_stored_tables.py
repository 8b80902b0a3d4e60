"""Stored profiles, triggers and sends: each tenant keeps its own, and reruns add nothing twice."""

from __future__ import annotations

from dataclasses import replace

import pytest

from mailtiming.plans import planning, planning_sql, scoring
from mailtiming.plans.refresh import refresh_location, stored_profiles
from mailtiming.settings import DEFAULT_SETTINGS
from mailtiming.sinks.versions import current_version, publish_version
from tests.oracle import assert_same


def test_refreshes_under_one_location_keep_their_own_tables(spark, sf001, tmp_path):
    here = replace(DEFAULT_SETTINGS, location=str(tmp_path))
    names = [r.table_name for r in spark.read.parquet(f"{sf001}/mailing_lists.parquet").collect()]
    other = next(n for n in names if sum(m.lower().strip() == n.lower().strip() for m in names) == 1
                 and n.lower() != here.list_name.lower())
    runs = [(scoring.send_time_refresh, s) for s in (here, replace(here, country_id=47), replace(here, list_name=other))]
    runs.append((scoring.send_time_refresh_as_written, here))
    stored = [job(spark, sf001, s) for job, s in runs]
    for (job, s), profiles in zip(runs, stored):
        alone = job(spark, sf001, replace(s, location=str(tmp_path / "alone")))
        assert sorted(profiles.collect(), key=str) == sorted(alone.collect(), key=str)
    assert len({tuple(sorted(map(str, df.collect()))) for df in stored}) == len(runs)


def test_later_jobs_read_the_stored_refresh(spark, sf001, tmp_path):
    s = replace(DEFAULT_SETTINGS, location=str(tmp_path))
    folder = refresh_location(spark, sf001, s)
    first = scoring.send_time_refresh(spark, sf001, s)
    version = current_version(spark, folder)
    planning.weekly_recipients(spark, sf001, s).count()
    assert current_version(spark, folder) == version
    earlier = s.at(s.previous_as_of)
    assert {r.created_ts for r in stored_profiles(spark, sf001, earlier).select("created_ts").collect()} == {earlier.as_of_dt}
    assert current_version(spark, folder) != version
    assert first.count() > 0  # still readable after it was replaced


def test_an_unfinished_version_is_never_read(spark, tmp_path):
    def write(rows):
        return lambda folder: spark.range(rows).write.mode("overwrite").parquet(folder)

    def stop(folder):
        write(9)(folder)
        raise RuntimeError("stopped")

    place = str(tmp_path)
    publish_version(spark, place, "a", write(2))
    with pytest.raises(RuntimeError):
        publish_version(spark, place, "b", stop)
    assert spark.read.parquet(current_version(spark, place)).count() == 2
    assert current_version(spark, place, "b") is None
    publish_version(spark, place, "b", write(3))
    assert spark.read.parquet(current_version(spark, place, "b")).count() == 3


def test_send_calendar_reruns_add_nothing(spark, sf001, tmp_path, monkeypatch):
    s = replace(DEFAULT_SETTINGS, location=str(tmp_path))
    written = planning.append_table

    def stop(df, path):
        if path.endswith("/planned"):
            raise RuntimeError("stopped")
        written(df, path)

    monkeypatch.setattr(planning, "append_table", stop)
    with pytest.raises(RuntimeError):
        planning.campaign_send_calendar(spark, sf001, s)
    monkeypatch.undo()
    for _ in range(2):
        assert_same(planning.campaign_send_calendar(spark, sf001, s), sf001, planning_sql.CAMPAIGN_SEND_CALENDAR_SQL)
    triggers = spark.read.parquet(planning.trigger_location(spark, sf001, s) + "/triggers")
    assert triggers.count() == triggers.distinct().count() > 0
    # A later run keeps what was planned with the profiles of its time.
    later = planning.campaign_send_calendar(spark, sf001, s.at("2026-12-02 00:00:00"))
    assert later.count() > 0
    assert later.exceptAll(planning.campaign_send_calendar(spark, sf001, s)).count() == 0
