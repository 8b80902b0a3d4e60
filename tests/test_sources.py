"""Declared schemas, list lookup and the loaders' quarantine rules."""

from __future__ import annotations

import tempfile
from datetime import datetime as dt

import pytest

from mailtiming.operators.audience import ListLookupError, resolve_list
from mailtiming.sources import loading
from mailtiming.sources.tables import SchemaMismatch, read_table
from mailtiming.schemas import INPUT_SCHEMAS


def test_changed_extract_fails_before_reading(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    spark.createDataFrame([(1, "x", 1, 1, dt(2024, 1, 1))],
                          "user_id long, email string, list_id long, state string, created_ts timestamp_ntz") \
        .write.parquet(f"{folder}/subscribers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "subscribers")


@pytest.mark.parametrize("name,expected", [("crm.NLX_members", 1), ("CRM.nlx_MEMBERS  ", 1)])
def test_list_names_compare_without_case_or_trailing_blanks(spark, sf001, name, expected):
    assert resolve_list(read_table(spark, sf001, "mailing_lists"), name) == expected


@pytest.mark.parametrize("name", ["crm.SEW_members", "crm.nobody", " crm.NLX_members"])
def test_list_lookup_fails_unless_exactly_one_matches(spark, sf001, name):
    with pytest.raises(ListLookupError):
        resolve_list(read_table(spark, sf001, "mailing_lists"), name)


def test_quarantine_rules(spark):
    # Made-up event rows, one per rule, plus a replayed usable row.
    ts = dt(2026, 11, 1, 10)
    rows = [(None, 1, 1, 1, -1, ts, ts, "a"), (2, None, 1, 1, -1, ts, ts, "a"),
            (3, 1, 1, None, -1, ts, ts, "a"), (4, 1, 1, 1, -1, None, ts, "a"),
            (5, 1, 1, 1, -1, ts, dt(2026, 11, 1, 9), "a"),
            (6, 1, None, 1, None, ts, ts, "  Mixed Agent "), (6, 1, None, 1, None, ts, ts, "  Mixed Agent ")]
    raw = spark.createDataFrame(rows, INPUT_SCHEMAS["mail_events"])
    clean, quarantine = loading.split_events(raw)
    assert sorted(r["rule"] for r in quarantine.collect()) == sorted([
        "event_id_missing", "user_id_missing", "campaign_id_missing", "event_ts_missing",
        "logged_before_event"])
    kept = clean.collect()
    assert len(kept) == 1 and kept[0]["agent"] == "  Mixed Agent " and kept[0]["event_date"] == ts.date()
