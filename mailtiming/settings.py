"""Run parameters shared by the jobs.

The defaults describe the current data drop: the reporting date, the tenant
list and the country that the scoring run targets. Every job accepts its own
``RunSettings`` so a scheduler can pass other values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta


def parse_ts(value: str | datetime) -> datetime:
    """A wall-clock timestamp from text ``YYYY-MM-DD HH:MM:SS`` or a datetime."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one scoring and reporting run."""

    as_of: str = "2026-12-01 00:00:00"
    country_id: int = 31
    country_ids: tuple[int, ...] = (31, 47)
    list_name: str = "crm.NLX_members"
    lookback_days: int = 90
    report_lookback_days: int = 5
    heatmap_lookback_days: int = 20
    min_mails_viewed: int = 3
    excluded_pref: int = 3
    report_limit: int = 1000
    segment_weekday: int = 6
    segment_hour: int = 15
    random_seed: int = 7
    removal_state: int = 18
    excluded_kinds: tuple[str, ...] = ("service",)
    inspect_user_ids: tuple[int, ...] = (6500000001, 7000000100)
    min_repeat_opens: int = 2
    previous_as_of: str = "2026-11-01 00:00:00"
    history_start: str = "2026-10-04 00:00:00"
    history_end: str = "2026-11-29 00:00:00"
    versions_start: str = "2026-11-02 00:00:00"
    versions_end: str = "2026-12-01 00:00:00"
    nightly_start: str = "2026-11-24 00:00:00"
    nightly_end: str = "2026-12-01 00:00:00"
    #: Folder for a job's tables instead of the one derived from its inputs.
    location: str | None = None
    #: A clean event table (as ``load_mail_events`` writes it) to read instead
    #: of the raw event extract; its date partitions are pruned to each window.
    events_path: str | None = None
    #: Names of the event files or dataset folders a streaming job reads.
    stream_pattern: str = "mail_events*.parquet"
    #: Files per micro-batch; None reads all available files at once.
    stream_files_per_trigger: int | None = None
    #: How late (in event time) an open may arrive and still count for its hour.
    lateness: str = "2 days"
    #: Micro-batches between stored snapshots of a streaming aggregate.
    snapshot_every: int = 50

    @property
    def as_of_dt(self) -> datetime:
        return parse_ts(self.as_of)

    def identity(self) -> "RunSettings":
        """The settings that a job's stored state depends on.

        Left out are the folder itself, the pace of a stream, and the range of
        dates of the nightly and weekly jobs, which extend one table run by run.
        """
        d = RunSettings
        return replace(self, location=None, stream_files_per_trigger=None, snapshot_every=d.snapshot_every,
                       nightly_start="", nightly_end="", history_start="", history_end="",
                       versions_start="", versions_end="")

    def at(self, as_of: str | datetime) -> "RunSettings":
        """The same settings at another reporting date."""
        return replace(self, as_of=str(parse_ts(as_of)))


DEFAULT_SETTINGS = RunSettings()


def days_between(start: str, end: str, step_days: int) -> list[datetime]:
    """Timestamps from ``start`` to ``end`` inclusive, ``step_days`` apart."""
    first, last = parse_ts(start), parse_ts(end)
    out = []
    current = first
    while current <= last:
        out.append(current)
        current += timedelta(days=step_days)
    return out
