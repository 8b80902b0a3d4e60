"""Every job by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mailtiming.plans import engagement, history, modeling, planning, quality, reporting, scoring
from mailtiming.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Jobs of every area, keyed by their function names."""
    out: dict[str, Job] = {}
    for module in (scoring, reporting, planning, quality, history, engagement, modeling, streaming):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                out[name] = fn
    return out


def run(spark: SparkSession, name: str, data_dir: str, **settings) -> DataFrame:
    """Run one job by name with settings overridden by keyword."""
    from dataclasses import replace

    from mailtiming.settings import DEFAULT_SETTINGS

    jobs = all_jobs()
    if name not in jobs:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(jobs))}")
    return jobs[name](spark, data_dir, replace(DEFAULT_SETTINGS, **settings))
