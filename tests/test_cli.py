"""The job registry and the command line."""

from __future__ import annotations

import os

from mailtiming import __main__ as cli
from mailtiming.jobs import run


def test_run_with_overrides(spark, sf001):
    got = run(spark, "audience", sf001, country_id=47)
    assert got.columns == ["user_id", "locale_id"]


def test_command_line_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "profiles")
    cli.main(["send_time_refresh", sf001, "--out", out])
    assert os.path.isdir(out)
    assert spark.read.parquet(out).count() == run(spark, "send_time_refresh", sf001).count()


def test_unknown_job_names_the_known_ones(spark, sf001):
    import pytest

    with pytest.raises(KeyError, match="send_time_refresh"):
        run(spark, "no_such_job", sf001)
