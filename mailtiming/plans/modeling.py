"""Model jobs: slot propensities, behaviour clusters and adaptive allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtiming.operators import models
from mailtiming.plans.common import country_audience, scoring_cells, tables
from mailtiming.plans.refresh import stored_profiles
from mailtiming.settings import DEFAULT_SETTINGS, RunSettings
from mailtiming.functions.time import shift_days
from mailtiming.sinks.storage import job_location, read_back, write_table


def _stored_cells(spark: SparkSession, data_dir: str, s: RunSettings, job: str) -> DataFrame:
    """The cells, written once: the models read them several times."""
    loc = job_location(spark, job, data_dir, s)
    write_table(scoring_cells(tables(spark, data_dir, s), s), f"{loc}/cells")
    return read_back(spark, f"{loc}/cells")


def open_propensity_model(spark: SparkSession, data_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Top three slots per audience member by smoothed open probability."""
    t = tables(spark, data_dir, settings)
    cells = _stored_cells(spark, data_dir, settings, "open_propensity_model")
    return models.open_propensity(country_audience(t, settings), cells)


def send_time_clusters(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Send-time behaviour clusters of the engaged audience, with a default per cluster."""
    return models.send_time_clusters(_stored_cells(spark, data_dir, settings, "send_time_clusters"))


def adaptive_send_slot_allocation(spark: SparkSession, data_dir: str,
                                  settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Allocate weekly minor mailings between preferred and exploration slots.

    The arms' open rates are learned from the sends of the lookback window
    and the opens each produced.
    """
    s = settings
    t = tables(spark, data_dir, settings)
    profiles = stored_profiles(spark, data_dir, s)
    outcomes = models.send_outcomes(t.mail_events, shift_days(s.as_of, -s.lookback_days), s.as_of)
    rates = models.arm_rates(profiles, outcomes)
    return models.adaptive_allocation(profiles, rates, t.trigger_requests, s.random_seed)
