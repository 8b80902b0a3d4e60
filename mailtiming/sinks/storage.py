"""Where jobs keep their tables, and how they write them.

Jobs write under the folder that the cluster names in ``spark.checkpoint.dir``:
a shared file system that every executor and a restarted driver can read.
A job's location is derived from its name and inputs, so a rerun after a
stop finds the tables and progress logs of the interrupted run. Only when
the setting is absent and Spark runs in local mode (tests, a laptop) does the
library pick a folder of its own for the process.
"""

from __future__ import annotations

import hashlib
import tempfile
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mailtiming.settings import RunSettings

_LOCAL_ROOTS: dict[int, str] = {}

#: Largest number of rows the library broadcasts from a table whose size is
#: not fixed by construction.
BROADCAST_ROW_LIMIT = 1_000_000

#: Layout version of the stored tables and progress logs. It is part of every
#: derived job folder, so state written in an older layout is never resumed.
STATE_LAYOUT = 4


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for job outputs on a cluster"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="mailtiming-")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def _chosen_root(inputs: tuple) -> str | None:
    return next((v.location.rstrip("/") for v in inputs if isinstance(v, RunSettings) and v.location), None)


def job_location(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable folder for one job over one set of inputs and parameters.

    Under a chosen ``location`` the reporting date is no part of it, so a later run
    replaces the tables of an earlier one. Lists, countries and rankings keep their own.
    """
    return state_location(spark, job, *(undated(inputs) if _chosen_root(inputs) else inputs))


def dataset_location(spark: SparkSession, job: str, *inputs: object) -> str:
    """Folder for tables that depend on the data folder alone: ``<location>/<job>`` if a location is chosen."""
    root = _chosen_root(inputs)
    return f"{root}/{job}" if root else state_location(spark, job, *inputs)


def undated(inputs: tuple) -> tuple:
    """The inputs without the reporting dates of their settings."""
    return tuple(replace(v, as_of="", previous_as_of="") if isinstance(v, RunSettings) else v for v in inputs)


def state_location(spark: SparkSession, job: str, *inputs: object) -> str:
    """Folder for a job that continues from what earlier runs stored.

    Its name always covers the data folder and all settings that change a result,
    so that two lists or countries never share state, also under one ``location``;
    see :meth:`mailtiming.settings.RunSettings.identity`.
    """
    key = tuple(v.identity() if isinstance(v, RunSettings) else v for v in inputs)
    digest = hashlib.sha1(repr((STATE_LAYOUT, key)).encode("utf-8")).hexdigest()[:16]
    return f"{_chosen_root(inputs) or storage_root(spark)}/{job}/{digest}"


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Create or replace a Parquet table.

    A partitioned table is first rebalanced on its partition columns, so each
    partition is written by a few tasks of about the advisory size (adaptive
    execution splits a large partition and merges small ones) instead of every
    task writing a small file into every partition.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay."""
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table; storage errors are raised, not taken for an absent table."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        # A folder without data files is what a stopped first write leaves.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a count proves ``df`` to hold at most ``max_rows`` rows."""
    return df.count() <= max_rows
