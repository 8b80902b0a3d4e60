"""Read the extracts of a data folder with their declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading first
compares the file's own schema (footers only, no data scan) with the
declared one, so a changed extract fails before any job writes output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mailtiming.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names, order and types agree."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: expected {declared.simpleString()}, found {found.simpleString()}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one extract with its declared schema."""
    path = table_path(data_dir, name)
    declared = INPUT_SCHEMAS[name]
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class MailTables:
    """Input tables of one data folder, each checked and listed once.

    Listing a large table's files and reading a footer for the schema check
    costs time on every read, so each table's DataFrame is kept after its
    first use.
    """

    spark: SparkSession
    data_dir: str
    events_path: str | None = None
    _read: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            if name not in self._read:
                if name == "mail_events" and self.events_path:
                    self._read[name] = read_clean_events(self.spark, self.events_path)
                else:
                    self._read[name] = read_table(self.spark, self.data_dir, name)
            return self._read[name]
        raise AttributeError(name)


def read_clean_events(spark: SparkSession, path: str) -> DataFrame:
    """A clean event table: the event columns plus its ``event_date`` partitions.

    Jobs that read it get the time windows' implied date bounds as partition
    filters, so only the partitions of the window are listed and read.
    """
    declared = INPUT_SCHEMAS["mail_events"]
    df = spark.read.parquet(path)
    check_schema(T.StructType([f for f in df.schema.fields if f.name != "event_date"]), declared,
                 "clean mail_events")
    return df.select(*[f.name for f in declared.fields], "event_date")


def load_tables(spark: SparkSession, data_dir: str, events_path: str | None = None) -> MailTables:
    return MailTables(spark, data_dir, events_path)
