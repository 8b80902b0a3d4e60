"""Readers for the input extracts."""

from mailtiming.sources.tables import (
    SchemaMismatch, read_table, check_schema, MailTables, load_tables,
)

__all__ = ["SchemaMismatch", "read_table", "check_schema", "MailTables", "load_tables"]
