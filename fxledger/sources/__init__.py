"""Readers and writers at the edges of the jobs."""

from fxledger.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
