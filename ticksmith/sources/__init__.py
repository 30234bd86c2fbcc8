"""Readers for the landed tables and the topic source."""

from ticksmith.sources.tables import read_table, stream_path, table_path

__all__ = ["read_table", "stream_path", "table_path"]
