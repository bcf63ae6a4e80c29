"""Input schemas, readers and input-quality checks."""

from feedlens.sources.tables import read_stream, read_table, table_location

__all__ = ["read_stream", "read_table", "table_location"]
