"""Readers and writers at the edges of the jobs: declared-schema tables, live file listings,
drifting-header CSV feeds, image headers, JDBC, versioned state tables and sinks."""

from cliniflow.sources.tables import SCHEMAS, read_table, require_columns, table_path

__all__ = ["SCHEMAS", "read_table", "require_columns", "table_path"]
