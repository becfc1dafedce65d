"""End-to-end jobs. Each subpackage holds the DataFrame-level functions of one domain, a
``*_job(spark, tables_root)`` entry point per published table, and DuckDB SQL files that state the
same results independently (used by the test suite)."""

from pathlib import Path


def sql_text(package_file: str, name: str) -> str:
    """The SQL file ``name.sql`` stored beside a plan module."""
    return (Path(package_file).parent / f"{name}.sql").read_text()
