"""Column-level operators: keep-lists, drops, renames, prefixes and NULL padding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep(df: DataFrame, columns, what: str = "table") -> DataFrame:
    """Ordered keep-list; a missing column is an error (names may contain spaces or slashes)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")
    return df.select(*[F.col(_quoted(c)) for c in columns])


def drop_existing(df: DataFrame, columns, what: str = "table") -> DataFrame:
    """Drop columns after checking they exist, so a typo does not pass silently."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: cannot drop absent columns {missing}")
    return df.drop(*columns)


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by a mapping; names not in the mapping are kept."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"rename: absent columns {missing}")
    return df.withColumnsRenamed(mapping)


def with_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Namespace every column with ``prefix``."""
    return df.toDF(*[prefix + c for c in df.columns])


def null_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add typed all-NULL columns (for levels a record does not have); no join needed."""
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in columns.items()])


def drop_incomplete(df: DataFrame, columns=None) -> DataFrame:
    """Rows with no NULL in ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)
