"""Small helpers shared by the Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_part(c, sep: str) -> Column:
    """Text after the last ``sep`` (the whole text when ``sep`` does not occur)."""
    return F.substring_index(as_col(c), sep, -1)


def before_first(c, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when ``sep`` does not occur)."""
    return F.substring_index(as_col(c), sep, 1)


def sorted_distinct(c) -> Column:
    """Distinct elements of an array column, sorted ascending."""
    return F.array_sort(F.array_distinct(as_col(c)))
