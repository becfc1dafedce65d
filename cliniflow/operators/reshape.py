"""Unpivot of wide result matrices into long (name, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_reported(df: DataFrame, anchors, value_columns, name_col: str = "assay",
                     value_col: str = "assay_result") -> DataFrame:
    """One row per cell of ``value_columns`` that is neither NULL nor empty text.

    A row without any such cell keeps one row of its anchors with NULL name and value. The unpivot
    is row-wise (``explode_outer`` over a filtered array), so it needs no shuffle and repeated anchor
    values never multiply rows. Values are kept as text.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v"))
                      for c in value_columns])
    reported = F.filter(cells, lambda s: s["v"].isNotNull() & (s["v"] != ""))
    return (df.select(*anchors, F.explode_outer(reported).alias("_cell"))
            .select(*anchors, F.col("_cell.n").alias(name_col), F.col("_cell.v").alias(value_col)))


def stack_cells(df: DataFrame, value_columns, name_col: str = "name",
                value_col: str = "value") -> DataFrame:
    """Every cell of ``value_columns`` as a (name, value) row, NULL cells included."""
    cells = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v"))
                      for c in value_columns])
    return (df.select(F.explode(cells).alias("_cell"))
            .select(F.col("_cell.n").alias(name_col), F.col("_cell.v").alias(value_col)))
