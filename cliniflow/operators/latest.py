"""Top-1 per group and newest-snapshot selection.

``first_per_group`` keeps one row per key by aggregating ``min`` (or ``max``) of a struct whose
leading fields encode the requested order. Unlike ``row_number()`` over a window, the aggregate is
computed partially on the map side, so a key that carries a third of all rows never lands whole in
one task. Remaining ties are broken by the full row, which makes the pick deterministic.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliniflow.functions.dates import file_token_date

_EPOCH_NTZ = "1970-01-01 00:00:00"
_EPOCH_DATE = _dt.date(1970, 1, 1)


@dataclass(frozen=True)
class Order:
    """One sort key: ``expr`` descending or ascending, with NULLs placed first or last."""

    expr: object
    descending: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def desc(expr, nulls_last: bool = True) -> Order:
    return Order(expr, True, nulls_last)


def asc(expr, nulls_last: bool = True) -> Order:
    return Order(expr, False, nulls_last)


def _flip(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, T.DateType):
        return F.datediff(F.lit(_EPOCH_DATE), c)
    if isinstance(dtype, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"cannot reverse the order of {dtype.simpleString()} inside one aggregate")


def sort_key(df: DataFrame, order: list[Order]) -> tuple[Column, bool]:
    """Struct of sort components and whether to take its ``max`` (else ``min``)."""
    dtypes = [f.dataType for f in df.select(*[o.column() for o in order]).schema.fields]
    string_dirs = {o.descending for o, t in zip(order, dtypes)
                   if not isinstance(t, (T.NumericType, T.DateType, T.TimestampType,
                                         T.TimestampNTZType, T.BooleanType))}
    if len(string_dirs) > 1:
        raise TypeError("text sort keys must all run in the same direction")
    use_max = string_dirs == {True} or (not string_dirs and all(o.descending for o in order))
    parts = []
    for i, (o, t) in enumerate(zip(order, dtypes)):
        c = o.column()
        # Ascending component order for min(), descending for max().
        null_rank = c.isNull() if o.nulls_last else c.isNotNull()
        parts.append((~null_rank if use_max else null_rank).alias(f"_n{i}"))
        value = c if o.descending == use_max else _flip(c, t)
        parts.append(value.alias(f"_v{i}"))
    return F.struct(*parts), use_max


def first_per_group(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``; all columns of ``df`` are kept.

    Ties on ``order`` go to the smallest (or, for a descending text order, greatest) whole row.
    """
    payload_cols = [c for c in df.columns if c not in keys]
    key, use_max = sort_key(df, order)
    packed = F.struct(key.alias("k"), F.struct(*payload_cols).alias("p"))
    agg = F.max(packed) if use_max else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_best"))
            .select(*keys, *[F.col(f"_best.p.{c}").alias(c) for c in payload_cols])
            .select(*df.columns))


def newest_files(df: DataFrame, file_col: str = "file_name", count: int = 1) -> list[list[str]]:
    """Names of the snapshot files with the ``count`` greatest date tokens, newest first.

    One small job reads only the file-name column and returns one (name, token) pair per
    distinct snapshot file: metadata, like a resolved list of paths. When the table is
    partitioned by file, Spark answers it from partition metadata.
    """
    pairs = df.select(F.col(file_col).alias("name")).distinct() \
        .select("name", file_token_date(F.col("name")).alias("token")) \
        .where(F.col("token").isNotNull()).collect()
    tokens = sorted({r["token"] for r in pairs}, reverse=True)[:count]
    return [sorted(r["name"] for r in pairs if r["token"] == t) for t in tokens]


def newest_snapshot(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Rows of the snapshot file(s) with the greatest date token in ``file_col``.

    The newest names are resolved first, so the filter is a plain ``IN`` on the file column that
    Spark pushes into the scan (skipping other snapshots' partitions or row groups).
    """
    newest = newest_files(df, file_col, 1)
    return df.where(F.col(file_col).isin(newest[0] if newest else []))


def snapshot_sequence(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Distinct snapshot dates of ``file_col`` numbered oldest first (``seq`` 1, 2, ...).

    The input to the ordering is one row per snapshot date, a handful of rows however large the
    feed, so the single-partition window here is over metadata, not over data rows.
    """
    from pyspark.sql import Window

    dates = (df.select(file_token_date(F.col(file_col)).alias("file_date"))
             .where(F.col("file_date").isNotNull()).distinct())
    return dates.withColumn("seq", F.row_number().over(Window.orderBy("file_date")))
