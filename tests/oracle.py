"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("trial_studies", "trial_patients", "patient_visits", "status_subjects",
          "status_values", "lab_containers", "repository_samples", "assay_panels",
          "tissue_biopsies", "scanned_slides", "share_files", "inventory_sheet",
          "vendor_files", "vendor_rows", "subject_registrations", "slide_images")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def close(a: tuple, b: tuple) -> bool:
    """Equal but for floating-point numbers that differ by rounding."""
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-5, abs_tol=1.5e-6) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b))


def rows_of_spark(df, digits: int = 6):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 6):
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, digits: int = 6, ordered: bool = False):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    missing = sorted((cw - cg).elements(), key=repr)
    extra = sorted((cg - cw).elements(), key=repr)
    if len(missing) == len(extra) and all(map(close, missing, extra)):
        return
    missing, extra = missing[:5], extra[:5]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
