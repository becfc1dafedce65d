"""Every job that has DuckDB SQL beside it gives the same rows as that SQL.

Runs over the sf0.01 tables and over the small tables with NULLs, repeated rows and repeated keys.
"""

import datetime
import importlib
from pathlib import Path

import pytest

import oracle
from cliniflow.plans import sql_text

PLANS = Path(__file__).resolve().parents[1] / "cliniflow" / "plans"
CASES = sorted((p.parent.name, p.stem) for p in PLANS.glob("*/*.sql")
               if hasattr(importlib.import_module(f"cliniflow.plans.{p.parent.name}"),
                          f"{p.stem}_job"))
ORDERED = {"visit_listing"}
# Means of few measured values often end in a 5 at the seventh place, where rounding to six may differ.
DIGITS = {"assay_response_by_arm": 9}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, oracle.duck(sf001)), "odd": (odd, oracle.duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("package,name", CASES)
def test_job_matches_sql(spark, cons, data, package, name):
    root, con = cons[data]
    module = importlib.import_module(f"cliniflow.plans.{package}")
    df = getattr(module, f"{name}_job")(spark, root)
    oracle.assert_same(df, con, sql_text(module.__file__, name), DIGITS.get(name, 6))


def test_sorted_outputs_keep_their_order(spark, cons):
    from cliniflow.plans import clinical
    root, con = cons["sf0.01"]
    got = [r["screening_number"] for r in clinical.subject_status_job(spark, root).collect()]
    if None in got:
        assert got.index(None) == 0
    non_null = [g for g in got if g is not None]
    assert non_null == sorted(non_null)
    rows = clinical.visit_listing_job(spark, root).collect()
    keys = [(r["screening_number"] is not None, r["screening_number"] or "",
             r["visit_date"] is not None, r["visit_date"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2], k[3] or datetime.date.min))


def test_sample_dashboard_shape_and_order(spark, cons):
    from cliniflow.plans import dashboard
    root, _ = cons["sf0.01"]
    df = dashboard.sample_dashboard_job(spark, root)
    assert len(df.columns) == 69
    assert sum(c.startswith("clin_") for c in df.columns) == 20
    assert sum(c.startswith("lab_") for c in df.columns) == 20
    assert sum(c.startswith("level") for c in df.columns) == 29
    numbers = [r[0] for r in df.select("clin_screening_number").collect()]
    nulls = [n for n in numbers if n is None]
    assert numbers[:len(nulls)] == nulls
    rest = numbers[len(nulls):]
    assert rest == sorted(rest)
