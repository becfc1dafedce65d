"""Approximate queries stay within their stated error bounds of the exact answers."""

import math

import oracle
from cliniflow.plans import assays, lab, sql_text


def test_distinct_subjects_within_five_percent(spark, sf001):
    con = oracle.duck(sf001)
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        sql_text(lab.__file__, "exact_distinct_subjects_per_file")).fetchall()}
    got = {(r[0], r[1]): r[2] for r in
           lab.approx_distinct_subjects_per_file_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_assay_quantiles_rank_error_within_one_percent(spark, sf001):
    con = oracle.duck(sf001)
    values = {}
    for assay, x in con.execute("""
        SELECT assay, regexp_replace(v, '^\\s+|\\s+$', '', 'g')::DOUBLE FROM assay_panels
        UNPIVOT (v FOR assay IN (COLUMNS(* EXCLUDE (file_name, hgx_identifier, study_id,
                 sample_id, patient_id, screening_id, protocol_site, visit_code))))
        WHERE regexp_full_match(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?')
    """).fetchall():
        values.setdefault(assay, []).append(x)
    rows = assays.approx_assay_quantiles_job(spark, sf001).collect()
    assert len(rows) == 24
    for r in rows:
        xs = sorted(values.get(r["assay"], []))
        assert r["n_values"] == len(xs)
        if not xs:
            assert r["p50"] is None and r["p90"] is None
            continue
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, (r["assay"], got)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(xs))


def test_hot_keys_report_the_heavy_subject(spark, sf001):
    rows = {r[0]: r[1] for r in lab.approx_hot_keys_job(spark, sf001).collect()}
    assert "10000017" in rows and rows["10000017"] > 0.05
    assert all(share > 0.01 for share in rows.values())
