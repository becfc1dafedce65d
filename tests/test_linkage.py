"""Record linkage against a brute-force edit-distance search on made-up identifiers."""

import random

from cliniflow.plans.linkage import link_subjects


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_linkage_matches_brute_force(spark):
    # Made-up screening numbers with dropped and mistyped digits, invented for this test.
    rnd = random.Random(11)
    clinical = [(i, f"1000{i:04d}") for i in range(300)]
    records = []
    for k in range(200):
        sn = f"1000{rnd.randrange(330):04d}"
        mutation = rnd.random()
        if mutation < 0.2:
            pos = rnd.randrange(len(sn))
            sn = sn[:pos] + sn[pos + 1:]
        elif mutation < 0.4:
            pos = rnd.randrange(len(sn))
            sn = sn[:pos] + str(rnd.randrange(10)) + sn[pos + 1:]
        elif mutation < 0.45:
            sn = None
        records.append(("lab", f"r{k}", sn))
    recs = spark.createDataFrame(records, "source string, record_id string, screening_number string")
    pats = spark.createDataFrame(clinical, "patient_rec_id long, screening_number string")
    out = link_subjects(recs, pats).collect()
    per_record = {}
    for r in out:
        per_record.setdefault(r["record_id"], []).append(r)
    for rows in per_record.values():
        assert all(r["candidates"] == (0 if r["match_type"] == "none" else len(rows))
                   for r in rows)
    got = sorted((r["record_id"], r["patient_rec_id"], r["match_type"]) for r in out)
    want = []
    for _, rid, sn in set(records):
        if sn is None:
            want.append((rid, None, "none"))
            continue
        exact = [p for p, c in clinical if c == sn]
        if exact:
            want += [(rid, p, "exact") for p in exact]
            continue
        near = [p for p, c in clinical if _lev(sn, c) <= 1]
        want += [(rid, p, "fuzzy") for p in near] or [(rid, None, "none")]
    assert got == sorted(want, key=lambda t: (t[0], -1 if t[1] is None else t[1], t[2]))
