"""Hand-written rows for the semantic edge cases of the jobs (all inputs invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from cliniflow.functions.paths import name_stem
from cliniflow.plans import clinical, lake, repository, slides
from cliniflow.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime


def _repo_rows(spark, rows):
    # (sample_id, barcode, parent, type) -> rows shaped like the repository feed load.
    full = [("f_20221230.csv", D(2022, 12, 30), "V1", "E1", "S1", sid, bc, parent, st, "ok",
             "lab", "2022-01-01", "fr1") for sid, bc, parent, st in rows]
    return spark.createDataFrame(full, "file_name string, file_date date, visit_name string, "
                                 "enrollment_number string, screening_number string, "
                                 "sample_id string, external_barcode string, "
                                 "parent_external_barcode string, sample_type string, "
                                 "sample_status string, received_by string, received_date string, "
                                 "location string")


def test_lineage_depths_and_null_barcodes(spark):
    rows = [
        ("swab_root", "A1", None, "Nasal Swab"),          # root with one elution and two aliquots
        ("swab_elu", "A1E", "A1", "Nasal Swab"),
        ("swab_al1", "A1E1", "A1E", "Nasal Swab"),
        ("swab_al2", "A1E2", "A1E", "Nasal Swab"),
        ("swab_lonely", "B1", None, "Nasal Swab"),        # childless root
        ("swab_nobc", None, "C1", "Nasal Swab"),          # barcode-less child of C1
        ("swab_c1", "C1", None, "Nasal Swab"),
        ("serum_root", "S1", None, "Serum"),
        ("serum_child", "S1A", "S1", "Serum"),
        ("serum_grand", "S1A1", "S1A", "Serum"),          # deeper than serum allows
        ("serum_nobc", None, "S1", "Serum"),              # depth-2 child needs a barcode
        ("blood_root", "BL1", None, "Blood"),
        ("blood_child", "BL1A", "BL1", "Blood"),          # depth 1: child dropped
        ("orphan", "O1A", "O1", "Nasal Swab"),            # parent missing
        ("saliva", "SA1", None, "Saliva"),                # unlisted type
        ("lower_serum", "LS1", None, "serum"),            # type is case sensitive
    ]
    lineage = repository.sample_lineage(_repo_rows(spark, rows))
    paths = sorted((r["level1_sample_id"], r["level2_sample_id"], r["level3_sample_id"])
                   for r in lineage.collect())
    assert paths == sorted([
        ("swab_root", "swab_elu", "swab_al1"), ("swab_root", "swab_elu", "swab_al2"),
        ("swab_lonely", None, None), ("swab_c1", "swab_nobc", None),
        ("serum_root", "serum_child", None), ("blood_root", None, None),
    ], key=lambda t: tuple(x or "" for x in t))


def test_reconcile_keeps_one_sided_records(spark):
    left = spark.createDataFrame([("X01", "L1"), ("X02", None), (None, "L3")],
                                 "specimen_id string, lab_screening_number string")
    right = spark.createDataFrame([("X01", "R1"), ("Y01", "R2"), (None, None)],
                                  "level1_barcode string, repository_screening_number string")
    from cliniflow.operators.joins import full_outer_join
    j = full_outer_join(left, right, "specimen_id", "level1_barcode").select(
        "*", F.coalesce("lab_screening_number", "repository_screening_number",
                        F.lit(repository.NOT_FOUND)).alias("screening_number"))
    def key(t):
        return tuple(x or "" for x in t)

    got = sorted(((r["specimen_id"], r["level1_barcode"], r["screening_number"])
                  for r in j.collect()), key=key)
    assert got == sorted([
        ("X01", "X01", "L1"), ("X02", None, repository.NOT_FOUND), (None, None, "L3"),
        (None, "Y01", "R2"), (None, None, repository.NOT_FOUND)], key=key)


def _clinical_frames(spark):
    studies = spark.createDataFrame([(1, "RX40917", "area", "title", "mol")],
                                    SCHEMAS["trial_studies"])
    base = [None, None, None, None, None, D(1980, 1, 1), "0001", "site", "CH", "pi"]
    patients = spark.createDataFrame(
        [(10, 1, "S-no-visits", *base), (11, 1, "S-two-same-day", *base),
         (12, 1, "S-reported", *base)], SCHEMAS["trial_patients"])
    visits = spark.createDataFrame(
        [(100, 11, "Screening", D(2021, 1, 1), T(2021, 1, 1)),
         (101, 11, "Randomization Visit", D(2021, 1, 1), T(2021, 1, 2)),
         (102, 12, "Screen Failure", D(2021, 2, 1), T(2021, 2, 1))], SCHEMAS["patient_visits"])
    name1 = "MDH_TDQ_RX40917_SUBJSTS_20210203_000000.csv"
    name2 = "MDH_TDQ_RX40917_SUBJSTS_20210301_000001.csv"
    subjects = spark.createDataFrame([(1, 7, 1, name1, "S-reported", None, None, None),
                                      (2, 8, 1, name2, "S-reported", None, None, None)],
                                     SCHEMAS["status_subjects"])
    values = spark.createDataFrame([(1, 7, 1, "SUBJECT_STATUS", "Randomized"),
                                    (2, 8, 1, "SUBJECT_STATUS", " Randomized "),
                                    (3, 8, 1, "subject_status", "ignored")],
                                   SCHEMAS["status_values"])
    return studies, patients, visits, subjects, values


def test_subject_status_edge_cases(spark):
    frames = _clinical_frames(spark)
    rows = clinical.subject_status(*frames).collect()
    got = sorted((r["screening_number"], r["subject_status"], r["file_name"], r["file_date"])
                 for r in rows)
    assert got == [
        ("S-no-visits", "OTHER", "gCORE_DI_MDH", D(2023, 1, 2)),
        ("S-reported", " Randomized ", "MDH_TDQ_RX40917_SUBJSTS_20210301_000001.csv",
         D(2021, 3, 1)),
        ("S-reported", "Randomized", "MDH_TDQ_RX40917_SUBJSTS_20210203_000000.csv",
         D(2021, 2, 3)),
        ("S-two-same-day", "Randomized", "gCORE_DI_MDH", D(2023, 1, 2)),
    ]
    conflicts = clinical.status_conflicts(*frames).collect()
    assert [(r["screening_number"], r["reported_status"], r["derived_status"])
            for r in conflicts] == [("S-reported", " Randomized ", "Screen Failure")]


def _inventory_row(barcode, path, scan, size=1):
    return (path, barcode, "H&E", "B1", "R", "G", "A", "Rat", "T", "D", "Liver", "P", scan,
            "[R]", ".svs", "u", size, "40x")


def test_upsert_cases(spark):
    schema = slides.INVENTORY_SCHEMA
    prior = spark.createDataFrame([
        _inventory_row("same", "p/same.svs", T(2021, 1, 1)),
        _inventory_row("newer", "p/newer_old.svs", T(2021, 1, 1)),
        _inventory_row("older", "p/older_keep.svs", T(2021, 6, 1)),
        _inventory_row("undated", "p/undated.svs", None),
    ], schema)
    batch = spark.createDataFrame([
        _inventory_row("same", "p/same_rescan.svs", T(2021, 1, 1), 2),
        _inventory_row("newer", "p/newer_new.svs", T(2022, 1, 1)),
        _inventory_row("older", "p/older_late.svs", T(2021, 1, 1)),
        _inventory_row("undated", "p/undated_dated.svs", T(2020, 1, 1)),
        _inventory_row("fresh", "p/fresh.svs", None),
    ], schema)
    got = {r["barcode"]: r["file_path"] for r in slides.merge_inventory(prior, batch).collect()}
    assert got == {"same": "p/same.svs", "newer": "p/newer_new.svs", "older": "p/older_keep.svs",
                   "undated": "p/undated_dated.svs", "fresh": "p/fresh.svs"}


def test_newest_file_ties_go_to_greater_path(spark):
    t = dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "lake", "/lake/_data_/DS/a_20220101.csv", 5, t, None, None, None),
            (2, "lake", "/lake/_data_/DS/b_20210101.csv", 0, t, None, None, None),
            (3, "lake", "/lake/_data_/DS/c_20230101.json", 5, t, None, None, None)]
    listing = spark.createDataFrame(rows, SCHEMAS["share_files"])
    got = lake.newest_file_per_dataset(listing).collect()
    assert [(r["file_name"], r["size_bytes"]) for r in got] == [("b_20210101.csv", 0)]


def test_magnification_cases(spark):
    t = dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc)
    root = "/mnt/pathshare/scanner_out/ndp/"
    rows = [(1, "slides", root + "NDP_tox_path/a.svs", 9, t, None, None,
             {"openslide.objective-power": "40"}),
            (2, "slides", root + "NDP_tox_path/b.svs", 9, t, None, None, {"other": "x"}),
            (3, "slides", root + "NDP_tox_path/c.svs", 9, t, None, None, None),
            (4, "slides", root + "NDP_tox_path/d.SVS", 9, t, None, None, {})]
    listing = spark.createDataFrame(rows, SCHEMAS["share_files"])
    got = {r["stem"]: (r["max_magnification"], r["read_error"])
           for r in slides.slide_magnification(listing).collect()}
    assert got == {"a": ("40x", False), "b": ("Null", False), "c": (None, True)}


def test_name_stem_cuts_at_first_marker(spark):
    df = spark.createDataFrame([("feed_20201202.csv",), ("clean-il6-data_<DATE>",)], "n string")
    assert [r[0] for r in df.select(name_stem("n", "202")).collect()][0] == "feed_"
    assert [r[0] for r in df.select(name_stem("n", "<")).collect()][1] == "clean-il6-data_"
