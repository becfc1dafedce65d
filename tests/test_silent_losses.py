"""Inputs that must not lose rows or values without an error. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cliniflow.functions.dates import serial_or_timestamp
from cliniflow.plans import clinical, lab, lake, repository, slides, tissue
from cliniflow.plans.linkage import link_subjects
from cliniflow.sources.feeds import unique_names
from cliniflow.sources.tables import read_table


@pytest.mark.parametrize(("job", "table", "column"), [
    (lab.lab_feed_load_job, "lab_containers", "smart_specimen_class"),
    (repository.repository_feed_load_job, "repository_samples", "sampletype"),
    (tissue.tissue_feed_job, "tissue_biopsies", "tisbiop_sampd"),
])
def test_feed_file_without_a_kept_column_fails(spark, sf0001, scratch, job, table, column):
    read_table(spark, sf0001, table).drop(column).write.parquet(f"{scratch}/{table}.parquet")
    with pytest.raises(ValueError, match=column):
        job(spark, scratch)


def test_header_with_an_empty_first_label(spark):
    lines = [(",a,b", ["", "a", "b"]), ('"x,1",,', ["x,1", "", ""]), ("a", ["a"]), ("", [""])]
    rows = spark.createDataFrame([(line,) for line, _ in lines], "line string").select(
        lake.csv_header_fields("line").alias("f")).collect()
    assert [r["f"] for r in rows] == [fields for _, fields in lines]


def test_rule_file_that_starts_with_a_line_feed(spark):
    body = '\n\t [{"oldColumnName": "a", "newColumnName": "b"}]'
    listing = spark.createDataFrame(
        [("lake", "/lake/_data_/RX_H_INV/rules.json", body)], "share string, path string, body string")
    assert [tuple(r) for r in lake.rename_rules(listing).collect()] == [("a", "b")]


def test_flow_leaves_out_only_the_chosen_row(spark):
    name = f"x_{lake.FLOW_EXCLUDED_PATTERN}_y"
    matched = spark.createDataFrame([("/f", "f.csv", name), ("/f", "f.csv", "other")],
                                    "filepath string, filename string, original_filename string")
    flow = lake.route_manifests(matched).where("manifest = 'flow'").collect()
    assert [r["original_filename"] for r in flow] == ["other"]


def test_patients_without_a_number_get_the_default_source(spark, odd):
    rows = clinical.subject_status_job(spark, odd).where(F.col("screening_number").isNull())
    assert rows.count() > 0
    assert rows.where("file_name is null or file_date is null").count() == 0


def test_day_serial_after_the_calendar_is_null(spark):
    rows = spark.createDataFrame([("999999999",), ("44259",), ("",)], "d string").select(
        serial_or_timestamp("d").alias("t")).collect()
    assert [r["t"] for r in rows] == [None, dt.datetime(2021, 3, 4), None]


def test_absent_inventory_sheet_is_an_empty_one(spark, scratch):
    assert slides.inventory_state_load_job(spark, scratch).count() == 0


def test_labels_that_differ_by_case_or_look_numbered():
    assert unique_names(["Barcode", "BARCODE"]) == ["Barcode", "BARCODE_2"]
    assert unique_names(["a", "a_2", "a"]) == ["a", "a_2", "a_3"]


def test_record_without_id_has_only_its_true_matches(spark):
    records = spark.createDataFrame([("lab", None, "10000017"), ("lab", None, None)],
                                    "source string, record_id string, screening_number string")
    patients = spark.createDataFrame([(1, "10000017"), (2, "10000018")],
                                     "patient_rec_id long, screening_number string")
    found = link_subjects(records, patients).select("screening_number", "patient_rec_id", "match_type")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("10000017", 1, "exact"), (None, None, "none")], key=str)
