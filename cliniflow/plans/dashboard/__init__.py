"""The sample dashboard table: patients, visits, lab containers and repository lineages of one
study in one wide table (18 patient, 2 visit, 20 lab and 29 lineage columns).

Lab containers of the newest snapshot are full-joined to the repository lineages on specimen id
= root barcode. Visits are stacked with those rows rather than matched (a visit carries no
specimen). Every row then gets one screening number, the visit's, else the lab's, else the
repository's, and the patients of the study are full-joined on it. Rows whose number resolves
nowhere keep the ``screening_number_not_found`` marker out of the join, and the patient columns
stay empty for them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.functions.dates import first_timestamp_ntz
from cliniflow.functions.ids import zero_pad_single
from cliniflow.operators.joins import full_outer_join, full_outer_join_small_side
from cliniflow.plans.clinical import (DEFAULT_AS_OF, DEFAULT_STUDY, subject_status,
                                      visit_listing)
from cliniflow.plans.lab import lab_feed_load
from cliniflow.plans.repository import NOT_FOUND, flatten_lineage, repository_feed_load
from cliniflow.sources.tables import LAB_FEED_COLUMNS, read_table

# Level-1 (root) sample columns: all eleven feed columns plus the file provenance.
ROOT_FIELDS = (("visit_name", "visit_name"), ("enrollment_number", "enrollment_number"),
               ("screening_number", "screening_number"), ("sample_id", "sample_id"),
               ("external_barcode", "barcode"), ("parent_external_barcode", "parent_barcode"),
               ("sample_type", "sample_type"), ("sample_status", "status"),
               ("received_by", "received_by"), ("received_date", "received_date"),
               ("location", "location"), ("file_name", "file_name"),
               ("file_date", "file_date"))
# Level-2 and level-3 sample columns: the eight from the sample id onward.
LEVEL_FIELDS = (("sample_id", "sample_id"), ("external_barcode", "barcode"),
                ("parent_external_barcode", "parent_barcode"), ("sample_type", "sample_type"),
                ("sample_status", "status"), ("received_by", "received_by"),
                ("received_date", "received_date"), ("location", "location"))
# Text layouts used only to order the output by visit and receipt time.
LAB_VISIT_FORMATS = ("yyyy-MM-dd HH:mm", "MM/dd/yyyy HH:mm")
RECEIVED_FORMATS = ("yyyy-MM-dd", "dd-MMM-yyyy")


def lab_columns(lab: DataFrame) -> DataFrame:
    """The 20 lab columns: file name and date, the 16 feed columns, padded container number
    and specimen id, prefixed ``lab_``."""
    rows = lab_feed_load(lab).withColumn("container_number_padded",
                                         zero_pad_single("container_number"))
    cols = ["file_name", "file_date", *LAB_FEED_COLUMNS, "container_number_padded", "specimen_id"]
    return rows.select(*[F.col(c).alias(f"lab_{c}") for c in cols])


def lineage_columns(samples: DataFrame) -> DataFrame:
    """The 29 lineage columns: 13 of the root sample and 8 each of its child and grandchild."""
    flat = flatten_lineage(repository_feed_load(samples), ROOT_FIELDS, LEVEL_FIELDS)
    names = [f"level1_{d}" for _, d in ROOT_FIELDS if d != "sample_type"]
    names += [f"level{n}_{d}" for n in (2, 3) for _, d in LEVEL_FIELDS]
    return flat.select(F.col("sample_type").alias("level1_sample_type"), *names)


def sample_dashboard(studies: DataFrame, patients: DataFrame, visits: DataFrame,
                     subjects: DataFrame, values: DataFrame, lab: DataFrame,
                     samples: DataFrame, study: str = DEFAULT_STUDY,
                     as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The 69-column dashboard table (unsorted; see :func:`sorted_sample_dashboard`)."""
    clin = subject_status(studies, patients, visits, subjects, values, study, as_of)
    clin = clin.select(*[F.col(c).alias(f"clin_{c}") for c in clin.columns])
    vis = visit_listing(studies, patients, visits, study).select(
        F.col("screening_number").alias("_visit_number"),
        F.col("visit_name").alias("clin_visit_name"), F.col("visit_date").alias("clin_visit_date"))
    lab_rows = lab_columns(lab)
    lineage = lineage_columns(samples)
    specimens = full_outer_join(lab_rows, lineage, "lab_specimen_id", "level1_barcode")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [vis, specimens])
    keyed = stacked.withColumn("_number", F.coalesce(
        "_visit_number", "lab_screening_number", "level1_screening_number", F.lit(NOT_FOUND)))
    joined = full_outer_join_small_side(keyed.drop("_visit_number"), clin, "_number",
                                        "clin_screening_number", never_match=(NOT_FOUND,))
    return joined.select(*clin.columns, "clin_visit_name", "clin_visit_date",
                         *lab_rows.columns, *lineage.columns)


def sorted_sample_dashboard(df: DataFrame) -> DataFrame:
    """Delivery order: patient, visit date, lab subject and visit time, repository subject and
    receipt date, NULLs first; text dates are ordered by the time they denote."""
    return df.orderBy(
        F.col("clin_screening_number").asc_nulls_first(),
        F.col("clin_visit_date").asc_nulls_first(),
        F.col("lab_screening_number").asc_nulls_first(),
        first_timestamp_ntz("lab_visit_datetime", LAB_VISIT_FORMATS).asc_nulls_first(),
        F.col("level1_screening_number").asc_nulls_first(),
        first_timestamp_ntz("level1_received_date", RECEIVED_FORMATS).asc_nulls_first())


def sample_dashboard_job(spark: SparkSession, root: str, study: str = DEFAULT_STUDY,
                         as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    tables = [read_table(spark, root, n) for n in
              ("trial_studies", "trial_patients", "patient_visits", "status_subjects",
               "status_values", "lab_containers", "repository_samples")]
    return sorted_sample_dashboard(sample_dashboard(*tables, study=study, as_of=as_of))
