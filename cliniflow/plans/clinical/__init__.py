"""Clinical status jobs: patients, visits and the reported status files of a study.

Inputs are the five clinical tables (studies, patients, visits, and the reported status files as a
subject table plus an attribute-value table). The jobs resolve statuses from the attribute-value
store, derive a status from each subject's latest visit, reconcile the two and list the records
that need data-quality follow-up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.functions.codes import OTHER_STATUS, normalized_status, visit_status
from cliniflow.functions.dates import date_at
from cliniflow.operators.latest import desc, first_per_group
from cliniflow.session import work_dir
from cliniflow.sources.sinks import publish_table
from cliniflow.sources.tables import read_table

DEFAULT_STUDY = "RX40917"
DEFAULT_AS_OF = _dt.date(2023, 1, 3)
# Attribute of the status files' attribute-value store that holds the subject status.
STATUS_ATTRIBUTE = "SUBJECT_STATUS"
# Provenance stamped on subjects without a reported status file.
DEFAULT_STATUS_SOURCE = "gCORE_DI_MDH"
# The file date sits at these characters of a status file name ('MDH_TDQ_RX40917_SUBJSTS_2021...').
FILE_DATE_START = 25

PATIENT_COLUMNS = (
    "screening_number", "patient_number", "arm_name", "cohort_name", "indication", "gender",
    "dob", "site_number", "site_name", "site_country", "principal_investigator",
)
STUDY_COLUMNS = ("study_id", "therapeutic_area", "full_title", "molecule_name")


def status_file_date(source_file_name) -> F.Column:
    """Date of a status file, from characters 25-32 of its name; NULL when not a valid date."""
    return date_at(source_file_name, FILE_DATE_START)


def study_patients(studies: DataFrame, patients: DataFrame, study: str) -> DataFrame:
    """Patients of one study, with the study's columns (patients of unknown studies are skipped)."""
    s = studies.where(F.col("study_id") == study)
    return patients.join(s, "study_rec_id", "inner")


def status_pairs(subjects: DataFrame, values: DataFrame, study: str | None = None) -> DataFrame:
    """Attribute rows holding a subject status, paired with their subject row.

    Pairing is on (source file, row in file). Attribute rows without a subject row are dropped and
    repeated attribute rows stay repeated. With ``study`` set, only status files whose name
    contains the study code are used.
    """
    v = values.where(F.col("attribute_name") == STATUS_ATTRIBUTE) \
        .select("source_file_rec_id", "origin_rec_id", F.col("value").alias("subject_status"))
    s = subjects
    if study is not None:
        s = s.where(F.col("source_file_name").contains(study))
    s = s.select("source_file_rec_id", "origin_rec_id", "screening_number", "patient_number",
                 "site_number", "site_name", "source_file_name")
    return v.join(s, ["source_file_rec_id", "origin_rec_id"], "inner")


def reported_subject_status(subjects: DataFrame, values: DataFrame,
                            study: str = DEFAULT_STUDY) -> DataFrame:
    """Subject statuses reported in one study's status files, one row per attribute row."""
    return status_pairs(subjects, values, study).select(
        "screening_number", "patient_number", "site_number", "site_name", "subject_status",
        "source_file_name", status_file_date("source_file_name").alias("file_date"))


def latest_visit_status(studies: DataFrame, patients: DataFrame, visits: DataFrame,
                        study: str = DEFAULT_STUDY) -> DataFrame:
    """Per screening number of a study: its latest visit and the status that visit implies.

    A screening number carried by several patient records (re-screening) pools their visits.
    Latest means greatest visit date, undated visits last, then the greater visit id.
    """
    numbers = (study_patients(studies, patients, study)
               .where(F.col("screening_number").isNotNull())
               .select("screening_number", "patient_rec_id").distinct())
    v = visits.select("patient_rec_id", "visit_id", "visit_name", "visit_date")
    candidates = numbers.join(v, "patient_rec_id", "left").drop("patient_rec_id")
    latest = first_per_group(candidates, ["screening_number"],
                             [desc("visit_date"), desc("visit_id")])
    return latest.select("screening_number", "visit_id", "visit_name", "visit_date",
                         visit_status("visit_name").alias("derived_status"))


def subject_status(studies: DataFrame, patients: DataFrame, visits: DataFrame,
                   subjects: DataFrame, values: DataFrame, study: str = DEFAULT_STUDY,
                   as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per patient of a study: attributes plus the subject status and its file provenance.

    The status comes from the reported status files when a subject has one (one output row per
    reported attribute row, so subjects repeat per file), else from the latest visit. Subjects
    without a report are stamped with the default source and the day before ``as_of``.
    """
    base = study_patients(studies, patients, study)
    reported = status_pairs(subjects, values, study).select(
        F.col("screening_number").alias("_r_number"), "subject_status", "source_file_name")
    derived = latest_visit_status(studies, patients, visits, study) \
        .select(F.col("screening_number").alias("_d_number"), "derived_status")
    # Reported full-joined to derived, keeping only rows that have a derived screening number,
    # is the derived side left-joined to the reported side.
    status = derived.join(reported, F.col("_d_number") == F.col("_r_number"), "left").select(
        F.col("_d_number").alias("_number"),
        F.coalesce("subject_status", "derived_status").alias("subject_status"), "source_file_name")
    # The defaults come after this join, so that patients without a screening number get them too.
    out = base.join(status, base["screening_number"] == status["_number"], "left")
    return out.select(
        *STUDY_COLUMNS, *PATIENT_COLUMNS, "subject_status",
        F.coalesce(F.col("source_file_name"), F.lit(DEFAULT_STATUS_SOURCE)).alias("file_name"),
        F.coalesce(status_file_date("source_file_name"),
                   F.date_sub(F.lit(as_of), 1)).alias("file_date"))


def sorted_subject_status(df: DataFrame) -> DataFrame:
    """Delivery order of the subject-status table: screening number, NULLs first."""
    return df.orderBy(F.col("screening_number").asc_nulls_first())


def visit_listing(studies: DataFrame, patients: DataFrame, visits: DataFrame,
                  study: str = DEFAULT_STUDY) -> DataFrame:
    """Every visit of every patient of a study with the patient's screening number.

    Patients without visits give one row with NULL visit; nothing is deduplicated.
    """
    base = study_patients(studies, patients, study).select("patient_rec_id", "screening_number")
    v = visits.select("patient_rec_id", "visit_name", "visit_date")
    return base.join(v, "patient_rec_id", "left").select("screening_number", "visit_name",
                                                          "visit_date")


def sorted_visit_listing(df: DataFrame) -> DataFrame:
    """Delivery order: screening number then visit date, NULLs first."""
    return df.orderBy(F.col("screening_number").asc_nulls_first(),
                      F.col("visit_date").asc_nulls_first())


def newest_reported_status(subjects: DataFrame, values: DataFrame,
                           study: str | None) -> DataFrame:
    """Per screening number, the newest reported status.

    Newest is the greatest file date (undated files lowest), then the greatest file name, then
    the greatest status text. Rows without screening number or status are ignored.
    """
    pairs = status_pairs(subjects, values, study).where(
        F.col("screening_number").isNotNull() & F.col("subject_status").isNotNull()
    ).select("screening_number", "subject_status", "source_file_name",
             status_file_date("source_file_name").alias("file_date"))
    return first_per_group(pairs, ["screening_number"],
                           [desc("file_date"), desc("source_file_name"), desc("subject_status")])


def status_conflicts(studies: DataFrame, patients: DataFrame, visits: DataFrame,
                     subjects: DataFrame, values: DataFrame,
                     study: str = DEFAULT_STUDY) -> DataFrame:
    """Subjects whose newest reported status disagrees with their latest visit's status.

    Statuses are compared without surrounding white space and case; a derived OTHER is not
    evidence of a conflict.
    """
    reported = newest_reported_status(subjects, values, study)
    derived = latest_visit_status(studies, patients, visits, study) \
        .where(F.col("derived_status") != OTHER_STATUS)
    j = reported.join(derived, "screening_number", "inner")
    return j.where(normalized_status("subject_status") != normalized_status("derived_status")) \
        .select("screening_number", F.col("subject_status").alias("reported_status"),
                "derived_status", "source_file_name")


def subject_status_history(subjects: DataFrame, values: DataFrame) -> DataFrame:
    """Sequence of reported statuses per subject across files, with the previous status.

    One row per distinct (screening number, file date, file, status); files without a valid date
    and subjects without screening number are left out. ``changed`` marks the first status and
    every change in exact text.
    """
    rows = (status_pairs(subjects, values, None)
            .where(F.col("subject_status").isNotNull())
            .select("screening_number", status_file_date("source_file_name").alias("file_date"),
                    "source_file_name", "subject_status")
            .where(F.col("file_date").isNotNull() & F.col("screening_number").isNotNull())
            .distinct())
    w = Window.partitionBy("screening_number").orderBy("file_date", "source_file_name",
                                                       "subject_status")
    prev = F.lag("subject_status").over(w)
    return rows.select("*", prev.alias("previous_status")).withColumn(
        "changed", F.col("previous_status").isNull()
        | (F.col("previous_status") != F.col("subject_status")))


def rescreened_patients(studies: DataFrame, patients: DataFrame) -> DataFrame:
    """Screening numbers carried by two or more patient records of the same study."""
    p = patients.where(F.col("screening_number").isNotNull()) \
        .join(studies.select("study_rec_id", "study_id"), "study_rec_id", "inner")
    g = p.groupBy("study_id", "screening_number").agg(
        F.array_sort(F.collect_list("patient_rec_id")).alias("patient_rec_ids"),
        F.count(F.lit(1)).alias("records"))
    return g.where(F.col("records") >= 2)


def duplicate_visits(visits: DataFrame) -> DataFrame:
    """Visits keyed more than once: same patient, visit name and date (NULL equal to NULL)."""
    g = visits.groupBy("patient_rec_id", "visit_name", "visit_date").agg(
        F.array_sort(F.collect_list("visit_id")).alias("visit_ids"),
        F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def orphan_visits(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits whose patient record does not exist."""
    return visits.join(patients.select("patient_rec_id"), "patient_rec_id", "left_anti") \
        .select("visit_id", "patient_rec_id", "visit_name", "visit_date", "entered_at")


def orphan_status_values(subjects: DataFrame, values: DataFrame) -> DataFrame:
    """Attribute rows of status files that belong to no subject row."""
    keys = subjects.select("source_file_rec_id", "origin_rec_id")
    return values.join(keys, ["source_file_rec_id", "origin_rec_id"], "left_anti") \
        .select("flex_rec_id", "source_file_rec_id", "origin_rec_id", "attribute_name", "value")


# Entry points over a folder of source tables -------------------------------------------------

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def subject_status_job(spark: SparkSession, root: str, study: str = DEFAULT_STUDY,
                       as_of: _dt.date = DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Publish the subject-status table of ``study``; returns it by screening number, NULLs first.

    ``table`` is the folder of the table, which gets a new version; by default a fresh one.
    """
    rows = subject_status(*_tables(spark, root, "trial_studies", "trial_patients", "patient_visits",
                                   "status_subjects", "status_values"), study=study, as_of=as_of)
    return sorted_subject_status(publish_table(rows, table or work_dir(spark, "subject_status")))


def visit_listing_job(spark: SparkSession, root: str, study: str = DEFAULT_STUDY) -> DataFrame:
    return sorted_visit_listing(visit_listing(
        *_tables(spark, root, "trial_studies", "trial_patients", "patient_visits"), study=study))


def reported_subject_status_job(spark: SparkSession, root: str,
                                study: str = DEFAULT_STUDY) -> DataFrame:
    return reported_subject_status(*_tables(spark, root, "status_subjects", "status_values"),
                                   study=study)


def latest_visit_status_job(spark: SparkSession, root: str,
                            study: str = DEFAULT_STUDY) -> DataFrame:
    return latest_visit_status(
        *_tables(spark, root, "trial_studies", "trial_patients", "patient_visits"), study=study)


def status_conflicts_job(spark: SparkSession, root: str, study: str = DEFAULT_STUDY) -> DataFrame:
    return status_conflicts(
        *_tables(spark, root, "trial_studies", "trial_patients", "patient_visits",
                 "status_subjects", "status_values"), study=study)


def subject_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_status_history(*_tables(spark, root, "status_subjects", "status_values"))


def rescreened_patients_job(spark: SparkSession, root: str) -> DataFrame:
    return rescreened_patients(*_tables(spark, root, "trial_studies", "trial_patients"))


def duplicate_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_visits(read_table(spark, root, "patient_visits"))


def orphan_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_visits(*_tables(spark, root, "trial_patients", "patient_visits"))


def orphan_status_values_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_status_values(*_tables(spark, root, "status_subjects", "status_values"))
