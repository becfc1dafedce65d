"""What happened to each subject and specimen, in order, across the clinical, lab and repository
sources, and how far every site has come with its enrolment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.functions.dates import iso_date, written_date
from cliniflow.plans.clinical import DEFAULT_STUDY, reported_subject_status, visit_listing
from cliniflow.plans.lab import lab_feed_load
from cliniflow.plans.repository import repository_feed_load
from cliniflow.plans.tissue import tissue_feed
from cliniflow.sources.tables import read_table

SCREEN_FAILURE_VISIT = "Screen Failure"
# Kinds of events in the order in which they are listed within one day.
TIMELINE_KINDS = ("visit", "status", "collection", "tissue")
CUSTODY_EVENTS = ("collected", "lab_received", "shipped", "repository_received")


def site_enrollment_funnel(studies: DataFrame, patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Per study and site: subjects, and how many are randomized, failed or still in screening.

    Patient records of one site with the same screening number are one subject; a record without a
    number is a subject of its own. A subject with a patient number is randomized, one with a
    screen-failure visit has failed.
    """
    of_patient = visits.groupBy("patient_rec_id").agg(
        F.max("visit_date").alias("last_visit"),
        F.max(F.col("visit_name") == SCREEN_FAILURE_VISIT).alias("failed"))
    records = patients.join(studies.select("study_rec_id", "study_id").distinct(), "study_rec_id") \
        .join(of_patient, "patient_rec_id", "left")
    unnumbered = F.when(F.col("screening_number").isNull(), F.col("patient_rec_id"))
    subjects = records.groupBy("study_id", "site_number", "screening_number",
                               unnumbered.alias("_record")).agg(
        F.max(F.col("patient_number").isNotNull()).alias("randomized"),
        F.coalesce(F.max("failed"), F.lit(False)).alias("failed"),
        F.max("last_visit").alias("last_visit"))
    randomized, failed = F.col("randomized"), F.col("failed")
    return subjects.groupBy("study_id", "site_number").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(randomized).alias("randomized"),
        F.count_if(~randomized & failed).alias("screen_failed"),
        F.count_if(~randomized & ~failed).alias("in_screening"),
        F.max("last_visit").alias("last_visit_date"))


def _events(rows: DataFrame, subject: str, date, kind: str, detail: str) -> DataFrame:
    return rows.select(F.col(subject).alias("screening_number"), date.alias("event_date"),
                       F.lit(kind).alias("kind"), F.col(detail).alias("detail"))


def _place_in(names: tuple[str, ...], column: str) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(column))


def subject_timeline(studies: DataFrame, patients: DataFrame, visits: DataFrame,
                     subjects: DataFrame, values: DataFrame, lab: DataFrame, tissue: DataFrame,
                     study: str = DEFAULT_STUDY) -> DataFrame:
    """Visits, reported statuses, lab collections and biopsies of each subject, numbered in order.

    Repeated events count once. Events are numbered within their day and the days' counts are
    added up, so that no task has to sort all events of a heavily sampled subject.
    """
    events = reduce(DataFrame.unionByName, [
        _events(visit_listing(studies, patients, visits, study), "screening_number",
                F.col("visit_date"), "visit", "visit_name"),
        _events(reported_subject_status(subjects, values, study), "screening_number",
                F.col("file_date"), "status", "subject_status"),
        _events(lab_feed_load(lab), "screening_number", iso_date("specimen_collection_date"),
                "collection", "specimen_id"),
        _events(tissue_feed(tissue, study), "enrollment_id", F.to_date("collect_datetime"),
                "tissue", "specimen_id"),
    ]).where(F.col("screening_number").isNotNull() & F.col("event_date").isNotNull()).distinct()
    day = ["screening_number", "event_date"]
    earlier = Window.partitionBy("screening_number").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1)
    days = events.groupBy(day).agg(F.count(F.lit(1)).alias("n")).select(
        *day, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(day).orderBy(_place_in(TIMELINE_KINDS, "kind"),
                                             F.col("detail").asc_nulls_first())
    return events.withColumn("place", F.row_number().over(within)).join(days, day).select(
        "screening_number", (F.col("before") + F.col("place")).alias("event_number"),
        "event_date", "kind", "detail")


def specimen_custody_history(lab: DataFrame, samples: DataFrame) -> DataFrame:
    """Collection, receipt and shipping of every specimen in order, with the days in between."""
    def event(kind: str, date: str, place: str | None = None) -> Column:
        return F.struct(F.lit(kind).alias("event"), written_date(date).alias("event_date"),
                        (F.col(place) if place else F.lit(None).cast("string")).alias("place"))

    from_lab = lab_feed_load(lab).select(F.col("specimen_id").alias("specimen"), F.inline(F.array(
        event("collected", "specimen_collection_date"),
        event("lab_received", "container_receipt_date"),
        event("shipped", "shipped_on_datetime", "shipped_to_location_organization_name"))))
    from_repository = repository_feed_load(samples).select(
        F.col("external_barcode").alias("specimen"),
        F.inline(F.array(event("repository_received", "received_date", "received_by"))))
    events = from_lab.unionByName(from_repository).where(
        F.col("specimen").isNotNull() & F.col("event_date").isNotNull())
    # Equal events stand side by side in this order, so they share a number and the first is kept.
    # No task has to hold its events in a hash table to find them.
    order = Window.partitionBy("specimen").orderBy(
        "event_date", _place_in(CUSTODY_EVENTS, "event"), F.col("place").asc_nulls_first())
    numbered = events.select(
        "*", F.dense_rank().over(order).cast("long").alias("event_number"),
        F.datediff("event_date", F.lag("event_date").over(order)).cast("long")
        .alias("days_since_previous"))
    first = F.lag("event_number", 1, 0).over(order) < F.col("event_number")
    return numbered.withColumn("_first", first).where("_first").select(
        "specimen", "event_number", "event", "event_date", "place", "days_since_previous")


def visit_specimen_reconcile(studies: DataFrame, patients: DataFrame, visits: DataFrame,
                             lab: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """Per subject and day, the visits and the lab containers, and which of the two is missing."""
    key = ["screening_number", "day"]
    seen = visit_listing(studies, patients, visits, study).withColumnRenamed("visit_date", "day") \
        .dropna(subset=key).groupBy(key).agg(
        F.array_sort(F.collect_set("visit_name")).alias("visit_names"))
    collected = lab_feed_load(lab).withColumn("day", iso_date("specimen_collection_date")) \
        .dropna(subset=key).groupBy(key).agg(F.count_distinct("specimen_id").alias("containers"))
    return seen.join(collected, key, "full").select(
        *key, F.coalesce("visit_names", F.array().cast("array<string>")).alias("visit_names"),
        F.coalesce("containers", F.lit(0)).alias("containers"),
        F.when(F.col("containers").isNull(), "visit_without_specimen")
        .when(F.col("visit_names").isNull(), "specimen_without_visit")
        .otherwise("matched").alias("finding"))


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def site_enrollment_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return site_enrollment_funnel(*_tables(spark, root, "trial_studies", "trial_patients",
                                           "patient_visits"))


def subject_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_timeline(*_tables(
        spark, root, "trial_studies", "trial_patients", "patient_visits", "status_subjects",
        "status_values", "lab_containers", "tissue_biopsies"))


def specimen_custody_history_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_custody_history(*_tables(spark, root, "lab_containers", "repository_samples"))


def visit_specimen_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_specimen_reconcile(*_tables(spark, root, "trial_studies", "trial_patients",
                                             "patient_visits", "lab_containers"))
