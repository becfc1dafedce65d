"""Wide assay result files: long form, per-assay summaries and approximate quantiles.

The assay vendor delivers one row per sample with one text column per assay. Cells hold numbers
as text, detection-limit markers such as ``<LLOQ``, ``NR``, empty text or nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.operators.reshape import stack_cells, unpivot_reported
from cliniflow.plans.clinical import DEFAULT_STUDY, study_patients
from cliniflow.sources.tables import ASSAY_ANCHOR_COLUMNS, read_table

ASSAY_ANCHORS = ("file_name", *ASSAY_ANCHOR_COLUMNS)
# A reported number: optional sign, digits, optionally a dot and more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Visits whose value is a subject's baseline, the first that has one.
BASELINE_VISITS = ("D1", "SCR")


def assay_columns(df: DataFrame, after: str = "visit_code") -> list[str]:
    """The assay columns: every column after ``after`` in the file's column order."""
    cols = df.columns
    return cols[cols.index(after) + 1:]


def numeric_value(cell) -> Column:
    """The number in a cell, trimmed of white space, or NULL when it is not a plain decimal."""
    c = F.col(cell) if isinstance(cell, str) else cell
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def assay_results_long(assays: DataFrame) -> DataFrame:
    """One row per reported assay cell; rows without any result keep one anchor row."""
    return unpivot_reported(assays, ASSAY_ANCHORS, assay_columns(assays))


def assay_cells(assays: DataFrame) -> DataFrame:
    """Every assay cell as (assay, value text, number)."""
    cells = stack_cells(assays, assay_columns(assays), "assay", "value")
    return cells.select("assay", "value", numeric_value("value").alias("number"))


def assay_result_summary(assays: DataFrame) -> DataFrame:
    """Per assay: non-blank cells, numeric cells and the range and mean of the numbers."""
    cells = assay_cells(assays)
    return cells.groupBy("assay").agg(
        F.count(F.when(F.col("value").isNotNull() & (F.col("value") != ""), True))
        .alias("non_blank"),
        F.count("number").alias("numeric"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.avg("number").alias("mean_value"))


def approx_assay_quantiles(assays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per assay: exact count of numeric cells and approximate median and 90th percentile.

    ``percentile_approx`` merges per-partition quantile summaries, so no assay's values are
    gathered in one place; each returned quantile is one of the values, within n/accuracy ranks.
    """
    cells = assay_cells(assays)
    q = F.percentile_approx("number", [0.5, 0.9], accuracy)
    g = cells.groupBy("assay").agg(F.count("number").alias("n_values"), q.alias("_q"))
    return g.select("assay", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def assay_response_by_arm(studies: DataFrame, patients: DataFrame, assays: DataFrame,
                          study: str = DEFAULT_STUDY) -> DataFrame:
    """Mean change of every assay from baseline per treatment arm and visit.

    A subject's value at a visit is the mean of its numeric cells there, and every subject weighs the
    same. Subjects without a baseline or an arm are left out.
    """
    columns = assay_columns(assays)
    means = assays.where((F.col("study_id") == study) & F.col("screening_id").isNotNull()) \
        .groupBy("screening_id", "visit_code").agg(*[F.avg(numeric_value(c)).alias(c) for c in columns])
    values = means.select("screening_id", "visit_code", F.inline(F.array(*[
        F.struct(F.lit(c).alias("assay"), F.col(c).alias("value")) for c in columns]))).dropna(
        subset=["value"])
    of_subject = Window.partitionBy("screening_id", "assay")
    baseline = F.coalesce(*[F.max(F.when(F.col("visit_code") == v, F.col("value"))).over(of_subject)
                            for v in BASELINE_VISITS])
    arms = study_patients(studies, patients, study).groupBy(
        F.col("screening_number").alias("screening_id")).agg(
        F.max_by("arm_name", "patient_rec_id").alias("arm_name"))
    later = values.withColumn("baseline", baseline).where(
        ~F.col("visit_code").isin(*BASELINE_VISITS) & F.col("baseline").isNotNull())
    return later.join(arms.where(F.col("arm_name").isNotNull()), "screening_id") \
        .groupBy("arm_name", "assay", "visit_code").agg(
        F.count(F.lit(1)).alias("subjects"), F.avg("baseline").alias("mean_baseline"),
        F.avg(F.col("value") - F.col("baseline")).alias("mean_change"))


def assay_results_long_job(spark: SparkSession, root: str) -> DataFrame:
    return assay_results_long(read_table(spark, root, "assay_panels"))


def assay_result_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return assay_result_summary(read_table(spark, root, "assay_panels"))


def approx_assay_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_assay_quantiles(read_table(spark, root, "assay_panels"))


def assay_response_by_arm_job(spark: SparkSession, root: str) -> DataFrame:
    return assay_response_by_arm(*[read_table(spark, root, n) for n in
                                   ("trial_studies", "trial_patients", "assay_panels")])
