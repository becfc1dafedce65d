"""Subject record linkage across the clinical, lab and repository sources.

Lab and repository records name their subject by screening number, which exports sometimes
mangle (a float tail, a dropped or mistyped digit). Every lab and repository subject record is
matched to the clinical patient records: first on the exact cleaned screening number, otherwise
on screening numbers within one edit (insertion, deletion or substitution of a character).

Near matches are found with deletion neighbourhoods: each number is expanded into itself plus
every variant with one character removed, and records join on shared variants. Two strings within
one edit always share a variant, so no pair is missed, and a variant is shared by at most a
handful of numbers, so no group ever pairs everything with everything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.functions.ids import strip_float_tail
from cliniflow.operators.joins import anti_join_null_safe
from cliniflow.sources.tables import read_table

MAX_EDITS = 1


def subject_records(lab: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct subject records of the lab feed (by patient id) and repository (by enrollment)."""
    lab_records = lab.select(F.lit("lab").alias("source"),
                             strip_float_tail("patient_id").alias("record_id"),
                             strip_float_tail("screening_number").alias("screening_number"))
    repo_records = samples.select(F.lit("repository").alias("source"),
                                  strip_float_tail("enrollmentnum").alias("record_id"),
                                  strip_float_tail("screeningnum").alias("screening_number"))
    return lab_records.unionByName(repo_records).distinct()


def deletion_variants(c: Column) -> Column:
    """The text itself and every variant with exactly one character removed."""
    return F.transform(
        F.sequence(F.lit(0), F.length(c)),
        lambda i: F.when(i == 0, c).otherwise(
            F.concat(c.substr(F.lit(1), i - 1), c.substr(i + 1, F.length(c)))))


def link_subjects(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Each record with the clinical patient records it matches, exactly or within one edit.

    Records without a screening number, or without any candidate, appear once with match type
    ``none``. Fuzzy candidates are only sought for records with no exact match; ``candidates``
    counts a record's matches, so ``candidates == 1`` marks an unambiguous link.
    """
    clinical = patients.where(F.col("screening_number").isNotNull()).select(
        "patient_rec_id", F.col("screening_number").alias("matched_screening_number"))
    keyed = records.where(F.col("screening_number").isNotNull())
    exact = keyed.join(clinical, keyed["screening_number"] == clinical["matched_screening_number"],
                       "inner").select("source", "record_id", "screening_number",
                                       "patient_rec_id", "matched_screening_number",
                                       F.lit(0).alias("distance"), F.lit("exact").alias("match_type"))
    record = ["source", "record_id", "screening_number"]
    rest = anti_join_null_safe(keyed, exact.select(record), record)
    rv = rest.select("*", F.explode(F.array_distinct(deletion_variants(F.col("screening_number"))))
                     .alias("_v"))
    cv = clinical.select("*", F.explode(F.array_distinct(
        deletion_variants(F.col("matched_screening_number")))).alias("_v"))
    pairs = rv.join(cv, "_v").drop("_v").distinct()
    fuzzy = pairs.select("*", F.levenshtein("screening_number", "matched_screening_number")
                         .alias("distance")).where(F.col("distance") <= MAX_EDITS) \
        .select("source", "record_id", "screening_number", "patient_rec_id",
                "matched_screening_number", "distance", F.lit("fuzzy").alias("match_type"))
    matched = exact.unionByName(fuzzy)
    unmatched = anti_join_null_safe(records, matched.select(record), record)
    none = unmatched.select("source", "record_id", "screening_number",
                            F.lit(None).cast("long").alias("patient_rec_id"),
                            F.lit(None).cast("string").alias("matched_screening_number"),
                            F.lit(None).cast("int").alias("distance"),
                            F.lit("none").alias("match_type"))
    # Candidates per record: a near match is only conclusive when it is the only one. Records
    # have few candidates by construction (bounded neighbourhoods), so the window stays small.
    w = Window.partitionBy("source", "record_id", "screening_number")
    counted = matched.withColumn("candidates", F.count(F.lit(1)).over(w))
    return reduce(DataFrame.unionByName,
                  [counted, none.withColumn("candidates", F.lit(0).cast("long"))])


def subject_record_linkage(patients: DataFrame, lab: DataFrame, samples: DataFrame) -> DataFrame:
    return link_subjects(subject_records(lab, samples), patients)


def subject_record_linkage_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_record_linkage(read_table(spark, root, "trial_patients"),
                                  read_table(spark, root, "lab_containers"),
                                  read_table(spark, root, "repository_samples"))
