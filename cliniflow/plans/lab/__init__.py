"""Central-lab container feed: snapshot load, specimen decoding, change tracking, skew reports.

The lab feed arrives as cumulative monthly snapshot files. ``lab_containers`` holds every row of
every snapshot with its ``file_name``; the snapshot date is the token after the last ``_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.functions.codes import class_code, specimen_type, timepoint
from cliniflow.functions.dates import file_token_date
from cliniflow.functions.ids import remove_all, specimen_id, strip_float_tail
from cliniflow.operators.copies import repeated_rows
from cliniflow.operators.latest import newest_files, newest_snapshot, snapshot_sequence
from cliniflow.session import work_dir
from cliniflow.sources.sinks import publish_table
from cliniflow.sources.tables import LAB_FEED_COLUMNS, read_feed, read_table, require_columns

# Identifier columns of the lab feed that come back from exports with a float tail.
LAB_ID_COLUMNS = ("patient_id", "screening_number", "accession_number", "container_barcode")
# Visit columns that carry '*' artefacts.
LAB_STARRED_COLUMNS = ("protocol_visit_code", "visit_description")
LAB_LOAD_COLUMNS = ("file_name", "file_date", *LAB_FEED_COLUMNS, "specimen_id")


def clean_lab_rows(lab: DataFrame) -> DataFrame:
    """Clean identifiers and visit codes, build ``specimen_id`` and stamp ``file_date``."""
    require_columns(lab, ("file_name", *LAB_FEED_COLUMNS), "lab container feed")
    cleaned = {c: strip_float_tail(c) for c in LAB_ID_COLUMNS}
    cleaned.update({c: remove_all(c, "*") for c in LAB_STARRED_COLUMNS})
    out = lab.select(
        "file_name", file_token_date("file_name").alias("file_date"),
        *[cleaned.get(c, F.col(c)).alias(c) for c in LAB_FEED_COLUMNS],
        specimen_id("accession_number", "container_number").alias("specimen_id"))
    return out


def lab_feed_load(lab: DataFrame) -> DataFrame:
    """Rows of the newest lab snapshot, cleaned, one output row per input row."""
    return clean_lab_rows(newest_snapshot(lab, "file_name")).select(*LAB_LOAD_COLUMNS)


def specimen_class_decode(lab: DataFrame) -> DataFrame:
    """Specimen type and collection timepoint of each container row of the newest snapshot."""
    rows = lab_feed_load(lab)
    code = class_code("smart_specimen_class")
    return rows.select("specimen_id", code.alias("class_code"),
                       specimen_type(code).alias("specimen_type"),
                       timepoint(code).alias("timepoint"))


def lab_duplicate_rows(lab: DataFrame) -> DataFrame:
    """Rows repeated exactly (all columns, NULL equal to NULL) with their number of copies."""
    return repeated_rows(lab).select("file_name", "accession_number", "container_number",
                                     "container_barcode", "copies")


def container_statuses(lab: DataFrame, by_file: bool = False) -> DataFrame:
    """Per (container, snapshot date): the greatest status in text order (NULL lowest).

    A container is (accession number without float tail, container number). With ``by_file``
    the grouping is per snapshot file name instead of per snapshot date.
    """
    snapshot = F.col("file_name") if by_file else file_token_date("file_name").alias("file_date")
    rows = lab.select(strip_float_tail("accession_number").alias("accession_number"),
                      "container_number", snapshot, "smart_specimen_status")
    group = "file_name" if by_file else "file_date"
    return (rows.groupBy("accession_number", "container_number", group)
            .agg(F.max("smart_specimen_status").alias("smart_specimen_status")))


def lab_snapshot_changes(lab: DataFrame) -> DataFrame:
    """Containers added, removed or changed in status between the two newest snapshots."""
    files = newest_files(lab, "file_name", 2)
    newer = files[0] if files else []
    older = files[1] if len(files) > 1 else []
    statuses = container_statuses(lab.where(F.col("file_name").isin(newer + older)),
                                  by_file=True)
    new = statuses.where(F.col("file_name").isin(newer)).groupBy(
        "accession_number", "container_number").agg(
        F.max("smart_specimen_status").alias("new_status"), F.lit(True).alias("_in_new"))
    old = statuses.where(F.col("file_name").isin(older)).groupBy(
        "accession_number", "container_number").agg(
        F.max("smart_specimen_status").alias("old_status"), F.lit(True).alias("_in_old"))
    j = old.join(new, ["accession_number", "container_number"], "full_outer")
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_status").eqNullSafe(F.col("new_status")), F.lit("changed")))
    return (j.select("accession_number", "container_number", change.alias("change"),
                     "old_status", "new_status")
            .where(F.col("change").isNotNull()))


def container_status_history(lab: DataFrame) -> DataFrame:
    """Validity intervals of each container's status over the monthly snapshots.

    A run is a maximal stretch of consecutive snapshots with the container present and the same
    status (NULL equal to NULL). It is valid from its first snapshot's date until the date of the
    first later snapshot that breaks it, or open (NULL) when it reaches the newest snapshot.
    """
    # One row per snapshot file with its date and position: bounded by the number of snapshot
    # files, so it is broadcast, and rows join it on the file name instead of parsing each name.
    files = lab.select("file_name").distinct().withColumn(
        "file_date", file_token_date(F.col("file_name"))).where(F.col("file_date").isNotNull())
    seq = snapshot_sequence(lab, "file_name")
    snapshots = F.broadcast(files.join(seq, "file_date").select("file_name", "file_date", "seq"))
    key = ["accession_number", "container_number"]
    statuses = (lab.select(strip_float_tail("accession_number").alias("accession_number"),
                           "container_number", "file_name", "smart_specimen_status")
                .join(snapshots, "file_name")
                .groupBy(*key, "seq", "file_date")
                .agg(F.max("smart_specimen_status").alias("smart_specimen_status")))
    w = Window.partitionBy(*key).orderBy("seq")
    prev_seq = F.lag("seq").over(w)
    prev_status = F.lag("smart_specimen_status").over(w)
    starts = statuses.select(
        "*", (prev_seq.isNull() | (prev_seq != F.col("seq") - 1)
              | ~prev_status.eqNullSafe(F.col("smart_specimen_status"))).cast("int")
        .alias("_start"))
    runs = starts.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = runs.groupBy(*key, "_run").agg(
        F.min("file_date").alias("valid_from"), F.max("seq").alias("_last"),
        F.max("smart_specimen_status").alias("smart_specimen_status"))
    nxt = F.broadcast(seq.select(F.col("seq").alias("_next_seq"),
                                 F.col("file_date").alias("valid_to")))
    return (spans.join(nxt, spans["_last"] + 1 == nxt["_next_seq"], "left")
            .select(*key, "smart_specimen_status", "valid_from", "valid_to"))


def approx_hot_keys(lab: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Screening numbers carrying more than ``min_share`` of all lab rows.

    Counts are exact: the grouped count is combined map-side, so even a key holding a third of
    the rows costs one partial count per task. NULL keys count in the total but are not reported.
    """
    total = lab.select(F.count(F.lit(1))).scalar()
    counts = (lab.select(strip_float_tail("screening_number").alias("screening_number"))
              .where(F.col("screening_number").isNotNull())
              .groupBy("screening_number").agg(F.count(F.lit(1)).alias("_rows")))
    return (counts.select("screening_number", (F.col("_rows") / total).alias("row_share"))
            .where(F.col("row_share") > min_share))


def approx_distinct_subjects_per_file(lab: DataFrame, repository: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subjects (cleaned screening numbers) per feed file (HyperLogLog++)."""
    rows = lab.select(F.lit("lab").alias("feed"), "file_name",
                      strip_float_tail("screening_number").alias("subject")).unionByName(
        repository.select(F.lit("repository").alias("feed"), "file_name",
                          strip_float_tail("screeningnum").alias("subject")))
    return rows.groupBy("feed", "file_name").agg(
        F.approx_count_distinct("subject", rsd).cast("double").alias("subjects"))


def specimen_type_by_visit(lab: DataFrame) -> DataFrame:
    """Per protocol visit code of the newest snapshot: containers and distinct specimens by
    decoded specimen type and timepoint, for reconciling collection kits against the protocol."""
    decoded = lab_feed_load(lab).select(
        "protocol_visit_code", "specimen_id",
        specimen_type(class_code("smart_specimen_class")).alias("specimen_type"),
        timepoint(class_code("smart_specimen_class")).alias("timepoint"))
    return decoded.groupBy("protocol_visit_code", "specimen_type", "timepoint").agg(
        F.count(F.lit(1)).alias("containers"),
        F.count_distinct("specimen_id").alias("specimens"))


def lab_receipt_turnaround(lab: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per specimen class code of the newest snapshot: containers, containers received, and the
    mean and longest days from collection to receipt, with how many took longer than
    ``late_after_days`` (shipping quality for the lab-logistics view). Dates are ISO text."""
    rows = lab_feed_load(lab).select(
        class_code("smart_specimen_class").alias("class_code"),
        F.try_to_date("specimen_collection_date", "yyyy-MM-dd").alias("_collected"),
        F.try_to_date("container_receipt_date", "yyyy-MM-dd").alias("_received"))
    days = F.datediff("_received", "_collected")
    return rows.groupBy("class_code").agg(
        F.count(F.lit(1)).alias("containers"),
        F.count("_received").alias("received"),
        F.avg(days).alias("mean_days"),
        F.max(days).alias("max_days"),
        F.count(F.when(days > late_after_days, True)).alias("late_containers"))


# Entry points ---------------------------------------------------------------------------------

def lab_feed_load_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Publish the newest lab snapshot as the next version of ``table`` (by default a fresh folder)."""
    rows = lab_feed_load(read_feed(spark, root, "lab_containers", ("file_name", *LAB_FEED_COLUMNS)))
    return publish_table(rows, table or work_dir(spark, "lab_feed"))


def specimen_class_decode_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_class_decode(read_table(spark, root, "lab_containers"))


def lab_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return lab_duplicate_rows(read_table(spark, root, "lab_containers"))


def lab_snapshot_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return lab_snapshot_changes(read_table(spark, root, "lab_containers"))


def container_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    return container_status_history(read_table(spark, root, "lab_containers"))


def approx_hot_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_hot_keys(read_table(spark, root, "lab_containers"))


def approx_distinct_subjects_per_file_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_subjects_per_file(read_table(spark, root, "lab_containers"),
                                             read_table(spark, root, "repository_samples"))


def specimen_type_by_visit_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_type_by_visit(read_table(spark, root, "lab_containers"))


def lab_receipt_turnaround_job(spark: SparkSession, root: str) -> DataFrame:
    return lab_receipt_turnaround(read_table(spark, root, "lab_containers"))
