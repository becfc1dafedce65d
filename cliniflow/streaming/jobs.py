"""Streaming jobs that keep "latest record" tables current as source files arrive.

Each job reads a folder of arriving Parquet files (``source``, a path or glob) with the source
table's declared schema, keeps its table in a :class:`ChangeLog` under ``state_root`` and its query
checkpoint under ``state_root/_checkpoint``. Calling a job again with the same ``state_root``
resumes after the last committed micro-batch; ``current_*`` functions read the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cliniflow.functions.dates import file_token_date
from cliniflow.functions.ids import strip_float_tail
from cliniflow.operators.latest import desc
from cliniflow.plans.clinical import STATUS_ATTRIBUTE, status_file_date
from cliniflow.plans.lake import lake_files
from cliniflow.plans.slides import (INVENTORY_COLUMNS, INVENTORY_SCHEMA, TOX_SCANNER_PREFIX,
                                    candidate_rows, merge_inventory)
from cliniflow.sources.tables import SCHEMAS
from cliniflow.streaming.changelog import ChangeLog
from cliniflow.streaming.upkeep import latest_per_key, start_upkeep

VISIT_SCHEMA = T.StructType([
    T.StructField("patient_rec_id", T.LongType()), T.StructField("visit_id", T.LongType()),
    T.StructField("visit_name", T.StringType()), T.StructField("visit_date", T.DateType())])
STATUS_SCHEMA = T.StructType([
    T.StructField("screening_number", T.StringType()),
    T.StructField("subject_status", T.StringType()),
    T.StructField("source_file_name", T.StringType()),
    T.StructField("file_date", T.DateType())])
CONTAINER_SCHEMA = T.StructType([
    T.StructField("accession_number", T.StringType()),
    T.StructField("container_number", T.StringType()),
    T.StructField("smart_specimen_status", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("file_date", T.DateType())])
NEWEST_FILE_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("size_bytes", T.LongType())])


def read_arrivals(spark: SparkSession, source: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving at ``source``, read with ``table``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _checkpoint(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/_checkpoint"


def _log(spark: SparkSession, state_root: str, schema: T.StructType, keys) -> ChangeLog:
    return ChangeLog(spark, f"{state_root.rstrip('/')}/table", schema, keys)


# Latest visit per patient ----------------------------------------------------------------------

def visit_stream_latest(spark: SparkSession, source: str, state_root: str,
                        max_files_per_trigger: int | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Keep each patient's latest visit (latest date, undated last, then greater visit id)."""
    visits = read_arrivals(spark, source, "patient_visits", max_files_per_trigger)
    latest = latest_per_key(visits.select("patient_rec_id", "visit_id", "visit_name",
                                          "visit_date"),
                            ["patient_rec_id"], [desc("visit_date"), desc("visit_id")])
    log = _log(spark, state_root, VISIT_SCHEMA, ["patient_rec_id"])
    return _run(start_upkeep(latest, log, _checkpoint(state_root)), wait)


def current_visits(spark: SparkSession, state_root: str) -> DataFrame:
    return _log(spark, state_root, VISIT_SCHEMA, ["patient_rec_id"]).current()


# Latest reported status per subject ------------------------------------------------------------

def status_stream_latest(spark: SparkSession, source: str, subjects: DataFrame, state_root: str,
                         max_files_per_trigger: int | None = None,
                         wait: bool = True) -> StreamingQuery:
    """Keep each subject's most recently reported status as attribute rows arrive.

    Attribute rows are joined to the static subject table as they stream in; newest means the
    greatest file date (undated lowest), then file name, then status text.
    """
    values = read_arrivals(spark, source, "status_values", max_files_per_trigger)
    s = subjects.select("source_file_rec_id", "origin_rec_id", "screening_number",
                        "source_file_name")
    rows = (values.where((F.col("attribute_name") == STATUS_ATTRIBUTE)
                         & F.col("value").isNotNull())
            .join(s, ["source_file_rec_id", "origin_rec_id"], "inner")
            .where(F.col("screening_number").isNotNull())
            .select("screening_number", F.col("value").alias("subject_status"),
                    "source_file_name", status_file_date("source_file_name").alias("file_date")))
    latest = latest_per_key(rows, ["screening_number"],
                            [desc("file_date"), desc("source_file_name"), desc("subject_status")])
    log = _log(spark, state_root, STATUS_SCHEMA, ["screening_number"])
    return _run(start_upkeep(latest, log, _checkpoint(state_root)), wait)


def current_statuses(spark: SparkSession, state_root: str) -> DataFrame:
    return _log(spark, state_root, STATUS_SCHEMA, ["screening_number"]).current()


# Current status per lab container --------------------------------------------------------------

def lab_feed_stream_latest(spark: SparkSession, source: str, state_root: str,
                           max_files_per_trigger: int | None = None,
                           wait: bool = True) -> StreamingQuery:
    """Keep each container's status from the newest snapshot file that contains it.

    A late file with an older date token never overwrites a newer one; several statuses in the
    newest file resolve to the greatest text.
    """
    lab = read_arrivals(spark, source, "lab_containers", max_files_per_trigger)
    rows = lab.select(strip_float_tail("accession_number").alias("accession_number"),
                      "container_number", "smart_specimen_status", "file_name",
                      file_token_date("file_name").alias("file_date"))
    keys = ["accession_number", "container_number"]
    latest = latest_per_key(rows, keys, [desc("file_date"), desc("smart_specimen_status"),
                                         desc("file_name")])
    log = _log(spark, state_root, CONTAINER_SCHEMA, keys)
    return _run(start_upkeep(latest, log, _checkpoint(state_root)), wait)


def current_containers(spark: SparkSession, state_root: str) -> DataFrame:
    return _log(spark, state_root, CONTAINER_SCHEMA,
                ["accession_number", "container_number"]).current()


# Newest CSV per lake dataset -------------------------------------------------------------------

def file_arrival_newest(spark: SparkSession, source: str, state_root: str,
                        max_files_per_trigger: int | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Keep the newest CSV of every lake folder as listing rows arrive (any order, replays ok)."""
    listing = read_arrivals(spark, source, "share_files", max_files_per_trigger)
    csvs = lake_files(listing).where(F.col("file_name").endswith(".csv")).select(
        "folder", "dataset", "path", "file_name", "modified_at", "size_bytes")
    latest = latest_per_key(csvs, ["folder"], [desc("modified_at"), desc("path")])
    log = _log(spark, state_root, NEWEST_FILE_SCHEMA, ["folder"])
    return _run(start_upkeep(latest, log, _checkpoint(state_root)), wait)


def current_newest_files(spark: SparkSession, state_root: str) -> DataFrame:
    return _log(spark, state_root, NEWEST_FILE_SCHEMA, ["folder"]).current()


# Slide inventory from a stream of scans --------------------------------------------------------

def scan_stream_inventory(spark: SparkSession, source: str, listing: DataFrame,
                          initial_prior: DataFrame, state_root: str,
                          max_files_per_trigger: int | None = None,
                          wait: bool = True) -> StreamingQuery:
    """Keep the slide inventory current from a stream of scan records.

    The stream keeps the latest tox scan per barcode (greatest slide id) in its state store. For
    every barcode a micro-batch changes, the inventory row is recomputed from that barcode's rows
    of the initial inventory and its current latest scan, exactly as a batch run over all scans
    would, so rescans that arrive late or carry older dates leave the same final row. The initial
    inventory itself (one row per barcode) is logged once before the first micro-batch.
    """
    log = _log(spark, state_root, INVENTORY_SCHEMA, ["barcode"])
    first_start = log.current().isEmpty()
    if first_start:
        log.append(merge_inventory(initial_prior, initial_prior.limit(0))
                   .select(*INVENTORY_COLUMNS), -1)
    slides = read_arrivals(spark, source, "scanned_slides", max_files_per_trigger)
    tox = slides.where(F.col("slide_path").startswith(TOX_SCANNER_PREFIX)
                       & F.col("barcode_label_barcode_text").isNotNull()) \
        .withColumnRenamed("barcode_label_barcode_text", "barcode")
    latest = latest_per_key(tox, ["barcode"], [desc("slide_id")])

    def rows_for(batch: DataFrame, batch_id: int) -> DataFrame:
        touched = batch.select("barcode")
        prior = initial_prior.join(touched, "barcode", "left_semi")
        kept = merge_inventory(prior, candidate_rows(batch, prior, listing)) \
            .select(*INVENTORY_COLUMNS, F.lit(False).alias("_deleted"))
        # A barcode whose latest scan no longer yields a row (and has no prior row) is removed.
        gone = log.tombstones(touched.join(kept.select("barcode"), "barcode", "left_anti"))
        return kept.unionByName(gone.select(*kept.columns))

    return _run(start_upkeep(latest, log, _checkpoint(state_root), transform=rows_for), wait)


def current_inventory(spark: SparkSession, state_root: str) -> DataFrame:
    return _log(spark, state_root, INVENTORY_SCHEMA, ["barcode"]).current()
