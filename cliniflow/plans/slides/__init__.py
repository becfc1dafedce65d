"""Pathology slide inventory: latest tox scans, file matching, magnification and the incremental
inventory state.

Inputs: the slide database (``scanned_slides``), a listing of the slide share (``share_files``
rows with share ``slides``, carrying each image's header properties) and the last published
inventory (``inventory_sheet``, all text). The inventory keeps one row per slide barcode, the one
with the newest scan; every run adds newly scanned slides whose image file exists.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliniflow.functions.dates import serial_or_timestamp
from cliniflow.functions.paths import base_name, extension_dotted, stem_first_dot, strip_prefix
from cliniflow.functions.slides import (SLIDE_EXTENSIONS, SLIDE_SHARE_ROOT, TOX_SCANNER_PREFIX,
                                        magnification_label, slide_extension, study_tag,
                                        viewer_url)
from cliniflow.operators.joins import anti_join_null_safe
from cliniflow.operators.latest import asc, desc, first_per_group
from cliniflow.operators.ordinal import with_ordinal
from cliniflow.session import stored, work_dir
from cliniflow.sources.images import PropertyReader, openslide_properties, read_properties
from cliniflow.sources.lake import list_files
from cliniflow.sources.snapshot import KeyedTable
from cliniflow.sources.tables import INVENTORY_TEXT_COLUMNS, SCHEMAS, read_table, table_path

SLIDES_SHARE = "slides"
DEFAULT_AS_OF = _dt.date(2022, 12, 31)
DEFAULT_LOOKBACK_DAYS = 2

INVENTORY_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampNTZType() if c == "scan_date"
                  else T.LongType() if c == "size" else T.StringType())
    for c in INVENTORY_TEXT_COLUMNS])
INVENTORY_COLUMNS = tuple(INVENTORY_TEXT_COLUMNS)
# Descriptive slide columns copied unchanged into the inventory.
COPIED_SLIDE_COLUMNS = ("slide_type", "block_", "group_", "animal", "species", "treatment",
                        "dosage", "tissue_type_name", "pathologist")


def latest_scan_per_barcode(slides: DataFrame, prefix: str = TOX_SCANNER_PREFIX) -> DataFrame:
    """Per barcode of the tox scanner, the scan with the greatest slide id (whatever its date)."""
    tox = slides.where(F.col("slide_path").startswith(prefix)
                       & F.col("barcode_label_barcode_text").isNotNull()).select(
        F.col("barcode_label_barcode_text").alias("barcode"), "slide_id", "slide_path",
        "scan_date")
    return first_per_group(tox, ["barcode"], [desc("slide_id")])


def inventory_state_load(sheet: DataFrame) -> DataFrame:
    """Typed inventory rows from the published text sheet (repeats kept).

    Scan dates are day serials or ``yyyy-MM-dd HH:mm:ss`` text; sizes are integers as text.
    """
    typed = {"scan_date": serial_or_timestamp("scan_date"),
             "size": F.col("size").try_cast("bigint")}
    return sheet.select(*[typed.get(c, F.col(c)).alias(c) for c in INVENTORY_COLUMNS])


def read_inventory_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The published inventory sheet at ``path``; an empty sheet when nothing was published yet."""
    try:
        return spark.read.schema(SCHEMAS["inventory_sheet"]).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS["inventory_sheet"])


def new_scan_delta(slides: DataFrame, prior: DataFrame) -> DataFrame:
    """Latest scans whose (barcode, scan date) is not yet in the inventory (NULL equals NULL)."""
    latest = latest_scan_per_barcode(slides)
    return anti_join_null_safe(latest, prior.select("barcode", "scan_date"),
                               ["barcode", "scan_date"])


def slide_file_catalog(listing: DataFrame, root: str = SLIDE_SHARE_ROOT,
                       extensions=SLIDE_EXTENSIONS) -> DataFrame:
    """Whole-slide image files of the slide share with name parts and share-relative path."""
    files = listing.where(F.col("share") == SLIDES_SHARE).select(
        "path", base_name("path").alias("file_name"), "size_bytes", "modified_at", "properties")
    files = files.withColumn("extension", extension_dotted("file_name")).where(
        F.col("extension").isin(*extensions))
    return files.select("path", strip_prefix("path", root).alias("relative_path"), "file_name",
                        "extension", stem_first_dot("file_name").alias("stem"), "size_bytes",
                        "modified_at", "properties")


def crawl_slide_share(spark: SparkSession, root: str,
                      reader: PropertyReader = openslide_properties) -> DataFrame:
    """Listing of a live slide share, with the properties that ``reader`` finds in image headers.

    It has the columns of ``share_files`` that slide jobs read, so it can stand in for that table.
    Only non-empty whole-slide images are opened; all others, and unreadable ones, have no
    properties.
    """
    files = list_files(spark, root, SLIDES_SHARE)
    images = files.where(extension_dotted(base_name("path")).isin(*SLIDE_EXTENSIONS)
                         & (F.col("size_bytes") > 0))
    properties = read_properties(images, reader).select("path", "properties")
    return files.join(properties, "path", "left").select(*files.columns, "properties")


def share_crawl_report(listing: DataFrame, root: str) -> DataFrame:
    """Every file of a crawled share: path below ``root``, extension, size and magnification."""
    extension = extension_dotted(base_name("path"))
    return listing.select(
        strip_prefix("path", root.rstrip("/") + "/").alias("relative_path"),
        extension.alias("extension"), "size_bytes",
        extension.isin(*SLIDE_EXTENSIONS).alias("is_slide"),
        magnification_label("properties").alias("max_magnification"))


def slide_magnification(listing: DataFrame) -> DataFrame:
    """Objective magnification of each catalogued image from its header properties."""
    cat = slide_file_catalog(listing)
    return cat.select("path", "stem", magnification_label("properties").alias("max_magnification"),
                      F.col("properties").isNull().alias("read_error"))


def slide_file_match(slides: DataFrame, prior: DataFrame, listing: DataFrame) -> DataFrame:
    """New scans paired with their image file (share-relative path equal to the slide path)."""
    delta = new_scan_delta(slides, prior)
    cat = slide_file_catalog(listing).select(F.col("relative_path").alias("slide_path"), "path",
                                             "size_bytes", "properties")
    return delta.join(cat, "slide_path", "inner").select(
        "barcode", "slide_id", "scan_date", "path", "size_bytes", "slide_path", "properties")


def slide_derived_fields(slides: DataFrame) -> DataFrame:
    """Study tag, file extension and viewer link of every scanned slide."""
    return slides.select("slide_id", study_tag("bd_request").alias("study"),
                         slide_extension("slide_path").alias("file_extension"),
                         viewer_url("slide_path").alias("gsv_url"))


def latest_tox_slides(slides: DataFrame, prefix: str = TOX_SCANNER_PREFIX) -> DataFrame:
    """Full slide rows of the latest tox scan per barcode (greatest slide id)."""
    tox = slides.where(F.col("slide_path").startswith(prefix)
                       & F.col("barcode_label_barcode_text").isNotNull())
    return first_per_group(tox.withColumnRenamed("barcode_label_barcode_text", "barcode"),
                           ["barcode"], [desc("slide_id")])


def candidate_rows(latest: DataFrame, prior: DataFrame, listing: DataFrame,
                   share_root: str = SLIDE_SHARE_ROOT) -> DataFrame:
    """Inventory rows for latest-scan slide rows not yet in ``prior`` and with an image file.

    ``latest`` holds full slide rows (``barcode`` naming the slide barcode), one per barcode. Slide
    paths are relative to ``share_root``.
    """
    fresh = anti_join_null_safe(latest, prior.select("barcode", "scan_date"),
                                ["barcode", "scan_date"])
    cat = slide_file_catalog(listing, share_root).select(
        F.col("relative_path").alias("slide_path"), "size_bytes", "properties")
    j = fresh.join(cat, "slide_path", "inner")
    cols = {
        "file_path": F.col("slide_path"),
        "request": F.col("bd_request"),
        "study": study_tag("bd_request"),
        "file_extension": slide_extension("slide_path"),
        "gsv_url": viewer_url("slide_path"),
        "size": F.col("size_bytes"),
        "max_magnification": magnification_label("properties"),
    }
    return j.select(*[cols.get(c, F.col(c)).alias(c) for c in INVENTORY_COLUMNS])


def batch_rows(slides: DataFrame, prior: DataFrame, listing: DataFrame,
               share_root: str = SLIDE_SHARE_ROOT) -> DataFrame:
    """Inventory rows for the new, file-matched scans of this run."""
    return candidate_rows(latest_tox_slides(slides), prior, listing, share_root)


def merge_inventory(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """Prior and batch rows together, one per barcode: newest scan date (NULLs last), a prior row
    over a batch row on ties, then the smallest file path. ``_from_batch`` tells the origin."""
    rows = prior.select(*INVENTORY_COLUMNS, F.lit(False).alias("_from_batch")).unionByName(
        batch.select(*INVENTORY_COLUMNS, F.lit(True).alias("_from_batch")))
    return first_per_group(rows, ["barcode"],
                           [desc("scan_date"), asc("_from_batch"), asc("file_path")])


def slide_inventory_with_origin(slides: DataFrame, listing: DataFrame,
                                prior: DataFrame) -> DataFrame:
    return merge_inventory(prior, batch_rows(slides, prior, listing))


def slide_inventory(slides: DataFrame, listing: DataFrame, prior: DataFrame) -> DataFrame:
    """The new inventory state, one row per barcode, from typed ``prior`` rows."""
    return slide_inventory_with_origin(slides, listing, prior).select(*INVENTORY_COLUMNS)


def inventory_delta_report(slides: DataFrame, listing: DataFrame, prior: DataFrame) -> DataFrame:
    """Barcodes whose kept row came from this run's batch: added, or replacing a prior row."""
    kept = slide_inventory_with_origin(slides, listing, prior).where(F.col("_from_batch"))
    before = prior.groupBy("barcode").agg(F.max("scan_date").alias("old_scan_date"),
                                          F.lit(True).alias("_had_prior"))
    j = kept.join(before, "barcode", "left")
    return j.select("barcode",
                    F.when(F.col("_had_prior").isNull(), F.lit("added"))
                    .otherwise(F.lit("replaced")).alias("change"),
                    "old_scan_date", F.col("scan_date").alias("new_scan_date"),
                    F.col("file_path").alias("new_file_path"))


def inventory_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The inventory state in ``folder``, split by barcode."""
    return KeyedTable(spark, folder, "barcode")


def run_slide_inventory(slides: DataFrame, listing: DataFrame, state: KeyedTable,
                        initial_prior: DataFrame | None = None,
                        share_root: str = SLIDE_SHARE_ROOT) -> int | None:
    """One incremental run against the inventory state; returns the committed version.

    ``listing`` is a stored listing or a crawl of the live share, whose files lie below ``share_root``.

    The prior state is the current committed version (or ``initial_prior`` for the first run). Only
    the parts of the state that hold a barcode of this run's batch are merged, and only those that
    a batch row changes are written again; nothing that is being read is overwritten. Nothing is
    committed (None is returned) when no row changes.
    """
    committed = state.current_version() is not None
    if committed:
        prior = state.read(INVENTORY_SCHEMA)
    elif initial_prior is not None:
        prior = initial_prior
    else:
        prior = slides.sparkSession.createDataFrame([], INVENTORY_SCHEMA)
    batch = stored(batch_rows(slides, prior, listing, share_root), "slide_inventory")
    if batch.isEmpty():
        return None
    if not committed:
        return state.commit(merge_inventory(prior, batch).select(*INVENTORY_COLUMNS))
    touched = state.read(INVENTORY_SCHEMA, state.parts_of(batch))
    merged = stored(merge_inventory(touched, batch), "slide_inventory")
    changed = state.parts_of(merged.where("_from_batch"))
    if not changed:
        return None
    return state.commit(merged.where(state.part().isin(changed)).select(*INVENTORY_COLUMNS), changed)


def scans_missing_files(slides: DataFrame, listing: DataFrame) -> DataFrame:
    """Latest tox scans whose image file is not on the share (exact relative path)."""
    latest = latest_scan_per_barcode(slides)
    cat = slide_file_catalog(listing).select(F.col("relative_path").alias("slide_path"))
    return latest.join(cat, "slide_path", "left_anti").select("barcode", "slide_id", "slide_path")


def orphan_image_files(slides: DataFrame, listing: DataFrame) -> DataFrame:
    """Catalogued image files that no slide record points to."""
    cat = slide_file_catalog(listing)
    paths = slides.select(F.col("slide_path").alias("relative_path")).distinct()
    return cat.join(paths, "relative_path", "left_anti").select("path", "size_bytes")


def slide_rescan_history(slides: DataFrame) -> DataFrame:
    """Per barcode: scans, distinct paths, scan period, latest slide id and date anomalies."""
    s = slides.where(F.col("barcode_label_barcode_text").isNotNull())
    g = s.groupBy(F.col("barcode_label_barcode_text").alias("barcode")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.count_distinct("slide_path").alias("paths"),
        F.min("scan_date").alias("first_scan"),
        F.max("scan_date").alias("last_scan"),
        F.max("slide_id").alias("latest_slide_id"),
        F.max_by("scan_date", "slide_id").alias("_latest_scan"))
    return g.select("barcode", "scans", "paths", "first_scan", "last_scan", "latest_slide_id",
                    (F.col("_latest_scan").isNull()
                     | (F.col("_latest_scan") < F.col("last_scan"))).alias("out_of_order"))


def recent_scans_lookback(slides: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                          lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Latest tox scans dated on or after midnight of ``as_of`` minus the look-back days."""
    since = _dt.datetime.combine(as_of - _dt.timedelta(days=lookback_days), _dt.time())
    latest = latest_scan_per_barcode(slides)
    cutoff = F.lit(since.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return latest.where(F.col("scan_date") >= cutoff) \
        .select("barcode", "slide_id", "scan_date")


def scan_worklist(slides: DataFrame) -> DataFrame:
    """The latest tox scans as a numbered list for review: newest day first, then by barcode.

    Scans without a date come last. ``position`` counts from 0.
    """
    latest = latest_scan_per_barcode(slides).select("barcode", "slide_id", "slide_path",
                                                    F.col("scan_date").cast("date").alias("scan_day"))
    return with_ordinal(latest, [F.col("scan_day").desc_nulls_last(), F.col("barcode").asc_nulls_last()],
                        "position")


def inventory_by_study(inventory: DataFrame) -> DataFrame:
    """Per study tag of an inventory state: slides, species, latest scan and how many images
    lack a readable magnification (the study tile of the slide dashboard)."""
    return inventory.groupBy("study").agg(
        F.count(F.lit(1)).alias("slides"),
        F.count_distinct("species").alias("species"),
        F.max("scan_date").alias("latest_scan"),
        F.count(F.when(F.col("max_magnification").isNull()
                       | (F.col("max_magnification") == "Null"), True))
        .alias("unknown_magnification"))


# Entry points ---------------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "scanned_slides"), read_table(spark, root, "share_files"),
            inventory_state_load(read_inventory_sheet(spark, table_path(root, "inventory_sheet"))))


def latest_scan_per_barcode_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_scan_per_barcode(read_table(spark, root, "scanned_slides"))


def inventory_state_load_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_state_load(read_inventory_sheet(spark, table_path(root, "inventory_sheet")))


def new_scan_delta_job(spark: SparkSession, root: str) -> DataFrame:
    slides, _, prior = _inputs(spark, root)
    return new_scan_delta(slides, prior)


def slide_file_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return slide_file_catalog(read_table(spark, root, "share_files")).drop("properties")


def slide_file_match_job(spark: SparkSession, root: str) -> DataFrame:
    slides, listing, prior = _inputs(spark, root)
    return slide_file_match(slides, prior, listing).select("barcode", "slide_id", "scan_date",
                                                           "path", "size_bytes")


def slide_magnification_job(spark: SparkSession, root: str) -> DataFrame:
    return slide_magnification(read_table(spark, root, "share_files"))


def slide_derived_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return slide_derived_fields(read_table(spark, root, "scanned_slides"))


def _run_inventory(spark: SparkSession, root: str, runs: int) -> DataFrame:
    """Run the inventory so many times over a new state table and return the committed state."""
    slides, listing, prior = _inputs(spark, root)
    prior = stored(prior, "slide_inventory")
    state = inventory_table(spark, work_dir(spark, "slide_inventory"))
    for _ in range(runs):
        run_slide_inventory(slides, listing, state, initial_prior=prior)
    if state.current_version() is None:
        return merge_inventory(prior, prior.limit(0)).select(*INVENTORY_COLUMNS)
    return state.read(INVENTORY_SCHEMA)


def slide_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the new scans to the published inventory, commit the new state and return it."""
    return _run_inventory(spark, root, 1)


def slide_inventory_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the inventory, then rerun it over its own committed output, which changes nothing."""
    return _run_inventory(spark, root, 2)


def inventory_delta_report_job(spark: SparkSession, root: str) -> DataFrame:
    slides, listing, prior = _inputs(spark, root)
    return inventory_delta_report(slides, listing, prior)


def slides_missing_files_job(spark: SparkSession, root: str) -> DataFrame:
    return scans_missing_files(read_table(spark, root, "scanned_slides"),
                               read_table(spark, root, "share_files"))


def orphan_image_files_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_image_files(read_table(spark, root, "scanned_slides"),
                              read_table(spark, root, "share_files"))


def slide_rescan_history_job(spark: SparkSession, root: str) -> DataFrame:
    return slide_rescan_history(read_table(spark, root, "scanned_slides"))


def recent_scans_lookback_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_scans_lookback(read_table(spark, root, "scanned_slides"))


def scan_worklist_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_worklist(read_table(spark, root, "scanned_slides"))


def inventory_by_study_job(spark: SparkSession, root: str) -> DataFrame:
    slides, listing, prior = _inputs(spark, root)
    return inventory_by_study(slide_inventory(slides, listing, prior))
