"""Declared schemas of the raw source tables and a reader that enforces them.

Sources are read with an explicit schema so that a drifting export fails loudly at the scan instead
of silently changing types downstream. Tables are Parquet folders or files named ``<name>.parquet``
under a root folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _longs(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.LongType()) for n in names]


LAB_FEED_COLUMNS = (
    "patient_id", "screening_number", "accession_number", "container_number",
    "container_barcode", "protocol_visit_code", "visit_description", "visit_datetime",
    "specimen_collection_date", "specimen_collection_time", "container_receipt_date",
    "smart_specimen_class", "smart_specimen_class_description", "smart_specimen_status",
    "shipped_to_location_organization_name", "shipped_on_datetime",
)

REPOSITORY_FEED_COLUMNS = (
    "visit_name", "enrollmentnum", "screeningnum", "sampleid", "external_barcode",
    "parent_external_barcode", "sampletype", "samplestatus", "firstcustodialdepartment",
    "first_received_date", "location",
)

ASSAY_ANCHOR_COLUMNS = (
    "hgx_identifier", "study_id", "sample_id", "patient_id", "screening_id", "protocol_site",
    "visit_code",
)

ASSAY_COLUMNS = (
    "il6", "il8", "il13", "tnfa", "ifng", "crp", "periostin", "eotaxin3", "ige_total", "tarc",
    "ferritin", "ddimer", "kx_conc", "ada_titer", "nab_result", "cd4_count", "cd8_count",
    "eos_count", "neut_count", "viral_load", "spo2_min", "fev1_pct", "ldh", "procalcitonin",
)

TISSUE_FEED_COLUMNS = (
    "study_id", "subject_name", "study_event_data_oid", "tisbiop_rrefid", "tisbiop_tisbid",
    "tisbiop_tumtyp", "tisbiop_loc", "tisbiop_locbio", "tisbiop_sampp", "tisbiop_srosmp",
    "tisbiop_sampd",
)

SLIDE_DESCRIPTIVE_COLUMNS = (
    "slide_type", "slide_stain", "slide_antibody", "slide_number", "block_", "tma_title",
    "is_control_group", "group_", "animal", "species", "strain", "treatment", "dosage", "route",
    "tissue_type_abbrev", "tissue_type_name", "tissue_diagnosis", "verification_status",
    "pct_tumor", "request_title", "associated_project_code", "pathologist",
    "primary_investigator", "slide_requestor", "pathlims_sync",
)

INVENTORY_TEXT_COLUMNS = (
    "file_path", "barcode", "slide_type", "block_", "request", "group_", "animal", "species",
    "treatment", "dosage", "tissue_type_name", "pathologist", "scan_date", "study",
    "file_extension", "gsv_url", "size", "max_magnification",
)

SCHEMAS: dict[str, T.StructType] = {
    "trial_studies": T.StructType(
        _longs("study_rec_id")
        + _strings("study_id", "therapeutic_area", "full_title", "molecule_name")),
    "trial_patients": T.StructType(
        _longs("patient_rec_id", "study_rec_id")
        + _strings("screening_number", "patient_number", "arm_name", "cohort_name", "indication",
                   "gender")
        + [T.StructField("dob", T.DateType())]
        + _strings("site_number", "site_name", "site_country", "principal_investigator")),
    "patient_visits": T.StructType(
        _longs("visit_id", "patient_rec_id")
        + _strings("visit_name")
        + [T.StructField("visit_date", T.DateType()),
           T.StructField("entered_at", T.TimestampNTZType())]),
    "status_subjects": T.StructType(
        _longs("subject_rec_id", "source_file_rec_id", "origin_rec_id")
        + _strings("source_file_name", "screening_number", "patient_number", "site_number",
                   "site_name")),
    "status_values": T.StructType(
        _longs("flex_rec_id", "source_file_rec_id", "origin_rec_id")
        + _strings("attribute_name", "value")),
    "lab_containers": T.StructType(_strings("file_name", *LAB_FEED_COLUMNS)),
    "repository_samples": T.StructType(_strings("file_name", *REPOSITORY_FEED_COLUMNS)),
    "assay_panels": T.StructType(_strings("file_name", *ASSAY_ANCHOR_COLUMNS, *ASSAY_COLUMNS)),
    "tissue_biopsies": T.StructType(_strings("file_name", *TISSUE_FEED_COLUMNS, "extra_col_1")),
    "scanned_slides": T.StructType(
        _longs("slide_id")
        + _strings("slide_path", "barcode_label_barcode_text", "bd_request")
        + [T.StructField("scan_date", T.TimestampNTZType())]
        + _strings(*SLIDE_DESCRIPTIVE_COLUMNS)),
    "share_files": T.StructType(
        _longs("file_id")
        + _strings("share", "path")
        + _longs("size_bytes")
        + [T.StructField("modified_at", T.TimestampType())]
        + _strings("first_line", "body")
        + [T.StructField("properties", T.MapType(T.StringType(), T.StringType()))]),
    "inventory_sheet": T.StructType(_strings(*INVENTORY_TEXT_COLUMNS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` under ``root`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the Parquet footer.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str, kept) -> DataFrame:
    """Read a feed table, failing when its files lack one of the columns ``kept``.

    A declared schema would read a missing column as NULL, so the files' own schema is checked.
    """
    require_columns(spark.read.parquet(table_path(root, name)), kept, name)
    return read_table(spark, root, name)


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    """Fail when any of ``columns`` is missing from ``df`` (a keep-list is the feed's contract)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")
    return df
