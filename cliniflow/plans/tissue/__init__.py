"""Tissue-collection export: the newest file of one study with kept, renamed and typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.functions.dates import TISSUE_TIMESTAMP_FORMATS, first_timestamp_ntz
from cliniflow.functions.ids import strip_float_tail
from cliniflow.operators.latest import newest_snapshot
from cliniflow.plans.clinical import DEFAULT_STUDY
from cliniflow.sources.tables import TISSUE_FEED_COLUMNS, read_feed, require_columns

# Export column -> published name, in output order.
TISSUE_RENAMES = {
    "study_id": "study_id",
    "subject_name": "enrollment_id",
    "study_event_data_oid": "visit_kit_type",
    "tisbiop_rrefid": "specimen_id",
    "tisbiop_tisbid": "surgical_path_id",
    "tisbiop_tumtyp": "tumor_type",
    "tisbiop_loc": "lesion_site",
    "tisbiop_locbio": "harvest_location",
    "tisbiop_sampp": "preparation_type",
    "tisbiop_srosmp": "collection_method",
    "tisbiop_sampd": "collect_datetime",
}
TISSUE_SPECIMEN_TYPE = "Tissue"


def tissue_feed(tissue: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """Rows of the newest tissue export for ``study``, renamed and typed."""
    require_columns(tissue, ("file_name", *TISSUE_FEED_COLUMNS), "tissue export")
    rows = newest_snapshot(tissue, "file_name").where(F.col("study_id") == study)
    typed = {
        "tisbiop_rrefid": strip_float_tail("tisbiop_rrefid"),
        "tisbiop_sampd": first_timestamp_ntz("tisbiop_sampd", TISSUE_TIMESTAMP_FORMATS),
    }
    return rows.select(*[typed.get(c, F.col(c)).alias(n) for c, n in TISSUE_RENAMES.items()],
                       F.lit(TISSUE_SPECIMEN_TYPE).alias("specimen_type"))


def tissue_feed_job(spark: SparkSession, root: str, study: str = DEFAULT_STUDY) -> DataFrame:
    return tissue_feed(read_feed(spark, root, "tissue_biopsies",
                                 ("file_name", *TISSUE_FEED_COLUMNS)), study)
