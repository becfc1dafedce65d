"""Data-lake jobs over a file listing: dataset folders, newest snapshots, freshness gates,
published-input manifests, header census and rename-rule audit.

The lake is described by a listing table (``share_files``: path, size, modification time, the
header line of CSV files, the text of JSON files). :mod:`cliniflow.sources.lake` builds the same
listing from a live folder tree, so these jobs run unchanged over either.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliniflow.functions.codes import strip_qualifiers
from cliniflow.functions.dates import days_between, utc_date, yyyymmdd_date
from cliniflow.functions.paths import base_name, contains_all_ci, extension_lower, parent_folder
from cliniflow.operators.latest import desc, first_per_group
from cliniflow.session import work_dir
from cliniflow.sources.sinks import publish_manifests, published_manifests
from cliniflow.sources.tables import read_table

DEFAULT_AS_OF = _dt.date(2023, 1, 3)
LAKE_SHARE = "lake"
# Upstream cleaning jobs touch these marker files when they finish; one per published manifest.
MANIFEST_MARKERS = {
    "flow": "/lake/_data_/_markers/clean-flow-data_intermediate.csv",
    "il6": "/lake/_data_/_markers/clean-il6-data_intermediate.csv",
}
# JSON array of {Original_Filename, Published_Filename} name templates.
NAME_TEMPLATES_PATH = "/lake/_data_/_config/published_names.json"
# Original-name patterns routed into the 'il6' manifest; each picks at most one file.
IL6_PATTERNS = ("site_il6_<DATE>", "pt-id_<DATE>", "irr_infusion_<DATE>", "kx_conc_<DATE>")
# The 'flow' manifest takes every matched file except the one picked for this pattern.
FLOW_EXCLUDED_PATTERN = "site_il6_<DATE>"
# Candidate file names are cut before the first occurrence of this text to form their stem.
FILE_STEM_MARKER = "202"
TEMPLATE_STEM_MARKER = "<"
# Dataset-name parts (any case) that mark inventory and results feeds.
CENSUS_KINDS = {"inventory": ("_h", "_inv"), "results": ("_h", "_res")}

# A comma is put before the line, so that an empty first field is matched like any other.
_CSV_FIELD = r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'
_RULES_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("oldColumnName", T.StringType()),
    T.StructField("newColumnName", T.StringType())]))
_TEMPLATES_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("Original_Filename", T.StringType()),
    T.StructField("Published_Filename", T.StringType())]))


def lake_files(listing: DataFrame, share: str = LAKE_SHARE) -> DataFrame:
    """Lake rows of a listing with ``folder``, ``dataset`` and ``file_name`` derived from path."""
    folder = parent_folder("path")
    return listing.where(F.col("share") == share).select(
        "*", folder.alias("folder"), base_name(folder).alias("dataset"),
        base_name("path").alias("file_name"))


def _is_csv(file_name="file_name") -> Column:
    return F.col(file_name).endswith(".csv")


def csv_header_fields(line) -> Column:
    """Fields of one CSV record (comma separated, double-quote quoting), quotes removed.

    ``'a,"b,c",a'`` gives ``['a', 'b,c', 'a']``; doubled quotes inside a quoted field become one.
    NULL for a NULL line.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.when(line.isNotNull(), F.transform(raw, unquote))


def dataset_folders(listing: DataFrame) -> DataFrame:
    """Every lake folder with its number of files and of CSV files (zero-byte files count)."""
    return lake_files(listing).groupBy("folder", "dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(_is_csv(), True)).alias("csv_files"))


def newest_file_per_dataset(listing: DataFrame) -> DataFrame:
    """The newest CSV of every lake folder: greatest modification time, then greatest path."""
    csvs = lake_files(listing).where(_is_csv()).select(
        "folder", "dataset", "path", "file_name", "modified_at", "size_bytes")
    return first_per_group(csvs, ["folder"], [desc("modified_at"), desc("path")])


def file_name_dates(listing: DataFrame) -> DataFrame:
    """Snapshot date token of every lake CSV file name and the date it denotes."""
    csvs = lake_files(listing).where(_is_csv())
    name = F.col("file_name")
    token = F.when(F.instr(name, "_") > 0,
                   F.substring_index(F.substring_index(name, "_", -1), ".", 1))
    return csvs.select("path", "file_name", token.alias("date_token"),
                       yyyymmdd_date(token).alias("file_date"))


def dataset_freshness(listing: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age in days at ``as_of`` of every dataset's newest CSV (UTC calendar dates)."""
    newest = newest_file_per_dataset(listing)
    return newest.select("folder", "path", "modified_at",
                         days_between(utc_date("modified_at"), F.lit(as_of)).alias("age_days"))


def feed_publish_gate(listing: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                      markers: dict[str, str] | None = None) -> DataFrame:
    """Per manifest: its marker's UTC modification date and whether it changed on ``as_of``."""
    markers = markers or MANIFEST_MARKERS
    spark = listing.sparkSession
    wanted = spark.createDataFrame(list(markers.items()), "manifest string, marker_path string")
    found = listing.where(F.col("path").isin(list(markers.values()))).select(
        F.col("path").alias("marker_path"), utc_date("modified_at").alias("marker_date"))
    found = found.groupBy("marker_path").agg(F.max("marker_date").alias("marker_date"))
    j = wanted.join(found, "marker_path", "left")
    return j.select("manifest", "marker_path", "marker_date",
                    F.coalesce(F.col("marker_date") == F.lit(as_of), F.lit(False))
                    .alias("publish"))


def name_templates(listing: DataFrame, path: str = NAME_TEMPLATES_PATH) -> DataFrame:
    """Rows (original_filename, template_stem) of the published-name template file."""
    docs = listing.where(F.col("path") == path).select(
        F.from_json("body", _TEMPLATES_SCHEMA).alias("t"))
    return docs.select(F.explode("t").alias("t")).where(F.col("t").isNotNull()).select(
        F.col("t.Original_Filename").alias("original_filename"),
        F.substring_index("t.Published_Filename", TEMPLATE_STEM_MARKER, 1).alias("stem"))


def matched_inputs(listing: DataFrame) -> DataFrame:
    """Newest dataset files matched to name templates on their stems."""
    newest = newest_file_per_dataset(listing).select(
        F.col("path").alias("filepath"), F.col("file_name").alias("filename"),
        F.substring_index("file_name", FILE_STEM_MARKER, 1).alias("stem"))
    return newest.join(name_templates(listing), "stem", "inner").drop("stem")


def route_manifests(matched: DataFrame) -> DataFrame:
    """Route matched inputs into the 'il6' and 'flow' manifests.

    'il6' takes, per pattern, the matched row whose original name contains it (greatest path if
    several); 'flow' takes every matched row except the one picked for the excluded pattern.
    """
    patterns = F.array(*[F.lit(p) for p in IL6_PATTERNS])
    hits = matched.select("*", F.explode(F.filter(
        patterns, lambda p: F.col("original_filename").contains(p))).alias("pattern"))
    picked = hits.groupBy("pattern").agg(F.max(F.struct("filepath", "filename",
                                                        "original_filename")).alias("m"))
    il6 = picked.select(F.lit("il6").alias("manifest"), "m.filepath", "m.filename",
                        "m.original_filename")
    row = ["filepath", "filename", "original_filename"]
    excluded = picked.where(F.col("pattern") == FLOW_EXCLUDED_PATTERN).select("m.*")
    flow = matched.join(excluded, row, "left_anti").select(
        F.lit("flow").alias("manifest"), "filepath", "filename", "original_filename")
    return il6.unionByName(flow)


def open_manifests(listing: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> list[str]:
    """Names of the manifests whose gate is open: one decision per manifest, resolved up front
    so that closed manifests drop out of the plan entirely."""
    gate = feed_publish_gate(listing, as_of)
    return sorted(r["manifest"] for r in gate.where(F.col("publish")).collect())


def input_manifests(listing: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the manifests whose freshness gate is open on ``as_of``."""
    return route_manifests(matched_inputs(listing)).where(
        F.col("manifest").isin(open_manifests(listing, as_of)))


def census_files(listing: DataFrame) -> DataFrame:
    """Newest files of inventory and results datasets, one row per (kind, folder)."""
    newest = newest_file_per_dataset(listing).select("folder", "dataset", "path")
    lines = lake_files(listing).select("path", "first_line")
    kinds = reduce(DataFrame.unionByName, [
        newest.where(contains_all_ci("dataset", parts)).select(F.lit(k).alias("kind"), "*")
        for k, parts in CENSUS_KINDS.items()])
    return kinds.join(lines, "path", "left")


def _labels(line_col: str = "first_line") -> Column:
    return csv_header_fields(line_col)


def schema_census_widths(listing: DataFrame) -> DataFrame:
    """Header width of the newest file of every inventory and results dataset."""
    files = census_files(listing)
    return files.select("kind", "folder", "path",
                        F.when(F.col("first_line").isNotNull(), F.size(_labels()))
                        .cast("int").alias("ncol"))


def schema_census_labels(listing: DataFrame) -> DataFrame:
    """Occurrences of each header label over those newest files (repeats counted)."""
    files = census_files(listing).where(F.col("first_line").isNotNull())
    return files.select("kind", F.explode(_labels()).alias("label")) \
        .groupBy("kind", "label").agg(F.count(F.lit(1)).alias("occurrences"))


def schema_drift_between_files(listing: DataFrame) -> DataFrame:
    """Labels added and removed between each lake CSV and the previous file of its folder."""
    files = lake_files(listing).where(_is_csv() & F.col("first_line").isNotNull()).select(
        "folder", "path", "modified_at", _labels().alias("labels"))
    w = Window.partitionBy("folder").orderBy("modified_at", "path")
    prev = files.select("*", F.lag("path").over(w).alias("previous_path"),
                        F.lag("labels").over(w).alias("_prev_labels"))
    return prev.where(F.col("previous_path").isNotNull()).select(
        "folder", "path", "previous_path",
        F.array_sort(F.array_except("labels", "_prev_labels")).alias("added"),
        F.array_sort(F.array_except("_prev_labels", "labels")).alias("removed"))


def rename_rules(listing: DataFrame) -> DataFrame:
    """Rules (old, new) of the JSON rule files of inventory datasets; absent keys are NULL."""
    folders = lake_files(listing).where(contains_all_ci("dataset", CENSUS_KINDS["inventory"]))
    rules = folders.where(F.col("file_name").endswith(".json") & F.col("body").isNotNull()
                          & F.col("body").rlike(r"^\s*\["))
    parsed = rules.select(F.explode(F.from_json("body", _RULES_SCHEMA)).alias("r"))
    return parsed.where(F.col("r").isNotNull()).select(
        F.col("r.oldColumnName").alias("old_column_name"),
        F.col("r.newColumnName").alias("new_column_name"))


def rename_audit(listing: DataFrame) -> DataFrame:
    """Distinct renames and creations (NULL old name) with qualifiers stripped from new names."""
    return rename_rules(listing).where(F.col("new_column_name").isNotNull()).select(
        "old_column_name", strip_qualifiers("new_column_name").alias("new_column_name")
    ).distinct()


def rename_rule_conflicts(listing: DataFrame) -> DataFrame:
    """Old names renamed to more than one new name, with those names sorted."""
    audit = rename_audit(listing).where(F.col("old_column_name").isNotNull())
    g = audit.groupBy("old_column_name").agg(
        F.array_sort(F.collect_set("new_column_name")).alias("new_names"))
    return g.where(F.size("new_names") >= 2)


def share_storage_summary(listing: DataFrame) -> DataFrame:
    """Files, bytes and empty files per share and lower-cased extension."""
    rows = listing.select("share", extension_lower(base_name("path")).alias("extension"),
                          "size_bytes")
    return rows.groupBy("share", "extension").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes"),
        F.count(F.when(F.col("size_bytes") == 0, True)).alias("empty_files"))


# Entry points ---------------------------------------------------------------------------------

def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "share_files")


def dataset_folders_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_folders(_listing(spark, root))


def newest_file_per_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_file_per_dataset(_listing(spark, root))


def file_name_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return file_name_dates(_listing(spark, root))


def dataset_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_freshness(_listing(spark, root))


def feed_publish_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_publish_gate(_listing(spark, root))


def input_manifests_job(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF,
                        published: str | None = None) -> DataFrame:
    """Publish the manifests whose gate is open as CSV files and return all that are published.

    ``published`` is the folder that keeps them from run to run; by default a fresh one.
    """
    listing = _listing(spark, root)
    published = published or work_dir(spark, "input_manifests")
    publish_manifests(route_manifests(matched_inputs(listing)), open_manifests(listing, as_of), published)
    return published_manifests(spark, published)


def schema_census_widths_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_census_widths(_listing(spark, root))


def schema_census_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_census_labels(_listing(spark, root))


def schema_drift_between_files_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift_between_files(_listing(spark, root))


def rename_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return rename_audit(_listing(spark, root))


def rename_rule_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return rename_rule_conflicts(_listing(spark, root))


def share_storage_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return share_storage_summary(_listing(spark, root))
