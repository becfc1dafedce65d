"""Biorepository sample list: load, lineage flattening, reconciliation with the lab feed.

The repository exports cumulative snapshot files of its sample list. Samples form a forest through
``parent_external_barcode``: roots are lab containers (their barcode is the lab specimen id), and
children are elutions and aliquots of the same sample type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.functions.dates import file_token_date
from cliniflow.functions.ids import strip_float_tail
from cliniflow.operators.graph import connected_components, root_closure
from cliniflow.operators.joins import full_outer_join, left_join_routing_nulls
from cliniflow.operators.latest import newest_snapshot
from cliniflow.plans.clinical import DEFAULT_STUDY, study_patients
from cliniflow.plans.lab import lab_feed_load
from cliniflow.session import stored, work_dir
from cliniflow.sources.sinks import publish_table
from cliniflow.sources.tables import (REPOSITORY_FEED_COLUMNS, read_feed, read_table,
                                      require_columns)

# Feed column -> published name; unlisted feed columns keep their names.
REPOSITORY_RENAMES = {
    "enrollmentnum": "enrollment_number",
    "screeningnum": "screening_number",
    "sampleid": "sample_id",
    "sampletype": "sample_type",
    "samplestatus": "sample_status",
    "firstcustodialdepartment": "received_by",
    "first_received_date": "received_date",
}
REPOSITORY_LOAD_COLUMNS = (
    "file_name", "file_date", "visit_name", "enrollment_number", "screening_number", "sample_id",
    "external_barcode", "parent_external_barcode", "sample_type", "sample_status", "received_by",
    "received_date", "location",
)

# Lineage depth by exact sample type: how many levels (root, child, grandchild) are flattened.
LINEAGE_DEPTH = {
    "Nasal Swab": 3,
    "Serum": 2,
    "Bronchosorption": 2,
    "Blood": 1,
    "Epithelial Brushing": 1,
    "Urine": 1,
    "Endobronchial Biopsy": 1,
}
LEVEL_FIELDS = (("sample_id", "sample_id"), ("external_barcode", "barcode"),
                ("sample_status", "status"), ("received_date", "received_date"),
                ("location", "location"))
NOT_FOUND = "screening_number_not_found"


def repository_feed_load(samples: DataFrame) -> DataFrame:
    """Rows of the newest repository snapshot with readable names and cleaned subject ids."""
    require_columns(samples, ("file_name", *REPOSITORY_FEED_COLUMNS), "repository sample feed")
    rows = newest_snapshot(samples, "file_name")
    cleaned = {"enrollmentnum": strip_float_tail("enrollmentnum"),
               "screeningnum": strip_float_tail("screeningnum")}
    out = rows.select("file_name", file_token_date("file_name").alias("file_date"),
                      *[cleaned.get(c, F.col(c)).alias(REPOSITORY_RENAMES.get(c, c))
                        for c in REPOSITORY_FEED_COLUMNS])
    return out.select(*REPOSITORY_LOAD_COLUMNS)


def _depth(sample_type) -> F.Column:
    pairs = []
    for k, v in LINEAGE_DEPTH.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), sample_type)


def _level(rows: DataFrame, n: int, fields) -> DataFrame:
    return rows.select(
        F.col("sample_type").alias(f"_t{n}"), F.col("parent_external_barcode").alias(f"_p{n}"),
        *[F.col(src).alias(f"level{n}_{dst}") for src, dst in fields])


def flatten_lineage(repo_rows: DataFrame, root_fields, level_fields,
                    depth: dict[str, int] | None = None) -> DataFrame:
    """Root-to-leaf paths of the sample forest, up to three levels, with chosen fields per level.

    ``root_fields`` and ``level_fields`` are (source column, output suffix) pairs; level ``n``
    columns are named ``level<n>_<suffix>``, and root fields with an empty suffix keep their
    source name. The level-1 barcode must be among the root fields as ``barcode`` and the level-2
    barcode among the level fields, since they carry the parent links.
    """
    pairs = []
    for k, v in (depth or LINEAGE_DEPTH).items():
        pairs += [F.lit(k), F.lit(v)]
    d = F.try_element_at(F.create_map(*pairs), F.col("sample_type"))
    typed = repo_rows.withColumn("_depth", d).where(F.col("_depth").isNotNull())
    roots = typed.where(F.col("parent_external_barcode").isNull())
    children = typed.where((F.col("_depth") >= 2) & F.col("parent_external_barcode").isNotNull()
                           & ((F.col("_depth") == 3) | F.col("external_barcode").isNotNull()))
    grandchildren = typed.where((F.col("_depth") == 3)
                                & F.col("parent_external_barcode").isNotNull())
    l1 = roots.select("sample_type", *[F.col(src).alias(f"level1_{dst}" if dst else src)
                                       for src, dst in root_fields if src != "sample_type"])
    j2 = left_join_routing_nulls(l1, _level(children, 2, level_fields),
                                 ["sample_type", "level1_barcode"], ["_t2", "_p2"])
    j3 = left_join_routing_nulls(j2, _level(grandchildren, 3, level_fields),
                                 ["sample_type", "level2_barcode"], ["_t3", "_p3"])
    return j3.drop("_t2", "_p2", "_t3", "_p3")


LINEAGE_ROOT_FIELDS = (("visit_name", ""), ("enrollment_number", ""), ("screening_number", ""),
                       ("file_name", ""), ("file_date", "")) + LEVEL_FIELDS


def sample_lineage(repo_rows: DataFrame, depth: dict[str, int] | None = None) -> DataFrame:
    """Flatten the sample forest into one row per root-to-leaf path, up to three levels.

    ``repo_rows`` are rows of :func:`repository_feed_load`. Each root of a listed type gives one
    row per grandchild, per childless child, or one row when it has no children; levels beyond the
    type's depth, unlisted types and orphans are left out. NULL barcodes never match.
    """
    flat = flatten_lineage(repo_rows, LINEAGE_ROOT_FIELDS, LEVEL_FIELDS, depth)
    return flat.select("sample_type", "visit_name", "enrollment_number", "screening_number",
                       "file_name", "file_date",
                       *[f"level{n}_{dst}" for n in (1, 2, 3) for _, dst in LEVEL_FIELDS])


def lab_repository_reconcile(lab: DataFrame, samples: DataFrame) -> DataFrame:
    """Lab containers full-joined to repository lineages on specimen id = root barcode.

    Unmatched records of either side are kept once. ``screening_number`` resolves to the lab's,
    else the repository's, else ``screening_number_not_found``.
    """
    left = lab_feed_load(lab).select(
        "specimen_id", "container_barcode", "protocol_visit_code",
        F.col("screening_number").alias("lab_screening_number"))
    right = sample_lineage(repository_feed_load(samples)).select(
        "level1_barcode", "level1_sample_id", "level2_sample_id", "level3_sample_id",
        "sample_type", F.col("screening_number").alias("repository_screening_number"))
    j = full_outer_join(left, right, "specimen_id", "level1_barcode")
    return j.select(
        "specimen_id", "container_barcode", "protocol_visit_code", "lab_screening_number",
        "level1_sample_id", "level2_sample_id", "level3_sample_id", "sample_type",
        "repository_screening_number",
        F.coalesce("lab_screening_number", "repository_screening_number", F.lit(NOT_FOUND))
        .alias("screening_number"))


def unmatched_lab_containers(lab: DataFrame, samples: DataFrame) -> DataFrame:
    """Newest-snapshot containers whose specimen id is no root barcode of the newest sample list."""
    containers = lab_feed_load(lab).where(F.col("specimen_id").isNotNull())
    roots = repository_feed_load(samples).where(
        F.col("parent_external_barcode").isNull() & F.col("external_barcode").isNotNull()
    ).select(F.col("external_barcode").alias("specimen_id")).distinct()
    rest = containers.join(roots, "specimen_id", "left_anti")
    return rest.groupBy("specimen_id").agg(
        F.max("screening_number").alias("screening_number"),
        F.max("smart_specimen_status").alias("smart_specimen_status"))


def unmatched_repository_roots(lab: DataFrame, samples: DataFrame) -> DataFrame:
    """Roots of the newest sample list whose barcode is NULL or matches no lab specimen id."""
    roots = repository_feed_load(samples).where(F.col("parent_external_barcode").isNull()) \
        .select("sample_id", "external_barcode", "sample_type", "screening_number")
    ids = lab_feed_load(lab).where(F.col("specimen_id").isNotNull()) \
        .select(F.col("specimen_id").alias("external_barcode")).distinct()
    keyed = roots.where(F.col("external_barcode").isNotNull()).join(ids, "external_barcode",
                                                                    "left_anti")
    return keyed.select(*roots.columns).unionByName(
        roots.where(F.col("external_barcode").isNull()))


def orphan_samples(samples: DataFrame) -> DataFrame:
    """Samples whose parent barcode is no barcode of the same snapshot."""
    rows = repository_feed_load(samples)
    barcodes = rows.where(F.col("external_barcode").isNotNull()) \
        .select(F.col("external_barcode").alias("parent_external_barcode")).distinct()
    return rows.where(F.col("parent_external_barcode").isNotNull()) \
        .join(barcodes, "parent_external_barcode", "left_anti") \
        .select("sample_id", "external_barcode", "parent_external_barcode", "sample_type")


def lineage_exceptions(samples: DataFrame) -> DataFrame:
    """Samples of the newest list that appear at no level of the flattened lineage.

    The newest list is stored once; the paths, and the samples they are compared with, come from it.
    """
    rows = stored(repository_feed_load(samples), "lineage_exceptions")
    levels = F.explode(F.array(*[f"level{n}_sample_id" for n in (1, 2, 3)]))
    placed = sample_lineage(rows).select(levels.alias("sample_id")).where("sample_id IS NOT NULL").distinct()
    return rows.join(placed, "sample_id", "left_anti").select(
        "sample_id", "external_barcode", "parent_external_barcode", "sample_type")


def screening_number_conflicts(lab: DataFrame, samples: DataFrame) -> DataFrame:
    """Specimens whose lab and repository records name different subjects."""
    r = lab_repository_reconcile(lab, samples)
    return r.where(F.col("lab_screening_number").isNotNull()
                   & F.col("repository_screening_number").isNotNull()
                   & (F.col("lab_screening_number") != F.col("repository_screening_number"))) \
        .select("specimen_id", "lab_screening_number", "repository_screening_number").distinct()


def sample_root_closure(samples: DataFrame) -> DataFrame:
    """Ultimate root barcode and depth of every sample with a barcode, with no depth limit.

    A sample's parent is the sample carrying its parent barcode (the smallest sample id when
    several do). Paths that reach a missing parent or run in a cycle give NULL root and depth.
    """
    rows = repository_feed_load(samples).where(F.col("external_barcode").isNotNull()) \
        .select("sample_id", "external_barcode", "parent_external_barcode")
    owners = rows.groupBy(F.col("external_barcode").alias("_barcode")) \
        .agg(F.min("sample_id").alias("parent_id"))
    linked = left_join_routing_nulls(rows, owners, ["parent_external_barcode"], ["_barcode"])
    nodes = linked.select(
        F.col("sample_id").alias("node_id"), F.col("external_barcode").alias("label"),
        "parent_id",
        (F.col("parent_external_barcode").isNotNull() & F.col("parent_id").isNull())
        .alias("parent_missing"))
    closure = root_closure(nodes)
    return rows.join(closure, rows["sample_id"] == closure["node_id"], "inner").select(
        "sample_id", "external_barcode", F.col("root_label").alias("root_barcode"), "depth")


def subject_sample_counts(lab: DataFrame, samples: DataFrame) -> DataFrame:
    """Per screening number: distinct lab containers and repository samples in the newest lists."""
    lab_counts = lab_feed_load(lab).where(F.col("screening_number").isNotNull()) \
        .groupBy("screening_number").agg(F.count_distinct("specimen_id").alias("lab_containers"))
    repo_counts = repository_feed_load(samples).where(F.col("screening_number").isNotNull()) \
        .groupBy("screening_number").agg(F.count_distinct("sample_id").alias("repository_samples"))
    j = lab_counts.join(repo_counts, "screening_number", "full_outer")
    return j.select("screening_number",
                    F.coalesce("lab_containers", F.lit(0)).cast("long").alias("lab_containers"),
                    F.coalesce("repository_samples", F.lit(0)).cast("long")
                    .alias("repository_samples"))


def subjects_without_samples(studies: DataFrame, patients: DataFrame, lab: DataFrame,
                             samples: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """Patients of a study with no container in the newest lab list and no repository sample."""
    base = study_patients(studies, patients, study) \
        .where(F.col("screening_number").isNotNull()).select("patient_rec_id", "screening_number")
    lab_ids = lab_feed_load(lab).select("screening_number").where(
        F.col("screening_number").isNotNull()).distinct()
    repo_ids = repository_feed_load(samples).select("screening_number").where(
        F.col("screening_number").isNotNull()).distinct()
    return base.join(lab_ids, "screening_number", "left_anti") \
        .join(repo_ids, "screening_number", "left_anti") \
        .select("patient_rec_id", "screening_number")


def identifier_links(lab: DataFrame, samples: DataFrame, assays: DataFrame) -> DataFrame:
    """Pairs of subject identifiers (``kind:value``) that occur on the same source row.

    A row with one identifier contributes a self pair, so that lone identifiers stay in the graph.
    Rows are reduced to distinct pairs before any shuffle-heavy step.
    """
    def ident(kind: str, col: str) -> F.Column:
        v = strip_float_tail(col)
        return F.when(v.isNotNull(), F.concat(F.lit(kind + ":"), v))

    def pairs(df: DataFrame, a: F.Column, b: F.Column) -> DataFrame:
        p = df.select(a.alias("a"), b.alias("b"))
        p = p.where(F.col("a").isNotNull() | F.col("b").isNotNull())
        return p.select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b"))

    links = reduce(DataFrame.unionByName, [
        pairs(lab, ident("lab_patient", "patient_id"), ident("screening", "screening_number")),
        pairs(samples, ident("enrollment", "enrollmentnum"), ident("screening", "screeningnum")),
        pairs(assays, ident("lab_patient", "patient_id"), ident("screening", "screening_id")),
    ])
    return links.distinct()


def subject_identity_merge(lab: DataFrame, samples: DataFrame, assays: DataFrame) -> DataFrame:
    """Connected groups of subject identifiers used by the lab, repository and assay vendor."""
    comps = connected_components(identifier_links(lab, samples, assays))
    return comps.select(
        F.substring_index("node", ":", 1).alias("id_kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id_value"),
        "component")


def sample_status_summary(samples: DataFrame) -> DataFrame:
    """Per sample type and status of the newest sample list: samples, distinct subjects and root
    samples, the biorepository tile of the sample dashboard."""
    rows = repository_feed_load(samples)
    return rows.groupBy("sample_type", "sample_status").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("screening_number").alias("subjects"),
        F.count(F.when(F.col("parent_external_barcode").isNull(), True)).alias("roots"))


# Entry points ---------------------------------------------------------------------------------

def repository_feed_load_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Publish the newest sample list as the next version of ``table`` (by default a fresh folder)."""
    rows = repository_feed_load(read_feed(spark, root, "repository_samples",
                                          ("file_name", *REPOSITORY_FEED_COLUMNS)))
    return publish_table(rows, table or work_dir(spark, "repository_feed"))


def sample_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_lineage(repository_feed_load(read_table(spark, root, "repository_samples")))


def _lab_repo(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "lab_containers"), read_table(spark, root, "repository_samples")


def lab_repository_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return lab_repository_reconcile(*_lab_repo(spark, root))


def unmatched_lab_containers_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_lab_containers(*_lab_repo(spark, root))


def unmatched_repository_roots_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_repository_roots(*_lab_repo(spark, root))


def orphan_samples_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_samples(read_table(spark, root, "repository_samples"))


def lineage_exceptions_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage_exceptions(read_table(spark, root, "repository_samples"))


def screening_number_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return screening_number_conflicts(*_lab_repo(spark, root))


def sample_root_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_root_closure(read_table(spark, root, "repository_samples"))


def subject_sample_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_sample_counts(*_lab_repo(spark, root))


def subjects_without_samples_job(spark: SparkSession, root: str) -> DataFrame:
    return subjects_without_samples(read_table(spark, root, "trial_studies"),
                                    read_table(spark, root, "trial_patients"),
                                    *_lab_repo(spark, root))


def subject_identity_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_identity_merge(*_lab_repo(spark, root),
                                  read_table(spark, root, "assay_panels"))


def sample_status_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_status_summary(read_table(spark, root, "repository_samples"))
