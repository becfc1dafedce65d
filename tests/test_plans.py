"""Physical plans: no Cartesian products or nested-loop joins, no row-at-a-time Python, and the
newest-snapshot filters reach the Parquet scan."""

import contextlib
import importlib
import io

import pytest

from cliniflow.sources.tables import read_table

JOBS = {
    "clinical": ["subject_status", "visit_listing", "status_conflicts", "subject_status_history",
                 "rescreened_patients", "duplicate_visits", "orphan_visits"],
    "lab": ["lab_feed_load", "lab_snapshot_changes", "container_status_history",
            "approx_hot_keys", "approx_distinct_subjects_per_file", "lab_duplicate_rows"],
    "repository": ["sample_lineage", "lab_repository_reconcile", "unmatched_lab_containers",
                   "lineage_exceptions", "subject_sample_counts", "subjects_without_samples"],
    "lake": ["newest_file_per_dataset", "input_manifests", "schema_census_labels",
             "schema_drift_between_files", "rename_rule_conflicts", "share_storage_summary"],
    "assays": ["assay_results_long", "assay_result_summary", "approx_assay_quantiles"],
    "slides": ["slide_inventory", "inventory_delta_report", "slide_rescan_history",
               "slides_missing_files", "orphan_image_files"],
    "linkage": ["subject_record_linkage"],
    "dashboard": ["sample_dashboard"],
}
CASES = [(m, n) for m, names in JOBS.items() for n in names]


def subject_status(spark, root):
    from cliniflow.plans import clinical
    return clinical.subject_status(*(read_table(spark, root, t) for t in (
        "trial_studies", "trial_patients", "patient_visits", "status_subjects", "status_values")))


def slide_inventory(spark, root):
    from cliniflow.plans import slides
    return slides.slide_inventory(*slides._inputs(spark, root))


def input_manifests(spark, root):
    from cliniflow.plans import lake
    return lake.input_manifests(read_table(spark, root, "share_files"))


def lab_feed_load(spark, root):
    from cliniflow.plans import lab
    return lab.lab_feed_load(read_table(spark, root, "lab_containers"))


def repository_feed_load(spark, root):
    from cliniflow.plans import repository
    return repository.repository_feed_load(read_table(spark, root, "repository_samples"))


#: These jobs return the table that they wrote; what matters is the plan of what they write.
WRITTEN = {f.__name__: f for f in (subject_status, slide_inventory, input_manifests, lab_feed_load)}


def planned(spark, root, module, name):
    """The rows that job ``name`` computes."""
    if name in WRITTEN:
        return WRITTEN[name](spark, root)
    return getattr(importlib.import_module(f"cliniflow.plans.{module}"), f"{name}_job")(spark, root)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", CASES)
def test_plan_shape(spark, sf0001, module, name):
    text = plan_text(planned(spark, sf0001, module, name))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                   "ArrowEvalPython"):
        assert banned not in text, f"{name}: {banned}"


def test_newest_snapshot_filter_is_pushed(spark, sf0001):
    for df in (lab_feed_load(spark, sf0001), repository_feed_load(spark, sf0001)):
        text = plan_text(df)
        assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name," in text \
            or "In(file_name" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    from cliniflow.plans import slides
    text = plan_text(slides.slide_rescan_history_job(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("pathologist" not in s for s in schemas)


@pytest.mark.parametrize("module,name", [("clinical", "latest_visit_status"),
                                         ("slides", "latest_scan_per_barcode"),
                                         ("lake", "newest_file_per_dataset"),
                                         ("slides", "slide_inventory")])
def test_top_one_per_key_combines_map_side(spark, sf0001, module, name):
    text = plan_text(planned(spark, sf0001, module, name))
    assert "partial_max(" in text or "partial_min(" in text
    assert "row_number" not in text


def test_lineage_exceptions_read_the_sample_list_twice_at_most(spark, sf0001, monkeypatch):
    from cliniflow.plans import repository
    plans = []
    whole = repository.stored
    monkeypatch.setattr(repository, "stored", lambda df, name: plans.append(plan_text(df)) or whole(df, name))
    final = plan_text(repository.lineage_exceptions_job(spark, sf0001))
    # One more scan reads the file names alone, to find the newest list.
    assert plans[0].count("repository_samples.parquet") == 1 and "repository_samples.parquet" not in final
