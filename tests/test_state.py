"""Versioned state table and the incremental slide inventory's restart and empty-run laws."""

from pyspark.sql import functions as F

from cliniflow.plans import slides
from cliniflow.sources.snapshot import KeyedTable, VersionedTable
from cliniflow.sources.tables import read_table


def test_versioned_table_commits_and_reads(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/state")
    schema = "k string, v long"
    assert t.current_version() is None
    assert t.read(spark.createDataFrame([], schema).schema).count() == 0
    v1 = t.commit(spark.createDataFrame([("a", 1)], schema))
    v2 = t.commit(spark.createDataFrame([("a", 2), ("b", 3)], schema))
    assert (v1, v2) == (1, 2) and t.current_version() == 2
    s = spark.createDataFrame([], schema).schema
    assert sorted(tuple(r) for r in t.read(s).collect()) == [("a", 2), ("b", 3)]
    assert [tuple(r) for r in t.read(s, version=1).collect()] == [("a", 1)]


def test_uncommitted_write_stays_invisible(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/state")
    schema = spark.createDataFrame([], "k string").schema
    t.commit(spark.createDataFrame([("a",)], schema))
    # A stopped run that wrote data for version 2 but never committed it.
    spark.createDataFrame([("half",)], schema).write.parquet(f"{scratch}/state/versions/00000002")
    assert t.current_version() == 1
    assert [r[0] for r in t.read(schema).collect()] == ["a"]
    assert t.commit(spark.createDataFrame([("b",)], schema)) == 2
    assert [r[0] for r in t.read(schema).collect()] == ["b"]


def test_slide_inventory_rerun_changes_nothing(spark, sf001, scratch):
    scans = read_table(spark, sf001, "scanned_slides")
    listing = read_table(spark, sf001, "share_files")
    prior = slides.inventory_state_load(read_table(spark, sf001, "inventory_sheet"))
    state = slides.inventory_table(spark, f"{scratch}/inventory")
    first = slides.run_slide_inventory(scans, listing, state, initial_prior=prior)
    assert first == 1
    once = state.read(slides.INVENTORY_SCHEMA)
    assert once.count() == once.select("barcode").distinct().count()
    assert slides.run_slide_inventory(scans, listing, state, initial_prior=prior) is None
    assert state.current_version() == 1
    direct = slides.slide_inventory(scans, listing, prior)
    assert once.exceptAll(direct).count() == 0 and direct.exceptAll(once).count() == 0


def test_empty_batch_leaves_state_unchanged(spark, sf001, scratch):
    scans = read_table(spark, sf001, "scanned_slides").where(F.lit(False))
    listing = read_table(spark, sf001, "share_files")
    prior = slides.inventory_state_load(read_table(spark, sf001, "inventory_sheet"))
    state = slides.inventory_table(spark, f"{scratch}/inventory")
    assert slides.run_slide_inventory(scans, listing, state, initial_prior=prior) is None
    assert state.current_version() is None


def test_absent_inventory_sheet_reads_empty(spark, scratch):
    sheet = slides.read_inventory_sheet(spark, f"{scratch}/never_published")
    assert sheet.count() == 0
    assert slides.inventory_state_load(sheet).schema == slides.INVENTORY_SCHEMA


def test_one_new_scan_rewrites_one_part(spark, sf0001, scratch):
    scans = read_table(spark, sf0001, "scanned_slides")
    listing = read_table(spark, sf0001, "share_files")
    newest = slides.slide_file_match(scans, scans.limit(0).selectExpr(
        "cast(null as string) barcode", "scan_date"), listing).orderBy("barcode").first()
    before = scans.where(F.col("slide_id") != newest["slide_id"])
    state = slides.inventory_table(spark, f"{scratch}/inventory")
    assert slides.run_slide_inventory(before, listing, state) == 1
    old = dict(state.folders)
    assert slides.run_slide_inventory(scans, listing, state) == 2
    again = slides.inventory_table(spark, f"{scratch}/inventory")
    assert again.folders == state.folders and len(again.folders.items() - old.items()) == 1
    whole = slides.slide_inventory(scans, listing, slides.slide_inventory(
        before, listing, spark.createDataFrame([], slides.INVENTORY_SCHEMA)))
    rows = again.read(slides.INVENTORY_SCHEMA)
    assert rows.count() == whole.count() and rows.exceptAll(whole).count() == 0


def test_parts_without_rows_go(spark, scratch):
    table = KeyedTable(spark, scratch, "k", parts=4)
    rows = spark.range(40).select(F.col("id").cast("string").alias("k"))
    table.commit(rows)
    part = table.parts_of(rows.limit(1))
    table.commit(rows.limit(0), part)
    left = KeyedTable(spark, scratch, "k", parts=9)
    assert left.parts == 4 and len(left.folders) == 3
    assert left.read(rows.schema).count() == rows.where(~left.part().isin(part)).count()
    assert left.read(rows.schema, part).count() == 0
