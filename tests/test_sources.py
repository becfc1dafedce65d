"""Sources and sinks round-tripping files the tests write into a fresh folder."""

import csv
import datetime as dt
import glob
import importlib.util
import json
import os

from pyspark.sql import functions as F

from cliniflow.plans import lab, lake
from cliniflow.sources.images import read_properties
from cliniflow.sources.lake import list_files, with_headers_and_bodies
from cliniflow.sources.sinks import publish_manifests, published_manifests, write_csv, write_table
from cliniflow.sources.snapshot import VersionedTable
from cliniflow.sources.tables import SCHEMAS, read_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_listing_feeds_the_lake_jobs(spark, scratch):
    root = os.path.join(scratch, "lake")
    ds = os.path.join(root, "AB12_H_Inv_B1")
    _write(f"{ds}/feed_20200101.csv", 'Sample ID,"Tissue, Site",Sample ID\n1,"a,b",1\n')
    _write(f"{ds}/feed_20210101.csv", "Sample ID,Comments\n2,x\n")
    _write(f"{ds}/rules_20210101.json",
           json.dumps([{"oldColumnName": "Samples.Type", "newColumnName": "Samples.Kind"},
                       {"newColumnName": "Study.Arm"}]))
    _write(f"{ds}/README.txt", "notes")
    os.utime(f"{ds}/feed_20200101.csv", (1_600_000_000, 1_600_000_000))
    os.utime(f"{ds}/feed_20210101.csv", (1_700_000_000, 1_700_000_000))
    listing = with_headers_and_bodies(spark, list_files(spark, root, "lake"))
    listing = listing.withColumn("path", F.regexp_replace("path", "^" + scratch, ""))
    folders = {r["dataset"]: (r["files"], r["csv_files"])
               for r in lake.dataset_folders(listing).collect()}
    assert folders == {"AB12_H_Inv_B1": (4, 2)}
    newest = lake.newest_file_per_dataset(listing).first()
    assert newest["file_name"] == "feed_20210101.csv"
    audit = {(r[0], r[1]) for r in lake.rename_audit(listing).collect()}
    assert audit == {("Samples.Type", "Kind"), (None, "Arm")}
    heads = {r["file_name"]: r["first_line"] for r in lake.lake_files(listing).collect()}
    assert heads["feed_20200101.csv"] == 'Sample ID,"Tissue, Site",Sample ID'


def test_closed_manifests_keep_their_file(spark, scratch):
    columns = "manifest string, filepath string, filename string, original_filename string"
    old = [("flow", "/a/y.csv", "y.csv", 'pt-id_"<DATE>", old'), ("il6", "/a/x.csv", "x.csv", "site_il6_<DATE>")]
    new = [("flow", "/b/y.csv", "y.csv", "pt"), ("il6", "/b/x.csv", "x.csv", None), ("il6", "/b/z.csv", "z.csv", "z")]
    publish_manifests(spark.createDataFrame(old, columns), ["flow", "il6"], scratch)
    assert sorted(map(tuple, published_manifests(spark, scratch).collect())) == old
    publish_manifests(spark.createDataFrame(new, columns), [], scratch)
    assert sorted(map(tuple, published_manifests(spark, scratch).collect())) == old
    publish_manifests(spark.createDataFrame(new, columns), ["il6"], scratch)
    assert set(map(tuple, published_manifests(spark, scratch).collect())) == {old[0], *new[1:]}
    # A manifest that is open but has no rows is published as a header alone.
    publish_manifests(spark.createDataFrame(new[:1], columns), ["il6"], scratch)
    assert sorted(map(tuple, published_manifests(spark, scratch).collect())) == old[:1]
    headers = [open(p).readline() for p in glob.glob(f"{scratch}/il6/*/part-*")]
    assert len(headers) == 3 and set(headers) == {"Filepath,Filename,Original_Filename\n"}


def test_manifest_job_publishes_on_the_day_of_its_markers(spark, sf0001, scratch):
    first = lake.input_manifests_job(spark, sf0001, published=scratch).collect()
    again = lake.input_manifests_job(spark, sf0001, dt.date(1999, 1, 1), published=scratch).collect()
    assert first and sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_load_jobs_add_versions_to_their_table(spark, sf0001, scratch):
    for _ in range(2):
        rows = lab.lab_feed_load_job(spark, sf0001, table=scratch)
    table = VersionedTable(spark, scratch)
    assert table.current_version() == 2
    assert table.read(rows.schema).exceptAll(rows).count() == 0 < rows.count()


def test_sorted_csv_parts_follow_the_names(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5_000).select(F.xxhash64("id").alias("n"), F.lit('a "b", c').alias("t")).unionAll(
            spark.sql("select cast(null as bigint), 'none'"))
        write_csv(rows, f"{scratch}/out", ["n"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(f"{scratch}/out/part-*"))
    read = [row for part in parts for row in csv.DictReader(open(part))]
    numbers = [int(row["n"]) for row in read[1:]]
    assert len(parts) > 1 and read[0] == {"n": "", "t": "none"}
    assert numbers == sorted(numbers) and len(numbers) == 5_000 and read[1]["t"] == 'a "b", c'


def test_write_table_round_trip(spark, sf0001, scratch):
    df = read_table(spark, sf0001, "trial_studies")
    write_table(df, os.path.join(scratch, "studies"))
    back = spark.read.schema(SCHEMAS["trial_studies"]).parquet(os.path.join(scratch, "studies"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_image_properties_from_headers_only(spark, scratch):
    # Made-up image files: a small text header stands in for a slide file's property block.
    paths = []
    for i, power in enumerate(["40", None, "corrupt"]):
        p = os.path.join(scratch, f"img{i}.svs")
        with open(p, "w") as fh:
            fh.write("HDR\n" + ("" if power is None else f"objective-power={power}\n"))
            fh.write("x" * 100000)
        paths.append(p)

    def reader(path):
        with open(path) as fh:
            if fh.readline() != "HDR\n":
                raise ValueError("not an image")
            line = fh.readline()
        if line.startswith("objective-power=corrupt"):
            raise ValueError("bad header")
        return {"openslide.objective-power": line.split("=")[1].strip()} if line.startswith(
            "objective-power=") else {}

    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {os.path.basename(r["path"]): (r["properties"], r["read_error"] is not None)
           for r in read_properties(df, reader).collect()}
    assert got["img0.svs"] == ({"openslide.objective-power": "40"}, False)
    assert got["img1.svs"] == ({}, False)
    assert got["img2.svs"] == (None, True)


def test_gate_closed_the_day_after_marker(spark):
    t = dt.datetime(2023, 1, 2, 23, 0, tzinfo=dt.timezone.utc)
    rows = [(1, "lake", "/lake/_data_/_markers/clean-flow-data_intermediate.csv", 1, t, None,
             None, None)]
    listing = spark.createDataFrame(rows, SCHEMAS["share_files"])
    got = {r["manifest"]: (r["marker_date"], r["publish"])
           for r in lake.feed_publish_gate(listing).collect()}
    assert got == {"flow": (dt.date(2023, 1, 2), False), "il6": (None, False)}


def test_default_image_reader_reports_unreadable_without_a_decoder(spark, scratch):
    # A made-up image file; without a slide decoder installed its properties cannot be read.
    p = os.path.join(scratch, "scan.svs")
    with open(p, "w") as fh:
        fh.write("not a real slide")
    df = spark.createDataFrame([(p,)], "path string")
    row = read_properties(df).first()
    if importlib.util.find_spec("openslide") is None:
        assert row["properties"] is None and row["read_error"] is None
    else:
        assert row["properties"] is None and row["read_error"] is not None
