"""Feeds behind the conformance gate, and vendor rows that do not fit their labels. All rows are made up."""

import datetime as dt

from pyspark.sql import Row

from cliniflow.functions.dates import leading_date, written_date
from cliniflow.plans import conformance, vendors
from cliniflow.sources.snapshot import VersionedTable


def _samples(spark, *files):
    """Files as (name, number of rows, rows without a subject)."""
    rows = [(name, f"{name}-{i}", None if i < missing else "1001", "03-Mar-2021")
            for name, n, missing in files for i in range(n)]
    return {"repository_samples": spark.createDataFrame(
        rows, "file_name string, sampleid string, screeningnum string, first_received_date string")}


def test_faulty_newest_file_keeps_the_last_version(spark, scratch):
    good, bad, better = ("list_20220101.csv", 50, 1), ("list_20220201.csv", 50, 2), (
        "list_20220301.csv", 50, 0)
    table = VersionedTable(spark, f"{scratch}/repository_samples")

    def publish(*files):
        feeds = _samples(spark, *files)
        return conformance.publish_conforming(feeds, conformance.feed_conformance_gate(feeds), scratch)

    assert publish(good) == ["repository_samples"]
    assert publish(good, bad) == []
    assert table.current_version() == 1
    assert publish(good, bad, better) == ["repository_samples"]
    published = spark.read.parquet(table.location(2))
    assert {r[0] for r in published.select("file_name").distinct().collect()} == {good[0], better[0]}
    assert published.count() == 100


def test_dates_at_the_start_of_text(spark):
    cases = {"2021-03-05": True, "2021-03-05T10:00": True, "05-MAR-2021 late": True,
             "05 mar 2021": True, "05-Mar 2021": False, "2021-02-30": False, "5 Mar 2021": False,
             "": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    found = {r["t"]: r["d"] for r in df.select("t", leading_date("t").alias("d")).collect()}
    assert {k: v == dt.date(2021, 3, 5) for k, v in found.items()} == cases
    whole = {r["t"]: r["d"] is not None for r in df.select("t", written_date("t").alias("d")).collect()}
    assert [k for k, v in whole.items() if v] == ["2021-03-05"]


def test_renames_apply_in_order_and_misfits_are_set_aside(spark, scratch):
    files = spark.createDataFrame([
        (1, "a", dt.date(2022, 1, 1), ["Sample ID"], None),
        (2, "a", dt.date(2022, 1, 1), ["pat", "smp", "Sample ID"],
         [Row(old_name="pat", new_name="smp"), Row(old_name=None, new_name="Comments"),
          Row(old_name="smp", new_name="Samples.Sample ID")])],
        "file_id long, dataset string, file_date date, labels array<string>, "
        "renames array<struct<old_name:string,new_name:string>>")
    rows = spark.createDataFrame([(1, 1, ["old"]), (2, 2, ["x", "y", "z"]), (3, 2, ["x", "y"]),
                                  (4, 2, [None, "y", "z"])],
                                 "row_id long, file_id long, cells array<string>")
    loaded = vendors.vendor_inventory_load(files, rows, scratch + "/vendors")
    # All three labels end up as "Sample ID"; the first one counts.
    assert sorted((r["row_id"], r["sample_id"]) for r in loaded.collect()) == [(2, "x"), (4, None)]
    aside = spark.read.parquet(f"{scratch}/vendors/quarantine").collect()
    assert [(r["row_id"], r["file_id"], r["expected_cells"]) for r in aside] == [(3, 2, 3)]
