"""Crawling a live slide share and keeping the inventory from it. All files are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cliniflow.plans import slides
from cliniflow.sources import lake
from cliniflow.sources.images import text_properties
from cliniflow.sources.tables import SCHEMAS

POWER = "openslide.objective-power"


def _write(root, path, text=""):
    os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
    with open(os.path.join(root, path), "w") as out:
        out.write(text)


@pytest.fixture()
def share(scratch):
    root = os.path.join(scratch, "share")
    _write(root, "NDP_tox_path/a/1.ndpi", f"vendor=x\n{POWER}=40\n{POWER}=20\n" + "pixels" * 50_000)
    _write(root, "NDP_tox_path/a/2.svs", "vendor=x\n")
    _write(root, "_archive/.hidden/deep/3.svs")
    _write(root, "_archive/notes.txt", f"{POWER}=10\n")
    _write(root, "4.SVS", f"{POWER}=10\n")
    os.makedirs(os.path.join(root, "empty"))
    os.symlink(root, os.path.join(root, "_archive", "up"))
    return root


def test_crawl_finds_every_file_and_reads_slide_headers(spark, share, monkeypatch):
    monkeypatch.setattr(lake, "ENTRIES_AT_ONCE", 1)
    listing = slides.crawl_slide_share(spark, f"file:{share}", text_properties)
    got = {tuple(r) for r in slides.share_crawl_report(listing, share).collect()}
    assert got == {("NDP_tox_path/a/1.ndpi", ".ndpi", 300_067, True, "40x"),
                   ("NDP_tox_path/a/2.svs", ".svs", 9, True, "Null"),
                   ("_archive/.hidden/deep/3.svs", ".svs", 0, True, None),
                   ("_archive/notes.txt", ".txt", 29, False, None), ("4.SVS", ".SVS", 29, False, None)}
    assert listing.where("modified_at > now() - interval 1 hour").count() == 5


def test_names_can_be_filtered(spark, share):
    found = lake.list_files(spark, share, "slides", "*.svs").select(F.substring_index("path", "/", -1)).collect()
    assert sorted(r[0] for r in found) == ["2.svs", "3.svs"]


def test_inventory_takes_files_and_magnification_from_the_crawl(spark, share, scratch):
    day = dt.datetime(2022, 5, 1)
    schema = SCHEMAS["scanned_slides"]

    def scan(i, path):
        row = {f.name: None for f in schema} | {"slide_id": i, "slide_path": path, "scan_date": day,
                                                "barcode_label_barcode_text": f"B{i}"}
        return tuple(row[f.name] for f in schema)

    scans = spark.createDataFrame([scan(1, "NDP_tox_path/a/1.ndpi"), scan(2, "NDP_tox_path/a/2.svs"),
                                   scan(3, "NDP_tox_path/a/gone.svs")], schema)
    state = slides.inventory_table(spark, os.path.join(scratch, "state"))
    listing = slides.crawl_slide_share(spark, share, text_properties)
    assert slides.run_slide_inventory(scans, listing, state, share_root=share + "/") == 1
    rows = state.read(slides.INVENTORY_SCHEMA).select("barcode", "size", "max_magnification").collect()
    assert {tuple(r) for r in rows} == {("B1", 300_067, "40x"), ("B2", 9, "Null")}
    assert slides.run_slide_inventory(scans, listing, state, share_root=share + "/") is None
