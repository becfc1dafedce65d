"""A gate in front of the feeds: files with too many faulty rows are held back.

Every delivered file is checked for repeated rows, rows without a subject and dates that cannot be
read. Rows of conforming files are published; a feed whose newest file fails keeps what was published
last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.functions.dates import file_token_date, leading_date
from cliniflow.operators.copies import repeated_rows
from cliniflow.session import stored, work_dir
from cliniflow.sources.snapshot import VersionedTable
from cliniflow.sources.tables import read_table

MAX_SHARE = 0.02
# Feed -> its subject column and, if it has one, its date column.
CHECKED_COLUMNS = {
    "lab_containers": ("screening_number", "specimen_collection_date"),
    "repository_samples": ("screeningnum", "first_received_date"),
    "tissue_biopsies": ("subject_name", "tisbiop_sampd"),
    "assay_panels": ("screening_id", None),
}


def file_faults(feed: str, rows: DataFrame, subject: str, date: str | None) -> DataFrame:
    """Per file of a feed: its rows and how many are repeated, lack a subject or a readable date."""
    unreadable = (F.col(date).isNotNull() & leading_date(date).isNull()) if date else F.lit(False)
    missing = F.col(subject).isNull() | (F.trim(F.col(subject)) == "")
    counted = rows.select("file_name", F.lit(1).alias("row"), F.lit(0).alias("repeats"),
                          missing.alias("missing"), unreadable.alias("unreadable"))
    repeats = repeated_rows(rows).select("file_name", F.lit(0), F.col("copies") - 1, F.lit(False),
                                         F.lit(False))
    return counted.union(repeats).groupBy("file_name").agg(
        F.sum("row").alias("total_rows"),
        F.sum("repeats").alias("repeated_rows"),
        F.count_if("missing").alias("missing_subjects"),
        F.count_if("unreadable").alias("unreadable_dates"),
    ).select(F.lit(feed).alias("feed"), "*")


def feed_conformance_gate(feeds: dict[str, DataFrame], max_share: float = MAX_SHARE) -> DataFrame:
    """The faults of every file of ``feeds`` (by name) and whether each is rare enough."""
    faults = reduce(DataFrame.unionByName, [
        file_faults(name, rows, *CHECKED_COLUMNS[name]) for name, rows in feeds.items()])
    most = F.greatest("repeated_rows", "missing_subjects", "unreadable_dates")
    return faults.withColumn("conforms", most <= F.col("total_rows") * max_share)


def publish_conforming(feeds: dict[str, DataFrame], gate: DataFrame, out: str) -> list[str]:
    """Publish the conforming files' rows of every feed whose newest file conforms.

    A feed's rows become the next version of the table ``out``/feed. The other feeds' tables stay as
    they are. Returns the feeds published.
    """
    newest = gate.groupBy("feed").agg(F.max_by("conforms", F.struct(
        F.coalesce(file_token_date("file_name"), F.lit("0001-01-01").cast("date")), "file_name"))
        .alias("conforms"))
    published = sorted(r["feed"] for r in newest.where("conforms").collect())
    for name in published:
        files = gate.where((F.col("feed") == name) & F.col("conforms")).select("file_name")
        VersionedTable(gate.sparkSession, f"{out}/{name}").commit(
            feeds[name].join(files, "file_name", "left_semi"))
    return published


def feed_conformance_gate_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check all feeds under ``root`` and publish them under ``out`` (default: a new work folder)."""
    feeds = {name: read_table(spark, root, name) for name in CHECKED_COLUMNS}
    gate = stored(feed_conformance_gate(feeds), "feed_conformance")
    publish_conforming(feeds, gate, out or work_dir(spark, "published_feeds"))
    return gate
