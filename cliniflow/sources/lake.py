"""Listings of live folder trees in the shape of the ``share_files`` table.

The lake and slide jobs work on a listing (path, size, modification time, CSV header line, JSON
text, image properties). On a real share the executors walk the tree, one round per level: each
round lists the folders that the last one found, spread over all tasks. Contents are then read for
just the files that need them. The share must be mounted at the same path on every executor.
"""

from __future__ import annotations

import fnmatch
import os
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliniflow.functions.paths import base_name
from cliniflow.session import stored
from cliniflow.sources.feeds import csv_headers

# Functions of this module run in Python workers; ship them by value so that the workers need
# only pandas, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES = "path string, is_folder boolean, size_bytes long, modified long"
#: A folder's entries are handed on in parts of this many, however large the folder is.
ENTRIES_AT_ONCE = 10_000


def _plain_path(c) -> F.Column:
    """``file:/x`` -> ``/x``; other schemes are kept."""
    return F.regexp_replace(c, r"^file:(?://)?(?=/)", "")


def _folder_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Files and folders directly inside each folder; modification times in microseconds."""
    names = ["path", "is_folder", "size_bytes", "modified"]
    rows = []
    for folder in (path for batch in batches for path in batch["path"]):
        try:
            entries = os.scandir(folder)
        except FileNotFoundError:
            continue
        with entries:
            for entry in entries:
                try:
                    # A link to a folder could lead back up, so it is not followed.
                    if entry.is_dir():
                        if not entry.is_symlink():
                            rows.append((entry.path, True, 0, 0))
                        continue
                    found = entry.stat()
                except FileNotFoundError:
                    continue
                rows.append((os.fsencode(entry.path).decode("utf-8", "backslashreplace"), False, found.st_size,
                             found.st_mtime_ns // 1000))
                if len(rows) >= ENTRIES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
    yield pd.DataFrame(rows, columns=names)


def list_files(spark: SparkSession, root: str, share: str, glob: str | None = None) -> DataFrame:
    """(file_id, share, path, size_bytes, modified_at) of every file under ``root``.

    Empty files and files in folders of any name are included; ``glob`` keeps only files with
    matching names. Files and folders that go away during the walk are left out, links to folders
    are not followed, and a folder that may not be read is an error. Each level is stored as a
    table, so a lost executor never repeats the levels before.
    """
    folders = spark.createDataFrame([(root,)], "path string").select(_plain_path("path").alias("path"))
    levels = []
    while True:
        level = stored(folders.repartition(spark.sparkContext.defaultParallelism, F.xxhash64("path"))
                       .mapInPandas(_folder_entries, ENTRIES), "file_tree")
        levels.append(level.where(~F.col("is_folder")))
        folders = level.where("is_folder").select("path")
        if folders.isEmpty():
            break
    files = reduce(DataFrame.unionByName, levels)
    if glob:
        files = files.where(base_name("path").rlike(fnmatch.translate(glob).replace(r"\Z", "$").replace(r"\z", "$")))
    return files.select(F.xxhash64("path").alias("file_id"), F.lit(share).alias("share"), "path", "size_bytes",
                        F.timestamp_micros("modified").alias("modified_at"))


def with_headers_and_bodies(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Add ``first_line`` for CSV files and ``body`` for JSON files of a listing.

    Header lines are read from the head of each CSV on the executors, straight from the listing;
    JSON files, which are few and small rule and configuration files, are read whole with the
    ``wholetext`` text reader (their paths are the only ones collected).
    """
    name = base_name("path")
    json_paths = [r[0] for r in files.where(name.endswith(".json")).select("path").collect()]
    out = files
    csvs = files.where(name.endswith(".csv")).select("path")
    if not csvs.isEmpty():
        heads = csv_headers(spark, csvs).select(
            "path", F.concat_ws(",", F.transform(
                "labels", lambda x: F.when(x.contains(",") | x.contains('"'),
                                           F.concat(F.lit('"'), F.replace(x, F.lit('"'),
                                                                          F.lit('""')),
                                                    F.lit('"'))).otherwise(x)))
            .alias("first_line"))
        out = out.join(heads, "path", "left")
    else:
        out = out.withColumn("first_line", F.lit(None).cast("string"))
    if json_paths:
        bodies = spark.read.option("wholetext", True).text(json_paths).select(
            _plain_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("body"))
        out = out.join(bodies, "path", "left")
    else:
        out = out.withColumn("body", F.lit(None).cast("string"))
    return out.withColumn("properties",
                          F.lit(None).cast(T.MapType(T.StringType(), T.StringType())))
