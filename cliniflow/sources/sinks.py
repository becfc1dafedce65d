"""Writers: published tables, headered CSV extracts and gated manifest publishing."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliniflow.sources.snapshot import VersionedTable


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Publish ``df`` as Parquet at ``path`` (a new folder; an existing one is an error)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a CSV extract at ``path``, a new folder whose part files each have a header.

    With ``order_by``, several tasks each write one range of the sorted table, so its parts read in
    the order of their names are sorted too (NULLs first).
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as the next version of the table in ``folder`` and return what was written."""
    table = VersionedTable(df.sparkSession, folder)
    return table.read(df.schema, table.commit(df))


MANIFEST_COLUMNS = {"filepath": "Filepath", "filename": "Filename", "original_filename": "Original_Filename"}
PUBLICATIONS = "manifest string, folder string"


def publish_manifests(manifests: DataFrame, open_manifests: list[str], root: str) -> None:
    """Write the manifests named in ``open_manifests`` as headered CSV files under ``root``.

    Every file goes to a folder of its own, and one commit then makes all of them current together.
    Other manifests keep the file that they had. A stop before the commit changes nothing.
    """
    if not open_manifests:
        return
    spark = manifests.sparkSession
    current = _publications(spark, root)
    for manifest in open_manifests:
        folder = f"{root.rstrip('/')}/{manifest}/{uuid.uuid4().hex}"
        rows = manifests.where(F.col("manifest") == manifest).select(
            *(F.col(c).alias(label) for c, label in MANIFEST_COLUMNS.items()))
        # One partition, so that a manifest without rows still gets a file with its header.
        write_csv(rows.repartition(1), folder)
        current[manifest] = folder
    VersionedTable(spark, root).commit(spark.createDataFrame(sorted(current.items()), PUBLICATIONS).coalesce(1))


def _publications(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of the current file of each manifest published under ``root``."""
    schema = T.StructType.fromDDL(PUBLICATIONS)
    return {row["manifest"]: row["folder"] for row in VersionedTable(spark, root).read(schema).collect()}


def published_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all manifests as they are published under ``root``."""
    schema = ", ".join(f"{label} string" for label in MANIFEST_COLUMNS.values())
    parts = [spark.read.option("header", True).option("escape", '"').schema(schema).csv(folder).select(
        F.lit(manifest).alias("manifest"), *(F.col(label).alias(c) for c, label in MANIFEST_COLUMNS.items()))
        for manifest, folder in sorted(_publications(spark, root).items())]
    none = spark.createDataFrame([], f"manifest string, {', '.join(f'{c} string' for c in MANIFEST_COLUMNS)}")
    return reduce(DataFrame.unionByName, parts, none)
