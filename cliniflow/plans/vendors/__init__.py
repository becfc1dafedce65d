"""Inventory files of vendors, whose column labels drift from delivery to delivery.

A vendor file has its labels and the renames recorded for them; its rows are lists of cells. The
newest file of every dataset is loaded under canonical column names. Rows whose cells do not fit the
labels are set aside with their file instead of being shifted into wrong columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.functions.codes import strip_qualifiers
from cliniflow.operators.latest import desc, first_per_group
from cliniflow.session import work_dir
from cliniflow.sources.sinks import write_table
from cliniflow.sources.tables import read_table

INVENTORY_LABELS = (
    "Sample ID", "Patient ID", "Screening Number", "Specimen Type", "Visit Code",
    "Collection Date", "Received Date", "Block Number", "Slide Count", "Storage Location",
    "Tumor Content", "Comments",
)


def canonical_labels(labels: str, renames: str) -> Column:
    """The labels after all renames, applied one after the other, and without qualifiers."""
    complete = F.filter(renames, lambda r: r["old_name"].isNotNull() & r["new_name"].isNotNull())
    steps = F.when(F.col(renames).isNotNull(), complete).otherwise(F.array())
    renamed = F.aggregate(steps, F.col(labels), lambda done, r: F.transform(
        done, lambda x: F.when(x == r["old_name"], r["new_name"]).otherwise(x)))
    return F.transform(renamed, lambda x: strip_qualifiers(x))


def newest_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of every dataset's newest file, with the file's canonical ``labels``."""
    newest = first_per_group(files.select("dataset", "file_date", "file_id", "labels", "renames"),
                             ["dataset"], [desc("file_date"), desc("file_id")])
    return rows.join(newest.select("file_id", "dataset", "file_date",
                                   canonical_labels("labels", "renames").alias("labels")), "file_id")


def _fits() -> Column:
    return F.size("cells") == F.size("labels")


def vendor_inventory(newest: DataFrame) -> DataFrame:
    """The rows that fit their labels, one column per canonical label, NULL where a file lacks it."""
    return newest.where(_fits()).select(
        "row_id", "dataset", "file_date",
        *[F.get("cells", F.array_position("labels", F.lit(label)).cast("int") - 1)
          .alias(label.lower().replace(" ", "_")) for label in INVENTORY_LABELS])


def misfit_rows(newest: DataFrame) -> DataFrame:
    """The rows with too few or too many cells, as they came, with their file."""
    return newest.where(~_fits()).select("row_id", "file_id", "dataset", "file_date", "cells",
                                         F.size("labels").alias("expected_cells"))


def vendor_inventory_load(files: DataFrame, rows: DataFrame, out: str) -> DataFrame:
    """Write the inventory to ``out``/inventory and the misfits to ``out``/quarantine.

    Returns the written inventory.
    """
    newest = newest_rows(files, rows)
    write_table(misfit_rows(newest), f"{out}/quarantine")
    write_table(vendor_inventory(newest), f"{out}/inventory")
    return files.sparkSession.read.parquet(f"{out}/inventory")


def vendor_inventory_load_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_inventory_load(read_table(spark, root, "vendor_files"),
                                 read_table(spark, root, "vendor_rows"),
                                 work_dir(spark, "vendor_inventory"))
