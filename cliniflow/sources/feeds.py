"""CSV feeds whose headers drift between snapshot files.

A multi-file CSV read applies one header to every file by position, which silently swaps columns
when vendors add, drop or reorder them. Here the first record of every file is read on the
executors, files are grouped by header, each group is read with its own positional schema, and
the groups are aligned by column name. Files must be reachable by path from the executors
(a shared mount); only the short list of distinct headers reaches the driver.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run in Python workers; ship them by value so that the workers need
# only pandas, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                              T.StructField("labels", T.ArrayType(T.StringType()))])


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _first_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        labels = []
        for p in batch["path"]:
            try:
                with open(_local(p), newline="", encoding="utf-8-sig") as fh:
                    labels.append(next(csv.reader(fh), None))
            except OSError:
                labels.append(None)
        yield pd.DataFrame({"path": batch["path"], "labels": labels})


def csv_headers(spark: SparkSession, paths) -> DataFrame:
    """(path, labels) of every file: its first CSV record, read from the file's head only.

    ``paths`` is a list of paths or a DataFrame with a ``path`` column (a listing, which then
    never passes through the driver). Paths are spread over tasks by hash.
    """
    if isinstance(paths, DataFrame):
        df = paths.select("path")
    else:
        df = spark.createDataFrame([(p,) for p in paths], "path string")
    return df.repartition(spark.sparkContext.defaultParallelism, F.xxhash64("path")) \
        .mapInPandas(_first_records, HEADER_SCHEMA)


def unique_names(labels: list[str]) -> list[str]:
    """Labels made unique by position: a repeated label gets the first free of ``_2``, ``_3`` ...

    Case is ignored, as in Spark's column names, and a label that stands in the file as it is keeps
    its name: ``a, a_2, a`` gives ``a, a_2, a_3``.
    """
    given = {label.lower() for label in labels}
    used: set[str] = set()
    out = []
    for label in labels:
        name, n = label, 1
        while name.lower() in used or n > 1 and name.lower() in given:
            n += 1
            name = f"{label}_{n}"
        used.add(name.lower())
        out.append(name)
    return out


def read_drifting_csv(spark: SparkSession, paths: list[str],
                      source_col: str = "source_file") -> DataFrame:
    """All rows of ``paths`` as one table with columns aligned by header name (all text).

    Columns a file lacks are NULL for its rows; ``source_col`` names the file of each row.
    """
    headers = csv_headers(spark, paths).where(F.col("labels").isNotNull())
    groups = headers.groupBy("labels").agg(F.collect_list("path").alias("paths")).collect()
    parts = []
    for g in groups:
        names = unique_names(list(g["labels"]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
                .option("escape", '"').option("multiLine", True).csv(list(g["paths"])))
        parts.append(part.select("*", F.col("_metadata.file_path").alias(source_col)))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(source_col,
                                                                     T.StringType())]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
