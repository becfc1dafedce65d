"""Whole-slide image properties read from file headers on the executors.

Slide images run to gigabytes, so they are never loaded through Spark's ``binaryFile`` content
column; instead a property reader opens each file by path and reads only its header. The reader
is pluggable: by default it uses the ``openslide`` package when the executors have it, and
reports an unreadable image (NULL properties) otherwise. Paths are spread over tasks by hash so
that one folder of many scans does not end up in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run in Python workers; ship them by value so that the workers need
# only pandas, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PropertyReader = Callable[[str], "dict[str, str] | None"]
PROPERTIES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("read_error", T.StringType())])


def openslide_properties(path: str) -> dict[str, str] | None:
    """Header properties through openslide, or None when it is unavailable or fails."""
    try:
        import openslide
    except ImportError:
        return None
    with openslide.OpenSlide(path) as slide:
        return dict(slide.properties)


def text_properties(path: str, header_bytes: int = 1 << 16) -> dict[str, str] | None:
    """Properties of an image that begins with ``name=value`` lines; None for an empty file.

    Only the first ``header_bytes`` are read, and a line they cut off is left out. Of lines with the
    same name, the first counts.
    """
    with open(path, "rb") as image:
        head = image.read(header_bytes)
    if not head:
        return None
    lines = head.split(b"\n")
    if len(head) == header_bytes:
        lines.pop()
    found: dict[str, str] = {}
    for name, equals, value in (line.decode("utf-8", "replace").partition("=") for line in lines):
        if equals:
            found.setdefault(name, value)
    return found


def read_properties(paths: DataFrame, reader: PropertyReader = openslide_properties,
                    partitions: int | None = None) -> DataFrame:
    """(path, properties, read_error) for every row of ``paths`` (a ``path`` column)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            props, errors = [], []
            for p in batch["path"]:
                try:
                    props.append(reader(p))
                    errors.append(None)
                except Exception as err:
                    props.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pd.DataFrame({"path": batch["path"], "properties": props,
                                "read_error": errors})

    spread = paths.select("path").repartition(
        partitions or paths.sparkSession.sparkContext.defaultParallelism, F.xxhash64("path"))
    return spread.mapInPandas(run, PROPERTIES_SCHEMA)
