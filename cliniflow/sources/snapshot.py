"""Versioned state tables on shared storage, written with plain Spark writes.

A state table is a folder holding immutable versions and a commit log::

    <root>/versions/00000001/part-*.parquet
    <root>/_commits/00000001/part-*.txt      (one line: the version number)

A run reads the current version, writes its result as the next version, and only then writes the
commit entry. Readers only ever see committed versions, a version is never overwritten, and the
state being read is never touched, so a job stopped at any point leaves the previous state
current and a rerun simply writes the version again under a new number.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    """A state table with committed, immutable versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}"

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}"

    def current_version(self) -> int | None:
        """The greatest committed version, or None for a table never written."""
        try:
            log = (self.spark.read.option("recursiveFileLookup", "true")
                   .text(f"{self.root}/_commits"))
            row = log.select(F.max(F.substring_index("value", "\t", 1).try_cast("int"))
                             .alias("v")).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The given (default: current) version; an empty table of ``schema`` if none exists."""
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.location(v))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then commit it; returns the new version number.

        The next number is one above the greatest committed one. Data of an uncommitted attempt
        that used the same number (a stop between write and commit) is left in place under a
        folder of its own; the retry writes under a fresh attempt folder.
        """
        version = (self.current_version() or 0) + 1
        path = self._version_path(version)
        attempt = 0
        while True:
            target = path if attempt == 0 else f"{path}-retry{attempt}"
            try:
                df.write.mode("errorifexists").parquet(target)
                break
            except AnalysisException as err:
                if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
                    raise
                attempt += 1
        if attempt:
            # The committed entry names the folder that holds the data.
            self._write_pointer(version, target)
        else:
            self._write_pointer(version, None)
        return version

    def _write_pointer(self, version: int, target: str | None) -> None:
        line = str(version) if target is None else f"{version}\t{target}"
        (self.spark.createDataFrame([(line,)], "value string").coalesce(1)
         .write.mode("errorifexists").text(self._commit_path(version)))

    def location(self, version: int) -> str:
        """Folder holding the data of a committed version."""
        log = self.spark.read.text(self._commit_path(version)).first()["value"]
        parts = log.split("\t")
        return parts[1] if len(parts) > 1 else self._version_path(version)


class KeyedTable:
    """A versioned table split into parts by a hash of its key; a commit writes only some parts.

    Every version is a short list of folders, one per part. Parts that a commit does not replace keep
    the folder they had, so the cost of an update follows the parts it touches, not the table's size.
    A table keeps the number of parts that it was first written with.
    """

    _FOLDERS = (T.StructType().add("part", T.IntegerType()).add("parts", T.IntegerType())
                .add("folder", T.StringType()))

    def __init__(self, spark: SparkSession, root: str, key: str, parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.versions = VersionedTable(spark, root)
        current = self.versions.read(self._FOLDERS).collect()
        self.folders = {row["part"]: row["folder"] for row in current}
        self.parts = current[0]["parts"] if current else parts

    def current_version(self) -> int | None:
        return self.versions.current_version()

    def part(self) -> Column:
        """Part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` belong to."""
        return sorted(row[0] for row in rows.select(self.part()).distinct().collect())

    def read(self, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
        """The current rows, all or those of some parts."""
        folders = [folder for part, folder in sorted(self.folders.items()) if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def commit(self, rows: DataFrame, parts: list[int] | None = None) -> int:
        """Replace all parts, or only ``parts``, by ``rows``; returns the new version."""
        data = f"{self.root}/data/{uuid.uuid4().hex}"
        rows = rows.withColumn("_part", self.part())
        rows.repartition("_part").write.partitionBy("_part").parquet(data)
        written = self.spark.read.schema(rows.schema).parquet(data).select("_part").distinct().collect()
        kept = {p: f for p, f in self.folders.items() if parts is not None and p not in parts}
        self.folders = kept | {row["_part"]: f"{data}/_part={row['_part']}" for row in written}
        return self.versions.commit(self.spark.createDataFrame(
            [(part, self.parts, folder) for part, folder in sorted(self.folders.items())], self._FOLDERS).coalesce(1))
