"""Append-only change log of a keyed table maintained by a streaming query.

Every micro-batch writes the rows it changed (or tombstones for keys it removed) under
``log/batch_id=<id>/attempt=<uuid>``; the current table is the row of each key from its greatest
batch. Nothing is overwritten or deleted: a batch replayed after a restart writes an identical
attempt next to the first one, and identical rows of one batch collapse when the table is read. This makes the ``foreachBatch`` sink
idempotent, which together with the query checkpoint gives exactly-once results.

``compact`` writes the current table as a snapshot ``snapshots/upto=<batch>``; readers start from
the newest snapshot and only the batches after it, so reading stays proportional to the table
plus recent changes, however long the stream has run. Old batches are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliniflow.operators.latest import desc, first_per_group


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the changed rows of one micro-batch (or of an initial load, ``batch_id`` -1)."""
        path = f"{self.root}/log/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        deleted = F.col("_deleted") if "_deleted" in df.columns else F.lit(False)
        df.select(*self.schema.fieldNames(), deleted.alias("_deleted")) \
            .write.mode("errorifexists").parquet(path)

    def tombstones(self, keys: DataFrame) -> DataFrame:
        """Rows that remove ``keys`` (a DataFrame of key columns) from the current table."""
        others = [f for f in self.schema.fields if f.name not in self.keys]
        return keys.select(*self.keys, *[F.lit(None).cast(f.dataType).alias(f.name)
                                         for f in others], F.lit(True).alias("_deleted"))

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("_deleted", T.BooleanType()),
                                                 T.StructField("batch_id", T.LongType()),
                                                 T.StructField("attempt", T.StringType())])

    def _latest_snapshot(self) -> int | None:
        try:
            snaps = self.spark.read.schema(T.StructType(
                self.schema.fields + [T.StructField("upto", T.LongType())])) \
                .parquet(f"{self.root}/snapshots")
            row = snaps.select(F.max("upto").alias("u")).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if row is None or row["u"] is None else int(row["u"])

    def current(self) -> DataFrame:
        """One row per key: its row from the greatest batch that changed it."""
        try:
            rows = self.spark.read.schema(self._full_schema()).parquet(f"{self.root}/log")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = None
        upto = self._latest_snapshot()
        if upto is not None:
            snap = self.spark.read.schema(self.schema).parquet(
                f"{self.root}/snapshots/upto={upto}").select(
                "*", F.lit(False).alias("_deleted"), F.lit(upto).cast("long").alias("batch_id"),
                F.lit("snapshot").alias("attempt"))
            rows = snap if rows is None else snap.unionByName(
                rows.where(F.col("batch_id") > upto))
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        latest = first_per_group(rows.drop("attempt"), self.keys, [desc("batch_id")])
        return latest.where(~F.col("_deleted")).select(*self.schema.fieldNames())

    def compact(self) -> int | None:
        """Snapshot the current table up to the greatest logged batch; returns that batch."""
        try:
            log = self.spark.read.schema(self._full_schema()).parquet(f"{self.root}/log")
            row = log.select(F.max("batch_id").alias("b")).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if row is None or row["b"] is None:
            return None
        upto = int(row["b"])
        if upto == self._latest_snapshot():
            return upto
        self.current().write.mode("errorifexists").parquet(f"{self.root}/snapshots/upto={upto}")
        return upto
