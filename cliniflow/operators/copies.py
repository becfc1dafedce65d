"""Rows that occur more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows repeated exactly (all columns, NULL equal to NULL), once each, with their ``copies``.

    Most rows of a feed occur once. They are counted by a 64-bit hash, so that a task does not hold
    their columns, and only rows whose hash recurs are compared as a whole.
    """
    columns = df.columns
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    recurring = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2")
    return (hashed.join(recurring, "_hash", "left_semi").groupBy("_hash", *columns)
            .agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2").drop("_hash"))
