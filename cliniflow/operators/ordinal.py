"""Global ordinals without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned on the sort keys and stored that way, numbered within each range, and shifted by the
number of rows in all earlier ranges. The ranges are stored because Spark picks their boundaries from a
sample, which may come out differently when the rows are computed a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliniflow.session import stored


def with_ordinal(df: DataFrame, order: list[str | Column], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row in the given order.

    ``order`` holds column names (ascending) or orderings such as ``F.col("day").desc_nulls_last()``.
    Ties are broken by all columns in turn, so only equal rows can change places.
    """
    keys = [*order, *df.columns]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = stored(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()), "ordinal")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range, so this window and its broadcast are small whatever the table.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_part").orderBy(*keys)) - 1
    return (ranged.withColumn("_local", position).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset"))
