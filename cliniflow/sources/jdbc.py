"""Relational sources read in parallel over JDBC.

A query is split into ``num_partitions`` range reads on a numeric column, so the database is read
by many tasks at once instead of one fetch into one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, partition_column: str,
               lower: int, upper: int, num_partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``query`` (a SELECT), read as ``num_partitions`` ranges of ``partition_column``."""
    return spark.read.jdbc(url=url, table=f"({query}) q", column=partition_column,
                           lowerBound=lower, upperBound=upper, numPartitions=num_partitions,
                           properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table in one read (for small dimension tables)."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
