"""Session settings and the shared work folder.

Jobs never pick machine-local folders for intermediate or state data. Anything a job writes for
itself (state versions, streaming checkpoints, lineage cuts) goes under the folder the cluster names
in ``spark.checkpoint.dir``, which must live on shared storage (HDFS, S3, ABFS, a shared mount).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. AQE coalesces small shuffle partitions and splits skewed
# join partitions at run time; the session zone is pinned so that calendar dates of instants are UTC.
# On a large cluster also raise spark.sql.shuffle.partitions (AQE coalesces the small ones), so
# that the largest shuffle stays near the advisory size per task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cliniflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for job state")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/cliniflow/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint root and read it back.

    This cuts the lineage like ``DataFrame.checkpoint``, but computes the rows once, keeps column
    pruning, and gives the planner sizes, so joins with the result can be split when a key is hot.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
