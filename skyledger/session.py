"""Session-level helpers: where intermediate results may be written.

Jobs that write tables or checkpoints put them under the shared folder named
by ``spark.checkpoint.dir``.  That folder is owned by the cluster; it is read
from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared scratch folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so jobs can write tables and checkpoints"
        )
    return path.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A unique catalog identifier for one run's table."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if absent, storing its tables under the shared folder."""
    if spark.catalog.databaseExists(database):
        return
    location = f"{shared_dir(spark)}/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def use_shared_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
