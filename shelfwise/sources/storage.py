"""Atomic table outputs on any Hadoop-compatible file system.

An output is written to a private staging folder and renamed into place only after the
Spark job has committed, so a final path is either absent or complete (it carries the
``_SUCCESS`` marker). A stopped run leaves at most an unused staging folder, never a
half-written output under the final name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
STAGING_DIR = "_staging"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def output_status(spark: SparkSession, path: str) -> str:
    """'complete', 'partial' (exists without the commit marker) or 'missing'."""
    if not path_exists(spark, path):
        return "missing"
    return "complete" if path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}") else "partial"


def write_parquet_atomic(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``; fail if ``path`` already exists."""
    spark = df.sparkSession
    path = path.rstrip("/")
    if path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
    parent, name = path.rsplit("/", 1)
    staging = f"{parent}/{STAGING_DIR}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _path(spark, staging)
    _, dst = _path(spark, path)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise IOError(f"could not move {staging} to {path}")


def write_text_atomic(df: DataFrame, path: str) -> None:
    """Write a single string column as text lines at ``path`` (splittable, one row per line)."""
    spark = df.sparkSession
    path = path.rstrip("/")
    if path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
    parent, name = path.rsplit("/", 1)
    staging = f"{parent}/{STAGING_DIR}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").text(staging)
    fs, src = _path(spark, staging)
    _, dst = _path(spark, path)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise IOError(f"could not move {staging} to {path}")
