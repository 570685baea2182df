"""Versioned tables for streaming sinks, written once per micro-batch id.

Every micro-batch writes its outputs under names that carry the batch id, atomically
(staging folder + rename). A batch replayed after a restart finds its outputs already
complete and skips them, so the sinks are exactly-once even though ``foreachBatch`` is
at-least-once. A table is a log of per-batch ``delta`` parts plus occasional ``base``
parts that compact every delta up to their id; readers take the newest base and the
deltas after it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.storage import output_status, write_parquet_atomic

_PART = re.compile(r"^(delta|base|part)-(\d{12})$")


def part_path(root: str, kind: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{kind}-{batch_id:012d}"


def list_parts(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Complete parts under ``root`` as (kind, batch_id), ordered by batch id."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _PART.match(name)
        if m and output_status(spark, f"{root.rstrip('/')}/{name}") == "complete":
            found.append((m.group(1), int(m.group(2))))
    return sorted(found, key=lambda p: (p[1], p[0]))


def write_part(df: DataFrame, root: str, kind: str, batch_id: int) -> bool:
    """Write one part unless a complete part with that id exists; True if written."""
    path = part_path(root, kind, batch_id)
    if output_status(df.sparkSession, path) == "complete":
        return False
    write_parquet_atomic(df, path)
    return True


def read_log(spark: SparkSession, root: str, schema, upto: int | None = None) -> DataFrame:
    """Newest base (if any) plus the deltas after it, up to batch ``upto``."""
    parts = [(k, b) for k, b in list_parts(spark, root) if upto is None or b <= upto]
    bases = [b for k, b in parts if k == "base"]
    start = max(bases) if bases else -1
    paths = ([part_path(root, "base", start)] if bases else []) + [
        part_path(root, "delta", b) for k, b in parts if k == "delta" and b > start]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_parts(spark: SparkSession, root: str, schema, kind: str = "part", before: int | None = None) -> DataFrame:
    """Union of every complete part of one kind (only ids below ``before`` if given)."""
    paths = [part_path(root, k, b) for k, b in list_parts(spark, root)
             if k == kind and (before is None or b < before)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
