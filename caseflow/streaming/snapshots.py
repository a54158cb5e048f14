"""Versioned snapshot tables for idempotent streaming sinks.

A snapshot table is a folder of complete versions ``v=<batch id>``; a version
counts once its ``_SUCCESS`` marker exists. A micro-batch that runs again
after a failure rewrites the same version from the same inputs, so the sink
ends the same however often batches are retried or the job restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.session import filesystem


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions below ``root``, in increasing order."""
    fs, path = filesystem(spark, root)
    if not fs.exists(path):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))
