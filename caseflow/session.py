"""Spark session settings and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins and coalesces shuffle
# partitions from runtime statistics; skew-join splitting guards the
# hot keys the data is known to have (one template text, one partner account).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Text work is CPU-heavy per byte: keep shuffle partitions of small
    # inputs from being merged into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
}


def build_session(app_name: str = "caseflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; jobs that cut lineage or keep
    streaming state write below it, never to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no cluster folder: use a fresh one.
        import tempfile

        path = tempfile.mkdtemp(prefix="caseflow-")
        try:
            spark.conf.set("spark.checkpoint.dir", path)
        except Exception:
            pass
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder below the shared one that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def filesystem(spark: SparkSession, root: str):
    """Hadoop's file system of ``root``, and ``root`` as one of its paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table below ``spark.checkpoint.dir`` and read it back.

    The plan that follows starts from those files, so nothing before them
    is computed again when it is used twice or when an executor is lost.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
