"""Document keys and intermediate tables that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import shared_dir

#: Stands for a null document id, and sorts before all others.
NO_ID = -(1 << 63)


def place_columns(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """``id`` and ``twin``: what tells documents apart.

    ``twin`` is 15 bits of the text's hash. It separates rows that wrongly
    share an id; rows equal in id and text are one document seen twice.
    """
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(F.col(text)).bitwiseAND(32767).cast("short").alias("twin"),
    ]


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table below ``spark.checkpoint.dir`` and read it back.

    The plan that follows starts from those files, so nothing before them
    is computed again when it is used twice or when an executor is lost.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_value(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send a value of bounded size to all tasks; they call the result once to get it.

    It travels with the code of its class, so workers need no copy of this package.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(sent.value)
