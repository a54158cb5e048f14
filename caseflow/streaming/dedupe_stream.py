"""Continuous keep-first dedupe of the raw export.

Spark keeps, for every text, the row with the smallest ``query_id`` and the
number of rows seen as keyed state. A micro-batch looks up only the texts it
brings and appends what changed to a log, one folder per batch, so its work does
not grow with what came before. A row that arrives later with a smaller id replaces
the kept row, a repeated row only counts, and a batch that runs again rewrites
its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.cleaning import dedupe_exact
from caseflow.session import shared_dir
from caseflow.sources.tables import RAW_QUERIES, stream_table, table_path


def _changes(rows: DataFrame, key: str = "text", order_by: str = "query_id") -> DataFrame:
    """The kept row of each key, and how many rows it had, after every batch that brings the key."""
    others = [c for c in rows.columns if c not in (key, order_by)]
    kept = rows.groupBy(key).agg(F.min(F.struct(order_by, *others)).alias("first"), F.count(F.lit(1)).alias("rows"))
    return kept.select(*[F.col(key if c == key else f"first.{c}").alias(c) for c in rows.columns], "rows")


def start(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from a folder (or file) of raw export Parquet."""
    stream = stream_table(spark, source_path, RAW_QUERIES, max_files_per_trigger)
    writer = (_changes(stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{out_dir}/batch={bid}"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first row per text of all rows read so far."""
    return dedupe_exact(spark.read.parquet(out_dir).select([f.name for f in RAW_QUERIES.fields]), "text", "query_id")


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows read so far, dropped, share dropped and remaining."""
    texts = spark.read.parquet(out_dir).groupBy("text").agg(F.max("rows").alias("rows"))
    total = texts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"), F.count(F.lit(1)).alias("remaining"))
    dropped = F.col("rows_before") - F.col("remaining")
    return total.select("rows_before", dropped.alias("dropped"), F.try_divide(dropped.cast("double"), "rows_before").alias("dropped_share"),
                        "remaining")


def stream_dedupe_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the raw export to the end and return the clean table."""
    root = f"{shared_dir(spark)}/dedupe-stream-{uuid.uuid4().hex}"
    query = start(spark, table_path(data_dir, "raw_queries"), f"{root}/out",
                  f"{root}/checkpoint")
    query.awaitTermination()
    return clean_table(spark, f"{root}/out")
