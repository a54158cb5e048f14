"""Keeping the knowledge-base index current as file versions arrive.

Spark keeps the latest version of every path (tombstones included) as keyed
state, so an older version that arrives late never wins. A micro-batch only cuts
those documents into chunks whose text it changed, and logs three things, one
folder per batch:

* ``changes``: the paths, with their text before and after,
* ``chunks``: the new chunks with their term counts,
* ``terms``: by how much the term and chunk counts of the whole index grew or shrank.

The index is put together from the newest chunks of each path and the sums of the
counts, so its vocabulary and vectors are those of a full rebuild. A batch that
runs again rewrites its own folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caseflow.functions.text import crlf_to_lf, explode_bag, with_term_bag
from caseflow.operators import chunking, features, retrieval
from caseflow.session import shared_dir
from caseflow.sources import store
from caseflow.sources.tables import KB_FILES, stream_table, table_path
from caseflow.streaming import snapshots

_CHANGES = "path string, before string, after string"
_CHUNKS = "path string, chunk_pos int, title string, text string, bag array<struct<term: string, n: bigint>>"
_TERMS = "term string, cf bigint, df bigint"


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest version of a path; tell its text before and after if that differs."""
    held = state.get if state.exists else None
    latest = held
    for rows in batches:
        for row in rows[["at", "file_version_id", "body"]].itertuples(index=False, name=None):
            if latest is None or row[:2] > latest[:2]:
                latest = row
    state.update(latest)
    before = held[2] if held else None
    if latest[2] != before:
        yield pd.DataFrame({"path": [key[0]], "before": [before], "after": [latest[2]]})


def _changes(files: DataFrame) -> DataFrame:
    """The documents whose text a batch of file versions changes; a deleted one has none after."""
    text = F.when(~F.col("is_deleted"), crlf_to_lf("body"))
    versions = files.select("path", F.unix_micros("updated_at").alias("at"), "file_version_id", text.alias("body"))
    return versions.groupBy("path").applyInPandasWithState(
        _follow, _CHANGES, "at long, file_version_id long, body string", "update", GroupStateTimeout.NoTimeout)


def _chunks(changes: DataFrame, text: str) -> DataFrame:
    docs = changes.where(F.col(text).isNotNull()).select("path", F.col(text).alias("text"))
    return with_term_bag(chunking.chunk_documents(docs, "# "), "text", "bag")


def _counts(chunks: DataFrame, sign: int) -> DataFrame:
    """What chunks add to (or, with -1, take from) the counts; the null term counts chunks."""
    terms = explode_bag(chunks).select("term", (sign * F.col("n")).alias("cf"), F.lit(sign).alias("df"))
    return terms.unionByName(chunks.select(F.lit(None).cast("string").alias("term"), F.lit(0).alias("cf"), F.lit(sign).alias("df")))


def process_batch(changes: DataFrame, batch_id: int, out_dir: str) -> None:
    """Log what a batch changed. The term counts come last: they mark the batch as complete."""
    spark = changes.sparkSession
    snapshots.write_version(changes, f"{out_dir}/changes", batch_id)
    changes = spark.read.schema(_CHANGES).parquet(snapshots.version_path(f"{out_dir}/changes", batch_id))
    snapshots.write_version(_chunks(changes, "after"), f"{out_dir}/chunks", batch_id)
    added = spark.read.schema(_CHUNKS).parquet(snapshots.version_path(f"{out_dir}/chunks", batch_id))
    counts = _counts(added, 1).unionByName(_counts(_chunks(changes, "before"), -1))
    counts = counts.groupBy("term").agg(F.sum("cf").alias("cf"), F.sum("df").cast("long").alias("df"))
    snapshots.write_version(counts.where("cf != 0 or df != 0"), f"{out_dir}/terms", batch_id)


def start(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = stream_table(spark, source_path, KB_FILES, max_files_per_trigger)
    writer = (_changes(stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_index(spark: SparkSession, out_dir: str, max_features: int = 2000) -> retrieval.KbIndex:
    """The index after the newest complete batch."""
    complete = snapshots.versions(spark, f"{out_dir}/terms")
    if not complete:
        raise RuntimeError("no batch processed yet")

    def log(name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, v long").parquet(f"{out_dir}/{name}").where(F.col("v") <= complete[-1])

    newest = log("changes", _CHANGES).groupBy("path").agg(F.max("v").alias("v"))
    chunks = log("chunks", _CHUNKS).join(newest, ["path", "v"]).drop("v")
    counts = log("terms", _TERMS).groupBy("term").agg(F.sum("cf").alias("cf"), F.sum("df").alias("df")).where("df > 0")
    n_chunks = counts.where("term is null").agg(F.sum("df")).first()[0] or 0
    vocabulary = features.top_terms(counts.where("term is not null"), n_chunks, max_features)
    return retrieval.KbIndex(chunks.drop("bag"), vocabulary, retrieval.chunk_vectors(chunks, vocabulary))


def incremental_kb_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index stream over the file versions, store the index, and return its chunks."""
    root = f"{shared_dir(spark)}/kb-stream-{uuid.uuid4().hex}"
    query = start(spark, table_path(data_dir, "kb_files"), f"{root}/out",
                  f"{root}/checkpoint")
    query.awaitTermination()
    store.save_index(current_index(spark, f"{root}/out"), f"{root}/index")
    return store.load_index(spark, f"{root}/index").chunks
