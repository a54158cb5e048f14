import datetime
import os
import tempfile

from pyspark.sql import functions as F

from caseflow.operators.cleaning import dedupe_exact
from caseflow.sources import csv_io
from caseflow.sources.tables import RAW_QUERIES
from caseflow.streaming import dedupe_stream


def _scratch():
    return tempfile.mkdtemp(prefix="caseflow-test-")


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with the awkward values an export must survive.
    rows = [(1, datetime.datetime(2026, 1, 1, 1, 2, 3, 456789), "a", "", None, "x"),
            (2, None, None, None, "NA", " "),
            (3, datetime.datetime(2026, 1, 1), "b", ' a,"b"\r\nc\t ', "é", '"'),
            (4, None, "", "NA", "", "")]
    df = spark.createDataFrame(rows, RAW_QUERIES)
    path = os.path.join(_scratch(), "export")
    csv_io.write_messages(df, path)
    back = csv_io.read_messages(spark, path, RAW_QUERIES).orderBy("query_id").collect()
    assert [tuple(r) for r in back] == rows


def test_stream_dedupe_equals_batch_in_any_batches_and_restarts(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_queries.parquet"))
    root = _scratch()
    src = os.path.join(root, "src")
    # Split the export into files arriving in three groups, out of id order.
    parts = raw.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(6)))
    for p in range(6):
        parts.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(
            os.path.join(src, f"part={p}"))
    files = []
    for p in range(6):
        d = os.path.join(src, f"part={p}")
        files += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    for i, group in enumerate([files[:2], files[2:4], files[4:]]):
        for j, f in enumerate(group):
            os.link(f, os.path.join(inbox, f"{i}-{j}.parquet"))
        q = dedupe_stream.start(spark, inbox, out, ck, max_files_per_trigger=1)
        q.awaitTermination()
    streamed = dedupe_stream.clean_table(spark, out)
    batch = dedupe_exact(raw, "text", "query_id")
    assert sorted(map(tuple, streamed.collect()), key=repr) == \
        sorted(map(tuple, batch.collect()), key=repr)
    report = dedupe_stream.current_report(spark, out).first()
    assert report.rows_before == raw.count() and report.remaining == batch.count()


def test_a_table_of_several_files_is_streamed_whole(spark, small_dir):
    root = _scratch()
    raw = spark.read.parquet(f"{small_dir}/raw_queries.parquet")
    raw.repartition(3).write.parquet(f"{root}/raw_queries.parquet")
    streamed = dedupe_stream.stream_dedupe_queries(spark, root)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, dedupe_exact(raw, "text", "query_id").collect()), key=repr)
