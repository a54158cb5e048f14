"""The index stream against full rebuilds. All file versions are made up for the test."""

import os
import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from caseflow.operators import chunking, retrieval
from caseflow.plans import kb
from caseflow.sources.tables import KB_FILES
from caseflow.streaming import kb_stream

WORDS = "router bill refund plan roaming modem invoice outage".split()


def _versions(draw, n):
    rows = []
    for k in range(n):
        deleted = draw.random() < 0.2
        sections = [f"## {draw.choice(WORDS)}\n\n{' '.join(draw.choices(WORDS, k=8))}." for _ in range(draw.randint(0, 3))]
        body = None if deleted else "\r\n".join(["# Title", *sections]) if draw.random() < 0.3 else "\n".join(["# Title", *sections])
        # Few different times, so that the version id has to break ties.
        rows.append((k, f"kb/{draw.randint(0, 7)}.md", datetime(2026, 1, 1) + timedelta(days=draw.randint(0, 20)), deleted, body))
    return rows


def _table(df, *columns):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


def _same_as_rebuilt(spark, index, rows):
    chunks = chunking.chunk_documents(chunking.current_documents(spark.createDataFrame(rows, KB_FILES)), "# ")
    full = retrieval.build_index(chunks, 12)
    assert _table(index.chunks, "path", "chunk_pos", "title", "text") == _table(chunks, "path", "chunk_pos", "title", "text")
    assert _table(index.vocabulary, "term", "term_id", "cf", "df", "idf") == _table(full.vocabulary, "term", "term_id", "cf", "df", "idf")
    assert _table(index.weights, "path", "chunk_pos", "term", "weight") == _table(full.weights, "path", "chunk_pos", "term", "weight")


def test_index_equals_a_rebuild_after_restarts_and_repeated_batches(spark):
    root = tempfile.mkdtemp(prefix="caseflow-test-")
    inbox, out, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    draw = random.Random(5)
    rows = _versions(draw, 60)
    draw.shuffle(rows)  # old versions arrive late

    def run():
        kb_stream.start(spark, inbox, out, checkpoint, max_files_per_trigger=1).awaitTermination()

    for part in (rows[:30], rows[30:45]):
        spark.createDataFrame(part, KB_FILES).coalesce(1).write.mode("append").parquet(inbox)
        run()
    _same_as_rebuilt(spark, kb_stream.current_index(spark, out, 12), rows[:45])
    # The second batch stopped before it was noted as done, so it runs again.
    for name in ("1", ".1.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    spark.createDataFrame(rows[45:], KB_FILES).coalesce(1).write.mode("append").parquet(inbox)
    run()
    _same_as_rebuilt(spark, kb_stream.current_index(spark, out, 12), rows)


def test_only_changed_texts_are_cut_again(spark):
    root = tempfile.mkdtemp(prefix="caseflow-test-")
    day = datetime(2026, 1, 1)
    first = [(k, f"{k}.md", day, False, f"## S\n\nword{k} here.") for k in range(5)]
    second = [(10, "0.md", day + timedelta(1), False, first[0][4]), (11, "1.md", day - timedelta(1), False, "## Old"),
              (12, "2.md", day + timedelta(1), False, "## New"), (13, "3.md", day + timedelta(1), True, None), (14, "9.md", day, True, None)]
    for part in (first, second):
        spark.createDataFrame(part, KB_FILES).coalesce(1).write.mode("append").parquet(f"{root}/in")
        kb_stream.start(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    changed = spark.read.parquet(f"{root}/out/changes").where(F.col("v") == 1).select("path", "after").collect()
    assert sorted(map(tuple, changed)) == [("2.md", "## New"), ("3.md", None)]
    assert spark.read.parquet(f"{root}/out/chunks").where("v = 1").count() == 1


def test_a_table_of_several_files_is_indexed_whole(spark):
    root = tempfile.mkdtemp(prefix="caseflow-test-")
    files = spark.createDataFrame(_versions(random.Random(5), 40), KB_FILES)
    files.repartition(3).write.parquet(f"{root}/kb_files.parquet")
    columns = "path", "chunk_pos", "title", "text"
    assert _table(kb_stream.incremental_kb_index(spark, root), *columns) == _table(kb.kb_chunks(spark, root), *columns)
