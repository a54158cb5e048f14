from pyspark.sql import functions as F

from caseflow.operators import chunking, retrieval


def _docs(spark, texts):
    return spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)],
                                 "path string, text string")


def test_sections_with_prose_before_the_first(spark):
    rows = chunking.chunk_sections(_docs(spark, ["intro\n## A\nx"])).collect()
    assert [(r.title, r.text) for r in rows] == [("Untitled", "intro"), ("A", "## A\nx")]


def test_policies_split_and_parent_prose_dropped(spark):
    rows = chunking.chunk_documents(
        _docs(spark, ["# T\n\n## P\nlead\n### Q\ny"]), "# ", ("P",)).collect()
    assert [(r.chunk_pos, r.title, r.text) for r in rows] == [(0, "Q", "### Q\ny")]


def test_title_lines_and_crlf_resolution(spark):
    files = spark.createDataFrame(
        [(1, "p", "2026-01-01 00:00:00", False, "# T\r\n## A \r\nx"),
         (2, "p", "2026-01-02 00:00:00", False, "# T\n## B\ny"),
         (3, "q", "2026-01-01 00:00:00", False, "# T\n## C\nz"),
         (4, "q", "2026-01-03 00:00:00", True, None)],
        "file_version_id long, path string, updated_at string, is_deleted boolean, body string"
    ).withColumn("updated_at", F.to_timestamp("updated_at"))
    docs = chunking.current_documents(files).collect()
    assert [(d.path, d.file_version_id) for d in docs] == [("p", 2)]


def test_sentences_and_best_pick(spark):
    df = spark.createDataFrame(
        [("zzz", "Red. Blue."), ("x", "### T\nOnly one."), ("one", "### T\nOne. Two.")],
        "q string, c string")
    plain = [r.s for r in df.select(retrieval.best_sentence("q", "c").alias("s")).collect()]
    assert plain == ["Red.", "### T\nOnly one.", "Two."]
    stripped = [r.s for r in df.select(
        retrieval.best_sentence("q", "c", strip_headings=True).alias("s")).collect()]
    assert stripped[2] == "One."


def test_snippet_truncation(spark):
    long400, long401 = "a" * 400, "b" * 401
    df = spark.createDataFrame([(long400,), (long401,), ("ab." + "c" * 400,)], "s string")
    out = [r.t for r in df.select(retrieval.truncate_snippet("s").alias("t")).collect()]
    assert out == [long400, "b" * 400 + ".", "ab."]
