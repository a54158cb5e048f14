"""Values that once came back changed. All texts and vectors are made up for the tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import utc_day
from caseflow.sources.csv_io import read_messages, write_messages


def test_texts_like_the_null_marker_survive_csv(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\", None, "", "a\\N", "\\\"quoted\", \\\n"]
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("text", T.StringType())])
    write_messages(spark.createDataFrame(list(enumerate(texts)), schema), str(tmp_path / "out"))
    assert {r["k"]: r["text"] for r in read_messages(spark, str(tmp_path / "out"), schema).collect()} == dict(enumerate(texts))


def test_days_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        late = spark.range(1).select(utc_day(F.timestamp_micros(F.lit(1_767_225_600_000_000))).alias("day"))
        assert late.first()["day"] == date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
