"""Sentiment jobs: lexicon scores and labels, model-score mapping, and the
agreement reports between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import metrics
from caseflow.operators.sentiment import (confidence_label as _confidence,
                                          sentiment_label as _label,
                                          sentiment_scores)
from caseflow.plans.kb import inbound
from caseflow.plans.labelled import clean_queries
from caseflow.sources.tables import read_table

SMALL_MODEL = "sent-small-v1"
THREE_CLASS_MODEL = "sent-three-v2"
LABELS = ["angry", "happy", "neutral"]


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = inbound(spark, data_dir).select("msg_id", "text")
    return sentiment_scores(msgs, "msg_id", _lexicon(spark, data_dir), "text")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_score(spark, data_dir).withColumn(
        "sentiment", _label("compound"))


def confidence_label(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores")
    return scores.select("msg_id", "model_version",
                         _confidence("label", "score", 0.65).alias("sentiment"))


def _lexicon_labelled_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_queries(spark, data_dir).where(F.col("sentiment").isNotNull())
    scores = sentiment_scores(clean.select("query_id", "text"), "query_id",
                              _lexicon(spark, data_dir), "text")
    return clean.select("query_id", "text", "sentiment").join(scores, "query_id") \
        .withColumn("lexicon_sentiment", _label("compound"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.label_agreement(_lexicon_labelled_queries(spark, data_dir),
                                   "sentiment", "lexicon_sentiment")


def lexicon_sentiment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_lexicon_labelled_queries(spark, data_dir),
                                         "sentiment", "lexicon_sentiment")


def preview_labels(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean queries with given and lexicon sentiment."""
    first = clean_queries(spark, data_dir).orderBy("query_id").limit(n)
    scores = sentiment_scores(first.select("query_id", "text"), "query_id",
                              _lexicon(spark, data_dir), "text")
    return first.join(scores, "query_id").select(
        "query_id", "text", "sentiment",
        _label("compound").alias("lexicon_sentiment"))


def _model_vs_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound messages with a small-model score, both labels attached."""
    scores = (read_table(spark, data_dir, "model_scores")
              .where((F.col("model_version") == SMALL_MODEL) & F.col("score").isNotNull())
              .dropDuplicates(["msg_id"])
              .select("msg_id", _confidence("label", "score", 0.65).alias("predicted")))
    msgs = inbound(spark, data_dir).select("msg_id", "text")
    lex = sentiment_scores(msgs, "msg_id", _lexicon(spark, data_dir), "text")
    return (msgs.join(scores, "msg_id").join(lex, "msg_id")
            .withColumn("actual", _label("compound")))


def pretrained_sentiment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _model_vs_lexicon(spark, data_dir)
    return both.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum((F.col("actual") == F.col("predicted")).cast("long")),
                   F.lit(0)).alias("agreed")).withColumn(
        "agreement", F.try_divide(F.col("agreed").cast("double"), F.col("messages")))


def pretrained_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` messages by msg_id with text and both labels."""
    return (_model_vs_lexicon(spark, data_dir).orderBy("msg_id").limit(n)
            .select("msg_id", "text", F.col("predicted").alias("model_sentiment"),
                    F.col("actual").alias("lexicon_sentiment")))


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.macro_f1(_model_vs_lexicon(spark, data_dir), "actual", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_model_vs_lexicon(spark, data_dir),
                                         "actual", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_model_vs_lexicon(spark, data_dir), "actual",
                                    "predicted", LABELS)


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = (read_table(spark, data_dir, "model_scores")
              .where(F.col("score").isNotNull())
              .select("msg_id", "model_version",
                      _confidence("label", "score", 0.65).alias("s")))
    v1 = scores.where(F.col("model_version") == SMALL_MODEL).dropDuplicates(
        ["msg_id"]).select("msg_id", F.col("s").alias("v1_sentiment"))
    v2 = scores.where(F.col("model_version") == THREE_CLASS_MODEL).dropDuplicates(
        ["msg_id"]).select("msg_id", F.col("s").alias("v2_sentiment"))
    return v1.join(v2, "msg_id").groupBy("v1_sentiment", "v2_sentiment").agg(
        F.count(F.lit(1)).alias("n"))


# Check SQL (DuckDB dialect) of the model-score mappings.
_CONFIDENCE = """CASE WHEN score IS NULL THEN NULL WHEN score < 0.65 THEN 'neutral'
     WHEN label = 'POSITIVE' THEN 'happy' ELSE 'angry' END"""

CONFIDENCE_LABEL_SQL = ("SELECT msg_id, model_version, " + _CONFIDENCE
                        + " AS sentiment FROM model_scores")

MODEL_VERSION_COMPARISON_SQL = """
WITH m AS (SELECT msg_id, model_version, """ + _CONFIDENCE + """ AS s
           FROM model_scores WHERE score IS NOT NULL)
SELECT a.s AS v1_sentiment, b.s AS v2_sentiment, count(*)::BIGINT AS n
FROM (SELECT DISTINCT msg_id, s FROM m WHERE model_version = 'sent-small-v1') a
JOIN (SELECT DISTINCT msg_id, s FROM m WHERE model_version = 'sent-three-v2') b
  USING (msg_id)
GROUP BY a.s, b.s
"""
