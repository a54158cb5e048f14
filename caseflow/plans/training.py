"""Training and evaluation jobs for the intent (or sentiment) classifier."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import classify, cleaning, features, metrics
from caseflow.plans.kb import inbound
from caseflow.plans.labelled import clean_queries
from caseflow.session import fresh_dir
from caseflow.sources import store

MAX_FEATURES = 3000
#: The served model was trained on the labels before the first date; the second begins the test rows.
SERVED_UNTIL = datetime(2026, 4, 1, tzinfo=timezone.utc)
TESTED_FROM = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _rows(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    return classify.training_rows(clean_queries(spark, data_dir), target).cache()


def fit_model(spark: SparkSession, data_dir: str, target: str = "intent",
              max_features: int = MAX_FEATURES) -> classify.ClassifierModel:
    """The served model: vocabulary and classifier fitted on all clean rows."""
    rows = _rows(spark, data_dir, target)
    vocab = features.fit_vocabulary(rows, "query_id", "text", max_features).cache()
    return classify.train_classifier(rows, vocab, "text", "label")


def train_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and store the intent model; return its stored coefficients and intercepts (null term)."""
    out_dir = out_dir or fresh_dir(spark, "intent-model")
    store.save_classifier(fit_model(spark, data_dir, "intent"), out_dir)
    return store.load_classifier(spark, out_dir).coefficients


def predict_intent(spark: SparkSession, data_dir: str,
                   model: classify.ClassifierModel | None = None) -> DataFrame:
    model = model or fit_model(spark, data_dir, "intent")
    msgs = inbound(spark, data_dir).select("msg_id", "text")
    return classify.predict(model, msgs, "msg_id", "text", "intent")


def save_load_classifier(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Save the intent model as tables, reload it in a new session and predict inbound messages."""
    target = out_dir or fresh_dir(spark, "intent-model")
    store.save_classifier(fit_model(spark, data_dir, "intent"), target)
    later = spark.newSession()
    return predict_intent(later, data_dir, store.load_classifier(later, target))


def cross_val_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir, "intent")
    return classify.cross_val_predict(rows, None, "query_id", "text", "label", 5, 42,
                                      MAX_FEATURES)


def holdout_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the confusion matrix of a held-out fifth, and the order of its labels; return the matrix."""
    out_dir = out_dir or fresh_dir(spark, "intent-holdout")
    rows = _rows(spark, data_dir, "intent")
    vocab = features.fit_vocabulary(rows, "query_id", "text", MAX_FEATURES).cache()
    classify.holdout_confusion(rows, vocab, "query_id", "text", "label").write.mode("overwrite").parquet(f"{out_dir}/confusion")
    cleaning.encode_labels(rows, "label").write.mode("overwrite").parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/confusion")


def leakage_free_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir, "intent")
    preds = classify.cross_val_predict(rows, None, "query_id", "text", "label", 5, 42,
                                       MAX_FEATURES, refit_vocabulary=True)
    return metrics.classification_report(preds, "label", "predicted")


def run_training_job(spark: SparkSession, data_dir: str, target: str,
                     out_dir: str) -> DataFrame:
    """Train, evaluate and store a classifier for ``target``.

    Writes the final model (coefficients, vocabulary, labels), the holdout
    confusion matrix and the cross-validated report below ``out_dir``, and
    returns the report.
    """
    rows = _rows(spark, data_dir, target)
    vocab = features.fit_vocabulary(rows, "query_id", "text", MAX_FEATURES).cache()
    model = classify.train_classifier(rows, vocab, "text", "label")
    store.save_classifier(model, f"{out_dir}/model")
    confusion = classify.holdout_confusion(rows, vocab, "query_id", "text", "label")
    (confusion.join(F.broadcast(spark.read.parquet(f"{out_dir}/model/labels")
                                .withColumnRenamed("label", "actual")
                                .withColumnRenamed("label_id", "actual_id")), "actual")
     .write.mode("overwrite").parquet(f"{out_dir}/holdout_confusion"))
    preds = classify.cross_val_predict(rows, vocab, "query_id", "text", "label", 5, 42,
                                       MAX_FEATURES)
    metrics.classification_report(preds, "label", "predicted").write.mode(
        "overwrite").parquet(f"{out_dir}/cv_report")
    return spark.read.parquet(f"{out_dir}/cv_report")


def train_intent_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "intent-training")
    return run_training_job(spark, data_dir, "intent", out)


def train_sentiment_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "sentiment-training")
    return run_training_job(spark, data_dir, "sentiment", out)


def retrain_and_promote(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compare a model trained on newer labels with the served one, and serve the better.

    The served model knows the rows before ``SERVED_UNTIL``, the candidate those
    before ``TESTED_FROM``; both predict the rows from then on. The candidate is
    served if its macro F1 is higher. Returns one row per model.
    """
    root = store_dir or fresh_dir(spark, "intent-models")
    clean = clean_queries(spark, data_dir).cache()

    def rows(condition) -> DataFrame:
        return classify.training_rows(clean.where(condition), "intent").cache()

    def fit(train: DataFrame) -> str:
        vocab = features.fit_vocabulary(train, "query_id", "text", MAX_FEATURES).cache()
        return store.add_version(classify.train_classifier(train, vocab, "text", "label"), root)

    created, test = F.col("created_at"), rows(F.col("created_at") >= F.lit(TESTED_FROM))
    old_rows, new_rows = rows(created < F.lit(SERVED_UNTIL)), rows(created < F.lit(TESTED_FROM))
    store.serve(spark, root, fit(old_rows))
    candidate = fit(new_rows)
    scores = []
    for model in (store.load_served(spark, root), store.load_classifier(spark, f"{root}/versions/{candidate}")):
        tested = test.join(classify.predict(model, test, "query_id", "text", "predicted"), "query_id").cache()
        right = tested.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
        scores.append((right, metrics.macro_f1(tested, "label", "predicted").first()[0]))
    better = scores[1][1] is not None and scores[1][1] > scores[0][1]
    if better:
        store.serve(spark, root, candidate)
    n = test.count()
    return spark.createDataFrame(
        [("served", old_rows.count(), n, *scores[0], not better), ("candidate", new_rows.count(), n, *scores[1], better)],
        "model string, train_rows bigint, test_rows bigint, accuracy double, macro_f1 double, serves boolean")
