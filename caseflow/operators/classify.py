"""Weighted, L2-regularised logistic regression on TF-IDF features.

The objective is ``0.5 * |W|^2 + sum_i w_i * logloss_i`` with balanced class
weights ``w = N / (K * n_class)`` and unpenalised intercepts: one softmax for
three or more classes, one logistic model for the second label with two.
It is solved by Newton-CG (``operators.logistic``): with a bounded training
set on the driver, otherwise with one distributed Spark pass per loss,
gradient or Hessian-vector product. The vocabulary and the coefficient
table are bounded by ``max_features`` times the number of labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import normalized_label
from caseflow.operators import logistic
from caseflow.operators.blocks import pack
from caseflow.operators.features import fit_vocabulary, tfidf_weights, weighted_rows
from caseflow.operators.sampling import stratified_folds, stratified_split

MAX_LABELS = 10_000
#: Training rows of a block, so few that its sums stay in a core's cache.
BLOCK_ROWS = 4096


@dataclass
class ClassifierModel:
    """A trained text classifier: sorted labels, vocabulary and coefficients.

    ``coefficients`` has one row per (label, term) with ``coef`` and one row per
    label with a null term holding the intercept; with two labels only the
    second label has rows.
    """

    labels: list
    vocabulary: DataFrame
    coefficients: DataFrame


def training_rows(clean: DataFrame, target: str = "intent",
                  id_col: str = "query_id", text: str = "text") -> DataFrame:
    """Rows with a usable label: ``target`` trimmed and lower-cased, non-empty."""
    return (clean.select(id_col, text, normalized_label(target).alias("label"))
            .where(F.col("label").isNotNull()))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weight per class: ``N / (K * n)``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(F.lit(1))
    return counts.select(
        label, F.col("n").cast("long"),
        (F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n")))
        .cast("double").alias("weight"))


def _vocab_arrays(vocabulary: DataFrame):
    rows = vocabulary.select("term", "term_id", "idf").orderBy("term_id").collect()
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows]


def _checked_labels(df: DataFrame, label: str) -> list:
    labels = [r[0] for r in df.select(label).distinct().orderBy(label)
              .limit(MAX_LABELS + 1).collect()]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} labels")
    if len(labels) < 2:
        raise ValueError("a classifier needs at least two labels")
    return labels


def _packed_rows(rows) -> dict:
    """Training rows of an Arrow table, with their vectors as ``postings``, as the bytes of a CSR block."""
    postings = rows["postings"].combine_chunks()
    terms, weights = postings.flatten().flatten()
    indptr = np.concatenate([[0], np.cumsum(postings.value_lengths().to_numpy(zero_copy_only=False))])
    return {"nnz": len(terms), "indptr": indptr.astype(np.int32).tobytes(), "indices": terms.to_numpy().astype(np.int32).tobytes(),
            "data": weights.to_numpy().astype(float).tobytes(), "y": rows["__y"].to_numpy().astype(np.int32).tobytes(),
            "w": rows["__w"].to_numpy().astype(float).tobytes()}


def _unpacked(batches):
    """The CSR blocks of Arrow batches made by ``_packed_rows``."""
    kinds = {"indptr": np.int32, "indices": np.int32, "data": float, "y": np.int32, "w": float}
    for batch in batches:
        for i in range(batch.num_rows):
            yield logistic.Block(*(np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in kinds.items()))


def training_blocks(train: DataFrame, labels: list, terms: list, idf: list, text: str = "text", label: str = "label") -> DataFrame:
    """The training set as CSR blocks of unit TF-IDF rows, with the number of their non-zeros as ``nnz``.

    The blocks are dealt out evenly, one partition for each core.
    """
    import pyarrow as pa

    lab = train.sparkSession.createDataFrame([(x, i) for i, x in enumerate(labels)], f"{label} string, __y int")
    # K rows each: one per label.
    weights = class_weights(train, label).join(F.broadcast(lab), label).select("__y", F.col("weight").alias("__w"))
    known = pa.table({"term": pa.array(terms, pa.string()), "term_id": pa.array(range(len(terms)), pa.int32()), "idf": pa.array(idf, pa.float64())})
    vectors = weighted_rows(train.join(F.broadcast(lab), label).select("__y", text), "__y", known, text)
    blocks = pack(vectors.join(F.broadcast(weights), "__y"), BLOCK_ROWS, _packed_rows,
                  "nnz long, indptr binary, indices binary, data binary, y binary, w binary")
    return blocks.repartition(train.sparkSession.sparkContext.defaultParallelism)


def _distributed_summer(blocks: DataFrame, n_classes: int):
    """Sums of block results, one Spark pass each, over the cached blocks."""
    def summer(kind, W, b, U=None, ub=None):
        def per_partition(batches):
            import pyarrow as pa

            total = np.zeros((kind == "grad") + W.size + b.size)
            for block in _unpacked(batches):
                sums = logistic.block_loss_grad(block, W, b, n_classes) if kind == "grad" else logistic.block_hess_vec(block, W, b, U, ub, n_classes)
                total += np.concatenate([np.ravel(x) for x in sums])
            yield pa.RecordBatch.from_pylist([{"sums": total.tobytes()}])

        parts = blocks.mapInArrow(per_partition, "sums binary").toArrow()["sums"]
        total = sum(np.frombuffer(part.as_buffer()) for part in parts)
        loss, total = (total[:1], total[1:]) if kind == "grad" else ([], total)
        return *map(float, loss), total[:W.size].reshape(W.shape), total[W.size:]

    return summer


def fit_logistic(train: DataFrame, labels: list, terms: list, idf: list,
                 text: str = "text", label: str = "label",
                 max_local_nnz: int = logistic.MAX_LOCAL_NNZ):
    """Fit the balanced L2 logistic regression; returns ``(W, b)``.

    ``W`` has one row per label (only the second label with two labels).
    """
    blocks = training_blocks(train, labels, terms, idf, text, label).cache()
    size = blocks.agg(F.coalesce(F.sum("nnz"), F.lit(0)).alias("nnz"), F.coalesce(F.sum(F.length("y") / 4), F.lit(0)).alias("rows")).first()
    n_classes = len(labels)
    if size["nnz"] <= max_local_nnz:
        sample = list(_unpacked(blocks.toArrow().to_batches()))
        summer = logistic.local_summer(sample, n_classes)
    else:
        sample = list(_unpacked(blocks.limit(logistic.SAMPLE_ROWS // BLOCK_ROWS).toArrow().to_batches()))
        summer = _distributed_summer(blocks, n_classes)
    nearly_inverse = logistic.Preconditioner(sample, size["rows"], n_classes, len(terms))
    W, b = logistic.NewtonCG(summer, n_classes, len(terms), nearly_inverse=nearly_inverse).solve()
    blocks.unpersist()
    return W, b


def coefficient_table(spark, W, b, labels: list, vocab_terms: list) -> DataFrame:
    """Coefficients and intercepts of a fitted model as rows (model-sized)."""
    scored = labels[1:] if len(labels) == 2 else labels
    rows = []
    for k, lab in enumerate(scored):
        rows += [(lab, t, float(c)) for t, c in zip(vocab_terms, W[k])]
        rows.append((lab, None, float(b[k])))
    return spark.createDataFrame(rows, "label string, term string, coef double")


def train_classifier(train: DataFrame, vocabulary: DataFrame, text: str = "text",
                     label: str = "label",
                     max_local_nnz: int = logistic.MAX_LOCAL_NNZ) -> ClassifierModel:
    """Fit on all rows of ``train`` under ``vocabulary``."""
    terms, idf = _vocab_arrays(vocabulary)
    labels = _checked_labels(train, label)
    W, b = fit_logistic(train, labels, terms, idf, text, label, max_local_nnz)
    coefs = coefficient_table(train.sparkSession, W, b, labels, terms)
    return ClassifierModel(labels, vocabulary, coefs)


def _scored(model: ClassifierModel, df: DataFrame, id_col: str, text: str) -> tuple[DataFrame, list[Column]]:
    """Rows with the columns that give their score for each label, in the order of the labels.

    Score per label: intercept plus the sum of TF-IDF weight times
    coefficient; a row without a known term keeps the intercepts. With two
    labels the first one's score is 0.
    """
    labels = model.labels
    scored_labels = labels[1:] if len(labels) == 2 else labels
    coef = model.coefficients
    per_term = (coef.where(F.col("term").isNotNull())
                .groupBy("term")
                .agg(F.map_from_entries(F.collect_list(F.struct("label", "coef")))
                     .alias("__cm")))
    # One row per vocabulary term: bounded by max_features.
    per_term = per_term.select("term", F.array(*[
        F.coalesce(F.col("__cm")[F.lit(lab)], F.lit(0.0)) for lab in scored_labels])
        .alias("__c"))
    icpt = {r["label"]: r["coef"] for r in
            coef.where(F.col("term").isNull()).collect()}
    posts = tfidf_weights(df.select(id_col, text), id_col, model.vocabulary, text)
    contrib = posts.join(F.broadcast(per_term), "term").select(
        id_col, *[(F.col("weight") * F.col("__c")[j]).alias(f"__s{j}")
                  for j in range(len(scored_labels))])
    sums = contrib.groupBy(id_col).agg(
        *[F.sum(f"__s{j}").alias(f"__s{j}") for j in range(len(scored_labels))])
    scores = [F.coalesce(F.col(f"__s{j}"), F.lit(0.0)) + F.lit(icpt.get(lab, 0.0))
              for j, lab in enumerate(scored_labels)]
    return df.select(id_col).join(sums, id_col, "left"), [F.lit(0.0)] * (len(labels) == 2) + scores


def predict(model: ClassifierModel, df: DataFrame, id_col: str,
            text: str = "text", out: str = "predicted") -> DataFrame:
    """Most likely label per row; the best score wins, ties going to the label first in ascending order."""
    rows, scores = _scored(model, df, id_col, text)
    best = F.greatest(*scores)
    pick = F.lit(None).cast("string")
    for lab, score in reversed(list(zip(model.labels, scores))):
        pick = F.when(score == best, F.lit(lab)).otherwise(pick)
    return rows.select(id_col, pick.alias(out))


def predict_probabilities(model: ClassifierModel, df: DataFrame, id_col: str,
                          text: str = "text", out: str = "predicted") -> DataFrame:
    """All labels of a row with their probability ``p``, likeliest first: an array of (label, p)."""
    rows, scores = _scored(model, df, id_col, text)
    # The best score is taken off first, so that no exponential overflows.
    rows = rows.select(id_col, F.array(*scores).alias("__s"), F.greatest(*scores).alias("__best"))
    rows = rows.withColumn("__e", F.transform("__s", lambda s: F.exp(s - F.col("__best"))))
    rows = rows.withColumn("__sum", F.aggregate("__e", F.lit(0.0), lambda a, e: a + e))
    labelled = F.zip_with("__e", F.array(*map(F.lit, model.labels)), lambda e, label: F.struct((-e).alias("order"), label.alias("label")))
    ranked = F.transform(F.array_sort(labelled), lambda x: F.struct(
        x["label"].alias("label"), (-x["order"] / F.col("__sum")).alias("p")))
    return rows.select(id_col, ranked.alias(out))


def cross_val_predict(rows: DataFrame, vocabulary: DataFrame | None,
                      id_col: str = "query_id", text: str = "text",
                      label: str = "label", k: int = 5, seed: int = 42,
                      max_features: int = 3000,
                      refit_vocabulary: bool = False,
                      apply: Callable[..., DataFrame] = predict) -> DataFrame:
    """One out-of-fold prediction per row: ``(id, label, fold, predicted)``.

    ``apply`` is what the fold's model does: ``predict`` or ``predict_probabilities``.

    By default one vocabulary fitted on all rows is shared by every fold;
    with ``refit_vocabulary`` each fold fits vocabulary, IDF and class weights
    on its training rows only.
    """
    folded = stratified_folds(rows, label, id_col, k, seed).select(
        id_col, text, label, "fold").cache()
    n_folds = folded.select(F.max("fold")).collect()[0][0] + 1
    if not refit_vocabulary and vocabulary is None:
        vocabulary = fit_vocabulary(rows, id_col, text, max_features).cache()
    parts = []
    for f in range(n_folds):
        train = folded.where(F.col("fold") != f)
        test = folded.where(F.col("fold") == f)
        vocab_f = (fit_vocabulary(train.select(id_col, text), id_col, text,
                                  max_features).cache()
                   if refit_vocabulary else vocabulary)
        model = train_classifier(train, vocab_f, text, label)
        pred = apply(model, test.select(id_col, text), id_col, text, "predicted")
        parts.append(test.select(id_col, label, "fold").join(pred, id_col).cache())
        parts[-1].count()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holdout_confusion(rows: DataFrame, vocabulary: DataFrame,
                      id_col: str = "query_id", text: str = "text",
                      label: str = "label", test_size: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """Confusion matrix of a model fitted on a stratified train split."""
    from caseflow.operators.metrics import confusion_matrix

    split = stratified_split(rows, label, id_col, test_size, seed).select(
        id_col, text, label, "is_test").cache()
    model = train_classifier(split.where(~F.col("is_test")), vocabulary, text, label)
    test = split.where(F.col("is_test"))
    pred = test.select(id_col, label).join(
        predict(model, test.select(id_col, text), id_col, text, "predicted"), id_col)
    all_labels = rows.select(label).distinct()
    return confusion_matrix(pred, label, "predicted", all_labels)
