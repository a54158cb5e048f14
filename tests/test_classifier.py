import numpy as np

from caseflow.operators import classify, features

# Made-up labelled messages for the optimiser check.
TEXTS = [("refund my money please", "refund"), ("refund for the late order", "refund"),
         ("my bill is wrong", "billing"), ("why is my bill so high", "billing"),
         ("the app crashes", "technical"), ("app login fails again", "technical"),
         ("bill and refund both wrong", "billing"), ("", "technical")]


def _rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(texts)],
                                 "query_id long, text string, label string")


def _dense(spark, rows, vocab, n_terms):
    post = features.tfidf_weights(rows, "query_id", vocab).collect()
    X = np.zeros((rows.count(), n_terms))
    for r in post:
        X[r.query_id, r.term_id] = r.weight
    return X


def test_gradient_vanishes_at_the_fit(spark):
    rows = _rows(spark)
    vocab = features.fit_vocabulary(rows, "query_id", "text", 3000)
    model = classify.train_classifier(rows, vocab)
    terms = [r.term for r in vocab.orderBy("term_id").collect()]
    X = _dense(spark, rows, vocab, len(terms))
    labels = model.labels
    y = np.array([labels.index(lab) for _, lab in TEXTS])
    n, k = len(y), len(labels)
    w = (n / (k * np.bincount(y, minlength=k)))[y]
    coef = {(r.label, r.term): r.coef for r in model.coefficients.collect()}
    W = np.array([[coef[(lab, t)] for t in terms] for lab in labels])
    b = np.array([coef[(lab, None)] for lab in labels])
    Z = X @ W.T + b
    P = np.exp(Z - Z.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    P[np.arange(n), y] -= 1
    P *= w[:, None]
    assert np.abs(P.T @ X + W).max() < 1e-6
    assert np.abs(P.sum(axis=0)).max() < 1e-6
    assert abs(b.sum()) < 1e-9


def test_two_labels_and_distributed_solver_agree(spark):
    texts = [(t, "refund" if l == "refund" else "other") for t, l in TEXTS]
    rows = _rows(spark, texts)
    vocab = features.fit_vocabulary(rows, "query_id", "text", 3000)
    terms = [r.term for r in vocab.orderBy("term_id").collect()]
    idf = [r.idf for r in vocab.orderBy("term_id").collect()]
    W1, b1 = classify.fit_logistic(rows, ["other", "refund"], terms, idf)
    W2, b2 = classify.fit_logistic(rows, ["other", "refund"], terms, idf, max_local_nnz=0)
    assert W1.shape == (1, len(terms))
    assert np.abs(W1 - W2).max() < 1e-9 and np.abs(b1 - b2).max() < 1e-9


def test_prediction_without_known_terms_uses_intercepts(spark):
    rows = _rows(spark)
    vocab = features.fit_vocabulary(rows, "query_id", "text", 3000)
    model = classify.train_classifier(rows, vocab)
    msgs = spark.createDataFrame([(100, "zzzz qqqq"), (101, "refund my money")],
                                 "msg_id long, text string")
    out = {r.msg_id: r.intent for r in
           classify.predict(model, msgs, "msg_id", "text", "intent").collect()}
    assert set(out) == {100, 101} and out[101] == "refund"


def test_class_weights_example(spark):
    rows = spark.createDataFrame(
        [(lab,) for lab, n in [("billing", 176), ("a", 48), ("b", 48), ("c", 48), ("d", 48)]
         for _ in range(n)], "label string")
    w = {r.label: r.weight for r in classify.class_weights(rows).collect()}
    assert abs(w["billing"] - 0.418182) < 1e-6 and abs(w["a"] - 1.533333) < 1e-6
