import math

from caseflow.operators import features


def test_idf_and_unit_weights(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa cc")], "id long, text string")
    vocab = features.fit_vocabulary(df, "id", "text", 3000)
    idf = {r.term: r.idf for r in vocab.collect()}
    assert abs(idf["aa"] - 1.0) < 1e-9
    for t in ("bb", "cc", "aa bb", "aa cc"):
        assert abs(idf[t] - 1.405465) < 1e-6
    w = {(r.id, r.term): r.weight for r in features.tfidf_weights(df, "id", vocab).collect()}
    assert abs(w[(1, "aa")] - 0.449436) < 1e-6
    assert abs(w[(1, "bb")] - 0.631667) < 1e-6
    assert abs(w[(1, "aa bb")] - 0.631667) < 1e-6
    for i in (1, 2):
        assert abs(sum(v * v for (k, _), v in w.items() if k == i) - 1.0) < 1e-12


def test_vocabulary_cut_breaks_ties_by_term(spark):
    df = spark.createDataFrame([(1, "zz yy xx"), (2, "zz")], "id long, text string")
    vocab = features.fit_vocabulary(df, "id", "text", 2).collect()
    assert [r.term for r in vocab] == ["xx", "zz"]
    assert [r.term_id for r in vocab] == [0, 1]


def test_approximate_vocabulary_is_exact_when_small(spark):
    df = spark.createDataFrame([(1, "aa bb aa"), (2, "aa cc")], "id long, text string")
    approx = {r.term: r.cf_estimate for r in
              features.approx_vocabulary(df, "id", "text", 3000, 0.001).collect()}
    assert approx == {"aa": 3, "bb": 1, "cc": 1, "aa bb": 1, "bb aa": 1, "aa cc": 1}


def _pairs(spark, actual, predicted):
    return spark.createDataFrame(list(zip(actual, predicted)), "a string, p string")
