import math

from pyspark.sql import functions as F

from caseflow.operators.sentiment import confidence_label, sentiment_label, sentiment_scores

# A made-up lexicon for the rule tests.
LEXICON = [("good", "valence", 2.0), ("bad", "valence", -2.0), ("very", "degree", 0.293),
           ("not", "negator", -0.74), ("but", "contrast", 1.5)]


def _score(spark, texts):
    lex = spark.createDataFrame(LEXICON, "term string, kind string, value double")
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r.id: r.compound for r in sentiment_scores(df, "id", lex).collect()}


def _compound(s):
    return round(s / math.sqrt(s * s + 15), 4)


def test_single_word_and_negation(spark):
    got = _score(spark, ["good", "not good", "nothing here", None, "!!!"])
    assert got[0] == 0.4588
    assert got[1] == -0.3570
    assert got[2] == 0.0 and got[3] == 0.0 and got[4] == 0.0


def test_degree_caps_contrast_and_punctuation(spark):
    got = _score(spark, ["very good", "GOOD day", "good but bad", "good!!", "good??"])
    assert got[0] == _compound(2.293)
    assert got[1] == _compound(2.733)
    assert got[2] == _compound(2 * 0.5 - 2 * 1.5)
    assert got[3] == _compound(2 + 2 * 0.292)
    assert got[4] == _compound(2 + 2 * 0.18)


def test_thresholds(spark):
    df = spark.createDataFrame([(-0.3,), (-0.2999,), (0.2999,), (0.3,)], "c double")
    assert [r.s for r in df.select(sentiment_label("c").alias("s")).collect()] == [
        "angry", "neutral", "neutral", "happy"]


def test_confidence_mapping(spark):
    df = spark.createDataFrame([("POSITIVE", 0.65), ("POSITIVE", 0.6499), ("NEUTRAL", 0.9),
                                ("NEGATIVE", None)], "label string, score double")
    out = [r.s for r in df.select(confidence_label("label", "score").alias("s")).collect()]
    assert out == ["happy", "neutral", "angry", None]
    assert df.select(F.lit(1)).count() == 4
