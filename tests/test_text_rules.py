from pyspark.sql import functions as F

from caseflow.functions.text import (explode_bag, fold_text, has_visible_char,
                                     normalized_label, strip_ws, with_term_bag)


def test_terms_of_example_message(spark):
    df = spark.createDataFrame([(1, "I can't use 5G")], "id long, text string")
    rows = explode_bag(with_term_bag(df, "text"), "id").collect()
    assert {(r.term, r.n) for r in rows} == {
        ("can", 1), ("use", 1), ("5g", 1), ("can use", 1), ("use 5g", 1)}


def test_terms_keep_accents_count_repeats_and_skip_empty(spark):
    df = spark.createDataFrame(
        [(1, "aa bb aa Élan"), (2, None), (3, "a b"), (4, "")], "id long, text string")
    rows = explode_bag(with_term_bag(df, "text"), "id").collect()
    got = {(r.id, r.term, r.n) for r in rows}
    assert got == {(1, "aa", 2), (1, "bb", 1), (1, "élan", 1), (1, "aa bb", 1),
                   (1, "bb aa", 1), (1, "aa élan", 1)}


def test_blank_checks_and_strip(spark):
    df = spark.createDataFrame(
        [("",), (" \t\n",), (None,), (" a ",), (" ",)], "t string")
    out = df.select(has_visible_char("t").alias("v"), strip_ws("t").alias("s")).collect()
    assert [r.v for r in out] == [False, False, None, True, False]
    assert out[3].s == "a"


def test_fold_and_label_normalisation(spark):
    df = spark.createDataFrame([(" Héllo,  World!! ", " Billing ")], "t string, l string")
    r = df.select(fold_text("t").alias("f"), normalized_label("l").alias("l")).first()
    assert r.f == "héllo world"
    assert r.l == "billing"
