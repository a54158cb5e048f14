from caseflow.operators import cleaning


def _raw(spark, rows):
    return spark.createDataFrame(rows, "query_id long, text string, intent string")


def test_keep_first_row_per_exact_text(spark):
    raw = _raw(spark, [(1, "a", "x"), (2, "a", "y"), (3, "A", "x"), (4, "a ", "x")])
    out = {r.query_id: r.intent for r in cleaning.dedupe_exact(raw, "text", "query_id").collect()}
    assert out == {1: "x", 3: "x", 4: "x"}


def test_dedupe_is_idempotent_and_nulls_form_one_group(spark):
    raw = _raw(spark, [(5, None, "x"), (2, None, "y"), (3, "b", "x"), (3, "b", "x")])
    once = cleaning.dedupe_exact(raw, "text", "query_id")
    twice = cleaning.dedupe_exact(once, "text", "query_id")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert {r.query_id for r in once.collect()} == {2, 3}


def test_dedupe_report_counts_and_empty_input(spark):
    raw = _raw(spark, [(1, "a", "x"), (2, "a", "y"), (3, "A", "x"), (4, "a ", "x")])
    r = cleaning.dedupe_report(raw).first()
    assert (r.rows_before, r.dropped, r.remaining) == (4, 1, 3)
    assert abs(r.dropped_share - 0.25) < 1e-12
    empty = cleaning.dedupe_report(raw.where("false")).first()
    assert empty.rows_before == 0 and empty.dropped_share is None


def test_drop_blank_keeps_rows_unchanged(spark):
    df = spark.createDataFrame([("",), (" \t\n",), (None,), (" a ",)], "text string")
    assert [r.text for r in cleaning.drop_blank(df).collect()] == [" a "]


def test_validation_lists_every_outcome(spark):
    df = spark.createDataFrame(
        [(1, None, "b", "n"), (2, " ", "b", "n"), (3, "t", None, "n"), (4, "t", "b", None),
         (5, "t", "b", "n"), (5, "t", "b", "n")],
        "query_id long, text string, intent string, sentiment string")
    out = {r.outcome: r.rows for r in
           cleaning.outcome_counts(cleaning.with_row_outcome(df)).collect()}
    assert out == {"null_text": 1, "blank_text": 1, "null_intent": 1,
                   "null_sentiment": 1, "valid": 2}


def test_encode_labels_sorted_and_normalised(spark):
    df = spark.createDataFrame([(" Refund ",), ("billing",), (None,), ("",), ("refund",)],
                               "intent string")
    out = {r.label: r.label_id for r in cleaning.encode_labels(df, "intent").collect()}
    assert out == {"billing": 0, "refund": 1}
