"""What jobs leave behind: the stored tables are whole, and later runs go on with them."""

import os

from caseflow.operators import cleaning
from caseflow.plans import labelled, training


def same(a, b):
    return sorted(map(repr, a.select(b.columns).collect())) == sorted(map(repr, b.collect()))


def test_clean_table_and_quarantine(spark, small_dir, tmp_path):
    clean = labelled.dedupe_labelled_queries(spark, small_dir, f"{tmp_path}/a")
    assert same(clean, labelled.clean_queries(spark, small_dir))
    assert same(spark.read.parquet(f"{tmp_path}/a/dedupe_report"), labelled.dedupe_report(spark, small_dir))
    assert same(spark.read.parquet(f"{tmp_path}/a/label_distribution"), cleaning.label_distribution(clean))
    outcomes = {r[0]: r[1] for r in labelled.validate_raw_queries(spark, small_dir, f"{tmp_path}/b").collect()}
    kept, rejected = (spark.read.parquet(f"{tmp_path}/b/{name}") for name in ("valid", "quarantine"))
    assert kept.count() == outcomes["valid"] and rejected.count() == sum(outcomes.values()) - outcomes["valid"] > 0
    assert kept.columns == labelled.raw_queries(spark, small_dir).columns and rejected.where("outcome = 'valid'").isEmpty()


def test_holdout_matrix_has_its_label_order(spark, small_dir, tmp_path):
    matrix = training.holdout_evaluate(spark, small_dir, str(tmp_path)).collect()
    labels = [r["label"] for r in spark.read.parquet(f"{tmp_path}/labels").orderBy("label_id").collect()]
    assert labels == sorted({r["actual"] for r in matrix}) and len(matrix) == len(labels) ** 2
