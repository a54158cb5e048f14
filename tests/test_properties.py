from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseflow.operators import cleaning, features

# Made-up short texts drawn from a small alphabet so that duplicates, case
# twins and one-character tokens are frequent.
texts = st.lists(st.tuples(st.integers(0, 50),
                           st.one_of(st.none(), st.text("aAb c.", max_size=6))),
                 min_size=1, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(rows=texts)
def test_dedupe_ignores_partitioning_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "query_id long, text string")
    one = cleaning.dedupe_exact(df.repartition(1), "text", "query_id")
    many = cleaning.dedupe_exact(df.repartition(5), "text", "query_id")
    assert _rows(one) == _rows(many)
    assert _rows(cleaning.dedupe_exact(one, "text", "query_id")) == _rows(one)
    assert len(_rows(one)) == len({t for _, t in rows})


@SETTINGS
@given(rows=texts)
def test_tfidf_rows_have_unit_length(spark, rows):
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)],
                               "id long, text string")
    vocab = features.fit_vocabulary(df, "id", "text", 5)
    sums = {}
    for r in features.tfidf_weights(df, "id", vocab).collect():
        sums[r.id] = sums.get(r.id, 0.0) + r.weight * r.weight
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())
