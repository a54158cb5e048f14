import math

import pytest
from pyspark.sql import functions as F

from caseflow.functions.text import with_term_bag
from caseflow.operators import retrieval, search
from caseflow.plans import kb


def _index(spark, texts):
    chunks = spark.createDataFrame(
        [(f"p{i:02d}", 0, f"T{i}", t) for i, t in enumerate(texts)],
        "path string, chunk_pos int, title string, text string")
    return retrieval.build_index(chunks, 2000)


def _rows(df):
    return sorted((r["msg_id"], r["rank"], r["path"], r["chunk_pos"], r["score"])
                  for r in df.collect())


def _all_pairs(msgs, index, k):
    """Every message against every chunk, in plain Python."""
    idf = {r["term"]: r["idf"] for r in index.vocabulary.collect()}
    vectors = {(r["path"], r["chunk_pos"]): {} for r in index.chunks.collect()}
    for r in index.weights.collect():
        vectors[r["path"], r["chunk_pos"]][r["term"]] = r["weight"]
    out = []
    for m in with_term_bag(msgs, "text").collect():
        own = {t: n * idf[t] for t, n in m["bag"] if t in idf}
        norm = math.sqrt(sum(w * w for w in own.values())) or 1.0
        scores = [(-round(sum(w * v.get(t, 0.0) for t, w in own.items()) / norm, 9), *place) for place, v in vectors.items()]
        out += [(m["msg_id"], rank, path, pos, -score)
                for rank, (score, path, pos) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, depth", [(512, 6), (7, 6), (7, 40)])
def test_search_finds_what_all_pairs_give(spark, small_dir, monkeypatch, block, depth):
    monkeypatch.setattr(search, "BLOCK_CHUNKS", block)
    monkeypatch.setattr(search, "TASK_MESSAGES", 20)
    index = kb.kb_index(spark, small_dir)
    msgs = kb.inbound(spark, small_dir).select("msg_id", "text")
    got, wanted = _rows(retrieval.search_text(msgs, index, depth)), _all_pairs(msgs, index, depth)
    assert [row[:4] for row in got] == [row[:4] for row in wanted]
    assert all(abs(a[4] - b[4]) < 2e-9 for a, b in zip(got, wanted))


def test_no_shared_term_gets_lowest_chunks_at_zero(spark):
    index = _index(spark, ["alpha beta", "gamma delta", "epsilon zeta"])
    msgs = spark.createDataFrame([(1, "qqq www"), (2, "gamma"), (3, None), (4, "gamma")], "msg_id long, text string")
    hits = _rows(retrieval.search_text(msgs, index, 2))
    assert [h[:3] for h in hits] == [(1, 1, "p00"), (1, 2, "p01"), (2, 1, "p01"), (2, 2, "p00"),
                                     (3, 1, "p00"), (3, 2, "p01"), (4, 1, "p01"), (4, 2, "p00")]
    assert [h[4] > 0 for h in hits] == [False, False, True, False, False, False, True, False]


def test_blocks_out_of_reach_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHUNKS", 4)
    index = _index(spark, [f"alpha word{i % 20} word{i % 20}" for i in range(200)])
    msgs = spark.createDataFrame([(i, [(5, 1.0)]) for i in range(3)], "__id long, postings array<struct<term_id: int, weight: double>>")
    blocks = search.chunk_blocks(index.chunks, index.weights)
    _, more = search.search_rounds(msgs, blocks, 1)
    assert more.groupBy("__id").count().where(F.col("count") > blocks.select("block").distinct().count() / 3).isEmpty()


def test_boost_reranks_only_candidates(spark):
    hits = spark.createDataFrame(
        [(1, 1, "a", 0, "A", 0.50, "x"), (1, 2, "b", 0, "B", 0.48, "x")],
        "msg_id long, rank int, path string, chunk_pos int, title string, score double, "
        "intent string")
    rules = spark.createDataFrame([("x", "B"), ("x", "B"), ("Refund", "A")],
                                  "intent string, title string")
    out = {r.title: r.boosted_score for r in retrieval.boost_by_intent(hits, rules).collect()}
    assert abs(out["B"] - 0.51) < 1e-12 and out["A"] == 0.50


def test_candidate_depth(spark):
    depth = spark.createDataFrame([(k,) for k in range(1, 6)], "k int").select(
        retrieval.search_depth(F.col("k"), 14).alias("d"))
    assert [r.d for r in depth.collect()] == [6, 6, 9, 12, 14]


def test_context_is_as_deep_as_the_largest_top_k(spark):
    index = _index(spark, [f"alpha word{i}" for i in range(30)])
    msgs = spark.createDataFrame([(1, "alpha", "x", 7), (2, "alpha", "x", None)],
                                 "msg_id long, text string, intent string, top_k int")
    # The rule names the last candidate of message 1: chunk 21 of 3 * 7.
    rules = spark.createDataFrame([("x", "T20")], "intent string, title string")
    got = retrieval.retrieve_context(msgs, index, rules, amount=1.0).collect()
    titles = {m: [r["title"] for r in sorted(got, key=lambda r: r["rank"]) if r["msg_id"] == m]
              for m in (1, 2)}
    assert titles == {1: ["T20", "T0", "T1", "T2", "T3", "T4", "T5"], 2: ["T0", "T1"]}


def test_what_is_stored_does_not_grow_with_the_pairs(spark, monkeypatch):
    sizes = []

    def counted(df, write=search.stored):
        out = write(df)
        lists = [F.size(name) for name, kind in out.dtypes if kind.startswith("array")]
        sizes.append(out.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0)
        return out

    monkeypatch.setattr(search, "stored", counted)
    monkeypatch.setattr(search, "BLOCK_CHUNKS", 1)
    index = _index(spark, [f"alpha word{i}" for i in range(60)])
    msgs = spark.createDataFrame([(i, f"alpha word{i}") for i in range(40)], "msg_id long, text string")
    assert {(r["msg_id"], r["path"]) for r in retrieval.search_text(msgs, index, 1).collect()} == {(i, f"p{i:02d}") for i in range(40)}
    assert sum(sizes) < 40 * 60


def test_messages_that_differ_in_unknown_words_are_searched_once(spark, monkeypatch):
    asked = []

    def counted(queries, *others, rounds=search.search_rounds):
        asked.append(queries.count())
        return rounds(queries, *others)

    monkeypatch.setattr(search, "search_rounds", counted)
    index = _index(spark, ["alpha beta", "beta gamma", "alpha"])
    msgs = spark.createDataFrame([(i, f"alpha unseen{i}") for i in range(20)] + [(20, "gamma"), (21, "unseen"), (22, None)], "msg_id long, text string")
    best = {r["msg_id"]: r["path"] for r in retrieval.search_text(msgs, index, 2).where("rank = 1").collect()}
    assert asked == [2]
    assert best == {i: "p02" for i in range(20)} | {20: "p01", 21: "p00", 22: "p00"}
