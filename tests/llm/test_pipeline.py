"""The whole pipeline on a small table. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from caseflow.llm import jobs


def made_up(seed: int, words: int, letters: str) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(words))


def test_a_passage_and_a_repeated_row_stay_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MIX_PART", 1.0)  # the mix may keep all
    english, other = "etaoinshr", "zxqvwkjyo"
    passage, twice = made_up(1, 120, english), made_up(2, 200, english)
    rows = [(k, made_up(100 + k, 90, english if k % 2 else other), "en" if k % 2 else "xx") for k in range(40)]
    rows += [(50, f"{made_up(50, 150, english)}\n{passage} end", "en"), (51, f"{passage}\n\n{made_up(51, 150, english)}", "en"),
             (60, twice, "en"), (60, twice, "en"), (61, twice + " more", "en"), (70, None, "en"), (71, "", None)]
    docs = spark.createDataFrame([(i, t, lang, "site", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {}
    for row in sorted(out, key=lambda r: (r["doc_id"], r["piece"])):
        texts[row["doc_id"]] = texts.get(row["doc_id"], "") + row["piece_text"]
    assert texts.keys() == {*range(40), 50, 51, 60}
    assert texts[60] == twice and sum(r["doc_id"] == 60 for r in out) == 1
    assert texts[50] == rows[40][1] and texts[51].strip() == made_up(51, 150, english)
    assert all(texts[k] == rows[k][1] for k in range(40))
