"""Language models, fingerprints, packing, mixing, licences and quality. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseflow.llm.edit_fingerprints import fingerprint_texts, link_close
from caseflow.llm.jobs import mix_documents
from caseflow.llm.language import fit_languages, identify_languages
from caseflow.llm.licenses import scan_licenses
from caseflow.llm.markov import Chain, expected_counts, log_likelihood, score_texts
from caseflow.llm.mixing import mix_sources
from caseflow.llm.packing import best_fit, pack_documents
from caseflow.llm.quality import judge_quality

LETTERS = {"aa": "etaoinshr", "bb": "zxqvwkjyo"}


def made_up(seed: int, words: int, letters: str = "etaoinshrdlu") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rows = [(k, made_up(k, 60, LETTERS[lang]), lang) for k, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows + [(100, None, "aa"), (101, "12 !", "bb"), (102, "", None)], "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 40"), fit_languages(docs.where("doc_id < 40"))).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 100 else "und") and 0 <= r["score"] <= 1 for r in found)
    none = identify_languages(docs, fit_languages(docs.where("lang is null")))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def small_chain() -> Chain:
    draw = np.random.default_rng(1)
    start, move, emit = (draw.uniform(0.1, 1, s) for s in (2, (2, 2), (3, 2)))
    return Chain(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def by_paths(chain: Chain, sequence: list[int]) -> float:
    total = 0.0
    for path in itertools.product(range(2), repeat=len(sequence)):
        p = chain.start[path[0]]
        for k, state in enumerate(path):
            p *= chain.emit[sequence[k], state] * (chain.move[path[k - 1], state] if k else 1)
        total += p
    return total


def test_likelihood_is_the_sum_over_all_paths():
    sequences = [[0, 1, 2, 2], [1], [2, 0, 1, 1, 0, 2]]
    flat, first = np.concatenate(sequences), np.array([0, 4, 5, 11])
    got = log_likelihood(small_chain(), flat, first)
    assert got == pytest.approx([math.log10(by_paths(small_chain(), s)) for s in sequences])


def test_training_never_lowers_the_likelihood():
    draw, chain, last = np.random.default_rng(3), small_chain(), -math.inf
    flat, first = draw.integers(0, 3, 400), np.arange(0, 401, 20)
    for _ in range(6):
        now = log_likelihood(chain, flat, first).sum()
        assert now >= last - 1e-9
        last, c = now, expected_counts(chain, flat, first[:-1], np.diff(first))
        assert c.emit.sum() == pytest.approx(400) and c.start.sum() == pytest.approx(20)
        chain = Chain(c.start / c.start.sum(), c.move / c.move.sum(1, keepdims=True), c.emit / c.emit.sum(0))


def test_word_counts_of_the_language_model(spark):
    texts = ["The cat. the CAT", "a cat", None, "new words here", ""]
    docs = spark.createDataFrame([(k, t, k != 3) for k, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for k, ws in enumerate(tokens) for w in ws if k != 3)
    size, kinds = sum(counts.values()), len(counts)
    for r in score_texts(docs).collect():
        ws = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), size)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (size + kinds + 1)) for w in ws))
        assert r["score"] <= 0


def test_edits_keep_fingerprints_close(spark):
    texts = {k: made_up(k, 200) for k in range(30)} | {30: None, 31: "", 32: "é", 33: made_up(3, 200), 34: made_up(4, 200).replace("e", "E", 2)}
    docs = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: r for r in fingerprint_texts(docs).collect()}
    assert len(got) == 35 and got[3]["fingerprint"] == got[33]["fingerprint"]
    assert (got[33]["near_id"], got[34]["near_id"]) == (3, 4)
    assert all(got[k]["near_edited"] > 0.3 > got[k]["near_next"] for k in range(29))
    assert got[30]["near_next"] == 1 and fingerprint_texts(docs.where("false")).collect() == []


def test_every_close_fingerprint_is_linked(spark):
    # Fingerprints made up for the test: the first of a group is often not close to texts that are close to others.
    draw, rows = np.random.default_rng(3), []
    for base in draw.integers(0, 256, (4, 64), np.uint8):
        for _ in range(100):
            one = base.copy()
            at = draw.permutation(64)[: draw.integers(4, 12)]
            one[at] = draw.integers(0, 256, len(at))
            rows.append(one)
    rows = [*np.array(rows)[draw.permutation(400)], *[np.arange(64, dtype=np.uint8) + k // 12 * (np.arange(64) < k) for k in (0, 12, 13)]]
    edge = np.arange(64, dtype=np.uint8) + 100
    for n in (0, 12):  # spread evenly, twelve changes leave but one band whole
        other = edge.copy()
        other[np.arange(n) * 5] += 1
        rows.append(other)
    prints = np.array(rows, np.uint8)
    lowest = np.arange(len(prints))
    close = (prints[:, None] == prints).mean(2) >= 0.8
    while (now := np.where(close, lowest, len(prints)).min(1)).tolist() != lowest.tolist():
        lowest = now
    docs = spark.createDataFrame([(k, p.tobytes().hex()) for k, p in enumerate(prints)] + [(None, prints[0].tobytes().hex())], "doc_id long, fingerprint string")
    got = {r["doc_id"]: r["near_id"] for r in link_close(docs).collect()}
    assert got == {k: None if k == low else low for k, low in enumerate(lowest.tolist())} | {None: None}


def test_packing_keeps_every_text_and_every_conflict(spark):
    draw = random.Random(5)
    texts = {k: made_up(k, draw.randint(0, 90)) for k in range(300)} | {300 + k: made_up(7, 30) for k in range(40)} | {400: None, 401: f" {made_up(8, 777)}\n"}
    docs = spark.createDataFrame([(k, t, None if k % 7 == 0 else f"s{k % 3}") for k, t in texts.items()], "doc_id long, text string, source string")
    whole, held = defaultdict(dict), defaultdict(list)
    for r in pack_documents(docs, capacity=100, per_source=3).collect():
        whole[r["doc_id"]][r["piece"]] = r["piece_text"]
        if r["n_words"]:
            held[r["shard"], r["sequence"]].append(r)
    assert {k: "".join(p[i] for i in sorted(p)) for k, p in whole.items()} == {k: t or "" for k, t in texts.items()}
    for rows in held.values():
        assert sum(r["n_words"] for r in rows) <= 100
        assert max(Counter(r["source"] for r in rows).values()) <= 3
        assert sum(300 <= r["doc_id"] < 340 for r in rows) <= 1


def test_pieces_go_to_the_tightest_sequence_without_a_conflict():
    draw = np.random.default_rng(3)
    size = np.sort(draw.integers(1, 60, 3000))[::-1]
    # Far more sources and clusters than a bitmap has bits, one of them with a third of all pieces.
    source, cluster = (np.where(draw.random(3000) < share, 0, draw.integers(1, 400, 3000)) for share in (0.33, 0.02))
    room, held = [], []
    for n, s, c, name in zip(size, source, cluster, best_fit(size, source, cluster, 100, 2)):
        fits = [room[k] for k in range(len(room)) if room[k] >= n and ("c", c) not in held[k] and held[k]["s", s] < 2]
        if name == len(room):
            assert not fits
            room.append(100)
            held.append(Counter())
        else:
            assert room[name] == min(fits)
        room[name] -= n
        held[name].update([("s", s), ("c", c)])


def test_mix_has_the_target_shares(spark):
    draw = random.Random(2)
    rows = [(k, draw.choice("aaab"), draw.choice(["x", "y", None]), draw.randint(0, 50)) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.2, "y": 0.3, None: 0.5}}
    mixed = mix_sources(docs, {c: spark.createDataFrame(list(t.items()), "value string, share double") for c, t in targets.items()})
    total = mixed.agg(F.sum(F.col("n_tokens") * F.col("probability"))).first()[0]
    for column, target in targets.items():
        shares = mixed.groupBy(column).agg(F.sum(F.col("n_tokens") * F.col("probability")) / total).collect()
        assert {r[0]: pytest.approx(r[1], rel=1e-5) for r in shares} == target
    assert mixed.agg(F.max("probability")).first()[0] == pytest.approx(1)
    assert mixed.where("kept").agg(F.sum("n_tokens")).first()[0] == pytest.approx(total, rel=0.1)


def test_a_tiny_source_does_not_shrink_the_mix(spark):
    draw = random.Random(4)
    rows = [(k, draw.choice("aaab"), draw.choice("xy"), 50) for k in range(2000)] + [(2000, "rare", "x", 50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    targets = {"source": {"a": 0.6, "b": 0.3, "rare": 0.1}, "lang": {"x": 0.5, "y": 0.5}}
    mixed = mix_sources(docs, {c: spark.createDataFrame(list(t.items()), "value string, share double") for c, t in targets.items()}, tokens=50_000)
    expected = F.sum(F.col("n_tokens") * F.col("probability"))
    by_source, by_lang = ({r[0]: r[1] for r in mixed.groupBy(c).agg(expected).collect()} for c in ("source", "lang"))
    assert by_lang == pytest.approx({"x": 25_000, "y": 25_000}, rel=1e-4)
    assert by_source["rare"] == 50 and by_source["a"] + by_source["b"] == pytest.approx(49_950, rel=1e-4)
    assert mixed.agg(F.max("probability")).first()[0] <= 1


def test_the_mix_stage_keeps_documents_without_an_id(spark):
    rows = [(k if k % 2 else None, made_up(k, 60), "aa", "s", k) for k in range(40)]
    docs = spark.createDataFrame(rows + [(None, made_up(99, 5), "aa", "rare", 99)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["n_chars"] for r in corpus_pipeline.mix(spark, docs, "").collect()}
    drawn = {r["n_chars"] for r in mix_documents(docs).where("kept").collect()}
    assert kept == drawn and 99 in kept


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x/COPYING", "Licensed under CC BY-NC 4.0."), ("a/x/y/z.py", "code"),
             ("a/b/c.py", "code"), ("a/own.py", "some code\nLicensed under the Apache License, Version 2.0."), ("b/c.py", "under the version"),
             (None, "text"), ("a/none", None)]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r["path"]: (r["license"], r["license_dir"]) for r in found.collect()} == {
        "a/LICENSE": ("MIT", None), "a/x/COPYING": ("CC-BY-NC-4.0", None), "a/x/y/z.py": ("CC-BY-NC-4.0", "a/x"), "a/b/c.py": ("MIT", "a"),
        "a/own.py": ("Apache-2.0", None), "b/c.py": (None, None), None: (None, None), "a/none": ("MIT", "a")}


def test_notices_that_stand_in_many_files_are_found(spark):
    notices = {"a": ("All rights reserved.", "proprietary"), "b": ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0")}
    files = [(f"{d}/{k}", f"some code {k}\n{text}") for d, (text, _) in notices.items() for k in range(20)] + [(f"c/{k}", f"other words {k}") for k in range(5)]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert all(r["license"] == notices.get(r["path"][0], (None, None))[1] for r in found)


def test_quality_keeps_prose_and_drops_noise(spark):
    prose = [(k, " ".join(random.Random(k).choices("the of and to in is that it was for on are as with his they".split() + [f"w{i}" for i in range(300)], k=150)), "en")
             for k in range(60)]
    odd = [(100, "#$% " * 150, "en"), (101, "too short", "en"), (102, None, None), (103, "A! " + "7|9 " * 3 + " ".join(f"{i}#|{i}" for i in range(150)), "en")]
    got = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(prose + odd, "doc_id long, text string, lang string")).collect()}
    assert all(got[k]["kept"] for k in range(60)) and not any(got[k]["kept"] for k in range(100, 104))
    assert got[100]["n_repeat_words"] == 150 and not got[103]["base_failed"]


def test_quality_drops_word_salad_and_other_languages(spark):
    common = {"en": "the of and to in is that it was for".split(), "de": "der die und das nicht ein ist mit auf sich".split()}

    def prose(seed: int, lang: str, share: float) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(common[lang]) if draw.random() < share else "".join(draw.choices("etaoinshrdlu", k=6)) for _ in range(150))

    good = [(k, prose(k, lang, 0.4), lang) for k, lang in enumerate(["en", "de"] * 40)]
    odd = [(100, prose(100, "en", 0), "en"), (101, prose(101, "de", 0.4), "en"), (102, prose(102, "en", 0.4), "de")]
    got = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(good + odd, "doc_id long, text string, lang string")).collect()}
    assert got == {k: k < 100 for k in got} and len(got) == 83
