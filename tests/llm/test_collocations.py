"""Phrase counts and scores against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import collocations
from caseflow.llm.collocations import count_phrases, mine_phrases


def made_up(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["the", "The", "old", "harbour", "Über", "éa", "#x", "a|b", "of", "of", "the", "new", "york", "city", " "]
    rows = []
    for k in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " "]) for _ in range(draw.randint(0, 60)))
        rows.append((draw.choice(["en", "en", "fr", None, "und"]), None if k % 50 == 3 else text + " new york city" * (k % 3), "clash", k))
    return rows + rows[:5]


def plain_counts(rows: list[tuple], longest: int) -> tuple[dict, Counter]:
    counts, total = {}, Counter()
    for lang, text, *_ in rows:
        times = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                times.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    return counts, total


def plain_phrases(rows: list[tuple], top: int) -> list[tuple]:
    counts, total = plain_counts(rows, 3)
    out = []
    for lang, times in counts.items():
        found = []
        for phrase, a in times.items():
            if len(phrase) < 2 or a < 10:
                continue
            around = [n for other, n in times.items() if len(other) > len(phrase) and n >= 10
                      and any(other[k : k + len(phrase)] == phrase for k in range(len(other)))]
            if any(100 * n >= 50 * a for n in around):
                continue
            score, k = min((1000000 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(made_up(1), "lang string, text string, phrase string, n long").repartition(3)


@pytest.mark.parametrize("range_bytes", [1 << 24, 3000])
def test_counts(docs, range_bytes, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 2000)
    rows = count_phrases(docs, 3, 2, range_bytes).collect()
    counts, total = plain_counts(made_up(1), 3)
    got = {(r["lang"], r["phrase"]): r["times"] for r in rows if r["phrase"] is not None}
    assert len(got) == sum(r["phrase"] is not None for r in rows)
    assert got == {(lang, " ".join(p)): n for lang, times in counts.items() for p, n in times.items() if n >= 2}
    words = Counter()
    for r in rows:
        if r["phrase"] is None:
            words[r["lang"]] += r["times"]
    assert words == total


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases(docs, top):
    got = sorted(tuple(r) for r in mine_phrases(docs, top=top).collect())
    assert got == plain_phrases(made_up(1), top)
    assert len(got) > 20


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 100)
    docs = spark.createDataFrame([("en", "one two three four, " * 500), ("en", "word " * 300)], "lang string, text string")
    got = {r["phrase"]: r["times"] for r in count_phrases(docs, 3, 10).collect()}
    assert got["two three four"] == got["one two"] == 500 and got["word word"] == 299 and "four one" not in got


def test_tables_without_words(spark):
    kind = "lang string, text string"
    assert mine_phrases(spark.createDataFrame([], kind)).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", None), (None, " ,; ")], kind)).collect() == []


def test_few_automata_are_united_at_a_time(monkeypatch):
    def read(k: int) -> collocations.Automaton:
        text = f"one two three {k % 7} one two".encode()
        return collocations.read_texts(pa.array(["aa"]), np.frombuffer(text, np.uint8), np.array([0, len(text)]), 3)

    sizes, united = [], collocations.united
    want = united([read(k) for k in range(40)])
    monkeypatch.setattr(collocations, "united", lambda parts: sizes.append(len(parts)) or united(parts))
    got = collocations.merged(read(k) for k in range(40))
    assert max(sizes) == collocations.TOGETHER
    assert got.words.equals(want.words) and got.packed() == want.packed()
