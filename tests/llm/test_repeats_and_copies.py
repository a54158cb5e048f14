"""Repeated strings, repeated windows and near copies against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from caseflow.llm import repeated_bytes
from caseflow.llm.components import components
from caseflow.llm.near_copies import fewest_matches, find_near_copies
from caseflow.llm.repeated_bytes import remove_repeated_bytes
from caseflow.llm.repeated_windows import remove_repeated_windows
from caseflow.llm.tables import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Shared passages, edited copies, self-repeats, blanks, and a very long text."""
    passage, long_one = made_up(1, 120), made_up(2, 9000)
    edited = made_up(3, 200).split()
    edited[20], edited[150] = "CHANGED", "words"
    return [passage, f"{made_up(4, 30)}\n{passage} end", passage, passage.upper(), made_up(3, 200), " ".join(edited), None, "", " \t\n ",
            "one", "One", "two words", long_one, long_one[:30000], "again and " * 300, "x" * 1000, made_up(5, 60), f"{made_up(5, 60)} more"]


@pytest.fixture
def docs(spark):
    rows = [(k + 1, t, "clash", float(k)) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words_before double").repartition(3)


def brute_bytes(texts: dict[int, bytes], length: int, keep_first: bool = False) -> dict[int, tuple[int, int, bytes]]:
    seen: dict[bytes, int] = {}
    first: dict[bytes, tuple[int, int]] = {}
    for key, t in texts.items():
        for k in range(len(t) - length + 1):
            seen[t[k : k + length]] = seen.get(t[k : k + length], 0) + 1
            first.setdefault(t[k : k + length], (key, k))
    out = {}
    for key, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1 and not (keep_first and first[t[k : k + length]] == (key, k)):
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[key] = sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)
    return out


@pytest.mark.parametrize("slice_rows, keep_first", [(16384, False), (2, False), (16384, True), (2, True)])
def test_repeated_bytes(docs, slice_rows, keep_first):
    found = remove_repeated_bytes(docs, 100, slice_rows, keep_first=keep_first).collect()
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found}
    assert got == brute_bytes({k + 1: (t or "").encode() for k, t in enumerate(odd_texts())}, 100, keep_first)


def test_only_runs_with_a_partner_are_written(spark, monkeypatch):
    written = []
    monkeypatch.setattr(repeated_bytes, "stored", lambda df: written.append(stored(df)) or written[-1])
    unlike = [(k, made_up(20 + k, 200)) for k in range(5)]
    remove_repeated_bytes(spark.createDataFrame(unlike, "doc_id long, text string"), 100).collect()
    assert sum(df.count() for df in written) == 0


def test_cuts_leave_whole_characters(spark):
    # é and è begin with the same byte, which belongs to the repeated string; � is a character of the text itself.
    shared = made_up(6, 60)
    docs = spark.createDataFrame([(1, f"{shared}é one �"), (2, f"{shared}è two"), (3, "é �")], "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_bytes(docs, 100, whole_characters=True).collect()}
    assert got == {1: " one �", 2: " two", 3: "é �"}


def test_repeated_windows(docs):
    seen, want = set(), {}
    for k, t in enumerate(odd_texts()):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[k + 1] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_windows(docs).collect()} == want


def groups_by_pairs(texts: list[str | None], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for k, t in enumerate(texts):
        w = WORD.findall((t or "").lower())
        sets[k + 1] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    lowest = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_near_copies(docs):
    got = {r["doc_id"]: r["component_id"] for r in find_near_copies(docs, words=4).collect()}
    assert got == groups_by_pairs(odd_texts(), 4, 80)


def test_large_group_of_near_copies(spark):
    base = made_up(9, 150).split()
    texts = []
    for k in range(150):  # the more changes, the further from the others; some end below the threshold
        draw, copy = random.Random(k), list(base)
        for at in draw.sample(range(150), k % 8):
            copy[at] = f"changed{k}"
        texts.append(" ".join(copy))
    rows = [(k + 1, t) for k, t in enumerate(texts)]
    found = find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups_by_pairs(texts, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_repeated_rows_and_missing_ids(spark):
    same = made_up(1, 50)
    docs = spark.createDataFrame([(1, same), (1, same), (None, same), (None, None), (2, "")], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in find_near_copies(docs).collect())
    assert got == [("1", "1", True), ("1", "1", True), ("2", "2", True), ("None", "1", False), ("None", "None", True)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (find_near_copies, remove_repeated_bytes, remove_repeated_windows):
        assert operator(empty).collect() == []


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["lowest"] for r in components(links).collect()}
    assert got == {k: 1 for k in range(2, 41)} | {101: 100}


def test_pruning_never_asks_for_more_than_the_threshold():
    assert all(fewest_matches(n, 0.8) < 0.8 * n for n in (25, 50, 125))
