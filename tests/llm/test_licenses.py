"""Usual headers and licence files. The files around them are made up for the tests."""

import math
import re
from collections import Counter

import pytest

from caseflow.llm.license_texts import NOTICES, TEXTS
from caseflow.llm.licenses import MIN_COSINE, match_licenses, scan_licenses

MIT, GPL3 = dict(TEXTS)["MIT"], dict(TEXTS)["GPL-3.0"]


def commented(text: str, mark: str) -> str:
    return "\n".join(f"{mark} {line}" for line in text.strip().split("\n"))


@pytest.fixture(scope="module")
def files():
    rows = [(f"src/{mark.strip('/#-')}{name}.x", f"{mark} Copyright (c) 2019, Example Corp.\n{commented(text, mark)}\n\ncode = {name!r}\n", name)
            for name, text in TEXTS for mark in ("#", "//")]
    rows += [(f"{name}/LICENSE", f"Copyright (c) 2001 A. Author. All rights reserved.\n\n{text}", name) for name, text in TEXTS]
    return rows + [
        ("block.c", f"/*\n{MIT}*/\nint main;", "MIT"), ("page.html", f"<!-- {GPL3} -->\n<p>", "GPL-3.0"),
        ("gpl/COPYING", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n" + "Everyone may copy this made-up body. " * 50, "GPL-2.0"),
        ("own.txt", "Some words.\nCopyright (c) 2019, Example Corp. All rights reserved.\nMore words.", "proprietary"),
        ("plain.py", "# A script that sorts the software of a library by version.\nimport sys", None), ("empty", "", None), ("null", None, None)]


def test_standard_texts_are_found(spark, files):
    found = scan_licenses(spark.createDataFrame([f[:2] for f in files], "path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {path: name for path, _, name in files}


def test_cosines_equal_a_plain_count(spark, files):
    def terms(text):
        return Counter(re.findall("[a-z0-9]+", (text or "").lower()))

    # Without lines that name a holder, so that whole texts are compared.
    rows = [(f"{k}/LICENSE", text) for k, (_, text) in enumerate(TEXTS)] + [("x/LICENSE", MIT + GPL3[:300]), ("y/a.txt", "router bill"), ("z", None)]
    known = {w for _, text in NOTICES + TEXTS for w in terms(text)}
    idf = {w: math.log((len(rows) + 1) / (sum(w in terms(t) for _, t in rows) + 1)) + 1 for w in known}

    def vector(text):
        return {w: n * idf.get(w, max(idf.values())) for w, n in terms(text).items()}

    def cosine(a, b):
        return sum(v * b.get(w, 0) for w, v in a.items()) / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))

    wanted = {path: max(cosine(vector(text), vector(t)) for _, t in TEXTS) for path, text in rows if text}
    got = {r["path"]: r["cosine"] for r in match_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == pytest.approx({p: c for p, c in wanted.items() if c >= MIN_COSINE}, abs=1e-8) and len(got) == len(TEXTS) + 1


def test_no_files(spark):
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).isEmpty()
