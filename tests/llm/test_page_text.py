"""Main texts of web pages: parsing, exact probabilities, and pages the model never saw. All pages are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from caseflow.llm.page_layouts import labelled_pages
from caseflow.llm.page_text import Forest, extract_pages, fit_page_model, main_texts, parse, pass_messages


@pytest.fixture(scope="module")
def model():
    return fit_page_model(labelled_pages())


def test_probabilities_are_exact():
    forest = Forest([parse("<div><p>One <b>two</b>.</p>three<ul><li>four</li></ul></div><p>five"), parse(""), parse("<nav>six")])
    draw = np.random.default_rng(1)
    own, ties = draw.normal(size=len(forest.parent)), draw.normal(size=(3, 2, 2))
    total, seen = 0.0, np.zeros(len(own))
    for states in product((0, 1), repeat=len(own)):
        score = np.dot(states, own) + sum(ties[forest.tie[k], states[p], states[k]] for k, p in enumerate(forest.parent) if p >= 0)
        total += np.exp(score)
        seen += np.exp(score) * np.array(states)
    chance, pairs = pass_messages(forest, own, ties)
    assert np.allclose(chance, seen / total)
    inner = forest.parent >= 0
    assert np.allclose(pairs[inner][:, :, 1].sum(1), chance[inner])


def test_parsing():
    page = parse('x &lt;b&gt; &amp; y<br>z<!-- <p>no --><script>var t = "<p>no</p>"</script><p title="a > b">one<p>two\n\n <i>t</i>wo<ul><li>three<li>four</ul></div>five<a <')
    assert [t for t in page.text if t] == ["x <b> & y z", "one", "two two", "three", "four", "five<a <"]


def test_unseen_pages(model):
    forest = Forest([parse(p) for p in labelled_pages(200, seed=77)])
    size = np.array([len(t or "") for t in forest.text])
    found, wanted = model.content(forest) > 0.5, forest.label == 1
    both = size[found & wanted].sum()
    assert both > 0.97 * size[wanted].sum() and both > 0.97 * size[found].sum()


STORY = ["The harbour reopens", "After two years of work the old harbour opened again on Monday.", "Boats &amp; crews came early.", "Short."]


def test_extraction(spark, model):
    around = ('<div class="cookie-consent"><p>We use cookies to make this site better for you.</p><button>Fine</button></div><header><a href="/">The Post</a></header>'
              '<nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>')
    after = ('<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/c">Rain again</a></li></ul></aside><section id="comments"><h3>2 comments</h3>'
             '<div class="comment"><p>I was there, and it was a lovely day for all of us.</p></div></section><footer>&copy; The Post</footer>')
    story = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{p}</p>" for p in STORY[1:])
    pages = [(1, f"<body>{around}<article>{story}</article>{after}</body>"), (2, f'<body>{around}<div class="page"><div class="post-content">{story}</div></div>{after}'),
             (3, None), (4, ""), (5, "<script>only()</script>"), (5, "<script>only()</script>"),
             (6, f"<article><h1>Long</h1>{'<p>' + 'word ' * 20000 + '</p>'}</article>"), (7, "<b>" * 3000 + "<div>" * 3000 + "deep")]
    rows = spark.createDataFrame([(i, h, "clash") for i, h in pages], "page_id long, html string, main_text_before string").withColumnRenamed("main_text_before", "row")
    got = [(r["page_id"], r["main_text"]) for r in extract_pages(rows, model).orderBy("page_id").collect()]
    whole = "\n\n".join(STORY).replace("&amp;", "&")
    assert got[:6] == [(1, whole), (2, whole), (3, ""), (4, ""), (5, ""), (5, "")]
    assert got[6][1] == "Long\n\n" + " ".join(["word"] * 20000) and len(got) == 8
    assert extract_pages(rows.limit(0), model).collect() == []


def test_groups_of_pages_do_not_mix(model):
    pages = labelled_pages(12, seed=5) + [""]
    assert main_texts(pages, model) == [main_texts([p], model)[0] for p in pages]
