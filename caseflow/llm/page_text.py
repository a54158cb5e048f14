"""The main text of web pages, found by a graphical model over each page's element tree.

Every block element and every run of text in it is a node that is either content
or not. A node's own evidence is its tag, the words in its class and id, and how
much text and how many links it holds. Potentials between parent and child say how
often a part of a content element is content too. Messages are passed up the tree
and down again (sum-product), which gives each node's exact probability given the
whole page. The weights maximise the likelihood of labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import shared_value

#: Pages go through the model in groups of about this many characters.
GROUP_CHARS = 1 << 21
#: Characters of a class or id that are looked at.
NAME_CHARS = 500
#: Steps of the ascent, its step size, and the weight of the penalty on large weights.
STEPS, RATE, PENALTY = 200, 0.1, 0.02

# Elements that are not part of the running text, with all they hold.
_SILENT = "script|style|template|noscript|textarea|title|iframe|svg|object"
_MARKUP = re.compile(
    rf"""<!--(?:.*?-->|.*)
    | <({_SILENT})\b(?:[^<>"']++|"[^"]{{0,2000}}+"|'[^']{{0,2000}}+'|["'])*+>(?:.*?</\1\s*>|.*)
    | <(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"]{{0,2000}}+"|'[^']{{0,2000}}+'|["'])*+)>
    | <[!?/][^<>]*+>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(class|id|role|itemprop|data-content)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time "
                   "tt u var wbr img input td th picture source".split())
GAPS = frozenset("br td th hr img input option".split())
#: An opening tag ends open elements of these kinds, up to the nearest of the others.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "option": ({"option"}, {"select"})}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Page:
    """Nodes in page order, parents first. ``text`` is None for elements."""

    parent: list[int]
    facts: list[list[str]]
    text: list[str | None]
    linked: list[int]
    label: list[int]


def parse(html: str) -> Page:
    """The tree of block elements and text runs. Missing and stray end tags are put up with."""
    page = Page([-1], [["tag body"]], [None], [0], [0])
    stack, opened = [("body", 0, 0)], {}
    run: list[str] = []
    links = linked = last = 0

    def flush() -> None:
        nonlocal run, linked
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                _, owner, label = stack[-1]
                for part, value in ((page.parent, owner), (page.facts, []), (page.text, text), (page.linked, linked), (page.label, label)):
                    part.append(value)
            run, linked = [], 0

    def close(tag: str) -> None:
        flush()
        while stack[-1][0] != tag:
            opened[stack.pop()[0]] -= 1
        opened[stack.pop()[0]] -= 1

    for found in _MARKUP.finditer(html):
        if found.start() > last:
            piece = html[last : found.start()]
            run.append(piece)
            if links:
                linked += len(piece)
        last = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in GAPS:
            run.append(" ")
        if tag == "a":
            links = 0 if found[2] else 1
        names = {} if found[2] or not found[4] else {k.lower(): v for k, v in _NAMES.findall(found[4])}
        if tag in ("html", "body") or tag in _VOID or (tag in INLINE and "data-content" not in names and tag != "ins"):
            continue
        if found[2]:
            if opened.get(tag):
                close(tag)
            continue
        flush()
        while stack[-1][0] in _TEXT_BLOCKS:
            close(stack[-1][0])
        if tag in _ENDS:
            same, around = _ENDS[tag]
            if any(opened.get(t) for t in same):
                at = next((t for t, _, _ in reversed(stack) if t in same or t in around), None)
                if at in same:
                    close(at)
        label = names.pop("data-content", None)
        label = int(label.strip("\"'")) if label else stack[-1][2]
        words = {w.lower() for value in names.values() for w in _WORD.findall(value[:NAME_CHARS])}
        stack.append((tag, len(page.parent), label))
        opened[tag] = opened.get(tag, 0) + 1
        for part, value in ((page.parent, stack[-2][1]), (page.facts, [f"tag {tag}", *(f"name {w}" for w in sorted(words))]), (page.text, None),
                            (page.linked, 0), (page.label, label)):
            part.append(value)
    run.append(html[last:])
    flush()
    return page


class Forest:
    """The trees of several pages as arrays, by depth, with the evidence of every node."""

    def __init__(self, pages: list[Page]):
        sizes = np.array([len(p.parent) for p in pages])
        self.first = np.cumsum(sizes) - sizes
        self.parent = np.concatenate([np.array(p.parent) + (f if f else 0) for p, f in zip(pages, self.first)])
        self.parent[self.first] = -1
        self.text = [t for p in pages for t in p.text]
        self.label = np.array([v for p in pages for v in p.label])
        n = len(self.parent)
        self.leaf = np.array([t is not None for t in self.text])
        length = np.array([len(t or "") for t in self.text], float)
        linked = np.minimum(np.array([v for p in pages for v in p.linked], float), length)
        depth, parent = np.zeros(n, np.int64), self.parent.tolist()
        deep = depth.tolist()
        for k, above in enumerate(parent):
            if above >= 0:
                deep[k] = deep[above] + 1
        depth = np.array(deep)
        order = np.argsort(depth, kind="stable")
        #: Nodes by depth; children of one parent stand together, each group from one of ``starts``.
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        self.starts = [np.flatnonzero(np.diff(self.parent[level], prepend=-2)) for level in self.levels]
        totals = np.stack([length, linked, self.leaf.astype(float)], 1)
        self.sum_up(totals)
        whole, whole_linked, leaves = totals.T
        root = np.repeat(self.first, sizes)
        # Amounts as steps: characters by powers of two, shares of links and of the page's text by fifths.
        kind = np.where(self.leaf, "run", "element")
        amounts = {
            "chars": np.log2(1 + whole / np.maximum(1, leaves)).astype(int),
            "links": np.ceil(5 * whole_linked / np.maximum(1, whole)).astype(int),
            "share": np.ceil(5 * whole / np.maximum(1, whole[root])).astype(int),
        }
        stops = [t is not None and t[-1] in ".!?…" for t in self.text]
        facts = [f if some else None for f, some in zip((f for p in pages for f in p.facts), leaves > 0)]
        rows = list(zip(kind.tolist(), *(a.tolist() for a in amounts.values()), stops))
        self.facts = [[] if own is None else [*own, f"{k} chars {min(c, 9)}", f"{k} links {n}", f"{k} share {s}", f"{k} stop {e}"]
                      for own, (k, c, n, s, e) in zip(facts, rows)]
        #: Which potentials hold between a node and its parent: for text runs, text blocks, or other
        #: elements. Elements without text say nothing about their parent.
        self.tie = np.where(self.leaf, 0, [3 if f is None else 1 if f and f[0][4:] in _TEXT_BLOCKS else 2 for f in facts])

    def sum_up(self, values: np.ndarray, passed: Callable[[np.ndarray], np.ndarray] | None = None) -> None:
        """Add to every node, from the deepest up, what ``passed`` gives for its children (by default their values)."""
        for level, starts in zip(self.levels[:0:-1], self.starts[:0:-1]):
            given = passed(level) if passed else values[level]
            values[self.parent[level[starts]]] += np.add.reduceat(given, starts)


def _softmax(scores: np.ndarray, axis) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return e / e.sum(axis=axis, keepdims=True)


def pass_messages(forest: Forest, own: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact probabilities: of each node's state, and of each parent's and child's states together.

    ``own`` is the score of being content; ``ties[kind][parent][child]`` the score of a pair.
    """
    n = len(own)
    inside = np.stack([np.zeros(n), own], 1)  # a node's score and all that comes up from below it
    up = np.zeros((n, 2))
    tie = np.concatenate([ties, np.zeros((1, 2, 2))])[forest.tie]

    def passed(level: np.ndarray) -> np.ndarray:
        up[level] = np.logaddexp(tie[level, :, 0] + inside[level, None, 0], tie[level, :, 1] + inside[level, None, 1])
        return up[level]

    forest.sum_up(inside, passed)
    down, pairs = np.zeros((n, 2)), np.zeros((n, 2, 2))
    for level in forest.levels[1:]:
        above = forest.parent[level]
        rest = (inside[above] + down[above] - up[level])[:, :, None] + tie[level]
        down[level] = np.logaddexp(rest[:, 0], rest[:, 1])
        pairs[level] = _softmax(rest + inside[level][:, None, :], (1, 2))
    return _softmax(inside + down, 1)[:, 1], pairs


@dataclass
class PageModel:
    """``weights`` by fact, and ``ties`` between parents and children."""

    weights: dict[str, float]
    ties: np.ndarray

    def content(self, forest: Forest) -> np.ndarray:
        """Each node's probability to be content."""
        get = self.weights.get
        own = np.array([sum(get(f, 0.0) for f in facts) for facts in forest.facts])
        return pass_messages(forest, own, self.ties)[0]


def fit_page_model(pages: list[str]) -> PageModel:
    """Learn from labelled pages (see ``page_layouts``); some hundred are enough, and all are held in memory."""
    forest = Forest([parse(p) for p in pages])
    number: dict[str, int] = {}
    ids = [[number.setdefault(f, len(number)) for f in facts] for facts in forest.facts]
    fact, node = np.concatenate([np.array(i, int) for i in ids]), np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    label, inner = forest.label, forest.parent >= 0
    inner &= forest.tie < 3
    kinds = [inner & (forest.tie == k) for k in range(3)]
    both = np.zeros((len(label), 2, 2))
    both[np.arange(len(label)), label[forest.parent], label] = 1
    seen = np.array([both[k].sum(0) for k in kinds])
    values = np.zeros(len(number) + seen.size)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, ties = values[: len(number)], values[len(number) :].reshape(seen.shape)
        chance, pairs = pass_messages(forest, np.bincount(node, weights[fact], len(ids)), ties)
        expected = np.array([pairs[k].sum(0) for k in kinds])
        slope = np.concatenate([np.bincount(fact, (label - chance)[node], len(number)), (seen - expected).ravel()]) / len(pages) - PENALTY / 10 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel({f: float(values[k]) for f, k in number.items()}, values[len(number) :].reshape(seen.shape))


def main_texts(pages: list[str], model: PageModel) -> list[str]:
    """The content of each page: text runs joined by an empty line."""
    forest = Forest([parse(p) for p in pages])
    keep = (model.content(forest) > 0.5) & forest.leaf
    ends = [*forest.first[1:].tolist(), len(keep)]
    return ["\n\n".join(forest.text[k] for k in np.flatnonzero(keep[a:b]) + a) for a, b in zip(forest.first.tolist(), ends)]


def _extract(model):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, texts, held, size = batch.column("page_html"), [], [], 0
            for k, page in enumerate(pages):
                held.append(page.as_py() or "")
                size += len(held[-1])
                if size >= GROUP_CHARS or k + 1 == len(pages):
                    texts += main_texts(held, model())
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])

    return extract


def extract_pages(pages: DataFrame, model: PageModel) -> DataFrame:
    """Add ``main_text``, the main text of ``html``, to the other columns of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left
    out. Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. A null or empty page, or one
    without content, has an empty text. Rows are handled one by one, so repeated
    rows do no harm; pages are never cut. An older ``main_text`` is replaced.
    """
    pages = pages.drop("main_text")
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "html"])
    keyed = pages.select(row.alias("row"), F.col("html").alias("page_html"))
    kind = keyed.schema["row"].dataType.simpleString()
    found = keyed.mapInArrow(_extract(shared_value(pages.sparkSession, model)), f"row {kind}, main_text string")
    return found.select("row.*", "main_text")
