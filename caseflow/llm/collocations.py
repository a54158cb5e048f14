"""Phrases whose words stand together unusually often, by language.

Counts are kept in weighted acyclic automata. A state stands for the words
read so far (the language first), an arc for the next word, and a state's weight
is how often its words stand in the corpus in that order. The states of one
level are sorted, so an automaton is a few arrays, and is built level by level
from sorted word sequences: a state begins where the sequence differs from the
one before.

1. Every task builds automata over shards of its texts and cuts them at common
   split points into ranges of phrases.
2. The automata of one range are united, and their weights summed. Split points
   fall between any two phrases, also below a very frequent word, so ranges have
   about equal size.
3. Only phrases with enough occurrences leave that step. Their parts are at least
   as frequent, so all the weights that a score needs are there too. Looking the
   parts up joins the phrases' states with those of the parts.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.tables import shared_value, stored

#: Bytes of text for one automaton, and for one range of all automata.
SHARD_BYTES, RANGE_BYTES = 4 << 20, 16 << 20
#: Automata united at a time: only so many are unpacked.
TOGETHER = 8
#: Phrases looked at to place one split point.
SAMPLES = 64
#: Parts of a language's phrases that are ranked by themselves first.
PARTS = 64
UNKNOWN = "und"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False
_LOW = np.int64((1 << 32) - 1)


class Automaton:
    """States by level, sorted: ``parent`` in the level above, ``symbol`` (a place in ``words``) and ``weight``.

    ``words`` are sorted by their bytes. Level 0 holds the languages.
    """

    def __init__(self, words: pa.Array, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.words, self.levels = words, levels

    def cut(self, split: tuple[bytes, ...], words: list[bytes]) -> list[tuple[int, int]]:
        """For each level, how many states stand before ``split``, and how many have all children before it."""
        out, above, on_path = [], 0, True
        for k, (parent, symbol, _) in enumerate(self.levels):
            keys = parent << 32 | symbol
            on_path = on_path and k < len(split)
            if on_path:
                place = bisect_left(words, split[k])
                at = int(np.searchsorted(keys, above << 32 | place))
                on_path = place < len(words) and words[place] == split[k] and at < len(keys) and keys[at] == (above << 32 | place)
            else:
                at = int(np.searchsorted(keys, above << 32))
            out.append((at + (on_path and k + 1 < len(split)), at))
            above = at
        return out

    def ranges(self, splits: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Automaton]]:
        """The part of each range; states that only lead to it have no weight there."""
        words = self.words.cast(pa.binary()).to_pylist() if splits else []
        cuts = [[0] * len(self.levels), *([c for c, _ in self.cut(s, words)] for s in splits), [len(s) for _, s, _ in self.levels]]
        for number, (first, last) in enumerate(zip(cuts, cuts[1:])):
            if first == last:
                continue
            levels, needed = [], None
            for (parent, symbol, weight), a, b in zip(self.levels[::-1], first[::-1], last[::-1]):
                lo, hi = (a, b) if needed is None else needed if a == b else (min(a, needed[0]), max(b, needed[1]))
                part = weight[lo:hi].copy()
                part[: max(0, a - lo)] = 0
                part[max(0, b - lo) :] = 0
                if levels:  # the level below counts its parents from the first one here
                    levels[-1] = (levels[-1][0] - lo, *levels[-1][1:])
                levels.append((parent[lo:hi], symbol[lo:hi], part))
                needed = (int(parent[lo]), int(parent[hi - 1]) + 1) if hi > lo else None
            levels.reverse()
            used, flat = np.unique(np.concatenate([s for _, s, _ in levels]), return_inverse=True)
            ends = np.cumsum([len(s) for _, s, _ in levels])
            levels = [(p, flat[end - len(p) : end], w) for (p, _, w), end in zip(levels, ends)]
            yield number, Automaton(self.words.take(pa.array(used)), levels)

    def packed(self) -> bytes:
        """The arrays as 32-bit numbers; parents as their number of children, which compresses well."""
        sizes = [len(p) for p, _, _ in self.levels]
        children = [np.bincount(p, minlength=n) for (p, _, _), n in zip(self.levels, [1, *sizes])]
        parts = [np.array(sizes), *children, *(s for _, s, _ in self.levels), *(w for _, _, w in self.levels)]
        return np.concatenate(parts).astype(np.uint32).tobytes()

    @classmethod
    def unpacked(cls, words: pa.Array, data: bytes, depth: int) -> Automaton:
        flat = np.frombuffer(data, np.uint32).astype(np.int64)
        sizes = flat[:depth]
        ends = np.cumsum([depth, 1, *sizes[:-1], *sizes, *sizes])
        parts = [flat[a:b] for a, b in zip(ends, ends[1:])]
        parents = [np.repeat(np.arange(len(c)), c) for c in parts[:depth]]
        return cls(words, list(zip(parents, parts[depth : 2 * depth], parts[2 * depth :])))


def _sorted_words(words: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in order, and each word's place among them."""
    coded = (words if isinstance(words, pa.Array) else words.combine_chunks()).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy()]


def _states(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Sorted states of one level from (parent, symbol) keys, and the state of each key."""
    found, state = np.unique(keys, return_inverse=True)
    weight = np.bincount(state, weights, minlength=len(found)).astype(np.int64)
    return (found >> 32, found & _LOW, weight), state


def read_texts(langs: pa.Array, data: np.ndarray, offsets: np.ndarray, longest: int) -> Automaton | None:
    """The automaton over the phrases of up to ``longest`` words of some texts; none without a word."""
    data = scan.FOLDED[data]
    starts, ends, first = scan.words(data, offsets, _IN_WORD)
    if not len(starts):
        return None
    bounds = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=bounds[1:])
    texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data[_IN_WORD[data]])))
    words, place = _sorted_words(pa.chunked_array([texts, langs.cast(pa.string())]))
    word, lang = place[: len(starts)], place[len(starts) :]
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    piece = np.cumsum(_ENDS_PIECE[data])[starts] + doc  # a phrase lies within one piece
    level, state = _states(lang[doc])
    levels = [(level[0], level[1], np.zeros_like(level[2]))]
    for k in range(longest):
        n = len(word) - k
        if n <= 0:
            levels.append((np.zeros(0, np.int64),) * 3)
            continue
        whole = piece[:n] == piece[k:]
        level, found = _states(state[:n][whole] << 32 | word[k:][whole])
        state = np.zeros(n, np.int64)
        state[whole] = found
        levels.append(level)
    return Automaton(words, levels)


def united(parts: list[Automaton]) -> Automaton:
    """One automaton with the summed weights of all."""
    words, place = _sorted_words(pa.chunked_array([p.words for p in parts]))
    ends = np.cumsum([len(p.words) for p in parts])
    places = [place[end - len(p.words) : end] for p, end in zip(parts, ends)]
    states, levels = [np.zeros(1, np.int64)] * len(parts), []
    for k in range(len(parts[0].levels)):
        keys = [to[p.levels[k][0]] << 32 | names[p.levels[k][1]] for p, to, names in zip(parts, states, places)]
        level, found = _states(np.concatenate(keys), np.concatenate([p.levels[k][2] for p in parts]))
        ends = np.cumsum([len(key) for key in keys])
        states = [found[end - len(key) : end] for key, end in zip(keys, ends)]
        levels.append(level)
    return Automaton(words, levels)


def merged(parts: Iterable[Automaton]) -> Automaton:
    """``united`` for many automata: those made of about as many others are united, ``TOGETHER`` at a time."""
    held: list[list[Automaton]] = []
    for part in parts:
        for k in itertools.count():
            if k == len(held):
                held.append([])
            held[k].append(part)
            if len(held[k]) < TOGETHER:
                break
            part, held[k] = united(held[k]), []
    return united([part for same in held for part in same])


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(languages, bytes, offsets) of about ``SHARD_BYTES``. Longer texts are cut where a piece ends."""

    def cut(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held).combine_chunks()
        langs, texts = (table[c].chunk(0) for c in ("lang", "text"))
        for row, data, offsets in scan.slabs(texts, SHARD_BYTES):
            names = langs.slice(row, len(offsets) - 1)
            while len(names) == 1 and len(data) > SHARD_BYTES:
                ends = np.flatnonzero(_ENDS_PIECE[data[SHARD_BYTES:]])
                end = SHARD_BYTES + int(ends[0]) + 1 if len(ends) else len(data)
                yield names, data[:end], np.array([0, end])
                data = data[end:]
                offsets = np.array([0, len(data)])
            yield names, data, offsets

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= SHARD_BYTES:
            yield from cut(held)
            held, size = [], 0
    if held:
        yield from cut(held)


def _shards(longest: int, splits):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, data, offsets in _slabs(batches):
            whole = read_texts(langs, data, offsets, longest)
            for number, part in whole.ranges(splits()) if whole else ():
                words = pa.ListArray.from_arrays(pa.array([0, len(part.words)], pa.int32()), part.words)
                yield pa.RecordBatch.from_arrays([pa.array([number]), words, pa.array([part.packed()])], ["range", "words", "states"])

    return build


def _paths(automaton: Automaton, level: int, states: np.ndarray) -> list[pa.Array]:
    """The symbols that lead to some states, language first."""
    out = []
    for parent, symbol, _ in automaton.levels[level::-1]:
        out.append(automaton.words.take(pa.array(symbol[states])))
        states = parent[states]
    return out[::-1]


def _count(longest: int, least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = merged(Automaton.unpacked(words.values, data.as_py(), longest + 1)
                       for batch in batches for words, data in zip(batch["words"], batch["states"]))
        langs, words = whole.levels[:2]
        each = np.bincount(words[0], words[2], minlength=len(langs[1])).astype(np.int64)
        nothing = pa.nulls(len(each), pa.string())
        rows = [(whole.words.take(pa.array(langs[1])), nothing, np.zeros(len(each), np.int64), each)]
        for k in range(1, longest + 1):
            often = np.flatnonzero(whole.levels[k][2] >= least)
            lang, *path = _paths(whole, k, often)
            rows.append((lang, pc.binary_join_element_wise(*path, " "), np.full(len(often), k), whole.levels[k][2][often]))
        names = ["lang", "phrase", "size", "times"]
        for row in rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in row], names)

    return count


def _sample(step: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, data, offsets in _slabs(batches):
            whole = read_texts(langs, data, offsets, 3)
            if whole:
                paths = _paths(whole, 3, np.arange(step // 2, len(whole.levels[3][0]), step))
                yield pa.RecordBatch.from_arrays(paths, ["lang", "a", "b", "c"])

    return sample


def split_points(docs: DataFrame, range_bytes: int) -> list[tuple[bytes, ...]]:
    """Phrases that cut the corpus's sorted phrases into about equal ranges.

    They come from a sample of the texts, ``SAMPLES`` phrases for each range, and
    only decide how the work is dealt, not what is counted.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // range_bytes + 1
    if ranges == 1:
        return []
    part = min(1.0, max(1 / 64, 4 * SHARD_BYTES / size))
    step = max(1, int(size * part / 8 / (ranges * SAMPLES)))
    rows = docs.sample(part, seed=1).mapInArrow(_sample(step), "lang string, a string, b string, c string").collect()
    phrases = sorted({tuple(word.encode() for word in row) for row in rows})
    return [phrases[k * len(phrases) // ranges] for k in range(1, ranges)] if len(phrases) >= ranges else phrases


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How often every phrase of up to ``longest`` words stands in the texts of its language.

    A-Z count as a-z. Texts are cut into pieces at ``.,;:!?`` and line ends, and
    pieces into words at spaces and tabs; a phrase lies within a piece, and
    phrases may overlap. Returns (lang, phrase, size, times) for phrases found
    ``least`` times or more. A row without phrase has the number of all words of its
    language; there may be several for one language. A null language is ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    splits = shared_value(docs.sparkSession, split_points(docs, range_bytes))
    shards = docs.mapInArrow(_shards(longest, splits), "range long, words array<string>, states binary")
    return shards.groupBy("range").applyInArrow(_count(longest, least), "lang string, phrase string, size long, times long")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words stick together.

    Cutting a phrase found ``a`` times into two parts found ``l`` and ``r`` times
    scores floor(1,000,000 * a * a / (l * r)); the lowest-scoring cut counts, ties
    going to the shortest first part. A phrase is left out if a longer one found
    at least ``covered_percent`` % as often contains it. Ties in the ranking go
    to the more frequent phrase, then by UTF-8 bytes.

    ``docs`` has lang and text; other columns are not used. Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score. Empty and null texts
    add nothing, repeated rows count again, and an empty table gives no row.
    Scores are exact up to 5 * 10**15 occurrences of a phrase.
    """
    counts = stored(count_phrases(docs, longest, least))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    words = counts.where("phrase is null").groupBy("lang").agg(F.sum("times").alias("n"))

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    parts = counts.where("phrase is not null").select("lang", "phrase", "times")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size").cast("int") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    a, l, r = (f"CAST({c} AS DECIMAL(19,0))" for c in "alr")
    lowest = cuts.select("lang", "phrase", "a", F.struct(F.expr(f"(1000000 * ({a} * {a})) div ({l} * {r})").alias("score"), "k", "l", "r").alias("cut"))
    lowest = lowest.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    # Every shorter phrase inside a phrase, with how often the most frequent phrase around it stands.
    inner = phrases.where("size > 2").select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.col("size").cast("int") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("first"))
    inner = inner.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    free = lowest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    # Each language's best are those among the best of its parts, so no task gets all of its phrases.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        free = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return free.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
