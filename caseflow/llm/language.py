"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled sample text recognises every
substring of that sample. A text is cut greedily into the longest phrases that
the automaton knows; text in the sample's language needs few. The phrase count
is normalised by the text's length and, since a longer sample knows more
phrases, by the logarithm of the sample's length. The lowest value wins.

The sample is bounded by ``rows_per_language`` and ``chars_per_row``; all
texts are parsed in whole, many pieces at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.tables import shared_value

UNKNOWN = "und"
#: Long texts are parsed in pieces of so many bytes; each begins a new phrase.
PIECE = 1024

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class PhraseModel:
    """The suffix automata of several languages in one transition table.

    State 0 means no transition; state 1 knows nothing and ends a phrase at
    once, which makes an unseen letter a phrase of its own.
    """

    def __init__(self, samples: dict[str, bytes]) -> None:
        self.languages = sorted(samples)
        coded = {k: _LETTERS[np.frombuffer(samples[k], np.uint8)] for k in self.languages}
        seen = np.unique(np.concatenate([*coded.values(), np.array([32], np.uint8)]))
        self.codes = np.zeros(256, np.uint8)
        self.codes[seen] = np.arange(1, len(seen) + 1)
        self.codes = self.codes[_LETTERS]
        width = len(seen) + 1
        rows = [np.zeros((2, width), np.int32)]
        roots, total = [], 2
        for name in self.languages:
            table = _automaton(self.codes[coded[name]].tolist(), width)
            table = np.where(table >= 0, table + total, 0).astype(np.int32)
            table[0][table[0] == 0] = 1
            rows.append(table)
            roots.append(total)
            total += len(table)
        self.table = np.concatenate(rows).ravel()
        self.width, self.roots = width, np.array(roots, np.int32)
        self.cost = np.log2([max(2, len(samples[k])) for k in self.languages])

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Normalised phrases, in bits a byte, of each text under each language."""
        size = np.diff(offsets)
        pieces = -(-size // PIECE)
        text = np.repeat(np.arange(len(size)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = offsets[text] + nth * PIECE
        length = np.minimum(PIECE, offsets[text + 1] - begin)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        codes = self.codes[data].astype(np.int64)
        n_lang = len(self.roots)
        phrases = np.ones((n_lang, len(text)), np.int32)
        state = np.repeat(self.roots[:, None], len(text), axis=1).astype(np.int64)
        live = np.searchsorted(-length, -np.arange(1, PIECE + 1), "right")
        root_rows = self.roots.astype(np.int64)[:, None] * self.width
        for step in range(int(length.max(initial=0))):
            n = live[step]
            letter = codes[begin[:n] + step]
            new = self.table[state[:, :n] * self.width + letter]
            ended = np.nonzero(new == 0)
            phrases[ended] += 1
            new[ended] = self.table[root_rows[ended[0], 0] + letter[ended[1]]]
            state[:, :n] = new
        total = np.stack([np.bincount(text, p, len(size)) for p in phrases], axis=1)
        return total * self.cost / np.maximum(1, size)[:, None]


def _automaton(letters: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a text; -1 where there is none, the root first."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in letters:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(moves), width), -1, np.int32)
    for k, out in enumerate(moves):
        table[k, list(out)] = list(out.values())
    return table


def fit_languages(labelled: DataFrame, rows_per_language: int = 24, chars_per_row: int = 1500) -> PhraseModel:
    """Build the automata from a bounded sample of labelled rows (columns text and lang).

    Each language gives the texts with the lowest hashes, so the sample does
    not depend on how the table is laid out.
    """
    text = F.lower(F.substring("text", 1, chars_per_row))
    ranked = Window.partitionBy("lang").orderBy("hash", "text")
    rows = (labelled.where("lang is not null").where(has_letter(F.col("text")))
            .select("lang", F.xxhash64("text").alias("hash"), text.alias("text"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= rows_per_language)
            .select("lang", "text").collect())
    samples: dict[str, list[str]] = {}
    for r in sorted(rows):
        samples.setdefault(r["lang"], []).append(r["text"])
    return PhraseModel({k: " ".join(v).encode() for k, v in samples.items()})


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: PhraseModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns of ``docs``; only ``text`` is read.

    The score is how far the winner's phrase count lies below the runner-up's,
    from 0 (a tie, which goes to the first language by name) to 1. A text that
    is null or has no letter gets ``und`` and 0, as does every text if no
    language was learned.
    """
    sent = shared_value(docs.sparkSession, model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent()
        for batch in batches:
            best, margin = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, data, offsets in scan.slabs(batch["text"], 4 * scan.SLAB_BYTES):
                bits = known.bits(data, offsets)
                best.append(bits.argmin(1))
                low = np.sort(bits, axis=1)
                rest = low[:, 1] if low.shape[1] > 1 else np.full(len(low), np.inf)
                margin.append(1 - low[:, 0] / np.where(rest > 0, rest, 1))
            name = pa.array(known.languages, pa.string()).take(pa.array(np.concatenate(best)))
            yield pa.RecordBatch.from_arrays([batch["row"], name, pa.array(np.concatenate(margin))], ["row", "lang", "score"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kinds = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    letters = has_letter(F.col("row.text"))
    if not model.languages:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (docs.select(row.alias("row"), F.lower("text").alias("text"))
            .mapInArrow(read, f"row {kinds}, lang string, score double")
            .select("row.*", F.when(letters, F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(letters, F.col("score")).otherwise(0.0).alias("score")))
