"""Substring dedup over words: windows that occurred earlier are removed.

A window of ``4 * base`` words can only be repeated if the shorter windows
inside it are. So the search goes up in levels. In every full window one
window of ``base`` words is chosen by its hash, which equal windows choose
alike. Those found once in the corpus are dropped; the others are extended to
twice their length, and again those found once are dropped. What survives both
levels is compared at full length.

Consecutive full windows that chose the same short window travel as one row,
a run. Equal runs are settled as a whole, by a partial aggregation that keeps
the earliest; only the earliest copies of runs that differ around the same
core are compared window by window. No step gathers the rows of a group, so a
passage shared by a third of all documents costs one row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.tables import place_columns, stored

_OTHER = np.uint64(0xD6E8FEB86659FD93)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _runs_of(base: int):
    """Rows of runs: where they lie, the hashes at each level and of the whole run."""
    length = 4 * base

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in scan.slabs(batch["text"]):
                starts, ends, first = scan.words(data, offsets)
                sums = scan.running(scan.word_hashes(data, starts, ends))
                if len(starts) < length:
                    continue
                short = scan.every(sums, base)
                doc, at, size, chosen = scan.owned_runs(short, length - base + 1, first, length, split=2 * base)
                left = chosen - at > 2 * base
                side = left.astype(np.uint64)
                double = scan.stretch(sums, chosen - base * left, chosen - base * left + 2 * base)
                whole = scan.stretch(sums, at, at + size + length - 1)
                take = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(take), batch["twin"].take(take), pa.array((at - first[doc]).astype(np.int32)),
                     pa.array(size.astype(np.int32)), _signed(short[chosen] + side), _signed(double + side), _signed(whole)],
                    ["id", "twin", "at", "size", "level1", "level2", "whole"])

    return read


def _windows_of(base: int):
    """Each window of the listed runs, by two independent hashes."""
    length = 4 * base

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"]
            bounds = runs.offsets.to_numpy().astype(np.int64)
            flat = runs.flatten()
            run_at, run_size = (flat.field(k).to_numpy().astype(np.int64) for k in ("at", "size"))
            bounds = bounds - bounds[0]
            for row, data, offsets in scan.slabs(batch["text"]):
                starts, ends, first = scan.words(data, offsets)
                hashes = scan.word_hashes(data, starts, ends)
                n = len(offsets) - 1
                lo, hi = bounds[row], bounds[row + n]
                doc = np.repeat(np.arange(n), np.diff(bounds[row : row + n + 1]))
                size = run_size[lo:hi]
                begin = np.repeat(run_at[lo:hi] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                doc = np.repeat(doc, size)
                at = begin + first[doc]
                pair = [scan.stretch(scan.running(h), at, at + length) for h in (hashes, scan.mix(hashes ^ _OTHER))]
                take = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(take), batch["twin"].take(take), pa.array(begin.astype(np.int32)), *map(_signed, pair)],
                    ["id", "twin", "at", "hash", "check"])

    return read


def _without(base: int, schema: pa.Schema | None = None):
    """Count words and join those that no removed window covers."""
    length = 4 * base

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].to_pylist()
            totals, removed, kept = [], [], []
            for row, data, offsets in scan.slabs(batch["text"]):
                starts, ends, first = scan.words(data, offsets)
                gone = np.zeros(len(starts) + 1, np.int64)
                for i in range(len(offsets) - 1):
                    for s in spans[row + i] or ():
                        gone[first[i] + s["at"]] += 1
                        gone[first[i] + s["at"] + s["size"] + length - 1] -= 1
                stay = np.cumsum(gone[:-1]) == 0
                # A kept word takes the byte behind it along, which becomes the space between words.
                size = (ends - starts + 1)[stay]
                begins = np.cumsum(size) - size
                take = np.repeat(starts[stay] - begins, size) + np.arange(size.sum())
                joined = np.append(data, np.uint8(32))[take]
                joined[begins + size - 1] = 32
                before = np.concatenate([[0], np.cumsum(stay)])[first]
                at = np.append(begins, len(joined))[before]
                for i in range(len(offsets) - 1):
                    totals.append(int(first[i + 1] - first[i]))
                    removed.append(totals[-1] - int(before[i + 1] - before[i]))
                    kept.append(joined[at[i] : max(at[i], at[i + 1] - 1)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "n_words", "n_removed", "kept_text"])

    return read


def remove_repeated_windows(docs: DataFrame, base: int = 5) -> DataFrame:
    """Remove every word covered by a window of ``4 * base`` words that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start. Words are runs without ASCII white space, compared byte for byte.
    Windows are judged on the input, not on what is left.

    Returns the columns of ``docs`` but ``text``, and ``n_words``,
    ``n_removed`` and ``kept_text`` (the kept words joined by one space). A
    null text counts as empty; a null id sorts first; rows equal in id and
    text are one document, so neither copy empties the other.
    """
    others = [c for c in docs.columns if c != "text"]
    keyed = docs.select(*place_columns(), F.col("text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    runs = keyed.select("id", "twin", "text").mapInArrow(
        _runs_of(base), "id long, twin short, at int, size int, level1 long, level2 long, whole long")
    for level in ("level1", "level2"):
        again = runs.groupBy(level).agg(F.count("*").alias("n")).where("n > 1").select(level)
        runs = stored(runs.join(again, level, "left_semi").drop("level1"))

    place = F.struct("id", "twin", "at", "size")
    same = runs.groupBy("level2", "whole").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    copies = (runs.join(same.where("n > 1"), ["level2", "whole"])
              .where(F.struct("id", "twin", "at") != F.struct("first.id", "first.twin", "first.at"))
              .select("id", "twin", "at", "size"))
    mixed = same.groupBy("level2").agg(F.count("*").alias("kinds")).where("kinds > 1").select("level2")
    open_runs = (same.join(mixed, "level2", "left_semi").select("first.*")
                 .groupBy("id", "twin").agg(F.collect_list(F.struct("at", "size")).alias("runs")))
    windows = (keyed.join(open_runs.hint("shuffle_hash"), ["id", "twin"])
               .select("id", "twin", "text", "row", "runs")
               .mapInArrow(_windows_of(base), "id long, twin short, at int, hash long, check long"))
    earliest = (windows.groupBy("hash", "check").agg(F.min(F.struct("id", "twin", "at")).alias("first"), F.count("*").alias("n"))
                .where("n > 1"))
    later = (windows.join(earliest, ["hash", "check"]).where(F.struct("id", "twin", "at") != F.col("first"))
             .select("id", "twin", "at", F.lit(1).alias("size")))
    spans = (copies.unionByName(later).groupBy("id", "twin")
             .agg(F.collect_set(F.struct("at", "size")).alias("spans")))
    kinds = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return (keyed.join(spans.hint("shuffle_hash"), ["id", "twin"], "left").select("row", "text", "spans")
            .mapInArrow(_without(base), f"row struct<{kinds}>, n_words long, n_removed long, kept_text string")
            .select("row.*", "n_words", "n_removed", "kept_text"))
