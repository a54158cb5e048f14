"""Best-fit packing of documents into training sequences, with conflicts.

Documents are dealt over shards by hash, and each shard is packed by itself,
longest pieces first. Its open sequences are kept in the order of the room they
have left, each with bitmaps of the sources and duplicate clusters inside. A
piece goes to the first one, from the tightest fit upwards, whose bitmaps allow
it: no cluster twice in a sequence, no source more than ``per_source`` times.
If there is none, it opens a new sequence.

Documents longer than a sequence are cut into pieces; nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.tables import place_columns

#: Letters of text that are packed together; a shard is held in memory.
SHARD_CHARS = 24_000_000
#: Sequences looked at together in the search for a fit.
LOOK = 64


def _cut(capacity: int):
    """Cut texts into pieces of at most ``capacity`` words, as the bytes between them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in scan.slabs(batch["text"]):
                starts, _, first = scan.words(data, offsets)
                n = np.diff(first)
                pieces = np.maximum(1, -(-n // capacity))
                doc = np.repeat(np.arange(len(n)), pieces)
                nth = np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]
                begin = first[doc] + nth * capacity
                size = np.minimum(capacity, first[doc + 1] - begin)
                # A piece runs up to the next one's first word, so the pieces of a text add up to it.
                at = np.where(nth == 0, offsets[doc], np.append(starts, 0)[begin])
                bounds = pa.array(np.append(at, len(data)).astype(np.int32))
                text = pa.Array.from_buffers(pa.string(), len(doc), [None, bounds.buffers()[1], pa.py_buffer(data.tobytes())])
                take = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["shard"].take(take), batch["row"].take(take), batch["source"].take(take), batch["cluster"].take(take),
                     pa.array(nth), pa.array(nth * capacity), pa.array(size), text],
                    ["shard", "row", "source", "cluster", "piece", "first_word", "n_words", "text"])

    return read


def _bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bit of its own for each of the 64 most frequent keys, and a number for each other one that repeats.

    Bits are 0 and numbers are -1 where they do not apply; keys that occur once conflict with nothing.
    """
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    place = np.empty(len(times), np.int64)
    place[np.argsort(-times, kind="stable")] = np.arange(len(times))
    place, shared = place[number], times[number] > 1
    bits = np.where(shared & (place < 64), np.uint64(1) << (place % 64).astype(np.uint64), np.uint64(0))
    return bits, np.where(shared & (place >= 64), place, -1)


def best_fit(size: np.ndarray, source: np.ndarray, cluster: np.ndarray, capacity: int, per_source: int) -> np.ndarray:
    """The sequence of each piece; pieces come longest first.

    Bitmaps hold the frequent sources and clusters of a sequence. The others are
    counted by sequence, and looked up only for sequences that the bitmaps allow.
    """
    (source, rare_source), (cluster, rare_cluster) = _bits(source), _bits(cluster)
    inside: list[dict[tuple[str, int], int]] = []
    out = np.zeros(len(size), np.int64)
    # Open sequences by room left: the room, the number, the clusters, and the sources there once, twice, ...
    room, number = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    held = np.zeros((per_source + 1, len(size)), np.uint64)
    n = 0
    for k in range(len(size)):
        rare = [(key, most) for key, most in ((("source", int(rare_source[k])), per_source), (("cluster", int(rare_cluster[k])), 1)) if key[1] >= 0]
        at, found = int(np.searchsorted(room[:n], size[k])), -1
        while at < n and found < 0:
            part = slice(at, min(n, at + LOOK))
            free = at + np.flatnonzero(((held[0, part] & cluster[k]) | (held[per_source, part] & source[k])) == 0)
            found = next((int(j) for j in free if all(inside[number[j]].get(key, 0) < most for key, most in rare)), -1)
            at += LOOK
        if found < 0:
            left, name, marks = capacity - size[k], len(inside), np.zeros(per_source + 1, np.uint64)
            inside.append({})
        else:
            left, name, marks = room[found] - size[k], number[found], held[:, found].copy()
        for key, _ in rare:
            inside[name][key] = inside[name].get(key, 0) + 1
        marks[0] |= cluster[k]
        level = 1 + int(np.count_nonzero(marks[1:] & source[k]))
        if level <= per_source:
            marks[level] |= source[k]
        out[k] = name
        # Move the sequence down to the place of its new room; a new one comes in from the end.
        end = n if found < 0 else found
        to = int(np.searchsorted(room[:end], left))
        for row, value in ((room, left), (number, name), *zip(held, marks)):
            row[to + 1 : end + 1] = row[to:end]
            row[to] = value
        n += found < 0
        if n and room[0] == 0:  # full sequences leave
            full = int(np.searchsorted(room[:n], 1))
            for row in (room, number, *held):
                row[: n - full] = row[full:n]
            n -= full
    return out


def _pack(capacity: int, per_source: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_words", "descending"), ("cluster", "ascending"), ("piece", "ascending")]).combine_chunks()
        size = table["n_words"].to_numpy()
        some = size > 0
        sequence = np.full(len(size), -1)
        sequence[some] = best_fit(size[some], *(table[c].to_numpy()[some] for c in ("source", "cluster")), capacity, per_source)
        return table.append_column("sequence", pa.array(sequence)).select(
            ["shard", "sequence", "row", "piece", "first_word", "n_words", "text"])

    return pack


def pack_documents(docs: DataFrame, capacity: int = 4096, per_source: int = 4, cluster: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` words.

    ``docs`` has doc_id, text and source; ``cluster`` names a column whose
    equal values mark duplicates, which by default are equal texts. Pieces of
    one document count as different clusters, so they may share a sequence.

    Returns a row for each piece: the columns of ``docs`` but ``text``, and
    ``shard`` and ``sequence`` (together they name the training sequence),
    ``piece``, ``first_word``, ``n_words`` and ``piece_text``. The pieces of a
    text, joined, are the text. A document without a word is one piece of no
    words in sequence -1. A null source counts as one source.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = chars // SHARD_CHARS + 1
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    same = F.xxhash64(F.col(cluster) if cluster else F.col("text"))
    keyed = docs.select(F.pmod(F.xxhash64(*place_columns()), F.lit(shards)).alias("shard"), F.struct(*others).alias("row"),
                        F.xxhash64("source").alias("source"), same.alias("cluster"), "text")
    kinds = keyed.schema["row"].dataType.simpleString()
    facts = "piece long, first_word long, n_words long, text string"
    pieces = keyed.mapInArrow(_cut(capacity), f"shard long, row {kinds}, source long, cluster long, {facts}")
    pieces = pieces.withColumn("cluster", F.xxhash64("cluster", "piece"))
    return (pieces.groupBy("shard").applyInArrow(_pack(capacity, per_source), f"shard long, sequence long, row {kinds}, {facts}")
            .select("row.*", "shard", "sequence", "piece", "first_word", "n_words", F.col("text").alias("piece_text")))
