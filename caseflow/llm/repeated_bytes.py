"""Suffix-array dedup: byte strings that occur anywhere else are removed.

The suffixes are sorted in shards, by induction. Every window of ``length``
bytes chooses one place inside it by the lowest hash of a short string there
(its anchor); equal windows choose alike, so all copies of a window meet in
the shard of their anchor. A shard's sample suffixes, those that begin at
anchors, reach the task already sorted: Spark's sort spills runs to disk and
merges them through a priority queue, so a shard may be far larger than
memory. From their order, and the common prefixes of neighbours, the order of
all earlier suffixes follows one character at a time: a suffix sorts by its
first character, then by the rank of the suffix behind it, and its common
prefix with a neighbour is one more than theirs. A window is repeated exactly
where that prefix reaches the window's length.

Three steps keep shards small. Anchors found once in the corpus are dropped.
Runs of windows that are equal as a whole are settled where they meet, and send
one copy to the sort, as a partner for others. An anchor
with more than ``slice_rows`` differing runs is dealt over several shards;
what finds no partner in its slice is matched across slices by a 128-bit
digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.tables import place_columns, stored

#: Bytes of the string whose hash chooses a window's anchor.
ANCHOR = 64
#: Fragments sorted together in memory; whole groups are added until there are so many.
BATCH_ROWS = 8192


def _runs_of(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in scan.slabs(batch["text"]):
                if len(data) < length:
                    continue
                sums = scan.running(scan.byte_codes(data))
                short = scan.every(sums, ANCHOR)
                doc, at, size, chosen = scan.owned_runs(short, length - ANCHOR + 1, offsets, length)
                whole = scan.stretch(sums, at, at + size + length - 1)
                take = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(take), batch["twin"].take(take), pa.array((at - offsets[doc]).astype(np.int32)),
                     pa.array(size.astype(np.int16)), pa.array((chosen - at).astype(np.int16)),
                     pa.array(short[chosen].view(np.int64)), pa.array(whole.view(np.int64))],
                    ["id", "twin", "at", "size", "lead", "anchor", "whole"])

    return read


def _fragments_of(length: int):
    """Cut the text of each listed run: before the anchor, and from the anchor on."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for k, runs in enumerate(batch["runs"].to_pylist()):
                text = texts[k].as_py()
                rows = [r | {"id": batch["id"][k].as_py(), "twin": batch["twin"][k].as_py(),
                             "head": text[r["at"] : r["at"] + r["lead"]],
                             "tail": text[r["at"] + r["lead"] : r["at"] + r["size"] + length - 1]} for r in runs]
                yield pa.RecordBatch.from_pylist(rows, schema=_FRAGMENT)

    return read


_FRAGMENT = pa.schema([
    ("id", pa.int64()), ("twin", pa.int16()), ("at", pa.int32()), ("size", pa.int16()), ("lead", pa.int16()),
    ("anchor", pa.int64()), ("slice", pa.int32()), ("slices", pa.int32()), ("head", pa.binary()), ("tail", pa.binary())])
_FRAGMENT_SQL = ("id long, twin short, at int, size short, lead short, anchor long, slice int, slices int, "
                 "head binary, tail binary")


def _matrix(column: pa.Array, width: int, backwards: bool = False) -> np.ndarray:
    """Byte strings as rows padded with zeros; ``backwards`` puts the last byte first."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.append(np.frombuffer(column.buffers()[2] or b"", np.uint8), np.uint8(0))
    out = np.zeros((len(column), width), np.uint8)
    steps = np.arange(width)
    for k in range(0, len(column), 1024):
        begin, end = at[k : k + 1025][:-1, None], at[k : k + 1025][1:, None]
        source = end - 1 - steps if backwards else begin + steps
        out[k : k + 1024] = np.where(steps < end - begin, data[np.clip(source, 0, len(data) - 1)], np.uint8(0))
    return out


class _Lowest:
    """Lowest value between two places of an array, from minima over powers of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.rows = [values]
        while 2 ** len(self.rows) <= len(values):
            half = 2 ** (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))
        self.table = np.zeros((len(self.rows), len(values)), values.dtype)
        for k, row in enumerate(self.rows):
            self.table[k, : len(row)] = row
        self.power = np.frexp(np.arange(len(values) + 1, dtype=np.float64))[1] - 1

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        k = self.power[last - first + 1]
        return np.minimum(self.table[k, first], self.table[k, last - (1 << k) + 1])


def _digest(heads: np.ndarray, tails: np.ndarray, k: int, back: int, length: int) -> bytes:
    window = heads[k, :back][::-1].tobytes() + tails[k, : length - back].tobytes()
    return hashlib.blake2b(window, digest_size=16).digest()


def induce(fragments: pa.Table, length: int, keep_first: bool = False) -> tuple[np.ndarray, list[tuple]]:
    """Find the repeated windows among fragments sorted by anchor and tail.

    With ``keep_first``, of equal windows the one with the lowest place is not marked.

    Returns a matrix with a row per fragment that is true where the window
    that begins so many bytes before the anchor has an equal; and, for
    anchors dealt over several slices, (digest, fragment, bytes before the
    anchor) of one window of each kind, with fragment -1 if it has an equal.
    """
    n = fragments.num_rows
    if keep_first:
        places = fragments.select(["id", "twin"]).append_column("anchor_at", pc.add(fragments["at"], fragments["lead"].cast(pa.int32())))
        place = np.empty(n, np.int64)
        place[pc.sort_indices(places, [(c, "ascending") for c in places.column_names]).to_numpy()] = np.arange(n)
    lead = fragments["lead"].to_numpy().astype(np.int64)
    nearest = lead - fragments["size"].to_numpy() + 1
    group = np.stack([fragments["anchor"].to_numpy(), fragments["slice"].to_numpy()])
    sliced = fragments["slices"].to_numpy() > 1
    reach = int(lead.max()) + 1
    tails, heads = _matrix(fragments["tail"], length), _matrix(fragments["head"], reach, backwards=True)
    # Common prefix of each sample suffix with the one before it; -1 where the anchor changes.
    common = np.full(n, -1, np.int16)
    unlike = tails[1:] != tails[:-1]
    common[1:] = np.where(unlike.any(1), unlike.argmax(1), length)
    common[1:][(group[:, 1:] != group[:, :-1]).any(0)] = -1
    prefix = _Lowest(common)
    kind = np.cumsum(common < 0)
    order = np.arange(n)
    found = np.zeros((n, reach), bool)
    pending: list[tuple] = []
    for back in range(reach):
        if back:
            order = order[lead[order] >= back]
            letters = heads[order, back - 1]
            by_letter = np.argsort(letters, kind="stable")
            order, letters = order[by_letter], letters[by_letter]
            before = kind[order]
            kind[order] = np.cumsum(np.append(True, (letters[1:] != letters[:-1]) | (before[1:] != before[:-1])))
        here = order[nearest[order] <= back]
        if not len(here):
            continue
        equal = np.flatnonzero(kind[here[1:]] == kind[here[:-1]])
        equal = equal[prefix.between(here[equal] + 1, here[equal + 1]) + back >= length]
        if keep_first:
            leads = np.ones(len(here), bool)
            leads[equal + 1] = False
            lowest = np.minimum.reduceat(place[here], np.flatnonzero(leads))
            first = place[here] == lowest[np.cumsum(leads) - 1]
            found[here[~first], back] = True
            for k in here[first & sliced[here]].tolist():
                pending.append((_digest(heads, tails, k, back, length), k, back))
            continue
        found[here[equal], back] = found[here[equal + 1], back] = True
        if sliced.any():
            leads = np.ones(len(here), bool)
            leads[equal + 1] = False
            for k in here[leads & sliced[here]].tolist():
                pending.append((_digest(heads, tails, k, back, length), -1 if found[k, back] else k, back))
    return found, pending


_SPAN = pa.schema([("id", pa.int64()), ("twin", pa.int16()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())])
_SPAN_SQL = "id long, twin short, start int, end int, digest binary"


def _repeats_in(fragments: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch:
    found, pending = induce(fragments, length, keep_first)
    at, lead = (fragments[k].to_numpy().astype(np.int64) for k in ("at", "lead"))
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, nearest = np.nonzero(edge == 1)
    furthest = np.nonzero(edge == -1)[1] - 1
    one = np.array([[k, back] for _, k, back in pending], np.int64).reshape(-1, 2)
    alone = one[:, 0] >= 0
    rows = np.concatenate([row, one[:, 0]])
    anchor = at[rows] + lead[rows]
    start = anchor - np.concatenate([furthest, one[:, 1]])
    end = anchor - np.concatenate([nearest, one[:, 1]]) + length
    take, blank = pa.array(rows.clip(0)), np.concatenate([np.zeros(len(row), bool), ~alone])
    columns = [fragments[k].combine_chunks().take(take) for k in ("id", "twin")]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(start.astype(np.int32), mask=blank), pa.array(end.astype(np.int32), mask=blank),
         pa.array([None] * len(row) + [d for d, _, _ in pending], pa.binary())], schema=_SPAN)


def _sorted_repeats(length: int, keep_first: bool):
    """Take sorted fragments in, a batch of whole groups at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BATCH_ROWS:
                continue
            table = pa.Table.from_batches(held)
            anchor, part = table["anchor"].to_numpy(), table["slice"].to_numpy()
            last = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield _repeats_in(table.slice(0, cut).combine_chunks(), length, keep_first)
            held = table.slice(cut).combine_chunks().to_batches()
        if held and sum(b.num_rows for b in held):
            yield _repeats_in(pa.Table.from_batches(held).combine_chunks(), length, keep_first)

    return read


def _without(whole_characters: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            rows = []
            for k, spans in enumerate(batch["spans"].to_pylist()):
                text = texts[k].as_py() or b""
                kept, end, n_spans, started = [], 0, 0, False
                for s in sorted(spans or (), key=lambda s: s["start"]):
                    if s["start"] > end or not started:
                        kept.append(text[end : s["start"]])
                        n_spans += 1
                    started, end = True, max(end, s["end"])
                kept.append(text[end:])
                if whole_characters and n_spans:
                    kept = [piece.decode("utf-8", "ignore").encode() for piece in kept]
                left = b"".join(kept)
                rows.append((len(text), len(text) - len(left), n_spans, left))
            long = pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate((long, long, long, pa.binary())))],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return read


def remove_repeated_bytes(docs: DataFrame, length: int = 400, slice_rows: int = 16384,
                          whole_characters: bool = False, keep_first: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are read as UTF-8; a string never crosses a document, may overlap
    its copy in the same document, and is judged on the input. All copies go,
    the first included.

    Returns the columns of ``docs`` but ``text``, and ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed stretches) and ``kept`` (the
    other bytes, joined). A null text counts as empty. A row that is there
    twice, id and text alike, is two documents, each a copy of the other.

    With ``keep_first`` the copy with the lowest ``doc_id`` stays (in one
    document, the first), so no string leaves the corpus. Rows equal in id and
    text are then one document, and keep the same.

    A cut may split a character. With ``whole_characters`` the rest of it goes
    too, so that ``kept`` is valid text again.
    """
    others = [c for c in docs.columns if c != "text"]
    keyed = docs.select(*place_columns(), F.col("text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    runs = keyed.select("id", "twin", "text").mapInArrow(
        _runs_of(length), "id long, twin short, at int, size short, lead short, anchor long, whole long")
    # All runs of an anchor meet once. Only those with a partner there are written.
    alike = Window.partitionBy("anchor", "whole")
    by_place = alike.orderBy("id", "twin", "at")
    met = (runs.repartition("anchor").select("*", F.row_number().over(by_place).alias("number"), F.rank().over(by_place).alias("rank"))
           .withColumn("copies", F.count("*").over(alike))
           .withColumn("kinds", F.count(F.when(F.col("number") == 1, 1)).over(Window.partitionBy("anchor"))))
    met = stored(met.where("copies > 1 or (kinds > 1 and number = 1)"))

    copied = met.where("copies > 1 and rank > 1" if keep_first else "copies > 1")
    copied = copied.select("id", "twin", F.col("at").alias("start"), (F.col("at") + F.col("size") + (length - 1)).alias("end"))
    slices = F.ceil(F.col("kinds") / slice_rows).cast("int")
    open_runs = (met.where("kinds > 1 and number = 1")
                 .select("*", slices.alias("slices"), F.pmod(F.xxhash64("whole"), slices).cast("int").alias("slice"))
                 .groupBy("id", "twin").agg(F.collect_list(F.struct("at", "size", "lead", "anchor", "slice", "slices")).alias("runs")))
    fragments = (keyed.join(open_runs.hint("shuffle_hash"), ["id", "twin"]).select("id", "twin", "text", "row", "runs")
                 .mapInArrow(_fragments_of(length), _FRAGMENT_SQL))
    spans = (fragments.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice", "tail")
             .mapInArrow(_sorted_repeats(length, keep_first), _SPAN_SQL))
    # A window without an equal in its slice counts if another slice has it too.
    slot = F.coalesce("digest", F.concat_ws(":", "id", "twin", "start").cast("binary"))
    sorted_out = (spans.groupBy(slot.alias("slot"), F.col("digest").isNull().alias("settled"))
                  .agg(F.count("*").alias("n"), F.collect_list(F.when(F.col("start").isNotNull(), F.struct("id", "twin", "start", "end"))).alias("found"))
                  .where("settled or n > 1"))
    if keep_first:
        later = F.filter("found", lambda span: F.col("settled") | (span != F.array_min("found")))
        sorted_out = sorted_out.withColumn("found", later)
    sorted_out = sorted_out.select(F.inline("found"))
    by_doc = copied.unionByName(sorted_out).groupBy("id", "twin").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kinds = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return (keyed.join(by_doc.hint("shuffle_hash"), ["id", "twin"], "left").select("row", "text", "spans")
            .mapInArrow(_without(whole_characters), f"row struct<{kinds}>, n_bytes long, n_removed long, n_spans long, kept binary")
            .select("row.*", "n_bytes", "n_removed", "n_spans", "kept"))
