"""MinHash near-dedup with sequential Bayesian verification.

A document is the set of its distinct word shingles. Documents whose MinHash
signatures agree on a whole band are candidates. A candidate pair's signatures
are compared batch by batch: after each, the pair is dropped if the posterior
probability that its similarity reaches the threshold is below ``MISS``. What
survives is verified on the full sets.

A group of near copies must not become all its pairs. So documents with equal
sets are one node, and each node is first compared with the lowest node of every
band it is in. Pairs that survive form loose groups; nodes of different groups
that share a band are compared in blocks until no survivor crosses a group.
Every pair that may reach the threshold then lies inside one loose group.
There the full sets are compared, again in blocks of bounded size, and only
the links that join something are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.components import components
from caseflow.llm.tables import place_columns, stored

#: A pair at the threshold shares none of the bands with a probability of 5e-5.
BANDS, BAND_ROWS = 25, 5
#: Pairs less likely than this to reach the threshold are dropped.
MISS = 1e-6
#: Signature values compared at a time.
BATCH = 25
#: Most nodes, and about the most shingles, of one side of a block.
BLOCK, BLOCK_SHINGLES = 1024, 500_000

_SIZE = BANDS * BAND_ROWS
_KEYS = scan.mix(np.arange(1, 2 * _SIZE + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _KEYS[:_SIZE], _KEYS[_SIZE:] | np.uint64(1)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and where each text's begin.

    A text of fewer words is one shingle, one without words has none. A-Z
    count as a-z.
    """
    starts, ends, first = scan.words(data, offsets)
    sums = scan.running(scan.word_hashes(data, starts, ends, fold_case=True))
    n = np.diff(first)
    size = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), size)
    at = first[doc] + np.arange(len(doc)) - (np.cumsum(size) - size)[doc]
    hashes = scan.stretch(sums, at, np.minimum(at + words, first[doc + 1]))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def _names(hashes: np.ndarray, full: np.ndarray) -> np.ndarray:
    """128 bits that name each set, from sums that do not depend on order."""
    return np.stack([np.add.reduceat(scan.mix(h), full) for h in (hashes, hashes ^ _SECOND)], axis=1)


def _binary(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix; null where ``present`` is false."""
    width = rows.shape[1] * rows.itemsize
    at = np.concatenate([[0], np.cumsum(np.where(present, width, 0))]).astype(np.int32)
    bits = pa.array(present).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(present), [bits, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(rows))])


def _signatures(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in scan.slabs(batch["text"]):
                hashes, at = shingle_sets(data, offsets, words)
                size = np.diff(at)
                some = size > 0
                full = at[:-1][some]
                low = np.zeros((len(full), _SIZE), np.uint64)
                if len(full):
                    for k in range(_SIZE):
                        low[:, k] = np.minimum.reduceat((hashes ^ _FLIPS[k]) * _FACTORS[k], full)
                names = _names(hashes, full) if len(full) else np.zeros((0, 2), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(row, len(size)), pa.array(size, pa.int64()), _binary(names, some),
                     _binary(scan.mix(low).astype(np.uint16), some)], ["row", "n_shingles", "node", "signature"])

    return read


def fewest_matches(compared: int, threshold: float) -> int:
    """Fewest equal values among ``compared`` with which a pair goes on.

    With a flat prior, the similarity after m equal values of n has the
    distribution Beta(m + 1, n - m + 1), which exceeds t as often as n + 1
    draws of probability t succeed at most m times.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= MISS:
            return m
    return compared


def _survivors(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, cutoffs: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs (a, b) of rows, those that pass every batch, and their equal values."""
    keep, equal = np.arange(len(a)), np.zeros(len(a), np.int32)
    for begin, least in zip(range(0, _SIZE, BATCH), cutoffs):
        part = slice(begin, begin + BATCH)
        equal[keep] += (left[a[keep], part] == right[b[keep], part]).sum(1, dtype=np.int32)
        keep = keep[equal[keep] >= least]
    return keep, equal[keep]


def _matrix(column: pa.Array) -> np.ndarray:
    """Signatures as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    begin = column.offset * _SIZE * 2
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[begin : begin + len(column) * _SIZE * 2].view(np.uint16).reshape(-1, _SIZE)


def _prune(matrix: Callable, survivors: Callable):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = np.arange(batch.num_rows)
            keep, _ = survivors(matrix(batch["left"]), matrix(batch["right"]), each, each)
            yield batch.select(["a", "b"]).take(pa.array(keep))

    return read


def _partners(cell: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a block, each with those it is to be compared with: later ones, or all of the other part."""
    part = cell["part"].to_numpy()
    if cell["low"][0].as_py() == cell["high"][0].as_py():
        yield from ((k, np.arange(k + 1, len(part))) for k in range(len(part)))
    else:
        other = np.flatnonzero(part != part.min())
        yield from ((k, other) for k in np.flatnonzero(part == part.min()).tolist())


def _links(cell: pa.Table, found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    node = cell["node"].combine_chunks()
    return pa.RecordBatch.from_arrays([node.take(pa.array(pairs[:, k])) for k in (0, 1)], ["a", "b"])


def _across_groups(cell: pa.Table, matrix: Callable, survivors: Callable) -> pa.RecordBatch:
    """For each node of a band, its most similar survivor of another loose group."""
    signature, group = matrix(cell["signature"]), cell["lowest"].combine_chunks().dictionary_encode().indices.to_numpy()
    found = []
    for k, other in _partners(cell):
        other = other[group[other] != group[k]]
        keep, equal = survivors(signature, signature, np.full(len(other), k), other)
        if len(keep):
            found.append((k, int(other[keep[equal.argmax()]])))
    return _links(cell, found)


def _verified(cell: pa.Table, cutoffs: list[int], percent: int) -> pa.RecordBatch:
    """Links of a block by the full sets, without those between nodes already joined here."""
    signature = _matrix(cell["signature"])
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell["shingles"]]
    size = np.array([len(x) for x in sets])
    at = np.cumsum(size) - size
    kinds, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    has, joined, found = np.zeros(len(kinds), bool), np.arange(len(sets)), []
    for k, other in _partners(cell):
        other = other[joined[other] != joined[k]]
        other = other[_survivors(signature, signature, np.full(len(other), k), other, cutoffs)[0]]
        if not len(other):
            continue
        own = shingle[at[k] : at[k] + size[k]]
        has[own] = True
        common = np.add.reduceat(has[shingle], at, dtype=np.int64)[other]
        has[own] = False
        other = other[100 * common >= percent * (size[k] + size[other] - common)]
        groups, first = np.unique(joined[other], return_index=True)
        found += [(k, x) for x in other[first].tolist()]
        joined[np.isin(joined, groups)] = joined[k]
    return _links(cell, found)


def _blocks(use: Callable[..., pa.RecordBatch], *given: object):
    """Take nodes in, sorted by group and block, and use a block at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            key = np.stack([table[c].to_numpy() for c in ("key", "low", "high")])
            cut = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist()]
            for begin, end in zip(cut, cut[1:]):
                yield use(table.slice(begin, end - begin), *given)
            held = table.slice(cut[-1]).to_batches()
        if sum(b.num_rows for b in held):
            yield use(pa.Table.from_batches(held), *given)

    return read


def _in_blocks(nodes: DataFrame, parts: Column) -> DataFrame:
    """Deal the nodes of each ``key`` over ``parts`` and send every two parts to one task."""
    nodes = nodes.withColumn("parts", parts.cast("int")).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    cells = nodes.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with")).drop("with", "parts")
    return cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")


def _sets(words: int):
    """The full set of each listed text, if it is still the one of that name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["node"]
            for row, data, offsets in scan.slabs(batch["text"]):
                hashes, at = shingle_sets(data, offsets, words)
                some = np.flatnonzero(np.diff(at))
                if not len(some):
                    continue
                names = _names(hashes, at[some])
                same = [k for k, name in zip(some.tolist(), names) if name.tobytes() == wanted[row + k].as_py()]
                rows = batch.select(["node", "lowest", "signature"]).take(pa.array([row + k for k in same], pa.int64()))
                yield rows.append_column("shingles", pa.array([hashes[at[k] : at[k + 1]].tobytes() for k in same], pa.binary()))

    return read


def loose_groups(nodes: DataFrame, bands: int, width: int, matrix: Callable, survivors: Callable) -> DataFrame:
    """Join nodes into groups so that no surviving pair with an equal band crosses a group.

    ``nodes`` has node and signature, of which each band takes the next ``width``
    bytes. ``matrix`` reads a column of signatures as rows, and ``survivors``
    compares pairs of rows. Returns (node, lowest) for all nodes but the
    lowest of each group and those without a partner.
    """
    ends = "a {0}, b {0}".format(nodes.schema["node"].dataType.simpleString())
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda k: F.xxhash64(k, F.substring("signature", k * width + 1, F.lit(width))))
    banded = nodes.select("node", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"))

    left, right = (nodes.select(F.col("node").alias(a), F.col("signature").alias(b)) for a, b in (("a", "left"), ("b", "right")))
    hubs = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    loose = stored(hubs.join(left, "a").join(right, "b").mapInArrow(_prune(matrix, survivors), ends))
    while True:
        groups = components(loose)
        grouped = members.join(groups, "node", "left").select(
            F.col("band").alias("key"), "node", "n", F.coalesce("lowest", "node").alias("lowest"))
        mixed = grouped.groupBy("key").agg(F.min("lowest").alias("x"), F.max("lowest").alias("y")).where("x != y").select("key")
        cells = _in_blocks(grouped.join(mixed, "key").join(nodes.select("node", "signature"), "node"), F.ceil(F.col("n") / BLOCK))
        more = stored(cells.mapInArrow(_blocks(_across_groups, matrix, survivors), ends))
        if more.isEmpty():
            return groups
        loose = loose.unionByName(more)


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Links are transitive. Returns the columns of ``docs`` but ``text``, and
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and
    ``kept`` (whether this is that document). A text that is null or has no
    word is linked with nothing and kept. A document without an id is kept
    only if its whole group has none. A row that is there twice, id and text
    alike, is kept or dropped twice.
    """
    cutoffs = [fewest_matches(n, percent / 100) for n in range(BATCH, _SIZE + 1, BATCH)]
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    row = F.struct(F.struct(*others).alias("own"), *place_columns())
    kinds = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    signed = stored(docs.select(row.alias("row"), "text").mapInArrow(
        _signatures(words), f"row {kinds}, n_shingles long, node binary, signature binary"))
    place = F.min(F.struct("row.id", "row.twin")).alias("place")
    nodes = stored(signed.where("node is not null").groupBy("node", "signature").agg(place).select("node", "signature", "place.*"))

    groups = loose_groups(nodes.select("node", "signature"), BANDS, 2 * BAND_ROWS, _matrix, partial(_survivors, cutoffs=cutoffs))
    groups = groups.union(groups.select("lowest", "lowest").distinct())
    wanted = groups.join(nodes, "node").select("id", "twin", "node", "lowest", "signature")
    texts = docs.select(*place_columns(), F.col("text")).join(wanted.hint("shuffle_hash"), ["id", "twin"]).drop("id", "twin")
    sets = stored(texts.mapInArrow(_sets(words), "node binary, lowest binary, signature binary, shingles binary"))
    size = sets.groupBy("lowest").agg(F.count("*").alias("n"), F.sum(F.length("shingles") / 8).alias("total"))
    cells = _in_blocks(sets.join(size, "lowest").withColumn("key", F.xxhash64("lowest")),
                       F.ceil(F.greatest(F.col("n") / BLOCK, F.col("total") / BLOCK_SHINGLES)))
    grouped = components(cells.mapInArrow(_blocks(_verified, cutoffs, percent), "a binary, b binary"))

    labelled = signed.join(grouped, "node", "left").select(
        F.col("row.own").alias("row"), "n_shingles", F.coalesce("lowest", "node").alias("lowest"))
    smallest = labelled.where("lowest is not null").groupBy("lowest").agg(F.min("row.doc_id").alias("smallest"))
    component = F.when(F.col("lowest").isNull(), F.col("row.doc_id")).otherwise(F.col("smallest"))
    return (labelled.join(smallest, "lowest", "left")
            .select("row.*", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("row.doc_id")).alias("kept")))
