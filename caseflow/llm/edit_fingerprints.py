"""Document fingerprints by randomised edit embedding.

A random walk copies a text into a longer string: at each step it writes the
letter it stands on, and a coin that depends on step and letter says whether it
moves on. All texts share the coins, so after an edit two walks soon fall into
step again, and a small edit distance becomes a small Hamming distance. The
fingerprint samples the long string at ``SLOTS`` places; of each it keeps eight
bits of the letter there and the two that follow. Two close fingerprints are
equal in a whole band of slots at least. So all pairs within a band are compared
on all slots, but for those that are already joined by other links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.near_copies import loose_groups
from caseflow.llm.tables import place_columns, shared_value, stored

SLOTS = 64
#: Equal slots from which two texts count as close: four fifths.
CLOSE = 52
#: The slots that close texts may differ in leave one of so many bands untouched.
BANDS = SLOTS - CLOSE + 1
BAND_SLOTS = -(-SLOTS // BANDS)
#: Steps after which the coins repeat.
PERIOD = 1 << 13
#: Texts walked side by side hold about so many letters.
WALK_CHARS = 1 << 21
#: The table is cut into ranges of ids of about so many rows, but no more ranges than MOST_RANGES.
RANGE_ROWS, MOST_RANGES = 2048, 10_000


def _waits() -> np.ndarray:
    """How many further steps the walk stays on a letter, by step and letter code."""
    coins = np.random.default_rng(11).integers(0, 2, (PERIOD, 256), np.uint8)
    coins[-1] = 1
    wait = np.zeros((PERIOD, 256), np.uint8)
    for step in range(PERIOD - 2, -1, -1):
        wait[step] = np.where(coins[step] == 1, 0, wait[step + 1] + 1)
    return wait.ravel()


def _places() -> list[np.ndarray]:
    """For each slot, the sampled place by length: the last of the listed ones that is inside.

    They are the successive minima of a random order of all places, so texts
    of similar length are sampled at the same places.
    """
    draw, slots = np.random.default_rng(12), []
    for _ in range(SLOTS):
        places = [1]
        while places[-1] < 1 << 40:
            places.append(int(places[-1] / (1 - draw.random())) + 1)
        slots.append(np.array(places, np.int64))
    return slots


def _fingerprints(texts: list[str], waits: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    """A row of ``SLOTS`` bytes for each text; an empty one has zeros."""
    out = np.zeros((len(texts), SLOTS), np.uint8)
    order = sorted((k for k, t in enumerate(texts) if t), key=lambda k: -len(texts[k]))
    while order:
        total = np.cumsum([len(texts[k]) for k in order])
        some, order = np.split(np.array(order), [max(1, int(np.searchsorted(total, WALK_CHARS)))])
        order = order.tolist()
        size = np.array([len(texts[k]) for k in some])
        letters = np.frombuffer("".join(texts[k] for k in some).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        end = np.cumsum(size)
        begin = end - size
        mixed = scan.mix(letters + np.uint64(1))
        code = (mixed & np.uint64(255)).astype(np.int64)
        after = np.append(mixed, np.zeros(2, np.uint64))
        second, third = after[1:-1].copy(), after[2:].copy()
        second[end - 1] = third[end - 1] = third[np.maximum(end - 2, 0)] = 0
        read = (scan.mix(mixed + second * np.uint64(3) + third * np.uint64(5)) & np.uint64(255)).astype(np.uint8)
        step, reached = np.zeros(len(some), np.int64), np.empty(len(letters), np.int64)
        live = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
        for k, n in enumerate(live.tolist()):
            at = begin[:n] + k
            now = step[:n]
            reached[at] = now
            now += waits[(now & (PERIOD - 1)) * 256 + code[at]]
            now += 1
        sampled = np.stack([p[np.searchsorted(p, step, "right") - 1] - 1 for p in places], axis=1)
        for k in range(len(some)):
            walk = reached[begin[k] : end[k]]
            out[some[k]] = read[begin[k] + np.searchsorted(walk, sampled[k], "right") - 1]
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal slots."""
    return (left == right).mean(axis=-1)


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(sent):
    """Take texts in, sorted by range and place; each range ends with a copy of the next one's first text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, walk = None, sent()
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                table = pa.Table.from_batches(([held] if held else []) + [batch.slice(begin, 1024)]).combine_chunks()
                texts = [t or "" for t in table["text"].to_pylist()]
                same = np.flatnonzero((np.diff(table["range"].to_numpy()) == 0) & ~table["copied"].to_numpy(zero_copy_only=False)[:-1])
                changed = [_edited(texts[k], texts[k + 1]) for k in same]
                prints = _fingerprints(texts + changed, *walk)
                own, following, edited = prints[same], prints[same + 1], prints[len(texts) :]
                yield pa.RecordBatch.from_arrays([
                    table["row"].combine_chunks().take(pa.array(same)), pa.array([len(texts[k]) for k in same], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                    *(pa.array([p.tobytes().hex() for p in rows], pa.string()) for rows in (own, edited)),
                    pa.array(likeness(own, edited)), pa.array(likeness(own, following))],
                    ["row", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                held = table.slice(len(texts) - 1).to_batches()[0]

    return read


def _with_next(keyed: DataFrame) -> DataFrame:
    """Cut the table into ranges of ids and end each with a copy of the text that follows it."""
    ranges = min(MOST_RANGES, -(-keyed.count() // RANGE_ROWS))
    number = keyed.withColumn("number", F.col("id").cast("double"))
    cuts = number.approxQuantile("number", [k / ranges for k in range(1, ranges)], 1 / (4 * ranges)) if ranges > 1 else []
    bucket = Bucketizer(splits=[-np.inf, *sorted(set(cuts) or {0.0}), np.inf], inputCol="number", outputCol="range")
    ranged = bucket.transform(number).drop("number")
    first = ranged.groupBy("range").agg(F.min(F.struct("id", "twin")).alias("first"))
    # One row for each range: at most MOST_RANGES of them are sorted in one task, and sent to all.
    order = Window.orderBy("range")
    whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = first.select("range", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("next"))
    copies = ranged.drop("range").join(F.broadcast(following.select("range", "next.*")), ["id", "twin"])
    return (ranged.withColumn("copied", F.lit(False)).unionByName(copies.withColumn("copied", F.lit(True)))
            .repartition("range").sortWithinPartitions("range", "copied", "id", "twin"))


def _slots(column: pa.Array) -> np.ndarray:
    """Fingerprints as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    begin = column.offset * SLOTS
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[begin : begin + len(column) * SLOTS].reshape(-1, SLOTS)


def _close(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs (a, b) of rows, those that are close, and their equal slots."""
    equal = (left[a] == right[b]).sum(1, dtype=np.int32)
    keep = np.flatnonzero(equal >= CLOSE)
    return keep, equal[keep]


def link_close(prints: DataFrame) -> DataFrame:
    """Add ``near_id``: the lowest id that close fingerprints lead to, if it is lower than the text's own.

    ``prints`` has doc_id and fingerprint. Links are transitive, and none is left out.
    """
    kinds = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    nodes = stored(kinds.select(F.monotonically_increasing_id().alias("node"), F.unhex("fingerprint").alias("signature"), "first", "last"))
    groups = loose_groups(nodes.select("node", "signature"), BANDS, BAND_SLOTS, _slots, _close)
    grouped = nodes.join(groups, "node", "left").withColumn("lowest", F.coalesce("lowest", "node"))
    smallest = grouped.groupBy("lowest").agg(F.min("first").alias("smallest"))
    near = (grouped.join(smallest, "lowest").where("last > smallest")
            .select(F.lower(F.hex("signature")).alias("fingerprint"), "smallest"))
    return prints.join(near, "fingerprint", "left").select(
        *[F.col(f"`{c}`") for c in prints.columns], F.when(F.col("doc_id") > F.col("smallest"), F.col("smallest")).alias("near_id"))


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and measure how an edit and the next text change it.

    The edited text has its last half replaced by the beginning of the next
    text by ``doc_id``; the last text's next is the first. Returns the columns
    of ``docs`` but ``text``, and ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``near_id`` (see ``link_close``). A null text is empty, and two empty texts
    are alike. Null ids come first; rows that share an id follow each other.
    Columns of ``docs`` with the name of a new one are replaced.
    """
    docs = docs.drop("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "near_id")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    keyed = docs.select(*place_columns(), F.struct(*others).alias("row"), "text")
    kinds = keyed.schema["row"].dataType.simpleString()
    sent = shared_value(docs.sparkSession, (_waits(), _places()))
    prints = stored(_with_next(keyed).mapInArrow(
        _compare(sent), f"row {kinds}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                        "near_edited double, near_next double"))
    return link_close(prints.select("row.*", *prints.columns[1:]))
