"""Hidden Markov language model over words, trained on a whole corpus.

Latent states emit word classes. Each common word is a class of its own; the
others share classes by how they end, and a word's share of its class comes
from its count in the corpus. Baum-Welch counts are summed per task over all
training texts, then across tasks by Spark; only the model itself, whose size
is fixed, goes through the driver. A text's likelihood is exact: the scaled
forward recursion runs over its whole word sequence and its end.

For training, texts are cut into pieces of ``PIECE`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm import scan
from caseflow.llm.tables import shared_value, stored

STATES = 8
#: Words with a class of their own, and classes that the other words share.
COMMON, ENDINGS = 16384, 256
#: Counts of so many words are sent to every task; the others are joined.
LISTED = 1 << 18
PASSES = 5
PIECE = 256

#: Stands for the end of a text among the word hashes.
END = np.uint64(1)


@dataclass
class Words:
    """The listed words by hash, and what a class's words share."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    #: For each class, log10 of what a word's count plus one is divided by; 0 where the class is one word.
    share: np.ndarray
    total: int
    distinct: int


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of its end, how each word ends, and where texts begin."""
    starts, ends, first = scan.words(data, offsets)
    hashes = scan.word_hashes(data, starts, ends, fold_case=True)
    last = scan.FOLDED[data[ends - 1]].astype(np.uint64)
    before = np.where(ends - starts > 1, scan.FOLDED[data[np.maximum(ends - 2, 0)]], 0).astype(np.uint64)
    ending = (scan.mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int16)
    return np.insert(hashes, first[1:], END), np.insert(ending, first[1:], 0), first + np.arange(len(first))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int16), np.zeros(0, np.int64))]
        for _, data, offsets in scan.slabs(batch["text"]):
            hashes, ending, _ = tokens(data, offsets)
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            found.append((word, ending[at], n))
        words, endings, times = (np.concatenate(part) for part in zip(*found))
        word, at, which = np.unique(words, return_index=True, return_inverse=True)
        n = np.bincount(which, times, len(word)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings[at]), pa.array(n)], ["word", "ending", "n"])


def list_words(counts: DataFrame) -> Words:
    """Number the classes and collect the most common words; ``counts`` has word, ending and n."""
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()
    word, n = (top[c].to_numpy() for c in ("word", "n"))
    classes = np.where(np.arange(len(word)) < COMMON, ENDINGS + np.arange(len(word)), top["ending"].to_numpy())
    whole = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    size, kinds = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    at = whole["ending"].to_numpy()
    size[at], kinds[at] = whole["n"].to_numpy(), whole["kinds"].to_numpy()
    total, distinct = int(size.sum()), int(kinds.sum())
    own = top["ending"].to_numpy()[:COMMON]
    size -= np.bincount(own, n[:COMMON], ENDINGS).astype(np.int64)
    kinds -= np.bincount(own, minlength=ENDINGS)
    share = np.concatenate([np.log10(size + kinds + 1), np.zeros(COMMON)])
    order = np.argsort(word.view(np.uint64))
    return Words(word.view(np.uint64)[order], n[order], classes[order].astype(np.uint16), share, total, distinct)


def _encode(sent):
    """Texts as class sequences, with what is known of their words' probabilities; unlisted words are named."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Words = sent()
        below = np.log10(words.total + words.distinct + 1)
        for batch in batches:
            for row, data, offsets in scan.slabs(batch["text"]):
                hashes, ending, first = tokens(data, offsets)
                at = np.searchsorted(words.hashes, hashes).clip(max=max(0, len(words.hashes) - 1))
                listed = words.hashes[at] == hashes if len(words.hashes) else np.zeros(len(hashes), bool)
                classes, count = ending.astype(np.uint16), np.zeros(len(hashes), np.int64)
                if len(words.hashes):
                    classes = np.where(listed, words.classes[at], classes)
                    count = np.where(listed, words.counts[at], 0)
                log = np.log10(count + 1)
                n = np.diff(first)
                sums = [np.add.reduceat(x, first[:-1]) for x in (listed.astype(np.int64), log - below, np.where(classes < ENDINGS, log, 0) - words.share[classes])]
                other = np.flatnonzero(~listed)
                bounds = pa.array(np.searchsorted(other, first).astype(np.int32))
                ends = pa.array((first * 2).astype(np.int32))
                sequence = pa.Array.from_buffers(pa.binary(), len(n), [None, ends.buffers()[1], pa.py_buffer(classes.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(row, len(n)), batch["key"].slice(row, len(n)), batch["learn"].slice(row, len(n)), pa.array(n),
                     *map(pa.array, sums), sequence, pa.ListArray.from_arrays(bounds, pa.array(hashes[other].view(np.int64)))],
                    ["row", "key", "learn", "n_tokens", "n_listed", "base", "within", "classes", "unlisted"])

    return read


@dataclass
class Chain:
    """Start and move probabilities of the states, and what each emits (class, state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _lanes(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order sequences by length and count those still running at each step."""
    order = np.argsort(-size, kind="stable")
    steps = np.arange(1, int(size.max(initial=0)) + 1)
    return order, begin[order], np.searchsorted(-size[order], -steps, "right")


def log_likelihood(chain: Chain, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each class sequence."""
    order, begin, live = _lanes(first[:-1], np.diff(first))
    total, state = np.zeros(len(order)), None
    for step, n in enumerate(live):
        state = (state[:n] @ chain.move if step else chain.start) * chain.emit[classes[begin[:n] + step]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(chain: Chain, classes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> Chain:
    """Expected starts, moves and emissions of sequences, by the forward and backward recursions."""
    _, begin, live = _lanes(begin, size)
    ahead, emitted = [], []
    for step, n in enumerate(live):
        emit = chain.emit[classes[begin[:n] + step]]
        state = (ahead[-1][:n] @ chain.move if step else chain.start) * emit
        scale = state.sum(1, keepdims=True)
        ahead.append(state / scale)
        emitted.append(emit / scale)
    moves, behind = np.zeros_like(chain.move), np.ones_like(ahead[-1])
    held = np.empty((int(live.sum()), len(chain.start)), chain.emit.dtype)
    which, at = np.empty(len(held), np.int64), 0
    for step in range(len(live) - 1, -1, -1):
        n = live[step]
        behind = np.concatenate([behind, np.ones((n - len(behind), len(chain.start)), behind.dtype)])
        held[at : at + n], which[at : at + n] = ahead[step] * behind, classes[begin[:n] + step]
        at += n
        if step:
            behind = emitted[step] * behind
            moves += ahead[step - 1][:n].T @ behind
            behind = behind @ chain.move.T
    emits = np.stack([np.bincount(which, held[:, k], len(chain.emit)) for k in range(len(chain.start))], axis=1)
    return Chain(held[at - live[0] :].sum(0), moves * chain.move, emits)


def _learn(sent):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain: Chain = sent()
        total = np.zeros((len(chain.emit) + STATES + 1, STATES))
        for batch in batches:
            for _, data, offsets in scan.slabs(batch["classes"]):
                classes, first = data.view(np.uint16), offsets // 2
                pieces = -(-np.diff(first) // PIECE)
                text = np.repeat(np.arange(len(pieces)), pieces)
                begin = first[text] + (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]) * PIECE
                found = expected_counts(chain, classes, begin, np.minimum(PIECE, first[text + 1] - begin))
                total += np.concatenate([found.emit, found.move, found.start[None]])
        some = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, k]) for k in range(STATES))],
                                         ["line", *(f"s{k}" for k in range(STATES))])

    return read


def train_chain(encoded: DataFrame) -> Chain:
    """Baum-Welch over all class sequences."""
    spread = np.random.default_rng(7)
    n = ENDINGS + COMMON
    total = np.concatenate([spread.uniform(0.5, 1.5, (n, STATES)), np.eye(STATES) * 8 + 1, np.ones((1, STATES))])
    columns = [f"s{k}" for k in range(STATES)]
    for k in range(PASSES + 1):
        emit, move, start = total[:n], total[n : n + STATES] + 0.1, total[-1] + 0.1
        emit = emit + 0.02 + 0.1 * emit.mean(1, keepdims=True)
        chain = Chain(*(x.astype(np.float32) for x in (start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))))
        if k == PASSES:
            return chain
        sent = shared_value(encoded.sparkSession, chain)
        sums = (encoded.select("classes").mapInArrow(_learn(sent), "line long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("line").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        if not k and sums.num_rows:  # the first emissions are the corpus counts, unevenly spread over the states
            uneven = total[:n]
            total = np.zeros_like(total)
            total[sums["line"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
            total[:n] = total[:n].sum(1, keepdims=True) * uneven / STATES
            continue
        total = np.zeros_like(total)
        total[sums["line"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)


def _score(sent):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain: Chain = sent()
        for batch in batches:
            score = [np.zeros(0)]
            for _, data, offsets in scan.slabs(batch["classes"], 8 * scan.SLAB_BYTES):
                score.append(log_likelihood(chain, data.view(np.uint16), offsets // 2))
            yield batch.drop_columns(["classes"]).append_column("chain", pa.array(np.concatenate(score)))

    return read


def score_texts(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """Score every text by a model learned from the rows where column ``learn`` is true.

    A-Z count as a-z; the end of a text is a token, so an empty or null text
    has one. Returns the columns of ``docs`` but ``text`` and ``learn``, and
    ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word
    counts) and ``score`` (by the hidden Markov model).
    """
    spark = docs.sparkSession
    counts = stored(docs.where(F.col(learn)).select("text").mapInArrow(_counts, "word long, ending short, n long")
                    .groupBy("word", "ending").agg(F.sum("n").alias("n")))
    words = list_words(counts)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", learn)])
    keyed = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("key"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"), "text")
    kinds = keyed.schema["row"].dataType.simpleString()
    facts = f"row {kinds}, key long, learn boolean, n_tokens long, n_listed long, base double, within double"
    encoded = stored(keyed.mapInArrow(_encode(shared_value(spark, words)), f"{facts}, classes binary, unlisted array<long>"))

    unlisted = encoded.select("key", F.explode("unlisted").alias("word")).groupBy("key", "word").agg(F.count("*").alias("times"))
    found = (unlisted.join(counts, "word").groupBy("key")
             .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log")))
    sent = shared_value(spark, train_chain(encoded.where("learn")))
    scored = encoded.drop("unlisted").mapInArrow(_score(sent), f"{facts}, chain double")
    log = F.coalesce("log", F.lit(0.0))
    return scored.join(found, "key", "left").select(
        "row.*", "n_tokens", (F.col("n_listed") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + log).alias("base_score"), (F.col("chain") + F.col("within") + log).alias("score"))
