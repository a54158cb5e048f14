"""Exact top-k search over sparse vectors, block by block.

The index is cut into blocks of up to ``BLOCK_CHUNKS`` chunks, with chunks of
the same title side by side, and every block is summed up by the highest weight
of each term in it. The product of a message and that summary is the most any chunk
of the block can score. Blocks of messages meet all blocks of the index
(``operators.blocks``), and a message is scored against a block only where that
bound reaches the k-th best score that it has so far.

Messages that are alike in all terms the index knows are searched once. Neither
the index nor the messages pass through the driver, and no message-chunk pair
leaves a task unless it is among the message's k best there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.blocks import Best, best_of_all, pack
from caseflow.operators.features import tfidf_vectors
from caseflow.session import stored

BLOCK_CHUNKS = 2048
#: Messages that are scored together against a block.
TASK_MESSAGES = 2048
#: Chunks up to which one task goes through all blocks of the index.
PART_CHUNKS = 1 << 18
#: Scores are compared to nine places, so a bound this far below the floor may still tie with it.
TIE = 2e-9
#: Terms that more than one in this many message-chunk pairs share are multiplied as a dense matrix.
_COMMON = 128


def chunk_blocks(chunks: DataFrame, weights: DataFrame) -> DataFrame:
    """Index rows ``(block, place, postings)``; chunks without a known term are in no block.

    ``chunks`` has the order of the chunks as ``place``.
    """
    if "place" not in chunks.columns:
        chunks = placed_chunks(chunks)
    buckets = chunks.count() // BLOCK_CHUNKS + 1
    placed = chunks.select("path", "chunk_pos", "place", F.pmod(F.xxhash64("title"), F.lit(buckets)).alias("bucket"))
    # A title that many files share fills several blocks.
    parts = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CHUNKS).alias("parts"))
    part = F.pmod(F.xxhash64("path", "chunk_pos"), F.col("parts"))
    placed = placed.join(parts, "bucket").select("path", "chunk_pos", (F.shiftleft("bucket", 32) + part).alias("block"), "place")
    # Dealt by block, the postings are where both the chunks and the blocks are put together.
    return (weights.select("path", "chunk_pos", "term_id", "weight").join(placed, ["path", "chunk_pos"])
            .select("block", "place", "term_id", "weight").repartition("block")
            .groupBy("block", "place").agg(F.collect_list(F.struct("term_id", "weight")).alias("postings")))


def placed_chunks(chunks: DataFrame) -> DataFrame:
    """``(place, path, chunk_pos, title)``, where ``place`` ascends by path and position."""
    return stored(chunks.select("path", "chunk_pos", "title").orderBy("path", "chunk_pos")
                  .select(F.monotonically_increasing_id().alias("place"), "path", "chunk_pos", "title"))


def _flat(postings):
    """Row, term and weight of every posting of an Arrow list column."""
    lists = postings.combine_chunks()
    terms, weights = lists.flatten().flatten()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return rows, terms.to_numpy(), weights.to_numpy()


def _packed(ids: str, prefix: str = ""):
    """A block of sparse vectors as bytes: ids, and the postings by row (or, with a prefix, by term)."""
    def packed(rows):
        row, term, weight = _flat(rows["postings"])
        order = np.argsort(term, kind="stable") if prefix else slice(None)
        return {f"{prefix}ids": rows[ids].to_numpy().astype(np.int64).tobytes(), f"{prefix}rows": row[order].astype(np.int32).tobytes(),
                f"{prefix}terms": term[order].astype(np.int32).tobytes(), f"{prefix}weights": weight[order].astype(float).tobytes()}

    return packed


def _schema(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{name} binary" for name in ("ids", "rows", "terms", "weights"))


def _reached(rows, terms, weights, highest, best: Best):
    """The messages of a block that a chunk with these highest weights could still give a better score."""
    bounds = np.bincount(rows, weights * highest[terms], len(best.floor))
    return np.flatnonzero((bounds > 0) & (bounds >= best.floor - TIE))


def _score_blocks(block, best: Best):
    """Score a block of messages against a block of chunks; returns the messages that it took."""
    rows, terms, at, term = (np.frombuffer(block[name].as_buffer(), np.int32) for name in ("rows", "terms", "chunk_rows", "chunk_terms"))
    weights, weight = (np.frombuffer(block[name].as_buffer()) for name in ("weights", "chunk_weights"))
    places = np.frombuffer(block["chunk_ids"].as_buffer(), np.int64)
    size = 1 + max(terms.max(initial=0), term.max(initial=0))
    counts = np.bincount(term, minlength=size)
    starts = np.cumsum(counts) - counts
    highest = np.zeros(size)
    used = np.flatnonzero(counts)
    highest[used] = np.maximum.reduceat(weight, starts[used]) if len(used) else 0
    asking = _reached(rows, terms, weights, highest, best)
    if not len(asking):
        return asking
    number = np.full(len(best.floor), -1)
    number[asking] = np.arange(len(asking))
    of_asking = (number[rows] >= 0) & (counts[terms] > 0)
    rows, terms, weights = number[rows[of_asking]], terms[of_asking], weights[of_asking]

    common = counts * np.bincount(terms, minlength=size) * _COMMON > len(places) * len(asking)
    slot = np.cumsum(common) - 1
    dense, inside = np.zeros((common.sum(), len(places))), common[term]
    dense[slot[term[inside]], at[inside]] = weight[inside]
    messages, inside = np.zeros((len(asking), len(dense))), common[terms]
    messages[rows[inside], slot[terms[inside]]] = weights[inside]
    scores = np.matmul(messages, dense, out=best.room(len(asking), len(places)))

    rows, terms, weights = rows[~inside], terms[~inside], weights[~inside]
    n = counts[terms]
    posting = np.arange(n.sum()) + np.repeat(starts[terms] - (np.cumsum(n) - n), n)
    np.add.at(scores.reshape(-1), np.repeat(rows, n) * len(places) + at[posting], np.repeat(weights, n) * weight[posting])
    best.add(asking, places, scores)
    return asking


def search_rounds(queries: DataFrame, blocks: DataFrame, k: int, parts: int = 1) -> tuple[DataFrame, DataFrame]:
    """The best chunks of each message, ``(__id, place, score)``, and the blocks that it was scored against.

    ``queries`` has a row ``(__id, postings)`` for each message. The best are those
    of each of ``parts`` parts of the index; a message has up to ``k`` in every part.
    """
    pack_chunks = _packed("place", "chunk_")

    def packed_block(rows):
        import pyarrow as pa

        return pa.Table.from_pylist([{"block": rows["block"][0].as_py(), **pack_chunks(rows)}])

    chunks = blocks.groupBy("block").applyInArrow(packed_block, f"block long, {_schema('chunk_')}")
    asking = pack(queries, TASK_MESSAGES, _packed("__id"), _schema())
    found = best_of_all(asking, chunks, _score_blocks, k, 9, 0.0, parts)
    hits = found.select(F.col("id").alias("__id"), F.inline(F.arrays_zip(F.col("others").alias("place"), F.col("scores").alias("score"))))
    compared = best_of_all(asking, chunks, _score_blocks, k, 9, 0.0, parts, "block").withColumnRenamed("id", "__id")
    return hits, compared


def search(messages: DataFrame, chunks: DataFrame, vocabulary: DataFrame, weights: DataFrame, k: int,
           id_col: str = "msg_id", text: str = "text") -> DataFrame:
    """Exact cosine top-``k`` chunks per message: ``(id, rank, path, chunk_pos, title, score)``.

    Every chunk is ranked for every message, by the score to nine places, then
    path and chunk position. There is no threshold: a message that shares
    no term with the index gets the first ``k`` chunks at score 0.
    """
    key = F.unhex(F.sha2("text", 256)).alias("__text")
    asked = messages.select(id_col, F.coalesce(text, F.lit("")).alias("text"))
    texts = asked.select("text").distinct().select(key, "text")
    vectors = stored(tfidf_vectors(texts, "__text", vocabulary).where(F.size("postings") > 0))
    queries = stored(vectors.select("postings").distinct().withColumn("__id", F.monotonically_increasing_id()))
    placed = placed_chunks(chunks)
    hits, _ = search_rounds(queries, chunk_blocks(placed, weights), k, placed.count() // PART_CHUNKS + 1)

    ranked = hits.groupBy("__id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.round("score", 9)).alias("order"), "place", "score"))), 1, k).alias("hits"))
    kind = ranked.schema["hits"].dataType.simpleString()
    # The first k chunks fill up what shares no term with the message; k is a small search depth.
    first = placed.orderBy("place").limit(k).collect()
    fill = F.array(*[F.struct(F.lit(0.0), F.lit(r["place"]), F.lit(0.0)) for r in first]).cast(kind)
    ranked = ranked.withColumn("places", F.col("hits.place")).select("__id", F.posexplode(F.slice(F.concat(
        "hits", F.filter(fill, lambda f: ~F.array_contains(F.col("places"), f["place"]))), 1, k)).alias("rank", "hit"))
    # Titles are joined to the vectors' results, which are fewer than the messages'.
    named = (ranked.select("__id", (F.col("rank") + 1).alias("rank"), "hit.*").join(placed, "place").groupBy("__id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "path", "chunk_pos", "title", "score"))).alias("hits")))
    kind = named.schema["hits"].dataType.simpleString()
    unknown = F.array(*[F.struct(*map(F.lit, (n, r["path"], r["chunk_pos"], r["title"], 0.0))) for n, r in enumerate(first, 1)]).cast(kind)
    found = stored(queries.join(named, "__id").select("postings", "hits"))
    return (asked.select(id_col, key).join(vectors.join(found, "postings").select("__text", "hits"), "__text", "left")
            .select(id_col, F.inline(F.coalesce("hits", unknown))))
