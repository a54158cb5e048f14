"""Knowledge-base index and exact top-k retrieval over sparse TF-IDF vectors.

The index is three tables: chunks ``(path, chunk_pos, title, text)``, the
vocabulary ``(term, term_id, cf, df, idf)`` and unit-length chunk postings
``(path, chunk_pos, term, term_id, weight)``.

Search ranks *every* chunk for every message (see ``search``). Its candidates
are boosted by intent and reranked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import ascii_words, strip_ws, with_term_bag
from caseflow.operators.features import fit_vocabulary, tfidf_weights
from caseflow.operators.search import search

# Configuration tables (boost rules, reply phrases) larger than this are rejected.
MAX_CONFIG_ROWS = 100_000


@dataclass
class KbIndex:
    """A searchable knowledge-base index as three DataFrames."""

    chunks: DataFrame
    vocabulary: DataFrame
    weights: DataFrame

    def cache(self) -> "KbIndex":
        return KbIndex(self.chunks.cache(), self.vocabulary.cache(),
                       self.weights.cache())


def build_index(chunks: DataFrame, max_features: int = 2000) -> KbIndex:
    """Fit a vocabulary on the chunk texts and weight every chunk with it."""
    bagged = with_term_bag(chunks.select("path", "chunk_pos", "text"), "text", "bag")
    vocab = fit_vocabulary(bagged, "path", "text", max_features).cache()
    return KbIndex(chunks.select("path", "chunk_pos", "title", "text"), vocab,
                   chunk_vectors(bagged, vocab))


def chunk_vectors(bagged: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Unit TF-IDF postings of chunks that carry their term counts as ``bag``."""
    keyed = bagged.select(F.struct("path", "chunk_pos").alias("__key"), "bag")
    return tfidf_weights(keyed, "__key", vocabulary).select(
        F.col("__key.path").alias("path"),
        F.col("__key.chunk_pos").alias("chunk_pos"), "term", "term_id", "weight")


def index_summary(index: KbIndex) -> DataFrame:
    """Chunk titles with the number of vectors and their dimension."""
    vectors = index.chunks.count()
    dim = index.vocabulary.count()
    return index.chunks.select("path", "chunk_pos", "title",
                               F.lit(vectors).cast("long").alias("vectors"),
                               F.lit(dim).cast("long").alias("dim"))


def search_text(messages: DataFrame, index: KbIndex, k: int = 6,
                id_col: str = "msg_id", text: str = "text") -> DataFrame:
    """Exact cosine top-``k`` chunks per message: ``(id, rank, path, chunk_pos, title, score)``."""
    return search(messages, index.chunks, index.vocabulary, index.weights, k, id_col, text)


# --------------------------------------------------------------------------
# boost and rerank


def checked_rules(rules: DataFrame) -> DataFrame:
    """Distinct (intent, title) boost rules, bounded in size for broadcasting."""
    distinct = rules.select("intent", "title").distinct()
    n = distinct.count()
    if n > MAX_CONFIG_ROWS:
        raise ValueError(f"{n} boost rules; at most {MAX_CONFIG_ROWS} are supported")
    return distinct


def boost_by_intent(hits: DataFrame, rules: DataFrame, amount: float = 0.03,
                    intent: str = "intent") -> DataFrame:
    """Add ``boosted_score``: score plus ``amount`` when (intent, title) is a rule.

    Titles and intents are compared exactly; a rule listed twice boosts once;
    a null intent boosts nothing.
    """
    r = F.broadcast(checked_rules(rules).select(
        F.col("intent").alias("__ri"), F.col("title").alias("__rt"),
        F.lit(True).alias("__hit")))
    joined = hits.join(r, (hits[intent] == r["__ri"]) & (hits["title"] == r["__rt"]),
                       "left")
    return joined.withColumn(
        "boosted_score",
        F.when(F.col("__hit"), F.col("score") + F.lit(amount)).otherwise(F.col("score"))
    ).drop("__ri", "__rt", "__hit")


def search_depth(top_k, n_chunks: int):
    """Candidates fetched for a message: ``min(n_chunks, max(3*top_k, 6))``."""
    return F.least(F.lit(n_chunks), F.greatest(3 * top_k, F.lit(6)))


def retrieve_context(messages: DataFrame, index: KbIndex, rules: DataFrame,
                     id_col: str = "msg_id", text: str = "text",
                     intent: str = "intent", top_k="top_k",
                     default_top_k: int = 2,
                     amount: float = 0.03,
                     with_text: bool = True) -> DataFrame:
    """Over-fetch candidates, boost by intent, rerank and keep ``top_k``.

    ``top_k`` is a column name (null means ``default_top_k``) or an int; the
    search goes as deep as the message that asks for most needs. Only
    the over-fetched candidates are boosted; the rerank is stable, ordering by
    boosted score rounded to 9 places and then candidate rank.
    """
    n_chunks = index.chunks.count()
    if isinstance(top_k, str) and top_k in messages.columns:
        tk = F.coalesce(F.col(top_k), F.lit(default_top_k))
        deepest = messages.agg(F.max(tk)).first()[0] or default_top_k
        depth_max = min(n_chunks, max(3 * deepest, 6))
    else:
        tk = F.lit(int(top_k) if not isinstance(top_k, str) else default_top_k)
        depth_max = min(n_chunks, max(3 * int(top_k if not isinstance(top_k, str)
                                              else default_top_k), 6))
    msgs = messages.select(id_col, text, intent, tk.alias("__top_k"))
    hits = search_text(msgs, index, depth_max, id_col, text)
    cands = (hits.join(msgs.select(id_col, intent, "__top_k"), id_col)
             .where(F.col("rank") <= search_depth(F.col("__top_k"), n_chunks)))
    boosted = boost_by_intent(cands, rules, amount, intent)
    w = Window.partitionBy(id_col).orderBy(F.desc(F.round("boosted_score", 9)),
                                           F.asc("rank"))
    kept = (boosted.withColumn("__new", F.row_number().over(w).cast("int"))
            .where(F.col("__new") <= F.col("__top_k"))
            .select(id_col, F.col("__new").alias("rank"), "path", "chunk_pos",
                    "title", "score", "boosted_score"))
    if not with_text:
        return kept
    texts = index.chunks.select("path", "chunk_pos", "text")
    return kept.join(texts, ["path", "chunk_pos"]).select(
        id_col, "rank", "path", "chunk_pos", "title", "text", "score",
        "boosted_score")


# --------------------------------------------------------------------------
# sentences and replies

SENTENCE_SPLIT = r"(?U)(?<=[.!?])\s+|\n\n+"
HEADING_LINES = r"(?m)^#[^\n]*(?:\n|\z)"


def sentence_candidates(chunk_text, strip_headings: bool = False):
    """Ordered candidate sentences of a chunk text (array column)."""
    c = F.col(chunk_text) if isinstance(chunk_text, str) else chunk_text
    if strip_headings:
        c = F.regexp_replace(c, HEADING_LINES, "")
    pieces = F.transform(F.split(c, SENTENCE_SPLIT), lambda p: strip_ws(p))
    return F.filter(pieces, lambda p: (p != F.lit("")) & ~p.startswith("#"))


def split_sentences(chunks: DataFrame, strip_headings: bool = False) -> DataFrame:
    """One row per candidate sentence: ``(path, chunk_pos, sentence_pos, sentence)``."""
    return chunks.select("path", "chunk_pos", F.posexplode_outer(
        sentence_candidates("text", strip_headings)).alias("sentence_pos", "sentence")
    ).where(F.col("sentence").isNotNull()).select("path", "chunk_pos", F.col("sentence_pos").cast("int"), "sentence")


def best_sentence(query_text, chunk_text, strip_headings: bool = False,
                  fallback_chars: int = 400):
    """The candidate sharing most ASCII words with the query; earliest on ties.

    With no candidate, the first ``fallback_chars`` characters of the chunk.
    """
    q = F.col(query_text) if isinstance(query_text, str) else query_text
    c = F.col(chunk_text) if isinstance(chunk_text, str) else chunk_text
    cands = sentence_candidates(c, strip_headings)
    # The query's words travel beside each candidate, so they are extracted
    # once per message rather than once per candidate inside the lambda.
    n = F.size(cands)
    paired = F.arrays_zip(cands.alias("s"), F.array_repeat(ascii_words(q), n).alias("w"),
                          F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))).alias("i"))
    scored = F.transform(F.filter(paired, lambda p: p["s"].isNotNull()), lambda p: F.struct(
        F.size(F.array_intersect(p["w"], ascii_words(p["s"]))).alias("overlap"),
        (-p["i"]).alias("neg_pos"), p["s"].alias("sentence")))
    return F.when(F.size(cands) > 0, F.array_max(scored)["sentence"]).otherwise(
        F.substring(c, 1, fallback_chars))


def truncate_snippet(snippet, limit: int = 400):
    """Cut a snippet over ``limit`` characters back to its last full stop.

    The first ``limit`` characters lose everything from their last '.' on (if
    any) and gain a '.'.
    """
    s = F.col(snippet) if isinstance(snippet, str) else snippet
    head = F.substring(s, 1, limit)
    cut = F.regexp_replace(head, r"\.[^.]*\z", "")
    return F.when(F.char_length(s) > limit, F.concat(cut, F.lit("."))).otherwise(s)
