"""Knowledge-base jobs: resolve file versions, chunk, index, search, rerank,
pick sentences and draft replies, plus reports on retrieval.

Messages for retrieval are either the clean labelled queries (with their
stored intent, keyed by ``query_id``) or the inbound messages (keyed by
``msg_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import explode_bag, has_visible_char, utc_day, with_term_bag
from caseflow.operators import chunking, cleaning, retrieval
from caseflow.operators.replies import ReplyPhrases, draft_reply as _draft
from caseflow.plans.labelled import clean_queries
from caseflow.session import fresh_dir
from caseflow.sources import folders, store
from caseflow.sources.tables import read_table


def current_kb_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunking.current_documents(read_table(spark, data_dir, "kb_files"))


def chunk_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunking.chunk_sections(current_kb_documents(spark, data_dir), "# ")


def chunk_subsections(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunking.chunk_subsections(chunk_sections(spark, data_dir))


def kb_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final chunks of the current documents."""
    return chunking.chunk_documents(current_kb_documents(spark, data_dir), "# ")


def kb_index(spark: SparkSession, data_dir: str,
             max_features: int = 2000) -> retrieval.KbIndex:
    """Chunks, vocabulary and unit chunk vectors, cached for reuse."""
    chunks = kb_chunks(spark, data_dir).cache()
    index = retrieval.build_index(chunks, max_features)
    return retrieval.KbIndex(chunks, index.vocabulary.cache(), index.weights.cache())


def _store_index(spark: SparkSession, index: retrieval.KbIndex, out_dir: str) -> DataFrame:
    store.save_index(index, out_dir)
    retrieval.index_summary(index).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return store.load_index(spark, out_dir).chunks


def build_kb_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the index of the current files and its summary below ``out_dir``; return the stored chunks."""
    return _store_index(spark, kb_index(spark, data_dir), out_dir or fresh_dir(spark, "kb-index"))


def index_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Index a folder of markdown files: ``(file, chunk_pos, title, text)``.

    Writes the index and its summary below ``out_dir``, and returns the stored chunks.
    """
    chunks = chunking.chunk_documents(folders.read_documents(spark, folder), "# ").cache()
    return _store_index(spark, retrieval.build_index(chunks).cache(), out_dir).withColumnRenamed("path", "file")


def kb_chunk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return kb_index(spark, data_dir).weights.select("path", "chunk_pos", "term",
                                                    "weight")


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.index_summary(kb_index(spark, data_dir))


def inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank inbound messages, one row per msg_id."""
    return cleaning.one_per_key(
        cleaning.drop_blank(read_table(spark, data_dir, "inbound_messages")), "msg_id")


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled queries with a visible character, labels as stored."""
    return clean_queries(spark, data_dir).where(has_visible_char("text")).select(
        "query_id", "text", "intent", "sentiment")


def search_text(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return retrieval.search_text(inbound(spark, data_dir), kb_index(spark, data_dir),
                                 k, "msg_id", "text")


def save_load_index(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Store the index, reload it in a new session, and search inbound messages with it."""
    target = out_dir or fresh_dir(spark, "kb-index")
    store.save_index(kb_index(spark, data_dir), target)
    later = spark.newSession()
    return retrieval.search_text(inbound(later, data_dir), store.load_index(later, target), 6, "msg_id", "text")


def boost_by_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = labelled_messages(spark, data_dir)
    hits = retrieval.search_text(msgs, kb_index(spark, data_dir), 6, "query_id", "text")
    with_intent = hits.join(msgs.select("query_id", "intent"), "query_id")
    return retrieval.boost_by_intent(
        with_intent, read_table(spark, data_dir, "boost_rules"), 0.03).select(
        "query_id", "rank", "path", "chunk_pos", "title", "score", "boosted_score")


def _labelled_context(spark: SparkSession, data_dir: str, top_k: int = 2,
                      index: retrieval.KbIndex | None = None) -> DataFrame:
    msgs = labelled_messages(spark, data_dir)
    return retrieval.retrieve_context(
        msgs, index or kb_index(spark, data_dir),
        read_table(spark, data_dir, "boost_rules"), "query_id", "text", "intent",
        top_k=top_k)


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled_context(spark, data_dir, 2)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.split_sentences(kb_chunks(spark, data_dir))


def _best_sentences(spark: SparkSession, data_dir: str,
                    strip_headings: bool) -> DataFrame:
    msgs = labelled_messages(spark, data_dir).select("query_id", "text")
    top = _labelled_context(spark, data_dir, 2).where(F.col("rank") == 1).select(
        "query_id", F.col("text").alias("chunk_text"))
    return msgs.join(top, "query_id").select(
        "query_id", retrieval.best_sentence("text", "chunk_text", strip_headings)
        .alias("sentence"))


def best_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _best_sentences(spark, data_dir, False)


def best_sentence_without_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _best_sentences(spark, data_dir, True)


def truncate_snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_sentence(spark, data_dir).select(
        "query_id", retrieval.truncate_snippet("sentence", 400).alias("snippet"))


def draft_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = labelled_messages(spark, data_dir)
    phrases = ReplyPhrases.from_table(read_table(spark, data_dir, "reply_phrases"))
    context = _labelled_context(spark, data_dir, 2)
    return _draft(msgs, context, phrases, "query_id", "text", "intent", "sentiment")


def rerank_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored intent: messages, and how often boosting changes the top or the set."""
    msgs = labelled_messages(spark, data_dir)
    index = kb_index(spark, data_dir)
    raw = (retrieval.search_text(msgs, index, 2, "query_id", "text")
           .groupBy("query_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "path", "chunk_pos")))
                .alias("raw")))
    reranked = (_labelled_context(spark, data_dir, 2, index)
                .groupBy("query_id")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "path", "chunk_pos")))
                     .alias("new")))

    def keys(c):
        return F.array_sort(F.transform(F.col(c), lambda x: F.struct(x["path"],
                                                                      x["chunk_pos"])))

    both = (msgs.select("query_id", "intent").join(raw, "query_id", "left")
            .join(reranked, "query_id", "left"))
    top_changed = ((F.col("raw")[0]["path"] != F.col("new")[0]["path"]) |
                   (F.col("raw")[0]["chunk_pos"] != F.col("new")[0]["chunk_pos"]))
    return both.groupBy("intent").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.coalesce(top_changed, F.lit(False)), 1).otherwise(0))
        .cast("long").alias("changed_top"),
        F.sum(F.when(F.coalesce(keys("raw") != keys("new"), F.lit(False)), 1)
              .otherwise(0)).cast("long").alias("changed_set"))


def top_title_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = labelled_messages(spark, data_dir).select("query_id", "intent")
    top = _labelled_context(spark, data_dir, 2).where(F.col("rank") == 1).select(
        "query_id", "title")
    counts = msgs.join(top, "query_id").groupBy("intent", "title").agg(
        F.count(F.lit(1)).alias("messages"))
    from pyspark.sql import Window
    per_intent = Window.partitionBy("intent")
    return counts.withColumn(
        "share", F.col("messages") / F.sum("messages").over(per_intent))


def validate_boost_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseflow.operators.cleaning import encode_labels
    rules = read_table(spark, data_dir, "boost_rules")
    listed = rules.groupBy("intent", "title").agg(F.count(F.lit(1)).alias("listed"))
    chunk_titles = kb_chunks(spark, data_dir).groupBy("title").agg(
        F.count(F.lit(1)).alias("chunks"))
    labels = encode_labels(clean_queries(spark, data_dir), "intent").select(
        F.col("label").alias("intent"), F.lit(True).alias("known"))
    return (listed.join(chunk_titles, "title", "left")
            .join(labels, "intent", "left")
            .select("intent", "title", F.col("listed").cast("long"),
                    F.coalesce("chunks", F.lit(0)).cast("long").alias("chunks"),
                    F.coalesce("known", F.lit(False)).alias("intent_known")))


def no_match_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and channel: messages, and those sharing no term with the index."""
    msgs = inbound(spark, data_dir).select("msg_id", "channel", "sent_at", "text")
    vocab = kb_index(spark, data_dir).vocabulary.select("term")
    bagged = with_term_bag(msgs, "text", "bag")
    matched = (explode_bag(bagged, "msg_id").select("msg_id", "term")
               .join(F.broadcast(vocab), "term", "left_semi")
               .select("msg_id").distinct()
               .withColumn("matched", F.lit(True)))
    return (msgs.join(matched, "msg_id", "left")
            .groupBy(utc_day("sent_at").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.when(F.col("matched").isNull(), 1).otherwise(0))
                 .cast("long").alias("no_match")))


# Check SQL (DuckDB dialect) of the version resolution.
CURRENT_KB_DOCUMENTS_SQL = """
SELECT path, file_version_id, updated_at, replace(body, chr(13) || chr(10), chr(10)) AS text
FROM (SELECT *, row_number() OVER (PARTITION BY path
                                   ORDER BY updated_at DESC, file_version_id DESC) AS rn
      FROM kb_files)
WHERE rn = 1 AND NOT is_deleted
"""
