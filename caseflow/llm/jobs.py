"""One job per corpus operator: ``(spark, data_dir)`` to its result over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.collocations import mine_phrases
from caseflow.llm.edit_fingerprints import fingerprint_texts
from caseflow.llm.language import fit_languages, identify_languages
from caseflow.llm.markov import score_texts
from caseflow.llm.merkle import fold_proof, proof_digest, prove_rows, row_digest
from caseflow.llm.mixing import mix_sources, tempered_shares, text_form
from caseflow.llm.near_copies import find_near_copies
from caseflow.llm.packing import pack_documents
from caseflow.llm.page_layouts import labelled_pages
from caseflow.llm.page_text import extract_pages, fit_page_model
from caseflow.llm.quality import judge_quality
from caseflow.llm.repeated_bytes import remove_repeated_bytes
from caseflow.llm.repeated_windows import remove_repeated_windows
from caseflow.llm.tables import stored

#: Part of the corpus's tokens that the mix keeps.
MIX_PART = 0.5


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occurred earlier in the corpus."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte strings that occur anywhere else in the corpus."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _in_fold(parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    model = fit_languages(docs.where(~_in_fold(4, 2)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by counts of repeats and by its distance from its language."""
    return judge_quality(_documents(spark, data_dir).select("doc_id", "text", "lang")).drop("lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return find_near_copies(docs, words=4, percent=80).select("doc_id", "n_shingles", "component_id", "kept")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a hidden Markov model learned from six sevenths of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text", (~_in_fold(7, 2)).alias("learn"))
    return score_texts(docs).select(
        "doc_id", _in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    return fingerprint_texts(_documents(spark, data_dir).select("doc_id", "text"))


def pack_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 4,096 words."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "source")
    return pack_documents(docs).select("doc_id", "source", "shard", "sequence", "piece", "first_word", "n_words")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Level sources and languages half-way, keep the shares of text forms, and draw the documents."""
    counted = docs.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    counted = stored(counted.select(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], "n_tokens",
                                    F.coalesce(text_form(F.col("text")), F.lit("note")).alias("topic")))
    targets = {c: tempered_shares(counted, c, power) for c, power in (("source", 0.5), ("lang", 0.5), ("topic", 1.0))}
    total = counted.agg(F.sum("n_tokens")).first()[0] or 0
    return mix_sources(counted, targets, tokens=MIX_PART * total)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its probability in the mix, and draw."""
    return mix_documents(_documents(spark, data_dir)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against one root, and show that a changed length is found out.

    ``folded_root`` is what the row leads to when it is checked. For one document
    in seven the checked row has an ``n_chars`` that is too large by one.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    checked = [F.col("n_chars") + F.when(changed, 1).otherwise(0) if c == "n_chars" else F.col(c) for c in columns]
    leaves = _documents(spark, data_dir).select(
        "doc_id", "lang", row_digest(*[F.col(c) for c in columns]).alias("leaf"), row_digest(*checked).alias("checked"))
    proven = prove_rows(leaves).withColumn("folded_root", fold_proof(F.col("checked"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that stick together most, for each language."""
    return mine_phrases(_documents(spark, data_dir).select("lang", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and the like."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_pages(pages, fit_page_model(labelled_pages()))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
