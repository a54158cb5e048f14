"""Knowledge-base documents: version resolution and section chunking.

A document is cut into chunks with array functions inside its own row, so
chunking is a narrow (shuffle-free) step however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import crlf_to_lf, strip_ws

SECTION_SPLIT = r"\n(?=## )"
SUBSECTION_SPLIT = r"\n(?=### )"
# Title: the rest of the first line after the hashes and following blanks.
SECTION_TITLE = r"^##[^\S\n]*([^\n]*)"
SUBSECTION_TITLE = r"^###[^\S\n]*([^\n]*)"
UNTITLED = "Untitled"
POLICIES_TITLE = "Company Policies"


def current_documents(kb_files: DataFrame) -> DataFrame:
    """Latest version per path (by updated_at, then version id), tombstones removed.

    CRLF line ends become LF. The winner is a partial ``max`` of a struct, so
    the shuffle carries one row per path and partition.
    """
    latest = (kb_files.groupBy("path")
              .agg(F.max(F.struct("updated_at", "file_version_id",
                                  "is_deleted", "body")).alias("v")))
    return (latest.where(~F.col("v.is_deleted"))
            .select("path", F.col("v.file_version_id").alias("file_version_id"),
                    F.col("v.updated_at").alias("updated_at"),
                    crlf_to_lf(F.col("v.body")).alias("text")))


def _section_pieces(text, skip_prefix: str):
    pieces = F.transform(F.split(text, SECTION_SPLIT), lambda p: strip_ws(p))
    return F.filter(pieces, lambda p: (p != F.lit("")) &
                    ~p.startswith(F.lit(skip_prefix)))


def _section_title(piece):
    return F.when(piece.startswith("##"),
                  F.regexp_extract(piece, SECTION_TITLE, 1)).otherwise(F.lit(UNTITLED))


def chunk_sections(docs: DataFrame, skip_prefix: str = "# ",
                   text: str = "text", key: str = "path") -> DataFrame:
    """One titled row per ``## `` section: ``(path, section_pos, title, text)``."""
    return (docs.select(key, F.posexplode_outer(_section_pieces(F.col(text), skip_prefix))
                        .alias("section_pos", "text"))
            .where(F.col("text").isNotNull())
            .select(key, F.col("section_pos").cast("int"),
                    _section_title(F.col("text")).alias("title"), "text"))


def _subsection_chunks(piece):
    """The ``### `` children of a section; the parent heading piece and any
    other piece without a ``###`` title are dropped."""
    subs = F.transform(F.split(piece, SUBSECTION_SPLIT), lambda p: strip_ws(p))
    titled = F.transform(subs, lambda s: F.struct(
        F.regexp_extract(s, SUBSECTION_TITLE, 1).alias("title"), s.alias("text")))
    return F.filter(titled, lambda c: c["text"].startswith("###")
                    & (c["title"] != F.lit("")))


def _expand(piece, split_titles: tuple[str, ...]):
    title = _section_title(piece)
    whole = F.array(F.struct(title.alias("title"), piece.alias("text")))
    return (F.when(strip_ws(title).isin(*split_titles), _subsection_chunks(piece))
            .otherwise(whole))


def chunk_documents(docs: DataFrame, skip_prefix: str = "# ",
                    split_titles: tuple[str, ...] = (POLICIES_TITLE,),
                    text: str = "text", key: str = "path") -> DataFrame:
    """Final chunks ``(path, chunk_pos, title, text)`` of each document.

    Sections are cut at ``## `` headings; sections whose stripped title is in
    ``split_titles`` are replaced by their ``### `` children, losing the
    parent's own prose. Chunk text keeps its heading line.
    """
    pieces = _section_pieces(F.col(text), skip_prefix)
    chunks = F.flatten(F.transform(pieces, lambda p: _expand(p, split_titles)))
    return (docs.select(key, F.posexplode_outer(chunks).alias("chunk_pos", "c"))
            .where(F.col("c").isNotNull())
            .select(key, F.col("chunk_pos").cast("int"),
                    F.col("c.title").alias("title"), F.col("c.text").alias("text")))


def chunk_subsections(sections: DataFrame,
                      split_titles: tuple[str, ...] = (POLICIES_TITLE,),
                      key: str = "path") -> DataFrame:
    """Replace the named sections of section rows by their ``### `` children.

    ``chunk_pos`` numbers the resulting chunks within each document.
    """
    expanded = sections.select(
        key, "section_pos",
        F.posexplode_outer(_expand(F.col("text"), split_titles)).alias("sub_pos", "c")
    ).where(F.col("c").isNotNull())
    order = Window.partitionBy(key).orderBy("section_pos", "sub_pos")
    return expanded.select(
        key, (F.row_number().over(order) - 1).cast("int").alias("chunk_pos"),
        F.col("c.title").alias("title"), F.col("c.text").alias("text"))
