"""TF-IDF features: term counts, fitted vocabularies and unit-length weights.

Terms are the lower-cased unigrams and bigrams of ``functions.text``. Counting
terms within a row needs no shuffle (the row's bag is built with array
functions); corpus statistics need one shuffle keyed by term, with map-side
partial sums. The vocabulary is capped at ``max_features`` rows, which bounds
every broadcast of it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import explode_bag, with_term_bag

_POSTINGS = "array<struct<term_id: int, weight: double>>"


def term_counts(df: DataFrame, id_col: str, text: str = "text") -> DataFrame:
    """One row per (id, distinct term) with its count in the row."""
    bagged = with_term_bag(df.select(id_col, text), text, "bag")
    return explode_bag(bagged, id_col)


def _bagged(df: DataFrame, id_col: str, text: str) -> DataFrame:
    if "bag" in df.columns:
        return df
    return with_term_bag(df, text, "bag")


def fit_vocabulary(df: DataFrame, id_col: str, text: str = "text",
                   max_features: int = 3000) -> DataFrame:
    """The ``max_features`` terms with the largest total count, with smoothed IDF.

    Ties at the cut go to the smaller term (code point order). ``term_id`` is
    the position of the term in sorted order; ``idf = ln((1+N)/(1+df)) + 1``
    with N all rows, including those without tokens.
    """
    bagged = _bagged(df, id_col, text)
    stats = (explode_bag(bagged)
             .groupBy("term")
             .agg(F.sum("n").alias("cf"), F.count(F.lit(1)).alias("df")))
    return top_terms(stats, bagged.count(), max_features)


def top_terms(stats: DataFrame, n_rows: int, max_features: int) -> DataFrame:
    """The vocabulary from corpus counts ``(term, cf, df)`` over ``n_rows`` rows."""
    top = stats.orderBy(F.desc("cf"), F.asc("term")).limit(max_features)
    # At most max_features rows reach this window.
    by_term = Window.orderBy("term")
    return top.select(
        "term",
        (F.row_number().over(by_term) - 1).cast("int").alias("term_id"),
        F.col("cf").cast("long"), F.col("df").cast("long"),
        (F.log((F.lit(1.0) + F.lit(float(n_rows))) / (F.lit(1.0) + F.col("df")))
         + F.lit(1.0)).alias("idf"))


def _weigh(known):
    """For batches with a ``bag`` of term counts: ``postings`` in its place, by the vocabulary ``known``."""
    ids, idf = (known[name].to_numpy() for name in ("term_id", "idf"))

    def weigh(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        terms = known["term"].combine_chunks()
        for batch in batches:
            bag = batch.column("bag")
            n_rows = len(bag)
            row = np.repeat(np.arange(n_rows), pc.fill_null(pc.list_value_length(bag), 0).to_numpy(zero_copy_only=False))
            term, n = bag.flatten().flatten()
            at = pc.index_in(term.cast(terms.type), value_set=terms)
            inside = at.is_valid().to_numpy(zero_copy_only=False)
            row, n, at = row[inside], n.to_numpy(zero_copy_only=False)[inside], at.drop_null().to_numpy(zero_copy_only=False)
            order = np.lexsort((ids[at], row))
            row, at, weight = row[order], at[order], (n * idf[at])[order]
            weight /= np.sqrt(np.bincount(row, weight * weight, n_rows))[row]
            ends = np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)
            postings = pa.StructArray.from_arrays([pa.array(ids[at], pa.int32()), pa.array(weight)], ["term_id", "weight"])
            others = [name for name in batch.schema.names if name != "bag"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.ListArray.from_arrays(pa.array(ends), postings)], [*others, "postings"])

    return weigh


def weighted_rows(df: DataFrame, id_col: str, known, text: str = "text") -> DataFrame:
    """The vectors of ``tfidf_vectors`` under ``known``: an Arrow table (term, term_id, idf)."""
    bagged = _bagged(df if "bag" in df.columns else df.select(id_col, text), id_col, text).select(id_col, "bag")
    return bagged.mapInArrow(_weigh(known), f"`{id_col}` {bagged.schema[id_col].dataType.simpleString()}, postings {_POSTINGS}")


def tfidf_vectors(df: DataFrame, id_col: str, vocabulary: DataFrame, text: str = "text") -> DataFrame:
    """The unit-length TF-IDF vector of each row: ``(id, postings)``, ascending by term id.

    Terms outside the vocabulary are ignored, so a vector can be empty. Rows are
    weighted where they lie: only the vocabulary travels, nothing is shuffled.
    """
    return weighted_rows(df, id_col, vocabulary.select("term", "term_id", "idf").toArrow(), text)


def tfidf_weights(df: DataFrame, id_col: str, vocabulary: DataFrame,
                  text: str = "text") -> DataFrame:
    """The vectors of ``tfidf_vectors`` as rows ``(id, term, term_id, weight)``."""
    known = vocabulary.select("term", "term_id", "idf").toArrow()
    terms = F.broadcast(df.sparkSession.createDataFrame(known.select(["term", "term_id"])))
    return (weighted_rows(df, id_col, known, text).select(id_col, F.inline("postings"))
            .join(terms, "term_id").select(id_col, "term", "term_id", "weight"))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary of (term, n) rows."""
    import pandas as pd

    def summarise(batches):
        parts = [b for b in batches]
        if not parts:
            return
        frame = pd.concat(parts, ignore_index=True)
        if frame.empty:
            return
        counts = frame.groupby("term", sort=False)["n"].sum()
        if len(counts) > capacity:
            cut = counts.nlargest(capacity + 1).iloc[-1]
            counts = counts[counts > cut] - cut
        yield pd.DataFrame({"term": counts.index.astype(object),
                            "n": counts.values.astype("int64")})

    return summarise


def approx_vocabulary(df: DataFrame, id_col: str, text: str = "text",
                      max_features: int = 3000,
                      relative_error: float = 0.001) -> DataFrame:
    """Approximate top terms by total count with mergeable Misra-Gries summaries.

    Each partition keeps at most ``m = ceil(1 / relative_error) + max_features``
    counters, so every estimate is at most ``T / (m + 1)`` below the true
    count, ``T`` being the number of term occurrences. The shuffle moves at
    most ``m`` rows per partition instead of every distinct term.
    """
    import math

    capacity = int(math.ceil(1.0 / relative_error)) + max_features
    bagged = _bagged(df.select(id_col, text), id_col, text)
    occurrences = explode_bag(bagged)
    partial = occurrences.mapInPandas(_misra_gries(capacity),
                                      "term string, n long")
    merged = partial.groupBy("term").agg(F.sum("n").alias("n"))
    cut_row = (merged.orderBy(F.desc("n")).limit(capacity + 1)
               .agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("c"))
               .collect()[0])
    cut = cut_row["c"] if cut_row["k"] > capacity else 0
    return (merged.select("term", (F.col("n") - F.lit(cut)).alias("cf_estimate"))
            .where(F.col("cf_estimate") > 0)
            .orderBy(F.desc("cf_estimate"), F.asc("term"))
            .limit(max_features))
