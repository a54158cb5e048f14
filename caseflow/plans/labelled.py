"""Jobs over the raw labelled export: dedupe, validation, profiling, splits
and TF-IDF features of the clean training table.

Each function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import cleaning, features, sampling
from caseflow.operators.classify import class_weights as _class_weights
from caseflow.operators.classify import training_rows
from caseflow.session import fresh_dir
from caseflow.sources import csv_io, folders
from caseflow.sources.tables import RAW_QUERIES, read_table


def raw_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_queries")


def clean_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training table: first row per exact text."""
    return cleaning.dedupe_exact(raw_queries(spark, data_dir), "text", "query_id")


def dedupe_labelled_queries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean training table with its reports, and return it as stored.

    Of each distinct exact text the row with the smallest query_id stays.
    Writes ``clean``, ``dedupe_report`` and ``label_distribution`` below
    ``out_dir``; rerunning replaces them, so the job is idempotent.
    """
    out_dir = out_dir or fresh_dir(spark, "clean-queries")
    clean_queries(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean")
    dedupe_report(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/dedupe_report")
    cleaning.label_distribution(clean).write.mode("overwrite").parquet(f"{out_dir}/label_distribution")
    return clean


def dedupe_export(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Clean a CSV export without row ids: the first row of each text, in export order.

    Writes ``clean`` (CSV with a header), ``dedupe_report`` and
    ``label_distribution`` below ``out_dir`` and returns the clean rows.
    """
    rows = folders.read_export(spark, export_dir)
    clean = cleaning.dedupe_exact(rows, "text", "place").drop("place")
    csv_io.write_messages(clean, f"{out_dir}/clean")
    clean = csv_io.read_messages(spark, f"{out_dir}/clean", folders.EXPORT)
    cleaning.dedupe_report(rows).write.mode("overwrite").parquet(f"{out_dir}/dedupe_report")
    cleaning.label_distribution(clean).write.mode("overwrite").parquet(f"{out_dir}/label_distribution")
    return clean


def dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_report(raw_queries(spark, data_dir), "text")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.label_distribution(clean_queries(spark, data_dir))


def intent_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.crosstab_counts(clean_queries(spark, data_dir))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conflicting_labels(raw_queries(spark, data_dir))


def folded_twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.folded_twin_groups(clean_queries(spark, data_dir))


def validate_raw_queries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw rows that can be trained on to ``out_dir/valid`` and the others, with
    their reason, to ``out_dir/quarantine``; return how many rows had each outcome."""
    out_dir = out_dir or fresh_dir(spark, "validated-queries")
    raw = raw_queries(spark, data_dir)
    cleaning.quarantine_raw_rows(raw, f"{out_dir}/quarantine").write.mode("overwrite").parquet(f"{out_dir}/valid")
    return cleaning.outcome_counts(cleaning.with_row_outcome(raw))


def csv_export_round_trip(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the clean table as CSV and read it back with the declared schema."""
    target = out_dir or fresh_dir(spark, "csv-export")
    csv_io.write_messages(clean_queries(spark, data_dir), target)
    return csv_io.read_messages(spark, target, RAW_QUERIES)


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_distinct_per_day(raw_queries(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.encode_labels(clean_queries(spark, data_dir), "intent")


def intent_rows(spark: SparkSession, data_dir: str,
                target: str = "intent") -> DataFrame:
    return training_rows(clean_queries(spark, data_dir), target)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_weights(intent_rows(spark, data_dir), "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = intent_rows(spark, data_dir)
    return sampling.stratified_split(rows, "label", "query_id", 0.2, 42).select(
        "query_id", "label", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = intent_rows(spark, data_dir)
    return sampling.stratified_folds(rows, "label", "query_id", 5, 42).select(
        "query_id", "label", "fold")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_counts(clean_queries(spark, data_dir), "query_id", "text")


def fit_vocabulary(spark: SparkSession, data_dir: str,
                   max_features: int = 3000) -> DataFrame:
    return features.fit_vocabulary(
        clean_queries(spark, data_dir).select("query_id", "text"), "query_id",
        "text", max_features)


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_queries(spark, data_dir).select("query_id", "text")
    vocab = features.fit_vocabulary(clean, "query_id", "text", 3000).cache()
    return features.tfidf_weights(clean, "query_id", vocab, "text").select(
        "query_id", "term", "weight")


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_vocabulary(
        clean_queries(spark, data_dir).select("query_id", "text"), "query_id",
        "text", 3000, 0.001)


def drop_blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_blank(read_table(spark, data_dir, "inbound_messages"))



# Check SQL (DuckDB dialect, input tables registered as views) for the
# jobs whose result plain SQL can state; the tests compare against them.

# Unicode white space, as a regular-expression character class.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

CLEAN_QUERIES_CTE = """
clean AS (
  SELECT query_id, created_at, source, text, intent, sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY query_id) AS rn
    FROM raw_queries) WHERE rn = 1)
"""

DEDUPE_LABELLED_QUERIES_SQL = "WITH " + CLEAN_QUERIES_CTE + "SELECT * FROM clean"

DEDUPE_REPORT_SQL = """
WITH s AS (
  SELECT count(*) AS n,
         count(DISTINCT text) + coalesce(max(CASE WHEN text IS NULL THEN 1 ELSE 0 END), 0) AS r
  FROM raw_queries)
SELECT n::BIGINT AS rows_before, (n - r)::BIGINT AS dropped,
       CASE WHEN n = 0 THEN NULL ELSE (n - r)::DOUBLE / n END AS dropped_share,
       r::BIGINT AS remaining
FROM s
"""

LABEL_DISTRIBUTION_SQL = "WITH " + CLEAN_QUERIES_CTE + """,
counts AS (
  SELECT 'intent' AS "column", intent AS label, count(*) AS n FROM clean
  WHERE intent IS NOT NULL GROUP BY intent
  UNION ALL
  SELECT 'sentiment', sentiment, count(*) FROM clean
  WHERE sentiment IS NOT NULL GROUP BY sentiment)
SELECT "column", label, n::BIGINT AS n,
       row_number() OVER (PARTITION BY "column" ORDER BY n DESC, label)::INTEGER AS rank
FROM counts
"""

INTENT_SENTIMENT_CROSSTAB_SQL = "WITH " + CLEAN_QUERIES_CTE + """
SELECT intent, sentiment, count(*)::BIGINT AS n FROM clean GROUP BY intent, sentiment
"""

CONFLICTING_LABELS_SQL = """
WITH groups AS (
  SELECT text, count(*)::BIGINT AS rows,
         list_sort(list_distinct(list(intent))) AS intents,
         list_sort(list_distinct(list(sentiment))) AS sentiments
  FROM raw_queries WHERE text IS NOT NULL GROUP BY text),
kept AS (
  SELECT text, intent AS kept_intent, sentiment AS kept_sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY query_id) AS rn
    FROM raw_queries WHERE text IS NOT NULL) WHERE rn = 1)
SELECT groups.*, kept.kept_intent, kept.kept_sentiment
FROM groups JOIN kept USING (text)
WHERE len(intents) > 1 OR len(sentiments) > 1
"""

VALIDATE_RAW_QUERIES_SQL = """
WITH o AS (
  SELECT CASE WHEN text IS NULL THEN 'null_text'
              WHEN NOT regexp_matches(text, '[^' || '""" + WHITE_SPACE_CLASS[1:-1] + """' || ']') THEN 'blank_text'
              WHEN intent IS NULL THEN 'null_intent'
              WHEN sentiment IS NULL THEN 'null_sentiment'
              ELSE 'valid' END AS outcome
  FROM raw_queries),
names AS (SELECT unnest(['null_text', 'blank_text', 'null_intent', 'null_sentiment', 'valid']) AS outcome)
SELECT names.outcome, count(o.outcome)::BIGINT AS rows
FROM names LEFT JOIN o ON names.outcome = o.outcome GROUP BY names.outcome
"""

_NORMALIZED_INTENT = (
    "nullif(lower(regexp_replace(intent, '^" + WHITE_SPACE_CLASS + "+|"
    + WHITE_SPACE_CLASS + "+$', '', 'g')), '')")

ENCODE_LABELS_SQL = "WITH " + CLEAN_QUERIES_CTE + """,
labels AS (SELECT DISTINCT """ + _NORMALIZED_INTENT + """ AS label FROM clean)
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
FROM labels WHERE label IS NOT NULL
"""

CLASS_WEIGHTS_SQL = "WITH " + CLEAN_QUERIES_CTE + """,
rows AS (SELECT """ + _NORMALIZED_INTENT + """ AS label FROM clean),
counts AS (SELECT label, count(*) AS n FROM rows WHERE label IS NOT NULL GROUP BY label)
SELECT label, n::BIGINT AS n,
       (sum(n) OVER () / (count(*) OVER () * n))::DOUBLE AS weight
FROM counts
"""

STRATIFIED_FOLDS_SQL = "WITH " + CLEAN_QUERIES_CTE + """,
rows AS (SELECT query_id, """ + _NORMALIZED_INTENT + """ AS label FROM clean),
labelled AS (SELECT * FROM rows WHERE label IS NOT NULL),
k AS (SELECT least(5, min(n)) AS k FROM (SELECT count(*) AS n FROM labelled GROUP BY label))
SELECT query_id, label,
       ((row_number() OVER (PARTITION BY label
         ORDER BY md5('42:' || query_id::VARCHAR), query_id) - 1) % (SELECT k FROM k))::INTEGER AS fold
FROM labelled
"""

TERMS_CTE = """
tokens AS (
  SELECT query_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}') AS tok
  FROM clean WHERE text IS NOT NULL),
terms AS (
  SELECT query_id,
         unnest(tok || list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) AS term
  FROM tokens)
"""

TERM_COUNTS_SQL = "WITH " + CLEAN_QUERIES_CTE + "," + TERMS_CTE + """
SELECT query_id, term, count(*)::BIGINT AS n FROM terms GROUP BY query_id, term
"""

FIT_VOCABULARY_SQL = "WITH " + CLEAN_QUERIES_CTE + "," + TERMS_CTE + """,
per_row AS (SELECT query_id, term, count(*) AS n FROM terms GROUP BY query_id, term),
stats AS (SELECT term, sum(n) AS cf, count(*) AS df FROM per_row GROUP BY term),
top AS (SELECT * FROM stats ORDER BY cf DESC, term LIMIT 3000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id,
       cf::BIGINT AS cf, df::BIGINT AS df,
       ln((1 + (SELECT count(*) FROM clean)) / (1 + df)) + 1 AS idf
FROM top
"""

DROP_BLANK_MESSAGES_SQL = """
SELECT * FROM inbound_messages
WHERE regexp_matches(text, '[^""" + WHITE_SPACE_CLASS[1:-1] + """]')
"""
