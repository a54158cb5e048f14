"""Dedupe, validation and profiling of labelled and inbound messages.

Every grouping here is a partial (map-side) aggregation: a key repeated on a
third of all rows collapses to one row per partition before the shuffle, so
hot message templates do not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.text import fold_text, has_visible_char, normalized_label, utc_day


def dedupe_exact(df: DataFrame, key: str = "text",
                 order_by: str = "query_id") -> DataFrame:
    """Keep the first row (smallest ``order_by``) for each exact ``key`` value.

    Null keys form one group. The winner is the minimum of a struct that
    starts with ``order_by``, which is deterministic and partially aggregable.
    """
    others = [c for c in df.columns if c not in (key, order_by)]
    kept = (df.groupBy(key)
            .agg(F.min(F.struct(order_by, *others)).alias("__first")))
    return kept.select(*[
        (F.col(key) if c == key else F.col(f"__first.{c}")).alias(c)
        for c in df.columns])


def dedupe_report(df: DataFrame, key: str = "text") -> DataFrame:
    """Rows before, rows dropped, share dropped and rows remaining."""
    per_key = df.groupBy(key).count()
    return (per_key.agg(F.sum("count").alias("rows_before"),
                        F.count(F.lit(1)).alias("remaining"))
            .select(F.coalesce("rows_before", F.lit(0)).cast("long")
                    .alias("rows_before"),
                    (F.coalesce("rows_before", F.lit(0)) - F.col("remaining"))
                    .cast("long").alias("dropped"),
                    F.try_divide(
                        (F.col("rows_before") - F.col("remaining"))
                        .cast("double"), F.col("rows_before")
                    ).alias("dropped_share"),
                    F.col("remaining").cast("long")))


def label_distribution(df: DataFrame,
                       columns=("intent", "sentiment")) -> DataFrame:
    """Count per label of each column, largest first, ranked within column."""
    stacked = None
    for c in columns:
        part = (df.where(F.col(c).isNotNull())
                .groupBy(F.col(c).alias("label")).count()
                .select(F.lit(c).alias("column"), "label",
                        F.col("count").alias("n")))
        stacked = part if stacked is None else stacked.unionByName(part)
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("label"))
    return stacked.withColumn("rank", F.row_number().over(w).cast("int"))


def crosstab_counts(df: DataFrame, a: str = "intent",
                    b: str = "sentiment") -> DataFrame:
    """Counts for every (a, b) pair present; nulls form their own groups."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))


def conflicting_labels(raw: DataFrame, key: str = "text",
                       order_by: str = "query_id") -> DataFrame:
    """Texts whose copies carry different intents or sentiments."""
    grouped = (raw.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.array_sort(F.collect_set("intent")).alias("intents"),
                    F.array_sort(F.collect_set("sentiment")).alias("sentiments"),
                    F.min(F.struct(order_by, "intent", "sentiment"))
                    .alias("__kept")))
    return (grouped
            .where((F.size("intents") > 1) | (F.size("sentiments") > 1))
            .select(key, "rows", "intents", "sentiments",
                    F.col("__kept.intent").alias("kept_intent"),
                    F.col("__kept.sentiment").alias("kept_sentiment")))


def folded_twin_groups(clean: DataFrame, text: str = "text",
                       label: str = "intent") -> DataFrame:
    """Group texts equal after folding case, punctuation and spacing."""
    return (clean.where(F.col(text).isNotNull())
            .groupBy(fold_text(text).alias("folded"))
            .agg(F.count(F.lit(1)).alias("texts"),
                 F.count_distinct(label).alias("intents")))


def drop_blank(df: DataFrame, text: str = "text") -> DataFrame:
    """Keep rows whose text has a non-white-space character, unchanged."""
    return df.where(has_visible_char(text))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables whose equal-key rows are exact copies."""
    return df.dropDuplicates([key])


RAW_OUTCOMES = ("null_text", "blank_text", "null_intent", "null_sentiment",
                "valid")


def with_row_outcome(raw: DataFrame) -> DataFrame:
    """Tag each raw row with the first check it fails, or ``valid``."""
    outcome = (F.when(F.col("text").isNull(), "null_text")
               .when(~has_visible_char("text"), "blank_text")
               .when(F.col("intent").isNull(), "null_intent")
               .when(F.col("sentiment").isNull(), "null_sentiment")
               .otherwise("valid"))
    return raw.withColumn("outcome", outcome)


def outcome_counts(tagged: DataFrame) -> DataFrame:
    """Rows per outcome, every outcome listed, zeros included."""
    spark = tagged.sparkSession
    outcomes = spark.createDataFrame([(o, i) for i, o in enumerate(RAW_OUTCOMES)],
                                     "outcome string, pos int")
    counts = tagged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    return (F.broadcast(outcomes).join(counts, "outcome", "left")
            .select("outcome", F.coalesce("rows", F.lit(0)).cast("long")
                    .alias("rows"), "pos")
            .orderBy("pos").drop("pos"))


def quarantine_raw_rows(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing rows with their outcome; return the valid rows unchanged."""
    tagged = with_row_outcome(raw)
    (tagged.where(F.col("outcome") != "valid")
     .write.mode("overwrite").parquet(quarantine_path))
    return tagged.where(F.col("outcome") == "valid").drop("outcome")


def encode_labels(df: DataFrame, label: str = "intent") -> DataFrame:
    """Sorted distinct normalised labels mapped to ids 0..K-1."""
    labels = (df.select(normalized_label(label).alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    # K labels after the distinct; the window sorts only those rows.
    w = Window.orderBy("label")
    return labels.select("label",
                         (F.row_number().over(w) - 1).cast("int")
                         .alias("label_id"))


def approx_distinct_per_day(raw: DataFrame, ts: str = "created_at",
                            text: str = "text", rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact rows and a HyperLogLog++ estimate of distinct texts."""
    return (raw.groupBy(utc_day(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(text, rsd).alias("distinct_texts")))
