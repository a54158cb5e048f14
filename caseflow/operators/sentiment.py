"""Lexicon sentiment with rule adjustments, and label mapping of model scores.

The scorer follows the heuristics of Hutto and Gilbert (2014): word valences
from a lexicon table, degree words and negators up to three words back,
capitalised emphasis, a contrast word that reweights the two halves, and
exclamation and question marks. Words are exploded with their positions and
looked up through a broadcast join (the lexicon is a bounded configuration
table); the look-back uses ``lag`` over a window on the message id, so when
messages are already hash-partitioned by id the whole scorer is one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rule constants of the published heuristics.
CAPS_BOOST = 0.733
DEGREE_DAMPING = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
NORMALIZATION_ALPHA = 15.0

# Lexicon rows beyond this are not broadcast; the lexicon is a word list.
MAX_LEXICON_ROWS = 2_000_000

# Leading and trailing punctuation stripped from each word: ASCII punctuation
# and Unicode punctuation.
_EDGE_PUNCT = r"^[\p{Punct}\p{P}]+|[\p{Punct}\p{P}]+$"


def checked_lexicon(lexicon: DataFrame) -> DataFrame:
    n = lexicon.count()
    if n > MAX_LEXICON_ROWS:
        raise ValueError(f"lexicon has {n} rows; at most {MAX_LEXICON_ROWS} are supported")
    return lexicon.select(F.lower("term").alias("term"), "kind", "value")


def _sign(c):
    return F.signum(c)


def sentiment_scores(df: DataFrame, id_col: str, lexicon: DataFrame,
                     text: str = "text") -> DataFrame:
    """``(id, compound)``: compound score in [-1, 1] rounded to 4 places.

    Rows with null text, no words or no valence word score 0.
    """
    lex = F.broadcast(checked_lexicon(lexicon))
    words = F.filter(
        F.transform(F.split(F.coalesce(F.col(text), F.lit("")), r"(?U)\s+"),
                    lambda w: F.regexp_replace(w, _EDGE_PUNCT, "")),
        lambda w: w != F.lit(""))
    has_lower = F.coalesce(F.col(text).rlike(r"\p{Ll}"), F.lit(False))
    bangs = F.length(F.col(text)) - F.length(F.regexp_replace(F.col(text), "!", ""))
    quests = F.length(F.col(text)) - F.length(F.regexp_replace(F.col(text), r"\?", ""))
    # Per-message values are computed before the explode: expressions next
    # to a generator would otherwise run once per word on the whole text.
    per_msg = df.select(id_col, words.alias("words"), has_lower.alias("has_lower"),
                        F.coalesce(bangs, F.lit(0)).alias("bangs"),
                        F.coalesce(quests, F.lit(0)).alias("quests"))
    base = per_msg.select(id_col, F.posexplode_outer("words").alias("pos", "word"),
                          "has_lower", "bangs", "quests")
    looked = base.join(lex, F.lower(base["word"]) == lex["term"], "left")
    order = Window.partitionBy(id_col).orderBy("pos")
    whole = Window.partitionBy(id_col)
    # Look-back and contrast columns first; each rule step below is its own
    # column so no expression is repeated inside another.
    looked = looked.select(
        id_col, "pos", "word", "kind", "value", "has_lower", "bangs", "quests",
        *[F.lag("kind", b).over(order).alias(f"__k{b}") for b in (1, 2, 3)],
        *[F.lag("value", b).over(order).alias(f"__v{b}") for b in (1, 2, 3)],
        F.min(F.when(F.col("kind") == "contrast", F.col("pos"))).over(whole)
        .alias("__cpos"),
        F.min(F.when(F.col("kind") == "contrast", F.col("value"))).over(whole)
        .alias("__cval"))
    caps = (F.col("word") == F.upper("word")) & (F.col("word") != F.lower("word")) \
        & F.col("has_lower")
    steps = looked.withColumn("__s", F.when(
        caps, F.col("value") + _sign(F.col("value")) * F.lit(CAPS_BOOST))
        .otherwise(F.col("value")))
    for back, damp in enumerate(DEGREE_DAMPING, start=1):
        steps = steps.withColumn("__s", F.when(
            F.col(f"__k{back}") == "degree",
            F.col("__s") + _sign(F.col("__s")) * F.col(f"__v{back}") * F.lit(damp))
            .otherwise(F.col("__s")))
    negator = F.coalesce(*[F.when(F.col(f"__k{b}") == "negator", F.col(f"__v{b}"))
                           for b in (1, 2, 3)])
    steps = steps.withColumn("__s", F.when(negator.isNotNull(), F.col("__s") * negator)
                             .otherwise(F.col("__s")))
    factor = (F.when(F.col("__cpos").isNull(), F.lit(1.0))
              .when(F.col("pos") < F.col("__cpos"), F.lit(BEFORE_CONTRAST))
              .when(F.col("pos") > F.col("__cpos"), F.col("__cval"))
              .otherwise(F.lit(1.0)))
    contrib = steps.select(
        id_col, "bangs", "quests",
        F.when(F.col("kind") == "valence", F.col("__s") * factor).alias("contrib"))
    summed = contrib.groupBy(id_col).agg(
        F.sum("contrib").alias("s"),
        F.count("contrib").alias("valence_words"),
        F.first("bangs").alias("bangs"), F.first("quests").alias("quests"))
    amp = (F.least(F.col("bangs"), F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_STEP)
           + F.when(F.col("quests") > 3, F.lit(QUESTION_MANY))
           .when(F.col("quests") >= 2, F.col("quests") * F.lit(QUESTION_STEP))
           .otherwise(F.lit(0.0)))
    s = F.when(F.col("s") != 0, F.col("s") + _sign(F.col("s")) * amp).otherwise(F.col("s"))
    compound = F.when(
        F.col("valence_words") > 0,
        F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), 4)).otherwise(F.lit(0.0))
    return summed.select(id_col, compound.alias("compound"))


def sentiment_label(score, low: float = -0.3, high: float = 0.3):
    """angry at or below ``low``, happy at or above ``high``, else neutral."""
    c = F.col(score) if isinstance(score, str) else score
    return (F.when(c <= F.lit(low), F.lit("angry"))
            .when(c >= F.lit(high), F.lit("happy"))
            .when(c.isNotNull(), F.lit("neutral")))


def confidence_label(label, score, threshold: float = 0.65,
                     positive: str = "POSITIVE"):
    """Model label and confidence mapped to angry, happy or neutral.

    Below the threshold the message is neutral; otherwise ``positive`` maps to
    happy and every other label, a confident neutral included, to angry.
    """
    lab = F.col(label) if isinstance(label, str) else label
    sc = F.col(score) if isinstance(score, str) else score
    return (F.when(sc.isNull(), F.lit(None).cast("string"))
            .when(sc < F.lit(threshold), F.lit("neutral"))
            .when(lab == F.lit(positive), F.lit("happy"))
            .otherwise(F.lit("angry")))
