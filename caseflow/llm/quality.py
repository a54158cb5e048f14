r"""Quality rules: does a document's make-up look like its language's?

Two histograms describe a document: its characters by class, and its words by
the most common words of its language. Both are compared with the language's
own histogram, summed over all its documents, by the Jensen-Shannon distance.
Shouting, symbol noise, tables and word salad lie far from running text. The
histogram of a short text is rough, so the distances count only from
``MIN_WORDS`` words on. How far words can be from their language depends on how
common its common words are, so that limit is set for each text (see
``word_limit``).

Only built-in Spark functions are used. The work on a document stays inside
its row; what is shuffled are sums and sketches per language.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import place_columns, stored

#: Words of a language that have a place of their own in the word histogram.
COMMON_WORDS = 20
#: Documents with fewer words are not judged by their histograms.
MIN_WORDS = 80
#: Words are judged if so many common ones are to be expected in a text; chance leaves out all of them once in 9 million texts.
MIN_COMMON = 16
#: Largest Jensen-Shannon distance (0 to 1) of running text by its characters.
MAX_CLASS_DISTANCE = 0.3

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for a row and use it many times."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""

    def hashes(w: Column) -> Column:
        return F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def again(s: Column) -> Column:
        return F.filter(s, lambda x, k: F.get(s, k + 1)["hash"].eqNullSafe(x["hash"]) | F.get(s, k - 1)["hash"].eqNullSafe(x["hash"]))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
                           F.lit(0), lambda total, x: total + x)

    def count(h: Column) -> Column:
        placed = F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        found = _let(F.sort_array(placed), again)
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)).otherwise(0)

    whole = _let(words, lambda w: F.when(F.size(w) > 3, F.slice(_let(w, hashes), 1, F.size(w) - 2)))
    return F.coalesce(_let(whole, count), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _BLANKS, "")) > 0)
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two histograms given as counts."""

    def parts(pair: Column) -> Column:
        p, q = pair["p"], pair["q"]
        middle = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)) / 2

    def shares(x: Column) -> Column:
        return _let(_sum(x), lambda total: F.transform(x, lambda v: F.when(total > 0, v / total).otherwise(0.0)))

    pairs = F.zip_with(shares(counts), shares(reference), lambda p, q: F.struct(p.alias("p"), q.alias("q")))
    return F.sqrt(F.greatest(F.lit(0.0), _sum(F.transform(pairs, parts))))


def word_limit(n_words: Column, reference: Column) -> Column:
    """Largest distance of running text by its words; 1 for texts too short to tell.

    Halfway between what chance alone makes of ``n_words`` words drawn from the
    language, and the distance of a text with none of its common words.
    ``reference`` counts the common words and, last, all others.
    """

    def limit(q: Column) -> Column:
        common = F.slice(q, 1, COMMON_WORDS)
        chance = F.sqrt(_sum(F.transform(common, lambda x: F.least(x / 2, 1 / (8 * math.log(2) * n_words)))))
        without = F.array(*[F.lit(0.0)] * COMMON_WORDS, F.lit(1.0))
        return F.when(n_words * _sum(common) >= MIN_COMMON, (chance + _distance(without, q)) / 2).otherwise(1.0)

    return _let(_let(_sum(reference), lambda total: F.transform(reference, lambda x: x / total)), limit)


def common_words(docs: DataFrame) -> DataFrame:
    """The most common words of each language, over all its documents, numbered from 0.

    Spark's frequent-items sketch finds them, so the whole vocabulary is
    never shuffled. A null language is one of its own.
    """
    top = (docs.select(F.col("lang").alias("of"), _each_word())
           .where("word != ''").groupBy("of").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, 20000)").alias("top")).collect())
    rows = [(r["of"], t["item"], k) for r in top for k, t in enumerate(r["top"])]
    return docs.sparkSession.createDataFrame(rows, "of string, word string, nth int")


def _each_word() -> Column:
    return F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")


def measure(docs: DataFrame) -> DataFrame:
    """Count words, characters and repeats of every document: (id, twin, row, found).

    ``row`` holds the other columns of ``docs``.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    length, solid = F.length(text), F.length(F.translate(text, _BLANKS, ""))
    symbols = length - F.length(F.translate(text, _SYMBOLS, ""))
    upper, digits, marks = (F.regexp_count(text, F.lit(p)) for p in (r"\p{Lu}", "[0-9]", r"[.,;:!?'\"()\-]"))
    classes = (length - solid, symbols, upper, digits, marks, solid - symbols - upper - digits - marks)
    of_words = _let(split_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.select(*place_columns(), F.struct(*others).alias("row"), F.struct(
        solid.cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
        F.array(*[c.cast("double") for c in classes]).alias("classes"), of_words.alias("of_words")).alias("found"))


def count_common(docs: DataFrame, common: DataFrame) -> DataFrame:
    """How often each document has each common word of its language: (id, twin, counts).

    ``common`` has ``COMMON_WORDS`` rows for each language, which is what the
    broadcast is bounded by.
    """
    words = docs.select(*place_columns(), F.col("lang"), _each_word())
    common = F.broadcast(common)
    counts = [F.count_if(F.col("nth") == k).cast("double") for k in range(COMMON_WORDS)]
    return (words.join(common, (words["word"] == common["word"]) & words["lang"].eqNullSafe(common["of"]))
            .groupBy("id", "twin").agg(F.array(*counts).alias("counts")))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by base rules and by its distance from its language.

    Returns the columns of ``docs`` (``text`` and ``lang`` are read) and
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``class_distance``, ``word_distance``,
    ``base_failed`` and ``kept``. The base rules fail texts of under 50 words
    and those of which over half lies in repeated three-word windows; a null
    text has no words. Columns of ``docs`` with one of these names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept")
    counts = count_common(docs, common_words(docs))
    rest = F.col("found.of_words.n_words") - F.aggregate(F.col("counts"), F.lit(0.0), lambda total, x: total + x)
    measured = stored(measure(docs).join(counts, ["id", "twin"], "left")
                      .withColumn("counts", F.coalesce("counts", F.array_repeat(F.lit(0.0), COMMON_WORDS)))
                      .select("row", "found", F.concat("counts", F.array(rest)).alias("words")))
    lang = F.col("row.lang")
    usual = measured.groupBy(lang.alias("of")).agg(
        F.array(*[F.sum(F.get("found.classes", F.lit(k))) for k in range(6)]).alias("usual_classes"),
        F.array(*[F.sum(F.get("words", F.lit(k))) for k in range(COMMON_WORDS + 1)]).alias("usual_words"))
    result = measured.join(usual, lang.eqNullSafe(usual["of"]), "left").select(
        "row.*", "found.of_words.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.of_words.n_repeat_words",
        _distance(F.col("found.classes"), F.col("usual_classes")).alias("class_distance"),
        _distance(F.col("words"), F.col("usual_words")).alias("word_distance"),
        F.when(F.col("found.of_words.n_words") >= MIN_WORDS, word_limit(F.col("found.of_words.n_words"), F.col("usual_words"))).alias("word_limit"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual_make_up = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= F.col("word_limit"))
    return result.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & ((F.col("n_words") < MIN_WORDS) | usual_make_up)).drop("word_limit")
