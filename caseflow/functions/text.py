"""Column expressions for the text rules shared by the operators.

All of them are built-in Spark SQL functions (regular expressions, array
functions and lambdas), so they run inside the JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens of the TF-IDF features: runs of two or more letters, digits or
# underscores, in any script. Accents are kept; one-character runs are dropped.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Words of the sentence picker: ASCII letters and digits only, single
# characters kept. Accented letters split words.
ASCII_WORD_PATTERN = r"[a-z0-9]+"

# Unicode white space (tab, line feed, no-break space, ...).
_WS = r"(?U)\s"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(timestamp) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(col_of(timestamp)) / F.lit(86_400_000_000))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def has_visible_char(text) -> Column:
    """True when the text holds a character that is not Unicode white space.

    Null text gives null, which a filter treats as false.
    """
    return col_of(text).rlike(r"(?U)\S")


def strip_ws(text) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.regexp_replace(col_of(text), F.lit(r"(?U)\A\s+|\s+\z"), F.lit(""))


def normalized_label(label) -> Column:
    """Label trimmed of surrounding white space and lower-cased; empty is null."""
    v = F.lower(strip_ws(label))
    return F.when(v != F.lit(""), v)


def fold_text(text) -> Column:
    """Case-, punctuation- and spacing-insensitive form of a text.

    Lower-cased; characters other than letters, digits and white space removed;
    runs of Unicode white space made one space; surrounding spaces removed.
    """
    v = F.lower(col_of(text))
    v = F.regexp_replace(v, F.lit(r"(?U)[^\p{L}\p{N}\s]"), F.lit(""))
    v = F.regexp_replace(v, F.lit(r"(?U)\s+"), F.lit(" "))
    return strip_ws(v)


def tokens(text) -> Column:
    """Lower-cased feature tokens; empty array for null text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"))


def unigrams_and_bigrams(text) -> Column:
    """Tokens followed by the bigrams of neighbouring tokens, joined by a space."""
    toks = tokens(text)
    following = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    pairs = F.zip_with(toks, following,
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, F.filter(pairs, lambda p: p.isNotNull()))


def with_term_bag(df: DataFrame, text: str, out: str = "bag") -> DataFrame:
    """Add ``out``: the distinct terms of ``text`` with their counts.

    The bag is ``array<struct<term string, n bigint>>`` sorted by term. It is
    computed row by row with array functions, so no shuffle is needed to
    count terms per row. Every lambda reads only its own arguments, which
    keeps the work linear in the number of terms (after the sort).
    """
    s, flags, starts, terms = (f"__{out}_{x}" for x in ("s", "f", "st", "t"))
    size = F.size(F.col(s))
    df = df.withColumn(s, F.array_sort(unigrams_and_bigrams(text)))
    previous = F.slice(F.concat(F.array(F.lit(None).cast("string")), F.col(s)),
                       1, size)
    df = df.withColumn(flags, F.zip_with(F.col(s), previous,
                                         lambda a, b: b.isNull() | (a != b)))
    df = df.withColumn(starts, F.filter(
        F.transform(F.col(flags), lambda f, i: F.when(f, i).otherwise(F.lit(-1))),
        lambda i: i >= 0))
    df = df.withColumn(terms, F.filter(
        F.zip_with(F.col(s), F.col(flags), lambda t, f: F.when(f, t)),
        lambda t: t.isNotNull()))
    following = F.slice(F.concat(F.col(starts), F.array(size)), 2,
                        F.size(F.col(starts)))
    counts = F.zip_with(F.col(starts), following, lambda a, b: (b - a).cast("long"))
    df = df.withColumn(out, F.zip_with(F.col(terms), counts, lambda t, c: F.struct(
        t.alias("term"), c.alias("n"))))
    return df.drop(s, flags, starts, terms)


def explode_bag(df: DataFrame, *keep: str, bag: str = "bag") -> DataFrame:
    """One row per bag entry: ``(*keep, term, n)``; empty bags give no rows.

    The outer generator plus a filter above it is deliberate: a plain
    generator makes Catalyst push a ``size(bag) > 0`` filter below the
    projections that build the bag, which would compute the bag twice.
    """
    return (df.select(*keep, F.inline_outer(bag))
            .where(F.col("term").isNotNull()))


def ascii_words(text) -> Column:
    """Distinct ASCII word runs of the lower-cased text (sentence picking)."""
    return F.array_distinct(F.coalesce(
        F.regexp_extract_all(F.lower(col_of(text)), F.lit(ASCII_WORD_PATTERN), 0),
        F.array().cast("array<string>")))


def crlf_to_lf(text) -> Column:
    return F.regexp_replace(col_of(text), F.lit("\r\n"), F.lit("\n"))
