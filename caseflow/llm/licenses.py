"""Licence scan of a file tree.

Three parts of a file can tell its licence: the comment it begins with, the whole
text of a licence file, and single lines such as "All rights reserved.". The first
two are compared with whole licence texts and standard headers, lines with short
notices, each by the cosine of their TF-IDF vectors; how rare a word is comes from
the whole tree. The best match is the file's own licence. A file without one
inherits that of the licence file in the nearest directory above it.

Only built-in Spark functions are used. The templates and their words are a
small fixed table; files are only shuffled as paths and matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.license_texts import NOTICES, TEXTS
from caseflow.llm.tables import stored

#: Least cosine of a part of a file with a template.
MIN_COSINE = 0.7

_LICENSE_FILE = r"(?i)^(licen[cs]e|copying)\b"
#: Who holds the copyright since when is no part of a licence's wording.
_HOLDER = r"(?m)^\W*(?:copyright\s+(?:\(c\)|©|\d{4})|\(c\)\s*\d{4}|©)[^\n]*?(?=all rights reserved|$)"
_COMMENT = r"^\s*(?:#|//|--|;|%|\*|$)"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _template_words(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def _rarity(files: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of the templates' words over all files."""
    found = F.array_intersect(_terms(F.col("text")), F.array(*map(F.lit, words)))
    rows = files.select(F.explode(F.concat(F.coalesce(found, F.array()), F.array(F.lit(""))))).groupBy("col").count().collect()
    times = {r["col"]: r["count"] for r in rows}
    n = times.pop("", 0)
    return {w: math.log((n + 1) / (times.get(w, 0) + 1)) + 1 for w in words}


def _markers(weights: dict[str, float]) -> set[str]:
    """The words of a template of which a text needs at least one to reach ``MIN_COSINE``.

    A text that shares only some words with the template has at most the length
    of the template's unit vector on these as cosine. So the commonest words are
    left out as long as that stays too short.
    """
    total, markers = 0.0, set(weights)
    for word in sorted(weights, key=lambda w: (weights[w], w)):
        total += weights[word] ** 2
        if total >= (MIN_COSINE - 1e-8) ** 2:
            return markers
        markers.remove(word)
    return markers


def _header(text: Column) -> Column:
    """The comment that a text begins with; null if there is none."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(_COMMENT)), True)
    first = F.array_join(F.slice(lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(lines)).cast("int")), "\n")
    return (F.when(text.rlike(r"\A\s*/\*"), F.substring_index(text, "*/", 1)).when(text.rlike(r"\A\s*<!--"), F.substring_index(text, "-->", 1))
            .when(text.rlike(r"\A\s*(?:#|//|--|;|%)"), first))


def _any_of(words: set[str]) -> str:
    return "(?<![a-z0-9])(?:" + "|".join(sorted(words)) + ")(?![a-z0-9])"


def match_licenses(files: DataFrame) -> DataFrame:
    """The best template of each file that has one: (path, license, cosine).

    A match of a header or a licence file's whole text counts before one of a line.
    """
    spark = files.sparkSession
    templates = [(k, whole, name, _template_words(text))
                 for k, (whole, (name, text)) in enumerate([(False, n) for n in NOTICES] + [(True, t) for t in TEXTS])]
    words = sorted({w for *_, ws in templates for w in ws})
    idf = _rarity(files, words)
    rows, markers = [], {False: set(), True: set()}
    for k, whole, name, ws in templates:
        norm = math.sqrt(sum((ws.count(w) * idf[w]) ** 2 for w in set(ws)))
        unit = {w: ws.count(w) * idf[w] / norm for w in set(ws)}
        rows += [(k, whole, name, w, weight) for w, weight in unit.items()]
        markers[whole] |= _markers(unit)
    weights = F.broadcast(spark.createDataFrame(rows, "template int, whole boolean, license string, word string, weight double"))
    rare = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))

    text = F.lower("text")
    license_file = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(_LICENSE_FILE), F.lit(False))
    noticed = (files.where(text.rlike(_any_of(markers[False]))).select("path", F.explode(F.concat(
        F.split(text, "\n"), F.when(license_file, F.array(F.split(F.trim(text), r"\n\s*\n")[0])).otherwise(F.array()))).alias("part"))
        .where(F.col("part").rlike(_any_of(markers[False]))).distinct())
    headed = files.select("path", F.when(license_file, text).otherwise(_header(text)).alias("part"))
    parts = noticed.withColumn("whole", F.lit(False)).unionByName(
        headed.where(F.col("part").rlike(_any_of(markers[True]))).withColumn("whole", F.lit(True)))
    parts = stored(parts.withColumn("part", F.regexp_replace("part", _HOLDER, "")).withColumn("key", F.sha2("part", 256)))

    # The same wording stands in many files; each is compared once.
    wordings = parts.groupBy("key", "whole").agg(F.min("part").alias("part"))
    counts = wordings.select("key", "whole", F.explode(_terms(F.col("part"))).alias("word")).groupBy("key", "whole", "word").agg(F.count("*").alias("n"))
    values = counts.join(rare, "word", "left").withColumn("value", F.col("n") * F.coalesce("idf", F.lit(max(idf.values()))))
    length = values.groupBy("key", "whole").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    dots = values.join(weights, ["word", "whole"]).groupBy("key", "whole", "template", "license").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    best = F.max(F.struct("whole", "cosine", (-F.col("template")).alias("first"), "license")).alias("best")
    matched = (dots.join(length, ["key", "whole"]).withColumn("cosine", F.round(F.col("dot") / F.col("length"), 9))
               .where(F.col("cosine") >= MIN_COSINE).groupBy("key", "whole").agg(best))
    return (parts.select("path", "key", "whole").join(matched, ["key", "whole"]).groupBy("path").agg(F.max("best").alias("best"))
            .select("path", "best.license", "best.cosine"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """Find the licence of every file; ``files`` has path and text.

    Returns the columns of ``files`` but ``text``, and ``license``, ``origin``
    (``own`` or ``inherited``), ``cosine`` of the own match and
    ``license_dir``, the directory it was inherited from ("" is the top). All
    four are null where no licence is known. If a directory has several
    licence files, the best match counts, then the first licence by name. A
    null path has no directories and no match; rows that share a path share
    their matches.
    """
    found = stored(match_licenses(files.select("path", "text")))
    parts = F.split("path", "/")
    name, above = F.element_at(parts, -1), F.slice(parts, 1, F.size(parts) - 1)
    shared = (found.where(name.rlike(_LICENSE_FILE)).groupBy(F.array_join(above, "/").alias("dir"))
              .agg(F.min(F.struct((-F.col("cosine")).alias("order"), "license")).alias("best")).select("dir", F.col("best.license").alias("license")))
    open_files = files.select("path").where("path is not null").distinct().join(found, "path", "left_anti")
    levels = F.transform(F.sequence(F.lit(0), F.size(above)), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(above, F.lit(1), k), "/").alias("dir")))
    nearest = (open_files.select("path", F.inline(levels)).join(shared, "dir").groupBy("path")
               .agg(F.max(F.struct("depth", "dir", "license")).alias("near")).select("path", "near.license", F.col("near.dir").alias("license_dir")))
    known = (found.select("path", "license", F.lit("own").alias("origin"), "cosine", F.lit(None).cast("string").alias("license_dir"))
             .unionByName(nearest.select("path", "license", F.lit("inherited").alias("origin"), F.lit(None).cast("double").alias("cosine"), "license_dir")))
    return files.drop("text").join(known, "path", "left")
