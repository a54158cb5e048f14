"""CSV export and import of message tables that lose nothing.

Text fields are always quoted and quotes doubled, so commas, quotes, line
feeds and carriage returns survive; white space is not trimmed. An empty
string is written as ``""`` and a null as ``\\N``, so the two stay apart.
Timestamps keep microseconds. Reading uses a declared schema and
``multiLine`` (a quoted field may span lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Nulls are written as \N (the common CSV convention), so that a null and an
# empty string stay apart. A text that begins with a backslash gets one more,
# which reading takes away, so no text looks like the marker.
NULL_MARKER = "\\N"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": NULL_MARKER,
    "timestampFormat": TS_FORMAT,
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def _texts(df: DataFrame, change) -> DataFrame:
    """Change the string values that begin with a backslash."""
    names = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.startswith(F.col(f"`{c}`"), F.lit("\\")), change(F.col(f"`{c}`")))
                           .otherwise(F.col(f"`{c}`")) for c in names})


def write_messages(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header line."""
    escaped = _texts(df, lambda text: F.concat(F.lit("\\"), text))
    (escaped.write.mode("overwrite").options(**_OPTIONS).csv(path))


def read_messages(spark: SparkSession, path: str,
                  schema: T.StructType, file: str | None = None) -> DataFrame:
    """Read a CSV folder written by ``write_messages`` with ``schema``.

    ``file`` names a column to add, with the name of each row's file.
    """
    opts = dict(_OPTIONS)
    for key in ("quoteAll", "lineSep"):
        opts.pop(key)
    opts["emptyValue"] = ""
    rows = (spark.read.schema(schema).options(**opts)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("enforceSchema", "true").csv(path))
    texts = _texts(rows, lambda text: F.substring(text, F.lit(2), F.length(text)))
    return texts.withColumn(file, F.col("_metadata.file_name")) if file else texts
