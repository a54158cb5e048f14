"""Knowledge bases and labelled exports that arrive as plain files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import crlf_to_lf
from caseflow.session import filesystem
from caseflow.sources.csv_io import read_messages

EXPORT = T.StructType([T.StructField(c, T.StringType()) for c in ("text", "intent", "sentiment")])


def read_documents(spark: SparkSession, folder: str, pattern: str = "*.md") -> DataFrame:
    """Every file of a folder and its subfolders as one document: ``(path, text)``.

    ``path`` is relative to the folder, as on disk, with ``/`` between its parts.
    Texts are UTF-8; a carriage return with a line feed becomes a line feed.
    An empty file gives no row.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    fs, path = filesystem(spark, folder)
    root = fs.makeQualified(path).toString().rstrip("/") + "/"
    return files.select(F.substring("path", F.lit(len(root) + 1), F.length("path")).alias("path"),
                        crlf_to_lf(F.decode("content", "UTF-8")).alias("text"))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """A labelled CSV export without row ids, with ``place``: where each row stands in the export.

    Rows are ordered by file name, then by their place in the file. A file is read
    by one task from start to end, since a quoted text may hold line breaks; so
    the row numbers of a task rise within each of its files.
    """
    rows = read_messages(spark, folder, EXPORT, file="file")
    return rows.select("text", "intent", "sentiment", F.struct("file", F.monotonically_increasing_id().alias("row")).alias("place"))
