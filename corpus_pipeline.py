"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table, which is written
and read again before the next. All but the last return the documents that
stay, with the columns of ``docs``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.jobs import mix_documents
from caseflow.llm.language import UNKNOWN, fit_languages, identify_languages
from caseflow.llm.near_copies import find_near_copies
from caseflow.llm.packing import pack_documents
from caseflow.llm.repeated_bytes import remove_repeated_bytes
from caseflow.llm.tables import place_columns
from caseflow.session import shared_dir

#: About the length of fifty words: shorter strings are often set phrases.
REPEATED_BYTES = 280


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``lang`` by the language found in the text; documents without any go."""
    found = identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and of a row that is there twice one."""
    kept = find_near_copies(docs.select("doc_id", "text")).where("kept").select(place_columns()[0]).distinct()
    # The columns are named apart from those of the table.
    place = [c.alias(f"place {k}") for k, c in enumerate(place_columns())]
    kept = kept.select(F.col("id").alias("place 0"))
    return docs.select("*", *place).join(kept, "place 0", "left_semi").dropDuplicates(["place 0", "place 1"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of ``REPEATED_BYTES`` that stand in an earlier place too; documents with nothing left go."""
    left = remove_repeated_bytes(docs, REPEATED_BYTES, whole_characters=True, keep_first=True).withColumn("text", F.col("kept").cast("string"))
    return left.where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources and languages have their target shares."""
    kept = mix_documents(docs).where("kept")
    # An id can be missing or there twice, so the other columns have to agree too.
    same = reduce(lambda a, b: a & b, [docs[c].eqNullSafe(kept[c]) for c in docs.columns if c != "text"])
    return docs.join(kept, same, "left_semi")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; each row is a piece of text in its place."""
    return pack_documents(docs.select("doc_id", "text", "source"))


STAGES = [
    ("identify languages", identify),
    ("drop near copies", drop_near_copies),
    ("cut repeated strings", cut_repeats),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
