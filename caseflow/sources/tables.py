"""Input tables of the support data, with their declared schemas.

Each table is one Parquet dataset below a data folder. Reading selects the
declared columns, so Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseflow.session import filesystem

RAW_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("intent", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

INBOUND_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

KB_FILES = T.StructType([
    T.StructField("file_version_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("body", T.StringType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

EVAL_LOGITS = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.IntegerType()),
])

TEXT_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

BOOST_RULES = T.StructType([
    T.StructField("intent", T.StringType()),
    T.StructField("title", T.StringType()),
])

REPLY_PHRASES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("phrase", T.StringType()),
])

ANSWER_LOG = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("answered_at", T.TimestampType()),
])

SCHEMAS = {
    "answer_log": ANSWER_LOG,
    "raw_queries": RAW_QUERIES,
    "inbound_messages": INBOUND_MESSAGES,
    "kb_files": KB_FILES,
    "model_scores": MODEL_SCORES,
    "eval_logits": EVAL_LOGITS,
    "text_vectors": TEXT_VECTORS,
    "lexicon": LEXICON,
    "boost_rules": BOOST_RULES,
    "reply_phrases": REPLY_PHRASES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and project it to its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def stream_table(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream, in file order.

    ``source`` is a folder of Parquet files, whatever its name, or one ``.parquet``
    file, in which case its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = filesystem(spark, source)
    if source.endswith(".parquet") and not (fs.exists(path) and fs.getFileStatus(path).isDirectory()):
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)
