"""Topic sources: archived topic folders, and live Kafka topics.

A topic message has the columns ``key, value, topic, partition, offset,
timestamp``; ``(topic, partition, offset)`` identifies a message. Archives may
hold the same message twice (a replayed block lands again with identical
columns), so consumers that count messages first reduce them to one row per
message with :func:`distinct_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

MESSAGE_ID = ["topic", "partition", "offset"]


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of an archived topic folder with the topic message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def replay_topic_archive(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of an archived topic folder, replayable from a checkpoint.

    New files dropped into the folder are picked up by later micro-batches;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single Parquet file can be a stream source.

    The file stream source requires a folder unless its path is a glob; a glob
    that matches a folder still lists every file below it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Live subscription to one Kafka topic, cast to the topic message schema.

    With no checkpoint the query starts at ``starting_offsets`` ("latest", or a
    JSON map of per-partition offsets, inclusive); once a checkpoint exists the
    query resumes after its last committed batch. Needs the Kafka connector on
    the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return to_message_columns(reader.load())


def to_message_columns(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp"))


def distinct_messages(df: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """One row per message id. Copies are identical, so any survivor is the same row.

    Project to the columns you need before calling this: the shuffle then
    carries only those columns. When the projection holds the message id,
    copies are equal in every column and a plain ``distinct`` removes them
    with a hash aggregate; keeping the first of other columns per id would
    need a sort-based aggregate for text columns.
    """
    if id_columns is None and all(c in df.columns for c in MESSAGE_ID):
        return df.distinct()
    return df.dropDuplicates(id_columns or MESSAGE_ID)


def offsets_json(offsets: dict[str, dict[int, int]]) -> str:
    """Per-partition starting offsets in the Kafka source's JSON form."""
    import json
    return json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in offsets.items()})
