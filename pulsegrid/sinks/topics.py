"""Topic sinks: messages ``(topic, key, value)`` published to Kafka or to a folder per topic.

Offline, a topic is a Parquet folder ``topic=<name>`` under the output root,
so a reader of one topic prunes every other folder. Delivery is
at-least-once: a replayed batch appends its messages again, as Kafka would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_messages(records: DataFrame, topic: str | Column, key: Column, fields: list[str],
                   partitions: int, extra: list[str] | None = None) -> DataFrame:
    """Messages keyed by ``key``: equal keys always map to the same output partition.

    The partition is ``pmod(murmur3(key), partitions)``, the same rule for
    every batch, so one key's messages keep their order in one partition.
    """
    topic_col = topic if isinstance(topic, Column) else F.lit(topic)
    return records.select(
        topic_col.alias("topic"),
        key.cast("string").alias("key"),
        F.to_json(F.struct(*fields)).alias("value"),
        F.pmod(F.hash(key.cast("string")), F.lit(partitions)).cast("int").alias("out_partition"),
        *[F.col(c) for c in (extra or [c for c in ("dt",) if c in records.columns])])


def write_topic_folders(messages: DataFrame, output_root: str) -> None:
    """Append messages to one folder per topic value (at-least-once)."""
    messages.write.mode("append").partitionBy("topic").parquet(output_root)


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish to Kafka; the ``topic`` column picks each message's topic."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
