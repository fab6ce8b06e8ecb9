"""Consumer positions: committed offsets, resumption, read ranges and lag.

A commit records the next offset a consumer group will read in a topic
partition. The history is replayed as overwrites: the latest ``committed_at``
wins (ties: the larger offset), even when it holds a smaller offset.

Position tables hold one row per (topic, group, partition), so they are
bounded by partition counts, not by message volume; joins against messages
broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.sources.topics import distinct_messages


def latest_commits(commits: DataFrame) -> DataFrame:
    last = (commits.groupBy("topic", "group_id", "partition")
            .agg(F.max(F.struct("committed_at", "next_offset")).alias("_c")))
    return last.select("topic", "group_id", "partition",
                       F.col("_c.next_offset").alias("next_offset"),
                       F.col("_c.committed_at").alias("committed_at"))


def group_positions(commits: DataFrame, topic: str, group_id: str) -> DataFrame:
    latest = latest_commits(commits.where((F.col("topic") == topic) & (F.col("group_id") == group_id)))
    return latest.select("topic", "partition", "next_offset")


def resume_after_commits(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position; partitions without one yield nothing.

    With no known position a consumer starts at the end of the partition, so
    nothing already present is read.
    """
    pos = F.broadcast(positions.select("topic", "partition", F.col("next_offset").alias("_pos")))
    joined = messages.join(pos, ["topic", "partition"], "inner").where(F.col("offset") >= F.col("_pos"))
    return distinct_messages(joined.drop("_pos"))


def offset_ranges(messages: DataFrame, group_id: str) -> DataFrame:
    """Half-open offset range and distinct message count per topic partition of one batch."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.countDistinct("offset").alias("messages"))
            .select("topic", F.lit(group_id).alias("group_id"), "partition",
                    "from_offset", "until_offset", "messages"))


def consumer_lag(commits: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Committed position, partition end, lag and pending messages per group partition.

    ``commits`` holds the commit history of the measured topics and
    ``topic_messages`` the ``topic, partition, offset`` of their messages. The
    latest positions hold one row per group and topic partition, so they are
    broadcast to the distinct offsets; each offset meets the positions of its
    partition and one grouped pass, combined map-side, gives both the end of
    the partition and the pending count. A partition without messages keeps
    its row with a null end.
    """
    latest = latest_commits(commits).select(
        "topic", "group_id", "partition", F.col("next_offset").alias("committed"))
    offsets = topic_messages.select("topic", "partition", "offset").distinct()
    per_group = (offsets.join(F.broadcast(latest), ["topic", "partition"], "inner")
                 .groupBy("topic", "group_id", "partition")
                 .agg((F.max("offset") + 1).alias("end_offset"),
                      F.count(F.when(F.col("offset") >= F.col("committed"), 1)).alias("pending")))
    return (latest.join(per_group, ["topic", "group_id", "partition"], "left")
            .select("topic", "group_id", "partition", "committed", "end_offset",
                    (F.col("end_offset") - F.col("committed")).alias("lag"),
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))
