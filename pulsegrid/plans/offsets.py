"""Consumer-position queries over ``consumer_offsets`` and the topic archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import offsets
from pulsegrid.plans.activity import page_log
from pulsegrid.plans.cdc import change_log
from pulsegrid.sources.tables import read_table

LOG_TOPIC = "ODS_BASE_LOG"
CHANGE_TOPIC = "ODS_BASE_DB_C"


def committed_offsets_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.latest_commits(read_table(spark, base_dir, "consumer_offsets"))


def resume_from_offsets(spark: SparkSession, base_dir: str, topic: str = LOG_TOPIC,
                        group_id: str = "dau_app") -> DataFrame:
    positions = offsets.group_positions(read_table(spark, base_dir, "consumer_offsets"), topic, group_id)
    msgs = page_log(spark, base_dir).where(F.col("topic") == topic)
    return offsets.resume_after_commits(msgs, positions).select("partition", "offset", "value", "timestamp")


def offset_range_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.offset_ranges(page_log(spark, base_dir), "dau_app").unionByName(
        offsets.offset_ranges(change_log(spark, base_dir), "cdc_router"))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = (page_log(spark, base_dir).select("topic", "partition", "offset")
            .unionByName(change_log(spark, base_dir).select("topic", "partition", "offset")))
    commits = read_table(spark, base_dir, "consumer_offsets").where(
        F.col("topic").isin(LOG_TOPIC, CHANGE_TOPIC))
    return offsets.consumer_lag(commits, msgs)
