"""Daily-activity queries over a data folder holding the ``page_log`` table.

Each function takes ``(spark, base_dir)`` and returns a DataFrame; the work is
declared with DataFrame operators and left to Catalyst to plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import activity
from pulsegrid.sources.tables import read_table, table_path
from pulsegrid.sources.topics import read_topic_archive


def page_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic_archive(spark, table_path(base_dir, "page_log"))


def page_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.ingest_events(page_log(spark, base_dir))


def page_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.rejects(page_log(spark, base_dir)).drop("arrival")


def session_entry_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.session_entry_events(page_log(spark, base_dir))


def event_day_hour(spark: SparkSession, base_dir: str, zone: str = "+08:00") -> DataFrame:
    return activity.event_day_hour(page_log(spark, base_dir), zone)


def daily_first_visit(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    return activity.daily_first_visit(page_log(spark, base_dir), zone)


def entry_event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.entry_event_records(page_log(spark, base_dir))


def dau_daily_devices(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    return activity.daily_active_records(page_log(spark, base_dir), zone)


def dau_by_date(spark: SparkSession, base_dir: str, date: str | None = None) -> DataFrame:
    return activity.active_devices_by_date(page_log(spark, base_dir), date)


def dau_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.active_devices_by_hour(page_log(spark, base_dir))


def dedup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.dedup_counts(page_log(spark, base_dir))


def first_visits_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.first_visits_preview(page_log(spark, base_dir))


def dau_approx_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.approx_active_devices(page_log(spark, base_dir))


def dau_store_backfill_day_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.backfill_day_hour(read_table(spark, base_dir, "dau_store"))


def topic_sink_keyed(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    from pulsegrid.sinks.topics import keyed_messages
    records = activity.daily_active_records(page_log(spark, base_dir))
    msgs = keyed_messages(records, "DWD_DAU", F.col("mid"), activity.DAU_COLUMNS, partitions)
    return msgs.select("topic", "key", "dt", "value", "out_partition")
