"""Change-routing queries over a data folder holding ``change_log`` (and ``dim_store``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import cdc, changelog, erasure, offsets, routed
from pulsegrid.operators.folders import FolderTables
from pulsegrid.session import scratch_path
from pulsegrid.sources.tables import read_table, table_path
from pulsegrid.sources.topics import MESSAGE_ID, distinct_messages, read_topic_archive


def change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic_archive(spark, table_path(base_dir, "change_log"))


def change_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.ingest(change_log(spark, base_dir))


def change_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.rejects(change_log(spark, base_dir)).drop("value")


def cdc_dim_fact_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.dim_fact_split(change_log(spark, base_dir))


def cdc_dml_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.dml_filter(change_log(spark, base_dir))


def cdc_explode_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.explode_rows(change_log(spark, base_dir))


def dim_store_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.dim_store_keys(change_log(spark, base_dir))


def dim_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.dim_latest_state(change_log(spark, base_dir))


def dim_latest_state_with_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.dim_latest_state_with_deletes(change_log(spark, base_dir))


def cdc_fact_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.fact_routing(change_log(spark, base_dir))


def cdc_dim_store_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = cdc.dim_latest_state(change_log(spark, base_dir))
    return cdc.store_refresh(read_table(spark, base_dir, "dim_store"), latest)


def cdc_route_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.route_changes(change_log(spark, base_dir))


def cdc_incremental_runs(spark: SparkSession, base_dir: str, topic: str = "ODS_BASE_DB_C", group: str = "cdc_router") -> DataFrame:
    """Routes the change topic in runs that go on from the group's saved offsets: the archive, the next batch, and nothing new."""
    log = change_log(spark, base_dir)
    grown = log.unionByName(read_topic_archive(spark, table_path(base_dir, "change_batch")))
    ends = {r.partition: r.end for r in log.where(F.col("topic") == topic).groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    saved = offsets.group_positions(read_table(spark, base_dir, "consumer_offsets"), topic, group).collect()
    root = scratch_path(spark, f"routed-{uuid.uuid4().hex}")
    for seen in (log, grown, grown):
        routed.route_new_changes(root, seen.where(F.col("topic") == topic), ends | {r.partition: r.next_offset for r in saved})
    return FolderTables(spark, root).read(routed.RUNS, routed.RUN_SCHEMA)


def dim_store_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key-value store's versions, rebuilt from the log of its writes."""
    return changelog.store_versions(read_table(spark, base_dir, "store_writes"))


def account_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the page log and the change feed anew without the personal data of deleted accounts; returns the messages changed."""
    changes = change_log(spark, base_dir).unionByName(read_topic_archive(spark, table_path(base_dir, "change_batch")))
    tables = FolderTables(spark, scratch_path(spark, f"erased-{uuid.uuid4().hex}"))
    erasure.erase_deleted_accounts(tables, read_topic_archive(spark, table_path(base_dir, "page_log")), changes)
    written = [tables.read(name, erasure.ARCHIVE_SCHEMA) for name in (erasure.PAGES, erasure.CHANGES)]
    return distinct_messages(written[0].unionByName(written[1]).where("erased").select(*MESSAGE_ID, "value"))
