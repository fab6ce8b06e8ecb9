"""Engagement reports over a data folder holding ``page_log`` (and ``sku_info``).

Each function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import engagement
from pulsegrid.operators.identity import identity_graph
from pulsegrid.plans.activity import page_log
from pulsegrid.sources.tables import read_table


def dau_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.by_channel(page_log(spark, base_dir))


def new_devices_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.new_and_returning(page_log(spark, base_dir))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.retention(page_log(spark, base_dir))


def rolling_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.rolling_active(page_log(spark, base_dir))


def active_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.accounts_daily(page_log(spark, base_dir))


def account_device_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.account_device_links(page_log(spark, base_dir))


def sessions_by_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.sessions(page_log(spark, base_dir))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.page_transitions(page_log(spark, base_dir))


def top_pages_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.top_pages(page_log(spark, base_dir))


def sku_views_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.sku_views(page_log(spark, base_dir), read_table(spark, base_dir, "sku_info"))


def device_identity_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity_graph(page_log(spark, base_dir))
