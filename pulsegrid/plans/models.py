"""Device activity models over a data folder's page log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import models, probes
from pulsegrid.plans.activity import page_log
from pulsegrid.sources.tables import read_table

log = logging.getLogger(__name__)


def device_return_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active device-day with its probability of being active the next day."""
    return models.device_return_scores(page_log(spark, base_dir))


def bot_device_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device with its activity features and robust anomaly score."""
    return models.device_anomaly_scores(page_log(spark, base_dir))


def dau_forecast(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    """Daily active devices forecast for the days after the last observed day."""
    return models.daily_active_forecast(page_log(spark, base_dir), horizon)


def bot_device_scoring_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device of the second app with its score, and its label where it was checked by hand; logs precision and recall."""
    found = probes.with_labels(probes.suspects(probes.device_scores(read_table(spark, base_dir, "device_log"))), read_table(spark, base_dir, "device_labels"))
    log.info("labelled devices: %s", probes.label_report(found).first().asDict())
    return found
