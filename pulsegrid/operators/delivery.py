"""Delivery-quality reports over the topic archives: heavy senders, arrival lag, copies.

All of them count messages once per message id. Counts per device or per day
are grouped aggregates combined map-side, so a device sending a third of all
messages costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.timefmt import local_day
from pulsegrid.operators.activity import parsed_events
from pulsegrid.sources.topics import MESSAGE_ID, distinct_messages

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def valid_messages(messages: DataFrame) -> DataFrame:
    """Valid page-log messages, one row per message id, with arrival time in epoch ms."""
    ev = parsed_events(messages).where(F.col("reason").isNull())
    ev = distinct_messages(ev.select(*MESSAGE_ID, "mid", "ts", "dt", "arrival"))
    return ev.withColumn("arrival_ms", F.unix_millis("arrival")).withColumn(
        "arrival_dt", local_day(F.unix_millis("arrival")))


def hot_devices(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices whose valid messages are at least ``min_share`` of their day's valid messages.

    Counts are exact. The per-day totals are summed from the per-device
    counts, so the log is read and shuffled once; they hold one row per day,
    so the join that divides by them broadcasts a table bounded by the
    number of days.
    """
    per_device = valid_messages(messages).groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    totals = per_device.groupBy("dt").agg(F.sum("n").alias("day_total"))
    j = per_device.join(F.broadcast(totals), "dt")
    return (j.where(F.col("n") >= F.lit(min_share) * F.col("day_total"))
            .select("dt", "mid", F.col("n").cast("double").alias("approx_messages"),
                    (F.col("n") / F.col("day_total")).alias("share")))


def arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: message count and approximate 50/95/99th percentiles of arrival lag.

    ``percentile_approx`` keeps a bounded summary per day (rank error about
    1/accuracy) and merges partial summaries, so no day is sorted in one task.
    """
    ev = valid_messages(messages).withColumn("lag_ms", (F.col("arrival_ms") - F.col("ts")).cast("double"))
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    out = ev.groupBy("arrival_dt").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return out.select("arrival_dt", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Per arrival day: late uploads, clock skew ahead, and events of another calendar day."""
    ev = valid_messages(messages).withColumn("lag", F.col("arrival_ms") - F.col("ts"))
    return ev.groupBy("arrival_dt").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag") > MS_PER_HOUR, 1)).alias("late_1h"),
        F.count(F.when(F.col("lag") > MS_PER_DAY, 1)).alias("late_1d"),
        F.count(F.when(-F.col("lag") > MS_PER_HOUR, 1)).alias("ahead_1h"),
        F.count(F.when(F.col("dt") != F.col("arrival_dt"), 1)).alias("other_day"))


def duplicate_deliveries(rows: DataFrame, table_name: str) -> DataFrame:
    """Re-landed rows (same message id again) and retried values (same text at another id).

    One aggregate per message id counts its copies; distinct values are
    counted on a SHA-256 digest of the text, so shuffles carry 32 bytes per
    message instead of the text.
    """
    per_msg = rows.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"),
                                            F.first(F.sha2(F.col("value"), 256), ignorenulls=True).alias("_vh"))
    counts = per_msg.groupBy().agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("messages"),
                                   F.count("_vh").alias("_with_value"),
                                   F.count_distinct("_vh").alias("distinct_values"))
    return counts.select(
        F.lit(table_name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"), "messages",
        (F.col("rows") - F.col("messages")).cast("bigint").alias("relanded_rows"), "distinct_values",
        (F.col("_with_value") - F.col("distinct_values")).alias("retried_copies"))
