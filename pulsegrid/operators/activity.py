"""Daily active devices from the page log.

The unit of activity is the device (``common.mid``), not the account. A device
is active on a day when it has at least one session-entry event that day; its
record for the day is built from its first entry event, the one with the least
``(ts, partition, offset)``.

The first-per-key choice is a grouped ``min`` over a struct rather than a
ranking window: the aggregate is combined map-side, so a device sending a
large share of all messages never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.pagelog import common_fields, is_session_entry, parse_page_log
from pulsegrid.functions.sketches import DEFAULT_LG_K, distinct_estimate
from pulsegrid.functions.timefmt import local_day_hour
from pulsegrid.sources.topics import distinct_messages

DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]
DAU_INDEX_PREFIX = "dau_info"


def parsed_events(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parsed page-log messages with validity, entry flag and local day and hour.

    Copies of a message stay; callers that count rows apply
    :func:`distinct_messages` on the narrow projection they need.
    """
    p = parse_page_log(messages)
    dt, hr = local_day_hour(F.col("ts"), zone)
    return p.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value",
        *common_fields(),
        F.col("j.page.page_id").alias("page_id"),
        F.col("j.page.last_page_id").alias("last_page_id"),
        F.col("j.page").isNotNull().alias("has_page"),
        F.col("j.page.item").alias("page_item"),
        F.col("j.page.item_type").alias("page_item_type"),
        F.col("j.err").isNotNull().alias("has_err"),
        F.col("j.start").isNotNull().alias("is_start"),
        F.col("j.err.error_code").alias("error_code_raw"),
        "ts", "is_object", "reason",
        (F.col("reason").isNull() & is_session_entry()).alias("is_entry"),
        dt.alias("dt"), hr.alias("hr"))


def ingest_events(messages: DataFrame) -> DataFrame:
    """Valid page-log messages as typed events, one row per message."""
    return events_of(parsed_events(messages))


def events_of(parsed: DataFrame) -> DataFrame:
    """The typed events among already parsed messages, one row per message."""
    ev = parsed.where(F.col("reason").isNull())
    ev = ev.select("topic", "partition", "offset", "arrival", "mid", "uid", "ar", "ch", "vc",
                   "page_id", "last_page_id", "has_page", "is_start",
                   F.col("error_code_raw").try_cast("bigint").alias("error_code"), "ts")
    return distinct_messages(ev).drop("topic")


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become events, with the first reason that applies."""
    return rejects_of(parsed_events(messages))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """The rejected messages among already parsed messages, with their reason and text."""
    r = parsed.where(F.col("reason").isNotNull())
    r = r.select("topic", "partition", "offset", "reason", "value", "arrival")
    return distinct_messages(r).drop("topic")


def session_entry_events(messages: DataFrame) -> DataFrame:
    """Messages that open a session; device and time are not validated here."""
    ev = parsed_events(messages)
    ev = ev.where(F.col("is_object") & is_session_entry_parsed())
    return distinct_messages(ev.select("topic", "partition", "offset", "mid", "ts", "page_id")).drop("topic")


def is_session_entry_parsed() -> Column:
    return F.col("has_page") & (F.coalesce(F.col("last_page_id"), F.lit("")) == "")


def event_day_hour(messages: DataFrame, zone: str) -> DataFrame:
    ev = parsed_events(messages, zone).where(F.col("ts").isNotNull())
    return distinct_messages(ev.select("topic", "partition", "offset", "ts", "dt", "hr")).drop("topic")


def entry_events(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid session-entry events, copies of a message included."""
    return parsed_events(messages, zone).where(F.col("is_entry"))


def entry_event_records(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every valid entry event as an eight-field daily active record, no dedup."""
    ev = entry_events(messages, zone).select("topic", "partition", "offset", *DAU_COLUMNS)
    return distinct_messages(ev).drop("topic")


def first_entry_per_day(entries: DataFrame, carry: list[str]) -> DataFrame:
    """One row per ``(dt, mid)``: the entry with least ``(ts, partition, offset)``.

    Copies of a message are identical, so they never change the winner and
    need no prior distinct step.
    """
    fields = ["ts", "partition", "offset"] + [c for c in carry if c not in ("ts", "partition", "offset")]
    first = (entries.groupBy("dt", "mid")
             .agg(F.min(F.struct(*fields)).alias("_first")))
    return first.select("dt", "mid", *[F.col(f"_first.{c}").alias(c) for c in fields])


def daily_first_visit(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each device's first entry event of each day, with the message text unchanged."""
    first = first_entry_per_day(entry_events(messages, zone), ["value"])
    return first.select("dt", "mid", "partition", "offset", "ts", "value")


def daily_active_records(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """One daily active-device record per ``(dt, mid)``."""
    first = first_entry_per_day(entry_events(messages, zone), ["uid", "ar", "ch", "vc", "hr"])
    return first.select(*DAU_COLUMNS)


def with_index_routing(records: DataFrame, prefix: str = DAU_INDEX_PREFIX) -> DataFrame:
    """Index name ``<prefix><yyyy-MM-dd>`` (no separator) and document id ``mid``."""
    return records.select(F.concat(F.lit(prefix), F.col("dt")).alias("index_name"),
                          F.col("mid").alias("doc_id"), *DAU_COLUMNS)


def active_devices_by_date(messages: DataFrame, date: str | None = None) -> DataFrame:
    """Distinct devices with an entry event, per day; ``date`` selects one day."""
    ev = entry_events(messages)
    out = ev.groupBy("dt").agg(F.countDistinct("mid").alias("active_devices"))
    return out.where(F.col("dt") == date) if date else out


def active_devices_by_hour(messages: DataFrame) -> DataFrame:
    """Devices per (dt, hr) of their first entry event of the day."""
    first = first_entry_per_day(entry_events(messages), ["hr"])
    return first.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


def dedup_counts(messages: DataFrame) -> DataFrame:
    """Per source partition: entry events before and survivors after the daily dedup."""
    ev = distinct_messages(entry_events(messages).select("topic", "partition", "offset", "dt", "mid", "ts"))
    per_device = ev.groupBy("dt", "mid", "partition").agg(F.count(F.lit(1)).alias("n"),
                                                          F.min(F.struct("ts", "partition", "offset")).alias("first"))
    # at most one row per partition for each device and day
    day_first = F.min("first").over(Window.partitionBy("dt", "mid"))
    return (per_device.withColumn("survives", (F.col("first") == day_first).cast("bigint")).groupBy("partition")
            .agg(F.sum("n").alias("entries_before"), F.sum("survives").alias("entries_after")))


def first_visits_preview(messages: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` daily records ordered by (dt, ts, mid): a repeatable top-n."""
    return daily_active_records(messages).orderBy("dt", "ts", "mid").limit(n)


def approx_active_devices(messages: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct devices with an entry per (dt, ch), one pass."""
    return (entry_events(messages).groupBy("dt", "ch")
            .agg(distinct_estimate("mid", lg_k).alias("approx_devices")))


def backfill_day_hour(store: DataFrame, prefix: str = DAU_INDEX_PREFIX) -> DataFrame:
    """Fill null ``dt`` from the index name and null ``hr`` from ``ts`` (UTC)."""
    _, hour = local_day_hour(F.col("ts"), "UTC")
    dt = F.coalesce(F.col("dt"), F.when(F.col("index_name").startswith(prefix),
                                        F.expr(f"substring(index_name, {len(prefix) + 1})")))
    return store.withColumn("dt", dt).withColumn("hr", F.coalesce(F.col("hr"), hour))
