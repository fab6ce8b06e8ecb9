"""What a streaming dedup with an event-time watermark drops, and which device-days it loses by that.

Each micro-batch's greatest event time is kept as data. A batch's watermark is the greatest event time of all earlier ones less
the delay; entries at or before it are late. They go to an output of their own, and counts per device-day to another.
Outputs, watermarks and the batch's number become visible together, so a batch run again is left out and a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.timefmt import local_day
from pulsegrid.operators.folders import FolderTables, added

ARRIVALS = "event_id long, mid string, ts long, arrival timestamp, batch_at timestamp"
LATE, COUNTS, TIMES = "late", "counts", "times"
LATE_SCHEMA = "event_id long, mid string, dt string, event_ms long, watermark_ms long, stream_batch long"
_COUNT_SCHEMA = "dt string, mid string, late_entries long, kept_entries long, max_behind_ms long, stream_batch long"
_TIME_SCHEMA = "batch_at timestamp, greatest_ms long, stream_batch long"


def watermarks(times: DataFrame, delay_ms: int) -> DataFrame:
    """``batch_at, watermark_ms`` of each batch, from one small row (``batch_at, greatest_ms``) per batch."""
    earlier = Window.orderBy("batch_at").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = times.groupBy("batch_at").agg(F.max("greatest_ms").alias("greatest_ms"))
    return per_batch.select("batch_at", (F.max("greatest_ms").over(earlier) - delay_ms).alias("watermark_ms"))


def account_for_batch(batch: DataFrame, batch_id: int, root: str, delay_ms: int = 25 * 3_600_000) -> None:
    """Sorts the entries of one micro-batch into kept and late ones. An entry counts as no later than its arrival."""
    tables = FolderTables(batch.sparkSession, root)
    if tables.manifest()["notes"].get("batch", -1) >= batch_id:
        return
    number = F.lit(batch_id).cast("long").alias("stream_batch")
    timed = batch.withColumn("event_ms", F.least("ts", F.unix_millis("arrival"))).withColumn("dt", local_day(F.col("ts"))).persist()
    try:
        times = timed.groupBy("batch_at").agg(F.max("event_ms").alias("greatest_ms"))
        known = tables.read(TIMES, _TIME_SCHEMA).drop("stream_batch").unionByName(times)
        marked = timed.join(F.broadcast(watermarks(known, delay_ms)), "batch_at")
        late = F.coalesce(F.col("event_ms") <= F.col("watermark_ms"), F.lit(False))
        counts = marked.groupBy("dt", "mid").agg(F.count_if(late).alias("late_entries"), F.count_if(~late).alias("kept_entries"),
                                                 F.max(F.when(late, F.col("watermark_ms") - F.col("event_ms"))).alias("max_behind_ms"))
        dropped = marked.where(late).select("event_id", "mid", "dt", "event_ms", "watermark_ms")
        staged = {name: tables.stage(df.select("*", number), "stream_batch") for name, df in ((LATE, dropped), (COUNTS, counts), (TIMES, times))}
    finally:
        timed.unpersist()

    def change(manifest: dict) -> None:
        for name, folders in staged.items():
            added(manifest, name, folders)
        manifest["notes"]["batch"] = batch_id
    tables.commit(change)


def lost_device_days(spark: SparkSession, root: str) -> DataFrame:
    """Each device-day with late entries, and whether the dedup lost it, as none of its entries was kept."""
    counts = FolderTables(spark, root).read(COUNTS, _COUNT_SCHEMA).groupBy("dt", "mid").agg(
        F.sum("late_entries").alias("late_entries"), F.sum("kept_entries").alias("kept_entries"), F.max("max_behind_ms").alias("max_behind_ms"))
    return counts.where("late_entries > 0").select("dt", "mid", "late_entries", "kept_entries", (F.col("kept_entries") == 0).alias("lost"), "max_behind_ms")
