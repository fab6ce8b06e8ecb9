"""The change history of a key-value store, rebuilt from the log of its writes.

A streaming writer that restarts writes some batches again, old images over newer ones. Successive writes of a key from the
same source position form one version, however often and by however many runs they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.timefmt import utc_hour
from pulsegrid.operators.sequencing import greatest_before, running_count

_POSITION = ["src_partition", "src_offset", "row_pos"]


def store_versions(writes: DataFrame) -> DataFrame:
    """One row per version of each key, with the time it held, its writes, and whether it rolled a later image back.

    Writes are compared in stretches of an hour, and each stretch gets the last row of the one before, so a key
    with most of the writes is spread over many tasks.
    """
    order = ["written_at", "write_id"]
    row = F.struct(*order, *_POSITION)
    log = greatest_before(writes, ["key"], order, utc_hour(F.col("written_at")), row, "_before")
    same = F.struct(*[F.col(f"_before.{c}").alias(c) for c in _POSITION]) == F.struct(*_POSITION)
    log = log.withColumn("_new", ~F.coalesce(same, F.lit(False))).drop("_before")
    log = running_count(log, ["key"], order, utc_hour(F.col("written_at")), "_new", "version")
    versions = log.groupBy("key", "version").agg(F.min(F.struct(*order, *_POSITION, "value")).alias("_first"), F.count(F.lit(1)).alias("writes"),
                                                 F.countDistinct("run_started").alias("runs"))
    versions = versions.select("key", "version", *[f"_first.{c}" for c in _POSITION], "_first.value", F.col("_first.written_at").alias("valid_from"), "writes", "runs")
    versions = greatest_before(versions, ["key"], ["version"], utc_hour(F.col("valid_from")), F.struct(*_POSITION), "_highest")
    following = versions.select("key", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["key", "version"], "left").select(
        "key", "version", *_POSITION, "value", "valid_from", "valid_to", "writes", "runs",
        F.coalesce(F.col("_highest") > F.struct(*_POSITION), F.lit(False)).alias("rolled_back"))
