"""Streaming change router: change topic to the dimension store and per-table fact topics.

Each micro-batch is routed with the batch operators (the batch is a static
DataFrame inside ``foreachBatch``): the latest dimension images are upserted into
the bucketed store, fact rows go to one folder per fact topic, unusable
envelopes to quarantine. All three become visible together with the batch's number, so a
batch replayed after a failure is left out. Offsets are checkpointed, and a restart resumes after the
last committed batch.

The store holds one row per key, the image with the greatest ``(partition, offset,
row_pos)``. A message that a producer delivers again in a later batch repeats its fact rows; the view
of the fact topics counts each source row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import envelope as env
from pulsegrid.operators import cdc, routed, stores
from pulsegrid.operators.folders import FolderTables
from pulsegrid.streaming import runs


def route_batch(batch: DataFrame, batch_id: int, root: str, dim_tables: tuple[str, ...] = env.DIM_TABLES) -> None:
    """Routes one micro-batch of change messages to store, fact topics and quarantine; it is read and parsed once."""
    tables = FolderTables(batch.sparkSession, root)
    if tables.manifest()["notes"].get("batch", -1) >= batch_id:
        return
    parsed = cdc.envelopes(batch).persist()
    try:
        routed.store_routed(tables, parsed, dim_tables, {"batch": batch_id})
    finally:
        parsed.unpersist()


def start_router(messages: DataFrame, root: str, available_now: bool = False,
                 dim_tables: tuple[str, ...] = env.DIM_TABLES, trigger_interval: str = runs.DEFAULT_TRIGGER):
    """Starts the router on a change-message stream; state and outputs live under ``root``."""
    return runs.start(messages, f"{root}/checkpoint", on_batch=lambda df, i: route_batch(df, i, root, dim_tables),
                      available_now=available_now, trigger_interval=trigger_interval)


def store_view(spark: SparkSession, root: str) -> DataFrame:
    """Dimension store: per key the image with the greatest change order, whatever its type."""
    return stores.read_dim_store(spark, root)


def fact_view(spark: SparkSession, root: str) -> DataFrame:
    """Fact topic rows, each source row once however often it was delivered."""
    rows = FolderTables(spark, root).read(routed.FACTS, routed.FACT_SCHEMA)
    return rows.dropDuplicates(["topic", "src_partition", "src_offset", "row_pos"])


def routed_view(spark: SparkSession, root: str) -> DataFrame:
    """Both outputs in the shape of the batch router."""
    dims = store_view(spark, root).select(F.lit("dim").alias("kind"), F.col("key").alias("target"), "value",
                                          "src_partition", "src_offset", "row_pos")
    facts = fact_view(spark, root).select(F.lit("fact").alias("kind"), F.col("topic").alias("target"), "value",
                                          "src_partition", "src_offset", "row_pos")
    return dims.unionByName(facts)
