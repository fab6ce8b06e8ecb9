"""A streaming document store that holds each device and day once, replacing the document when an earlier visit arrives late.

Readers find one document per id, without merging. Documents live in one folder per index; a micro-batch rewrites the folders
it has documents for, and these become visible together with its number, so a batch run again is left out.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.timefmt import local_day_hour
from pulsegrid.operators.activity import DAU_INDEX_PREFIX
from pulsegrid.operators.folders import FolderTables

VISITS = "visits"
_SCHEMA = "index_name string, doc_id string, ts long, hr string, created_at timestamp, updated_at timestamp, writes long"
_KEY = ["index_name", "doc_id"]


def store_first_visits(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merges the session entries of a micro-batch (mid, ts, batch_at) into the store, in order of ``batch_at``."""
    tables = FolderTables(batch.sparkSession, root)
    if tables.manifest()["notes"].get("batch", -1) >= batch_id:
        return
    day, _ = local_day_hour(F.col("ts"))
    steps = batch.groupBy(F.concat(F.lit(DAU_INDEX_PREFIX), day).alias("index_name"), F.col("mid").alias("doc_id"), "batch_at").agg(F.min("ts").alias("ts"))
    steps = steps.persist()
    try:
        touched = [f"index_name={r.index_name}" for r in steps.select("index_name").distinct().collect()]
        stored = tables.read(VISITS, _SCHEMA, touched).drop("hr")
        staged = tables.stage(_merged(stored, steps), "index_name") if touched else {}
    finally:
        steps.unpersist()

    def change(manifest: dict[str, Any]) -> None:
        manifest["tables"].setdefault(VISITS, {}).update(staged)
        manifest["notes"]["batch"] = batch_id
    tables.commit(change)


def _merged(stored: DataFrame, steps: DataFrame) -> DataFrame:
    """The touched folders' documents: the stored state is the first step of each, and a step that comes earlier in the day writes."""
    state = F.struct("created_at", "updated_at", "writes")
    rows = stored.select(*_KEY, "ts", F.lit(None).cast("timestamp").alias("batch_at"), state.alias("state"))
    rows = rows.unionByName(steps, allowMissingColumns=True)
    earlier = Window.partitionBy(*_KEY).orderBy(F.col("batch_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    writes = F.col("state").isNull() & F.coalesce(F.col("ts") < F.min("ts").over(earlier), F.lit(True))
    written = F.when(F.col("writes"), F.col("batch_at"))
    documents = rows.withColumn("writes", writes).groupBy(*_KEY).agg(
        F.min("ts").alias("ts"), F.max("state").alias("state"), F.min(written).alias("first"), F.max(written).alias("last"), F.count_if("writes").alias("new"))
    return documents.select(*_KEY, "ts", local_day_hour(F.col("ts"))[1].alias("hr"), F.coalesce("state.created_at", "first").alias("created_at"),
                            F.coalesce("last", "state.updated_at").alias("updated_at"), (F.coalesce("state.writes", F.lit(0)) + F.col("new")).alias("writes"))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    return FolderTables(spark, root).read(VISITS, _SCHEMA)
