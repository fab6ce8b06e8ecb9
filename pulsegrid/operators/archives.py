"""Topic archives kept as one folder per arrival day, and the merge of their many small files.

A streaming job leaves a file or more per micro-batch. The merge rewrites a day's files into few new ones and switches readers
when all are written; files that arrive meanwhile stay listed. A merge that breaks off changes nothing and is simply run again.
"""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.timefmt import local_day
from pulsegrid.operators.folders import FolderTables, added

ARCHIVE, DAY = "archive", "dt"
ARCHIVE_SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp, dt string"
FILE_BYTES = 128 << 20


def archive_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Adds a micro-batch of topic messages to the folders of their arrival days, once however often it runs."""
    tables = FolderTables(batch.sparkSession, root)
    if tables.manifest()["notes"].get("batch", -1) >= batch_id:
        return
    staged = tables.stage(batch.withColumn(DAY, local_day(F.unix_millis("timestamp"))), DAY)

    def change(manifest: dict[str, Any]) -> None:
        added(manifest, ARCHIVE, staged)
        manifest["notes"]["batch"] = batch_id
    tables.commit(change)


def merge_small_files(tables: FolderTables, table: str, schema: str, by: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrites the folders that hold more files than their size needs; returns them."""
    files = tables.files(table)
    needed = {name: math.ceil(sum(sizes) / file_bytes) or 1 for name, sizes in files.items()}
    many = [name for name, sizes in files.items() if len(sizes) > needed[name]]
    if not many:
        return []
    read = {name: paths for name, paths in tables.folders(table).items() if name in many}
    rows = tables.read_folders(read, schema)
    # Folders of one file share few tasks; a larger one is dealt over as many tasks as it needs files.
    split = {tables.value(name): n for name, n in needed.items() if name in many and n > 1}
    parts = F.lit(1)
    if split:
        parts = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in split.items() for x in pair]), F.col(by).cast("string")), F.lit(1))
    dealt = rows.repartition(sum(needed[name] for name in many), by, F.pmod(F.xxhash64(*[c for c in rows.columns if c != by]), parts))
    staged = tables.stage(dealt, by, together=False)

    def change(manifest: dict[str, Any]) -> None:
        listed = manifest["tables"][table]
        for name in many:
            listed[name] = [p for p in listed[name] if p not in read[name]] + staged[name]
    tables.commit(change)
    return many


def archive_report(tables: FolderTables, before: dict[str, list[int]]) -> DataFrame:
    """Per day the messages, the bytes of their values, and the files readers saw ``before`` the merge and see now."""
    after = tables.files(ARCHIVE)
    files = tables.spark.createDataFrame([(tables.value(n), len(before[n]), len(after[n])) for n in before], "dt string, files_before long, files_after long")
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    messages = tables.read(ARCHIVE, ARCHIVE_SCHEMA).groupBy(DAY).agg(F.count(F.lit(1)).alias("messages"), F.sum(size).alias("value_bytes"))
    return messages.join(files, DAY).select(DAY, "messages", "value_bytes", "files_before", "files_after")
