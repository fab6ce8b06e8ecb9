"""Routed changes on storage: dimension store, fact topics, rejects and read positions behind one manifest.

All outputs of a batch and the note of what it covers become visible together. A batch that breaks off leaves nothing
behind that readers see, so it is simply run again, and a batch run twice is recognised by its note.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import envelope as env
from pulsegrid.operators import cdc, stores
from pulsegrid.operators.folders import FolderTables, added

FACTS, REJECTS, RUNS = "facts", "rejects", "runs"
FACT_SCHEMA = "topic string, value string, src_partition int, src_offset long, row_pos int"
REJECT_SCHEMA = "partition int, offset long, row_pos int, reason string, value string"
RUN_SCHEMA = "run int, partition int, from_offset long, until_offset long, messages long, dim_images long, fact_rows long"


def store_routed(tables: FolderTables, envelopes: DataFrame, dim_tables: tuple[str, ...], notes: dict[str, Any], runs: DataFrame | None = None) -> None:
    """Routes parsed envelopes and commits every output at once with ``notes``; pass them persisted, as each output reads them."""
    routed = cdc.routed(envelopes, dim_tables).persist()
    try:
        dims = routed.where("kind = 'dim'").withColumnRenamed("target", "store_key")
        images, store_notes = stores.stage_dim_images(tables, dims)
        facts = routed.where("kind = 'fact'").withColumnRenamed("target", "topic").drop("kind")
        new = {FACTS: tables.stage(facts, "topic"), REJECTS: tables.stage(cdc.rejected(envelopes, dim_tables), "reason")}
        if runs is not None:
            new[RUNS] = tables.stage(runs, "run")
    finally:
        routed.unpersist()

    def change(manifest: dict[str, Any]) -> None:
        manifest["tables"].setdefault(stores.STORE_ROWS, {}).update(images)
        for name, staged in new.items():
            added(manifest, name, staged)
        manifest["notes"].update(store_notes | notes)
    tables.commit(change)


def route_new_changes(root: str, messages: DataFrame, start: dict[int, int], dim_tables: tuple[str, ...] = env.DIM_TABLES) -> bool:
    """One run of the incremental router: reads what lies behind the saved positions, and says whether there was any.

    ``start`` gives the partitions' positions before the first run, 0 where it names none. A run's row per
    partition in the table ``runs`` tells the offsets read and what came of them.
    """
    tables = FolderTables(messages.sparkSession, root)
    notes = tables.manifest()["notes"]
    positions = {int(p): o for p, o in notes.get("positions", start).items()}
    saved = F.create_map(*[F.lit(x) for pair in positions.items() for x in pair]) if positions else F.create_map().cast("map<int,long>")
    position = F.coalesce(F.try_element_at(saved, F.col("partition")), F.lit(0)).cast("long")
    new = cdc.envelopes(messages.where(F.col("offset") >= position)).persist()
    try:
        read = _run_rows(new, dim_tables).collect()  # one small row per partition
        if not read:
            return False
        run = notes.get("run", 0) + 1
        rows = [(run, r.partition, positions.get(r.partition, 0), r.until_offset, r.messages, r.dim_images, r.fact_rows) for r in read]
        runs = messages.sparkSession.createDataFrame(rows, RUN_SCHEMA)
        positions |= {r.partition: r.until_offset for r in read}
        store_routed(tables, new, dim_tables, {"run": run, "positions": positions}, runs)
    finally:
        new.unpersist()
    return True


def _run_rows(envelopes: DataFrame, dim_tables: tuple[str, ...]) -> DataFrame:
    """Per partition the end of the messages read, their number, and how many images are usable."""
    branch = env.branch(dim_tables)
    keyed = F.size(F.filter("data", lambda image: env.image_value_as_text(image, env.first_pk_name()).isNotNull()))
    return envelopes.groupBy("partition").agg(
        (F.max("offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.when((branch == "dim") & F.col("data").isNotNull(), keyed)), F.lit(0)).alias("dim_images"),
        F.coalesce(F.sum(F.when((branch == "fact") & env.op_code().isNotNull() & F.col("data").isNotNull(), F.size("data"))), F.lit(0)).alias("fact_rows"))
