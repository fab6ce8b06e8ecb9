"""Command-line entry points of the production jobs.

    python -m pulsegrid.jobs route --changes <archive> --root <folder> [--dim-tables user_info,sku_info,base_province]
    python -m pulsegrid.jobs route-stream --changes <archive or folder> --root <folder> [--once]
    python -m pulsegrid.jobs dau --log <archive> --out <folder> --rejects <folder> [--zone UTC]
    python -m pulsegrid.jobs ingest --log <archive> --events <folder> --rejects <folder> --audit <folder> \
        [--group dau_app] [--zone UTC]
    python -m pulsegrid.jobs dau-stream --log <archive or folder> --root <folder> [--bounded "25 hours"] [--once]
    python -m pulsegrid.jobs bootstrap (--tables <data folder> | --jdbc-url <url> [--jdbc-driver <class>]
        [--jdbc-user <name>] [--jdbc-password-env <variable>] [--ranges 8]) --out <folder> [--max-rows 1000]
    python -m pulsegrid.jobs erase --log <archive> --changes <archive> --root <folder>

Batch jobs write Parquet (documents by index, dimension images by key, fact
rows by topic). Streaming jobs keep their checkpoints under ``--root`` and run
continuously with a 5-second trigger, or with ``--once`` process what is
present and stop.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import functions as F

from pulsegrid.functions.envelope import DIM_TABLES
from pulsegrid.functions.timefmt import local_day_hour
from pulsegrid.operators import activity, erasure, offsets, routed, stores
from pulsegrid.operators.folders import FolderTables
from pulsegrid.session import build_session
from pulsegrid.sinks.topics import write_topic_folders
from pulsegrid.sources.database import read_table_in_ranges
from pulsegrid.sources.tables import read_table
from pulsegrid.sources.topics import read_topic_archive, replay_topic_archive
from pulsegrid.streaming import cdc as cdc_stream
from pulsegrid.streaming import dau, runs


def _tables(text: str) -> tuple[str, ...]:
    return tuple(t.strip() for t in text.split(",") if t.strip())


def route(args, spark) -> None:
    """New changes of an archive to the dimension store, fact rows per topic and quarantined envelopes.

    A run reads what lies behind the offsets saved by the last one, and saves outputs and offsets
    together, so a repeated or broken-off run neither loses nor doubles a row.
    """
    routed.route_new_changes(args.root, read_topic_archive(spark, args.changes), {}, _tables(args.dim_tables))


def route_stream(args, spark) -> None:
    q = cdc_stream.start_router(replay_topic_archive(spark, args.changes), args.root, available_now=args.once,
                                dim_tables=_tables(args.dim_tables))
    runs.run_to_end(q)


def daily_devices(args, spark) -> None:
    """Page-log archive to daily documents by index, and quarantined messages with their reason."""
    messages = read_topic_archive(spark, args.log)
    records = activity.daily_active_records(messages, args.zone)
    stores.merge_into_index_folder(args.out, activity.with_index_routing(records))
    activity.rejects_of(activity.parsed_events(messages)).write.mode("append").parquet(args.rejects)


def ingest(args, spark) -> None:
    """Page-log archive to typed events by event day, rejects to quarantine, then the offset audit.

    Events go to one folder per event day, rejects keep the raw message and
    its reason, and the batch's offset ranges (taken before any filtering)
    are appended to the audit folder only after both outputs are written, so
    an audited range is always one whose events and rejects are stored.
    Outputs are appended: a replayed batch adds its rows again, and readers
    count each ``(partition, offset)`` once. The parsed messages are
    persisted so both outputs come from one parse of the log.
    """
    messages = read_topic_archive(spark, args.log)
    parsed = activity.parsed_events(messages).persist()
    dt, _ = local_day_hour(F.col("ts"), args.zone)
    activity.events_of(parsed).withColumn("dt", dt).write.mode("append").partitionBy("dt").parquet(args.events)
    activity.rejects_of(parsed).write.mode("append").parquet(args.rejects)
    offsets.offset_ranges(messages, args.group).write.mode("append").parquet(args.audit)
    parsed.unpersist()


def dau_stream(args, spark) -> None:
    job = dau.DauStreamJob(spark, replay_topic_archive(spark, args.log), args.root, args.bounded)
    for q in job.start(available_now=args.once):
        runs.run_to_end(q)


def _dimension_table(args, spark, name: str):
    """A dimension table from the database in parallel key ranges, or from the Parquet folder."""
    if args.jdbc_url:
        props = {k: v for k, v in (("driver", args.jdbc_driver), ("user", args.jdbc_user),
                                   ("password", os.environ.get(args.jdbc_password_env or "", None)))
                 if v}
        return read_table_in_ranges(spark, args.jdbc_url, name, "id", args.ranges, props)
    return read_table(spark, args.tables, name)


def bootstrap(args, spark) -> None:
    """Dimension tables to INSERT change envelopes on the change topic, valid input for ``route``."""
    out = None
    for name in _tables(args.dim_tables):
        part = stores.snapshot_envelopes(_dimension_table(args, spark, name), name, args.max_rows)
        out = part if out is None else out.unionByName(part)
    write_topic_folders(out.select("topic", F.lit(None).cast("string").alias("key"), "value"), args.out)


def erase(args, spark) -> None:
    """Both archives anew, without the personal data of deleted accounts, as tables below ``--root``."""
    erasure.erase_deleted_accounts(FolderTables(spark, args.root), read_topic_archive(spark, args.log), read_topic_archive(spark, args.changes))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulsegrid.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("route")
    p.add_argument("--changes", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--dim-tables", default=",".join(DIM_TABLES))
    p.set_defaults(run=route)
    p = sub.add_parser("route-stream")
    p.add_argument("--changes", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--dim-tables", default=",".join(DIM_TABLES))
    p.add_argument("--once", action="store_true")
    p.set_defaults(run=route_stream)
    p = sub.add_parser("dau")
    p.add_argument("--log", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--zone", default="UTC")
    p.set_defaults(run=daily_devices)
    p = sub.add_parser("ingest")
    p.add_argument("--log", required=True)
    p.add_argument("--events", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--audit", required=True)
    p.add_argument("--group", default="dau_app")
    p.add_argument("--zone", default="UTC")
    p.set_defaults(run=ingest)
    p = sub.add_parser("dau-stream")
    p.add_argument("--log", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--bounded", default=None)
    p.add_argument("--once", action="store_true")
    p.set_defaults(run=dau_stream)
    p = sub.add_parser("bootstrap")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables")
    src.add_argument("--jdbc-url")
    p.add_argument("--jdbc-driver", default=None)
    p.add_argument("--jdbc-user", default=None)
    p.add_argument("--jdbc-password-env", default=None)
    p.add_argument("--ranges", type=int, default=8)
    p.add_argument("--out", required=True)
    p.add_argument("--dim-tables", default=",".join(DIM_TABLES))
    p.add_argument("--max-rows", type=int, default=1000)
    p.set_defaults(run=bootstrap)
    p = sub.add_parser("erase")
    p.add_argument("--log", required=True)
    p.add_argument("--changes", required=True)
    p.add_argument("--root", required=True)
    p.set_defaults(run=erase)
    args = parser.parse_args(argv)
    spark = build_session(f"pulsegrid-{args.job}")
    try:
        args.run(args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
