"""Command-line jobs write what the batch operators compute."""

import argparse
import json
import os

import pyarrow.parquet as pq

from pulsegrid import jobs
from pulsegrid.operators import routed
from pulsegrid.plans import activity, offsets


def test_ingest_job_writes_events_by_day_rejects_and_audit(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    args = argparse.Namespace(log=os.path.join(folder, "page_log.parquet"), events=str(tmp_path / "events"),
                              rejects=str(tmp_path / "rejects"), audit=str(tmp_path / "audit"),
                              group="dau_app", zone="UTC")
    jobs.ingest(args, spark)
    events = spark.read.parquet(args.events)
    assert events.count() == activity.page_log_ingest(spark, folder).count()
    days = {r.dt for r in events.select("dt").distinct().collect()}
    assert {d for d in os.listdir(args.events) if d.startswith("dt=")} == {f"dt={d}" for d in days}
    rejects = spark.read.parquet(args.rejects)
    assert rejects.count() == activity.page_log_rejects(spark, folder).count()
    assert rejects.where("reason IS NULL OR value IS NULL AND reason != 'malformed_json'").count() == 0
    want = sorted(tuple(r) for r in offsets.offset_range_audit(spark, folder).where("group_id = 'dau_app'").collect())
    got = sorted(tuple(r) for r in spark.read.parquet(args.audit)
                 .select("topic", "group_id", "partition", "from_offset", "until_offset", "messages").collect())
    assert got == want


def test_bootstrap_job_packs_every_dimension_row(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    args = argparse.Namespace(tables=folder, jdbc_url=None, out=str(tmp_path / "topics"),
                              dim_tables="user_info,sku_info,base_province", max_rows=50)
    jobs.bootstrap(args, spark)
    sent = {}
    for value in pq.read_table(args.out).column("value").to_pylist():
        env = json.loads(value)
        assert env["type"] == "INSERT" and env["pkNames"] == ["id"] and 0 < len(env["data"]) <= 50
        sent.setdefault(env["table"], []).extend(row["id"] for row in env["data"])
    for name in ("user_info", "sku_info", "base_province"):
        ids = pq.read_table(os.path.join(folder, f"{name}.parquet")).column("id").to_pylist()
        assert sorted(sent[name]) == sorted(ids), name
