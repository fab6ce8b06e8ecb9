"""Streaming jobs: final results equal the batch definitions, also across a stop and restart."""

import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pulsegrid.operators.activity import DAU_COLUMNS, entry_event_records
from pulsegrid.plans import activity


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def _split_archive(src_file: str, dest: str, parts: int) -> list[str]:
    """Writes the rows of one archive file as ``parts`` files, returned in order."""
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def test_daily_records_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd folder")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(repr, activity.dau_daily_devices(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(repr, activity.dau_daily_devices(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _parts(spark, rows, folder, cut):
    """The rows as two files, those before the cut first."""
    for name, part in (("0", rows.where(cut)), ("1", rows.where(~cut))):
        part.coalesce(1).write.parquet(str(folder / name))
    files = [next((folder / n).glob("part-*.parquet")) for n in "01"]
    inbox = folder / "inbox"
    inbox.mkdir()
    for i, f in enumerate(files):
        yield os.rename(f, inbox / f"{i}.parquet") or str(inbox)
