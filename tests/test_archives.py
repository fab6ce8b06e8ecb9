"""Merging small archive files: the same rows, fewer files, whatever happens meanwhile."""

import datetime
import json
import os
import subprocess
import sys

import pytest

from pulsegrid.operators import archives
from pulsegrid.operators.folders import FolderTables


def messages(spark, offsets):
    rows = [(None, None if o % 5 == 0 else f"text {o}", "log", 0, o, datetime.datetime(2026, 3, 1 + o % 3, 12)) for o in offsets]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp")


@pytest.fixture
def tables(spark, tmp_path):
    for i in range(6):
        archives.archive_batch(messages(spark, [*range(i * 10, i * 10 + 12), i]).repartition(2), i, str(tmp_path))
    return FolderTables(spark, str(tmp_path))


def rows(tables):
    return sorted((tuple(r) for r in tables.read(archives.ARCHIVE, archives.ARCHIVE_SCHEMA).collect()), key=repr)


def merge(tables, **options):
    return archives.merge_small_files(tables, archives.ARCHIVE, archives.ARCHIVE_SCHEMA, archives.DAY, **options)


def test_merge_keeps_every_row_in_one_file_a_day(spark, tables):
    before, files = rows(tables), tables.files(archives.ARCHIVE)
    assert len(merge(tables)) == 3 and rows(tables) == before
    assert {n: len(f) for n, f in tables.files(archives.ARCHIVE).items()} == dict.fromkeys(files, 1)
    assert all(len(f) >= 6 for f in files.values())
    assert merge(tables) == []
    report = archives.archive_report(tables, files).collect()
    assert sum(r.messages for r in report) == len(before)
    assert sum(r.value_bytes for r in report) == sum(len(r[1] or "") for r in before)


def test_large_folders_get_several_files(tables):
    before, files = rows(tables), tables.files(archives.ARCHIVE)
    merge(tables, file_bytes=sum(files["dt=2026-03-01"]) // 3)
    assert rows(tables) == before
    assert all(1 < len(f) < len(files[n]) for n, f in tables.files(archives.ARCHIVE).items())


def test_rows_that_arrive_during_a_merge_stay(spark, tables, monkeypatch):
    before, stage, late = rows(tables), FolderTables.stage, []

    def stage_while_others_write(self, df, by, together=True):
        staged = stage(self, df, by, together)
        if not late:
            late.append(1)
            archives.archive_batch(messages(spark, [900]), 6, self.root)
        return staged

    monkeypatch.setattr(FolderTables, "stage", stage_while_others_write)
    merge(tables)
    assert len(rows(tables)) == len(before) + 1


def test_a_merge_that_breaks_off_changes_nothing(tables, monkeypatch):
    before, files = rows(tables), tables.files(archives.ARCHIVE)

    def broken(*_):
        raise OSError("the process dies here")

    with monkeypatch.context() as m:
        m.setattr(FolderTables, "_publish", broken)
        with pytest.raises(OSError):
            merge(tables)
    assert rows(tables) == before and tables.files(archives.ARCHIVE) == files
    merge(tables)
    assert rows(tables) == before


MERGE = """
import sys
from pulsegrid.operators import archives
from pulsegrid.operators.folders import FolderTables
from pulsegrid.session import build_session

events, root = sys.argv[1:]
spark = build_session(master="local[2]", conf={"spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{events}", "spark.eventLog.compress": "false",
                                               "spark.eventLog.rolling.enabled": "false"})
for i in range(2):
    archives.archive_batch(spark.range(9).selectExpr("'k' AS key", "'v' AS value", "'log' AS topic", "0 AS partition", "id AS offset",
                                                     "timestamp_seconds(1772323200 + id * 40000) AS timestamp"), i, root)
assert archives.merge_small_files(FolderTables(spark, root), archives.ARCHIVE, archives.ARCHIVE_SCHEMA, archives.DAY)
spark.stop()
"""


def test_a_merge_holds_no_files_in_memory_to_sort_them(tmp_path):
    (tmp_path / "events").mkdir()
    subprocess.run([sys.executable, "-c", MERGE, str(tmp_path / "events"), str(tmp_path / "job")], check=True, timeout=120,
                   env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
    log = [json.loads(line) for file in (tmp_path / "events").iterdir() for line in file.read_text().splitlines()]
    plans = [e["physicalPlanDescription"] for e in log if e["Event"].endswith("SparkListenerSQLExecutionStart")]
    writes = [p for p in plans if "WriteFiles" in p]
    assert len(writes) == 3 and "Sort" in writes[0] and "Sort" not in writes[-1]
