"""Store jobs: document merge and append, dimension reconcile, snapshot bootstrap round trip."""

import datetime
import decimal
import json
import os
import zlib

import pyarrow.parquet as pq
import pytest
from pulsegrid.operators.activity import with_index_routing
from pulsegrid.operators.folders import FolderTables, added
from pulsegrid.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def _render(v):
    """Source value rendered the way the store check reads it (made-up rules mirror the store's)."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def _literal(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _files(spark, path, table):
    """Per partition folder of a table, the files its readers see, with their times."""
    return {name: sorted((p, f, os.path.getmtime(os.path.join(path, "data", p, f))) for p in paths for f in os.listdir(os.path.join(path, "data", p)))
            for name, paths in FolderTables(spark, path).folders(table).items()}


def test_writers_that_meet_both_keep_their_change(spark, tmp_path):
    tables = FolderTables(spark, str(tmp_path / "tables"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, dt string")
    staged, other, calls = tables.stage(rows, "dt"), tables.stage(rows, "dt"), []

    def change(manifest):
        if not calls:
            tables.commit(lambda m: added(m, "t", other))
        calls.append(1)
        added(manifest, "t", staged)

    tables.commit(change)
    assert len(calls) == 2
    assert sorted(tuple(r) for r in tables.read("t", "n int, dt string").collect()) == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]
