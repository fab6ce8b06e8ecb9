import decimal
import json
import os
import uuid

import pytest

from pulsegrid.operators import erasure
from pulsegrid.operators.folders import FolderTables
from pulsegrid.plans.cdc import account_erasure
from pulsegrid.session import scratch_path

SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def parsed(text):
    """The JSON object a text holds, numbers exact; None for anything else."""
    try:
        found = json.loads(text, parse_float=decimal.Decimal)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def erased_messages(pages, changes):
    """Row by row: the values, by message, that lose something. Rows are (topic, partition, offset, value)."""
    def images(j):
        return [x if isinstance(x, dict) else {} for x in j["data"]] if isinstance(j.get("data"), list) else []

    def is_account_table(j):
        return str(j.get("table")).lower() == "user_info"

    last = {}
    for _, partition, offset, value in changes:
        j = parsed(value)
        if j and is_account_table(j) and j.get("type") in ("INSERT", "UPDATE", "DELETE"):
            for i, image in enumerate(images(j)):
                if image.get("id") is not None:
                    state = ((partition, offset, i), j["type"])
                    last[str(image["id"])] = max(last.get(str(image["id"]), state), state)
    deleted = {account for account, (_, kind) in last.items() if kind == "DELETE"}
    found = {}
    for rows, has_images in ((pages, False), (changes, True)):
        for *message, value in rows:
            j = parsed(value)
            if j is None:
                continue
            common, hit = j.get("common"), False
            if isinstance(common, dict) and str(common.get("uid")) in deleted:
                common["uid"], hit = None, True
            for i, image in enumerate(images(j) if has_images else []):
                if str(image.get("user_id")) in deleted or is_account_table(j) and str(image.get("id")) in deleted:
                    hit = True
                    old = j.get("old")
                    for part in (image, old[i] if isinstance(old, list) and i < len(old) and isinstance(old[i], dict) else {}):
                        part.update(dict.fromkeys(erasure.PERSONAL_COLUMNS))
            if hit:
                found[tuple(message)] = without_nulls(j)
    return found


def plain(df):
    return [tuple(r) for r in df.select("topic", "partition", "offset", "value").collect()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_archives_lose_what_a_row_by_row_reading_finds(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} folder")
    tables = [plain(spark.read.parquet(f"{folder}/{t}.parquet")) for t in ("page_log", "change_log", "change_batch")]
    found = account_erasure(spark, folder).collect()
    want = erased_messages(tables[0], tables[1] + tables[2])
    assert {(r.topic, r.partition, r.offset): without_nulls(parsed(r.value)) for r in found} == want
    assert len(found) == len(want)


def made_up(spark, topic, values):
    """Messages made up for the test, the first delivered twice."""
    rows = [(None, v if isinstance(v, str) or v is None else json.dumps(v), topic, 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def test_only_deleted_accounts_lose_data_and_a_second_run_changes_nothing(spark):
    person = {"name": "Ann", "email": "a@example.com", "level": 3}
    pages = [{"common": {"uid": "7", "mid": "m"}, "ts": 1}, {"common": {"uid": 7}}, {"common": {"uid": "8"}, "data": [{"user_id": 7, "name": "x"}]},
             '{"common": {"uid": "7"}', None, {"common": "7"}, {"common": None}, {}]
    changes = [{"table": "User_Info", "type": "INSERT", "data": [{"id": 7, **person}, {"id": "8", **person}, {"id": 9, **person}]},
               {"table": "user_info", "type": "DELETE", "data": [{"id": "7", **person}, {"id": "9"}], "old": [{"name": "Anna", "level": 2}]},
               {"table": "user_info", "type": "INSERT", "data": [{"id": "9", **person}]},  # back again
               {"table": "user_info", "type": "delete", "data": [{"id": "8", **person}]},  # no such operation
               '{"table": "order_info", "type": "UPDATE", "data": [{"user_id": 7, "consignee": "A", "sum": 12345678901234567890.10}, null, 5], "old": [null, {"name": "y"}]}',
               {"table": "order_info", "data": {"user_id": "7", "name": "not a list"}}, {"table": "order_info", "data": [{"id": "7", "name": "an order"}]},
               "[]", "{} {}"]
    log, feed = made_up(spark, "log", pages), made_up(spark, "feed", changes)
    tables = FolderTables(spark, scratch_path(spark, f"erasure-test-{uuid.uuid4().hex}"))
    erasure.erase_deleted_accounts(tables, log, feed)
    read = lambda name: tables.read(name, erasure.ARCHIVE_SCHEMA).drop("erased")
    first = {name: sorted(plain(read(name)), key=repr) for name in (erasure.PAGES, erasure.CHANGES, erasure.UNREADABLE)}
    want = erased_messages(plain(log), plain(feed))
    assert set(want) == {("log", 0, 0), ("log", 0, 1), ("feed", 0, 0), ("feed", 0, 1), ("feed", 0, 4)}
    before = {row[:3]: row[3] for row in plain(log) + plain(feed)}
    for *message, value in first[erasure.PAGES] + first[erasure.CHANGES]:
        assert without_nulls(parsed(value)) == want[tuple(message)] if tuple(message) in want else value == before[tuple(message)]
    assert [row[:3] for row in first[erasure.UNREADABLE]] == [("feed", 0, 7), ("feed", 0, 8), ("log", 0, 3), ("log", 0, 4)]
    assert sum(map(len, first.values())) == len(pages) + len(changes) + 2

    erasure.erase_deleted_accounts(tables, read(erasure.PAGES), read(erasure.CHANGES))
    assert [sorted(plain(read(name)), key=repr) for name in (erasure.PAGES, erasure.CHANGES)] == [first[erasure.PAGES], first[erasure.CHANGES]]
    assert read(erasure.UNREADABLE).count() == 4
