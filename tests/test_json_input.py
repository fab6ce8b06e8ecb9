"""Which texts count as one JSON object, and what extreme timestamps do. All texts are made up for the tests."""

import datetime

import pytest

from pulsegrid.functions.envelope import envelope_columns
from pulsegrid.operators import activity

GOOD = '{"common":{"mid":"a"},"page":{"page_id":"home"},"ts":1772323200000}'
TEXTS = {
    GOOD: None, f" {GOOD} ": None, "": "malformed_json", " ": "malformed_json", f"{GOOD} x": "malformed_json",
    f"{GOOD}{GOOD}": "malformed_json", f"{GOOD},{GOOD}": "malformed_json", f"{GOOD}]": "malformed_json",
    f"{GOOD},{{}}]": "malformed_json", f"{GOOD},{{}}] x": "malformed_json", f"{GOOD}}} x": "malformed_json",
    f'{GOOD},"":{GOOD}': "malformed_json", f'{GOOD},"x":null}} x': "malformed_json", f'{GOOD},"x":null': "malformed_json",
    GOOD.replace('"', "'"): "malformed_json", "[]": "malformed_json", "5": "malformed_json", GOOD[:-1]: "malformed_json",
    "{}": "missing_mid", '{"common":"x","ts":5}': "missing_mid", '{"common":{"mid":"a"}}': "missing_ts",
    '{"common":{"mid":"a"},"ts":null}': "missing_ts", '{"common":{"mid":"a"},"ts":"5"}': None,
    '{"common":{"mid":"a"},"page":7,"ts":5}': None, '{"common":{"mid":"a"},"ts":"-5"}': "bad_ts",
    '{"common":{"mid":"a"},"ts":"12\\n"}': "bad_ts", '{"common":{"mid":"a"},"ts":1.5}': "bad_ts",
    '{"common":{"mid":"a"},"ts":{"a":1}}': "bad_ts",
}


def messages(spark, texts):
    now = datetime.datetime(2026, 3, 1, 12)
    return spark.createDataFrame([(None, t, "log", 0, i, now) for i, t in enumerate(texts)],
                                 "key string, value string, topic string, partition int, offset long, timestamp timestamp")


def test_page_log_reasons(spark):
    rows = activity.parsed_events(messages(spark, TEXTS)).select("offset", "reason").collect()
    assert {list(TEXTS)[r.offset]: r.reason for r in rows} == TEXTS


@pytest.mark.parametrize("text, table", [
    ('{"table":"t","type":"INSERT"}', "t"), ('{"table":5,"type":"INSERT"}', None), ("", "-"), ('{"table":"t"} x', "-"), ('{"table":"t"},{}]', "-"),
    ('{"table":"t"},{}] x', "-"), ('{"table":"t"}} x', "-")])
def test_envelope_tables(spark, text, table):
    row = envelope_columns(messages(spark, [text])).first()
    assert (row.table_name if row.is_object else "-") == table


def test_an_event_in_nanoseconds_leaves_the_others_alone(spark):
    log = messages(spark, [GOOD, GOOD.replace("1772323200000", "1772323200000000000").replace('"a"', '"b"'),
                           GOOD.replace("1772323200000", str(2 ** 63 - 1)).replace('"a"', '"c"')])
    for zone in ("UTC", "+08:00", "Asia/Shanghai"):
        rows = {r.mid: r.dt for r in activity.daily_active_records(log, zone).collect()}
        assert rows["a"] == "2026-03-01"
