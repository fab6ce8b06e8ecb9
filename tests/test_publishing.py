"""Keyed topic records, approximate daily devices and typed JSON decoding against brute-force results."""

import json
import os

import pytest

from helpers import duck, norm
from pulsegrid.operators import nested as nested_ops
from pulsegrid.plans import activity, activity_sql, nested

EXACT_DEVICES_BY_CHANNEL_SQL = activity_sql.PAGE_EVENTS_CTE + """
SELECT dt, ch, count(DISTINCT mid) AS devices FROM entries GROUP BY dt, ch
"""

RECORD_FIELDS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_approx_devices_within_five_percent(spark, folder):
    exact = {(dt, ch): n for dt, ch, n in duck(folder).execute(EXACT_DEVICES_BY_CHANNEL_SQL).fetchall()}
    got = {(r.dt, r.ch): r.approx_devices for r in activity.dau_approx_distinct(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_keyed_records_carry_every_daily_record(spark, folder):
    msgs = activity.topic_sink_keyed(spark, folder, partitions=8).collect()
    want = sorted((tuple(norm(x) for x in r)
                   for r in duck(folder).execute(activity_sql.DAILY_ACTIVE_RECORDS_SQL).fetchall()), key=repr)
    got = []
    for m in msgs:
        assert m.topic == "DWD_DAU"
        assert 0 <= m.out_partition < 8
        value = json.loads(m.value)
        assert m.key == value["mid"]
        assert m.dt == value["dt"]
        got.append(tuple(norm(value.get(f)) for f in RECORD_FIELDS))
    assert sorted(got, key=repr) == want


def test_equal_keys_share_one_partition_in_every_run(spark, folder):
    first = activity.topic_sink_keyed(spark, folder, partitions=8).select("key", "out_partition").collect()
    second = activity.topic_sink_keyed(spark, folder, partitions=8).select("key", "out_partition").collect()
    placement = {}
    for r in first + second:
        assert placement.setdefault(r.key, r.out_partition) == r.out_partition


def _expected_film(doc_id, body):
    """Brute-force decoding of one film body into the typed record, or None when it is absent."""
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None

    def text(x):
        return None if x is None else str(x)

    def rating(x):
        try:
            return None if x is None else float(x)
        except (TypeError, ValueError):
            return None

    d = v.get("director")
    director = None if d is None else (text(d.get("id")), text(d.get("name")))
    actors = v.get("actors")
    cast = None if actors is None else tuple((text(a.get("id")), text(a.get("name"))) for a in actors)
    return (doc_id, text(v.get("id")), text(v.get("name")), rating(v.get("rating")), director, cast)


def _decoded(rows):
    out = []
    for r in rows:
        director = None if r.director is None else (r.director.id, r.director.name)
        cast = None if r.actors is None else tuple((a.id, a.name) for a in r.actors)
        out.append((r.doc_id, r.id, r.name, r.rating, director, cast))
    return sorted(out, key=repr)


def test_decode_matches_brute_force_on_tables(spark, folder):
    films = spark.read.parquet(os.path.join(folder, "film_json.parquet"))
    want = [_expected_film(r.doc_id, r.body) for r in films.collect()]
    want = sorted((w for w in want if w is not None), key=repr)
    assert _decoded(nested.nested_json_decode(spark, folder).collect()) == want


def test_decode_handles_odd_bodies(spark):
    # Made-up film bodies for the test: a numeric-string rating, a null director,
    # an empty and a repeated actor list, missing fields, non-ASCII names,
    # a JSON array, broken text and a null body.
    bodies = [
        (1, '{"id":"1","name":"Ålborg 晨","rating":"7.25","director":{"id":"9","name":"墨"},'
            '"actors":[{"id":"3","name":"a"},{"id":"3","name":"a"}]}'),
        (2, '{"id":"2","name":"x","rating":5,"director":null,"actors":[]}'),
        (3, '{"name":"no id"}'),
        (4, '[1, 2]'),
        (5, '{"id":"5", "name":'),
        (6, None),
        (7, '{"id":"7","rating":null,"actors":[{"id":"1"},{"name":"only name"}]}'),
    ]
    films = spark.createDataFrame(bodies, "doc_id bigint, body string")
    want = sorted((w for w in (_expected_film(i, b) for i, b in bodies) if w is not None), key=repr)
    got = _decoded(nested_ops.decode_films(films).collect())
    assert got == want
    assert {r[0] for r in got} == {1, 2, 3, 7}
