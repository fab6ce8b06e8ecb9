"""Activity models: exact feature rows, labels by brute force, fits against direct solutions and held-out data."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck
from pulsegrid.operators import models as model_ops
from pulsegrid.plans import activity, activity_sql, models, models_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def _next_day(dt: str) -> str:
    return (datetime.date.fromisoformat(dt) + datetime.timedelta(days=1)).isoformat()


def _observed_days(con) -> dict:
    daily = dict(con.execute(activity_sql.ACTIVE_DEVICES_BY_DATE_SQL).fetchall())
    peak = max(daily.values(), default=0)
    return {d: n for d, n in daily.items() if n >= 0.05 * peak}


def _close(a, b, tol=1e-6):
    return (a is None and b is None) or abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))


def test_device_day_features_are_exact(spark, folder):
    got = {(r.mid, r.dt): r for r in model_ops.device_day_features(activity.page_log(spark, folder)).collect()}
    want = duck(folder).execute(models_sql.DEVICE_DAY_FEATURES_SQL).fetchall()
    assert len(got) == len(want)
    for mid, dt, messages, entries, views, errors, starts, hours, logged_in, span, pages in want:
        r = got[(mid, dt)]
        assert (r.messages, r.entries, r.page_views, r.errors, r.starts, r.active_hours, r.logged_in) == \
               (messages, entries, views, errors, starts, hours, logged_in)
        assert _close(r.span_minutes, span)
        assert 0 <= r.distinct_pages == pages <= views


def test_distinct_pages_are_counted_not_estimated(spark):
    # One made-up device opens 3,000 pages in a day, each twice.
    value = F.format_string('{"common":{"mid":"m"},"page":{"page_id":"p%d"},"ts":1772323200000}', F.col("id") % 3000)
    log = spark.range(6000).select(F.lit(None).cast("string").alias("key"), value.alias("value"), F.lit("log").alias("topic"), F.lit(0).alias("partition"),
                                   F.col("id").alias("offset"), F.timestamp_millis(F.lit(1772323200000)).alias("timestamp"))
    assert [(r.messages, r.page_views, r.distinct_pages) for r in model_ops.device_day_features(log).collect()] == [(6000, 6000, 3000)]


def test_return_labels_match_brute_force(spark, folder):
    con = duck(folder)
    active = {(mid, dt) for mid, dt in con.execute(
        activity_sql.PAGE_EVENTS_CTE + "SELECT DISTINCT mid, dt FROM entries").fetchall()}
    observed = _observed_days(con)
    got = models.device_return_model(spark, folder).collect()
    assert {(r.mid, r.dt) for r in got} == active
    split_of_device = {}
    for r in got:
        if _next_day(r.dt) in observed:
            assert r.label == int((r.mid, _next_day(r.dt)) in active)
            assert r.split in ("train", "holdout")
            assert split_of_device.setdefault(r.mid, r.split) == r.split
        else:
            assert r.label is None and r.split == "unlabeled"
        assert 0.0 <= r.p_return <= 1.0
        assert r.predicted == int(r.p_return > 0.5)


def _auc(labels, scores) -> float:
    """Probability that a random positive outscores a random negative (ties count half)."""
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_return_model_ranks_held_out_devices(spark, data_root):
    got = models.device_return_model(spark, os.path.join(data_root, "sf0.01")).where("split = 'holdout'").collect()
    labels = [r.label for r in got]
    assert 0 < sum(labels) < len(labels)
    assert _auc(labels, [r.p_return for r in got]) > 0.6


def test_anomaly_features_are_exact_and_scores_monotone(spark, folder):
    got = {r.mid: r for r in models.bot_device_scoring(spark, folder).collect()}
    want = duck(folder).execute(models_sql.DEVICE_FEATURES_SQL).fetchall()
    assert set(got) == {w[0] for w in want}
    for mid, messages, hours, entropy, entry_share, error_share in want:
        r = got[mid]
        assert (r.messages, r.active_hours) == (messages, hours)
        for a, b in ((r.hour_entropy, entropy), (r.entry_share, entry_share), (r.error_share, error_share)):
            assert _close(a, b, 1e-9)
    directed = {m: np.array([model_ops.PROBE_DIRECTIONS[n] * float(getattr(r, n))
                             for n in model_ops.PROBE_DIRECTIONS]) for m, r in got.items()}
    for r in got.values():
        assert r.anomaly_score >= 0.0 and r.is_suspect == (r.anomaly_score >= 4.0)
    mids = sorted(got)
    for a in mids:
        for b in mids:
            if np.all(directed[a] >= directed[b]):
                assert got[a].anomaly_score >= got[b].anomaly_score - 1e-9


@pytest.mark.parametrize("days", [1, 2, 5, 13, 60])
def test_forecast_follows_trend_and_weekdays_at_any_length(spark, days):
    start = datetime.date(2026, 1, 5)
    level = lambda i: 1000 + 5 * i + 100 * ((start + datetime.timedelta(days=i)).weekday() == 5)
    series = [((start + datetime.timedelta(days=i)).isoformat(), level(i)) for i in range(days)]
    got = sorted(model_ops.forecast_series(spark.createDataFrame(series, "dt string, active_devices long")).collect(), key=lambda r: r.horizon)
    assert [r.dt for r in got] == [(start + datetime.timedelta(days=days + h)).isoformat() for h in range(7)]
    for h, r in enumerate(got):
        assert abs(r.forecast_active_devices - level(days + h)) <= (30 if days > 14 else 200)
        assert r.lower_95 <= r.forecast_active_devices <= r.upper_95


def test_forecast_counts_every_day_and_takes_an_empty_log(spark, folder):
    got = models.dau_forecast(spark, folder)
    last = activity.dau_by_date(spark, folder).agg({"dt": "max"}).first()[0]
    assert got.count() == 7 and got.agg({"dt": "min"}).first()[0] > last
    assert model_ops.forecast_series(spark.createDataFrame([], "dt string, active_devices long")).count() == 0
