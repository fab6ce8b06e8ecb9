"""Models over device activity: next-day return, probe-device scores, daily active forecast.

Features are grouped aggregates over the valid page-log messages, one row per
device and day (or per device), combined map-side: a device sending a third
of all messages adds one partial row per task before the shuffle, never its
whole history to one task. The models are Spark ML estimators fit with
distributed passes over those feature rows; only fitted parameters reach the
driver.

A device is active on a day when it has a session-entry event that day, the
same rule as the daily active-device counts. A day counts as *observed* when
its active devices are at least ``min_day_share`` of the busiest day's: the
few devices with clocks far off, or stragglers uploaded from before the
span, make days that are not a real observation of the whole audience.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RobustScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.operators.activity import parsed_events
from pulsegrid.session import checkpoint_dir
from pulsegrid.sources.topics import MESSAGE_ID, distinct_messages

DEVICE_DAY_FEATURES = ["messages", "entries", "page_views", "errors", "starts", "active_hours",
                       "distinct_pages", "logged_in", "span_minutes"]
DEVICE_FEATURES = ["messages", "active_days", "messages_per_day", "active_hours", "hour_entropy",
                   "entry_share", "error_share", "pages_per_message"]
# Scored device features and the direction each moves for automated traffic,
# +1 higher and -1 lower: probes send more, on more days and hours, spread
# evenly over the day, hit errors, and revisit the same few pages. The share
# of session entries is reported but not scored: it is high both for probes
# replaying one entry and for people who open the app once.
PROBE_DIRECTIONS = {"messages": 1, "active_days": 1, "messages_per_day": 1, "active_hours": 1,
                    "hour_entropy": 1, "error_share": 1, "pages_per_message": -1}
WEEKDAYS = ["dow_2", "dow_3", "dow_4", "dow_5", "dow_6", "dow_7"]


def _valid_events(messages: DataFrame, zone: str) -> DataFrame:
    ev = parsed_events(messages, zone).where(F.col("reason").isNull())
    ev = ev.select(*MESSAGE_ID, "mid", (F.col("uid").isNotNull()).alias("has_uid"), "dt", "hr", "ts",
                   "page_id", "is_entry", "has_page", "has_err", "is_start")
    return distinct_messages(ev)


def _hour_bit(hr: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), hr.cast("int"))


def device_day_features(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per device and event day with activity counts.

    ``active_hours`` is the number of distinct hours with a message, from a
    bitwise OR of one bit per hour. Messages are first grouped by page too,
    so ``distinct_pages`` is an exact count of small rows and no device-day
    carries a sketch of its pages. Both steps stay map-side combined.
    """
    ev = _valid_events(messages, zone)
    per_page = ev.groupBy("mid", "dt", "page_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("is_entry"), 1)).alias("entries"),
        F.count(F.when(F.col("has_page"), 1)).alias("page_views"),
        F.count(F.when(F.col("has_err"), 1)).alias("errors"),
        F.count(F.when(F.col("is_start"), 1)).alias("starts"),
        F.bit_or(_hour_bit(F.col("hr"))).alias("_hours"),
        F.max(F.col("has_uid").cast("int")).alias("logged_in"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return per_page.groupBy("mid", "dt").agg(
        *[F.sum(c).alias(c) for c in ("messages", "entries", "page_views", "errors", "starts")],
        F.bit_or("_hours").alias("_hours"),
        F.count("page_id").alias("distinct_pages"),
        F.max("logged_in").alias("logged_in"),
        ((F.max("_last") - F.min("_first")) / F.lit(60_000.0)).alias("span_minutes"),
    ).withColumn("active_hours", F.bit_count("_hours").cast("long")).drop("_hours")


def observed_days(day_features: DataFrame, min_day_share: float = 0.05) -> DataFrame:
    """Per event day: active devices and whether the day is observed.

    One row per calendar day, so the day table is bounded by the length of
    the time span, not by the data volume, and the busiest day is found by
    one window over that small table instead of a second pass over the log.
    """
    daily = (day_features.where(F.col("entries") > 0).groupBy("dt")
             .agg(F.count(F.lit(1)).alias("active_devices")))
    peak = F.max("active_devices").over(Window.partitionBy())
    return daily.select("dt", "active_devices",
                        (F.col("active_devices") >= F.lit(min_day_share) * peak).alias("observed"))


def _log_features(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select("*", *[F.log1p(F.col(n).cast("double")).alias(f"_log_{n}") for n in names])


def _holdout(mid: Column, holdout_percent: int) -> Column:
    """Whole devices go to the held-out set, so no device is in both sets."""
    return F.pmod(F.xxhash64(mid), F.lit(100)) < F.lit(holdout_percent)


def device_return_scores(messages: DataFrame, zone: str = "UTC", min_day_share: float = 0.05,
                         holdout_percent: int = 20, reg_param: float = 0.01) -> DataFrame:
    """Fit a logistic model of "active again the next day" and score every active device-day.

    The label is known when the next calendar day is observed; device-days
    whose next day is not observed are scored with ``split = "unlabeled"``.
    Labelled rows of a stable hash share of devices are held out from
    training (``split = "holdout"``) to measure accuracy on unseen devices.
    The device-day rows are checkpointed once in the session's checkpoint
    folder: the observed days, the next-day labels and the scored rows all
    read them, and the optimiser passes over them many times.
    """
    checkpoint_dir(messages.sparkSession)
    feats = device_day_features(messages, zone).where(F.col("entries") > 0).checkpoint()
    days = observed_days(feats, min_day_share).where("observed").select("dt")
    next_day_known = F.broadcast(days.select(F.date_sub(F.to_date("dt"), 1).alias("_d")).distinct())
    active_next = feats.select("mid", F.date_format(F.date_sub(F.to_date("dt"), 1), "yyyy-MM-dd").alias("dt"),
                               F.lit(1).alias("_next"))
    rows = (feats.withColumn("_d", F.to_date("dt"))
            .join(next_day_known.withColumn("_known", F.lit(True)), "_d", "left")
            .join(active_next, ["mid", "dt"], "left"))
    label = F.when(F.col("_known"), F.coalesce(F.col("_next"), F.lit(0)))
    split = (F.when(F.col("_known").isNull(), F.lit("unlabeled"))
             .when(_holdout(F.col("mid"), holdout_percent), F.lit("holdout")).otherwise(F.lit("train")))
    rows = rows.select("mid", "dt", *DEVICE_DAY_FEATURES, label.cast("double").alias("label"),
                       split.alias("split"))
    rows = _log_features(rows, DEVICE_DAY_FEATURES).persist()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_log_{n}" for n in DEVICE_DAY_FEATURES], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=reg_param,
                           probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred"),
    ]).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select("mid", "dt", *DEVICE_DAY_FEATURES, F.col("label").cast("int").alias("label"), "split",
                         vector_to_array("_prob")[1].alias("p_return"),
                         F.col("_pred").cast("int").alias("predicted"))


def device_activity_features(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per device over the whole span, from one pass over the log.

    Messages are first grouped by device and hour of the day (at most 24
    rows per device), each group keeping its counts and HyperLogLog sketches
    of its days and pages; the device rows then sum the counts and merge the
    sketches. ``hour_entropy`` is the entropy of the device's messages over
    the 24 hours, normalised to [0, 1]: a probe sending on a timer is near 1,
    a person active in a few hours is low. It is ``ln n - sum(c ln c) / n``
    over the per-hour counts ``c``.
    """
    ev = _valid_events(messages, zone)
    per_hour = ev.groupBy("mid", "hr").agg(
        F.count(F.lit(1)).alias("c"),
        F.count(F.when(F.col("is_entry"), 1)).alias("entries"),
        F.count(F.when(F.col("has_err"), 1)).alias("errors"),
        F.hll_sketch_agg("dt").alias("days"),
        F.hll_sketch_agg("page_id").alias("pages"))
    n = F.sum("c")
    per_device = per_hour.groupBy("mid").agg(
        n.alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("days")).alias("active_days"),
        F.count(F.lit(1)).alias("active_hours"),
        ((F.log(n) - F.sum(F.col("c") * F.log("c")) / n) / F.log(F.lit(24.0))).alias("hour_entropy"),
        (F.sum("entries") / n).alias("entry_share"),
        (F.sum("errors") / n).alias("error_share"),
        (F.hll_sketch_estimate(F.hll_union_agg("pages")) / n).alias("pages_per_message"))
    return per_device.withColumn("messages_per_day", F.col("messages") / F.greatest(F.col("active_days"), F.lit(1)))


def device_anomaly_scores(messages: DataFrame, zone: str = "UTC", threshold: float = 4.0) -> DataFrame:
    """Score how far each device's activity lies from the typical device.

    Features (logarithm of one plus each) are centred on their medians and
    scaled by their interquartile ranges, both fitted by ``RobustScaler``
    from approximate quantile summaries, so the probes themselves barely move
    the fit. Only deviations towards automated traffic count (see
    ``PROBE_DIRECTIONS``): a device with one message is unusual but not a
    probe. The score is the length of the vector of those deviations, a
    Mahalanobis distance with a robust diagonal scale; ``is_suspect`` marks
    scores at or above ``threshold``. A feature with zero interquartile range
    contributes nothing.
    """
    scored = list(PROBE_DIRECTIONS)
    feats = _log_features(device_activity_features(messages, zone), scored)
    assembled = VectorAssembler(inputCols=[f"_log_{n}" for n in scored], outputCol="_features").transform(feats)
    scaler = RobustScaler(inputCol="_features", outputCol="_z", withCentering=True, withScaling=True)
    z = scaler.fit(assembled).transform(assembled).withColumn("_z", vector_to_array("_z"))
    directions = F.array(*[F.lit(float(PROBE_DIRECTIONS[n])) for n in scored])
    towards_probe = F.zip_with("_z", directions, lambda x, d: F.greatest(x * d, F.lit(0.0)))
    score = F.sqrt(F.aggregate(towards_probe, F.lit(0.0), lambda acc, x: acc + x * x))
    return z.select("mid", *DEVICE_FEATURES, score.alias("anomaly_score"),
                    (score >= F.lit(threshold)).alias("is_suspect"))


def daily_active_forecast(messages: DataFrame, horizon: int = 7, zone: str = "UTC") -> DataFrame:
    """Forecast the daily active devices of the ``horizon`` days after the last day with an entry."""
    features = device_day_features(messages, zone).where(F.col("entries") > 0)
    return forecast_series(features.groupBy("dt").agg(F.count(F.lit(1)).alias("active_devices")), horizon)


def forecast_series(daily: DataFrame, horizon: int = 7, reg_param: float = 0.01) -> DataFrame:
    """The ``horizon`` days after the last one of ``daily`` (dt, active_devices), with a 95% band.

    One ridge regression for series of any length: a linear trend in the day
    number plus one indicator per weekday, whose penalty keeps short series
    near their mean. A day weighs as much as it has devices, so days that only a
    few late or misdated events reach hardly move the fit. The band is the
    forecast plus or minus 1.96 times the residual root-mean-square error. The
    series has one row per day, so fitting it is small whatever the data volume.
    """
    daily = _calendar(daily.withColumn("_date", F.to_date("dt"))).withColumn(
        "label", F.col("active_devices").cast("double")).persist()
    last = daily.agg(F.max("_date")).first()[0]
    if last is None:
        return daily.select("dt", F.lit(0).alias("horizon"), *[F.lit(0.0).alias(c) for c in (
            "forecast_active_devices", "lower_95", "upper_95")], F.lit("").alias("method"))
    future = daily.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    future = _calendar(future.withColumn("_date", F.date_add(F.lit(last), F.col("horizon"))))
    assembler = VectorAssembler(inputCols=["_t", *WEEKDAYS], outputCol="_features")
    fit = LinearRegression(featuresCol="_features", labelCol="label", predictionCol="_f", weightCol="label",
                           regParam=reg_param, solver="normal").fit(assembler.transform(daily))
    band = F.lit(1.96 * fit.summary.rootMeanSquaredError)
    f = F.greatest(F.col("_f"), F.lit(0.0))
    return fit.transform(assembler.transform(future)).select(
        F.date_format("_date", "yyyy-MM-dd").alias("dt"), "horizon", f.alias("forecast_active_devices"),
        F.greatest(F.col("_f") - band, F.lit(0.0)).alias("lower_95"), (f + band).alias("upper_95"),
        F.lit("trend_weekday").alias("method"))


def _calendar(df: DataFrame) -> DataFrame:
    """Day number since the epoch and one indicator per weekday (Sunday is the baseline)."""
    out = df.withColumn("_t", F.datediff(F.col("_date"), F.lit("1970-01-01").cast("date")).cast("double"))
    for name in WEEKDAYS:
        out = out.withColumn(name, (F.dayofweek("_date") == F.lit(int(name[-1]))).cast("double"))
    return out
