"""Automated devices found by how repetitive they are, without labels.

Monitors, scrapers and test scripts send at steady intervals and visit few pages over and over; people do neither. The score
measures both, and the cut between suspects and others is found from the scores themselves. Labels of known probes only measure
how well it did.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.sequencing import greatest_before

_STEPS_PER_DOUBLING = 4  # intervals within a fifth of each other count as equal
_ENOUGH_EVENTS = 5
_BINS = 200


def _commonness(events: DataFrame, what: str) -> DataFrame:
    """Per device, how concentrated a column's values are: 0 if all differ, towards 1 if one value always returns."""
    counts = events.where(F.col(what).isNotNull()).groupBy("mid", what).agg(F.count(F.lit(1)).alias("c"))
    n = F.sum("c")
    repeats = F.sum(F.col("c") * F.log("c")) / n / F.log(n + 1)  # the log of the count an average event's value has
    return counts.groupBy("mid").agg((repeats * n / (n + _ENOUGH_EVENTS)).alias(f"{what}_score"))


def device_scores(log: DataFrame) -> DataFrame:
    """``mid, score`` of every device of a page-view log (event_id, mid, ts, page_id); higher means more likely automated.

    Intervals are taken per hour, with the last event of the hours before carried on, so a
    device that sends most of the log is spread over many tasks.
    """
    events = log.select("event_id", "mid", "ts", F.coalesce("page_id", F.lit("")).alias("page"))
    timed = greatest_before(events, ["mid"], ["ts", "event_id"], F.floor(F.col("ts") / 3_600_000), F.col("ts"), "before")
    interval = F.round(F.log2(1 + F.col("ts") - F.col("before")) * _STEPS_PER_DOUBLING)
    pages, pauses = _commonness(events, "page"), _commonness(timed.withColumn("pause", interval), "pause")
    return pages.join(pauses, "mid", "left").select("mid", (F.col("page_score") + F.coalesce("pause_score", F.lit(0.0))).alias("score"))


def cut_between(counts: dict[int, int]) -> int:
    """The bin from which on scores belong to the upper of two groups, by the least classification error of two normal curves.

    Unlike a cut by variance, it doesn't split the people when probes are few. Without two groups, nothing lies above it.
    """
    bins = np.arange(_BINS)
    n = np.array([counts.get(int(b), 0) for b in bins], float)
    best, cut = math.inf, _BINS
    for at in range(1, _BINS):
        error = 0.0
        for side in (slice(0, at), slice(at, _BINS)):
            weight = n[side].sum()
            if weight < 2:
                error = math.inf
                break
            mean = (n[side] * bins[side]).sum() / weight
            spread = (n[side] * (bins[side] - mean) ** 2).sum() / weight
            error += weight / n.sum() * (math.log(max(spread, 1.0)) - 2 * math.log(weight / n.sum()))
        if error < best - 1e-9:
            best, cut = error, at
    return cut


def suspects(scores: DataFrame) -> DataFrame:
    """Adds ``suspect``; only the sizes of the score's bins reach the driver."""
    position = F.least(F.floor(F.col("score") / 2 * _BINS), F.lit(_BINS - 1)).cast("int")
    counts = {r.bin: r["count"] for r in scores.groupBy(position.alias("bin")).count().collect()}
    return scores.withColumn("suspect", position >= cut_between(counts))


def with_labels(scored: DataFrame, labels: DataFrame) -> DataFrame:
    return scored.join(labels.select("mid", "is_probe"), "mid", "left")


def label_report(labelled: DataFrame) -> DataFrame:
    """One row: known probes, labelled suspects, precision and recall over the labelled devices."""
    found = F.count_if(F.col("suspect") & F.col("is_probe"))
    known, named = F.count_if("is_probe"), F.count_if(F.col("suspect") & F.col("is_probe").isNotNull())
    return labelled.agg(known.alias("known_probes"), named.alias("labelled_suspects"), F.try_divide(found, named).alias("precision"),
                        F.try_divide(found, known).alias("recall"))
