"""Customer value: every buyer scored by how recently, how often and for how much they ordered.

A score tells the fifth of all buyers that a value lies in. Its four bounds are exact order statistics, found from the counts
of distinct values. These are summed in stretches of values, so no task holds all of them, and buyers are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.orders import CANCELLED_STATUS
from pulsegrid.operators.sequencing import running_count
from pulsegrid.session import checkpoint_dir

GRADES = 5


def buyers(orders: DataFrame) -> DataFrame:
    """Per user, the number, total and last day of the orders that weren't deleted or cancelled."""
    kept = orders.where(~F.col("deleted") & (F.coalesce("order_status", F.lit("")) != CANCELLED_STATUS) & F.col("user_id").isNotNull())
    return kept.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(38,2)"))).cast("decimal(38,2)").alias("amount"),
        F.max(F.substring("create_time_text", 1, 10)).alias("last_day"))


def grade_bounds(rows: DataFrame, value: Column, stretch: Column, count: int) -> list:
    """The greatest value of each fifth of the rows but the last; ``stretch`` of ``value`` must never decrease along it."""
    counts = rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.lit(True))
    summed = running_count(counts, ["all"], ["value"], stretch, "n", "upto")
    ends = [-(-count * grade // GRADES) for grade in range(1, GRADES)]
    return list(summed.agg(*[F.min(F.when(F.col("upto") >= end, F.col("value"))) for end in ends]).first())


def value_scores(orders: DataFrame) -> DataFrame:
    """Every buyer with ``recency``, ``frequency`` and ``monetary`` from 1 to 5. Equal values get equal scores."""
    checkpoint_dir(orders.sparkSession)
    rows = buyers(orders).checkpoint()
    count = rows.count()
    day = F.coalesce(F.concat(F.lit("+"), "last_day"), F.lit(""))  # buyers without a day come before all others
    whole = F.floor(F.col("value") / 10_000)
    measures = {"recency": (day, F.substring("value", 1, 8)), "frequency": (F.col("orders"), whole), "monetary": (F.col("amount"), whole)}
    scores = []
    for name, (value, stretch) in measures.items():
        above = [(value > F.lit(bound)).cast("int") for bound in grade_bounds(rows, value, stretch, count) if bound is not None]
        scores.append(sum(above, F.lit(1)).alias(name))
    return rows.select("user_id", "orders", "amount", "last_day", *scores)
