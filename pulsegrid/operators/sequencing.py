"""Running counts per key that stay balanced when one key holds a large share of rows.

A window partitioned by the key alone sends every row of a key to one task.
Here the caller names a ``chunk`` of the order, such as the hour of a timestamp.
Rows are counted within ``(key, chunk)``, and the totals of the key's earlier
chunks (one small row each) are added as an offset. The chunk comes from the row
itself, so the result doesn't depend on how Spark lays out its partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, keys: list[str], order: list[str], chunk: Column, flag: str, out: str) -> DataFrame:
    """Adds ``out`` = number of rows with ``flag`` true up to and including this row, per key.

    ``order`` must make rows unique within a key so the count is repeatable;
    ``chunk`` must never decrease along it.
    """
    marked = df.withColumn("_chunk", chunk).withColumn("_f", F.col(flag).cast("long"))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn("_local", F.sum("_f").over(local))
    totals = marked.groupBy(*keys, "_chunk").agg(F.sum("_f").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    return (numbered.join(offsets, [*keys, "_chunk"], "inner")
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_chunk", "_f", "_local", "_off"))


def row_numbers(df: DataFrame, keys: list[str], order: list[str], chunk: Column, out: str) -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return running_count(df.withColumn("_one", F.lit(True)), keys, order, chunk, "_one", out).drop("_one")


def greatest_before(df: DataFrame, keys: list[str], order: list[str], chunk: Column, value: Column, out: str) -> DataFrame:
    """Adds ``out`` = the greatest ``value`` among the key's earlier rows, null for its first.

    With the order columns leading a struct ``value``, this is the row before. ``order`` and
    ``chunk`` are as in :func:`running_count`.
    """
    marked = df.withColumn("_chunk", chunk).withColumn("_value", value)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(*keys, "_chunk").agg(F.max("_value").alias("_top"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.withColumn("_carried", F.max("_top").over(before)).drop("_top")
    return (marked.withColumn("_local", F.max("_value").over(local)).join(carried, [*keys, "_chunk"])
            .withColumn(out, F.greatest("_local", "_carried")).drop("_chunk", "_value", "_local", "_carried"))
