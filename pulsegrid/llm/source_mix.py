"""Mixing sources to target weights with DataFrame functions alone.

A source's size is its number of words. Sources share the corpus size by
weight, but none is repeated more than ``max_repeats`` times: what a capped source
can't use is shared among the others by weight until no target exceeds its cap.
A document is then taken ``floor(rate)`` times, plus once more with the remaining
fraction as probability. The extra copies are drawn evenly along each source's documents in order of size,
from a start seeded by a hash, so small sources meet their target too and a rerun takes the same copies.

Defined results: null and wordless texts have size 0 and count for nothing;
documents without a source form the last source; without any words all targets
are 0. Rows equal in id, text and source are drawn alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tables import content_key, stored
from pulsegrid.operators.sequencing import row_numbers

WORD = r"[^\x20\x09-\x0D]+"


def cycling_weights(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources ranked from 0."""
    return rank % 3 + 1


def source_targets(sizes: DataFrame, max_repeats: int = 3, weights=cycling_weights) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``; sources rank by code point, null last.

    With sources ordered by cap per weight, the capped ones come first. The level
    ``target / weight`` of the others, worked out as if all sources before a row
    were capped, is largest at the first row that isn't capped.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", weights(F.row_number().over(ordered) - 1).cast("double"))
    ranked = ranked.withColumn("cap", F.lit(max_repeats) * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(rest))
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix(docs: DataFrame, max_repeats: int = 3, weights=cycling_weights) -> DataFrame:
    """``doc_id, source, key, size, source_size, target, copies`` of every row of ``docs`` (doc_id, text, source)."""
    sized = stored(docs.select("doc_id", "source", content_key().alias("key"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, max_repeats, weights).withColumn("number", F.xxhash64("source", F.col("source").isNull()))
    rate = F.least(F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(float(max_repeats)))
    targets = targets.select(F.col("source").alias("mixed"), "source_size", "target", "number", rate.alias("rate"))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("mixed"))).drop("mixed")
    # Ranks are taken per size and share of the keys, so that no task ranks a whole source.
    place = F.xxhash64("key", F.lit("place"))
    drawn = rows.select("number", "rate", "size", "key").distinct().withColumn("place", place)
    drawn = row_numbers(drawn, ["number"], ["size", "place", "key"], F.struct("size", F.shiftright("place", 58)), "rank")
    fraction, start = F.col("rate") - F.floor("rate"), F.pmod(F.xxhash64("number", F.lit("copy")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    extra = F.floor(F.col("rank") * fraction + start) - F.floor((F.col("rank") - 1) * fraction + start)
    drawn = drawn.select("number", "key", (F.floor("rate") + extra).cast("long").alias("copies"))
    return rows.join(drawn, ["number", "key"]).select("doc_id", "source", "key", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, max_repeats: int = 3, weights=cycling_weights) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    copies = mix(docs, max_repeats, weights).where("copies > 0").select("key", F.col("source").alias("mixed"), "copies").distinct()
    rows = docs.select(F.struct("*").alias("row"), content_key().alias("key"))
    taken = rows.join(copies, (rows["key"] == copies["key"]) & F.col("row.source").eqNullSafe(F.col("mixed")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
