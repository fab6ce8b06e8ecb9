import random
import re

import pytest
from pyspark.sql import functions as F
from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm import source_mix


def targets(sizes, cap=3):
    """Shares by weight; whoever is above the cap is held there and the rest shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    held = {}
    while True:
        left, free = sum(sizes.values()) - sum(held.values()), [s for s in order if s not in held]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > cap * sizes[s]]
        if not above:
            return held | share
        held |= {s: cap * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 1, "c": 50, None: 7}, {"a": 0, "b": 10}, {"x": 5}, {None: 0},
                                   {f"s{i}": (i * 37) % 23 for i in range(40)}])
def test_targets_equal_repeated_sharing(spark, sizes):
    found = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    want = targets(sizes)
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(want)


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(6)
    docs = documents(spark, [prose(rng, rng.randint(5, 60)) for _ in range(3000)] + ODD_TEXTS[:-1])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 10 < 7, F.lit("big")).otherwise(F.col("source"))).cache()
    rows = source_mix.mix(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) for r in rows)
    assert all(0 <= r["copies"] <= 3 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=61)  # the longest document
    emitted = source_mix.mixed_documents(docs)
    assert emitted.columns == docs.columns
    assert emitted.count() == sum(r["copies"] for r in rows)
    assert sorted((r["doc_id"], r["copies"]) for r in source_mix.mix(docs.repartition(5)).collect()) == sorted(
        (r["doc_id"], r["copies"]) for r in rows)


def test_empty_table(spark):
    assert source_mix.mix(documents(spark, ["a"]).limit(0)).count() == 0


def test_repeated_rows_are_drawn_alike_and_not_multiplied(spark):
    docs = spark.createDataFrame([(i % 7, f"some words {i % 7} " * (i % 7 + 1), ["a", "b", None][i % 3]) for i in range(210)], "doc_id long, text string, source string")
    copies = source_mix.mix(docs).collect()
    assert len(copies) == 210
    assert source_mix.mixed_documents(docs).count() == sum(r["copies"] for r in copies)
