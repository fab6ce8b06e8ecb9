import random
import re

import numpy as np
import pytest
from texts import ODD_TEXTS, documents, edited, prose

from pulsegrid.llm import near_dedup


def shingles(text, width=2):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(texts):
    """Least reachable index of every text, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                least[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.randint(20, 200)) for _ in range(12)]
    copies = [edited(rng, b, rng.randint(0, 12)) for b in base for _ in range(8)]
    chain = [prose(rng, 150)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 5))
    return base + copies + chain + ODD_TEXTS + ["Two  WORDS", "one"]


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 300])
def test_components_equal_comparing_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rows = {r["doc_id"]: r for r in near_dedup.near_duplicates(documents(spark, texts), shingle_words=2).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == components(texts)
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows.values())


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for shared, own in ((5, 1), (80, 10), (500, 400)):
        a, b = (np.concatenate([np.arange(shared), rng.integers(1 << 40, 1 << 60, own)]).astype(np.uint64) for _ in "ab")
        guesses = []
        for salt in range(30):
            x, y = near_dedup.signatures([near_dedup.mix(s + np.uint64(salt << 20)) for s in (a, b)])
            guesses.append((x == y).mean())
        assert abs(np.mean(guesses) - shared / (shared + 2 * own)) < 0.03


def test_dropping_keeps_one_of_each_group_and_all_columns(spark, texts):
    docs = documents(spark, texts)
    kept = near_dedup.drop_near_duplicates(docs, shingle_words=2)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(components(texts))


def test_empty_and_repeated_rows(spark):
    docs = documents(spark, ["a b c", "a b c"])
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    twice = near_dedup.near_duplicates(docs.unionByName(docs)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in twice) == [(0, 0), (0, 0), (1, 0), (1, 0)]
    assert near_dedup.near_duplicates(docs.selectExpr("cast(null as long) doc_id", "text")).count() == 2


def test_dropping_goes_by_row_where_ids_are_missing_or_reused(spark):
    rng = random.Random(7)
    a, b, c, d, e = (prose(rng, 100) for _ in range(5))
    rows = [(1, a), (None, a), (None, b), (2, a), (2, c), (None, d), (None, d), (None, edited(rng, d, 1)), (3, e), (3, e), (None, None), (None, None)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    left = [(r["doc_id"], r["text"]) for r in kept]
    assert sorted(left, key=str) == sorted([(1, a), (None, b), (2, c), *[r for r in left if r[1] in (d, rows[7][1])], (3, e), (None, None), (None, None)], key=str)
    assert sum(text in (d, rows[7][1]) for _, text in left) == 1


def test_repeated_rows_cost_one_set_each(spark):
    rng = random.Random(11)
    a = prose(rng, 120)
    b = edited(rng, a, 1)
    docs = spark.createDataFrame([(1, a), (2, b)] * 400 + [(3, a), (3, b)], "doc_id long, text string")
    sketch = docs.mapInArrow(near_dedup._sketch(2), "doc_id long, n_shingles long, node long, bands array<long>")
    for rows in (docs, docs.where("doc_id <> 3")):
        own = sketch.join(rows.select("doc_id").distinct(), "doc_id").select("node", "doc_id")
        sets = near_dedup._one_set_per_node(rows, own, sketch, 2)
        assert sets.count() == sets.select("node").distinct().count() == 2
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs, shingle_words=2).collect()} == {1}
