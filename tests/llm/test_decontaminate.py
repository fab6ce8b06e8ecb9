import random
import re

import pytest
from pyspark.sql import functions as F
from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def exact(text, item, width=10):
    """Positions of the text inside windows of the item."""
    text, item, hit = words(text), words(item), set()
    width = min(width, len(item))
    for at in range(len(item) - width + 1) if width else []:
        for i in range(len(text) - width + 1):
            if text[i:i + width] == item[at:at + width]:
                hit.update(range(i, i + width))
    return hit


def near(text, item, width=10, span=15):
    text, item = words(text), words(item)
    width = min(width, len(item))
    windows = [set(item[i:i + width]) for i in range(len(item) - width + 1)]
    return any(w and w <= set(text[i:i + span]) for w in windows for i in range(len(text)))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    items = [prose(rng, n, 60) for n in (25, 40, 3, 10, 12)] + [None, "", "the the the"]
    texts = [prose(rng, 120, 60) for _ in range(20)] + ODD_TEXTS[:-1]
    for item in items[:5]:
        part = item.split(" ")
        texts.append(f"{prose(rng, 9, 60)} {' '.join(part[:11]).upper()} {prose(rng, 9, 60)} {' '.join(part[-10:])}")
        for shuffled in (part[:10], part[3:13], part[-10:]):
            rng.shuffle(shuffled)
            texts.append(f"{prose(rng, 9, 60)} {' '.join(shuffled)}")
    benchmark = spark.createDataFrame(list(enumerate(items, 7)) + [(None, texts[0])], "item_id long, text string")
    return texts, items, documents(spark, texts), benchmark


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_hits_equal_comparing_every_window(tables, block_words):
    texts, items, docs, benchmark = tables
    found = decontaminate.contamination(docs, benchmark, block_words=block_words)
    rows = {r["doc_id"]: r for r in found.withColumn("n_hit", decontaminate.hit_words()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        hits = {n: exact(text, item) for n, item in enumerate(items, 7)}
        assert rows[i]["n_words"] == len(words(text))
        assert rows[i]["n_hit"] == len(set().union(*hits.values()))
        assert rows[i]["items"] == sorted(str(n) for n, h in hits.items() if h)
        assert rows[i]["near_items"] == sorted(str(n) for n, item in enumerate(items, 7) if near(text, item))


def test_contaminated_documents_go(tables):
    texts, items, docs, benchmark = tables
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {
        i for i, t in enumerate(texts) if not any(exact(t, item) for item in items)}


def test_empty_tables(tables):
    _, _, docs, benchmark = tables
    assert decontaminate.contamination(docs.limit(0), benchmark).count() == 0
    clean = decontaminate.contamination(docs, benchmark.where(F.lit(False)))
    assert clean.where("size(hits) > 0").count() == 0 and clean.count() == docs.count()
