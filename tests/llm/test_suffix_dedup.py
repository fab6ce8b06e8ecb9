import random
import re

import pytest
from texts import ODD_TEXTS, documents, edited, prose

from pulsegrid.llm.suffix_dedup import drop_repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated(texts, length):
    """Per text, the words inside runs of ``length`` words that occur at an earlier place."""
    seen, out = set(), []
    for text in texts:
        own, hit = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)], set()
        for at in range(len(own) - length + 1):
            run = tuple(own[at:at + length])
            if run in seen:
                hit.update(range(at, at + length))
            seen.add(run)
        out.append(hit)
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_a_plain_search_for_repeats(spark, partitions):
    rng = random.Random(12)
    passages = [prose(rng, n) for n in (20, 26, 40, 70)]
    texts = [" ".join([prose(rng, rng.randint(0, 30)), rng.choice(passages), prose(rng, 9), rng.choice(passages)])
             for _ in range(40)]
    texts += [edited(rng, texts[0], 3), texts[1].upper()] + ODD_TEXTS
    docs = documents(spark, texts).repartition(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(partitions == 1))
    try:
        rows = {r["row"]["doc_id"]: r for r in drop_repeated_passages(docs, min_words=24, window=8).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    gone = repeated(texts, 24)
    for i, text in enumerate(texts):
        assert words(rows[i]["text"]) == [w for k, w in enumerate(words(text)) if k not in gone[i]]
        assert rows[i]["removed_words"] == len(gone[i])
        if not gone[i]:
            assert rows[i]["text"] == text


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_partial_copies_between_full_ones_and_short_repeats(spark, batch_rows):
    rng = random.Random(5)
    own = lambda count: " ".join(f"v{rng.randrange(10 ** 9)}" for _ in range(count))
    passages, short = [own(60) for _ in range(30)], [own(49) for _ in range(30)]
    texts = [f"{own(9)} {p} {own(4)} {s}" for p, s in zip(passages, short)]
    texts += [f"{own(20)} {' '.join(p.split()[8:50])} {own(20)}" for p in passages]
    texts += [f"{own(i)} {p} {s} {own(30)}" for i, (p, s) in enumerate(zip(passages, short))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = {r["row"]["doc_id"]: r for r in drop_repeated_passages(documents(spark, texts)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [rows[i]["removed_words"] for i in range(90)] == [0] * 60 + [60] * 30
    assert all(passages[i] not in rows[60 + i]["text"] and short[i] in rows[60 + i]["text"] for i in range(30))


def test_very_repetitive_text_and_odd_tables(spark):
    docs = documents(spark, ["w1 " * 5000, prose(random.Random(1), 80)])
    rows = {r["row"]["doc_id"]: r["removed_words"] for r in drop_repeated_passages(docs.unionByName(docs)).collect()}
    assert rows[1] == 0 and rows[0] > 4900
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    named = documents(spark, [prose(random.Random(1), 80)]).select("doc_id", "text")
    both = named.unionByName(named.selectExpr("cast(null as long) doc_id", "text"))
    assert {r["row"]["doc_id"]: r["removed_words"] for r in drop_repeated_passages(both).collect()} == {None: 80, 0: 0}
