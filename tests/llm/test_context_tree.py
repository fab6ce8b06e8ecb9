import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm import context_tree
from pulsegrid.llm.context_tree import DEPTH
from pulsegrid.llm.tokens import LOWER, text_bytes


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def grams_of(texts):
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    return context_tree.byte_grams(LOWER[data], bounds)


def plain_grams(text):
    raw = b"\xff" * DEPTH + lowered(text).encode() + b"\xff"
    return [int.from_bytes(raw[i:i + DEPTH + 1], "big") for i in range(len(raw) - DEPTH)]


def plain_tree(counts):
    """Log10 probability of a byte after a context, straight from the definition."""
    nodes = Counter()
    for gram, n in counts.items():
        raw = gram.to_bytes(DEPTH + 1, "big")
        bits = f"{raw[DEPTH]:08b}"
        for depth in range(DEPTH + 1):
            for i in range(8):
                nodes[raw[DEPTH - depth:DEPTH], bits[:i], bits[i]] += n

    def own(context, prefix):
        a, b = nodes[context, prefix, "0"], nodes[context, prefix, "1"]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi), (b + .5) / (a + b + 1)
    seen = {(c, p) for c, p, _ in nodes}

    def weighted(context, prefix):
        log_own = own(context, prefix)[0]
        if len(context) == DEPTH:
            return log_own
        longer = sum(weighted(c, p) for c, p in seen if p == prefix and len(c) == len(context) + 1 and c.endswith(context))
        return math.log(.5) + np.logaddexp(log_own, longer)

    def score(gram):
        raw, total = gram.to_bytes(DEPTH + 1, "big"), 0.0
        bits = f"{raw[DEPTH]:08b}"
        for i in range(8):
            chance, deeper = .5, False
            for depth in range(DEPTH, -1, -1):
                node = raw[DEPTH - depth:DEPTH], bits[:i]
                if node in seen:
                    log_own, one = own(*node)
                    share = math.exp(log_own - weighted(*node) + (math.log(.5) if depth < DEPTH else 0)) if deeper else 1
                    chance, deeper = share * one + (1 - share) * chance, True
            total += math.log10(chance if bits[i] == "1" else 1 - chance)
        return total
    return score


def tree_scores(spark, counts, unlearnt=()):
    rows = list({**dict.fromkeys(unlearnt, 0), **counts}.items())
    return {r["value"]: r["score"] for r in context_tree.gram_scores(spark.createDataFrame(rows, "value long, n long")).collect()}


def test_tree_equals_the_definition_and_sums_to_one(spark):
    texts = ["Abba ab", "abc", "", "bab é"]
    grams, rows = grams_of(texts)
    assert [grams[a:b].tolist() for a, b in zip(rows, rows[1:])] == [plain_grams(t) for t in texts]
    counts = dict(Counter(grams.tolist()))
    plain = plain_tree(counts)
    contexts = [[int.from_bytes(context + bytes([last]), "big") for last in range(256)]
                for context in (b"\xff" * DEPTH, b"\xffabba ", b"zzzzzz")]
    found = tree_scores(spark, counts, plain_grams("bca ab ñ") + sum(contexts, []))
    for gram in [*counts, *plain_grams("bca ab ñ")]:
        assert found[gram] == pytest.approx(plain(gram), abs=1e-7)
    for every in contexts:
        assert sum(10.0 ** found[gram] for gram in every) == pytest.approx(1, abs=1e-7)


def test_parts_of_the_tree_hold_whole_contexts(monkeypatch):
    monkeypatch.setattr(context_tree, "_TREE_GRAMS", 5)
    context = np.repeat(np.arange(6), [1, 3, 17, 1, 2, 9])
    table = pa.table({"context": context, "value": np.arange(len(context)), "n": np.ones(len(context), np.int64)})
    parts = [values.tolist() for values, _ in context_tree._whole_contexts(iter(table.to_batches(2)))]
    assert sum(parts, []) == list(range(len(context))) and len(parts) > 2
    assert all(context[a[-1]] != context[b[0]] for a, b in zip(parts, parts[1:]))


@pytest.mark.parametrize("common", [1_000_000, 20, 0])
def test_scores_and_baseline_over_whole_texts(spark, common):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 80), 60) for _ in range(60)] + ODD_TEXTS
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 4 = 0 as held_out")
    rows = {r["doc_id"]: r for r in context_tree.score(docs, max_common_grams=common, max_common_words=common).collect()}
    counts = Counter(g for i, t in enumerate(texts) if i % 4 for g in plain_grams(t))
    tree = tree_scores(spark, counts, {g for t in texts for g in plain_grams(t)})
    for i, t in enumerate(texts):
        assert rows[i]["score"] == pytest.approx(sum(tree[g] for g in plain_grams(t)))
        assert rows[i]["bits_per_byte"] == pytest.approx(-rows[i]["score"] / math.log10(2) / len(plain_grams(t)))
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) + ["\n"] for t in texts]
    counts = Counter(t for i, ts in enumerate(tokens) if i % 4 for t in ts)
    total, below = sum(counts.values()), sum(counts.values()) + .1 * (len(counts) + 1)
    for i, own in enumerate(tokens):
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + .1) / below) for t in own))
    held = [r for r in rows.values() if r["held_out"] and r["n_tokens"] > 20]
    assert all(r["score"] > -1.0 * len(lowered(texts[r["doc_id"]])) for r in held)  # far better than the 2.4 digits of a blind guess


def test_empty_and_untrained_tables(spark):
    docs = documents(spark, ["a b"]).selectExpr("doc_id", "text", "true as held_out")
    assert context_tree.score(docs.limit(0)).count() == 0
    blind = context_tree.score(docs).first()
    assert blind["score"] == pytest.approx(4 * 8 * math.log10(.5)) and blind["train_tokens"] == 0
