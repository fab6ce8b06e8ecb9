import random
import re

import pytest
from texts import ODD_TEXTS, documents, prose

from pulsegrid.llm.sentence_dedup import drop_repeated_sentences, without_repeated_sentences


def sentences(text):
    """Word lists of the text's sentences, by a plain walk over words and line breaks."""
    out, fresh = [], True
    for token in re.findall(r"\n|[^\x20\x09-\x0D]+", text or ""):
        if token == "\n":
            fresh = True
            continue
        if fresh:
            out.append([])
        out[-1].append(token)
        fresh = token[-1] in ".!?"
    return out


def expected(texts, min_words, run=2, alone=25):
    """Remaining words of every text after removing runs of sentences seen before."""
    seen, gone = set(), [set() for _ in texts]
    for i, text in enumerate(texts):
        parts = sentences(text)
        for at in range(len(parts)):
            end = at + 1
            while len(parts[at]) < alone and (end - at < run or sum(map(len, parts[at:end])) < min_words) and end <= len(parts):
                end += 1
            if end <= len(parts):
                words = tuple(w.lower() for s in parts[at:end] for w in s)
                if words in seen:
                    gone[i].update(range(at, end))
                seen.add(words)
    return [[w for k, s in enumerate(sentences(t)) if k not in gone[i] for w in s] for i, t in enumerate(texts)]


def shared_texts():
    rng = random.Random(9)
    passages = [prose(rng, 60) for _ in range(4)]
    texts = [prose(rng, 80) for _ in range(6)]
    for _ in range(20):
        texts.append("\n".join([prose(rng, 30), rng.choice(passages).upper(), prose(rng, 20), rng.choice(passages)]))
    return texts + ODD_TEXTS[:-1] + [passages[0] + "\n" + passages[0]]


@pytest.mark.parametrize("min_words", [10, 20])
def test_repeated_passages_go_and_the_rest_stays(spark, min_words):
    texts = shared_texts()
    rows = {r["row"]["doc_id"]: r for r in drop_repeated_sentences(documents(spark, texts), min_words=min_words).collect()}
    want = expected(texts, min_words)
    for i, text in enumerate(texts):
        left = re.findall(r"[^\x20\x09-\x0D]+", rows[i]["text"] or "")
        assert left == want[i]
        assert rows[i]["removed_words"] == sum(map(len, sentences(text))) - len(left)
        if not rows[i]["removed_words"]:
            assert rows[i]["text"] == text
    assert sum(r["removed_words"] > 0 for r in rows.values()) > 10


def test_stage_form_keeps_columns_and_drops_emptied_documents(spark):
    docs = documents(spark, shared_texts()[:10] + [prose(random.Random(2), 50)] * 2)
    kept = without_repeated_sentences(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 10 in ids and 11 not in ids


def test_empty_repeated_and_unnamed_rows(spark):
    docs = documents(spark, [prose(random.Random(3), 60)])
    assert drop_repeated_sentences(docs.limit(0)).count() == 0
    assert [r["removed_words"] for r in drop_repeated_sentences(docs.unionByName(docs)).collect()] == [0, 0]
    unnamed = docs.selectExpr("cast(null as long) doc_id", "text").unionByName(docs.select("doc_id", "text"))
    assert {r["row"]["doc_id"]: r["removed_words"] > 0 for r in drop_repeated_sentences(unnamed).collect()} == {None: True, 0: False}


def test_every_shared_passage_of_fifty_words_is_found(spark):
    rng = random.Random(6)
    plain = lambda words: " ".join(f"v{rng.randrange(10 ** 6)}" for _ in range(words))
    texts, shared = [], []
    for stops in ([], [25], [20, 45], [3, 47], list(range(4, 50, 4))) * 4:
        passage = plain(50).split(" ")
        for at in stops:
            passage[at] += "."
        for _ in "ab":
            texts.append(f"{plain(rng.randint(0, 40))} {' '.join(passage)} {plain(rng.randint(0, 40))}")
        shared.append(set(passage))
    rows = {r["row"]["doc_id"]: r for r in drop_repeated_sentences(documents(spark, texts)).collect()}
    for i, passage in enumerate(shared):
        assert rows[2 * i]["removed_words"] == 0
        lost = set(texts[2 * i + 1].split()) - set(rows[2 * i + 1]["text"].split())
        assert len(lost) >= 8 and lost <= passage


def test_overlapping_repeats_keep_the_first(spark):
    row = drop_repeated_sentences(documents(spark, ["w1 " * 3000])).first()
    assert row["text"].split() == ["w1"] * 25


def test_short_formulas_stay(spark):
    rng = random.Random(8)
    formula = "Thank you for reading this page. See you soon, all the best!"
    texts = [f"{prose(rng, 60, 10 ** 6)}\n{formula}" for _ in range(5)]
    assert [r["removed_words"] for r in drop_repeated_sentences(documents(spark, texts)).collect()] == [0] * 5
