import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from texts import ODD_TEXTS, documents

import corpus_pipeline
from pulsegrid.llm import language_id

SYLLABLES = {"en": "th er ing on ly wh", "de": "ung sch ei zu ver ä", "fr": "eau é oi ment que aux"}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def labelled(spark, rng, count=300):
    rows = [(i, invented(rng, lang, rng.randint(3, 60)), lang) for i in range(count) for lang in [rng.choice(list(SYLLABLES))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("key", F.col("doc_id"))


def test_held_out_accuracy_with_unseen_words(spark):
    rng = random.Random(8)
    model = language_id.fit(labelled(spark, rng))
    held_out = labelled(spark, rng)
    found = language_id.identify(held_out, model).join(held_out.select("key", "lang"), "key")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def brute_force(training, texts):
    """The same model in plain Python, with one dictionary per n-gram length."""
    words = re.compile(r"[^\W\d_]+")
    counts = defaultdict(lambda: defaultdict(Counter))  # by length (0: words) and language
    cut = lambda word, n: [word] if n == 0 else [p[i:i + n] for p in [f" {word} " if n > 1 else word] for i in range(len(p) - n + 1)]
    for text, lang in training:
        for word in words.findall(text.lower()):
            for n in range(6):
                counts[n][lang].update(cut(word, n))
    languages = sorted({lang for _, lang in training})

    def weigh(part, n):
        return [math.log((counts[n][lang][part] + 0.1) / (counts[n][lang].total() + 1)) for lang in languages]

    for text in texts:
        total, known = [0.0] * len(languages), False
        for word in words.findall((text or "").lower()):
            for n in (0, 5, 4, 3, 2, 1):
                found = [weigh(p, n) for p in cut(word, n) if any(counts[n][lang][p] for lang in languages)]
                if found:
                    known, total = True, [t + sum(column) / len(found) for t, column in zip(total, zip(*found))]
                    break
        letters = any(map(str.isalpha, text or ""))
        yield languages[total.index(max(total))] if letters else "und", 1 / sum(math.exp(t - max(total)) for t in total) if letters else 0.0, known


@pytest.mark.parametrize("common_words", [0, 40, 10 ** 6])
def test_equals_brute_force_however_many_words_are_sent(spark, common_words):
    rng = random.Random(4)
    training = labelled(spark, rng, 60)
    texts = [*ODD_TEXTS[:-1], "zz th", "q", "漢", "the wh z", *(invented(rng, lang, 6) for lang in SYLLABLES for _ in range(20)), "ung ung", "ung ung"]
    docs = documents(spark, texts).withColumn("key", F.col("doc_id"))
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(training), common_words).collect()}
    assert len(found) == len(texts)
    for i, (lang, score, known) in enumerate(brute_force([(r.text, r.lang) for r in training.collect()], texts)):
        assert (found[i].lang_pred, found[i].known) == (lang, known), texts[i]
        assert abs(found[i].score - score) < 1e-5


def test_odd_texts_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS + ["123 ² !"])
    model = language_id.fit(docs)
    rows = {r["doc_id"]: r for r in language_id.identify(docs.withColumn("key", F.col("doc_id")), model).collect()}
    for i, text in enumerate(ODD_TEXTS + ["123 ² !"]):
        assert (rows[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
    nothing = language_id.fit(docs.limit(0))
    assert {tuple(r) for r in language_id.identify(docs.withColumn("key", F.col("doc_id")), nothing).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language_id.identify(docs.limit(0).withColumn("key", F.col("doc_id")), nothing).count() == 0


def test_stage_drops_texts_without_any_known_part(spark):
    clean = labelled(spark, random.Random(9)).select("doc_id", "text", "lang")
    unknown = spark.createDataFrame([(1000, "漢字 かな", None), (1001, "123", None)], clean.schema)
    kept = corpus_pipeline.identify_language(spark, clean.unionByName(unknown), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(300))
