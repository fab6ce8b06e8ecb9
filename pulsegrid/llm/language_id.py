"""Language identification: known words first, shorter and shorter character n-grams for unseen ones.

The model holds, per language, how often each word of the labelled texts occurs, and each character n-gram of these words (with
word boundaries). A word seen there is scored by its log frequencies; any other by its longest n-grams that
are known in any language, averaged, down to single characters; a word without any known part says nothing.
Scores add up over the whole text.

Words are counted first and n-grams taken once per distinct word. The model stays in tables of any size: the commonest words are
sent to the executors, and the rest of a text's words meet the tables in joins. How many are sent
(``common_words``) bounds memory and changes no result, as scores are added as whole numbers.

Defined results: a null text or one without letters is ``und`` with score 0, as
is every text if nothing was labelled; ties go to the language that sorts first. Repeated rows each count and are each scored.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import stored
from pulsegrid.llm.tokens import slices

UNDETERMINED = "und"
COMMON_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+")
_LONGEST = 5
_HELD = 200_000
_WORDS_AT_ONCE = 2000
_SCALE = 1 << 24


class Model(NamedTuple):
    """``words`` and ``grams`` hold ``part, counts``: how often each occurs per language of ``languages``."""

    languages: list[str]
    words: DataFrame
    grams: DataFrame


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def flush() -> pa.RecordBatch:
        langs = [lang for lang, words in counts.items() for _ in words]
        parts, n = ([x for words in counts.values() for x in of(words)] for of in (Counter.keys, Counter.values))
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.string()), pa.array(n, pa.int64())], ["lang", "part", "n"])

    for part in slices(batches, "text"):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            counts.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
        if sum(map(len, counts.values())) > _HELD:
            yield flush()
    yield flush()


def _grams(word: str) -> list[str]:
    """The word's n-grams of all lengths; a space marks its ends in those of two characters and more."""
    marked = f" {word} "
    return [*word, *(marked[i:i + n] for n in range(2, _LONGEST + 1) for i in range(len(marked) - n + 1))]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers: dict[str, int] = {}
    total = None

    def flush() -> pa.RecordBatch:
        sums = total[:len(numbers)]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]), pa.array(sums.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.string()), lists], ["part", "counts"])

    for batch in batches:
        for at in range(0, batch.num_rows, _WORDS_AT_ONCE):
            some = batch.slice(at, _WORDS_AT_ONCE)
            grams = [_grams(word) for word in some.column("part").to_pylist()]
            rows = np.fromiter((numbers.setdefault(g, len(numbers)) for g in chain.from_iterable(grams)), np.int64)
            counts = some.column("counts").flatten().to_numpy().reshape(some.num_rows, -1)
            total = np.zeros((_HELD, counts.shape[1]), np.int64) if total is None else total
            if len(numbers) > len(total):
                total = np.vstack([total, np.zeros((len(numbers) - len(total), total.shape[1]), np.int64)])
            np.add.at(total, rows, np.repeat(counts, [len(g) for g in grams], axis=0))
            if len(numbers) > _HELD:
                yield flush()
                numbers.clear()
                total = None
    if numbers:
        yield flush()


def fit(labelled: DataFrame) -> Model:
    """A model from the rows of ``labelled`` (text, lang) that have both."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    per_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]
    no_counts = F.array().cast("array<long>")
    counted = rows.mapInArrow(_count_words, "lang string, part string, n long").groupBy("part")
    words = stored(counted.agg(F.array(*per_language).alias("counts") if languages else F.first(no_counts).alias("counts")), "words")
    sums = [F.sum(F.get("counts", i)) for i in range(len(languages))]
    counted = words.mapInArrow(_count_grams, "part string, counts array<long>").groupBy("part")
    return Model(languages, words, stored(counted.agg(F.array(*sums).alias("counts") if languages else F.first(no_counts).alias("counts")), "grams"))


def _weighted(parts: DataFrame, languages: list[str]) -> DataFrame:
    """``part, often, weights``: log frequencies among parts of the same kind, as whole numbers, and the part's count in all languages."""
    totals = parts.agg(*[F.sum(F.get("counts", i)).alias(str(i)) for i in range(len(languages))]).first()
    frequency = [F.log((F.get("counts", i) + 0.1) / F.lit(float((totals[i] or 0) + 1))) for i in range(len(languages))]
    often = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    return parts.select("part", often.alias("often"), F.array(*[F.round(f * _SCALE).cast("long") for f in frequency]).alias("weights"))


def _score_common(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the common words of each text and lists its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, weights = shared.value
        number = dict(zip(parts, range(len(parts))))
        weights = np.vstack([weights, np.zeros((1, weights.shape[1]), np.int64)])  # the last row stands for all other words
        for part in slices(batches, "text"):
            words = [_WORD.findall(text.lower()) if text else [] for text in part.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, words)])
            at = np.fromiter((number.get(w, len(parts)) for w in chain.from_iterable(words)), np.int64, bounds[-1])
            sums = np.concatenate([np.zeros((1, weights.shape[1]), np.int64), np.cumsum(weights[at], axis=0)])
            totals = (sums[bounds[1:]] - sums[bounds[:-1]]).tolist()
            other = at == len(parts)
            rare = [[w for w, o in zip(of, other[a:b].tolist()) if o] for of, a, b in zip(words, bounds.tolist(), bounds[1:].tolist())]
            first = uuid.uuid4().int >> 66
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(first, first + len(words)), pa.int64()), part.column("doc_id"), part.column("key"),
                 pa.array([any(map(str.isalpha, chain.from_iterable(of))) for of in words], pa.bool_()),
                 pa.array([len(of) - len(r) for of, r in zip(words, rare)], pa.int64()),
                 pa.array(totals, pa.list_(pa.int64())), pa.array(rare, pa.list_(pa.string()))],
                ["row", "doc_id", "key", "letters", "known_words", "totals", "rare"])
    return run


def _of_length(word: Column, length: int) -> Column:
    """The word's n-grams of one length, as :func:`_grams` counts them."""
    marked = F.concat(F.lit(" "), word, F.lit(" ")) if length > 1 else word
    count = F.char_length(marked) - length + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: F.substring(marked, i, F.lit(length))))


def _by_grams(unseen: DataFrame, model: Model) -> DataFrame:
    """``part, weights`` of unseen words by their longest known n-grams. Most know one of full length; the rest look for shorter ones."""
    pieces = []
    for lengths in ((_LONGEST,), tuple(range(_LONGEST - 1, 0, -1))):
        known = None
        for n in lengths:
            table = _weighted(model.grams.where(F.char_length("part") == n), model.languages).select(F.col("part").alias("gram"), "weights")
            known = table if known is None else known.unionAll(table)
        asked = unseen.select("part", F.explode(F.concat(*[F.coalesce(_of_length(F.col("part"), n), F.array().cast("array<string>")) for n in lengths])).alias("gram"))
        hits = asked.join(known, "gram").groupBy("part", F.char_length("gram").alias("length"))
        means = hits.agg(F.array(*[F.round(F.sum(F.get("weights", i)) / F.count(F.lit(1))).cast("long") for i in range(len(model.languages))]).alias("weights"))
        found = stored(means.groupBy("part").agg(F.max_by("weights", "length").alias("weights")), "unseen-words")
        pieces.append(found)
        unseen = unseen.join(found, "part", "left_anti")
    return pieces[0].unionAll(pieces[1])


def identify(docs: DataFrame, model: Model, common_words: int = COMMON_WORDS) -> DataFrame:
    """``doc_id, key, lang_pred, score, known`` of every row of ``docs`` (doc_id, key, text).

    ``known`` tells whether the model knows any part of the text; if not, all languages tie.
    """
    if not model.languages:
        return docs.select("doc_id", "key", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("known"))
    size = range(len(model.languages))
    weighted = _weighted(model.words, model.languages)
    common = weighted.orderBy(F.desc("often"), "part").limit(common_words).toArrow()
    weights = common.column("weights").combine_chunks().flatten().to_numpy().reshape(-1, len(model.languages))
    shared = docs.sparkSession.sparkContext.broadcast((common.column("part").to_pylist(), weights))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", F.col("key").cast("long").alias("key"), "text").mapInArrow(_score_common(shared), (
        f"row long, doc_id {id_type}, key long, letters boolean, known_words long, totals array<long>, rare array<string>")), "common-scores")
    rare = rows.select("row", F.explode("rare").alias("part"))
    asked = stored(rare.select("part").distinct().join(weighted.drop("often"), "part", "left"), "rare-words")
    scored = asked.where("weights is not null").unionAll(_by_grams(asked.where("weights is null").select("part"), model))
    added = rare.join(scored, "part").groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.array(*[F.sum(F.get("weights", i)) for i in size]).alias("added"))
    totals = F.array(*[F.get("totals", i) + F.coalesce(F.get("added", i), F.lit(0)) for i in size])
    found = rows.drop("rare").join(added, "row", "left").withColumn("totals", totals)
    best = F.array_max("totals")
    score = 1 / F.aggregate("totals", F.lit(0.0), lambda total, t: total + F.exp((t - best) / _SCALE))
    lang = F.get(F.array(*map(F.lit, model.languages)), (F.array_position("totals", best) - 1).cast("int"))
    return found.select("doc_id", "key", F.when(F.col("letters"), lang).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("letters"), score).otherwise(0.0).alias("score"),
                        (F.col("known_words") + F.coalesce("more", F.lit(0)) > 0).alias("known"))
