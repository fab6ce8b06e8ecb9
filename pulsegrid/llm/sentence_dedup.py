"""Repeated passages: runs of consecutive sentences that occur earlier in the corpus are removed.

A sentence ends at a word that ends in ``.``, ``!`` or ``?``, or at a line
break. From every sentence on, the fewest sentences that are at least ``run_sentences`` and
have ``min_words`` words are a run, so shorter formulas that many texts share stay; a sentence of half a passage (``passage_words``) is one alone.
Where sentences are so long that half a passage holds no run, stretches of that many words are
runs too. They are chosen by winnowing (Schleimer, Wilkerson and Aiken, 2003): of all stretches
that begin in one passage, the one with the least hash. The choice depends on the passage's own words
only, so every passage of ``passage_words`` words that two texts share holds a run of both.

Runs are hashed over their lower-cased words, so differing spaces don't hide a repeat.
The occurrence with the least document id (then place in the text) is the first; the words of all
other occurrences are cut, and what stands between the remaining words stays as it was.

Defined results: a null or wordless text is returned unchanged; a passage
repeated inside one document keeps its first place, also where the repeats overlap; rows
equal in id and text are one document; rows without an id come last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import content_key, stored
from pulsegrid.llm.tokens import LOWER, Words, find_words, hash_spans, signed, slices, text_bytes

_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def sentences(data: np.ndarray, words: Words) -> np.ndarray:
    """Indexes of the words that open a sentence, and the number of words as last entry."""
    n = len(words.begins)
    opens = np.ones(n, bool)
    if n:
        line = np.cumsum(data == ord("\n"), dtype=np.int32)
        opens[1:] = _STOPS[data[words.ends[:-1] - 1]] | (line[words.begins[1:]] != line[words.begins[:-1]])
        opens[words.rows[words.rows < n]] = True
    return np.append(np.flatnonzero(opens), n)


def sentence_runs(first: np.ndarray, rows: np.ndarray, count: int, min_words: int, alone: int) -> tuple[np.ndarray, np.ndarray]:
    """``(begins, ends)``, in words, of the run from each sentence on; ``rows``: the rows' bounds in sentences."""
    at = np.arange(rows[-1])
    last = np.maximum(at + count, np.searchsorted(first, first[:-1] + min_words))
    last = np.where(np.diff(first) >= alone, at + 1, last)
    whole = last <= np.repeat(rows[1:], np.diff(rows))
    return first[at[whole]], first[last[whole]]


def winnowed(hashes: np.ndarray, row_end: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least of some ``width`` consecutive ones of a row; row ends are given for each place."""
    n = len(hashes)
    least = hashes.copy()
    for i in range(1, width):
        np.minimum(least[:n - i], hashes[i:], out=least[:n - i])
    least[np.arange(n) + width > row_end] = 0
    highest = least.copy()
    for i in range(1, width):
        np.maximum(highest[i:], least[:n - i], out=highest[i:])
    return np.flatnonzero(highest == hashes)


def _runs(count: int, min_words: int, passage_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    half = passage_words // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, bounds = text_bytes(part.column("text"))
            words = find_words(LOWER[data], bounds)
            first = sentences(data, words)
            begins, ends = sentence_runs(first, np.searchsorted(first[:-1], words.rows), count, min_words, half)
            sizes = np.diff(words.rows)
            starts = np.arange(words.rows[-1])
            starts = starts[starts + half <= np.repeat(words.rows[1:], sizes)]
            row_end = np.repeat(np.cumsum(np.maximum(sizes - half + 1, 0)), np.maximum(sizes - half + 1, 0))
            chosen = starts[winnowed(hash_spans(words.hashes, starts, starts + half), row_end, passage_words - half + 1)]
            # a run inside the stretch, both of its bounds included, is found in every text that has the stretch
            inner = np.append(ends, len(words.begins) + half)[np.searchsorted(begins, chosen, "right")]
            chosen = chosen[inner >= chosen + half]
            begins, ends = np.append(begins, chosen), np.append(ends, chosen + half)
            row = np.searchsorted(words.rows, begins, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hash_spans(words.hashes, begins, ends))), part.column("doc_id").take(pa.array(row)),
                 part.column("key").take(pa.array(row)), pa.array((begins - words.rows[row]).astype(np.int32)),
                 pa.array((ends - begins).astype(np.int32))],
                ["run", "doc_id", "key", "at", "words"])
    return run


def _cut(text: str, spans: list[list[int]]) -> tuple[str, int]:
    """``text`` without the words of each span (begin, end), and the number of words that went."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    gone = np.zeros(len(words.begins), bool)
    for begin, end in spans:
        gone[begin:end] = True
    edges = np.append(words.begins, len(data))
    edges[0] = 0
    return data[np.repeat(~gone, np.diff(edges))].tobytes().decode(), int(gone.sum())


def repeated_runs(docs: DataFrame, run_sentences: int = 2, min_words: int = 20, passage_words: int = 50) -> DataFrame:
    """``key, spans``: for each document with repeats, the words (begin, end) of its non-first runs."""
    keyed = docs.select("doc_id", content_key().alias("key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = keyed.mapInArrow(_runs(run_sentences, min_words, passage_words),
                            f"run long, doc_id {id_type}, key long, at int, words int")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "at")
    # Kept as a table, so that the join deals both sides anew and Spark can split a run that very many texts share.
    firsts = stored(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .where("first != last")
                    .select("run", F.col("first.key").alias("first_key"), F.col("first.at").alias("first_at")), "first-runs")
    later = runs.join(firsts.hint("merge"), "run").where("key != first_key or at != first_at")
    begin = F.when(F.col("key") == F.col("first_key"), F.greatest("at", F.col("first_at") + F.col("words"))).otherwise(F.col("at"))
    return later.groupBy("key").agg(F.collect_set(F.array(begin, F.col("at") + F.col("words"))).alias("spans"))


def drop_repeated_sentences(docs: DataFrame, run_sentences: int = 2, min_words: int = 20, passage_words: int = 50) -> DataFrame:
    """``row, text, removed_words``: every row of ``docs`` as a struct, its remaining text and the words removed."""
    @F.pandas_udf("text string, removed_words long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        parts = [(None, 0) if s is None else _cut(t, s) for t, s in zip(texts, spans)]
        return pd.DataFrame(parts, columns=["text", "removed_words"])

    rows = docs.select(F.struct("*").alias("row"), content_key().alias("key"))
    rows = rows.join(repeated_runs(docs, run_sentences, min_words, passage_words), "key", "left")
    rows = rows.withColumn("cut", cut(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"))
    return rows.select("row", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.col("cut.text")).alias("text"),
                       F.col("cut.removed_words").alias("removed_words"))


def without_repeated_sentences(docs: DataFrame, run_sentences: int = 2, min_words: int = 20, passage_words: int = 50) -> DataFrame:
    """``docs`` with its own columns, repeated passages cut from ``text``; a document left without words goes."""
    cut = drop_repeated_sentences(docs, run_sentences, min_words, passage_words)
    cut = cut.where("removed_words = 0 or text rlike '[^ \\\\x09-\\\\x0D]'")
    return cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
