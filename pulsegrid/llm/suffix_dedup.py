"""Repeated passages found with a sparse, distributed suffix array.

Suffixes are kept only at minimisers: of every ``min_words`` consecutive words,
the place in their first ``window`` whose four-word hash is the least. Two copies of a passage choose the same
places, whatever surrounds them. The kept suffixes are sorted by their first words, then by
document, so copies are neighbours with the earliest first. Each suffix carries a hash of every
stretch of ``min_words`` words that chose it. These reach left and right of the shared beginning, and
a match is extended to all those that an earlier neighbour has too.

So exactly those words go that lie in a stretch of ``min_words`` words with an earlier occurrence
(but for hash collisions: one in 2^32 for two stretches with the same suffix). The occurrence with the least document id,
then the first in the text, stays.

Defined results: null and short texts are returned unchanged; rows equal in id
and text count as one document; rows without an id come last; where a repeat overlaps its own first
occurrence, as in one word said over and over, the words of both go but for those before the repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import content_key, stored
from pulsegrid.llm.tokens import LOWER, Words, find_words, hash_spans, mix, signed, slices, text_bytes

_GRAM = 4
_HALF = np.uint64(32)


def minimisers(words: Words, min_words: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, places)``: where ``min_words`` words of one text begin, and which of their first ``window`` places they choose."""
    count = len(words.hashes)
    starts = np.arange(count)
    starts = starts[starts + min_words <= np.repeat(words.rows[1:], np.diff(words.rows))]
    if not len(starts):
        return starts, starts
    at = np.arange(count - _GRAM + 1)
    # the place in the lower half settles ties for the first
    least = hash_spans(words.hashes, at, at + _GRAM) >> _HALF << _HALF | at.astype(np.uint64)
    done = 1
    while done < window:
        step = min(done, window - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    return starts, (least[starts] & np.uint64(2 ** 32 - 1)).astype(np.int64)


def _suffixes(min_words: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    prefix = min_words - window + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, bounds = text_bytes(part.column("text"))
            words = find_words(LOWER[data], bounds)
            starts, places = minimisers(words, min_words, window)
            first = np.flatnonzero(np.diff(places, prepend=-1))  # stretches that chose one place follow each other
            begin, at = starts[first], places[first]
            row = np.searchsorted(words.rows, begin, "right") - 1
            stretches = (hash_spans(words.hashes, starts, starts + min_words) >> _HALF).astype(np.uint32)
            sizes = np.append(first, len(starts)).astype(np.int32) * 4
            carried = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(sizes), pa.py_buffer(stretches)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hash_spans(words.hashes, at, at + prefix))), part.column("no_id").take(pa.array(row)),
                 part.column("doc_id").take(pa.array(row)), part.column("key").take(pa.array(row)),
                 pa.array((begin - words.rows[row]).astype(np.int32)), carried],
                ["prefix", "no_id", "doc_id", "key", "at", "stretches"])
    return run


def _neighbours(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans that repeat a neighbour of the same batch.

    Suffixes with the beginning of the batch's first or last one may have neighbours outside. The first occurrences
    among them are returned with the hash of their stretch, to be compared across batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, keys, at = (batch.column(c).to_numpy() for c in ("prefix", "key", "at"))
            again = (prefixes[1:] == prefixes[:-1]) & (keys[1:] == keys[:-1]) & (at[1:] == at[:-1])
            batch = batch.filter(pa.array(np.append(True, ~again)[:batch.num_rows]))  # the same place, from a repeated row
            if not batch.num_rows:
                continue
            prefixes, at = batch.column("prefix").to_numpy(), batch.column("at").to_numpy()
            carried = batch.column("stretches").to_pylist()
            sizes = np.array([len(c) // 4 for c in carried])
            row = np.repeat(np.arange(len(sizes)), sizes)
            begin = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            stretch = mix(prefixes.view(np.uint64)[row] ^ mix(np.frombuffer(b"".join(carried), np.uint32).astype(np.uint64)))
            first = np.zeros(len(row), bool)
            first[np.unique(stretch, return_index=True)[1]] = True
            outside = (prefixes[row] == prefixes[0]) | (prefixes[row] == prefixes[-1])
            # the repeated stretches of one suffix overlap, so they are one span
            repeats = np.flatnonzero(~first)
            opens = np.flatnonzero(np.diff(row[repeats], prepend=-1))
            closes = np.append(opens[1:], len(repeats))[:len(opens)] - 1
            open_ = np.flatnonzero(first & outside)
            of = pa.array(np.append(row[repeats[opens]], row[open_]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("no_id").take(of), batch.column("doc_id").take(of), batch.column("key").take(of),
                 pa.array(np.append(begin[repeats[opens]], begin[open_]).astype(np.int32)),
                 pa.array((np.append(begin[repeats[closes]], begin[open_]) + min_words).astype(np.int32)),
                 pa.array(np.append(np.zeros(len(opens), np.int64), signed(stretch[open_])),
                          mask=np.arange(len(of)) < len(opens))],
                ["no_id", "doc_id", "key", "begin", "end", "stretch"])
    return run


def repeated_spans(docs: DataFrame, min_words: int = 50, window: int = 16) -> DataFrame:
    """``key, begin, end``: word spans of ``docs`` (doc_id, text) that repeat an earlier passage."""
    if min_words < window + _GRAM - 1:
        raise ValueError(f"min_words must be {window + _GRAM - 1} or more for a window of {window}")
    keyed = docs.select(F.col("doc_id").isNull().alias("no_id"), "doc_id", content_key().alias("key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    order = ["prefix", "no_id", "doc_id", "key", "at"]
    ordered = keyed.mapInArrow(_suffixes(min_words, window), f"prefix long, no_id boolean, doc_id {id_type}, key long, at int, "
                               "stretches binary").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ordered.mapInArrow(_neighbours(min_words), f"no_id boolean, doc_id {id_type}, key long, begin int, end int, "
                                      "stretch long"), "suffix-spans")
    place = F.struct("no_id", "doc_id", "key", "begin")
    across = found.where("stretch is not null")
    firsts = across.groupBy("stretch").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = across.join(firsts.select("stretch", F.col("first.key").alias("first_key"), F.col("first.begin").alias("first_begin")),
                        "stretch").where("key != first_key or begin != first_begin")
    return found.where("stretch is null").select("key", "begin", "end").unionByName(later.select("key", "begin", "end"))


def cut_words(text: str, spans: list) -> tuple[str, int]:
    """``text`` without the words of the spans, and how many went."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    gone = np.zeros(len(words.begins), bool)
    for span in spans:
        gone[span["begin"]:span["end"]] = True
    edges = np.append(words.begins, len(data))
    edges[0] = 0
    return data[np.repeat(~gone, np.diff(edges))].tobytes().decode(), int(gone.sum())


def drop_repeated_passages(docs: DataFrame, min_words: int = 50, window: int = 16) -> DataFrame:
    """``row, text, removed_words``: every row of ``docs`` as a struct, its remaining text and the words removed."""
    @F.pandas_udf("text string, removed_words long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        parts = [(None, 0) if s is None else cut_words(t, s) for t, s in zip(texts, spans)]
        return pd.DataFrame(parts, columns=["text", "removed_words"])

    spans = repeated_spans(docs, min_words, window).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), content_key().alias("key")).join(spans, "key", "left")
    rows = rows.withColumn("cut", cut(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"))
    return rows.select("row", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.col("cut.text")).alias("text"),
                       F.col("cut.removed_words").alias("removed_words"))
