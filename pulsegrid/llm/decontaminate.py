"""Benchmark passages in training documents, found through a positional inverted index.

Each part of the corpus is indexed where it lies: for every word of the
benchmark, the sorted list of its positions. A window of consecutive benchmark
words is looked up from its locally rarest word: that word's postings, shifted
by its place in the window, are the candidate starts, and the other words' lists,
each shifted by its own place, are intersected with them from the next rarest
on. An exact match needs every word at its place. A proximity match needs every word
of a window within ``near_span`` consecutive words, in any order.

The benchmark goes to the executors in blocks of at most ``block_words`` words,
so a larger benchmark means more blocks, not a larger broadcast.

Defined results: null and wordless texts have no words and no hits; an item
shorter than a window is one window of its own length; an item without words
never occurs; items without an id are left out; rows equal in id and text
are one document; repeated benchmark rows count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import content_key, stored, without_rows
from pulsegrid.llm.tokens import LOWER, find_words, slices, text_bytes, window_starts

SEPARATOR = np.ones(256, bool)
SEPARATOR[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_CANDIDATES = 1 << 20


class Postings:
    """Positions of each benchmark word (``terms``: sorted hashes) in a sequence of words."""

    def __init__(self, words: np.ndarray, terms: np.ndarray):
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        self.term = np.where(terms[at] == words, at, -1)
        known = np.flatnonzero(self.term >= 0)
        order = known[np.argsort(self.term[known], kind="stable")]
        self.positions = order
        self.keys = self.term[order] * (len(words) + 1) + order
        self.stride = len(words) + 1
        self.bounds = np.searchsorted(self.term[order], np.arange(len(terms) + 1))
        self.counts = np.append(np.diff(self.bounds), 0)

    def starts(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(window, place)`` candidates in bounded parts: each posting of each window's rarest term.

        ``windows`` holds term numbers, -1 where a window is shorter; ``place`` is the rarest term's position.
        """
        rare = np.where(windows >= 0, self.counts[windows], np.iinfo(np.int64).max).argmin(axis=1)
        term = windows[np.arange(len(windows)), rare]
        some = np.flatnonzero(self.counts[term])
        load = np.cumsum(self.counts[term[some]])
        for part in np.split(some, np.searchsorted(load, np.arange(_CANDIDATES, load[-1], _CANDIDATES)) if len(load) else []):
            count = self.counts[term[part]]
            window = np.repeat(part, count)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield window, self.positions[self.bounds[term[window]] + within]

    def exact(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(window, start)`` of every place where a window's terms stand consecutively."""
        counts = np.where(windows >= 0, self.counts[windows], np.iinfo(np.int64).max)
        order = counts.argsort(axis=1, kind="stable")
        found = [(np.zeros(0, int), np.zeros(0, int))]
        for window, place in self.starts(windows):
            start = place - order[window, 0]
            keep = start >= 0
            for i in range(1, windows.shape[1]):
                window, start = window[keep], start[keep]
                offset = order[window, i]
                wanted, at = windows[window, offset], start + offset
                keep = (wanted < 0) | (at < len(self.term)) & (self.term[np.minimum(at, len(self.term) - 1)] == wanted)
            found.append((window[keep], start[keep]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def near(self, windows: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
        """``(window, start)`` of places from which all terms of a window occur within ``span`` words."""
        counts = np.where(windows >= 0, self.counts[windows], np.iinfo(np.int64).max)
        order = counts.argsort(axis=1, kind="stable")
        found = [(np.zeros(0, int), np.zeros(0, int))]
        for window, place in self.starts(windows):
            keep = np.ones(len(window), bool)
            for i in range(1, windows.shape[1]):  # each further term within reach of the rarest, else no span holds both
                window, place = window[keep], place[keep]
                wanted = windows[window, order[window, i]]
                keep = (wanted < 0) | (self._next(wanted, np.maximum(place - span + 1, 0)) < place + span)
            window, place = window[keep], place[keep]
            starts = np.maximum(place[:, None] - np.arange(span), 0)
            whole = np.ones(starts.shape, bool)
            for i in range(windows.shape[1]):
                wanted = np.broadcast_to(windows[window, i][:, None], starts.shape)
                whole &= (wanted < 0) | (self._next(wanted, starts) < starts + span)
            hit = whole.any(axis=1)
            found.append((window[hit], place[hit]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first position of each term at or after ``position``; beyond all words if there is none."""
        at = np.searchsorted(self.keys, np.maximum(term, 0) * self.stride + position)
        key = self.keys[np.minimum(at, len(self.keys) - 1)]
        return np.where((at < len(self.keys)) & (key // self.stride == term), key % self.stride, 4 * self.stride)


def _windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(terms, windows, item)`` of benchmark texts: sorted word hashes, and rows of term numbers."""
    data, bounds = text_bytes(texts)
    words = find_words(LOWER[data], bounds, SEPARATOR)
    terms, number = np.unique(words.hashes, return_inverse=True)
    starts = window_starts(words.rows, width)
    item = np.searchsorted(words.rows, starts, "right") - 1
    at = starts[:, None] + np.arange(width)
    windows = np.where(at < words.rows[item + 1][:, None], np.append(number, -1)[np.minimum(at, len(number))], -1)
    return terms, windows, item


def _search(block: Broadcast, width: int, span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = block.value
        terms, windows, item = _windows(pa.array(texts, pa.string()), width)
        lengths = (windows >= 0).sum(axis=1)
        for part in slices(batches, "text"):
            data, bounds = text_bytes(part.column("text"))
            words = find_words(LOWER[data], bounds, SEPARATOR)
            row_of = np.repeat(np.arange(part.num_rows), np.diff(words.rows))
            hits: list[list[dict]] = [[] for _ in range(part.num_rows)]
            items: list[set] = [set() for _ in hits]
            close: list[set] = [set() for _ in hits]
            if len(row_of) and len(terms):
                # a gap as long as a span between documents, so that no match crosses from one to the next
                shift = np.arange(part.num_rows) * max(span, width)
                spaced = np.zeros(len(row_of) + int(shift[-1]) + 1, np.uint64)
                slot = np.arange(len(row_of)) + shift[row_of]
                spaced[slot] = words.hashes
                index = Postings(spaced, terms)
                window, start = index.exact(windows)
                row = row_of[np.searchsorted(slot, start)]
                covered = np.zeros(len(spaced) + 1, np.int32)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + lengths[window], -1)
                hit = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]])))
                for begin, end in hit.reshape(-1, 2).tolist():
                    r = int(row_of[np.searchsorted(slot, begin)])
                    base = int(words.rows[r] + shift[r])
                    hits[r].append({"begin": begin - base, "end": end - base})
                for r, i in zip(row.tolist(), item[window].tolist()):
                    items[r].add(ids[i])
                window, near = index.near(windows, span)
                for r, i in zip(row_of[np.searchsorted(slot, near)].tolist(), item[window].tolist()):
                    close[r].add(ids[i])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("key"), pa.array(np.diff(words.rows).astype(np.int64)),
                 pa.array(hits, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(s) for s in items], pa.list_(pa.string())),
                 pa.array([sorted(s) for s in close], pa.list_(pa.string()))],
                ["doc_id", "key", "n_words", "hits", "items", "near_items"])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, near_span: int = 15,
                  block_words: int = 1_000_000) -> DataFrame:
    """``doc_id, key, n_words, hits, items, near_items`` of every document.

    ``hits``: merged ranges of words inside benchmark windows; ``items``: ids, as
    sorted strings, of items with an exact window match; ``near_items``: those with a
    proximity match.
    """
    keyed = docs.select("doc_id", content_key().alias("key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, key long, n_words long, hits array<struct<begin: long, end: long>>, "
              "items array<string>, near_items array<string>")
    known = stored(benchmark.where("item_id is not null and text is not null")
                   .select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
                   .withColumn("size", F.length("text")), "benchmark")
    blocks = int((known.agg(F.sum("size")).first()[0] or 0) // (4 * block_words)) + 1
    numbered = known.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))
        found.append(keyed.mapInArrow(_search(shared, window_words, near_span), schema))
    parts = found[0]
    for more in found[1:]:
        parts = parts.unionByName(more)
    merged = parts.groupBy("key").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")])
    return merged.select("doc_id", "key", "n_words", "hits", "items", "near_items")


def hit_words():
    """The number of distinct words in the sorted, possibly overlapping ranges of ``hits``."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    return F.aggregate("hits", start, lambda acc, h: F.struct(
        (acc["total"] + F.greatest(h["end"] - F.greatest(h["begin"], acc["end"]), F.lit(0))).alias("total"),
        F.greatest(acc["end"], h["end"]).alias("end")), lambda acc: acc["total"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` less the documents in which a benchmark window occurs, columns unchanged."""
    return without_rows(docs, contamination(docs, benchmark, window_words).where(F.size("hits") > 0))
