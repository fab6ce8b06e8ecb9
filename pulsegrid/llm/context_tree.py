"""Scoring texts with a byte-level context-tree weighting model.

Every byte is coded as eight binary decisions. Each decision has a node for every
context depth, from no context up to the six bytes before, with a
Krichevsky-Trofimov estimate from its counts of zeros and ones. Context-tree
weighting (Willems, Shtarkov and Tjalkens, 1995) mixes the estimates of all
depths: a node's own estimate weighs as much as it explains the training counts
better than its longer contexts do. The tree is learnt from counts over all
training texts and then stays fixed, so every text is scored alike.

No machine holds the tree, which grows with the corpus. All nodes with the same two
bytes before the decision lie in one task, and only what these branches sum up to at
the nodes of a single byte, 65,280 at most, is brought together. Each distinct gram (a byte
led by its context) is scored once, where its nodes are. Texts then look up their grams: the
commonest travel to the executors as a bounded table, and all others are joined, so the
table's size changes no score.

Texts are followed by an end byte that UTF-8 never uses, which makes the scores of
all texts add up to one.

A word-level unigram baseline comes with it. Its counts cover all training
texts as well; common and other words are looked up as grams are.

Defined results: a null text counts as empty, which is an end and nothing else;
repeated rows are each learnt from and scored; without training
texts every decision is even.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import stored
from pulsegrid.llm.tokens import LOWER, find_words, signed, slices, text_bytes

DEPTH = 6
_TOGETHER = 2  # context bytes that bring nodes into one task
END = 0xFF
_GRAM, _WORD = 0, 1
_BUFFERED = {_GRAM: 1 << 23, _WORD: 1 << 21}  # values sorted and counted at a time
_BATCH_ROWS = 1 << 17
_SLICE_BYTES = 1 << 19
_TREE_GRAMS = 1 << 18  # grams whose nodes are worked out at a time, or all of one context
_BEYOND = np.uint64(2 ** 64 - 1)  # ends sorted lists, so that every lookup has a place
_LOG_HALF = math.log(0.5)


def byte_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, rows)``: each byte of each text and its end, led by the six bytes before, as one 64-bit value.

    Row ``r`` has the grams ``rows[r]:rows[r + 1]``. Before a text stand end bytes.
    """
    count = len(bounds) - 1
    spaced = np.full(len(data) + DEPTH * (count + 1), END, np.uint8)
    spaced[np.arange(len(data)) + DEPTH * np.repeat(np.arange(1, count + 1), np.diff(bounds))] = data
    grams = np.zeros(len(spaced) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        grams = grams << np.uint64(8) | spaced[i:len(spaced) - DEPTH + i]
    scored = np.ones(len(grams), bool)
    for skipped in range(1, DEPTH):  # between two texts only the first end byte is predicted
        scored[bounds[1:] + DEPTH * np.arange(count) + skipped] = False
    return grams[scored], bounds + np.arange(count + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte grams and word hashes, added up whenever as many values as a buffer holds have come in."""
    buffers = {kind: np.empty(size, np.uint64) for kind, size in _BUFFERED.items()}
    filled = dict.fromkeys(buffers, 0)

    def flush(kind: int) -> Iterator[pa.RecordBatch]:
        values = buffers[kind][:filled[kind]]
        values.sort()
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        counts = np.diff(first, append=len(values))
        filled[kind] = 0
        for begin in range(0, len(first), _BATCH_ROWS):
            at = first[begin:begin + _BATCH_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), kind, np.int32)), pa.array(signed(values[at])),
                                              pa.array(counts[begin:begin + _BATCH_ROWS])], ["kind", "value", "n"])

    for part in slices(batches, "text", _SLICE_BYTES):
        data, bounds = text_bytes(part.column("text"))
        data = LOWER[data]
        for kind, values in ((_GRAM, byte_grams(data, bounds)[0]), (_WORD, find_words(data, bounds).hashes)):
            while len(values):
                room = buffers[kind][filled[kind]:]
                taken, values = values[:len(room)], values[len(room):]
                room[:len(taken)] = taken
                filled[kind] += len(taken)
                if len(taken) == len(room):
                    yield from flush(kind)
    for kind in buffers:
        if filled[kind]:
            yield from flush(kind)


def least_count(counts: DataFrame, limit: int) -> int:
    """The least ``n`` for which rows of ``counts`` (n, size) with that count or more have a total size within ``limit``."""
    held = 0
    sizes = counts.groupBy("n").agg(F.sum("size").alias("size"))
    # distinct counts of c rows sum to at least c^2 / 2, so their number stays small however long the corpus is
    for n, size in sorted(((r["n"], r["size"]) for r in sizes.collect()), reverse=True):
        held += size
        if held > limit:
            return n + 1
    return 1


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at ``x + 8``, brought back to ``x``."""
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
    return series - sum(np.log(x + i) for i in range(8))


_SMALL = np.arange(1 << 12)
_SMALL_HALF, _SMALL_WHOLE = _log_gamma(_SMALL + 0.5), _log_gamma(_SMALL + 1.0)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability the Krichevsky-Trofimov estimator gives any sequence with these counts."""
    both = zeros + ones
    held = np.minimum(both, len(_SMALL) - 1)
    found = _SMALL_HALF[np.minimum(zeros, held)] + _SMALL_HALF[np.minimum(ones, held)] - _SMALL_WHOLE[held]
    large = np.flatnonzero(both >= len(_SMALL))
    found[large] = _log_gamma(zeros[large] + 0.5) + _log_gamma(ones[large] + 0.5) - _log_gamma(both[large] + 1.0)
    return found - math.log(math.pi)


def _merged(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, each key's place among them, and the values summed per distinct key."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, place, *(np.bincount(place, v, len(distinct)).astype(v.dtype) for v in values)


class Branch(NamedTuple):
    """Nodes of one context depth."""
    chance: np.ndarray  # of a one, by the node's own counts
    share: np.ndarray  # of the probability that longer contexts would else have
    known: np.ndarray
    place: np.ndarray  # of the node above each node, or gram, one byte longer


def _climb(nodes: np.ndarray, place: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None,
           depths: range) -> tuple[list[Branch], tuple[np.ndarray, ...]]:
    """Weighs nodes of the first depth and all above them; returns the branches and the nodes that follow the last depth.

    A node's number is its context, then a byte of a one and the bits decided before. ``longer`` is what the longer contexts of each
    node sum up to. Nodes are given and returned as ``nodes, place, zeros, ones, longer``.
    """
    branches = []
    for depth in depths:
        weighted, share = _log_kt(zeros, ones), np.ones(len(nodes))
        if longer is not None:
            own, weighted = weighted, _LOG_HALF + np.logaddexp(weighted, longer)
            share = np.exp(own - weighted + _LOG_HALF)
        branches.append(Branch((ones + 0.5) / (zeros + ones + 1), share, zeros + ones > 0, place))
        nodes, place, zeros, ones, longer = _merged(nodes & np.uint64((1 << 8 * depth) - 1), zeros, ones, weighted)
    return branches, (nodes, place, zeros, ones, longer)


class Said(NamedTuple):
    """What the contexts up to some depth say about each node one byte longer."""
    one: np.ndarray  # the probability they give to a one
    left: np.ndarray  # the probability they leave to longer contexts
    chance: np.ndarray  # of a one, where no longer context is known

    def at(self, place: np.ndarray) -> Said:
        return Said(*(values[place] for values in self))


def _descend(branches: list[Branch], said: Said) -> Said:
    """Mixes the estimates from the shortest context on, down to the nodes or grams that the longest branch was built from."""
    for own in reversed(branches):
        chance = np.where(own.known, said.one + said.left * own.chance, said.chance)
        said = Said(said.one + said.left * own.share * own.chance, said.left * (1 - own.share), chance).at(own.place)
    return said


def _decisions(grams: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, list[Branch], tuple[np.ndarray, ...]]:
    """Whether ``bit`` of each gram's last byte is one, and the nodes that decide it, down to the depth that tasks share."""
    byte = grams & np.uint64(0xFF)
    one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
    nodes, place, zeros, ones = _merged(grams ^ byte | np.uint64(1 << bit) | byte >> np.uint64(8 - bit), counts * ~one, counts * one)
    return one, *_climb(nodes, place, zeros, ones, None, range(DEPTH, _TOGETHER - 1, -1))


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts in parts that hold all grams of their contexts; rows come ordered by ``context``."""
    held: list[pa.RecordBatch] = []
    size, enough = 0, _TREE_GRAMS
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= enough:
            rows = pa.Table.from_batches(held)
            context = rows["context"].to_numpy()
            whole = int(np.searchsorted(context, context[-1]))  # the last context may go on
            if whole:
                yield rows["value"].to_numpy()[:whole].astype(np.uint64), rows["n"].to_numpy()[:whole]
                held = rows.slice(whole).to_batches()
            size -= whole
            enough = max(_TREE_GRAMS, 2 * size)
    if size:
        rows = pa.Table.from_batches(held)
        yield rows["value"].to_numpy().astype(np.uint64), rows["n"].to_numpy()


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the tasks' nodes sum up to at the nodes of a single context byte."""
    for grams, counts in _whole_contexts(batches):
        for bit in range(8):
            nodes, _, zeros, ones, longer = _decisions(grams, counts, bit)[2]
            yield pa.RecordBatch.from_arrays([pa.array(nodes.astype(np.int64)), pa.array(zeros), pa.array(ones), pa.array(longer)],
                                             ["node", "zeros", "ones", "longer"])


def _score_grams(top: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, said = top.value
        for grams, counts in _whole_contexts(batches):
            total = np.zeros(len(grams))
            for bit in range(8):
                one, branches, (nodes, place, *_) = _decisions(grams, counts, bit)
                chance = _descend(branches, said.at(np.searchsorted(known, nodes)[place])).chance
                total += np.log10(np.where(one, chance, 1 - chance))
            for begin in range(0, len(grams), _BATCH_ROWS):
                part = slice(begin, begin + _BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array(grams[part].astype(np.int64)), pa.array(counts[part]), pa.array(total[part])],
                                                 ["value", "n", "score"])
    return run


def gram_scores(counts: DataFrame) -> DataFrame:
    """Adds to distinct grams (value, n) the log10 probability (score) of the last byte after its context; n is 0 for unlearnt ones."""
    context = F.shiftright("value", 8).bitwiseAND(F.lit((1 << 8 * _TOGETHER) - 1))
    placed = counts.select(context.alias("context"), "value", "n").repartition("context").sortWithinPartitions("context")
    sums = placed.mapInArrow(_sum_up, "node long, zeros long, ones long, longer double").groupBy("node").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("longer").alias("longer")).orderBy("node").toArrow()
    nodes, zeros, ones, longer = (sums[c].to_numpy() for c in ("node", "zeros", "ones", "longer"))
    nodes = nodes.astype(np.uint64)
    branches, _ = _climb(nodes, np.arange(len(nodes)), zeros, ones, longer, range(_TOGETHER - 1, -1, -1))
    roots = len(branches[-1].chance)
    said = _descend(branches, Said(np.zeros(roots), np.ones(roots), np.full(roots, 0.5)))
    top = counts.sparkSession.sparkContext.broadcast((nodes, said))
    return placed.mapInArrow(_score_grams(top), "value long, n long, score double")


class Common:
    """Values of common keys, in the keys' order. Most lookups find their place in the slot of the key's hash, all others by search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """``keys`` come in order of how common they are, the commonest last."""
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], _BEYOND), np.append(values[order], 0.0)
        self.ranked = np.empty(len(keys), np.int32)  # the place of each key, the commonest last
        self.ranked[order] = np.arange(len(keys), dtype=np.int32)

    @functools.cached_property
    def slots(self) -> np.ndarray:
        places = np.zeros(1 << 22, np.int32)
        places[self._slot(self.keys[self.ranked])] = self.ranked  # of keys that share a slot, the last one stays
        return places

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, 0 if it isn't common, and whether it is."""
        place = self.slots[self._slot(keys)]
        open_ = np.flatnonzero(self.keys[place] != keys)
        place[open_] = np.searchsorted(self.keys, keys[open_])
        found = self.keys[place] == keys
        return np.where(found, self.values[place], 0.0), found


def _score(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng()
        for part in slices(batches, "text", _SLICE_BYTES):
            data, bounds = text_bytes(part.column("text"))
            data = LOWER[data]
            words = find_words(data, bounds)
            columns = [pa.array(random.integers(-2 ** 63, 2 ** 63 - 1, part.num_rows)), part.column("doc_id"), part.column("held_out"),
                       pa.array(np.diff(words.rows) + 1), pa.array(np.diff(bounds) + 1)]
            for common, (keys, rows) in zip(shared.value, (byte_grams(data, bounds), (words.hashes, words.rows))):
                values, found = common.find(keys)
                sums, rare = np.concatenate([[0.0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(~found)]).astype(np.int32)
                columns += [pa.array(sums[rows[1:]] - sums[rows[:-1]]), pa.ListArray.from_arrays(pa.array(rare[rows]), pa.array(signed(keys[~found])))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_bytes", "score", "rare_grams", "base_score", "rare_words"])
    return run


def score(docs: DataFrame, max_common_grams: int = 2_000_000, max_common_words: int = 1_000_000) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text, held_out), learning from those that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``: scores as log10 probabilities, and
    the model's code length, the end counted as a byte.
    """
    spark = docs.sparkSession
    count = lambda rows: rows.select("text").mapInArrow(_count, "kind int, value long, n long")
    train = docs.where("not held_out")
    counts = stored(count(train).unionByName(count(docs.where("held_out")).withColumn("n", F.lit(0).cast("long")))
                    .groupBy("kind", "value").agg(F.sum("n").alias("n")), "text-counts")
    ends = train.count()
    words = counts.where((F.col("kind") == _WORD) & (F.col("n") > 0)).select("value", "n")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    tokens, vocabulary = totals["n"] + ends, totals["words"] + (ends > 0)
    below = tokens + 0.1 * (vocabulary + 1)
    words = words.withColumn("score", F.log10((F.col("n") + 0.1) / F.lit(below)))
    grams = stored(gram_scores(counts.where(F.col("kind") == _GRAM).select("value", "n")), "gram-scores")

    tables, rare = [], []
    for table, limit in ((grams, max_common_grams), (words, max_common_words)):
        least = least_count(table.select("n", F.lit(1).alias("size")), limit)
        common = table.where(F.col("n") >= least).toArrow().sort_by("n")
        tables.append(Common(common["value"].to_numpy().view(np.uint64), common["score"].to_numpy()))
        rare.append(table.where(F.col("n") < least))
    shared = spark.sparkContext.broadcast(tables)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text", "held_out").mapInArrow(
        _score(shared), f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_bytes long, score double, rare_grams array<long>, "
                        "base_score double, rare_words array<long>"), "text-scores")

    def looked_up(column: str, table: DataFrame, unknown: float) -> DataFrame:
        found = scored.select("row", F.explode(column).alias("value")).join(table, "value", "left")
        return found.groupBy("row").agg(F.sum(F.coalesce("score", F.lit(unknown))).alias(f"{column}_score"),
                                        F.count_if(F.col("n").isNull()).alias(f"{column}_unknown"))

    rest = scored.join(looked_up("rare_grams", rare[0], 0.0), "row", "left").join(
        looked_up("rare_words", rare[1], math.log10(0.1 / below)), "row", "left")
    total = F.col("score") + F.coalesce("rare_grams_score", F.lit(0.0))
    unknown = F.coalesce("rare_words_unknown", F.lit(0)) + int(not ends)
    return rest.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - unknown).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_words_score", F.lit(0.0)) + math.log10((ends + 0.1) / below)).alias("base_score"),
        total.alias("score"), (-total * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
