"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and which pairs are commonest.

A byte-level and a piece tokenizer cut the same text at different places. Byte offsets where both end a token
split a text into groups; a token of one and a token of the other are linked where their bytes overlap.
A pair of ids counts once per document that links it. These counts need every pair of every
document, more than memory holds, so they are counted externally:

1. Tasks align texts and buffer the links. A full buffer is sorted by first id, second id and document, cut by a digit of the
   first id, and written as compressed runs (``stored``, shared storage). A tally of each run holds its pairs and their documents.
2. The tallies of one digit are merged in pair order, which sums the count of each pair. All pairs of a first id lie side
   by side, so the same pass finds its highest count.
3. The runs meet the merged counts of their digit and stream each document's share back; the shares are summed per document.

A frequent pair has one tally entry per run, and runs of one digit are spread over several tasks, so none of
this gathers a common token in one place.

Defined results: texts that are null, empty, or not given back byte for byte by both tokenizers have no tokens, zeros and an
empty ``groups``. Repeated rows are documents of their own. Texts of any length are aligned whole; one text's links must
fit in memory. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.marked_words import MARKER, WordTable, gather
from pulsegrid.llm.piece_codec import encode_words, load_pieces
from pulsegrid.llm.tables import stored
from pulsegrid.llm.tokens import slices

DIGITS = 64
LINKS_PER_RUN = 1 << 22
_SLOT_BITS = 20
_RUNS_AT_ONCE = 32
_BLOCK = 1 << 15
# How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file; its merges stand in the order of their ids."""
    model, symbols = json.loads(vocabulary)["model"], byte_symbols()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    made = [model["vocab"][m] for m in merged]
    if made != sorted(made):
        raise ValueError("the merges of this vocabulary aren't in the order of their ids")
    known = {*merged, *symbols}
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token in known}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_bytes(piece: str) -> bytes:
    found = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(found[1], 16)]) if found else piece.replace(MARKER, " ").encode()


class Aligned(NamedTuple):
    """What is known of numbered words: token and group counts, the groups as text, and their links."""

    counts: np.ndarray  # columns: first tokens, second tokens, groups, links, not given back (0 or 1)
    links: np.ndarray  # first id * second vocabulary + second id, word after word
    groups: list[str]


def align_words(words: list[str], first: list[list[int]], second: list[list[int]], first_bytes: list[bytes], second_bytes: list[bytes]) -> Aligned:
    """Aligns the tokens of marked words, which both tokenizers cut apart."""
    broken = np.zeros(len(words), np.int64)
    for i, word in enumerate(words):
        text = b" " + word.encode()
        if b"".join([second_bytes[t] for t in second[i]]) != text or b"".join([first_bytes[t] for t in first[i]]) != text:
            broken[i], first[i], second[i] = 1, [], []
    sizes = [np.fromiter(map(len, side), np.int64, len(words)) for side in (first, second)]
    ids = [np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in zip((first, second), sizes)]
    widths = [np.fromiter(map(len, of), np.int64, len(of)) for of in (first_bytes, second_bytes)]
    ends = [np.cumsum(w[i]) for w, i in zip(widths, ids)]
    cuts, shared = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
    links = ids[0][np.searchsorted(ends[0], cuts)] * len(second_bytes) + ids[1][np.searchsorted(ends[1], cuts)]
    word_ends = np.concatenate([[0], ends[0]])[np.cumsum(sizes[0])]
    groups, count = _group_texts(ids, ends, shared, word_ends)
    n_links = np.diff(np.searchsorted(cuts, word_ends, "right"), prepend=0)
    return Aligned(np.stack([*sizes, count, n_links, broken], axis=1), links, groups)


def _group_texts(ids: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray, word_ends: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Each word's groups as ``a1,a2|b1;`` and so on, and their number."""
    group = [np.searchsorted(shared, e) for e in ends]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    last = np.concatenate([np.isin(e, shared) for e in ends])
    after = np.where(last, np.repeat([1, 2], [len(i) for i in ids]), 0)[order].tolist()
    parts = [f"{i}{',|;'[a]}" for i, a in zip(np.concatenate(ids)[order].tolist(), after)]
    groups_to = np.searchsorted(shared, word_ends, "right")
    tokens_to = sum(np.searchsorted(e, word_ends, "right") for e in ends).tolist()
    return ["".join(parts[a:b]) for a, b in zip([0, *tokens_to], tokens_to)], np.diff(groups_to, prepend=0)


class Aligner:
    """Aligns slices of texts with a table of distinct marked words."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.first, self.second = byte_tokenizer(vocabulary), load_pieces(model)
        symbols = {i: b for b, i in self.first._mergeable_ranks.items()}
        self.first_bytes = [symbols.get(i, b"") for i in range(max(symbols) + 1)]
        self.second_bytes = [piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.table = WordTable(self._learn)
        self.known = Aligned(np.zeros((0, 5), np.int64), np.zeros(0, np.int64), [])

    def _learn(self, words: list[str], afresh: bool) -> None:
        new = align_words(words, [self.first.encode_ordinary(" " + w) for w in words], encode_words(self.second, words),
                          self.first_bytes, self.second_bytes)
        old = self.known
        self.known = new if afresh else Aligned(*(np.concatenate(pair) for pair in zip(old[:2], new[:2])), old.groups + new.groups)
        self.begins = np.cumsum(self.known.counts[:, 3]) - self.known.counts[:, 3]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text the counts and groups; and all links with the number of their text."""
        words, bounds = self.table.look_up(texts)
        counts = np.diff(np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.known.counts[words], axis=0)])[bounds], axis=0)
        broken = counts[:, 4] > 0
        of = words.tolist()
        groups = ["" if bad else "".join([self.known.groups[w] for w in of[a:b]])[:-1]
                  for a, b, bad in zip(bounds.tolist(), bounds[1:].tolist(), broken.tolist())]
        words = words[~np.repeat(broken, np.diff(bounds))]
        counts[broken] = 0
        links = gather(self.known.links, self.begins[words], self.known.counts[words, 3])
        return counts[:, :4], groups, links, np.repeat(np.arange(len(texts)), counts[:, 3])


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers from 0 on, compressed; each is stored as narrowly as its values allow."""
    narrow = [c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in columns]
    head = np.array([[c.itemsize, len(c)] for c in narrow], np.int64)
    return zstandard.compress(head.tobytes() + b"".join(c.tobytes() for c in narrow), 1)


def unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    raw, at, out = zstandard.decompress(data), 16 * columns, []
    for width, count in np.frombuffer(raw, np.int64, 2 * columns).reshape(-1, 2).tolist():
        out.append(np.frombuffer(raw, f"u{width}", count, at).astype(np.int64))
        at += width * count
    return out


def steps(sorted_values: np.ndarray) -> np.ndarray:
    """Differences to the value before, which compress well; a running sum gives the values back."""
    return np.diff(sorted_values, prepend=0)


def write_runs(links: np.ndarray, slots: np.ndarray, second_size: int) -> Iterator[tuple[int, bytes, bytes]]:
    """``(digit, tally, run)`` for each digit of the first id among the links of numbered documents."""
    first = links // second_size
    keys = ((first % DIGITS * (int(first.max(initial=0)) + 1) + first) * second_size + links % second_size) << _SLOT_BITS | slots
    keys.sort()
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    records, times = keys[at], np.diff(at, append=len(keys))
    pairs = records >> _SLOT_BITS
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    documents = np.diff(new, append=len(pairs))
    digit, link = np.divmod(pairs[new], (int(first.max(initial=0)) + 1) * second_size)
    cuts = np.searchsorted(digit, np.arange(DIGITS + 1))
    ends = np.append(new, len(pairs))
    for d in np.unique(digit).tolist():
        own = slice(cuts[d], cuts[d + 1])
        rows = slice(ends[cuts[d]], ends[cuts[d + 1]])
        yield d, packed(steps(link[own]), documents[own]), packed(records[rows] & ((1 << _SLOT_BITS) - 1), times[rows])


def merge_tallies(tallies: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """k-way merge of (pairs, counts) in pair order, equal pairs summed.

    The heap holds the last pair of each tally's open block. Up to the least of these, the open blocks
    hold all there is, so they are cut there and summed at once.
    """
    at = [0] * len(tallies)
    heap = [(int(pairs[min(_BLOCK, len(pairs)) - 1]), i) for i, (pairs, _) in enumerate(tallies) if len(pairs)]
    heapq.heapify(heap)
    merged = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while heap:
        bound, parts = heap[0][0], []
        for _, i in heap:
            pairs, counts = tallies[i]
            end = at[i] + int(np.searchsorted(pairs[at[i]:at[i] + _BLOCK], bound, "right"))
            parts.append((pairs[at[i]:end], counts[at[i]:end]))
            at[i] = end
        pairs, counts = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(pairs, kind="stable")
        new = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        merged.append((pairs[order][new], np.add.reduceat(counts[order], new)))
        while heap and heap[0][0] == bound:
            _, i = heapq.heappop(heap)
            if at[i] < len(tallies[i][0]):
                heapq.heappush(heap, (int(tallies[i][0][min(at[i] + _BLOCK, len(tallies[i][0])) - 1]), i))
    pairs, counts = (np.concatenate(c) for c in zip(*merged))
    return pairs, counts


def highest(pairs: np.ndarray, counts: np.ndarray, second_size: int) -> np.ndarray:
    """1 where a pair's count is the highest of its first id, ties included."""
    begins = np.flatnonzero(np.diff(pairs // second_size, prepend=-1))
    best = np.maximum.reduceat(counts, begins) if len(pairs) else counts
    return (counts == np.repeat(best, np.diff(begins, append=len(pairs)))).astype(np.int64)


class Alignment(NamedTuple):
    """Aligned texts on shared storage: rows of documents (``slot`` set) and rows of runs (``digit`` set)."""

    rows: DataFrame
    second_size: int


def align(docs: DataFrame, vocabulary_path: str, model_path: str, digest: bool = False, links_per_run: int = LINKS_PER_RUN) -> Alignment:
    """Aligns every text of ``docs`` (doc_id, text) once.

    ``groups`` is ``a1,a2|b1;a3|b2,b3`` with the ids of each group in order; with ``digest``, its SHA-256 in hexadecimal.
    """
    vocabulary, model = Path(vocabulary_path).read_bytes(), Path(model_path).read_bytes()
    shared, second_size = docs.sparkSession.sparkContext.broadcast((vocabulary, model)), load_pieces(model).get_piece_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, id_type = Aligner(*shared.value), pa.null()
        spill, slot, held, waiting = _new_spill(), 0, 0, []
        for part in slices(batches, "text"):
            counts, groups, links, text = aligner.align(part.column("text").to_pylist())
            if waiting and (held + len(links) > links_per_run or slot + len(groups) > 1 << _SLOT_BITS):
                yield _run_rows(spill, waiting, second_size, id_type)
                spill, slot, held, waiting = _new_spill(), 0, 0, []
            waiting.append((links, text + slot))
            held += len(links)
            id_type = part.column("doc_id").type
            groups = [g and sha256(g.encode()).hexdigest() for g in groups] if digest else groups
            yield _rows(id_type, len(groups), spill=[spill] * len(groups), slot=range(slot, slot + len(groups)), doc_id=part.column("doc_id"),
                        groups=groups, **dict(zip(_COUNTS, counts.T)))
            slot += len(groups)
        if waiting:
            yield _run_rows(spill, waiting, second_size, id_type)

    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString()} | {name: kind for name, (kind, _) in _COLUMNS.items()}
    rows = docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return Alignment(stored(rows, "alignment"), second_size)


_COUNTS = ["n_first", "n_second", "n_groups", "n_links"]
_COLUMNS = {"spill": ("long", pa.int64()), "slot": ("int", pa.int32()), **{c: ("long", pa.int64()) for c in _COUNTS}, "groups": ("string", pa.string()),
            "digit": ("int", pa.int32()), "tally": ("binary", pa.binary()), "run": ("binary", pa.binary())}


def _new_spill() -> int:
    return uuid.uuid4().int >> 65


def _rows(id_type: pa.DataType, count: int, **columns) -> pa.RecordBatch:
    types = {"doc_id": id_type} | {name: kind for name, (_, kind) in _COLUMNS.items()}
    return pa.RecordBatch.from_pydict({name: pa.array(columns[name], kind) if name in columns else pa.nulls(count, kind)
                                       for name, kind in types.items()})


def _run_rows(spill: int, waiting: list[tuple[np.ndarray, np.ndarray]], second_size: int, id_type: pa.DataType) -> pa.RecordBatch:
    runs = list(write_runs(*(np.concatenate(c) for c in zip(*waiting)), second_size))
    digits, tallies, records = zip(*runs) if runs else ((), (), ())
    return _rows(id_type, len(runs), spill=[spill] * len(runs), digit=digits, tally=tallies, run=records)


def merged_tallies(aligned: Alignment) -> DataFrame:
    """``digit, totals``: per digit of the first id all pairs in order, with their documents and whether they lead their first id."""
    second_size = aligned.second_size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit, held = None, []

        def totals() -> pa.RecordBatch:
            pairs, counts = merge_tallies(held)
            return pa.RecordBatch.from_pydict({"digit": pa.array([digit], pa.int32()),
                                               "totals": [packed(steps(pairs), counts, highest(pairs, counts, second_size))]})

        for batch in batches:
            for of, tally in zip(batch.column("digit").to_pylist(), batch.column("tally")):
                if held and of != digit:
                    yield totals()
                    held = []
                digit = of
                moves, counts = unpacked(tally.as_py(), 2)
                held.append((np.cumsum(moves), counts))
                if len(held) == _RUNS_AT_ONCE:
                    held = [merge_tallies(held)]
        if held:
            yield totals()

    tallies = aligned.rows.where("digit is not null").select("digit", "tally")
    return tallies.repartition("digit").sortWithinPartitions("digit").mapInArrow(run, "digit int, totals binary")


def token_pairs(aligned: Alignment) -> DataFrame:
    """``first_id, second_id, documents, leads``: how many documents link each pair, and whether no other pair of its first id has more."""
    second_size = aligned.second_size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for totals in batch.column("totals"):
                moves, counts, leads = unpacked(totals.as_py(), 3)
                first, second = np.divmod(np.cumsum(moves), second_size)
                yield pa.RecordBatch.from_pydict({"first_id": first, "second_id": second, "documents": counts, "leads": leads.astype(bool)})
    return merged_tallies(aligned).mapInArrow(run, "first_id long, second_id long, documents long, leads boolean")


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run's documents get from the merged counts of its digit, which stand before the digit's runs."""
    for batch in batches:
        for spill, totals, tally, run in zip(*(batch.column(c) for c in ("spill", "totals", "tally", "run"))):
            if totals.is_valid:
                moves, counts, leads = unpacked(totals.as_py(), 3)
                pairs = np.cumsum(moves)
                continue
            (moves, documents), (slots, times) = unpacked(tally.as_py(), 2), unpacked(run.as_py(), 2)
            at = np.repeat(np.searchsorted(pairs, np.cumsum(moves)), documents)
            sums = np.zeros((2, int(slots.max()) + 1), np.int64)
            np.add.at(sums[0], slots, times * counts[at])
            np.add.at(sums[1], slots, times * leads[at])
            yield pa.RecordBatch.from_pydict({"spill": pa.array([spill.as_py()], pa.int64()), "shares": [packed(*sums)]})


def _summed(of_spill: pa.Table) -> pa.Table:
    """The shares of one spill's documents, over all digits."""
    parts = [unpacked(s.as_py(), 2) for s in of_spill.column("shares")]
    sums = np.zeros((2, max(len(p[0]) for p in parts)), np.int64)
    for part in parts:
        sums[:, :len(part[0])] += part
    return pa.table({"spill": pa.array([of_spill.column("spill")[0].as_py()] * sums.shape[1], pa.int64()),
                     "slot": pa.array(range(sums.shape[1]), pa.int32()), "count_sum": sums[0], "n_best": sums[1]})


def with_pair_counts(aligned: Alignment) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``groups``, ``count_sum`` and ``n_best``.

    Over a document's links, ``count_sum`` adds up how many documents link the pair, and ``n_best``
    counts those pairs that no other pair of the same first id exceeds.
    """
    parts = max(1, int(aligned.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // DIGITS)
    totals = merged_tallies(aligned).select("digit", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(None).cast("long").alias("spill"),
                                            "totals", F.lit(None).cast("binary").alias("tally"), F.lit(None).cast("binary").alias("run"))
    runs = aligned.rows.where("digit is not null").select("digit", (F.col("spill") % parts).cast("int").alias("part"), "spill",
                                                          F.lit(None).cast("binary").alias("totals"), "tally", "run")
    dealt = totals.unionAll(runs).repartition("digit", "part").sortWithinPartitions("digit", "part", F.col("spill").asc_nulls_first())
    shares = dealt.mapInArrow(_shares, "spill long, shares binary").groupBy("spill").applyInArrow(_summed, "spill long, slot int, count_sum long, n_best long")
    found = aligned.rows.where("slot is not null").join(shares, ["spill", "slot"], "left")
    return found.select("doc_id", *_COUNTS, "groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("count_sum", "n_best")])
