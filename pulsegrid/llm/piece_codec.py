"""SentencePiece encoding and decoding of whole document tables.

When no piece of the vocabulary goes on past a whitespace marker, marked words are segmented apart
from each other. Each task keeps a table of its distinct marked words with their ids and joins them
back by position; with any other model, a text is segmented as a whole.
Decoding hands the ids to the library.

Ids are kept as packed little-endian unsigned 32-bit integers, as token files hold them.
The model file is read once and sent to the executors.

Defined results: a null or empty text has only its begin and end ids and decodes to an empty text.
Repeated rows stay, each encoded alike. Texts of any length are encoded whole; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.marked_words import MARKER, WordTable, gather
from pulsegrid.llm.tokens import slices

_ID = np.dtype("<u4")
_PROBE = " a  b  c "


def load_pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def words_stand_apart(pieces: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether marked words can be segmented one by one: no piece crosses into a marker, and all white space is kept."""
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    return (not any(crossing.search(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
            and "".join(pieces.encode_as_pieces(_PROBE)) == (" " + _PROBE).replace(" ", MARKER))


def encode_words(pieces: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """Ids of marked words, given without their first space, which the library adds; it adds none to an empty text."""
    return [ids or [pieces.piece_to_id(MARKER)] for ids in pieces.encode(words, num_threads=1)]


class Encoder:
    """Encodes slices of texts with a table of distinct marked words."""

    def __init__(self, model: bytes):
        self.pieces = load_pieces(model)
        self.table = WordTable(self._learn) if words_stand_apart(self.pieces) else None
        self.ids, self.sizes = np.zeros(0, _ID), np.zeros(0, np.int64)

    def _learn(self, words: list[str], afresh: bool) -> None:
        found = encode_words(self.pieces, words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for word in found for i in word), _ID, sizes.sum())
        self.ids, self.sizes = (ids, sizes) if afresh else (np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes]))
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Packed ids of each text, with begin and end ids."""
        if self.table is None:
            return pa.array([np.array(ids, _ID).tobytes() for ids in self.pieces.encode([t or "" for t in texts], add_bos=True, add_eos=True, num_threads=1)], pa.binary())
        words, bounds = self.table.look_up(texts)
        ids = gather(self.ids, self.begins[words], self.sizes[words]) if len(words) else np.zeros(0, _ID)
        ends = np.concatenate([[0], np.cumsum(self.sizes[words])])[bounds]
        marked = np.insert(ids, np.stack([ends[:-1], ends[1:]], axis=1).ravel(), [self.pieces.bos_id(), self.pieces.eos_id()] * len(texts))
        offsets = ((ends + 2 * np.arange(len(ends))) * _ID.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(marked.astype(_ID))])


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and packed ``ids`` of every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in slices(batches, "text"):
            ids = encoder.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` and the decoded ``text`` of every row of ``encoded`` (doc_id, packed ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(shared.value)
        for batch in batches:
            texts = [pieces.decode(np.frombuffer(ids.as_py(), _ID).tolist()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def id_count(ids: str = "ids") -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / _ID.itemsize).cast("long")
