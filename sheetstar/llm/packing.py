"""Harmonic packing of documents into training sequences.

Documents are sorted into classes by how many of their length fit into a
sequence: those over half of it, over a third, over a quarter and so on. A
sequence of a class takes a fixed number of documents, so every worker fills its
own sequences without looking at any other document. The gaps that remain are
filled with documents that have to be cut anyway, since they are longer than a
sequence, and only where these are too few with pieces of others.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.tokens import TextEncoder, default_tokenizers

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Classes up to this count hold every number of documents, later ones powers of two only.
FINE_CLASSES = 16
#: Gaps wait for a long document until they exceed one sequence and this share of all tokens so far, ...
WAITING_SHARE = 0.02
#: ... or this many sequences.
WAITING_SEQUENCES = 64

_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class Packer:
    """Fills the sequences of one task. ``rows`` holds the pieces placed since it was last emptied."""

    def __init__(self, capacity: int, first_sequence: int):
        self.rows: list[tuple] = []
        self._capacity = capacity
        self._sequence = first_sequence
        self._classes: dict[int, list[tuple]] = {}
        #: Sequences that have room: [room, sequence].
        self._gaps: list[list[int]] = []
        self._room = self._seen = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place a document, or keep it until its class has enough for a sequence."""
        self._seen += len(ids)
        patience = min(WAITING_SEQUENCES * self._capacity, self._capacity + WAITING_SHARE * self._seen)
        piece = (doc_id, ids, 0, len(ids))
        if len(ids) > self._capacity:
            piece = self._cut(piece)
        elif self._room > patience:
            piece = self._fill(piece)
        if piece:
            self._sort_in(piece)

    def finish(self) -> None:
        """Place the documents of unfinished classes, longest first: whole where they fit, else in new sequences."""
        waiting = sorted((piece for pieces in self._classes.values() for piece in pieces), key=lambda p: p[2] - p[3])
        left = sum(stop - start for _, _, start, stop in waiting)
        for piece in waiting:
            size = piece[3] - piece[2]
            # Once the gaps could take all that is left, no new sequence is needed.
            rest = self._fill(piece, whole=left > self._room)
            if rest:
                self._open([rest])
            left -= size
        self._classes.clear()

    def _sort_in(self, piece: tuple) -> None:
        count = self._capacity // (piece[3] - piece[2])
        if count > FINE_CLASSES:
            count = 1 << (count.bit_length() - 1)
        waiting = self._classes.setdefault(count, [])
        waiting.append(piece)
        if len(waiting) == count:
            self._open(self._classes.pop(count))

    def _cut(self, piece: tuple) -> tuple | None:
        """Fill gaps with a long document, then whole sequences; returns what is left of it."""
        doc_id, ids, start, stop = self._fill(piece, whole=False) or (None, (), 0, 0)
        while stop - start >= self._capacity:
            self._open([(doc_id, ids, start, start + self._capacity)])
            start += self._capacity
        return (doc_id, ids, start, stop) if start < stop else None

    def _fill(self, piece: tuple, whole: bool = False) -> tuple | None:
        """Put a piece into the tightest gap that takes it; else, unless it must stay ``whole``, into several."""
        doc_id, ids, start, stop = piece
        fitting = [gap for gap in self._gaps if gap[0] >= stop - start]
        if fitting:
            self._place(min(fitting), doc_id, ids, start, stop)
            return None
        while not whole and self._gaps and start < stop:
            gap = max(self._gaps)
            end = min(stop, start + gap[0])
            self._place(gap, doc_id, ids, start, end)
            start = end
        return (doc_id, ids, start, stop) if start < stop else None

    def _open(self, pieces: list[tuple]) -> None:
        gap = [self._capacity, self._sequence]
        self._sequence += 1
        self._gaps.append(gap)
        self._room += self._capacity
        for piece in pieces:
            self._place(gap, *piece)

    def _place(self, gap: list[int], doc_id: int | None, ids: np.ndarray, start: int, stop: int) -> None:
        offset, size = self._capacity - gap[0], stop - start
        self.rows.append((doc_id, start, size, zlib.crc32(ids[start:stop].data), len(ids), gap[1], offset))
        gap[0] -= size
        self._room -= size
        if not gap[0]:
            self._gaps.remove(gap)


def _packed(tokenizers: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in zip(*rows, strict=True)], _COLUMNS)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(tokenizers), Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, np.append(encoder.encode(text.as_py()), np.uint32(END_ID)).astype("<u4"))
            if packer.rows:
                yield batch_of(packer.rows)
                packer.rows = []
        packer.finish()
        if packer.rows:
            yield batch_of(packer.rows)

    return pack_task


def pack(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizers: str | None = None) -> DataFrame:
    """Place every token of ``documents`` in exactly one sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (checksum of its ids as little-endian
    32-bit numbers), ``doc_tokens`` (tokens of the document with its end id),
    ``sequence_id`` and ``offset`` (tokens before it in the sequence). Most
    documents that fit into a sequence are one piece. Sequences that are not
    full are to be padded; each task leaves about one sequence of padding.

    A null or empty text is one end id. Repeated rows are packed as often as
    they occur; a null ``doc_id`` stays. Tasks neither shuffle nor wait for each
    other, and a task that is run again places the same pieces.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_packed(tokenizers or default_tokenizers(), capacity), ", ".join(f"{name} long" for name in _COLUMNS))
