"""Benchmark items inside long documents: size-partitioned MinHash containment search.

A short item covers a tiny part of a long document, so whole signatures would
never agree. Items are therefore partitioned by size, and each size class
searches documents in overlapping windows of its own length. A window that
shares a minimum with an item names a candidate; the candidate is then checked
on the full shingle sets of item and document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.key_filter import without_keys
from sheetstar.llm.words import SHINGLE_WORDS, WordHashes, shingles
from sheetstar.sources.scratch import written

CONTAINMENT = 0.75
#: An item of which CONTAINMENT lies in a window escapes all minima about once in 300,000 times.
MINIMA = 48
#: Benchmark text searched in one pass over the documents.
PASS_CHARS = 32_000_000

_FACTORS = np.random.default_rng(3).integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
_FILTER_BITS = 22
_BLOCK = 1 << 15
#: Items of fewer shingles are only contained if all their shingles are, so any one of them finds them.
_SMALLEST = 4


def _minima(found: np.ndarray) -> np.ndarray:
    return _FACTORS[:, None] * (found >> np.uint64(32)).astype(np.uint32)[None, :]


def _seen(values: Iterable[int]) -> np.ndarray:
    """A table that tells by their lowest bits which hashes cannot be among ``values``."""
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[np.fromiter(values, dtype=np.uint64) & np.uint64((1 << _FILTER_BITS) - 1)] = True
    return seen


class ItemIndex:
    """Benchmark items by size class, with the minima of each item's shingles; the shortest by a whole shingle."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes = WordHashes()
        self.items: list[tuple[int, np.ndarray]] = []
        by_class: dict[int, dict[int, list[int]]] = {}
        self._short: dict[int, list[int]] = {}
        for item_id, text in items:
            words = hashes.of(text)
            if len(words) < SHINGLE_WORDS:
                continue
            found = np.unique(shingles(words))
            if len(found) < _SMALLEST:
                self._short.setdefault(int(found[0]), []).append(len(self.items))
                self.items.append((item_id, found))
                continue
            step = _SMALLEST
            while 2 * step < len(found):
                step *= 2
            owners = by_class.setdefault(step, {})
            for value in _keys(_minima(found).min(axis=1)[:, None]).ravel().tolist():
                owners.setdefault(value, []).append(len(self.items))
            self.items.append((item_id, found))
        self._classes = [(step, owners, _seen(owners)) for step, owners in sorted(by_class.items())]
        self._short_seen = _seen(self._short)

    def search(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item_id, shingles of the item, shingles shared) for each item contained in the text."""
        if len(words) < SHINGLE_WORDS or not self.items:
            return []
        found = shingles(words)
        candidates: set[int] = set()
        if self._short:
            maybe = self._short_seen[found & np.uint64((1 << _FILTER_BITS) - 1)]
            for value in np.unique(found[maybe]).tolist():
                candidates.update(self._short.get(value, ()))
        overlap = 4 * self._classes[-1][0] if self._classes else 0
        for at in range(0, len(found), _BLOCK):
            self._candidates(found[at : at + _BLOCK + overlap], candidates)
        if not candidates:
            return []
        own, hits = np.unique(found), []
        for k in sorted(candidates):
            item_id, wanted = self.items[k]
            shared = len(np.intersect1d(own, wanted, assume_unique=True))
            if shared >= CONTAINMENT * len(wanted):
                hits.append((item_id, len(wanted), shared))
        return hits

    def _candidates(self, found: np.ndarray, candidates: set[int]) -> None:
        lowest, size = _minima(found), 1
        for step, owners, seen in self._classes:
            while size < step:
                if lowest.shape[1] % 2:
                    lowest = np.concatenate([lowest, lowest[:, -1:]], axis=1)
                lowest = np.minimum(lowest[:, 0::2], lowest[:, 1::2])
                size *= 2
            windows = lowest
            if windows.shape[1] > 1:
                windows = np.minimum(windows[:, :-1], windows[:, 1:])
            if windows.shape[1] > 1:
                windows = np.minimum(windows[:, :-1], lowest[:, 2:])
            maybe = seen[windows & np.uint32((1 << _FILTER_BITS) - 1)]
            if maybe.any():
                for value in np.unique(_keys(windows)[maybe]).tolist():
                    candidates.update(owners.get(value, ()))


def _keys(minima: np.ndarray) -> np.ndarray:
    """Each minimum together with the number of its permutation."""
    return minima.astype(np.uint64) | (np.arange(MINIMA, dtype=np.uint64) << np.uint64(32))[:, None]


def _search(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            hits = [
                (doc_id.as_py(), *hit)
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
                for hit in index.value.search(hashes.of(text.as_py()))
            ]
            if hits:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*hits, strict=True)],
                    ["doc_id", "item_id", "item_shingles", "shared_shingles"],
                )

    return search


def contained_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``CONTAINMENT`` or more.

    Containment is the share of the item's distinct five-word shingles that
    occur anywhere in the whole document. ``documents`` has ``doc_id`` and
    ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and ``containment``.

    Null and empty texts hold nothing, and an item with fewer than five words
    is too short to tell from chance and is never found. Repeated rows of
    either table give one pair. The benchmark is searched in passes over the
    documents, each with about ``PASS_CHARS`` characters of items, so what a
    worker holds does not grow with the benchmark.
    """
    spark = documents.sparkSession
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text").cast("long")), F.lit(0))).first()[0]
    passes = 1 + total // PASS_CHARS
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for number in range(passes):
        block = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in block.toLocalIterator()]))
        hits = texts.mapInArrow(
            _search(index), "doc_id long, item_id long, item_shingles long, shared_shingles long"
        )
        found = hits if found is None else found.unionByName(hits)
    return found.distinct().withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item, all columns kept.

    Null and empty texts hold none and stay, as do rows without ``doc_id``. Rows that repeat an id go together.
    """
    leaks = written(contained_items(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return without_keys(documents, leaks)
