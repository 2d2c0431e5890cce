"""Passages that documents share, found by hashing small text units.

A text's units are its sentences, and runs of ``RUN_WORDS`` words picked by their
content, which find passages that begin and end inside other sentences. Unit
hashes are grouped over the whole corpus; the earliest occurrence stays and later
ones are repeats. Repeats that touch join to passages, and passages long enough
to matter are reported with their place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetstar.llm.words import WordHashes
from sheetstar.sources.scratch import written

MIN_WORDS = 25
RUN_WORDS = 16
#: Of so many runs in a row at least one is a unit, so a shared passage loses fewer words than this at either end.
PICK_FROM = 12

_BASE = 0x9E3779B97F4A7C15
_UNITS = pa.schema(
    {"doc_id": pa.int64(), "digest": pa.int64(), "word": pa.int32(), "words": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First character of each word, the one after its last, and whether a sentence or line ends with it."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    in_word = np.concatenate([[False], (chars != 32) & ((chars < 9) | (chars > 13)), [False]])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    line, last = np.cumsum(chars == 10)[starts], chars[ends - 1]
    return starts, ends, (last == ord(".")) | (last == ord("!")) | (last == ord("?")) | (np.append(line[1:], -1) != line)


def _run_hashes(words: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One hash for each run of words from ``first`` up to ``after``, the same wherever the run stands."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(len(words), base, dtype=np.uint64)))

    sums = np.append(np.uint64(0), np.cumsum(words * powers(_BASE)[:-1]))
    mixed = (sums[after] - sums[first]) * powers(pow(_BASE, -1, 1 << 64))[first]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` neighbouring values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def _picked(hashes: np.ndarray) -> np.ndarray:
    """Places whose hash is the least of ``PICK_FROM`` neighbours, in at least one way to choose these around it."""
    size = min(PICK_FROM, len(hashes))
    edge = np.zeros(size - 1, dtype=np.uint64)
    least = np.concatenate([edge, _sliding(np.minimum, hashes, size), edge])
    picked = np.flatnonzero(_sliding(np.maximum, least, size) == hashes)
    # A phrase said over and over repeats itself and not a passage: of its equal runs only the first is a unit.
    return picked[np.append(True, np.diff(hashes[picked]) != 0)]


def _units_of(words: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and word after the last of each unit."""
    after = np.flatnonzero(closes) + 1
    first = np.append(0, after[:-1])
    runs = np.arange(len(words) - RUN_WORDS + 1)
    hashes = _run_hashes(words, np.append(first, runs), np.append(after, runs + RUN_WORDS))
    if not len(runs):
        return hashes, first, after
    picked = _picked(hashes[len(first) :])
    digests = np.append(hashes[: len(first)], hashes[len(first) :][picked])
    return digests, np.append(first, picked), np.append(after, picked + RUN_WORDS)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        found = []
        for doc_id, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = content.as_py()
            words = hashes.of(text)
            if not len(words):
                continue
            starts, ends, closes = _word_places(text)
            digests, first, after = _units_of(words, closes)
            found.append((np.full(len(first), doc_id), digests.view(np.int64), first, after - first, starts[first], ends[after - 1]))
        if found:
            columns = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.astype(kind.to_pandas_dtype())) for values, kind in zip(columns, _UNITS.types, strict=True)],
                schema=_UNITS,
            )


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that occur earlier in the corpus, with offsets into the original text.

    Occurrences are ranked by ``doc_id`` and place. Returns one row per
    repeated passage of at least ``min_words`` words: ``doc_id``, ``start`` and
    ``end`` (characters of the original text), ``n_words``, and
    ``first_doc_id`` (document of the earliest occurrence of its first
    unit). The case of A to Z and white space do not matter.

    Whole shared sentences are reported to their ends. Where a passage begins or
    ends inside a sentence, up to 11 words there may be left out, so every shared
    passage of ``min_words`` + 22 words is found, and shorter ones often. A word or
    short phrase said over and over is no passage.

    Null and empty texts have no passages, rows without ``doc_id`` cannot be
    ranked and are left out, and rows that repeat a ``doc_id`` with its text
    count as one.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    units = texts.mapInArrow(_units, "doc_id long, digest long, word int, words int, start int, end int")
    shared = (
        units.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "word")).alias("first"))
        .filter("n > 1")
        .select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.word").alias("first_word"))
    )
    # A written table lets the planner broadcast it if small, and else split the rows of a very common unit.
    # A repeat that overlaps its own first occurrence would take words from it.
    later = units.join(written(shared, "shared-units"), "digest").filter(
        "doc_id > first_doc_id OR word >= first_word + words"
    )
    in_order = Window.partitionBy("doc_id").orderBy("word", "words")
    reached = F.max(F.col("word") + F.col("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("begins", F.coalesce(F.col("word") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(F.col("word") + F.col("words")) - F.min("word")).cast("long").alias("n_words"),
            F.min_by("first_doc_id", F.struct("word", "first_doc_id")).alias("first_doc_id"),
        )
        .filter(F.col("n_words") >= min_words)
        .drop("passage")
    )


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with every repeated passage cut out of ``text``; all other columns stay as they are.

    Null and empty texts, and rows without ``doc_id``, stay. Rows that repeat a ``doc_id`` should have the same text.
    """
    spans = repeated_passages(documents, min_words).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans")
    )
    kept = F.aggregate(
        "__spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], F.substring("text", done["at"] + 1, span["start"] - done["at"])).alias("text"),
            span["end"].alias("at"),
        ),
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))),
    )
    return documents.join(spans, "doc_id", "left").select(
        *[F.when(F.col("__spans").isNull(), F.col(c)).otherwise(kept).alias(c) if c == "text" else c for c in documents.columns]
    )
