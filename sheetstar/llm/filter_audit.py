"""How text filters interact: what each removes alone, together, and in any order.

For every part of the corpus and every filter there is a posting list: the
sorted ids of the documents that fail the filter. Whatever an order of filters
removes is a difference between one list and the union of the lists before it,
so the texts are read once and all orders follow from the lists. The lists are
cut into ranges of ids; ranges are merged apart from each other, and only the
sizes of the results are added up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetstar.sources.scratch import written

#: Ids in a range. No list of a range can be longer, however large its part is.
RANGE_IDS = 1 << 13

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"


def _failures(text: str) -> list[bool]:
    """Whether the text fails the filters A to D, which look at one text alone."""
    content = text.encode("utf-8", "replace")
    words = content.split()
    return [
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(content) - len(content.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * len(text),
        len(content) > len(content.translate(None, _SYMBOLS)),
    ]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            failed.append("".join(name for name, fails in zip(FILTERS, _failures(text), strict=False) if fails))
            digests.append(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(failed, pa.string()), pa.array(digests, pa.binary())],
            ["doc_id", "part", "failed", "digest"],
        )


def failed_filters(documents: DataFrame) -> DataFrame:
    """The filters that each whole text of ``documents`` fails, as letters.

    A: fewer than ``MIN_WORDS`` words. B: fewer than ``MIN_DISTINCT_PERCENT``
    percent of the words are distinct. C: more than ``MAX_CAPITALS_PERCENT``
    percent of the characters are A to Z. D: has a symbol of ``# $ % & * |``.
    E: equals the text of a document with a smaller id anywhere in the table.

    Returns ``doc_id``, ``part`` (the ``source``) and ``failed``. A null text is
    an empty one and a null source the part with the empty name. Rows without
    ``doc_id`` are left out.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text"
    )
    read = written(texts.mapInArrow(_read, "doc_id long, part string, failed string, digest binary"), "failed-filters")
    copied = read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Written, so that the planner broadcasts it if small, and else splits the rows of a much copied text.
    copied = written(copied.filter("first < last").select("digest", "first"), "copied-texts")
    copy = F.when(F.col("doc_id") > F.col("first"), "E").otherwise("")
    return read.join(copied, "digest", "left").select("doc_id", "part", F.concat("failed", copy).alias("failed"))


def _found(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted list ``among``.

    Each search gallops on from where the one before it ended.
    """
    if not len(among):
        return np.zeros(len(ids), dtype=bool)
    at = np.searchsorted(among, ids)
    return among[np.minimum(at, len(among) - 1)] == ids


def _union(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two sorted lists; the ids of the shorter one are looked up in the longer one."""
    short, long = sorted((one, other), key=len)
    new = short[~_found(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def merge(lists: list[np.ndarray]) -> np.ndarray:
    """The sorted union of sorted lists, shortest lists first."""
    return reduce(_union, sorted(lists, key=len), np.zeros(0, dtype=np.int64))


def _sizes(filters: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each filter and each set of filters before it: how many ids only the former removes."""
    sets = [earlier for count in range(len(filters)) for earlier in combinations(range(len(filters)), count)]

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str, str], np.ndarray] = defaultdict(lambda: np.zeros(3, dtype=np.int64))
        for batch in batches:
            for part, *lists in zip(*batch.columns, strict=True):
                *failing, good, toxic = (ids.values.to_numpy() for ids in lists)
                for earlier in sets:
                    gone = merge([failing[k] for k in earlier])
                    for k in set(range(len(filters))) - set(earlier):
                        removed = failing[k][~_found(failing[k], gone)]
                        labelled = _found(removed, good).sum(), _found(removed, toxic).sum()
                        key = part.as_py(), filters[k], "".join(filters[e] for e in earlier)
                        totals[key] += (len(removed), *labelled)
        if totals:
            names = [pa.array(values) for values in zip(*totals, strict=True)]
            counts = [pa.array(values) for values in np.stack(list(totals.values()), axis=1)]
            yield pa.RecordBatch.from_arrays(names + counts, ["part", "filter", "earlier", "removed", "good", "toxic"])

    return sizes


def removed_after(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Documents that each filter removes after each set of other filters has run.

    ``failed`` is what ``failed_filters`` returns, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Returns per ``part``, ``filter`` and ``earlier``
    (letters of the filters that ran before, in the order of ``filters``) the
    counts ``removed``, ``good`` (of these, labelled with quality 1) and
    ``toxic`` (labelled toxic), and ``n_documents`` of the part. A document id
    that repeats within a part counts once, as a document that fails what any
    of its rows fails.
    """
    marks = labels.filter("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = failed.join(marks, "doc_id", "left")

    def ids_where(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("doc_id"))))

    lists = marked.groupBy("part", F.expr(f"doc_id DIV {RANGE_IDS}").alias("range")).agg(
        *[ids_where(F.contains("failed", F.lit(name))).alias(f"fails_{name}") for name in filters],
        ids_where(F.col("good")).alias("good"),
        ids_where(F.col("toxic")).alias("toxic"),
    )
    counts = lists.drop("range").mapInArrow(
        _sizes(filters), "part string, filter string, earlier string, removed long, good long, toxic long"
    )
    counts = counts.groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in ("removed", "good", "toxic")])
    totals = failed.select("part", "doc_id").distinct().groupBy("part").agg(F.count("*").alias("n_documents"))
    return counts.join(totals, "part")


def _steps(filters: str) -> list[tuple[str, int, str, str]]:
    """(order, step, filter, filters that ran before) of all orders."""
    return [
        ("".join(order), at + 1, order[at], "".join(sorted(order[:at], key=filters.index)))
        for order in permutations(filters)
        for at in range(len(filters))
    ]


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order of the filters, per part.

    Returns one row per ``part``, ``filter_order`` and ``step`` (from 1):
    ``kept`` (documents left after the step), ``removed`` (by it), ``redundant``
    (fail its filter but went earlier), ``unique_fails`` (fail its filter only),
    ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and
    ``shapley`` (documents that its filter removes, summed over all orders).
    Divide ``shapley`` by the number of orders for the filter's mean effect.
    See ``failed_filters`` and ``removed_after`` for the filters, null values
    and repeated rows. A table without documents has no parts and no rows.
    """
    spark = documents.sparkSession
    counts = written(removed_after(failed_filters(documents), labels), "filter-counts")
    n = len(FILTERS)
    orders = F.lit(0).cast("long")
    for before in range(n):
        orders = F.when(F.length("earlier") == before, factorial(before) * factorial(n - 1 - before)).otherwise(orders)
    by_filter = counts.groupBy("part", "filter").agg(
        F.max(F.when(F.col("earlier") == "", F.col("removed"))).alias("fails"),
        F.max(F.when(F.length("earlier") == n - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders).alias("shapley"),
    )
    steps = spark.createDataFrame(_steps(FILTERS), "filter_order string, step int, filter string, earlier string")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (
        counts.join(F.broadcast(steps), ["filter", "earlier"])
        .join(by_filter, ["part", "filter"])
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("n_documents") - F.sum("removed").over(so_far)).alias("kept"),
            "removed",
            (F.col("fails") - F.col("removed")).alias("redundant"),
            "unique_fails",
            F.col("good").alias("good_lost"),
            F.col("toxic").alias("toxic_lost"),
            "shapley",
        )
    )
