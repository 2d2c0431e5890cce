"""License notices in texts: winnowed fingerprints, then banded alignment.

Templates are fingerprinted once and kept in an inverted index. A text that
shares a fingerprint with a template is aligned with it in a narrow band around
the place that the fingerprint names.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.license_templates import LICENSES, Template

GRAM_WORDS = 3
#: A run of GRAM_WORDS + WINDOW - 1 words of a template always holds one of its fingerprints.
WINDOW = 2
#: Words that a text may add or leave out before the alignment loses track.
BAND = 6
COVERAGE = 0.8
#: A notice with COVERAGE shares at least one fingerprint for so many words of its template.
WORDS_PER_HIT = 20

_WORD = re.compile(r"[^\W_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> np.ndarray:
    found = _WORD.findall(text.lower())
    hashes = map(xxhash.xxh3_64_intdigest, (word.encode("utf-8", "replace") for word in found))
    return np.fromiter(hashes, dtype=np.uint64, count=len(found))


def _grams(words: np.ndarray) -> np.ndarray:
    """Hash of every run of GRAM_WORDS words."""
    found = words[: max(0, len(words) - GRAM_WORDS + 1)].copy()
    for k in range(1, GRAM_WORDS):
        found = found * _STEP + words[k : k + len(found)]
    return found ^ (found >> np.uint64(31))


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the smallest gram of every window of WINDOW grams."""
    grams = _grams(words)
    if len(grams) <= WINDOW:
        return np.arange(len(grams)), grams
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    places = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return places, grams[places]


def align(text: np.ndarray, template: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Longest common subsequence within BAND words of the diagonal ``shift``.

    Returns the number of matched words and the first and last of them in the text.
    """
    best = (0, -1, -1)
    above = [best] * (2 * BAND + 3)
    for row, word in enumerate(template):
        line = [best0 := (0, -1, -1)]
        for k in range(2 * BAND + 1):
            at = row + shift + k - BAND
            found = max(above[k + 2], line[-1], key=lambda cell: (cell[0], cell[1]))
            if 0 <= at < len(text) and text[at] == word:
                count, first, _ = above[k + 1]
                found = max(found, (count + 1, first if count else at, at), key=lambda cell: (cell[0], cell[1]))
            line.append(found)
        above = [*line, best0]
        best = max(best, *line, key=lambda cell: (cell[0], cell[1]))
    return best


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of the phrase follow each other somewhere in ``words``."""
    starts = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    return any((words[at : at + len(phrase)] == phrase).all() for at in starts)


class TemplateIndex:
    """Inverted index from fingerprints to places in the templates."""

    def __init__(self, templates: Iterable[Template]):
        self.templates = [(t.name, _words(t.wording), [_words(phrase) for phrase in t.telling]) for t in templates]
        self._places: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words, _) in enumerate(self.templates):
            places, values = fingerprints(words)
            for place, value in zip(places.tolist(), values.tolist(), strict=True):
                self._places.setdefault(value, []).append((number, place))
        self._values = np.array(sorted(self._places), dtype=np.uint64)

    def scan(self, text: str) -> list[tuple[str, float, int, int, int]]:
        """(license, coverage, matched words, start, end) of every notice, best ones first where they overlap."""
        words = _words(text)
        # Only the templates are winnowed, so a short one is found wherever it stands in a text.
        values = _grams(words)
        near = np.minimum(np.searchsorted(self._values, values), len(self._values) - 1)
        hits = np.flatnonzero(self._values[near] == values)
        starts: dict[int, list[int]] = {}
        for place, value in zip(hits.tolist(), values[hits].tolist(), strict=True):
            for number, at in self._places[value]:
                starts.setdefault(number, []).append(place - at)
        found = []
        for number, shifts in starts.items():
            name, template, telling = self.templates[number]
            if len(shifts) < len(template) // WORDS_PER_HIT:
                continue
            last = None
            for shift in sorted(set(shifts)):
                if last is not None and shift - last <= BAND // 2:
                    continue
                last = shift
                matched, first, end = align(words, template, shift)
                if matched >= COVERAGE * len(template) and all(_holds(words[first : end + 1], phrase) for phrase in telling):
                    found.append((matched, matched / len(template), first, end, name))
        if not found:
            return []
        spans = [match.span() for match in _WORD.finditer(text.lower())]
        taken, results = np.zeros(len(words), dtype=bool), []
        for matched, coverage, first, end, name in sorted(found, key=lambda f: (-f[1] * f[0], f[2], f[4])):
            if not taken[first : end + 1].any():
                taken[first : end + 1] = True
                results.append((name, coverage, matched, spans[first][0], spans[end][1]))
        return results


def _scan(templates: tuple[Template, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            rows = [
                (doc_id.as_py(), *found)
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
                for found in index.scan(text.as_py() or "")
            ]
            if rows:
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "license", "coverage", "matched_words", "start", "end"],
                )

    return scan


def license_notices(documents: DataFrame, templates: tuple[Template, ...] = LICENSES) -> DataFrame:
    """License notices found in whole texts.

    Returns one row per notice: ``doc_id``, ``license``, ``coverage`` (share of
    the template's words found in order; the phrases that tell licenses, versions
    and variants apart must all be there), ``matched_words``, ``start`` and
    ``end`` (characters of the text). Case and punctuation do not matter. Where
    notices overlap, the one that explains most words is reported. Null and
    empty texts have none; repeated rows are reported as often as they occur.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        _scan(templates), "doc_id long, license string, coverage double, matched_words long, start long, end long"
    )
