"""Undo leetspeak, spaced-out letters and repeated letters by a noisy-channel model.

A character model learns from the whole corpus how words are spelt. A word that
looks disguised becomes a lattice: each of its characters may stand for itself,
for a letter that it resembles, or for nothing. The Viterbi path through the
lattice, which weighs every change against the spelling model, is the word that
was meant.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Symbols of the character model: 0 is a word boundary, 1 to 26 are a to z.
_OTHER_LETTER, _DIGIT, _SYMBOLS = 27, 28, 32
#: A gram is three symbols and the one that follows them.
GRAMS = _SYMBOLS**4
_SLICE = 1 << 20
_SMOOTHING = 4.0

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
#: Costs of the changes, in nats.
_RESEMBLES, _LEFT_OUT, _REPEATED = 1.0, 0.5, 0.2

_MEMO_WORDS, _MEMO_CHARS = 500_000, 64
_LETTER = r"(?:[^\W_]|[@$!|+€£(])"
_SPACED_OUT = re.compile(rf"(?<!\S){_LETTER}(?:[ .\-_*]{{1,2}}{_LETTER}){{3,}}(?!\S)")
_SAME_LETTER = re.compile(r"(?<!\S)(\S)(?: \1)+(?!\S)")
_DISGUISED = re.compile(r"([^\W\d_])\1\1|[^\W\d_][\d@$!|+€£(*._\-]+[^\W\d_]|^[\d@$!|+€£(][^\W\d_]|[^\W\d_][\d@$|+€£]$")
_WORD = re.compile(r"[^\W_]+")
_AROUND = ".,;:?!\"'()[]{}<>#%&*~=/\\-_"


def _symbol(code: int) -> int:
    letter = unicodedata.normalize("NFD", chr(code).lower())[0]
    if "a" <= letter <= "z":
        return ord(letter) - ord("a") + 1
    return _OTHER_LETTER if letter.isalpha() else _DIGIT if letter.isdigit() else 0


#: Symbols of the characters up to the end of general punctuation. All later ones count as other letters.
_TABLE = np.array([*map(_symbol, range(0x2070)), _OTHER_LETTER], dtype=np.int32)


def _grams(text: str) -> np.ndarray:
    """The gram that ends at each character. What lies before a word is not part of its grams."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    found = np.concatenate([np.zeros(3, dtype=np.int32), _TABLE[np.minimum(codes, len(_TABLE) - 1)]])
    third, second, first, last = found[:-3], found[1:-2], found[2:-1], found[3:]
    second = second * (first != 0)
    grams = ((third * (second != 0) * _SYMBOLS + second) * _SYMBOLS + first) * _SYMBOLS + last
    return grams[(first != 0) | (last != 0)]


def _slices(texts: Iterable[str]) -> Iterator[str]:
    """The texts in strings of bounded size; a long text is cut so that it costs only the grams at the cut."""
    waiting, size = [], 0
    for text in texts:
        for at in range(0, len(text), _SLICE):
            waiting.append(text[at : at + _SLICE])
            size += len(waiting[-1])
            if size >= _SLICE:
                yield "\n".join(waiting)
                waiting, size = [], 0
    yield "\n".join([*waiting, ""])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(GRAMS, dtype=np.int64)
    for piece in _slices(text for batch in batches for text in batch.column(0).to_pylist()):
        counts += np.bincount(_grams(piece), minlength=GRAMS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


class SpellingModel:
    """Cost of every symbol after every three symbols, in nats."""

    def __init__(self, counts: np.ndarray):
        followed = counts.reshape((_SYMBOLS,) * 4).astype(np.float64)
        chance = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for unknown in (3, 2, 1, 0):
            seen = followed.sum(axis=tuple(range(unknown)))
            chance = (seen + _SMOOTHING * chance) / (seen.sum(axis=-1, keepdims=True) + _SMOOTHING)
        self.costs = -np.log(chance).astype(np.float32).reshape(-1)

    @classmethod
    def of(cls, documents: DataFrame) -> SpellingModel:
        """Count the grams of all whole texts. Their table has at most ``GRAMS`` rows, however large the corpus."""
        texts = documents.filter("text IS NOT NULL").select("text")
        counts = np.zeros(GRAMS, dtype=np.int64)
        summed = texts.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts[summed["gram"].to_numpy()] = summed["n"].to_numpy()
        return cls(counts)


class Restorer:
    """Restores the words of texts. What it decoded is remembered, up to a fixed number of words."""

    def __init__(self, model: SpellingModel):
        self._costs = model.costs
        self._memo: dict[str, tuple[str, ...]] = {}

    def decode(self, disguised: str) -> str:
        """The cheapest path through the lattice of a lower-case string; it may hold several words."""
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        previous = ""
        for char in disguised:
            edges = self._edges(char, char == previous)
            previous = char
            reached: dict[int, tuple[float, tuple | None]] = {}
            for context, (cost, written) in paths.items():
                for output, symbol, change in edges:
                    if symbol is None:
                        after, total, path = context, cost + change, written
                    elif symbol or context:
                        after = ((context << 5) | symbol) & 0x7FFF if symbol else 0
                        total = cost + change + self._costs.item((context << 5) | symbol)
                        path = (written, output)
                    else:
                        after, total, path = 0, cost + change, written
                    if after not in reached or total < reached[after][0]:
                        reached[after] = total, path
            paths = reached
        ends = ((cost + (self._costs.item(context << 5) if context else 0), path) for context, (cost, path) in paths.items())
        _, path = min(ends, key=lambda end: end[0])
        found = []
        while path:
            path, output = path
            found.append(output)
        return "".join(reversed(found)).strip()

    @staticmethod
    def _edges(char: str, repeats: bool) -> list[tuple[str, int | None, float]]:
        """What a character may stand for: (output, symbol or None for nothing, cost of the change)."""
        code = ord(char)
        symbol = int(_TABLE[min(code, len(_TABLE) - 1)])
        edges = [(char if symbol else " ", symbol, 0.0)]
        edges += [(letter, ord(letter) - ord("a") + 1, _RESEMBLES) for letter in LOOKALIKES.get(char, "")]
        if repeats and symbol:
            edges.append(("", None, _REPEATED))
        elif not symbol:
            edges.append(("", None, _LEFT_OUT))
        return edges

    def _words(self, token: str) -> tuple[str, ...]:
        bare = token.strip(_AROUND) or token
        if bare.isalpha() and not _DISGUISED.search(bare):
            return (bare,)
        # An exclamation mark at the end is punctuation; at the start it may be a letter.
        bare = token.lstrip(_AROUND.replace("!", "").replace("(", "")).rstrip(_AROUND)
        return tuple(_WORD.findall(self.decode(bare) if _DISGUISED.search(bare) else bare))

    def words(self, text: str | None) -> set[tuple[str, ...]]:
        """The distinct tokens of the whole text in lower case, each as the word or words that it restores to."""
        lowered = _SAME_LETTER.sub(r"\1", (text or "").lower())
        lowered = _SPACED_OUT.sub(lambda spaced: self.decode(spaced[0]), lowered)
        if len(self._memo) > _MEMO_WORDS:
            self._memo.clear()
        found = set()
        for token in set(lowered.split()):
            words = self._memo.get(token)
            if words is None:
                words = self._words(token)
                if len(token) <= _MEMO_CHARS:
                    self._memo[token] = words
            found.add(words)
        found.discard(())
        return found
