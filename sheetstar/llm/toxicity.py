"""Toxicity of texts, scored after disguised words have been restored.

Words and their beginnings are evidence if labelled toxic documents hold them
far more often than others do. A text's score follows from the evidence of its
distinct restored words, through a logistic curve fitted on labelled documents
that the evidence does not come from.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.deobfuscation import Restorer, SpellingModel
from sheetstar.sources.scratch import written

#: Labelled documents that the classifier learns from, at most. Texts are scored in any number.
TRAINING_DOCUMENTS = 12_000
TOXIC_AT = 0.3
#: Documents are dealt into this many folds by their id. One is never learnt from, one only fits the curve.
FOLDS, HELD_OUT, CURVE = 4, 2, 3

#: Lengths of the beginnings of words that count as evidence; whole words do too.
BEGINNINGS = range(4, 9)
#: Smallest gain in log odds that is evidence, and the number of average documents that a rare word is mixed with.
MIN_GAIN, PRIOR_DOCUMENTS = 1.5, 4.0


def _whole(word: str) -> str:
    return f"={word}"


class Scorer:
    """Weighs the restored words of a text by the evidence table."""

    def __init__(self, gains: dict[str, float], curve: np.ndarray):
        self._gains, self._curve = gains, curve
        self._memo: dict[str, float] = {}

    def _gain(self, word: str) -> float:
        found = self._memo.get(word)
        if found is None:
            known = [word[:k] for k in BEGINNINGS if k <= len(word)]
            found = self._memo[word] = max(self._gains.get(key, 0.0) for key in (_whole(word), *known))
        return found

    def evidence(self, tokens: Iterable[Iterable[str]]) -> dict[str, float]:
        """The words that speak for toxicity, each with its gain in log odds."""
        if len(self._memo) > 500_000:
            self._memo.clear()
        return {word: gain for words in tokens for word in words if (gain := self._gain(word))}

    def score(self, gains: list[float], n_tokens: int) -> float:
        return float(1 / (1 + np.exp(-measures(gains, n_tokens) @ self._curve)))


def measures(gains: list[float], n_tokens: int) -> np.ndarray:
    """What the curve takes: the evidence in all, by length, and its strongest word."""
    total, length = sum(gains), math.log1p(n_tokens)
    return np.array([total, math.log1p(total), total / (1 + length), max(gains, default=0.0), length, 1.0])


def fit_curve(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty so that it also ends on separable rows."""
    weights = np.zeros(rows.shape[1])
    penalty = 0.01 * np.eye(len(weights))
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - toxic) + penalty @ weights
        weights = weights - np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + penalty, slope)
    return weights


def _restored(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for batch in batches:
            tokens = [restorer.words(text.as_py()) for text in batch.column(0)]
            words = [sorted({word for token in found for word in token}) for found in tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.list_(pa.string())), pa.array(map(len, tokens), pa.int64()), *batch.columns[1:]],
                ["words", "n_tokens", "fold", "toxic"],
            )

    return restore


def _scored(model: Broadcast, scorer: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, judge = Restorer(model.value), scorer.value
        for batch in batches:
            scores, reasons = [], []
            for text in batch.column(1):
                tokens = restorer.words(text.as_py())
                evidence = judge.evidence(tokens)
                scores.append(judge.score(list(evidence.values()), len(tokens)))
                reasons.append(sorted(evidence))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(reasons, pa.list_(pa.string()))],
                ["doc_id", "score", "evidence"],
            )

    return score


def _fold(doc_id: str) -> Column:
    return (F.crc32(F.col(doc_id).cast("string")) % FOLDS).cast("int")


def _learn(documents: DataFrame, labels: DataFrame, model: Broadcast, limit: int) -> Scorer:
    """Fit the evidence and the curve on labelled documents outside the fold that is held out."""
    chosen = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").withColumn("fold", _fold("doc_id"))
    chosen = chosen.filter(F.col("fold") != HELD_OUT).groupBy("doc_id", "fold").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "fold", "toxic")
    known = written(
        texts.mapInArrow(_restored(model), "words array<string>, n_tokens long, fold int, toxic boolean"), "restored-words"
    )

    learnt = known.filter(F.col("fold") != CURVE)
    n_toxic, n_clean = learnt.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic:
        return Scorer({}, np.array([0.0, 0.0, 0.0, 0.0, 0.0, -math.log(3 + n_clean)]))
    usual = n_toxic / (n_toxic + n_clean)
    keys = F.flatten(
        F.transform(
            "words",
            lambda word: F.concat(
                F.array(F.concat(F.lit("="), word)),
                *[F.when(F.length(word) >= k, F.array(F.left(word, F.lit(k)))).otherwise(F.array()) for k in BEGINNINGS],
            ),
        )
    )
    held = learnt.select("toxic", F.explode(F.array_distinct(keys)).alias("key")).groupBy("key")
    held = held.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("n")).filter("toxic > 1")
    chance = (F.col("toxic") + PRIOR_DOCUMENTS * usual) / (F.col("n") + PRIOR_DOCUMENTS)
    gain = F.log(chance / (1 - chance)) - math.log(usual / (1 - usual)) if n_clean else F.lit(0.0)
    gains = held.select("key", gain.alias("gain")).filter(F.col("gain") > MIN_GAIN)
    evidence = {row.key: row.gain for row in gains.collect()}
    scorer = Scorer(evidence, np.zeros(6))

    for_curve = known.filter(F.col("fold") == CURVE).select("words", "n_tokens", "toxic").toLocalIterator()
    rows = [(measures(list(scorer.evidence([row.words]).values()), row.n_tokens), row.toxic) for row in for_curve]
    if not rows:
        return Scorer(evidence, np.array([1.0, 0.0, 0.0, 0.0, 0.0, math.log(usual / (1 - usual + 1e-9))]))
    found, toxic = map(np.array, zip(*rows, strict=True))
    return Scorer(evidence, fit_curve(found, toxic.astype(np.float64)))


def toxicity(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every whole text of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). The classifier learns from
    at most ``training_documents`` of them, never from the fold that is held
    out; the spelling model learns from all texts. Returns ``doc_id``,
    ``held_out`` (whether the document is in that fold), ``score`` (0 to 1),
    ``predicted`` (1 from ``TOXIC_AT`` on, else 0) and ``evidence`` (restored
    words that speak for toxicity).

    A null text is an empty one and has the score of a text without evidence.
    Repeated rows are scored alike. Without toxic labels every score is low.
    """
    context = documents.sparkSession.sparkContext
    model = context.broadcast(SpellingModel.of(documents))
    scorer = context.broadcast(_learn(documents, labels, model, training_documents))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(_scored(model, scorer), "doc_id long, score double, evidence array<string>")
    return scored.select(
        "doc_id",
        F.coalesce(_fold("doc_id") == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        F.when(F.col("score") >= TOXIC_AT, 1).otherwise(0).alias("predicted"),
        "evidence",
    )
