"""Restored words and held-out accuracy on made-up insults."""

import random
import zlib

import pytest

from sheetstar.llm.deobfuscation import Restorer, SpellingModel
from sheetstar.llm.toxicity import toxicity

ROWS = "doc_id long, text string, score double, fold int, toxic int"
LABELS = "doc_id long, toxic int, text string"
#: Insults invented for the test.
INSULTS = ("snorkwit", "blatherhead", "gumbledolt")
PLAIN = "the of and garden river stone window morning quiet letter paper bridge market colour winter summer yellow table".split()


def _disguised(word, how):
    leet = word.replace("o", "0").replace("i", "1").replace("e", "3").replace("a", "@")
    return {0: word, 1: leet, 2: " ".join(word), 3: word[:3] + word[2] * 3 + word[3:], 4: ".".join(word)}[how]


def _text(number, toxic, how=0):
    rng = random.Random(number)
    words = rng.choices(PLAIN, k=rng.randint(30, 90))
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), _disguised(rng.choice(INSULTS), how))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(k, _text(k, k % 4 == 0), None, 1, None) for k in range(1200)]
    return spark.createDataFrame(rows, ROWS)


@pytest.fixture(scope="module")
def restorer(corpus):
    return Restorer(SpellingModel.of(corpus))


@pytest.mark.parametrize("how", range(5))
def test_disguised_words_are_restored(restorer, how):
    for insult in INSULTS:
        found = {word for token in restorer.words(f"The garden, {_disguised(insult, how)} and table!") for word in token}
        assert found == {"the", "garden", insult, "and", "table"}


def test_plain_words_stay(restorer):
    text = "It's 2024: garden-table, e-mail. 100 % A a a a"
    assert {"garden", "2024", "100", "a"} <= {word for token in restorer.words(text) for word in token}
    assert restorer.words(None) == restorer.words(" \n") == set()


def test_held_out_accuracy_on_disguised_texts(spark, corpus):
    disguised = [(5000 + k, _text(k, k % 2, how=k % 5), 0.5, 2, 0) for k in range(200)]
    odd = [(9000, None, None, None, None), (9001, "", None, None, None), (9002, "stone " * 100_000, None, None, None)]
    documents = corpus.unionByName(spark.createDataFrame([*disguised, *odd, odd[1]], ROWS))
    labels = spark.createDataFrame([(k, int(k % 4 == 0), "x") for k in range(1200)] + [(9000, None, "x")], LABELS)
    found = toxicity(documents, labels).collect()
    assert len(found) == documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert {r.doc_id for r in found if r.held_out} == {r.doc_id for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
    right = [r.predicted == r.doc_id % 2 for r in found if 5000 <= r.doc_id < 9000]
    assert sum(right) >= 0.97 * len(right)
    assert {r.predicted for r in found if r.doc_id >= 9000} == {0}


def test_without_labels_nothing_is_toxic(corpus, spark):
    none = spark.createDataFrame([], LABELS)
    assert {r.predicted for r in toxicity(corpus.limit(5), none).collect()} == {0}
    assert toxicity(corpus.limit(0), none).isEmpty()
