"""Interaction counts against a direct run of every order over small rows."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from made_texts import prose

from sheetstar.llm import filter_audit
from sheetstar.llm.filter_audit import filter_interactions, merge

ROWS = "doc_id long, text string, source string, n_chars long, part string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {name for name, failed in tests.items() if failed}


def _brute_force(rows, labels):
    fails, first = defaultdict(set), {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source in rows:
        fails[source or "", doc_id] |= _fails(text or "") | ({"E"} if doc_id > first[text or ""] else set())
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    found, shapley = {}, Counter()
    for part in {p for p, _ in fails}:
        for order in permutations("ABCDE"):
            left = {i for p, i in fails if p == part}
            for step, name in enumerate(order, 1):
                failing = {i for p, i in fails if p == part and name in fails[p, i]}
                gone = left & failing
                left -= gone
                only = sum(fails[part, i] == {name} for i in failing)
                shapley[part, name] += len(gone)
                lost = len(gone & good), len(gone & toxic)
                found[part, "".join(order), step] = (len(left), len(gone), len(failing - gone), only, *lost)
    return {key + value + (shapley[key[0], key[1][key[2] - 1]],) for key, value in found.items()}


def test_interactions_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_IDS", 7)
    rows = [(k, prose(k % 23, 150 + 5 * (k % 23)), ("web", "books", None, "")[k % 4]) for k in range(60)]
    rows += [(100, None, "web"), (101, "", "web"), (102, "LOUD " * 300, "books"), (103, "a # b", "one row"), (3, "a | b", "")]
    rows += [(104, "x" * 100_000, "books"), rows[5]]
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 110, 3)] + [(1, None, None), (999, 1, 1)]
    documents = spark.createDataFrame([(i, t, s, 0, "p", "f") for i, t, s in rows], ROWS)
    found = filter_interactions(documents, spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == 4 * 120 * 5
    assert set(map(tuple, found)) == _brute_force(rows, labels)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a", "s", 1, "p", "f")], ROWS)
    labels = spark.createDataFrame([], LABELS)
    assert filter_interactions(documents.limit(0), labels).isEmpty()
    assert {(r.good_lost, r.toxic_lost) for r in filter_interactions(documents, labels).collect()} == {(0, 0)}


def test_merge_is_a_sorted_union():
    lists = [np.array(values, dtype=np.int64) for values in ([1, 5, 9], [], [2, 5], [0, 1, 2, 3, 10])]
    assert merge(lists).tolist() == [0, 1, 2, 3, 5, 9, 10]
    assert merge([]).tolist() == []
