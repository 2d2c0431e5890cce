"""Operators on documents against brute-force versions over small rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from made_texts import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import sheetstar.llm.near_duplicates as near_duplicates_module
from sheetstar.llm.decontamination import contained_items, without_benchmark
from sheetstar.llm.license_scan import license_notices
from sheetstar.llm.near_duplicates import near_duplicates, without_near_duplicates
from sheetstar.llm.packing import Packer, pack
from sheetstar.llm.quality_rules import judge, passing
from sheetstar.llm.repeated_passages import repeated_passages, without_repeats
from sheetstar.llm.token_files import scan_token_files, write_token_files
from sheetstar.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _token_ids(text):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = [(i, _shingles(text)) for i, text in texts]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    want = sorted((i, len(s), root(i), root(i) == i) for i, s in sets)
    assert sorted(map(tuple, near_duplicates(documents).collect())) == want
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(i for i, *_, k in want if k)


def test_copies_of_one_text_with_different_changes_meet_through_it(spark):
    words, rows = prose(31, 120).split(), []
    for k in range(40):
        changed = random.Random(k).sample(range(5, 115, 5), 3)
        rows.append((k, " ".join(f"new{k}" if at in changed and k != 20 else word for at, word in enumerate(words))))
    sets = [_shingles(text) for _, text in rows]
    assert all(100 * len(sets[20] & s) >= 75 * len(sets[20] | s) for s in sets)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_close_documents_make_no_row_per_pair():
    # Made-up signatures: all meet under the first key, and any two are close.
    rng = np.random.default_rng(1)
    sketch, members = rng.integers(0, 256, 256, dtype=np.uint8), []
    for node in range(60):
        own = sketch.copy()
        own[rng.choice(256, 40, replace=False)] += 1 + node
        symbols = np.concatenate([np.zeros(4), rng.integers(1, 1 << 16, 60)]).astype("<u2")
        members.append({"node": node, "component": node, "n": 100, "signature": symbols.tobytes() + own.tobytes()})
    bucket = pa.RecordBatch.from_pydict({"key": [0], "members": [members], "others": [members]})
    found = [tuple(row.values()) for batch in near_duplicates_module._across(iter([bucket])) for row in batch.to_pylist()]
    assert sorted(found) == [(0, node) for node in range(60)]


def test_groups_of_close_documents_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "_BUCKET_BLOCK", 4)
    words, rows = prose(32, 150).split(), []
    for k in range(24):
        changed = random.Random(k).sample(range(5, 145, 5), 2 + k % 3)
        rows.append((k, " ".join(f"new{k}" if at in changed else word for at, word in enumerate(words))))
    sets = [_shingles(text) for _, text in rows]
    want = list(range(24))
    for _ in rows:
        for i, a in enumerate(sets):
            want[i] = min(want[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b))
    assert 1 < len(set(want)) < 24
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    groups = spark.createDataFrame([(k, 0) for k in range(24)], "node long, component long")
    alone = groups.select("node", F.col("node").alias("component"))
    links = near_duplicates_module._links_within(documents, groups, alone)
    found = {r.node: r.component for r in connected_components(groups, links).collect()}
    assert [found[k] for k in range(24)] == want


def test_quality_measures_equal_brute_force(documents, texts):
    want = []
    for i, text in texts:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + d for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for d in range(8)}
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed))
    found = judge(documents)
    assert sorted(map(tuple, found.select(found.columns[:7]).collect())) == sorted(want)
    assert found.filter("kept AND base_failed").isEmpty()
    assert passing(documents).columns == documents.columns


def test_quality_keeps_prose_and_rejects_symbols(spark):
    clean = "The cat sat on the mat and it was happy with the sun in the garden, for it is warm there and the day is long."
    junk = " ".join(f"{word}###" for word in clean.split())
    rows = spark.createDataFrame([(1, clean), (2, junk), (3, clean.upper() * 9)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in judge(rows).collect()} == {1: True, 2: False, 3: False}


def test_quality_weighs_repeated_lines_by_their_words(spark):
    clean = "The cat sat on the mat and it was happy with the sun in the garden, for it is warm there and the day is long."
    banner, list_item = "Read more here", "it is in the box"
    rows = [(1, f"{banner}\n{clean}\n{banner}"), (2, "\n".join([clean, *[list_item] * 5]))]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_dup_line_words, "repeated_lines" in r.failed_rules) for r in found} == {1: (3, False), 2: (20, True)}


def test_packing_holds_every_token_once(documents):
    documents = documents.dropDuplicates(["doc_id"])
    pieces = pack(documents, capacity=64).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for row in documents.collect():
        ids = np.array([*_token_ids(row.text), 0], dtype="<u4")
        at = 0
        for piece in sorted(by_document.pop(row.doc_id), key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert not by_document
    by_length = {}
    for sequence, places in by_sequence.items():
        by_length[sequence] = sum(length for _, length in places)
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(by_length.values()) >= 0.97 * 64 * len(by_sequence)


@pytest.mark.parametrize(
    ("lengths", "whole"),
    [
        ([1 + 37 * k % 1024 for k in range(5000)], 0.8),
        ([1 + int(1.002 ** (k % 4000)) for k in range(5000)], 0.95),
        ([700] * 300, 0.6),
        ([1] * 5000, 1),
        ([5000], 1),
    ],
)
def test_documents_that_fit_stay_whole(lengths, whole):
    packer = Packer(1024, 0)
    for number, length in enumerate(lengths):
        packer.add(number, np.zeros(length, dtype="<u4"))
    packer.finish()
    pieces = Counter(row[0] for row in packer.rows)
    fitting = [number for number, length in enumerate(lengths) if length <= 1024]
    assert sum(pieces[number] == 1 for number in fitting) >= whole * len(fitting)
    sequences = len({row[5] for row in packer.rows})
    assert sum(row[2] for row in packer.rows) == sum(lengths) > 0.97 * 1024 * (sequences - 1)


def test_token_files_round_trip(documents, texts):
    placed = write_token_files(documents)
    counted = scan_token_files(placed).join(placed, ["file", "number"])
    want = sorted((i, len(_token_ids(text)) + 1) for i, text in texts)
    assert sorted(map(tuple, counted.select("doc_id", "n_tokens").collect())) == want


def test_token_scan_stitches_blocks(documents):
    placed = write_token_files(documents.limit(20))
    whole = sorted(map(tuple, scan_token_files(placed).collect()))
    assert sorted(map(tuple, scan_token_files(placed, block_tokens=37).collect())) == whole


def test_benchmark_items_inside_documents(spark, documents, texts):
    inside = " ".join(texts[0][1].split()[10:40]) if texts[0][1] else prose(5, 30)
    items = [(1, inside), (2, prose(999, 30)), (3, None), (4, "too short"), (5, " ".join(prose(7, 127).split()[50:90]))]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in [*items, items[0]]], "item_id long, text string, doc_id string")
    want = {
        (i, k)
        for i, text in texts
        for k, item in items
        if item and len(item.split()) >= 5 and len(_shingles(text) & _shingles(item)) >= 0.75 * len(_shingles(item))
    }
    found = contained_items(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want
    kept = without_benchmark(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in texts} - {i for i, _ in want}
    assert contained_items(documents, benchmark.limit(0)).isEmpty()


def test_shortest_benchmark_items_are_found_wherever_they_stand(spark):
    items = [(k, prose(800 + k, 5 + k)) for k in range(3)]
    rows = [(k, f"{prose(k, 20 + k % 60)} {items[k % 3][1]} {prose(3000 + k, 30)}") for k in range(600)]
    rows += [(1000 + k, f"{prose(k, 30)} {' '.join(items[k][1].split()[1:])} {prose(k + 9, 30)}") for k in range(3)]
    found = contained_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k % 3) for k in range(600)}


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage = ". ".join(prose(k, 12).replace(".", "") for k in range(5)) + "."
    own = [prose(50 + k, 40) for k in range(4)]
    rows = [(k, f"{text} first. {passage} {text[::-1]}") for k, text in enumerate(own)] + [(9, None), (10, "")]
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    found = repeated_passages(documents).collect()
    texts = dict(rows)
    assert sorted(r.doc_id for r in found) == [1, 2, 3]
    assert all(r.first_doc_id == 0 and passage in texts[r.doc_id][r.start : r.end] for r in found)
    rest = {r.doc_id: r.text for r in without_repeats(documents).collect()}
    assert rest[0] == texts[0] and rest[9] is None and passage not in rest[2] and own[2] in rest[2]


def test_passages_inside_other_sentences_repeat(spark):
    unbroken, with_end = prose(300, 50).replace(".", ""), f"{prose(301, 30).replace('.', '')}. {prose(302, 20).replace('.', '')}"
    rows = [(2 * k + d, f"{prose(10 * k + d, 40)} so {p} and {prose(90 + 10 * k + d, 40)}") for k, p in enumerate([unbroken, with_end]) for d in (0, 1)]
    rows += [(8, prose(400, 24)), (9, prose(400, 24)), (10, prose(401, 25)), (11, prose(401, 25)), (12, "la " * 500), (13, "la " * 500 + "so")]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(found) == [1, 3, 11]
    for doc_id, passage in ((1, unbroken), (3, with_end)):
        span = dict(rows)[doc_id][found[doc_id].start : found[doc_id].end]
        assert span in passage and len(span.split()) == found[doc_id].n_words >= 28


def test_repeated_passages_equal_brute_force(documents, texts):
    """Every run of 47 shared words holds a reported part, and every reported word lies in a run found elsewhere."""
    words = {i: [m[0].lower() for m in WORD.finditer(text or "")] for i, text in dict(texts).items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 46):
            first.setdefault(tuple(words[i][k : k + 47]), i)
    want = {i for i, own in words.items() for k in range(len(own) - 46) if first[tuple(own[k : k + 47])] < i}
    found = repeated_passages(documents).collect()
    assert want <= {r.doc_id for r in found} and want
    joined = {i: f" {' '.join(own)} " for i, own in words.items()}
    for r in found:
        part = dict(texts)[r.doc_id][r.start : r.end].lower().split()
        assert len(part) == r.n_words >= 25
        if r.first_doc_id != r.doc_id:
            assert f" {' '.join(part[:5])}" in joined[r.first_doc_id]


def test_lines_differ_by_their_outer_spaces(spark):
    found = judge(spark.createDataFrame([(1, " one\none\ntwo\ntwo ")], "doc_id long, text string"))
    assert found.first().n_dup_lines == 0


def test_license_notices_with_changes_and_places(spark):
    exact = "Licensed under the Apache License, Version 2.0."
    edited = "this WORK is licensed, under the terms of the GNU General Public License version 3"
    rows = [(1, f"{prose(1, 50)}\n{exact}\n{prose(2, 20)}"), (2, edited), (3, prose(3, 80)), (4, None), (5, "")]
    found = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in found.items()} == {1: "Apache-2.0", 2: "GPL-3.0"}
    assert rows[0][1][found[1].start : found[1].end] == exact.removesuffix(".") and found[1].coverage == 1
