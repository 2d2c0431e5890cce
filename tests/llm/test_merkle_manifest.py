"""Manifests against trees that are built directly, one hash at a time."""

from hashlib import sha256

import pytest

from sheetstar.llm.merkle_manifest import manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, tree string, at string, digest string, size string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def _tree(digests):
    """The root of a list of digests, and each one's siblings up to it."""
    proofs, spans = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + 16, len(digests))) for at in range(0, len(digests), 16)]
        for run in runs:
            for k in run:
                for leaf in spans[k]:
                    proofs[leaf].append((
                        "".join(digests[run.start : k]),
                        "".join(digests[k + 1 : run.stop]),
                    ))
        spans = [[leaf for k in run for leaf in spans[k]] for run in runs]
        digests = [_hash(*digests[run.start : run.stop]) for run in runs]
    return digests[0], proofs


def _brute_force(rows, received):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {source: sorted((row for row in rows if row[1] == source), key=lambda row: row[0]) for source in sources}
    trees = {source: _tree([_leaf(row) for row in members[source]]) for source in sources}
    root, above = _tree([trees[source][0] for source in sources])
    found = []
    for source, upper in zip(sources, above, strict=True):
        subroot, proofs = trees[source]
        for row, proof in zip(members[source], proofs, strict=True):
            folded = received.get(row[0]) and _leaf(received[row[0]])
            for before, after in proof + upper:
                folded = folded and _hash(before, folded, after)
            digests = [digest for level in proof + upper for digest in level]
            found.append((row[0], _leaf(row), subroot, root, _hash(*digests), folded, folded == root))
    return sorted(found)


@pytest.fixture
def rows():
    large = [(k, "large", "en", k % 7, f"text {k}") for k in range(1100)]
    small = [(2000 + k, f"source {k}", "en", None, None) for k in range(18)]
    odd = [(3000, None, None, None, ""), (3001, "", "ü", 1, "Ünï\n"), (3002, None, "de", 10**12, "x" * 200_000)]
    return [*large[::-1], *small, *odd]


def test_manifest_equals_brute_force(spark, rows):
    received = {row[0]: (*row[:4], row[4].upper()) if row[4] and row[0] % 9 == 0 else row for row in rows if row[0] != 17}
    frames = [
        spark.createDataFrame([(*row, "a", "b", "c", "d") for row in some], ROWS).repartition(3)
        for some in (rows, received.values())
    ]
    found = sorted(map(tuple, manifest(*frames).collect()))
    assert found == _brute_force(rows, received)
    assert 0 < sum(row[-1] for row in found) < len(found)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "x", "a", "b", "c", "d")], ROWS)
    (row,) = manifest(one).collect()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == _hash("")
    assert manifest(one.limit(0), one).isEmpty()


def test_repeated_rows_are_leaves_of_their_own(spark):
    twice = spark.createDataFrame([(1, "s", "en", 1, "x", "a", "b", "c", "d")] * 2, ROWS)
    leaf = _leaf((1, "s", "en", 1, "x"))
    assert [(r.leaf, r.root, r.verified) for r in manifest(twice, twice).collect()] == [(leaf, _hash(leaf, leaf), True)] * 2
