"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each text becomes a set of word shingles and a signature of b-bit minima. Two
texts whose sets overlap by ``SIMILARITY`` differ in about a quarter of the
signature's symbols. The signature is split into chunks; by the pigeonhole
principle, signatures within ``MAX_DISTANCE`` differing symbols have a chunk
with at most one differing symbol, so an index over every chunk with each of
its symbols left out in turn meets all such pairs. The links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetstar.llm.key_filter import split_by_keys, without_keys
from sheetstar.llm.words import WordHashes, shingles
from sheetstar.operators.graph import connected_components
from sheetstar.session import checkpoint_root
from sheetstar.sources.scratch import written

SIMILARITY = 0.75
CHUNKS = 16
CHUNK_SYMBOLS = 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Up to this distance some chunk has at most one differing symbol. Texts at SIMILARITY
#: differ in 16 symbols on average, with a deviation of 3.5, so 31 leaves out about one pair in 200,000.
MAX_DISTANCE = 2 * CHUNKS - 1

#: Signatures go on with shorter symbols that are not indexed. They tell apart pairs that
#: share a long passage but too little else, before their full texts are fetched.
SKETCH_SYMBOLS = 256
#: Texts at SIMILARITY differ in 64 of them on average, with a deviation of 6.9.
MAX_SKETCH_DISTANCE = 95

_FACTORS = np.random.default_rng(5).integers(0, 2**32, SYMBOLS + SKETCH_SYMBOLS, dtype=np.uint32) | np.uint32(1)
_BYTES = 2 * SYMBOLS + SKETCH_SYMBOLS
_BLOCK = 2_048
_BUCKET_BLOCK = 256
#: Bytes of full shingle sets that are compared with as many others at a time, and shingles in one step of that.
_BLOCK_BYTES = 4 << 20
_SHINGLE_BLOCK = 1 << 13


def signature(found: np.ndarray) -> bytes:
    """SYMBOLS 16-bit symbols, then SKETCH_SYMBOLS 8-bit ones, each cut from the minimum of one permutation."""
    base = (found >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(base), _BLOCK):
        np.minimum(lowest, (_FACTORS[:, None] * base[None, at : at + _BLOCK]).min(axis=1), out=lowest)
    symbols = (lowest * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return symbols[:SYMBOLS].astype("<u2").tobytes() + symbols[SYMBOLS:].astype(np.uint8).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch.column(1):
            found = np.unique(shingles(hashes.of(text.as_py())))
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(signature(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "digest", "signature"],
        )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each signature: every chunk, with each of its symbols left out in turn."""
    chunk = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS)
    for batch in batches:
        symbols = _symbols(batch.column(2)).astype(np.uint64).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
        for out in range(CHUNK_SYMBOLS):
            key = np.zeros(symbols.shape[:2], dtype=np.uint64)
            for k in range(CHUNK_SYMBOLS):
                if k != out:
                    key = (key << np.uint64(16)) | symbols[:, :, k]
            key = (key << np.uint64(16)) | (chunk + np.uint64(out))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.ravel().view(np.int64)),
                    pa.array(np.repeat(batch.column(0).to_numpy(), CHUNKS)),
                    pa.array(np.repeat(batch.column(1).to_numpy(), CHUNKS)),
                ],
                ["key", "node", "n"],
            )


def _symbols(signatures: pa.Array) -> np.ndarray:
    return _parts(signatures)[0]


def _parts(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The indexed symbols and the sketch of each signature, one row each."""
    rows = np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint8).reshape(-1, _BYTES)
    return np.ascontiguousarray(rows[:, : 2 * SYMBOLS]).view("<u2"), rows[:, 2 * SYMBOLS :]


def _within_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apart = (_parts(batch.column(2))[1] != _parts(batch.column(3))[1]).sum(axis=1)
        yield batch.select([0, 1]).filter(pa.array(apart <= MAX_SKETCH_DISTANCE))


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of two blocks of one bucket that seem close to a member of another
    component, each next to the first of its close group.

    A pair meets in many buckets; only the first of them reports it.
    """
    for batch in batches:
        found = []
        for key, left, right in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            a, b = left.values, right.values
            x, y = a.field("component").to_numpy(), b.field("component").to_numpy()
            m, n = a.field("n").to_numpy(), b.field("n").to_numpy()
            open_pairs = (x[:, None] != y) & (np.minimum(m[:, None], n) >= SIMILARITY * np.maximum(m[:, None], n))
            i, j = np.nonzero(open_pairs)
            (indexed, sketch), (others, other_sketch) = _parts(a.field("signature")), _parts(b.field("signature"))
            differ = (indexed[i] != others[j]).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
            chunk = (differ.sum(axis=2) <= 1).argmax(axis=1)
            left_out = differ[np.arange(len(i)), chunk].argmax(axis=1)
            first = np.flatnonzero(chunk * CHUNK_SYMBOLS + left_out == key % (1 << 16))
            i, j = i[first], j[first]
            near = (sketch[i] != other_sketch[j]).sum(axis=1) <= MAX_SKETCH_DISTANCE
            found.append(_stars(a.field("node").to_numpy()[i[near]], b.field("node").to_numpy()[j[near]]))
        if found:
            ends = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["src", "dst"])


def _stars(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edges that connect what the pairs (a, b) connect, one per node: each node with the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    lowest, before = np.arange(len(nodes)), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, i, before[j])
        np.minimum.at(lowest, j, before[i])
    return np.stack([nodes[lowest], nodes])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [np.unique(shingles(hashes.of(text.as_py()))).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for one, other in zip(batch.column(2), batch.column(3), strict=True):
            a, b = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (one, other))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            links.append(shared >= SIMILARITY * (len(a) + len(b) - shared))
        yield batch.select([0, 1]).filter(pa.array(links, pa.bool_()))


def _incidence(sets: list[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``sets`` hold which of the ``known`` shingles (sorted), in the order of ``known``."""
    owner, found = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    at = np.searchsorted(known, found)
    held = known[np.minimum(at, len(known) - 1)] == found
    order = np.argsort(at[held], kind="stable")
    return owner[held][order], at[held][order]


def _shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each set of ``b``."""
    shared = np.zeros((len(a), len(b)))
    known = np.intersect1d(np.concatenate(a), np.concatenate(b))
    if len(known):
        sides = [(len(sets), *_incidence(sets, known)) for sets in (a, b)]
        for start in range(0, len(known), _SHINGLE_BLOCK):
            held = []
            for size, owner, at in sides:
                part = slice(*np.searchsorted(at, [start, start + _SHINGLE_BLOCK]))
                held.append(np.zeros((size, _SHINGLE_BLOCK), dtype=np.float32))
                held[-1][owner[part], at[part] - start] = 1
            shared += held[0] @ held[1].T
    return shared


def _links_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Between two blocks of documents, one link for each two components that have any."""
    for batch in batches:
        for blocks in batch.column(0):
            sides = [blocks.values[k].values for k in (0, len(blocks.values) - 1)]
            a, b = ([np.frombuffer(x, dtype=np.uint64) for x in side.field("shingles").to_pylist()] for side in sides)
            x, y = (side.field("component").to_numpy() for side in sides)
            shared = _shared(a, b)
            total = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b]) - shared
            i, j = np.nonzero((x[:, None] != y) & (shared >= SIMILARITY * total))
            one = np.unique(np.sort(np.stack([x[i], y[j]]), axis=0), axis=1, return_index=True)[1]
            ends = [pa.array(side.field("node").to_numpy()[k[one]]) for side, k in zip(sides, (i, j), strict=True)]
            yield pa.RecordBatch.from_arrays(ends, ["src", "dst"])


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("src", "dst")).alias("node"))


def _sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the documents in ``wanted`` (``doc_id``)."""
    texts = split_by_keys(documents, wanted)[0].join(wanted, "doc_id", "left_semi")
    return texts.mapInArrow(_shingle_sets, "node long, shingles binary")


def _confirmed(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets overlap enough, as ``src`` and ``dst``."""
    pairs = written(pairs, "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = written(wanted, "candidate-documents")
    sets = _sets_of(documents, wanted).checkpoint()
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    return both.select("a", "b", "of_a", "of_b").mapInArrow(_linked, "src long, dst long").distinct()


def _neighbours(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each member of a bucket with the member before it and with the first: links that join large groups at once."""
    order = Window.partitionBy("key").orderBy("n", "node")
    before = F.struct(F.lag("node").over(order).alias("node"), F.lag("n").over(order).alias("n"))
    first = F.struct(F.first("node").over(order).alias("node"), F.first("n").over(order).alias("n"))
    others = buckets.select("node", "n", F.array(before, first).alias("others"))
    others = others.select("node", "n", F.explode("others").alias("other"))
    similar = others.filter(F.col("other.n") >= SIMILARITY * F.col("n"))
    pairs = similar.select(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")
    ).filter("a < b")
    signed = [nodes.select(F.col("node").alias(x), F.col("signature").alias(f"of_{x}")) for x in "ab"]
    signed = pairs.distinct().join(signed[0], "a").join(signed[1], "b").select("a", "b", "of_a", "of_b")
    return signed.mapInArrow(_within_distance, "a long, b long").distinct()


def _close_groups(buckets: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Groups (``node``, ``component``) that hold all other pairs which could still join two components.

    Buckets whose members are all connected already are done. The others are
    cut into blocks by set size; only blocks that hold different components
    and sets of similar size are compared, inside the task, without a row per pair.
    """
    placed = buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    placed = placed.join(several.filter("lo < hi").select("key"), "key").join(nodes.select("node", "signature"), "node")
    blocks = placed.groupBy("key", "block").agg(
        F.collect_list(F.struct("node", "component", "n", "signature")).alias("members"),
        F.min("component").alias("lo"),
        F.max("component").alias("hi"),
        F.min("n").alias("least"),
        F.max("n").alias("most"),
    )
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.block") <= F.col("b.block"))
        & (F.least("a.lo", "b.lo") < F.greatest("a.hi", "b.hi"))
        & (F.col("a.most") >= SIMILARITY * F.col("b.least")),
    )
    pairs = pairs.select("a.key", "a.members", F.col("b.members").alias("others"))
    close = pairs.mapInArrow(_across, "src long, dst long")
    # A document is close to others in many buckets. Linking all of these with the smallest makes most edges equal.
    near = close.groupBy("dst").agg(F.min("src").alias("lowest"), F.collect_set("src").alias("others"))
    edges = near.select(F.col("lowest").alias("src"), F.explode(F.array_append("others", F.col("dst"))).alias("dst"))
    edges = written(edges.distinct(), "close-documents")
    return connected_components(_ends(edges), edges)


def _links_within(documents: DataFrame, groups: DataFrame, components: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that join all linked components inside each of the ``groups``.

    The full sets of a group are cut into blocks, and every two blocks are
    compared inside a task. There is one row for two blocks and none for two
    documents, and large groups are spread over many tasks.
    """
    wanted = written(groups.select(F.col("node").alias("doc_id")), "candidate-documents")
    sets = _sets_of(documents, wanted).join(groups.withColumnRenamed("component", "group"), "node")
    sets = written(sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "sets")
    needed = F.greatest(F.count("*") / _BUCKET_BLOCK, F.sum(F.length("shingles")) / _BLOCK_BYTES)
    # Groups that need several blocks are large, so there are few of them.
    large = F.broadcast(sets.groupBy("group").agg(F.ceil(needed).alias("blocks")).filter("blocks > 1"))
    placed = sets.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    blocks = placed.groupBy("group", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("node", "component", "shingles")).alias("members")
    )
    each = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = each.groupBy("group", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    return pairs.agg(F.collect_list("members").alias("sides")).select("sides").mapInArrow(_links_across, "src long, dst long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``SIMILARITY`` or more.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` reachable over links, itself
    included) and ``kept`` (whether it is that smallest one).

    A null or empty text has no shingles and is linked with nothing. Rows that
    repeat a ``doc_id`` count as one document, linked if any of its texts is.
    A row without ``doc_id`` has no component and is kept.

    Equal sets are reduced to one node first. Inside an index bucket every
    node is first compared with two others only; after these links are
    confirmed, pairs are compared only where they could still join different
    components, so a group of thousands of copies costs as much as its size.
    These last comparisons use the full sets, block by block, so documents that
    share much but too little for a link make no row per pair.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = documents.mapInArrow(
        _describe, "doc_id long, n_shingles long, digest binary, signature binary"
    ).checkpoint()
    classes = described.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    classes = classes.checkpoint()
    nodes = classes.join(
        described.select("digest", F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "signature"),
        ["digest", "node"],
    ).select("node", "n", "signature")
    nodes = nodes.checkpoint()

    order = Window.partitionBy("key").orderBy("n", "node")
    buckets = (
        nodes.mapInArrow(_index, "key long, node long, n long")
        .withColumn("block", F.floor((F.row_number().over(order) - 1) / _BUCKET_BLOCK))
        .withColumn("size", F.count("*").over(Window.partitionBy("key")))
        .filter("size > 1")
        .drop("size")
        .checkpoint()
    )
    same_id = described.filter("doc_id IS NOT NULL").join(classes, "digest").select(
        F.col("doc_id").alias("src"), F.col("node").alias("dst")
    )
    links = written(_confirmed(documents, _neighbours(buckets, nodes)), "links")
    components = connected_components(_ends(links), links)
    links = links.unionByName(_links_within(documents, _close_groups(buckets, nodes, components), components))
    links = written(links.unionByName(same_id.filter("src <> dst").distinct()), "links")
    components = connected_components(_ends(links), links)
    return described.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, all columns kept.

    Null and empty texts are in no group and stay, as do rows without ``doc_id``
    and all rows that repeat an id that is kept.
    """
    dropped = near_duplicates(documents).filter(~F.col("kept")).select("doc_id").distinct()
    return without_keys(documents, written(dropped, "near-duplicates"))
