"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every document is a leaf. The leaves of a source form a tree in which runs of
``FANOUT`` neighbours are hashed together, level by level, and the roots of the
sources form a tree of the same kind. A document's proof holds the neighbours
that are needed to work out the dataset's root from its leaf alone.

On each level the neighbours come from windows that look back and ahead by fixed
offsets. Windows cover blocks of whole runs, so a large source spreads over many
tasks, and full proofs pass through no shuffle: only the first of ``FANOUT``
neighbours carries what they share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetstar.operators.keys import dense_ids
from sheetstar.sources.scratch import written

FANOUT = 16
#: Nodes in a window: whole runs, so that no run crosses two of them.
BLOCK = 64 * FANOUT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf() -> Column:
    """Hash of a document's ``FIELDS``: each is ``-`` if null, else its length in bytes, a colon and its value."""
    texts = [F.col(name).cast("string") for name in FIELDS]
    return _hash(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def _neighbours() -> tuple[Column, Column]:
    """The digests before and after a node in its run, joined, in order."""
    block = Window.partitionBy("tree", F.expr(f"at DIV {BLOCK}")).orderBy("at")
    slot = F.col("at") % FANOUT
    run_length = F.least(F.lit(FANOUT), F.col("size") - F.col("at") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(block)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < run_length, F.lead("digest", k).over(block)) for k in range(1, FANOUT)]
    return F.concat_ws("", *before), F.concat_ws("", *after)


def _levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and all levels above them, until every tree has one node.

    Nodes have ``tree``, ``at`` (from 0), ``digest`` and ``size`` (nodes of the
    tree on this level). ``largest`` is the largest size. A tree that has one
    node already is passed on as it is.
    """
    levels = [nodes]
    while largest > 1 or len(levels) == 1:
        below = levels[-1].withColumn("after", _neighbours()[1]).filter(F.col("at") % FANOUT == 0)
        above = below.select(
            "tree",
            F.expr(f"at DIV {FANOUT}").alias("at"),
            F.when(F.col("size") == 1, F.col("digest")).otherwise(_hash(F.col("digest"), F.col("after"))).alias("digest"),
            F.expr(f"(size + {FANOUT - 1}) DIV {FANOUT}").alias("size"),
        )
        levels.append(written(above, "tree-level"))
        largest = math.ceil(largest / FANOUT)
    return levels


def _with_proofs(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` with ``proof``: their neighbours on each level up to the root.

    ``parents`` has ``tree``, ``at``, ``proof`` and ``roots`` of the level above.
    """
    first_children = parents.select(
        "tree", (F.col("at") * FANOUT).alias("at"), F.struct("proof", "roots").alias("above")
    )
    so_far = Window.partitionBy("tree", F.expr(f"at DIV {BLOCK}")).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before, after = _neighbours()
    placed = nodes.join(first_children, ["tree", "at"], "left").select(
        *nodes.columns,
        F.last("above", ignorenulls=True).over(so_far).alias("above"),
        F.struct(before.alias("before"), after.alias("after")).alias("own"),
    )
    own = F.when(F.col("size") > 1, F.array("own")).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
    return placed.select(*nodes.columns, F.concat(own, "above.proof").alias("proof"), F.col("above.roots").alias("roots"))


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with proofs; ``tops`` has ``proof`` and ``roots`` of each ``tree`` as a whole."""
    proven = levels[-1].select("tree", "at", "digest").join(tops, "tree")
    proven = proven.select("tree", "at", "proof", F.concat(F.array("digest"), "roots").alias("roots"))
    for level in levels[-2:0:-1]:
        proven = written(_with_proofs(level, proven).select("tree", "at", "proof", "roots"), "proofs")
    return _with_proofs(levels[0], proven)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, digest, lambda below, level: _hash(level["before"], below, level["after"]))


def manifest(documents: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """The Merkle manifest of ``documents``, and what of a received copy agrees with it.

    Returns per row ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``
    (of the dataset) and ``proof_sha256`` (hash of its proof's digests in order).
    With ``received``, a copy of the dataset that may have been changed, there
    are also ``folded_root`` (the root worked out from the row received under
    the same ``doc_id`` and the proof) and ``verified`` (whether it is ``root``).
    A row that was not received has no ``folded_root`` and is not verified.

    Null values differ from empty ones. Leaves are ordered by ``doc_id`` within a
    source, nulls first, rows that repeat an id by their leaf. Where received
    rows repeat an id, the one with the smallest leaf counts. A table without
    rows has an empty manifest.
    """
    leaves = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf().alias("digest"))
    if received is not None:
        copies = received.select(F.col("doc_id").cast("long").alias("doc_id"), leaf().alias("copy"))
        leaves = leaves.join(copies.groupBy("doc_id").agg(F.min("copy").alias("copy")), "doc_id", "left")
    else:
        leaves = leaves.withColumn("copy", F.lit(None).cast("string"))
    ordered = dense_ids(leaves, ["source", "doc_id", "digest"], "place", id_type="long")

    sources = ordered.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = written(dense_ids(sources, ["source"], "tree", id_type="long"), "sources")
    n_sources, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    same_source = ordered["source"].eqNullSafe(sources["source"])
    nodes = ordered.join(sources, same_source).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "digest", "size", "doc_id", "copy"
    )
    levels = _levels(written(nodes, "leaves"), largest)

    roots = levels[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest", F.lit(n_sources).cast("long").alias("size")
    )
    top = F.array().cast("array<struct<before:string,after:string>>").alias("proof"), F.array().cast("array<string>").alias("roots")
    by_source = _proven(_levels(written(roots, "subroots"), n_sources), documents.sparkSession.range(1).select(F.col("id").alias("tree"), *top))
    by_source = written(by_source.select(F.col("at").alias("tree"), "proof", "roots"), "source-proofs")

    found = _proven(levels, by_source)
    joined = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    result = found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.get("roots", F.lit(0)).alias("subroot"),
        F.get("roots", F.lit(1)).alias("root"),
        F.sha2(joined, 256).alias("proof_sha256"),
        *([folded(F.col("copy"), F.col("proof")).alias("folded_root")] if received is not None else []),
    )
    if received is None:
        return result
    return result.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
