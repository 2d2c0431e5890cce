"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.sources.scratch import written


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` and is
    read as undirected. Labels are parent pointers. In each round a node hears
    the smallest grandparent among its neighbours, takes it, and passes it on
    to its own parent, so whole trees are hooked together at once; then every
    node jumps to its grandparent. Long chains therefore close in a number of
    rounds that grows with the logarithm of their length. The loop ends when
    no label changes. Each round is written to the shared folder, which cuts
    the lineage, survives lost executors and shows small tables as small.
    Returns ``node`` and ``component``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = written(both.filter(F.col("src") != F.col("dst")).distinct(), "links")
    labels = written(nodes.select("node", F.col("node").alias("label")).distinct(), "labels")
    while True:
        labels = written(_hook_and_jump(labels, links), "labels")
        if labels.filter("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def _hook_and_jump(labels: DataFrame, links: DataFrame) -> DataFrame:
    parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
    tree = labels.select("node", "label").join(parents, "label")
    heard = (
        links.join(tree.select(F.col("node").alias("dst"), "grand"), "dst")
        .groupBy(F.col("src").alias("node"))
        .agg(F.min("grand").alias("offer"))
    )
    heard = tree.join(heard, "node", "left")
    passed_on = (
        heard.filter("offer < label").groupBy(F.col("label").alias("node")).agg(F.min("offer").alias("hook"))
    )
    lowest = F.least("label", "grand", "offer", "hook")
    return heard.join(passed_on, "node", "left").select(
        "node", lowest.alias("label"), (lowest < F.col("label")).alias("changed")
    )
