"""Joins and unions shared by the layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, take: Sequence[str]) -> DataFrame:
    """Left equi-join that adds ``take`` columns of ``dim`` to ``fact``.

    Unmatched facts stay with nulls; a null key never matches. The join
    strategy is left to Spark: adaptive execution broadcasts a small
    dimension at run time and splits skewed keys of a large one.
    """
    d = dim.select(F.col(dim_key).alias("__k"), *take)
    return fact.join(d, fact[fact_key] == d["__k"], "left").drop("__k")


def densify(spine: DataFrame, key: str, *series: DataFrame) -> DataFrame:
    """Left-join per-period series to a spine, so that empty periods appear.

    The spine and the series hold one row per period (months or years), so
    they are bounded by the calendar, not by the data.
    """
    out = spine
    for s in series:
        out = out.join(F.broadcast(s), key, "left")
    return out


def merge_periods(a: DataFrame, b: DataFrame, key: str, suffixes: tuple[str, str] = ("_a", "_b")) -> DataFrame:
    """Full outer join of two per-period series, measures suffixed, key coalesced."""
    ra = a.select(F.col(key).alias("__ka"), *[F.col(c).alias(c + suffixes[0]) for c in a.columns if c != key])
    rb = b.select(F.col(key).alias("__kb"), *[F.col(c).alias(c + suffixes[1]) for c in b.columns if c != key])
    joined = ra.join(rb, ra["__ka"] == rb["__kb"], "full")
    return joined.select(F.coalesce("__ka", "__kb").alias(key), *[c for c in joined.columns if c not in ("__ka", "__kb")])


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing on one side is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
