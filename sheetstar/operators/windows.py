"""Window operators over ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null for a null or zero divisor."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def decumulate(
    df: DataFrame, cols: Sequence[str], by: Sequence[Column | str], order: str, suffix_from: str, suffix_to: str
) -> DataFrame:
    """Turn running (year-to-date) values into per-step values.

    For each ``c`` in ``cols`` (named ``…{suffix_from}``) add ``…{suffix_to}``
    = c minus the previous row's c within ``by`` in ``order``; the first row of
    each group and rows with a null ``order`` keep their value.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first())
    out = df
    for c in cols:
        target = c[: -len(suffix_from)] + suffix_to
        prev = F.lag(c, 1).over(w)
        out = out.withColumn(
            target,
            F.when(F.col(order).isNull() | prev.isNull(), F.col(c)).otherwise(F.col(c) - prev),
        )
    return out


def year_to_date(value: str, year: Column, order: str) -> Column:
    """Running sum of ``value`` that restarts each year."""
    w = Window.partitionBy(year).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def previous(col: str, order: str) -> Column:
    """Value of ``col`` on the previous row of a whole (small) series.

    Only for series with one row per period, such as months or years.
    """
    return F.lag(col, 1).over(Window.orderBy(order))


def growth_ratio(col: str, order: str, first: float = 0.0) -> Column:
    """(v - prev) / prev; ``first`` on the first row, null for a zero base."""
    prev = previous(col, order)
    is_first = F.row_number().over(Window.orderBy(order)) == 1
    return F.when(is_first, F.lit(first)).otherwise(ratio(F.col(col) - prev, prev))


def growth_rounded(col: str, order: str, digits: int = 6) -> Column:
    """round(v / prev - 1, digits); null without a previous value or for a zero base."""
    return F.round(ratio(F.col(col), previous(col, order)) - 1.0, digits)


def growth_percent(col: str, order: str) -> Column:
    """v / prev * 100 - 100; null on the first row and for a zero base."""
    return ratio(F.col(col), previous(col, order)) * 100.0 - 100.0


def rank_within(partition: Sequence[str], measure: str) -> Column:
    """Dense rank per partition by ``measure``, largest first, nulls last."""
    return F.dense_rank().over(Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last()))
