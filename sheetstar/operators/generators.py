"""Row generators: calendars and instalment expansion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.functions.dates import month_key


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, col: str = "data") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(col)
    )


def month_spine(calendar: DataFrame, key: str = "id_data") -> DataFrame:
    """One ``yyyyMM01`` key per month of a calendar."""
    return calendar.select(month_key(key).alias(key)).distinct()


def instalment_offsets(count: Column) -> Column:
    """Array 0 … n-1 for n >= 1; null (no rows once exploded) for n null or < 1.

    ``sequence(0, n - 1)`` alone would count down for n = 0 or below.
    """
    return F.when(count >= 1, F.sequence(F.lit(0).cast("bigint"), count.cast("bigint") - 1))


def expand_instalments(df: DataFrame, first_date: Column, count: Column, keep: list[str]) -> DataFrame:
    """One row per instalment: ``i`` from 0 and its due date, the first date
    plus i months with the day clamped to the month's end, each counted from
    the first date (31 Jan, 28 Feb, 31 Mar)."""
    # In one step with the explosion, the first date would be worked out again for every instalment.
    dated = df.select(*keep, first_date.alias("__first"), instalment_offsets(count).alias("__offsets"))
    exploded = dated.select(*keep, "__first", F.explode("__offsets").alias("parcela"))
    return exploded.withColumn("vencimento", F.add_months("__first", F.col("parcela").cast("int"))).drop("__first")
