"""Gap-free surrogate keys without a single-partition window.

A plain ``row_number()`` over a window with no partition moves every row into
one task. Here the rows are range-partitioned on the sort keys (so one hot
value of the first key is still split by the later keys), numbered inside
each partition, and shifted by the sizes of the earlier partitions, which are
one small row per partition.

Range bounds come from a sample, and two executions of the same exchange may
sample differently. The partitioned rows are therefore written to the shared
folder, with their partition and place, before they are counted and numbered,
so both passes see the same partitions, also after a lost executor. As sorted
columns they take a fraction of the space that a checkpoint of the rows takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.sources.scratch import written

_PID = "__range_part"
_MID = "__range_seq"
_OFF = "__range_offset"


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def dense_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: int = 0,
    id_type: str = "int",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering all rows ``start, start+1, …`` in ``order``.

    Plain column names sort ascending with nulls first; pass Column sort
    expressions for anything else. The order should be total (end with
    columns that make rows unique) so that ids do not depend on how the input
    is partitioned.
    """
    keys = [_sort_key(c) for c in order]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ranged = written(ranged, "ranged-rows")
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the position inside the partition in the lower 33 bits.
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = ranged.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.col(_OFF) + position + F.lit(start)).cast(id_type)
    )
    return numbered.drop(_PID, _MID, _OFF)
