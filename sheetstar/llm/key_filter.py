"""Set aside wide rows that a small table of keys cannot match, so that they need no shuffle.

The keys become a bit table of fixed size that every task can hold. A row whose
bit is not set has no match. The others may have one and go on to an exact
join. More keys only let more rows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.sources.scratch import written

#: Entries of 64 bits each: the table has 8 million bits and takes a few MB.
ENTRIES = 1 << 17


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may match one of ``keys``, and those that do not.

    All columns of ``keys`` are compared with the columns of the same names.
    Every row is in exactly one of the results, with all its columns, also if
    its keys are null.
    """
    hashed = f"xxhash64({', '.join(f'CAST(`{name}` AS {kind})' for name, kind in keys.dtypes)})"
    entry, bit = f"pmod({hashed}, {ENTRIES})", f"CAST(pmod(shiftright({hashed}, 17), 64) AS INT)"
    bits = keys.groupBy(F.expr(entry).alias("__entry")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("__bits"))
    bits = F.broadcast(written(bits, "key-bits"))
    is_set = F.expr(f"{entry} = __entry AND getbit(__bits, {bit}) = 1")
    return rows.join(bits, is_set, "left_semi"), rows.join(bits, is_set, "left_anti")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` that match none of ``keys``; rows with a null key stay."""
    maybe, others = split_by_keys(rows, keys)
    return maybe.join(keys, keys.columns, "left_anti").select(rows.columns).unionByName(others)
