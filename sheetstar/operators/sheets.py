"""Reshaping of sheet cell grids.

A grid has one row per sheet line: the file ``arquivo``, the line number
``linha`` and text cells ``c0``, ``c1`` …. Position in the sheet carries
meaning (offset headers, stacked blocks, footers), so every operator here
works per file through windows partitioned by ``arquivo``. A sheet is small,
while the number of files grows with the number of branches, so the
partitioning spreads across files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE = "arquivo"
LINE = "linha"


def cell_columns(grid: DataFrame) -> list[str]:
    """The cell columns ``c0``, ``c1`` … of a grid, in position order."""
    cells = [c for c in grid.columns if re.fullmatch(r"c\d+", c)]
    return sorted(cells, key=lambda c: int(c[1:]))


def _file_window() -> Window:
    return Window.partitionBy(FILE)


def unpivot_cells(df: DataFrame, cells: Sequence[str], ids: Sequence[str], pos_col: str, value_col: str) -> DataFrame:
    """One row per input row and cell, blank cells kept: ``pos_col`` is the
    cell's position (``c3`` gives 3) and ``value_col`` its text."""
    pairs = F.array(*[F.struct(F.lit(int(c[1:])).alias(pos_col), F.col(c).alias(value_col)) for c in cells])
    return df.select(*ids, F.inline(pairs))


def header_cells(grid: DataFrame, header_line: int) -> DataFrame:
    """(arquivo, posicao, rotulo) for every cell of each file's header line."""
    return unpivot_cells(grid.filter(F.col(LINE) == header_line), cell_columns(grid), [FILE], "posicao", "rotulo")


def clean_header_names(headers: DataFrame, label: str = "rotulo", pos: str = "posicao") -> DataFrame:
    """Column names from header labels.

    Blank labels are dropped; each newline, space, tab and each of
    ``, ; { } ( ) =`` becomes ``_``; when a file repeats a resulting name, the
    second occurrence in position order gets ``.1``, the third ``.2``.
    """
    from sheetstar.functions.text import sanitize_name

    kept = headers.filter(F.col(label).isNotNull() & (F.trim(F.col(label)) != "")).withColumn(
        "__name", sanitize_name(label)
    )
    nth = F.row_number().over(Window.partitionBy(FILE, "__name").orderBy(pos)) - 1
    named = kept.withColumn(
        "nome_coluna", F.when(nth == 0, F.col("__name")).otherwise(F.concat(F.col("__name"), F.lit("."), nth))
    )
    return named.select(FILE, F.col(pos).cast("int").alias(pos), "nome_coluna")


def cells_by_header(grid: DataFrame, header_line: int) -> DataFrame:
    """Every cell below the header line with its column's name.

    Returns ``arquivo``, ``linha``, ``posicao``, ``nome_coluna`` (see
    ``clean_header_names``) and ``valor`` (null if empty). Columns without a
    header, and files without the header line, give no rows. The names of a file
    travel as one row, so cells are laid out only after the join.
    """
    names = clean_header_names(header_cells(grid, header_line)).groupBy(FILE)
    names = names.agg(F.collect_list(F.struct("posicao", "nome_coluna")).alias("__names"))
    lines = grid.filter(F.col(LINE) > header_line).select(FILE, LINE, F.array(*cell_columns(grid)).alias("__cells"))
    named = lines.join(names, FILE).select(FILE, LINE, "__cells", F.inline("__names"))
    return named.select(FILE, LINE, "posicao", "nome_coluna", F.nullif(F.get("__cells", "posicao"), F.lit("")).alias("valor"))


def align_columns(grid: DataFrame, header_line: int, labels: dict[int, str]) -> DataFrame:
    """Put columns that a branch moved back where they are expected.

    ``labels`` gives the header label expected at each position. A column whose
    label stands elsewhere in the file's header line is taken from there; one
    whose label is missing is taken as it stands.
    """
    columns = cell_columns(grid)
    cells = F.array(*columns)
    header = F.max(F.when(F.col(LINE) == header_line, F.transform(cells, lambda c: F.trim(c)))).over(_file_window())
    placed = grid.withColumn("__header", header)

    def moved(k: int, label: str) -> Column:
        at = F.coalesce(F.array_position("__header", F.lit(label)), F.lit(0))
        return F.when(at > 0, F.get(cells, (at - 1).cast("int"))).otherwise(F.col(f"c{k}"))

    aligned = {f"c{k}": moved(k, label).alias(f"c{k}") for k, label in labels.items()}
    return placed.select(*[aligned.get(name, name) for name in grid.columns])


def first_marker_line(col: str, marker: str, after: int) -> Column:
    """Smallest line number greater than ``after`` whose ``col`` contains
    ``marker`` (case-sensitive), per file; null when there is none."""
    hit = (F.col(LINE) > after) & F.col(col).contains(marker)
    return F.min(F.when(hit, F.col(LINE))).over(_file_window())


def last_line() -> Column:
    """Largest line number of the row's file."""
    return F.max(LINE).over(_file_window())


def split_blocks(
    grid: DataFrame, col: str = "c0", marker: str = "TOTAL", first_line: int = 2, gap: int = 4, block_col: str = "bloco"
) -> DataFrame:
    """Label the two stacked blocks of a sheet.

    Let t be the first line after the header whose ``col`` contains ``marker``.
    Block 1 is lines ``first_line`` … t-1; block 2 starts at t+``gap`` and
    ends before the file's last line (a footer). Other lines, and every line
    of a file without a marker, are dropped.
    """
    t = first_marker_line(col, marker, first_line - 1)
    line = F.col(LINE)
    block = (
        F.when(t.isNull(), F.lit(None))
        .when((line >= first_line) & (line < t), F.lit(1))
        .when((line >= t + gap) & (line < last_line()), F.lit(2))
    )
    return grid.withColumn(block_col, block).filter(F.col(block_col).isNotNull())


def fill_monthly_dates(df: DataFrame, date_col: str, by: Sequence[str] = (FILE,), order: str = LINE) -> DataFrame:
    """Repair blank dates of a monthly series, one series per ``by`` group.

    Rows are numbered 0, 1, 2 … in ``order``. A blank date on row 1 copies
    row 0's date; from row 2 on it is the previous row's repaired date plus
    one month, clamped to the month's end, so clamping sticks (31 Jan, 28 Feb,
    28 Mar). Blanks before the first date stay null.

    Without a loop: for a blank row, let a be the last dated row before it and
    k its distance from a, less one when a is row 0 (row 1 copies). The
    repaired month is that of a's date plus k months, and its day is the
    smallest of a's day and the month lengths met along the way, which a
    running minimum over the gap gives.
    """
    w = Window.partitionBy(*by).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = F.col(date_col)
    step = F.col("__pos") - F.col("__apos") - F.when(F.col("__apos") == 0, 1).otherwise(0)
    month_start = F.add_months(F.trunc(F.col("__adate"), "month"), step.cast("int"))
    days_in_month = F.dayofmonth(F.last_day(month_start))
    limit = F.when(d.isNotNull() | (step <= 0), F.dayofmonth(F.col("__adate"))).otherwise(days_in_month)
    gap_window = Window.partitionBy(*by, "__apos").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = (
        df.withColumn("__pos", F.row_number().over(w) - 1)
        .withColumn("__apos", F.last(F.when(d.isNotNull(), F.col("__pos")), ignorenulls=True).over(running))
        .withColumn("__adate", F.last(d, ignorenulls=True).over(running))
        .withColumn("__month", month_start)
        .withColumn("__day", F.min(limit).over(gap_window))
        .withColumn(
            date_col,
            F.when(d.isNotNull(), d).when(
                F.col("__adate").isNotNull(),
                F.make_date(F.year("__month"), F.month("__month"), F.col("__day")),
            ),
        )
    )
    return out.drop("__pos", "__apos", "__adate", "__month", "__day")
