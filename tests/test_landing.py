"""Raw sheet exports: the record splitter, moved columns and the incremental months."""

import csv
import io
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetstar.operators.sheets import align_columns
from sheetstar.plans import bronze, landing
from sheetstar.plans.layers import Layers
from sheetstar.sources.sheets import sheet_grid, split_records, unreadable_files
from sheetstar.sources.sinks import Lake
from sheetstar.sources.tables import Sources

FILES = "arquivo string, tipo string, conteudo binary"


def _grid(spark, content, cells=3):
    files = spark.createDataFrame([("a.csv", "receita", content)], FILES)
    return [tuple(row)[2:] for row in sheet_grid(files, cells).orderBy("linha").collect()]


@pytest.mark.parametrize(
    ("content", "want"),
    [
        (b"\xef\xbb\xbfx,y\n1,2", [(0, "x", "y", None), (1, "1", "2", None)]),
        (b"x\r\n\r\n,,\r\ny\r\n", [(0, "x", None, None), (1, None, None, None), (2, None, None, None), (3, "y", None, None)]),
        (b'"a\r\nb, ""c""", d ,""\n', [(0, 'a\r\nb, "c"', " d ", None)]),
        (b'"""q""",""""\n\n', [(0, '"q"', '"', None), (1, None, None, None)]),
        (b"1,2,3,4,5", [(0, "1", "2", "3")]),
        (b"caf\xe9,1\n", []),
        (b"", []),
        (None, []),
        (b"\xef\xbb\xbf", []),
    ],
)
def test_records_of_a_sheet(spark, content, want):
    assert _grid(spark, content) == want


def test_only_files_in_another_encoding_are_unreadable(spark):
    rows = [("a", "x", b"caf\xe9"), ("b", "x", "café".encode()), ("c", "x", b""), ("d", "x", None)]
    assert [tuple(r) for r in unreadable_files(spark.createDataFrame(rows, FILES)).collect()] == [("a", "x", 4)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(alphabet='ab ,"\n', max_size=6), min_size=1, max_size=4), max_size=6))
def test_splitter_reads_what_a_csv_writer_wrote(spark, records):
    written = io.StringIO()
    csv.writer(written, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(records)
    text = spark.createDataFrame([(written.getvalue(),)], "text string")
    (found,) = text.select(split_records(F.col("text"))).first()
    assert found == [[cell or None for cell in record] for record in records]


def test_moved_columns_give_the_same_sales(spark, sf001):
    grid = Sources(spark, sf001).revenue_cells
    swapped = grid.withColumns({"c1": F.col("c4"), "c4": F.col("c1")})
    aligned = align_columns(swapped, 0, landing.REVENUE_LABELS)
    want, got = bronze.cash_forecast(grid), bronze.cash_forecast(aligned)
    assert want.exceptAll(got).isEmpty() and got.count() == want.count() > 0
    assert bronze.cash_forecast(swapped).exceptAll(want).count() > 0


def _months(frame):
    return sorted(map(tuple, frame.collect()))


def _rebuilt(spark, source, taken):
    """The monthly result over all cells: those loaded, without files that were replaced, and those taken on."""
    S = Sources(spark, source)
    names = [r.arquivo for r in taken.select("arquivo").collect()]

    def cells(loaded, kind, count):
        new = sheet_grid(taken.filter(F.col("tipo") == kind).select("arquivo", "conteudo"), count)
        gone = [r.arquivo for r in new.select("arquivo").distinct().collect()]
        return loaded.filter(~F.col("arquivo").isin(gone)).unionByName(new)

    assert names
    S._cache |= {
        "revenue_sheet_cells": cells(S.revenue_cells, "receita", 8),
        "expense_sheet_cells": cells(S.expense_cells, "despesas", 13),
    }
    return _months(Layers(S).monthly_pnl_cash)


def test_months_follow_every_file(spark, source_small):
    S = Sources(spark, source_small)
    root = tempfile.mkdtemp(prefix="sheetstar-months-")
    landing.start_months(Lake(spark, root), S.revenue_cells, S.expense_cells)
    start = _months(Lake(spark, root).read(landing.INCREMENTAL, landing.MONTHLY_TABLE))
    assert start == _months(Layers(Sources(spark, source_small)).monthly_pnl_cash)

    landed = S.landed_csv_files.select("arquivo", "tipo", "conteudo").filter("tipo <> 'metas'").orderBy("arquivo").limit(6)
    known = S.revenue_cells.select("arquivo").orderBy("arquivo").first().arquivo
    # Made-up correction of a file that is loaded already: one sale, with two columns moved.
    corrected = 'Data,"Nome\n(Alucar)",Mes,Ano,Valor Receita\n05/03/2025,Ana,3,2025,"R$ 1.000,00"\n'.encode()
    rows = [tuple(r) for r in landed.collect()]
    taken = []
    for row in [*rows[:2], (known, "receita", b""), rows[0]]:
        taken.append(row)
        found = landing.take_on(Lake(spark, root), spark.createDataFrame([row], FILES))
        assert _months(found) == _rebuilt(spark, source_small, spark.createDataFrame(list(dict.fromkeys(taken)), FILES))

    before = dict((r[0], r[1]) for r in _months(found))
    sold = Layers(S).bronze_cash_sales.filter(F.col("arquivo") == known)
    assert sold.count() > 1
    found = landing.take_on(Lake(spark, root), spark.createDataFrame([*rows, (known, "receita", corrected)], FILES))
    again = landing.take_on(Lake(spark, root), spark.createDataFrame([(known, "receita", corrected), *rows[::-1]], FILES))
    assert _months(found) == _months(again)
    assert dict((r[0], r[1]) for r in _months(found)) != before
    shares = Lake(spark, root).read(landing.INCREMENTAL, landing.SHARES_TABLE).filter(F.col("arquivo") == known).collect()
    assert [[(m.id_data, str(m.valor)) for m in r.meses] for r in shares] == [[(20250301, "1000.00")]]
