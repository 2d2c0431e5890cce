"""Bronze layer: landed sheets and workbooks as flat, source-named tables.

Each function takes the landed table(s) as DataFrames and returns the bronze
table; nothing here reads or writes storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.functions.dates import parse_date_text
from sheetstar.functions.money import money_from_number, parse_money
from sheetstar.functions.text import parse_int
from sheetstar.operators.sheets import FILE, LINE, fill_monthly_dates, split_blocks

FORECAST_NAME = "Estimativa"
PROCESSOR_MARK = "Pagseguro"
CASH_UNIT = "Alucar"
INSTALMENT_UNIT = "Consigcar"
BLOCK_END = "TOTAL"

# Bronze table names, as the dashboard reads them.
CASH_SALES_TABLE = "b_vendas_clientes_alucar"
CASH_FORECAST_TABLE = "b_vendas_clientes_alucar_estimativa"
PROCESSOR_REVENUE_TABLE = "b_receita_pagseguro_consigcar"
PROCESSOR_FORECAST_TABLE = "b_receita_consigcar_estimativa"
CASH_EXPENSES_TABLE = "b_despesas_alucar"
INSTALMENT_EXPENSES_TABLE = "b_despesas_consigcar"
TARGETS_TABLE = "b_metas_plr"
INSTALMENT_SALES_TABLE = "b_vendas_clientes_consigcar"
BUDGET_TABLE = "b_dre_estimado"


def _data_lines(revenue_cells: DataFrame) -> DataFrame:
    return revenue_cells.filter(F.col(LINE) >= 1)


def cash_lines(revenue_cells: DataFrame, include_forecast: bool) -> DataFrame:
    """Sale lines of the revenue sheets: lines with a date and a month.

    Without ``include_forecast`` the lines whose name is exactly
    ``Estimativa`` are left out (a null name is kept).
    """
    lines = _data_lines(revenue_cells).filter(F.col("c1").isNotNull() & F.col("c2").isNotNull())
    if not include_forecast:
        lines = lines.filter(~F.col("c0").eqNullSafe(FORECAST_NAME))
    return lines.select(
        FILE,
        LINE,
        F.col("c0").alias("nome"),
        parse_date_text("c1").alias("data"),
        parse_int("c2").alias("mes"),
        parse_int("c3").alias("ano"),
        F.col("c4").alias("valor_receita"),
    )


def cash_sales(revenue_cells: DataFrame) -> DataFrame:
    """Cash unit sales, without forecast lines."""
    return cash_lines(revenue_cells, include_forecast=False)


def cash_forecast(revenue_cells: DataFrame) -> DataFrame:
    """Cash unit sales together with the monthly forecast lines."""
    return cash_lines(revenue_cells, include_forecast=True)


def processor_revenue(revenue_cells: DataFrame) -> DataFrame:
    """Processor billing amounts on dated lines (date, month and amount set)."""
    lines = _data_lines(revenue_cells).filter(
        F.col("c1").isNotNull() & F.col("c2").isNotNull() & F.col("c7").isNotNull()
    )
    return lines.select(FILE, LINE, parse_date_text("c1").alias("data"), F.col("c7").alias("valor"))


def processor_forecast(revenue_cells: DataFrame) -> DataFrame:
    """Every processor billing line, dated or not, with blank dates repaired
    month by month within each file."""
    lines = _data_lines(revenue_cells).filter(F.col("c6") == PROCESSOR_MARK)
    dated = lines.select(FILE, LINE, parse_date_text("c1").alias("data"), F.col("c7").alias("valor"))
    return fill_monthly_dates(dated, "data", by=(FILE,), order=LINE)


def expenses(expense_cells: DataFrame) -> DataFrame:
    """Both stacked item-by-month blocks of every expense sheet as long rows.

    Line 1 holds the month labels. Block 1 (cash unit) runs from line 2 to the
    first ``TOTAL`` line t; block 2 (instalment unit) from t+4 to the line
    before the file's last. One row per item line and month column, blank
    cells included. Files without a ``TOTAL`` line give no rows.
    """
    months = range(1, 13)
    header = F.col(LINE) == 1
    labelled = expense_cells.select(
        FILE,
        LINE,
        "c0",
        *[F.col(f"c{k}") for k in months],
        *[F.max(F.when(header, F.col(f"c{k}"))).over(Window.partitionBy(FILE)).alias(f"h{k}") for k in months],
    )
    blocks = split_blocks(labelled, col="c0", marker=BLOCK_END, first_line=2, gap=4)
    cells = F.array(
        *[F.struct(F.lit(k).alias("coluna"), F.col(f"h{k}").alias("mes"), F.col(f"c{k}").alias("valor")) for k in months]
    )
    long = blocks.select(FILE, LINE, "bloco", F.col("c0").alias("despesa"), F.inline(cells))
    return long.select(
        FILE,
        LINE,
        "coluna",
        F.when(F.col("bloco") == 1, F.lit(CASH_UNIT)).otherwise(F.lit(INSTALMENT_UNIT)).alias("unidade"),
        "despesa",
        "mes",
        "valor",
    )


def files_without_block_end(expense_cells: DataFrame) -> DataFrame:
    """Expense sheet files that have no ``TOTAL`` line after the header."""
    hits = expense_cells.groupBy(FILE).agg(
        F.max((F.col(LINE) > 1) & F.coalesce(F.col("c0").contains(BLOCK_END), F.lit(False))).alias("__has")
    )
    return hits.filter(~F.col("__has")).select(FILE)


def _count_cell(c: str) -> Column:
    """Target cell: blank counts as 0, other text as its integer."""
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit(0).cast("bigint")).otherwise(parse_int(c))


def targets(target_cells: DataFrame) -> DataFrame:
    """Profit-sharing targets: one row per month line with two cumulative
    targets per unit. The header is line 2, the last line a footer; the year
    is written on the first data line only and copied to every row."""
    w = Window.partitionBy(FILE)
    lines = (
        target_cells.filter(F.col(LINE) >= 3)
        .select("*", F.max(LINE).over(w).alias("__last"), F.min(LINE).over(w).alias("__first"))
        .filter(F.col(LINE) < F.col("__last"))
    )
    year = F.max(F.when(F.col(LINE) == F.col("__first"), parse_int("c0"))).over(w)
    out = lines.select(
        FILE,
        LINE,
        year.alias("ano"),
        parse_int("c1").alias("mes"),
        _count_cell("c2").alias("meta_1_alucar"),
        _count_cell("c3").alias("meta_2_alucar"),
        _count_cell("c5").alias("meta_1_consigcar"),
        _count_cell("c6").alias("meta_2_consigcar"),
    )
    valid = F.col("mes").between(1, 12) & F.col("ano").isNotNull()
    return out.withColumn("data", F.when(valid, F.make_date("ano", "mes", F.lit(1))))


def unique_rows(instalment_rows: DataFrame) -> DataFrame:
    """Each (arquivo, linha) once. A workbook that landed twice repeats every
    row exactly, so a plain ``distinct`` is the same as keeping one row per
    key, and it runs as a hash aggregation (``dropDuplicates`` on a key keeps
    ``first`` of every other column, which forces a sort-based one).

    Only the rows of workbooks with a repeated line go through it. To find
    these workbooks, the two key columns are shuffled; all other rows stay
    where they are."""
    lines = instalment_rows.groupBy(F.col(FILE).alias("__file"), LINE).count()
    repeated = F.broadcast(lines.filter("count > 1").select("__file").distinct())
    is_repeated = F.col(FILE).eqNullSafe(F.col("__file"))
    once = instalment_rows.join(repeated, is_repeated, "left_anti")
    return once.unionByName(instalment_rows.join(repeated, is_repeated, "left_semi").distinct())


def instalment_sales(instalment_rows: DataFrame) -> DataFrame:
    """Instalment sales workbook rows, each (file, row) once, typed."""
    return typed_sales(unique_rows(instalment_rows))


def typed_sales(rows: DataFrame) -> DataFrame:
    """Sales rows with the payment date and instalment amount typed. A date cell
    wins over date text; a numeric amount (rounded to cents) wins over amount
    text. The comment is carried along only if ``rows`` has it."""
    amount = F.when(F.col("valor_parcela_num").isNotNull(), money_from_number("valor_parcela_num")).otherwise(
        parse_money("valor_parcela_texto")
    )
    return rows.select(
        FILE,
        LINE,
        F.coalesce(F.col("data_do_pagamento"), parse_date_text("data_do_pagamento_texto")).alias("data_do_pagamento"),
        "tipo_produto",
        "nome",
        "whatsapp",
        F.col("quantidade_de_vezes").cast("bigint").alias("quantidade_de_vezes"),
        amount.alias("valor_parcela"),
        "vendedor",
        *[F.col(c).cast("string").alias(c) for c in rows.columns if c == "comentarios"],
    )


def budget(budget_rows: DataFrame) -> DataFrame:
    """Estimated income statement as it is; the group code stays text."""
    return budget_rows.select(
        F.col("cod_grupo").cast("string").alias("cod_grupo"),
        "grupo",
        "conta",
        "competencia",
        F.col("valor_orcado").cast("double").alias("valor_orcado"),
        "observacao",
    )
