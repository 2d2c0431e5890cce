"""Taking on raw sheet exports: into cell grids, and into the cash unit's monthly result.

The monthly result is kept up to date file by file. Every file's share of each
month is stored; a new or corrected file replaces its own share, and the months
are summed from the shares. The files that were loaded before are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.functions.dates import month_key
from sheetstar.functions.money import MONEY_TYPE
from sheetstar.operators.sheets import FILE, align_columns
from sheetstar.plans import bronze, gold, silver
from sheetstar.settings import DEFAULT, Settings
from sheetstar.sources.sheets import sheet_grid, unreadable_files
from sheetstar.sources.sinks import Lake
from sheetstar.sources.tables import EXPENSE_CELLS, REVENUE_CELLS, TARGET_CELLS

REVENUE, EXPENSES, TARGETS = "receita", "despesas", "metas"
#: Table, number of cells and header line of each kind of sheet.
LAYOUTS = {REVENUE: (REVENUE_CELLS, 8, 0), EXPENSES: (EXPENSE_CELLS, 13, 1), TARGETS: (TARGET_CELLS, 7, 2)}
#: Labels of the revenue sheet's columns, by position. Positions without a label are left as they are.
REVENUE_LABELS = {
    0: "Nome\n(Alucar)", 1: "Data", 2: "Mes", 3: "Ano", 4: "Valor Receita", 6: "Faturamento ConsigCar", 7: "Valor"
}

GRIDS, QUALITY, INCREMENTAL = "folhas", "qualidade", "incremental"
UNREADABLE_TABLE = "q_arquivos_ilegiveis"
SHARES_TABLE = "i_cotas_mensais_por_arquivo"
MONTHLY_TABLE = "i_financas_mensal_alucar"


def ingest_sheets(lake: Lake, files: DataFrame) -> DataFrame:
    """Write the records of landed CSV ``files`` (``arquivo``, ``tipo``, ``conteudo``) to one grid table per kind.

    A table of the lines of all kinds is written first, so each file is split once.
    Files that are not UTF-8 are listed in a quarantine table. All tables are published
    together. Returns the rows of all kinds with cells ``c0`` to ``c12``.
    """
    widest = max(cells for _, cells, _ in LAYOUTS.values())
    grid = sheet_grid(files.select(FILE, "tipo", "conteudo"), widest)
    grid = grid.select(FILE, "linha", "tipo", *[f"c{k}" for k in range(widest)])
    stored = lake.write(GRIDS, "linhas", grid)
    for kind, (table, cells, _) in LAYOUTS.items():
        rows = stored.filter(F.col("tipo") == kind).select(FILE, "linha", *[f"c{k}" for k in range(cells)])
        lake.write(GRIDS, table, rows)
    lake.write(QUALITY, UNREADABLE_TABLE, unreadable_files(files.select(FILE, "tipo", "conteudo")))
    lake.publish()
    return stored


def monthly_shares(revenue_cells: DataFrame, expense_cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What each file adds to the cash unit's months.

    One row per file that has lines: ``arquivo``, ``tipo`` and ``meses``, an
    array of (``id_data``, ``valor``), empty if the file has no amounts.
    """
    sales = silver.cash_amounts(bronze.cash_sales(revenue_cells), keep=(FILE,))
    costs = silver.expense_lines(bronze.expenses(expense_cells), settings)
    costs = costs.filter(F.col("origem") == bronze.CASH_UNIT)

    def shares(kind: str, cells: DataFrame, amounts: DataFrame, month: Column, value: str) -> DataFrame:
        dated = amounts.filter(silver.in_calendar("id_data", settings))
        by_month = dated.groupBy(FILE, month.cast("int").alias("id_data")).agg(F.sum(value).cast(MONEY_TYPE).alias("valor"))
        by_file = by_month.groupBy(FILE).agg(F.collect_list(F.struct("id_data", "valor")).alias("meses"))
        none = F.array().cast(by_file.schema["meses"].dataType)
        files = cells.select(FILE).distinct().join(by_file, FILE, "left")
        return files.select(FILE, F.lit(kind).alias("tipo"), F.coalesce("meses", none).alias("meses"))

    return shares(REVENUE, revenue_cells, sales, month_key("id_data"), "valor_venda").unionByName(
        shares(EXPENSES, expense_cells, costs, F.col("id_data"), "valor")
    )


def monthly_result(spark: SparkSession, shares: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The cash unit's monthly profit and loss from the shares of all files."""
    months = shares.select("tipo", F.inline("meses"))
    revenue = months.filter(F.col("tipo") == REVENUE).select("id_data", F.col("valor").alias("valor_venda"))
    costs = months.filter(F.col("tipo") == EXPENSES).select("id_data", "valor", F.lit(bronze.CASH_UNIT).alias("origem"))
    return gold.monthly_pnl_cash(spark, revenue, costs, settings)


def start_months(lake: Lake, revenue_cells: DataFrame, expense_cells: DataFrame, settings: Settings = DEFAULT) -> None:
    """Store the shares and the monthly result of files that are loaded already."""
    shares = monthly_shares(revenue_cells, expense_cells, settings).withColumn("sha256", F.lit(None).cast("string"))
    stored = lake.write(INCREMENTAL, SHARES_TABLE, shares)
    lake.write(INCREMENTAL, MONTHLY_TABLE, monthly_result(lake.spark, stored, settings))
    lake.publish()


def take_on(lake: Lake, files: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Take on new or corrected revenue and expense ``files`` and return the months as they then are.

    Any number of files may come at once; the result is the same in any order,
    and a file that was taken on with the same content before is skipped, so a
    run that stopped can simply be started again. A file without lines changes
    nothing. Columns are found by their header, wherever a branch moved them.
    The shares, the months and the list of unreadable files are published together.
    """
    files = files.filter(F.col("tipo").isin(REVENUE, EXPENSES)).select(FILE, "tipo", "conteudo")
    files = files.withColumn("sha256", F.sha2("conteudo", 256))
    known = lake.read(INCREMENTAL, SHARES_TABLE)
    new = files.join(known.select(FILE, "tipo", "sha256"), [FILE, "tipo", "sha256"], "left_anti")

    def grid(kind: str) -> DataFrame:
        _, cells, _ = LAYOUTS[kind]
        return sheet_grid(new.filter(F.col("tipo") == kind).select(FILE, "conteudo"), cells)

    revenue = align_columns(grid(REVENUE), LAYOUTS[REVENUE][2], REVENUE_LABELS)
    shares = monthly_shares(revenue, grid(EXPENSES), settings).join(new.drop("conteudo"), [FILE, "tipo"])
    replaced = known.join(shares.select(FILE, "tipo"), [FILE, "tipo"], "left_anti")
    stored = lake.write(INCREMENTAL, SHARES_TABLE, replaced.unionByName(shares))
    months = lake.write(INCREMENTAL, MONTHLY_TABLE, monthly_result(lake.spark, stored, settings))
    lake.write(QUALITY, UNREADABLE_TABLE, unreadable_files(files.drop("sha256")))
    lake.publish()
    return months
