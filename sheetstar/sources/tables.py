"""Landed input tables.

Each landed source is one Parquet table in a source folder, named after what
it holds. Sheet exports are cell grids (one row per sheet line, every cell
text, with the file name ``arquivo`` and the line number ``linha``); workbook
rows keep each cell's type in one of two columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

REVENUE_CELLS = "revenue_sheet_cells"
EXPENSE_CELLS = "expense_sheet_cells"
TARGET_CELLS = "target_sheet_cells"
INSTALMENT_ROWS = "instalment_sales_rows"
BUDGET_ROWS = "budget_rows"
LANDING_LOG = "landing_log"
BUDGET_ACCOUNTS = "budget_accounts"
LANDED_CSV_FILES = "landed_csv_files"
LANDED_WORKBOOKS = "landed_workbooks"

SOURCE_TABLES = (REVENUE_CELLS, EXPENSE_CELLS, TARGET_CELLS, INSTALMENT_ROWS, BUDGET_ROWS, LANDING_LOG)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one landed table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


@dataclass
class Sources:
    """Lazily opened landed tables of one source folder."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def only_files(self, files: DataFrame) -> Sources:
        """The same sources with only the sheets and workbooks of ``files`` (``arquivo``)."""
        tables = (REVENUE_CELLS, EXPENSE_CELLS, TARGET_CELLS, INSTALMENT_ROWS)
        kept = {name: self.table(name).join(files.select("arquivo"), "arquivo", "left_semi") for name in tables}
        return Sources(self.spark, self.source_dir, kept)

    def with_files(self, new: dict[str, DataFrame]) -> Sources:
        """The same sources with the rows of ``new`` (by table name) added; they replace all rows of their files."""

        def joined(name: str, rows: DataFrame) -> DataFrame:
            others = self.table(name).join(rows.select("arquivo").distinct(), "arquivo", "left_anti")
            return others.unionByName(rows)

        return Sources(self.spark, self.source_dir, self._cache | {name: joined(name, rows) for name, rows in new.items()})

    @property
    def revenue_cells(self) -> DataFrame:
        return self.table(REVENUE_CELLS)

    @property
    def expense_cells(self) -> DataFrame:
        return self.table(EXPENSE_CELLS)

    @property
    def target_cells(self) -> DataFrame:
        return self.table(TARGET_CELLS)

    @property
    def instalment_rows(self) -> DataFrame:
        return self.table(INSTALMENT_ROWS)

    @property
    def budget_rows(self) -> DataFrame:
        return self.table(BUDGET_ROWS)

    @property
    def landing_log(self) -> DataFrame:
        return self.table(LANDING_LOG)

    @property
    def budget_accounts(self) -> DataFrame:
        return self.table(BUDGET_ACCOUNTS)

    @property
    def landed_csv_files(self) -> DataFrame:
        return self.table(LANDED_CSV_FILES)

    @property
    def landed_workbooks(self) -> DataFrame:
        return self.table(LANDED_WORKBOOKS)
