"""The daily refresh: bronze, then silver, then gold, each table written in full.

Each layer is written once and read back, and the next layer starts from the
stored tables, which cuts the lineage between layers. Readers see the tables of
a run only once all of them are written, so a run stopped anywhere leaves the
earlier tables in place and can be started again from the beginning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.plans import bronze, gold, silver
from sheetstar.plans.layers import Layers
from sheetstar.plans.quality import (
    duplicate_sale_rows_report,
    seller_name_variants,
    sheet_layout_validation,
    unparseable_values_quarantine,
)
from sheetstar.settings import DEFAULT, Settings
from sheetstar.sources.sinks import LOAD_TIME_COL, Lake, stamp_load_time
from sheetstar.sources.tables import Sources

BRONZE, SILVER, GOLD, QUALITY = "bronze", "silver", "gold", "qualidade"
LAYOUT_QUARANTINE_TABLE = "q_arquivos_invalidos"
DUPLICATE_SALES_TABLE = "q_vendas_repetidas"
SELLER_VARIANTS_TABLE = "q_grafias_vendedores"
UNUSABLE_ROWS_TABLE = "q_linhas_sem_uso"
NO_BLOCK_END_TABLE = "q_despesas_sem_total"

#: What each table of the quality layer holds.
QUALITY_PLAN = {
    LAYOUT_QUARANTINE_TABLE: lambda L: sheet_layout_validation(
        L.sources.revenue_cells, L.sources.expense_cells, L.sources.target_cells
    ).filter(~F.col("valido")),
    NO_BLOCK_END_TABLE: lambda L: bronze.files_without_block_end(L.sources.expense_cells),
    DUPLICATE_SALES_TABLE: lambda L: duplicate_sale_rows_report(L.sources.instalment_rows),
    SELLER_VARIANTS_TABLE: lambda L: seller_name_variants(L.sales_rows),
    UNUSABLE_ROWS_TABLE: lambda L: unparseable_values_quarantine(L.sources.instalment_rows),
}


def _counts(lake: Lake, layer: str, tables: list[str]) -> DataFrame:
    """(camada, tabela, linhas) of written tables, counted from storage."""
    parts = [
        lake.read(layer, t).agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(layer).alias("camada"), F.lit(t).alias("tabela"), F.col("linhas").cast("bigint")
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_quality(layers: Layers, lake: Lake) -> None:
    """Write the five tables of the quality layer."""
    for table, build in QUALITY_PLAN.items():
        lake.write(QUALITY, table, build(layers))


def run_quality_table(spark: SparkSession, source_dir: str, lake_dir: str, table: str) -> DataFrame:
    """Write and publish one table of the quality layer; returns it as stored."""
    lake = Lake(spark, lake_dir)
    stored = lake.write(QUALITY, table, QUALITY_PLAN[table](Layers(Sources(spark, source_dir))))
    lake.publish()
    return stored


def run_layout_validation(spark: SparkSession, source_dir: str, lake_dir: str) -> DataFrame:
    """Check the layout of every sheet file, publish the list of invalid ones, and return all with their verdict."""
    lake, sources = Lake(spark, lake_dir), Sources(spark, source_dir)
    checked = sheet_layout_validation(sources.revenue_cells, sources.expense_cells, sources.target_cells)
    lake.write(QUALITY, LAYOUT_QUARANTINE_TABLE, checked.filter(~F.col("valido")))
    lake.publish()
    return checked


def refresh_bronze(layers: Layers, lake: Lake, loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Write the nine bronze tables (with one load time per run and Parquet
    copies of the sheet tables) and return them as stored."""
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    expenses = layers.bronze_expenses
    plan = [
        (bronze.CASH_SALES_TABLE, layers.bronze_cash_sales, True),
        (bronze.CASH_FORECAST_TABLE, layers.bronze_cash_forecast, True),
        (bronze.PROCESSOR_REVENUE_TABLE, layers.bronze_processor_revenue, True),
        (bronze.PROCESSOR_FORECAST_TABLE, layers.bronze_processor_forecast, True),
        (bronze.CASH_EXPENSES_TABLE, expenses.filter(F.col("unidade") == bronze.CASH_UNIT), True),
        (bronze.INSTALMENT_EXPENSES_TABLE, expenses.filter(F.col("unidade") == bronze.INSTALMENT_UNIT), True),
        (bronze.TARGETS_TABLE, layers.bronze_targets, True),
        (bronze.INSTALMENT_SALES_TABLE, layers.bronze_instalment_sales, True),
        (bronze.BUDGET_TABLE, layers.bronze_budget, False),
    ]
    return {name: lake.write(BRONZE, name, stamp_load_time(df, stamp), parquet_copy=copy) for name, df, copy in plan}


def bronze_frames(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stored bronze tables as the inputs of the silver layer."""

    def plain(name: str) -> DataFrame:
        return stored[name].drop(LOAD_TIME_COL)

    return {
        "bronze_cash_sales": plain(bronze.CASH_SALES_TABLE),
        "bronze_cash_forecast": plain(bronze.CASH_FORECAST_TABLE),
        "bronze_processor_revenue": plain(bronze.PROCESSOR_REVENUE_TABLE),
        "bronze_processor_forecast": plain(bronze.PROCESSOR_FORECAST_TABLE),
        "bronze_expenses": plain(bronze.CASH_EXPENSES_TABLE).unionByName(plain(bronze.INSTALMENT_EXPENSES_TABLE)),
        "bronze_targets": plain(bronze.TARGETS_TABLE),
        # Merged workbooks leave a row without a line number for a file that landed again empty.
        "bronze_instalment_sales": plain(bronze.INSTALMENT_SALES_TABLE).filter("linha IS NOT NULL"),
        "bronze_budget": plain(bronze.BUDGET_TABLE),
    }


def refresh_silver(layers: Layers, lake: Lake) -> dict[str, DataFrame]:
    """Write the thirteen silver tables, dimensions before the facts that use
    their ids; each fact is built from the stored dimensions."""
    stored: dict[str, DataFrame] = {}

    def put(key: str, table: str, df: DataFrame) -> DataFrame:
        stored[table] = lake.write(SILVER, table, df)
        layers.use(key, stored[table])
        return stored[table]

    put("dim_customer", silver.CUSTOMER_DIM_TABLE, layers.dim_customer)
    put("dim_seller", silver.SELLER_DIM_TABLE, layers.dim_seller)
    put("dim_calendar", silver.CALENDAR_DIM_TABLE, layers.dim_calendar)
    put("fact_expenses", silver.EXPENSES_TABLE, layers.fact_expenses)
    put("fact_processor_revenue", silver.PROCESSOR_REVENUE_TABLE, layers.fact_processor_revenue)
    put("fact_cash_sales", silver.CASH_SALES_TABLE, layers.fact_cash_sales)
    put("fact_instalment_sales", silver.INSTALMENT_SALES_TABLE, layers.fact_instalment_sales)
    put("fact_seller_daily", silver.SELLER_DAILY_TABLE, layers.fact_seller_daily)
    put("payment_schedule", silver.PAYMENT_SCHEDULE_TABLE, layers.payment_schedule)
    targets = layers.fact_targets
    cash_targets = lake.write(SILVER, silver.CASH_TARGETS_TABLE, targets.filter(F.col("unidade") == bronze.CASH_UNIT))
    inst_targets = lake.write(
        SILVER, silver.INSTALMENT_TARGETS_TABLE, targets.filter(F.col("unidade") == bronze.INSTALMENT_UNIT)
    )
    stored[silver.CASH_TARGETS_TABLE] = cash_targets
    stored[silver.INSTALMENT_TARGETS_TABLE] = inst_targets
    layers.use("fact_targets", cash_targets.unionByName(inst_targets))
    put("fact_cash_forecast", silver.CASH_FORECAST_TABLE, layers.fact_cash_forecast)
    put("fact_processor_forecast", silver.PROCESSOR_FORECAST_TABLE, layers.fact_processor_forecast)
    return stored


GOLD_PLAN = (
    ("monthly_pnl_cash", gold.MONTHLY_CASH_TABLE),
    ("monthly_pnl_instalment", gold.MONTHLY_INSTALMENT_TABLE),
    ("monthly_pnl_consolidated", gold.MONTHLY_CONSOLIDATED_TABLE),
    ("annual_pnl_cash", gold.ANNUAL_CASH_TABLE),
    ("annual_pnl_instalment", gold.ANNUAL_INSTALMENT_TABLE),
    ("annual_pnl_consolidated", gold.ANNUAL_CONSOLIDATED_TABLE),
    ("expense_statement", gold.EXPENSE_STATEMENT_TABLE),
    ("seller_ranking_monthly", gold.SELLER_MONTHLY_TABLE),
    ("seller_ranking_month_end", gold.SELLER_MONTH_END_TABLE),
    ("seller_daily_report", gold.SELLER_DAILY_TABLE),
    ("target_attainment_instalment", gold.INSTALMENT_ATTAINMENT_TABLE),
    ("target_attainment_cash", gold.CASH_ATTAINMENT_TABLE),
    ("cash_forecast_report", gold.CASH_FORECAST_TABLE),
    ("processor_forecast_report", gold.PROCESSOR_FORECAST_TABLE),
)


def refresh_gold(layers: Layers, lake: Lake) -> dict[str, DataFrame]:
    """Write the fourteen gold marts in dependency order (unit statements
    before the consolidated one, monthly before annual); each mart reads the
    stored marts it depends on."""
    stored: dict[str, DataFrame] = {}
    for key, table in GOLD_PLAN:
        stored[table] = lake.write(GOLD, table, getattr(layers, key))
        layers.use(key, stored[table])
    return stored


def _silver_inputs(lake: Lake, layers: Layers) -> None:
    """Seed ``layers`` with the stored silver tables."""
    names = {
        "dim_customer": silver.CUSTOMER_DIM_TABLE,
        "dim_seller": silver.SELLER_DIM_TABLE,
        "dim_calendar": silver.CALENDAR_DIM_TABLE,
        "fact_expenses": silver.EXPENSES_TABLE,
        "fact_processor_revenue": silver.PROCESSOR_REVENUE_TABLE,
        "fact_cash_sales": silver.CASH_SALES_TABLE,
        "fact_instalment_sales": silver.INSTALMENT_SALES_TABLE,
        "fact_seller_daily": silver.SELLER_DAILY_TABLE,
        "payment_schedule": silver.PAYMENT_SCHEDULE_TABLE,
        "fact_cash_forecast": silver.CASH_FORECAST_TABLE,
        "fact_processor_forecast": silver.PROCESSOR_FORECAST_TABLE,
    }
    for key, table in names.items():
        layers.use(key, lake.read(SILVER, table))
    layers.use(
        "fact_targets",
        lake.read(SILVER, silver.CASH_TARGETS_TABLE).unionByName(lake.read(SILVER, silver.INSTALMENT_TARGETS_TABLE)),
    )


def run_bronze(spark: SparkSession, source_dir: str, lake_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Bronze layer entry point: (tabela, linhas) of the nine tables."""
    lake = Lake(spark, lake_dir)
    stored = refresh_bronze(Layers(Sources(spark, source_dir)), lake, loaded_at)
    lake.publish()
    return _counts(lake, BRONZE, list(stored)).drop("camada")


def run_silver(spark: SparkSession, source_dir: str, lake_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Silver layer entry point from the stored bronze tables: (tabela, linhas)."""
    lake = Lake(spark, lake_dir)
    stored_bronze = {
        name: lake.read(BRONZE, name)
        for name in (
            bronze.CASH_SALES_TABLE,
            bronze.CASH_FORECAST_TABLE,
            bronze.PROCESSOR_REVENUE_TABLE,
            bronze.PROCESSOR_FORECAST_TABLE,
            bronze.CASH_EXPENSES_TABLE,
            bronze.INSTALMENT_EXPENSES_TABLE,
            bronze.TARGETS_TABLE,
            bronze.INSTALMENT_SALES_TABLE,
            bronze.BUDGET_TABLE,
        )
    }
    layers = Layers(Sources(spark, source_dir), settings, frames=bronze_frames(stored_bronze))
    stored = refresh_silver(layers, lake)
    lake.publish()
    return _counts(lake, SILVER, list(stored)).drop("camada")


def run_gold(spark: SparkSession, source_dir: str, lake_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Gold layer entry point from the stored silver tables: (tabela, linhas)."""
    lake = Lake(spark, lake_dir)
    layers = Layers(Sources(spark, source_dir), settings)
    _silver_inputs(lake, layers)
    stored = refresh_gold(layers, lake)
    lake.publish()
    return _counts(lake, GOLD, list(stored)).drop("camada")


def run_daily(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str,
    settings: Settings = DEFAULT,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """The whole daily job: check the landed files and rows into the quality
    layer, then bronze, silver and gold in this order, all published together.
    Returns (camada, tabela, linhas) of the 36 layer tables."""
    lake = Lake(spark, lake_dir)
    sources = Sources(spark, source_dir)
    refresh_quality(Layers(sources, settings), lake)
    stored_bronze = refresh_bronze(Layers(sources, settings), lake, loaded_at)
    layers = Layers(sources, settings, frames=bronze_frames(stored_bronze))
    stored_silver = refresh_silver(layers, lake)
    stored_gold = refresh_gold(layers, lake)
    lake.publish()
    return (
        _counts(lake, BRONZE, list(stored_bronze))
        .unionByName(_counts(lake, SILVER, list(stored_silver)))
        .unionByName(_counts(lake, GOLD, list(stored_gold)))
    )


def written_tables(lake: Lake) -> dict[str, DataFrame]:
    """The 36 layer tables of a lake, by table name."""
    names = [(BRONZE, t) for t in (
        bronze.CASH_SALES_TABLE,
        bronze.CASH_FORECAST_TABLE,
        bronze.PROCESSOR_REVENUE_TABLE,
        bronze.PROCESSOR_FORECAST_TABLE,
        bronze.CASH_EXPENSES_TABLE,
        bronze.INSTALMENT_EXPENSES_TABLE,
        bronze.TARGETS_TABLE,
        bronze.INSTALMENT_SALES_TABLE,
        bronze.BUDGET_TABLE,
    )]
    names += [(SILVER, t) for t in (
        silver.CUSTOMER_DIM_TABLE,
        silver.SELLER_DIM_TABLE,
        silver.CALENDAR_DIM_TABLE,
        silver.EXPENSES_TABLE,
        silver.PROCESSOR_REVENUE_TABLE,
        silver.CASH_SALES_TABLE,
        silver.INSTALMENT_SALES_TABLE,
        silver.SELLER_DAILY_TABLE,
        silver.PAYMENT_SCHEDULE_TABLE,
        silver.CASH_TARGETS_TABLE,
        silver.INSTALMENT_TARGETS_TABLE,
        silver.CASH_FORECAST_TABLE,
        silver.PROCESSOR_FORECAST_TABLE,
    )]
    names += [(GOLD, t) for _, t in GOLD_PLAN]
    return {t: lake.read(layer, t) for layer, t in names}


def register_views(lake: Lake) -> None:
    """Make the 36 layer tables available to SQL in the lake's session, by table name."""
    for name, table in written_tables(lake).items():
        table.createOrReplaceTempView(name)


#: Result of every month of 2025 in both units, with the number of sales of the month.
UNIT_MONTHS_SQL = """
WITH months AS (
    SELECT 'Alucar' AS unidade, id_data, receita_total, despesas_total, lucro FROM g_fato_financas_mensal_alucar
    UNION ALL
    SELECT 'Consigcar', id_data, receita_total, despesas_total, lucro FROM g_fato_financas_mensal_consigcar
), sales AS (
    SELECT 'Alucar' AS unidade, id_data DIV 100 AS mes, count(*) AS vendas
    FROM s_fato_vendas_alucar GROUP BY id_data DIV 100
    UNION ALL
    SELECT 'Consigcar', data_primeira_parcela DIV 100, count(*)
    FROM s_fato_vendas_consigcar GROUP BY data_primeira_parcela DIV 100
)
SELECT m.unidade, CAST(m.id_data AS int) AS id_data, m.receita_total, m.despesas_total, m.lucro,
       coalesce(s.vendas, 0) AS vendas
FROM months m LEFT JOIN sales s ON s.unidade = m.unidade AND s.mes = m.id_data DIV 100
WHERE m.id_data BETWEEN 20250101 AND 20251231
"""
