"""The declared layer tables: their columns, types and keys, and what follows from them.

``upgrade`` brings stored tables to their declaration, and ``preview`` shows the
first and last rows of each table in the order of its key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from sheetstar.plans import bronze, gold, silver
from sheetstar.plans.bronze import CASH_UNIT, INSTALMENT_UNIT
from sheetstar.plans.layers import Layers
from sheetstar.plans.refresh import BRONZE, GOLD, SILVER
from sheetstar.sources.sinks import LOAD_TIME_COL, Lake, stamp_load_time

CREATED, RECREATED, KEPT = "criada", "recriada", "mantida"
FIRST, LAST = "inicio", "fim"


@dataclass(frozen=True)
class LayerTable:
    """A declared table.

    source: the table of ``Layers`` that fills it, only the rows of ``unit`` if given.
    columns: names and types. Stored tables may have further columns.
    key: columns whose values make a row unique; empty if none do.
    shown: columns of a preview; all if empty.
    """

    layer: str
    source: str
    columns: str
    key: tuple[str, ...] = ()
    unit: str | None = None
    shown: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


_SHEET_LINE = ("arquivo", "linha")
_SALES_LINES = "arquivo string, linha int, nome string, data date, mes bigint, ano bigint, valor_receita string"
_BILLING = "arquivo string, linha int, data date, valor string"
_EXPENSES = "arquivo string, linha int, coluna int, unidade string, despesa string, mes string, valor string"
_TARGETS = (
    "unidade string, id_data int, meta_vendas_1_cum bigint, meta_vendas_2_cum bigint, meta_vendas_1_mes bigint, "
    "meta_vendas_2_mes bigint"
)
_ATTAINMENT = (
    "id_data int, meta_vendas_1_cum bigint, meta_vendas_2_cum bigint, meta_vendas_1_mes bigint, meta_vendas_2_mes bigint, "
    "vendas_mes bigint, vendas_cum bigint, meta_cum_atingida int, meta_mes_atingida int"
)
_EXPENSE_FACT = (
    "id_despesa int, origem string, categoria string, nome_despesa string, valor decimal(18,2), id_data int"
)
_RESULT = (
    "id_data int, receita_total decimal(18,2), despesas_total decimal(18,2), lucro decimal(18,2), margem_lucro double, "
    "evolucao_lucro double"
)
_WHOLE_RESULT = (
    "id_data int, receita_total bigint, despesas_total bigint, lucro bigint, margem_lucro double, evolucao_lucro double"
)

#: All layer tables in the order in which they can be built.
TABLES = {
    bronze.CASH_SALES_TABLE: LayerTable(BRONZE, "bronze_cash_sales", _SALES_LINES, _SHEET_LINE),
    bronze.CASH_FORECAST_TABLE: LayerTable(BRONZE, "bronze_cash_forecast", _SALES_LINES, _SHEET_LINE),
    bronze.PROCESSOR_REVENUE_TABLE: LayerTable(BRONZE, "bronze_processor_revenue", _BILLING, _SHEET_LINE),
    bronze.PROCESSOR_FORECAST_TABLE: LayerTable(BRONZE, "bronze_processor_forecast", _BILLING, _SHEET_LINE),
    bronze.CASH_EXPENSES_TABLE: LayerTable(BRONZE, "bronze_expenses", _EXPENSES, (*_SHEET_LINE, "coluna"), CASH_UNIT),
    bronze.INSTALMENT_EXPENSES_TABLE: LayerTable(
        BRONZE, "bronze_expenses", _EXPENSES, (*_SHEET_LINE, "coluna"), INSTALMENT_UNIT
    ),
    bronze.TARGETS_TABLE: LayerTable(
        BRONZE,
        "bronze_targets",
        "arquivo string, linha int, ano bigint, mes bigint, meta_1_alucar bigint, meta_2_alucar bigint, "
        "meta_1_consigcar bigint, meta_2_consigcar bigint, data date",
        _SHEET_LINE,
    ),
    bronze.INSTALMENT_SALES_TABLE: LayerTable(
        BRONZE,
        "bronze_instalment_sales",
        "arquivo string, linha int, data_do_pagamento date, tipo_produto string, nome string, whatsapp string, "
        "quantidade_de_vezes bigint, valor_parcela decimal(18,2), vendedor string, comentarios string",
        _SHEET_LINE,
    ),
    bronze.BUDGET_TABLE: LayerTable(
        BRONZE,
        "bronze_budget",
        "cod_grupo string, grupo string, conta string, competencia string, valor_orcado double, observacao string",
    ),
    silver.CUSTOMER_DIM_TABLE: LayerTable(
        SILVER, "dim_customer", "id_cliente int, nome_cliente string, whatsapp string, empresa string", ("id_cliente",)
    ),
    silver.SELLER_DIM_TABLE: LayerTable(SILVER, "dim_seller", "id_vendedor bigint, nome_vendedor string", ("id_vendedor",)),
    silver.CALENDAR_DIM_TABLE: LayerTable(
        SILVER,
        "dim_calendar",
        "id_data int, data date, dia int, mes int, ano int, nome_mes string, dia_da_semana string, trimestre int",
        ("id_data",),
        shown=("id_data", "dia", "mes", "ano", "trimestre"),
    ),
    silver.EXPENSES_TABLE: LayerTable(SILVER, "fact_expenses", _EXPENSE_FACT, ("id_despesa",)),
    silver.PROCESSOR_REVENUE_TABLE: LayerTable(
        SILVER,
        "fact_processor_revenue",
        "id_faturamento int, id_data int, valor_faturado decimal(18,2)",
        ("id_faturamento",),
    ),
    silver.CASH_SALES_TABLE: LayerTable(
        SILVER,
        "fact_cash_sales",
        "id_venda_alucar int, id_cliente int, id_data int, valor_venda decimal(18,2)",
        ("id_venda_alucar",),
    ),
    silver.INSTALMENT_SALES_TABLE: LayerTable(
        SILVER,
        "fact_instalment_sales",
        "id_venda_consigcar int, id_cliente int, tipo_produto string, id_vendedor bigint, num_parcelas bigint, "
        "valor_parcela decimal(18,2), valor_total decimal(18,2), data_primeira_parcela int, data_ultima_parcela int",
        ("id_venda_consigcar",),
    ),
    silver.SELLER_DAILY_TABLE: LayerTable(
        SILVER,
        "fact_seller_daily",
        "id_vendedor bigint, id_data bigint, valor_parcela decimal(18,2), total_vendas bigint, valor_total decimal(18,2)",
        ("id_vendedor", "id_data", "valor_parcela"),
    ),
    silver.PAYMENT_SCHEDULE_TABLE: LayerTable(
        SILVER,
        "payment_schedule",
        "id_venda_consigcar int, valor decimal(18,2), id_data int",
        ("id_venda_consigcar", "id_data"),
    ),
    silver.CASH_TARGETS_TABLE: LayerTable(SILVER, "fact_targets", _TARGETS, ("unidade", "id_data"), CASH_UNIT),
    silver.INSTALMENT_TARGETS_TABLE: LayerTable(SILVER, "fact_targets", _TARGETS, ("unidade", "id_data"), INSTALMENT_UNIT),
    silver.CASH_FORECAST_TABLE: LayerTable(
        SILVER, "fact_cash_forecast", "id_data int, nome string, valor_receita_estimativa decimal(18,2)"
    ),
    silver.PROCESSOR_FORECAST_TABLE: LayerTable(
        SILVER, "fact_processor_forecast", "id_data int, valor_receita_estimativa decimal(18,2)"
    ),
    gold.MONTHLY_CASH_TABLE: LayerTable(GOLD, "monthly_pnl_cash", _RESULT, ("id_data",)),
    gold.MONTHLY_INSTALMENT_TABLE: LayerTable(
        GOLD,
        "monthly_pnl_instalment",
        "id_data int, receita_total decimal(18,2), despesas_total decimal(18,2), parcelamentos_receber decimal(18,2), "
        "faturamento_pagseguro decimal(18,2), lucro decimal(18,2), margem_lucro double, evolucao_lucro double, "
        "lucro_pag decimal(18,2), margem_lucro_pag double, evolucao_lucro_pag double",
        ("id_data",),
    ),
    gold.MONTHLY_CONSOLIDATED_TABLE: LayerTable(GOLD, "monthly_pnl_consolidated", _WHOLE_RESULT, ("id_data",)),
    gold.ANNUAL_CASH_TABLE: LayerTable(GOLD, "annual_pnl_cash", _RESULT, ("id_data",)),
    gold.ANNUAL_INSTALMENT_TABLE: LayerTable(GOLD, "annual_pnl_instalment", _RESULT, ("id_data",)),
    gold.ANNUAL_CONSOLIDATED_TABLE: LayerTable(GOLD, "annual_pnl_consolidated", _WHOLE_RESULT, ("id_data",)),
    gold.EXPENSE_STATEMENT_TABLE: LayerTable(GOLD, "expense_statement", _EXPENSE_FACT, ("id_despesa",)),
    gold.SELLER_MONTHLY_TABLE: LayerTable(
        GOLD,
        "seller_ranking_monthly",
        "id_vendedor bigint, total_vendas bigint, valor_parcelas_total bigint, id_data int, ranking int",
        ("id_vendedor", "id_data"),
    ),
    gold.SELLER_MONTH_END_TABLE: LayerTable(
        GOLD,
        "seller_ranking_month_end",
        "id_vendedor bigint, id_data int, total_vendas bigint, valor_total bigint, ranking int",
        ("id_vendedor", "id_data"),
    ),
    gold.SELLER_DAILY_TABLE: LayerTable(
        GOLD,
        "seller_daily_report",
        "id_vendedor bigint, id_data int, total_vendas bigint, valor_total bigint, valor_parcela decimal(18,2), "
        "nome_vendedor string",
        ("id_vendedor", "id_data", "valor_parcela"),
    ),
    gold.INSTALMENT_ATTAINMENT_TABLE: LayerTable(GOLD, "target_attainment_instalment", _ATTAINMENT, ("id_data",)),
    gold.CASH_ATTAINMENT_TABLE: LayerTable(GOLD, "target_attainment_cash", _ATTAINMENT, ("id_data",)),
    gold.CASH_FORECAST_TABLE: LayerTable(
        GOLD, "cash_forecast_report", "id_data int, nome string, valor_receita_estimativa decimal(18,2)"
    ),
    gold.PROCESSOR_FORECAST_TABLE: LayerTable(
        GOLD, "processor_forecast_report", "id_data int, valor_receita_estimativa decimal(18,2), sinal string"
    ),
}


def matches(stored: StructType, declared: StructType) -> bool:
    """Whether a stored table has every declared column with its type. Case and further columns don't matter."""
    types = {field.name.lower(): field.dataType for field in stored}
    return all(types.get(field.name.lower()) == field.dataType for field in declared)


def _build(layers: Layers, table: LayerTable) -> DataFrame:
    rows = getattr(layers, table.source)
    return rows if table.unit is None else rows.filter(F.col("unidade") == table.unit)


def upgrade(lake: Lake, layers: Layers, loaded_at: dt.datetime) -> DataFrame:
    """Create missing layer tables, recreate those that differ from their declaration, and keep the rest.

    A table is filled from the stored tables before it, so one that changed
    costs no rebuild of the others. All new tables are published together.
    Returns ``camada``, ``tabela``, ``acao`` and ``linhas`` of every table.
    """
    parts: dict[str, list[DataFrame]] = {}
    actions = {}
    for name, table in TABLES.items():
        if not lake.has(table.layer, name):
            actions[name] = CREATED
        elif not matches(lake.read(table.layer, name).schema, table.schema):
            actions[name] = RECREATED
        else:
            actions[name] = KEPT
        if actions[name] == KEPT:
            stored = lake.read(table.layer, name)
        else:
            rows = _build(layers, table)
            stored = lake.write(table.layer, name, stamp_load_time(rows, loaded_at) if table.layer == BRONZE else rows)
        parts.setdefault(table.source, []).append(stored.drop(LOAD_TIME_COL))
        if len(parts[table.source]) == sum(other.source == table.source for other in TABLES.values()):
            layers.use(table.source, reduce(DataFrame.unionByName, parts[table.source]))
    if set(actions.values()) != {KEPT}:
        lake.publish()
    counts = [
        lake.read(table.layer, name).agg(
            F.lit(table.layer).alias("camada"),
            F.lit(name).alias("tabela"),
            F.lit(actions[name]).alias("acao"),
            F.count("*").alias("linhas"),
        )
        for name, table in TABLES.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def first_and_last(name: str, table: LayerTable, rows: DataFrame, part: str, count: int) -> DataFrame:
    """The first or last ``count`` rows, one row per column. Only these are sorted whole."""
    names = table.shown or tuple(table.schema.names)
    order = [*table.key, *[column for column in names if column not in table.key]]
    keys = [F.col(c).asc_nulls_first() if part == FIRST else F.col(c).desc_nulls_last() for c in order]
    chosen = rows.select(*order).orderBy(*keys).limit(count)
    placed = chosen.agg(F.sort_array(F.collect_list(F.struct(*order))).alias("rows"))
    placed = placed.select(F.posexplode("rows").alias("at", "row"))

    def cell(column: str) -> Column:
        value, is_number = F.col(f"row.{column}"), isinstance(rows.schema[column].dataType, NumericType)
        return F.struct(
            F.lit(column).alias("coluna"),
            (F.lit(None) if is_number else value).cast("string").alias("texto"),
            (value if is_number else F.lit(None)).cast("double").alias("numero"),
        )

    return placed.select(
        F.lit(name).alias("tabela"),
        F.lit(part).alias("parte"),
        (F.col("at") + 1).alias("posicao"),
        F.inline(F.array(*[cell(column) for column in names])),
    )


def preview(lake: Lake, count: int = 20) -> DataFrame:
    """The first and last ``count`` rows of every layer table, the same ones on every run.

    Rows are ordered by the table's key, then by its other columns, nulls first.
    Returns one row per table, part, position and column, with the value as
    ``numero`` or ``texto``.
    """
    parts = [
        first_and_last(name, table, lake.read(table.layer, name), part, count)
        for name, table in TABLES.items()
        for part in (FIRST, LAST)
    ]
    return reduce(DataFrame.unionByName, parts)
