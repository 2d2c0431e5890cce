"""Silver layer: the star schema of customers, sellers, calendar and facts.

Dimensions get gap-free ids in a total order, so ids never depend on how the
input is partitioned; facts look the ids up by exact name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.functions.categories import expense_category
from sheetstar.functions.dates import date_key, key_to_date, month_from_label, month_key, month_name, weekday_name
from sheetstar.functions.money import MONEY_TYPE, parse_money
from sheetstar.operators.generators import date_spine, expand_instalments
from sheetstar.operators.keys import dense_ids
from sheetstar.operators.relational import lookup
from sheetstar.operators.windows import decumulate
from sheetstar.plans.bronze import CASH_UNIT, INSTALMENT_UNIT
from sheetstar.settings import DEFAULT, Settings

CUSTOMER_DIM_TABLE = "s_dim_cliente"
SELLER_DIM_TABLE = "s_dim_vendedor"
CALENDAR_DIM_TABLE = "s_dim_tempo"
EXPENSES_TABLE = "s_fato_despesas"
PROCESSOR_REVENUE_TABLE = "s_fato_faturamento_pagseguro"
CASH_SALES_TABLE = "s_fato_vendas_alucar"
INSTALMENT_SALES_TABLE = "s_fato_vendas_consigcar"
SELLER_DAILY_TABLE = "s_fato_vendas_diaria_vendedor"
PAYMENT_SCHEDULE_TABLE = "s_dim_pagamentos_programados"
CASH_TARGETS_TABLE = "s_fato_metas_alucar"
INSTALMENT_TARGETS_TABLE = "s_fato_metas_consigcar"
CASH_FORECAST_TABLE = "s_fato_vendas_clientes_alucar_estimativa"
PROCESSOR_FORECAST_TABLE = "s_fato_consigcar_estimativa"


def dim_customer(instalment_sales: DataFrame, cash_sales: DataFrame) -> DataFrame:
    """One row per exact customer name over both units (null is one row).

    A name seen in the instalment unit belongs to it and takes the smallest
    non-null phone of its rows; other names belong to the cash unit. One
    aggregation over the union, which Spark pre-aggregates before the
    shuffle, so a customer with many sales costs no more than one with few.
    """
    both = instalment_sales.select("nome", "whatsapp", F.lit(1).alias("__i")).unionByName(
        cash_sales.select("nome", F.lit(None).cast("string").alias("whatsapp"), F.lit(0).alias("__i"))
    )
    names = both.groupBy("nome").agg(
        F.max("__i").alias("__i"), F.min(F.when(F.col("__i") == 1, F.col("whatsapp"))).alias("whatsapp")
    )
    dim = names.select(
        F.col("nome").alias("nome_cliente"),
        "whatsapp",
        F.when(F.col("__i") == 1, F.lit(INSTALMENT_UNIT)).otherwise(F.lit(CASH_UNIT)).alias("empresa"),
    )
    return dense_ids(dim, ["nome_cliente"], "id_cliente", start=0, id_type="int").select(
        "id_cliente", "nome_cliente", "whatsapp", "empresa"
    )


def dim_seller(instalment_sales: DataFrame) -> DataFrame:
    """One row per exact seller name (null is one row), ids from 0 by name."""
    names = instalment_sales.select(F.col("vendedor").alias("nome_vendedor")).distinct()
    return dense_ids(names, ["nome_vendedor"], "id_vendedor", start=0, id_type="bigint").select(
        "id_vendedor", "nome_vendedor"
    )


def dim_calendar(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """One row per day of the configured range with its parts; month and
    weekday names in the configured language."""
    days = date_spine(spark, settings.calendar_start, settings.calendar_end)
    return days.select(
        date_key("data").alias("id_data"),
        "data",
        F.dayofmonth("data").alias("dia"),
        F.month("data").alias("mes"),
        F.year("data").alias("ano"),
        month_name("data", settings.calendar_language).alias("nome_mes"),
        weekday_name("data", settings.calendar_language).alias("dia_da_semana"),
        F.quarter("data").alias("trimestre"),
    )


def expense_lines(bronze_expenses: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Expense cells with unit, category, item, amount and month key, before
    ids are given (marts that sum amounts need no ids)."""
    return bronze_expenses.select(
        "arquivo",
        "linha",
        "coluna",
        F.col("unidade").alias("origem"),
        expense_category("despesa").alias("categoria"),
        F.col("despesa").alias("nome_despesa"),
        parse_money("valor").alias("valor"),
        date_key(month_from_label("mes", settings.expense_year)).alias("id_data"),
    )


def fact_expenses(bronze_expenses: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every expense cell of both units with category, parsed amount and the
    month key of its column label; blank amounts and unknown months stay."""
    rows = expense_lines(bronze_expenses, settings)
    order = ["nome_despesa", "origem", "id_data", "valor", "arquivo", "linha", "coluna"]
    return dense_ids(rows, order, "id_despesa", start=0, id_type="int").select(
        "id_despesa", "origem", "categoria", "nome_despesa", "valor", "id_data"
    )


def processor_amounts(bronze_processor_revenue: DataFrame) -> DataFrame:
    """Processor billing amounts by month key, before ids are given."""
    return bronze_processor_revenue.select(
        month_key(date_key("data")).alias("id_data"), parse_money("valor").alias("valor_faturado")
    )


def fact_processor_revenue(bronze_processor_revenue: DataFrame) -> DataFrame:
    """Processor billing with parsed amounts; ids follow the original date,
    and the key is then floored to the month (rows are not summed here)."""
    rows = bronze_processor_revenue.select(
        "arquivo", "linha", "data", parse_money("valor").alias("valor_faturado")
    )
    numbered = dense_ids(rows, ["data", "valor_faturado", "arquivo", "linha"], "id_faturamento", start=0)
    return numbered.select("id_faturamento", month_key(date_key("data")).alias("id_data"), "valor_faturado")


def cash_amounts(bronze_cash_sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cash sales by date key and amount, before ids are given."""
    return bronze_cash_sales.select(
        date_key("data").alias("id_data"), parse_money("valor_receita").alias("valor_venda"), *keep
    )


def fact_cash_sales(bronze_cash_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per cash sale with the customer's id, date key and amount."""
    rows = lookup(bronze_cash_sales, customers, "nome", "nome_cliente", ["id_cliente"])
    rows = rows.select(
        "arquivo",
        "linha",
        "nome",
        "data",
        "id_cliente",
        date_key("data").alias("id_data"),
        parse_money("valor_receita").alias("valor_venda"),
    )
    numbered = dense_ids(rows, ["data", "nome", "arquivo", "linha"], "id_venda_alucar", start=1)
    return numbered.select("id_venda_alucar", "id_cliente", "id_data", "valor_venda")


def contract_terms(bronze_instalment_sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Instalment sales with product, terms, contract total and first and last
    due keys, before any ids are given (marts that sum sales need none)."""
    n = F.col("quantidade_de_vezes")
    first = F.col("data_do_pagamento")
    last = F.when(first.isNotNull() & n.isNotNull(), F.add_months(first, (n - 1).try_cast("int")))
    return bronze_instalment_sales.select(
        "arquivo",
        "linha",
        "nome",
        "tipo_produto",
        *keep,
        n.alias("num_parcelas"),
        "valor_parcela",
        (n * F.col("valor_parcela")).try_cast(MONEY_TYPE).alias("valor_total"),
        date_key(first).alias("data_primeira_parcela"),
        date_key(last).alias("data_ultima_parcela"),
    )


def instalment_terms(bronze_instalment_sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """``contract_terms`` with the seller's id, before customer ids and sale ids are given.

    Grouping the sellers by name changes no row. It tells Spark that a sale meets
    one seller at most, so results without sellers need no join."""
    by_name = sellers.groupBy("nome_vendedor").agg(F.min("id_vendedor").alias("id_vendedor"))
    rows = lookup(bronze_instalment_sales, by_name, "vendedor", "nome_vendedor", ["id_vendedor"])
    return contract_terms(rows, keep=("id_vendedor",))


def seller_ids(groups: DataFrame, sellers: DataFrame) -> DataFrame:
    """``groups`` with the seller's id in place of the exact name that ``id_vendedor`` holds."""
    named = groups.withColumnRenamed("id_vendedor", "__name")
    return lookup(named, sellers, "__name", "nome_vendedor", ["id_vendedor"]).select(*groups.columns)


def fact_instalment_sales(bronze_instalment_sales: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per instalment sale: customer and seller ids, product, terms,
    contract total and the first and last due date keys."""
    rows = lookup(instalment_terms(bronze_instalment_sales, sellers), customers, "nome", "nome_cliente", ["id_cliente"])
    numbered = dense_ids(rows, ["nome", "arquivo", "linha"], "id_venda_consigcar", start=1)
    return numbered.select(
        "id_venda_consigcar",
        "id_cliente",
        "tipo_produto",
        "id_vendedor",
        "num_parcelas",
        "valor_parcela",
        "valor_total",
        "data_primeira_parcela",
        "data_ultima_parcela",
    )


def in_calendar(key: str, settings: Settings = DEFAULT) -> F.Column:
    """The day key names a day of the calendar range (keys come from real
    dates, so a range check is exact)."""
    return F.col(key).between(settings.calendar_start_key, settings.calendar_end_key)


def fact_seller_daily(instalment_fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sale count and contract total per seller, first due day and instalment
    amount, for sales dated inside the calendar. Null seller or amount is a
    group like any other; partial aggregation absorbs a hot seller."""
    kept = instalment_fact.filter(in_calendar("data_primeira_parcela", settings))
    return kept.groupBy(
        "id_vendedor", F.col("data_primeira_parcela").cast("bigint").alias("id_data"), "valor_parcela"
    ).agg(
        F.count(F.lit(1)).alias("total_vendas"),
        F.sum("valor_total").cast(MONEY_TYPE).alias("valor_total"),
    )


def payment_schedule(instalment_fact: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per monthly instalment of every sale with n >= 1 and a first
    due date: the amount and the due date key, each date counted from the
    first with the day clamped to the month's end."""
    dated = instalment_fact.filter(F.col("data_primeira_parcela").isNotNull())
    expanded = expand_instalments(
        dated,
        key_to_date("data_primeira_parcela"),
        F.col("num_parcelas"),
        ["id_venda_consigcar", "valor_parcela", *keep],
    )
    return expanded.select(
        "id_venda_consigcar", F.col("valor_parcela").alias("valor"), date_key("vencimento").alias("id_data"), *keep
    )


def schedule_amounts(instalment_terms: DataFrame) -> DataFrame:
    """Instalment amounts by due key, without sale ids."""
    dated = instalment_terms.filter(F.col("data_primeira_parcela").isNotNull())
    expanded = expand_instalments(dated, key_to_date("data_primeira_parcela"), F.col("num_parcelas"), ["valor_parcela"])
    return expanded.select(F.col("valor_parcela").alias("valor"), date_key("vencimento").alias("id_data"))


def fact_targets(bronze_targets: DataFrame) -> DataFrame:
    """Two rows per target line, one per unit, with the cumulative targets and
    their monthly steps (first month of a year keeps its value)."""
    units = F.array(
        F.struct(
            F.lit(CASH_UNIT).alias("unidade"),
            F.col("meta_1_alucar").alias("meta_vendas_1_cum"),
            F.col("meta_2_alucar").alias("meta_vendas_2_cum"),
        ),
        F.struct(
            F.lit(INSTALMENT_UNIT).alias("unidade"),
            F.col("meta_1_consigcar").alias("meta_vendas_1_cum"),
            F.col("meta_2_consigcar").alias("meta_vendas_2_cum"),
        ),
    )
    rows = bronze_targets.select(date_key("data").alias("id_data"), F.inline(units))
    year = (F.col("id_data") / 10000).cast("int")
    stepped = decumulate(
        rows, ["meta_vendas_1_cum", "meta_vendas_2_cum"], ["unidade", year], "id_data", "_cum", "_mes"
    )
    return stepped.select(
        "unidade", "id_data", "meta_vendas_1_cum", "meta_vendas_2_cum", "meta_vendas_1_mes", "meta_vendas_2_mes"
    )


def fact_cash_forecast(bronze_cash_forecast: DataFrame) -> DataFrame:
    """Cash sale and forecast lines with date key, name and parsed amount."""
    return bronze_cash_forecast.select(
        date_key("data").alias("id_data"),
        "nome",
        parse_money("valor_receita").alias("valor_receita_estimativa"),
    )


def fact_processor_forecast(bronze_processor_forecast: DataFrame) -> DataFrame:
    """Processor billing lines with repaired dates: day key and amount."""
    return bronze_processor_forecast.select(
        date_key("data").alias("id_data"), parse_money("valor").alias("valor_receita_estimativa")
    )
