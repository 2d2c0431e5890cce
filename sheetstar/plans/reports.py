"""Analysis reports over the star schema.

Every report aggregates before it joins: facts are reduced per key (with
partial aggregation before the shuffle, which absorbs hot sellers and
customers), and only the reduced rows meet the dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.functions.dates import date_key, in_month_end, key_to_date, month_key
from sheetstar.functions.money import MONEY_TYPE
from sheetstar.operators.generators import expand_instalments
from sheetstar.operators.relational import merge_periods
from sheetstar.operators.windows import ratio
from sheetstar.plans.bronze import CASH_UNIT, FORECAST_NAME, INSTALMENT_UNIT
from sheetstar.plans.silver import in_calendar
from sheetstar.settings import DEFAULT, Settings

#: Result line of the budget that stands for a unit's whole revenue.
REVENUE_LINE = "Receita"


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY_TYPE)


def seller_sales_by_quarter(instalment_fact: DataFrame, sellers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales count and contract total per seller name, year and quarter: a
    star join of the instalment fact with seller and calendar. Sales are
    first reduced per seller and day, so the joins see one row per pair."""
    per_day = (
        instalment_fact.filter(F.col("id_vendedor").isNotNull())
        .groupBy("id_vendedor", "data_primeira_parcela")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("valor_total").alias("__v"))
    )
    days = calendar.select(F.col("id_data").alias("data_primeira_parcela"), "ano", "trimestre")
    joined = per_day.join(sellers, "id_vendedor").join(F.broadcast(days), "data_primeira_parcela")
    return joined.groupBy("nome_vendedor", "ano", "trimestre").agg(
        F.sum("__n").alias("vendas"), _money_sum("__v").alias("valor_total")
    )


def aging_bucket(months_ahead: Column) -> Column:
    return (
        F.when(months_ahead <= 3, F.lit("0-3"))
        .when(months_ahead <= 6, F.lit("4-6"))
        .when(months_ahead <= 12, F.lit("7-12"))
        .otherwise(F.lit("13+"))
    )


def receivables_aging_by_seller(instalment_fact: DataFrame, as_of: dt.date = DEFAULT.aging_as_of) -> DataFrame:
    """Instalments due after the as-of day per seller, by months ahead.

    The schedule is expanded straight from the sales fact, which already
    carries the seller, so no join of the expanded rows is needed.
    """
    dated = instalment_fact.filter(F.col("data_primeira_parcela").isNotNull())
    expanded = expand_instalments(
        dated, key_to_date("data_primeira_parcela"), F.col("num_parcelas"), ["id_vendedor", "valor_parcela"]
    )
    due = F.col("vencimento")
    ahead = (F.year(due) * 12 + F.month(due)) - (as_of.year * 12 + as_of.month)
    outstanding = expanded.filter(due > F.lit(as_of)).select("id_vendedor", "valor_parcela", ahead.alias("__ahead"))
    return outstanding.groupBy("id_vendedor", aging_bucket(F.col("__ahead")).alias("faixa")).agg(
        F.count(F.lit(1)).alias("parcelas"), _money_sum("valor_parcela").alias("valor")
    )


def expense_category_monthly(expense_fact: DataFrame) -> DataFrame:
    """Expense total and line count per unit, category and month."""
    return (
        expense_fact.filter(F.col("id_data").isNotNull())
        .groupBy("origem", "categoria", "id_data")
        .agg(_money_sum("valor").alias("total"), F.count(F.lit(1)).alias("linhas"))
    )


def actual_vs_forecast_cash_monthly(cash_forecast_fact: DataFrame) -> DataFrame:
    """Actual cash sales against forecast lines per month, with the difference."""
    forecast = F.col("nome").eqNullSafe(FORECAST_NAME)
    value = F.col("valor_receita_estimativa")
    monthly = (
        cash_forecast_fact.filter(F.col("id_data").isNotNull())
        .groupBy(month_key("id_data").cast("int").alias("id_data"))
        .agg(
            F.sum(F.when(~forecast, value)).cast(MONEY_TYPE).alias("realizado"),
            F.sum(F.when(forecast, value)).cast(MONEY_TYPE).alias("estimado"),
        )
    )
    return monthly.withColumn("diferenca", (F.col("realizado") - F.col("estimado")).cast(MONEY_TYPE))


def processor_vs_receivables_reconciliation(processor_fact: DataFrame, schedule: DataFrame) -> DataFrame:
    """Processor billing against instalments falling due, per month."""
    billed = (
        processor_fact.filter(F.col("id_data").isNotNull())
        .groupBy("id_data")
        .agg(_money_sum("valor_faturado").alias("faturado"))
    )
    due = (
        schedule.filter(F.col("id_data").isNotNull())
        .groupBy(month_key("id_data").cast("int").alias("id_data"))
        .agg(_money_sum("valor").alias("a_receber"))
    )
    merged = merge_periods(billed, due, "id_data", suffixes=("", ""))
    zero = F.lit(0).cast(MONEY_TYPE)
    out = merged.select(
        "id_data", F.coalesce("faturado", zero).alias("faturado"), F.coalesce("a_receber", zero).alias("a_receber")
    )
    return out.withColumn("diferenca", (F.col("faturado") - F.col("a_receber")).cast(MONEY_TYPE))


def _share_of_month(value: str, month: str = "id_data") -> Column:
    """value / total of the month over all groups; the month's groups are one
    row each, so the window is small."""
    total = F.sum(value).over(Window.partitionBy(month))
    return ratio(F.col(value), total)


def product_type_monthly_mix(instalment_fact: DataFrame) -> DataFrame:
    """Sales count, contract total and share of the month per product type."""
    monthly = (
        instalment_fact.filter(F.col("data_primeira_parcela").isNotNull())
        .groupBy("tipo_produto", month_key("data_primeira_parcela").cast("int").alias("id_data"))
        .agg(F.count(F.lit(1)).alias("vendas"), _money_sum("valor_total").alias("valor_total"))
    )
    return monthly.withColumn("participacao", _share_of_month("valor_total"))


def seller_monthly_share(seller_daily: DataFrame) -> DataFrame:
    """Each seller's untruncated contract total and share of the month."""
    monthly = seller_daily.groupBy("id_vendedor", month_key("id_data").cast("int").alias("id_data")).agg(
        F.sum("total_vendas").alias("total_vendas"), _money_sum("valor_total").alias("valor_total")
    )
    return monthly.select(
        "id_vendedor", "id_data", "total_vendas", "valor_total", _share_of_month("valor_total").alias("participacao")
    )


def month_end_sales_share(seller_daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per seller and month, the share of sales made in the last days."""
    late = in_month_end(key_to_date("id_data"), settings.month_end_days)
    monthly = seller_daily.groupBy("id_vendedor", month_key("id_data").cast("int").alias("id_data")).agg(
        F.sum("total_vendas").alias("vendas_mes"),
        F.coalesce(F.sum(F.when(late, F.col("total_vendas"))), F.lit(0)).cast("bigint").alias("vendas_fim_mes"),
    )
    return monthly.withColumn("participacao_fim_mes", ratio(F.col("vendas_fim_mes"), F.col("vendas_mes")))


def _customer_months(cash_fact: DataFrame, instalment_fact: DataFrame) -> DataFrame:
    cash = cash_fact.select("id_cliente", F.col("id_data").alias("__d"))
    inst = instalment_fact.select("id_cliente", F.col("data_primeira_parcela").alias("__d"))
    both = cash.unionByName(inst).filter(F.col("id_cliente").isNotNull() & F.col("__d").isNotNull())
    return both.select("id_cliente", month_key("__d").cast("int").alias("id_data")).distinct()


def repeat_customers_monthly(cash_fact: DataFrame, instalment_fact: DataFrame) -> DataFrame:
    """Distinct, returning and new customers per month over both units.

    Sales are reduced to distinct (customer, month) pairs first, so a
    customer's window holds at most one row per month however often they buy.
    """
    pairs = _customer_months(cash_fact, instalment_fact)
    first = F.min("id_data").over(Window.partitionBy("id_cliente"))
    flagged = pairs.withColumn("__returning", F.col("id_data") > first)
    counts = flagged.groupBy("id_data").agg(
        F.count(F.lit(1)).alias("clientes"), F.count_if("__returning").alias("recorrentes")
    )
    return counts.withColumn("novos", F.col("clientes") - F.col("recorrentes"))


def customer_value_both_units(customers: DataFrame, cash_fact: DataFrame, instalment_fact: DataFrame) -> DataFrame:
    """Per customer: count and amount in each unit, first and last purchase."""
    cash = (
        cash_fact.filter(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.count(F.lit(1)).alias("vendas_alucar"),
            _money_sum("valor_venda").alias("valor_alucar"),
            F.min("id_data").alias("__c_first"),
            F.max("id_data").alias("__c_last"),
        )
    )
    inst = (
        instalment_fact.filter(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.count(F.lit(1)).alias("vendas_consig"),
            _money_sum("valor_total").alias("valor_consig"),
            F.min("data_primeira_parcela").alias("__i_first"),
            F.max("data_primeira_parcela").alias("__i_last"),
        )
    )
    both = cash.join(inst, "id_cliente", "full").join(
        customers.select("id_cliente", "nome_cliente"), "id_cliente", "left"
    )
    return both.select(
        "id_cliente",
        "nome_cliente",
        F.coalesce("vendas_alucar", F.lit(0)).cast("bigint").alias("vendas_alucar"),
        "valor_alucar",
        F.coalesce("vendas_consig", F.lit(0)).cast("bigint").alias("vendas_consig"),
        "valor_consig",
        F.least("__c_first", "__i_first").alias("primeira_compra"),
        F.greatest("__c_last", "__i_last").alias("ultima_compra"),
    )


def weekday_sales_profile(cash_fact: DataFrame, instalment_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales count and amount per unit and weekday of the calendar.

    Facts are reduced per unit and day before the (broadcast) calendar join.
    """
    cash = cash_fact.select(F.lit(CASH_UNIT).alias("unidade"), F.col("id_data"), F.col("valor_venda").alias("__v"))
    inst = instalment_fact.select(
        F.lit(INSTALMENT_UNIT).alias("unidade"),
        F.col("data_primeira_parcela").alias("id_data"),
        F.col("valor_total").alias("__v"),
    )
    per_day = (
        cash.unionByName(inst)
        .filter(F.col("id_data").isNotNull())
        .groupBy("unidade", "id_data")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("__v").alias("__s"))
    )
    days = per_day.join(F.broadcast(calendar.select("id_data", "dia_da_semana")), "id_data")
    return days.groupBy("unidade", "dia_da_semana").agg(F.sum("__n").alias("vendas"), _money_sum("__s").alias("valor"))


def late_file_arrivals(landing_log: DataFrame) -> DataFrame:
    """Every landing of a monthly sales workbook with its period, the whole
    days from the end of the period to the landing (null if the name holds no
    such month), and its landing order."""
    sales = landing_log.filter(F.col("tipo") == "vendas_consig")
    period = F.regexp_extract("arquivo", r"(\d{6})\.[^./]*$", 1)
    competencia = F.when(period != "", period.cast("int"))
    next_month = F.add_months(F.try_to_date(F.concat(period, F.lit("01")), "yyyyMMdd"), 1)
    order = Window.partitionBy("arquivo").orderBy("recebido_em", "id_carga")
    return sales.select(
        "id_carga",
        "arquivo",
        competencia.alias("competencia"),
        "recebido_em",
        F.datediff("recebido_em", next_month).alias("dias_atraso"),
        F.row_number().over(order).alias("vez"),
    )


def approx_distinct_customers_monthly(bronze_instalment_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer names per month (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    rows = bronze_instalment_sales.filter(F.col("nome").isNotNull() & F.col("data_do_pagamento").isNotNull())
    return rows.groupBy(month_key(date_key("data_do_pagamento")).cast("int").alias("id_data")).agg(
        F.approx_count_distinct("nome", rsd=rsd).cast("double").alias("clientes")
    )


def approx_instalment_value_quantiles(bronze_instalment_sales: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the instalment amount
    per product type, with the exact group size."""
    rows = bronze_instalment_sales.filter(F.col("valor_parcela").isNotNull())
    q = F.percentile_approx(F.col("valor_parcela").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("tipo_produto").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        "tipo_produto", "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def _month_number(key: str) -> Column:
    """Months since year 0 of a yyyyMMdd key, so that two months can be subtracted."""
    return F.expr(f"cast({key} DIV 10000 * 12 + {key} DIV 100 % 100 AS int)")


def customer_cohort_retention(cash_fact: DataFrame, instalment_fact: DataFrame) -> DataFrame:
    """Customers won in each month and how many of them buy again, in either
    unit, in every later month, as a count and a share of the cohort."""
    first = F.min("id_data").over(Window.partitionBy("id_cliente"))
    months = _customer_months(cash_fact, instalment_fact).withColumn("coorte", first)
    months = months.withColumn("meses", _month_number("id_data") - _month_number("coorte"))
    counts = months.groupBy("coorte", "meses").agg(F.count(F.lit(1)).alias("clientes"))
    won = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("coorte"))
    return counts.withColumn("retencao", ratio(F.col("clientes"), won))


def monthly_sales_completeness(bronze_instalment_sales: DataFrame, landing_log: DataFrame) -> DataFrame:
    """How complete each month's instalment sales are after every delay in months.

    A sale is known from the first landing of its workbook. Sales are reduced
    to one row per workbook and month before they meet the landing log.
    """
    value = (F.col("quantidade_de_vezes") * F.col("valor_parcela")).try_cast(MONEY_TYPE)
    per_file = (
        bronze_instalment_sales.filter(F.col("data_do_pagamento").isNotNull())
        .groupBy("arquivo", month_key(date_key("data_do_pagamento")).cast("int").alias("id_data"))
        .agg(F.count(F.lit(1)).alias("vendas"), F.sum(value).alias("valor"))
    )
    known = landing_log.groupBy("arquivo").agg(date_key(F.min("recebido_em").cast("date")).alias("__known"))
    delay = _month_number("__known") - _month_number("id_data")
    by_delay = (
        per_file.join(known, "arquivo")
        .groupBy("id_data", delay.alias("atraso_meses"))
        .agg(F.sum("vendas").alias("vendas"), _money_sum("valor").alias("valor"))
    )
    month = Window.partitionBy("id_data")
    so_far = F.sum("vendas").over(month.orderBy("atraso_meses"))
    return by_delay.withColumn("participacao", ratio(so_far, F.sum("vendas").over(month)))


def budget_vs_actual_monthly(
    budget: DataFrame, accounts: DataFrame, cash_pnl: DataFrame, instalment_pnl: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Budget against actual amounts per unit, result line and month.

    ``accounts`` maps each budget account to its unit and line; accounts
    without a mapping are summed under null. ``expenses`` are the totals of
    ``expense_category_monthly``. Actual amounts outside the months of the
    budget are left out.
    """
    month = F.concat(F.regexp_replace("competencia", "[^0-9]", ""), F.lit("01")).try_cast("int")
    planned = budget.groupBy("conta", month.alias("id_data")).agg(
        F.sum(F.col("valor_orcado").try_cast(MONEY_TYPE)).alias("orcado")
    )
    months = planned.select("id_data").distinct()
    planned = (
        planned.join(accounts.select("conta", "unidade", "categoria"), "conta", "left")
        .groupBy("unidade", "categoria", "id_data")
        .agg(_money_sum("orcado").alias("orcado"))
    )
    actual = expenses.filter(F.col("categoria") != REVENUE_LINE).select(
        F.col("origem").alias("unidade"), "categoria", "id_data", F.col("total").alias("realizado")
    )
    for unit, pnl in ((CASH_UNIT, cash_pnl), (INSTALMENT_UNIT, instalment_pnl)):
        revenue = pnl.select(
            F.lit(unit).alias("unidade"), F.lit(REVENUE_LINE).alias("categoria"), "id_data", "receita_total"
        )
        actual = actual.unionByName(revenue.withColumnRenamed("receita_total", "realizado"))
    actual = actual.join(months, "id_data", "left_semi")
    return planned.join(actual, ["unidade", "categoria", "id_data"], "full").select(
        "unidade",
        "categoria",
        F.col("id_data").cast("int").alias("id_data"),
        "orcado",
        F.col("realizado").cast(MONEY_TYPE).alias("realizado"),
        (F.col("realizado") - F.col("orcado")).cast(MONEY_TYPE).alias("diferenca"),
    )
