"""Gold layer: marts for the finance and sales dashboards.

Facts are first aggregated to one row per month (partial aggregation happens
before the shuffle), and only these month series are joined to the month
spine; the spine and the series are bounded by the calendar, so they are
broadcast and the ordered windows over them run on a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetstar.functions.dates import date_key, in_month_end, key_to_date, month_key, year_key
from sheetstar.functions.money import MONEY_TYPE
from sheetstar.operators.relational import densify, lookup, merge_periods
from sheetstar.operators.windows import growth_percent, growth_ratio, growth_rounded, previous, rank_within, ratio
from sheetstar.plans.bronze import CASH_UNIT, INSTALMENT_UNIT
from sheetstar.plans.silver import in_calendar
from sheetstar.settings import DEFAULT, Settings

MONTHLY_CASH_TABLE = "g_fato_financas_mensal_alucar"
MONTHLY_INSTALMENT_TABLE = "g_fato_financas_mensal_consigcar"
MONTHLY_CONSOLIDATED_TABLE = "g_fato_financas_mensal"
ANNUAL_CASH_TABLE = "g_fato_financas_anual_alucar"
ANNUAL_INSTALMENT_TABLE = "g_fato_financas_anual_consigcar"
ANNUAL_CONSOLIDATED_TABLE = "g_fato_financas_anual"
EXPENSE_STATEMENT_TABLE = "g_dre_despesas"
SELLER_MONTHLY_TABLE = "g_plr_vendas_vendedor_mensal"
SELLER_MONTH_END_TABLE = "g_plr_vendas_ultimos_10_dias"
SELLER_DAILY_TABLE = "g_plr_vendas_vendedor_diaria"
INSTALMENT_ATTAINMENT_TABLE = "g_metas_consigcar"
CASH_ATTAINMENT_TABLE = "g_metas_alucar"
CASH_FORECAST_TABLE = "g_fato_vendas_alucar_estimativa"
PROCESSOR_FORECAST_TABLE = "g_fato_consigcar_estimativa"

ACTUAL = "realizada"
FORECAST = "estimada"


def money(c: Column) -> Column:
    return c.cast(MONEY_TYPE)


def calendar_months(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """One ``yyyyMM01`` key per month of the calendar range."""
    start = settings.calendar_start.replace(day=1)
    months = F.sequence(F.lit(start), F.lit(settings.calendar_end), F.expr("interval 1 month"))
    return spark.range(1).select(F.explode(months).alias("__m")).select(
        (F.year("__m") * 10000 + F.month("__m") * 100 + 1).cast("int").alias("id_data")
    )


def monthly_sum(df: DataFrame, key: Column, value: str, alias: str) -> DataFrame:
    """Sum of a fact's value per month key, over non-null values."""
    return df.groupBy(key.cast("int").alias("id_data")).agg(money(F.sum(value)).alias(alias))


def monthly_pnl_cash(
    spark: SparkSession, cash_fact: DataFrame, expense_fact: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Cash unit P&L for every calendar month. Revenue and expenses are
    zero-filled before profit; margin is a ratio; growth is the change
    against the previous month (0 on the first, null on a zero base)."""
    revenue = monthly_sum(
        cash_fact.filter(in_calendar("id_data", settings)), month_key("id_data"), "valor_venda", "__rev"
    )
    costs = monthly_sum(
        expense_fact.filter((F.col("origem") == CASH_UNIT) & in_calendar("id_data", settings)),
        F.col("id_data"),
        "valor",
        "__exp",
    )
    months = densify(calendar_months(spark, settings), "id_data", revenue, costs)
    filled = months.select(
        "id_data",
        F.coalesce("__rev", F.lit(0).cast(MONEY_TYPE)).alias("receita_total"),
        F.coalesce("__exp", F.lit(0).cast(MONEY_TYPE)).alias("despesas_total"),
    ).withColumn("lucro", money(F.col("receita_total") - F.col("despesas_total")))
    return filled.select(
        "id_data",
        "receita_total",
        "despesas_total",
        "lucro",
        ratio(F.col("lucro"), F.col("receita_total")).alias("margem_lucro"),
        growth_ratio("lucro", "id_data", first=0.0).alias("evolucao_lucro"),
    )


def _contract_months(instalment_fact: DataFrame, settings: Settings) -> DataFrame:
    """Contract totals by first month and instalments by due month, from one pass over the sales.

    Sales are summed per first due day and number of instalments first, and
    only these sums are laid out over the months. ``ultimo_vencimento`` is the
    last due day in a row; days outside the calendar count towards its first or
    last month, without their amounts.
    """
    sums = instalment_fact.filter("data_primeira_parcela IS NOT NULL").groupBy("data_primeira_parcela", "num_parcelas").agg(
        F.sum("valor_total").alias("total"), F.sum("valor_parcela").alias("parcela")
    )
    # -1 stands for the contract, 0 and more for its instalments.
    count = F.greatest(F.coalesce("num_parcelas", F.lit(0)), F.lit(0))
    laid_out = sums.select("*", F.explode(F.sequence(F.lit(-1).cast("bigint"), count - 1)).alias("k"))
    due = F.add_months(key_to_date("data_primeira_parcela"), F.greatest("k", F.lit(0)).cast("int"))
    days = laid_out.withColumn("dia", date_key(due).cast("int"))
    in_range, is_due = in_calendar("dia", settings), F.col("k") >= 0
    within = F.greatest(F.lit(settings.calendar_start_key), F.least(F.lit(settings.calendar_end_key), F.col("dia")))
    return days.groupBy(month_key(within).cast("int").alias("id_data")).agg(
        money(F.sum(F.when(in_range & ~is_due, F.col("total")))).alias("receita_total"),
        money(F.sum(F.when(in_range & is_due, F.col("parcela")))).alias("parcelamentos_receber"),
        F.max(F.when(is_due, F.col("dia"))).alias("ultimo_vencimento"),
    )


def monthly_pnl_instalment(
    spark: SparkSession,
    instalment_fact: DataFrame,
    expense_fact: DataFrame,
    processor_fact: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Instalment unit P&L for every calendar month up to the last due date.

    A contract's whole total is booked in its first month. Adds receivables
    due and a second profit on processor billing (summed per month first).
    Nulls propagate through profit, margin and growth, then become 0.
    """
    booked = _contract_months(instalment_fact, settings)
    costs = monthly_sum(expense_fact.filter(F.col("origem") == INSTALMENT_UNIT), F.col("id_data"), "valor", "despesas_total")
    billed = monthly_sum(processor_fact, F.col("id_data"), "valor_faturado", "__fat")
    months = densify(calendar_months(spark, settings), "id_data", booked, costs, billed)
    # One row per calendar month; months after the last due date are left out.
    months = months.withColumn("__last", F.max("ultimo_vencimento").over(Window.partitionBy())).filter("id_data <= __last")
    base = months.select(
        "id_data",
        "receita_total",
        "despesas_total",
        "parcelamentos_receber",
        F.coalesce("__fat", F.lit(0).cast(MONEY_TYPE)).alias("faturamento_pagseguro"),
    ).select(
        "*",
        money(F.col("receita_total") - F.col("despesas_total")).alias("lucro"),
        money(F.col("faturamento_pagseguro") - F.col("despesas_total")).alias("lucro_pag"),
    )
    derived = base.select(
        "id_data",
        "receita_total",
        "despesas_total",
        "parcelamentos_receber",
        "faturamento_pagseguro",
        "lucro",
        ratio(F.col("lucro"), F.col("receita_total")).alias("margem_lucro"),
        growth_rounded("lucro", "id_data").alias("evolucao_lucro"),
        "lucro_pag",
        ratio(F.col("lucro_pag"), F.col("faturamento_pagseguro")).alias("margem_lucro_pag"),
        growth_rounded("lucro_pag", "id_data").alias("evolucao_lucro_pag"),
    )
    zero_money = {c: 0 for c in ("receita_total", "despesas_total", "parcelamentos_receber", "lucro", "lucro_pag")}
    zero_ratio = {c: 0.0 for c in ("margem_lucro", "evolucao_lucro", "margem_lucro_pag", "evolucao_lucro_pag")}
    return derived.fillna({**zero_money, **zero_ratio})


def monthly_pnl_consolidated(cash_monthly: DataFrame, instalment_monthly: DataFrame) -> DataFrame:
    """Both units per month: summed and truncated revenue, expenses and
    profit (profit summed, not recomputed); margin and growth in percent."""
    cols = ["receita_total", "despesas_total", "lucro"]
    merged = merge_periods(
        cash_monthly.select("id_data", *cols), instalment_monthly.select("id_data", *cols), "id_data"
    )

    def both(c: str) -> Column:
        total = F.coalesce(F.col(c + "_a"), F.lit(0)) + F.coalesce(F.col(c + "_b"), F.lit(0))
        return total.cast("bigint").alias(c)

    summed = merged.select("id_data", *[both(c) for c in cols])
    return summed.select(
        "id_data",
        *cols,
        (ratio(F.col("lucro"), F.col("receita_total")) * 100.0).alias("margem_lucro"),
        growth_percent("lucro", "id_data").alias("evolucao_lucro"),
    )


def annual_pnl(monthly: DataFrame, growth: str = "percent", integer: bool = False) -> DataFrame:
    """Yearly sums of a monthly P&L (profit summed, not recomputed), keyed
    ``yyyy0101``; margin in percent and growth in percent, either as
    ``lucro / prev * 100 - 100`` (``percent``) or ``(lucro / prev - 1) * 100``
    (``ratio``)."""
    cast = (lambda c: c.cast("bigint")) if integer else money
    years = monthly.groupBy(year_key("id_data").cast("int").alias("id_data")).agg(
        cast(F.sum("receita_total")).alias("receita_total"),
        cast(F.sum("despesas_total")).alias("despesas_total"),
        cast(F.sum("lucro")).alias("lucro"),
    )
    if growth == "percent":
        change = growth_percent("lucro", "id_data")
    else:
        change = (ratio(F.col("lucro"), previous("lucro", "id_data")) - 1.0) * 100.0
    return years.select(
        "id_data",
        "receita_total",
        "despesas_total",
        "lucro",
        (ratio(F.col("lucro"), F.col("receita_total")) * 100.0).alias("margem_lucro"),
        change.alias("evolucao_lucro"),
    )


def expense_statement(expense_fact: DataFrame) -> DataFrame:
    """Categorised expense lines, one per fact row, unchanged."""
    return expense_fact.select("id_despesa", "origem", "categoria", "nome_despesa", "valor", "id_data")


def seller_ranking_monthly(seller_daily: DataFrame) -> DataFrame:
    """Sale count and truncated contract total per seller and month, dense
    ranked within the month by the untruncated total, largest first."""
    monthly = seller_daily.groupBy("id_vendedor", month_key("id_data").cast("int").alias("id_data")).agg(
        F.sum("total_vendas").alias("total_vendas"), F.sum("valor_total").alias("__total")
    )
    return monthly.select(
        "id_vendedor",
        "total_vendas",
        F.col("__total").cast("bigint").alias("valor_parcelas_total"),
        "id_data",
        rank_within(["id_data"], "__total").alias("ranking"),
    )


def seller_ranking_month_end(seller_daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per seller and day of the last days of each month: count, truncated
    contract total and dense rank among that day's sellers."""
    days = seller_daily.filter(in_month_end(key_to_date("id_data"), settings.month_end_days))
    daily = days.groupBy("id_vendedor", F.col("id_data").cast("int").alias("id_data")).agg(
        F.sum("total_vendas").alias("total_vendas"), F.sum("valor_total").alias("__total")
    )
    return daily.select(
        "id_vendedor",
        "id_data",
        "total_vendas",
        F.col("__total").cast("bigint").alias("valor_total"),
        rank_within(["id_data"], "__total").alias("ranking"),
    )


def seller_daily_report(seller_daily: DataFrame, sellers: DataFrame) -> DataFrame:
    """The daily seller fact with the seller's name and a truncated total."""
    named = lookup(seller_daily, sellers, "id_vendedor", "id_vendedor", ["nome_vendedor"])
    return named.select(
        "id_vendedor",
        F.col("id_data").cast("int").alias("id_data"),
        "total_vendas",
        F.col("valor_total").cast("bigint").alias("valor_total"),
        "valor_parcela",
        "nome_vendedor",
    )


def attainment_tier(actual: Column, first: Column, second: Column) -> Column:
    """2 when the actual reaches the second target, 1 when it reaches only
    the first, else 0 (also when the second target is null)."""
    return (
        F.when(actual >= second, F.lit(2))
        .when((actual >= first) & (actual < second), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


_TARGET_COLS = ["id_data", "meta_vendas_1_cum", "meta_vendas_2_cum", "meta_vendas_1_mes", "meta_vendas_2_mes"]


def target_attainment_instalment(targets: DataFrame, instalment_fact: DataFrame) -> DataFrame:
    """Monthly and year-to-date sale counts of the instalment unit against
    its targets, each graded 0, 1 or 2. Sales are counted per month first;
    the year-to-date count sums the months from January, so months without
    sales do not reset it."""
    unit = targets.filter(F.col("unidade") == INSTALMENT_UNIT).select(*_TARGET_COLS)
    per_month = (
        instalment_fact.filter(F.col("data_primeira_parcela").isNotNull())
        .groupBy(month_key("data_primeira_parcela").cast("int").alias("__m"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    months = unit.select("id_data").distinct().filter(F.col("id_data").isNotNull())
    same_year = (F.col("__m") / 10000).cast("int") == (F.col("id_data") / 10000).cast("int")
    counted = (
        months.join(F.broadcast(per_month), same_year & (F.col("__m") <= F.col("id_data")))
        .groupBy("id_data")
        .agg(
            F.sum(F.when(F.col("__m") == F.col("id_data"), F.col("__n")).otherwise(0)).alias("__mes"),
            F.sum("__n").alias("__cum"),
        )
    )
    joined = unit.join(counted, "id_data", "left")
    mes = F.coalesce(F.col("__mes"), F.lit(0)).cast("bigint")
    cum = F.coalesce(F.col("__cum"), F.lit(0)).cast("bigint")
    graded = joined.select(*_TARGET_COLS, mes.alias("vendas_mes"), cum.alias("vendas_cum"))
    return graded.select(
        *_TARGET_COLS,
        "vendas_mes",
        "vendas_cum",
        attainment_tier(F.col("vendas_cum"), F.col("meta_vendas_1_cum"), F.col("meta_vendas_2_cum")).alias(
            "meta_cum_atingida"
        ),
        attainment_tier(F.col("vendas_mes"), F.col("meta_vendas_1_mes"), F.col("meta_vendas_2_mes")).alias(
            "meta_mes_atingida"
        ),
    )


def target_attainment_cash(targets: DataFrame) -> DataFrame:
    """The cash unit's targets in the attainment layout; no sales are counted
    against them, so actual counts and grades are 0."""
    unit = targets.filter(F.col("unidade") == CASH_UNIT)
    return unit.select(
        *_TARGET_COLS,
        F.lit(0).cast("bigint").alias("vendas_mes"),
        F.lit(0).cast("bigint").alias("vendas_cum"),
        F.lit(0).cast("int").alias("meta_cum_atingida"),
        F.lit(0).cast("int").alias("meta_mes_atingida"),
    )


def cash_forecast_report(cash_forecast_fact: DataFrame) -> DataFrame:
    """The cash forecast fact, typed for the dashboard."""
    return cash_forecast_fact.select("id_data", "nome", "valor_receita_estimativa")


def processor_forecast_report(processor_forecast_fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Processor billing rows labelled actual up to the cutoff month, else
    forecast (a null date is a forecast)."""
    month = (F.col("id_data") / 100).cast("int")
    label = F.when(month <= settings.forecast_cutoff, F.lit(ACTUAL)).otherwise(F.lit(FORECAST))
    return processor_forecast_fact.select("id_data", "valor_receita_estimativa", label.alias("sinal"))
