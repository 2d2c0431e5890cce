"""Reference SQL of the gold marts, over the landed tables."""

from __future__ import annotations

from sheetstar.plans import silver_sql
from sheetstar.plans.sql_parts import calendar_months, compose, key_date, month_of, ratio, relation

PREV = "lag(lucro) OVER (ORDER BY id_data)"

relation(
    "monthly_pnl_cash",
    f"""WITH months AS ({calendar_months()}),
revenue AS (
  SELECT {month_of('id_data')} AS m, sum(valor_venda) AS s FROM fact_cash_sales
  WHERE id_data BETWEEN 20180101 AND 20301231 GROUP BY 1
), costs AS (
  SELECT id_data AS m, sum(valor) AS s FROM fact_expenses
  WHERE origem = 'Alucar' AND id_data BETWEEN 20180101 AND 20301231 GROUP BY 1
), filled AS (
  SELECT months.id_data, CAST(COALESCE(revenue.s, 0) AS DECIMAL(18,2)) AS receita_total,
    CAST(COALESCE(costs.s, 0) AS DECIMAL(18,2)) AS despesas_total
  FROM months LEFT JOIN revenue ON revenue.m = months.id_data LEFT JOIN costs ON costs.m = months.id_data
), profit AS (
  SELECT *, CAST(receita_total - despesas_total AS DECIMAL(18,2)) AS lucro FROM filled
)
SELECT id_data, receita_total, despesas_total, lucro, {ratio('lucro', 'receita_total')} AS margem_lucro,
  CASE WHEN row_number() OVER (ORDER BY id_data) = 1 THEN 0.0
       ELSE {ratio(f'lucro - {PREV}', PREV)} END AS evolucao_lucro
FROM profit""",
)
relation(
    "monthly_pnl_instalment",
    f"""WITH months AS (
  SELECT m.id_data FROM ({calendar_months()}) m WHERE m.id_data <= (SELECT max(id_data) FROM payment_schedule)
), revenue AS (
  SELECT {month_of('data_primeira_parcela')} AS m, sum(valor_total) AS s FROM fact_instalment_sales
  WHERE data_primeira_parcela BETWEEN 20180101 AND 20301231 GROUP BY 1
), costs AS (
  SELECT id_data AS m, sum(valor) AS s FROM fact_expenses WHERE origem = 'Consigcar' GROUP BY 1
), due AS (
  SELECT {month_of('id_data')} AS m, sum(valor) AS s FROM payment_schedule
  WHERE id_data BETWEEN 20180101 AND 20301231 GROUP BY 1
), billed AS (
  SELECT id_data AS m, sum(valor_faturado) AS s FROM fact_processor_revenue GROUP BY 1
), joined AS (
  SELECT months.id_data,
    CAST(revenue.s AS DECIMAL(18,2)) AS receita_total, CAST(costs.s AS DECIMAL(18,2)) AS despesas_total,
    CAST(due.s AS DECIMAL(18,2)) AS parcelamentos_receber,
    CAST(COALESCE(billed.s, 0) AS DECIMAL(18,2)) AS faturamento_pagseguro
  FROM months LEFT JOIN revenue ON revenue.m = months.id_data LEFT JOIN costs ON costs.m = months.id_data
  LEFT JOIN due ON due.m = months.id_data LEFT JOIN billed ON billed.m = months.id_data
), profit AS (
  SELECT *, CAST(receita_total - despesas_total AS DECIMAL(18,2)) AS lucro,
    CAST(faturamento_pagseguro - despesas_total AS DECIMAL(18,2)) AS lucro_pag FROM joined
), derived AS (
  SELECT id_data, receita_total, despesas_total, parcelamentos_receber, faturamento_pagseguro, lucro,
    {ratio('lucro', 'receita_total')} AS margem_lucro,
    round({ratio('lucro', PREV)} - 1, 6) AS evolucao_lucro,
    lucro_pag, {ratio('lucro_pag', 'faturamento_pagseguro')} AS margem_lucro_pag,
    round({ratio('lucro_pag', 'lag(lucro_pag) OVER (ORDER BY id_data)')} - 1, 6) AS evolucao_lucro_pag
  FROM profit
)
SELECT id_data, COALESCE(receita_total, 0) AS receita_total, COALESCE(despesas_total, 0) AS despesas_total,
  COALESCE(parcelamentos_receber, 0) AS parcelamentos_receber, faturamento_pagseguro,
  COALESCE(lucro, 0) AS lucro, COALESCE(margem_lucro, 0) AS margem_lucro, COALESCE(evolucao_lucro, 0) AS evolucao_lucro,
  COALESCE(lucro_pag, 0) AS lucro_pag, COALESCE(margem_lucro_pag, 0) AS margem_lucro_pag,
  COALESCE(evolucao_lucro_pag, 0) AS evolucao_lucro_pag
FROM derived""",
)
relation(
    "monthly_pnl_consolidated",
    f"""WITH merged AS (
  SELECT COALESCE(a.id_data, b.id_data) AS id_data,
    CAST(trunc(COALESCE(a.receita_total, 0) + COALESCE(b.receita_total, 0)) AS BIGINT) AS receita_total,
    CAST(trunc(COALESCE(a.despesas_total, 0) + COALESCE(b.despesas_total, 0)) AS BIGINT) AS despesas_total,
    CAST(trunc(COALESCE(a.lucro, 0) + COALESCE(b.lucro, 0)) AS BIGINT) AS lucro
  FROM monthly_pnl_cash a FULL OUTER JOIN monthly_pnl_instalment b ON a.id_data = b.id_data
)
SELECT id_data, receita_total, despesas_total, lucro, {ratio('lucro', 'receita_total')} * 100 AS margem_lucro,
  {ratio('lucro', PREV)} * 100 - 100 AS evolucao_lucro
FROM merged""",
)


def _annual(monthly: str, money_type: str, growth: str) -> str:
    return f"""WITH years AS (
  SELECT CAST(id_data // 10000 * 10000 + 101 AS INTEGER) AS id_data,
    CAST(sum(receita_total) AS {money_type}) AS receita_total,
    CAST(sum(despesas_total) AS {money_type}) AS despesas_total,
    CAST(sum(lucro) AS {money_type}) AS lucro
  FROM {monthly} GROUP BY 1
)
SELECT id_data, receita_total, despesas_total, lucro, {ratio('lucro', 'receita_total')} * 100 AS margem_lucro,
  {growth} AS evolucao_lucro
FROM years"""


relation("annual_pnl_cash", _annual("monthly_pnl_cash", "DECIMAL(18,2)", f"{ratio('lucro', PREV)} * 100 - 100"))
relation(
    "annual_pnl_instalment", _annual("monthly_pnl_instalment", "DECIMAL(18,2)", f"({ratio('lucro', PREV)} - 1) * 100")
)
relation("annual_pnl_consolidated", _annual("monthly_pnl_consolidated", "BIGINT", f"{ratio('lucro', PREV)} * 100 - 100"))
relation(
    "expense_statement",
    "SELECT id_despesa, origem, categoria, nome_despesa, valor, id_data FROM fact_expenses",
)
relation(
    "seller_ranking_monthly",
    f"""WITH monthly AS (
  SELECT id_vendedor, {month_of('id_data')} AS id_data, sum(total_vendas) AS tv, sum(valor_total) AS s
  FROM fact_seller_daily GROUP BY 1, 2
)
SELECT id_vendedor, CAST(tv AS BIGINT) AS total_vendas, CAST(trunc(s) AS BIGINT) AS valor_parcelas_total, id_data,
  CAST(dense_rank() OVER (PARTITION BY id_data ORDER BY s DESC NULLS LAST) AS INTEGER) AS ranking
FROM monthly""",
)
relation(
    "seller_ranking_month_end",
    f"""WITH daily AS (
  SELECT id_vendedor, CAST(id_data AS INTEGER) AS id_data, sum(total_vendas) AS tv, sum(valor_total) AS s
  FROM fact_seller_daily
  WHERE {key_date('id_data')} >= last_day({key_date('id_data')}) - INTERVAL 9 DAY
  GROUP BY 1, 2
)
SELECT id_vendedor, id_data, CAST(tv AS BIGINT) AS total_vendas, CAST(trunc(s) AS BIGINT) AS valor_total,
  CAST(dense_rank() OVER (PARTITION BY id_data ORDER BY s DESC NULLS LAST) AS INTEGER) AS ranking
FROM daily""",
)
relation(
    "seller_daily_report",
    """SELECT d.id_vendedor, CAST(d.id_data AS INTEGER) AS id_data, d.total_vendas,
  CAST(trunc(d.valor_total) AS BIGINT) AS valor_total, d.valor_parcela, s.nome_vendedor
FROM fact_seller_daily d LEFT JOIN dim_seller s ON d.id_vendedor = s.id_vendedor""",
)


def _tier(actual: str, first: str, second: str) -> str:
    return f"CAST(CASE WHEN {actual} >= {second} THEN 2 WHEN {actual} >= {first} AND {actual} < {second} THEN 1 ELSE 0 END AS INTEGER)"


_TARGETS = "t.id_data, t.meta_vendas_1_cum, t.meta_vendas_2_cum, t.meta_vendas_1_mes, t.meta_vendas_2_mes"
relation(
    "target_attainment_instalment",
    f"""WITH per_month AS (
  SELECT {month_of('data_primeira_parcela')} AS m, count(*) AS n FROM fact_instalment_sales
  WHERE data_primeira_parcela IS NOT NULL GROUP BY 1
), counted AS (
  SELECT {_TARGETS},
    CAST(COALESCE((SELECT sum(n) FROM per_month p WHERE p.m = t.id_data), 0) AS BIGINT) AS vendas_mes,
    CAST(COALESCE((SELECT sum(n) FROM per_month p WHERE p.m // 10000 = t.id_data // 10000 AND p.m <= t.id_data), 0)
      AS BIGINT) AS vendas_cum
  FROM fact_targets t WHERE t.unidade = 'Consigcar'
)
SELECT *, {_tier('vendas_cum', 'meta_vendas_1_cum', 'meta_vendas_2_cum')} AS meta_cum_atingida,
  {_tier('vendas_mes', 'meta_vendas_1_mes', 'meta_vendas_2_mes')} AS meta_mes_atingida
FROM counted""",
)
relation(
    "target_attainment_cash",
    f"""SELECT {_TARGETS}, CAST(0 AS BIGINT) AS vendas_mes, CAST(0 AS BIGINT) AS vendas_cum,
  CAST(0 AS INTEGER) AS meta_cum_atingida, CAST(0 AS INTEGER) AS meta_mes_atingida
FROM fact_targets t WHERE t.unidade = 'Alucar'""",
)
relation("cash_forecast_report", "SELECT id_data, nome, valor_receita_estimativa FROM fact_cash_forecast")
relation(
    "processor_forecast_report",
    """SELECT id_data, valor_receita_estimativa,
  CASE WHEN id_data // 100 <= 202505 THEN 'realizada' ELSE 'estimada' END AS sinal
FROM fact_processor_forecast""",
)

assert silver_sql.FACT_EXPENSES_SQL
MONTHLY_PNL_CASH_SQL = compose("monthly_pnl_cash")
MONTHLY_PNL_INSTALMENT_SQL = compose("monthly_pnl_instalment")
MONTHLY_PNL_CONSOLIDATED_SQL = compose("monthly_pnl_consolidated")
ANNUAL_PNL_CASH_SQL = compose("annual_pnl_cash")
ANNUAL_PNL_INSTALMENT_SQL = compose("annual_pnl_instalment")
ANNUAL_PNL_CONSOLIDATED_SQL = compose("annual_pnl_consolidated")
EXPENSE_STATEMENT_SQL = compose("expense_statement")
SELLER_RANKING_MONTHLY_SQL = compose("seller_ranking_monthly")
SELLER_RANKING_MONTH_END_SQL = compose("seller_ranking_month_end")
SELLER_DAILY_REPORT_SQL = compose("seller_daily_report")
TARGET_ATTAINMENT_INSTALMENT_SQL = compose("target_attainment_instalment")
TARGET_ATTAINMENT_CASH_SQL = compose("target_attainment_cash")
CASH_FORECAST_REPORT_SQL = compose("cash_forecast_report")
PROCESSOR_FORECAST_REPORT_SQL = compose("processor_forecast_report")
