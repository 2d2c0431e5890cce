"""Reference SQL of the analysis reports, over the landed tables."""

from __future__ import annotations

from sheetstar.plans import gold_sql
from sheetstar.plans.sql_parts import compose, key_date, month_of, ratio, relation

relation(
    "seller_sales_by_quarter",
    """SELECT s.nome_vendedor, c.ano, c.trimestre, count(*) AS vendas, CAST(sum(f.valor_total) AS DECIMAL(18,2)) AS valor_total
FROM fact_instalment_sales f
JOIN dim_seller s ON f.id_vendedor = s.id_vendedor
JOIN dim_calendar c ON f.data_primeira_parcela = c.id_data
GROUP BY 1, 2, 3""",
)
relation(
    "receivables_aging_by_seller",
    f"""WITH due AS (
  SELECT f.id_vendedor, f.valor_parcela,
    CAST({key_date('f.data_primeira_parcela')} + to_months(CAST(i.i AS INTEGER)) AS DATE) AS vencimento
  FROM fact_instalment_sales f, LATERAL (SELECT unnest(range(0, f.num_parcelas)) AS i) i
  WHERE f.num_parcelas >= 1 AND f.data_primeira_parcela IS NOT NULL
), ahead AS (
  SELECT *, (year(vencimento) * 12 + month(vencimento)) - (2025 * 12 + 12) AS m FROM due
  WHERE vencimento > DATE '2025-12-31'
)
SELECT id_vendedor,
  CASE WHEN m <= 3 THEN '0-3' WHEN m <= 6 THEN '4-6' WHEN m <= 12 THEN '7-12' ELSE '13+' END AS faixa,
  count(*) AS parcelas, CAST(sum(valor_parcela) AS DECIMAL(18,2)) AS valor
FROM ahead GROUP BY 1, 2""",
)
relation(
    "expense_category_monthly",
    """SELECT origem, categoria, id_data, CAST(sum(valor) AS DECIMAL(18,2)) AS total, count(*) AS linhas
FROM fact_expenses WHERE id_data IS NOT NULL GROUP BY 1, 2, 3""",
)
relation(
    "actual_vs_forecast_cash_monthly",
    f"""WITH monthly AS (
  SELECT {month_of('id_data')} AS id_data,
    CAST(sum(CASE WHEN nome IS DISTINCT FROM 'Estimativa' THEN valor_receita_estimativa END) AS DECIMAL(18,2)) AS realizado,
    CAST(sum(CASE WHEN nome = 'Estimativa' THEN valor_receita_estimativa END) AS DECIMAL(18,2)) AS estimado
  FROM fact_cash_forecast WHERE id_data IS NOT NULL GROUP BY 1
)
SELECT id_data, realizado, estimado, CAST(realizado - estimado AS DECIMAL(18,2)) AS diferenca FROM monthly""",
)
relation(
    "processor_vs_receivables_reconciliation",
    f"""WITH billed AS (
  SELECT id_data, sum(valor_faturado) AS s FROM fact_processor_revenue WHERE id_data IS NOT NULL GROUP BY 1
), due AS (
  SELECT {month_of('id_data')} AS id_data, sum(valor) AS s FROM payment_schedule WHERE id_data IS NOT NULL GROUP BY 1
), merged AS (
  SELECT COALESCE(b.id_data, d.id_data) AS id_data, CAST(COALESCE(b.s, 0) AS DECIMAL(18,2)) AS faturado,
    CAST(COALESCE(d.s, 0) AS DECIMAL(18,2)) AS a_receber
  FROM billed b FULL OUTER JOIN due d ON b.id_data = d.id_data
)
SELECT id_data, faturado, a_receber, CAST(faturado - a_receber AS DECIMAL(18,2)) AS diferenca FROM merged""",
)
relation(
    "product_type_monthly_mix",
    f"""WITH monthly AS (
  SELECT tipo_produto, {month_of('data_primeira_parcela')} AS id_data, count(*) AS vendas,
    CAST(sum(valor_total) AS DECIMAL(18,2)) AS valor_total
  FROM fact_instalment_sales WHERE data_primeira_parcela IS NOT NULL GROUP BY 1, 2
)
SELECT *, {ratio('valor_total', 'sum(valor_total) OVER (PARTITION BY id_data)')} AS participacao FROM monthly""",
)
relation(
    "seller_monthly_share",
    f"""WITH monthly AS (
  SELECT id_vendedor, {month_of('id_data')} AS id_data, CAST(sum(total_vendas) AS BIGINT) AS total_vendas,
    CAST(sum(valor_total) AS DECIMAL(18,2)) AS valor_total
  FROM fact_seller_daily GROUP BY 1, 2
)
SELECT *, {ratio('valor_total', 'sum(valor_total) OVER (PARTITION BY id_data)')} AS participacao FROM monthly""",
)
relation(
    "month_end_sales_share",
    f"""WITH monthly AS (
  SELECT id_vendedor, {month_of('id_data')} AS id_data, CAST(sum(total_vendas) AS BIGINT) AS vendas_mes,
    CAST(COALESCE(sum(CASE WHEN {key_date('id_data')} >= last_day({key_date('id_data')}) - INTERVAL 9 DAY
      THEN total_vendas END), 0) AS BIGINT) AS vendas_fim_mes
  FROM fact_seller_daily GROUP BY 1, 2
)
SELECT *, {ratio('vendas_fim_mes', 'vendas_mes')} AS participacao_fim_mes FROM monthly""",
)
relation(
    "repeat_customers_monthly",
    f"""WITH sales AS (
  SELECT id_cliente, id_data AS d FROM fact_cash_sales
  UNION ALL SELECT id_cliente, data_primeira_parcela FROM fact_instalment_sales
), pairs AS (
  SELECT DISTINCT id_cliente, {month_of('d')} AS id_data FROM sales WHERE id_cliente IS NOT NULL AND d IS NOT NULL
), firsts AS (
  SELECT id_cliente, min(id_data) AS first FROM pairs GROUP BY 1
)
SELECT p.id_data, count(*) AS clientes, count(*) FILTER (WHERE p.id_data > f.first) AS recorrentes,
  count(*) - count(*) FILTER (WHERE p.id_data > f.first) AS novos
FROM pairs p JOIN firsts f USING (id_cliente) GROUP BY 1""",
)
relation(
    "customer_value_both_units",
    """WITH cash AS (
  SELECT id_cliente, count(*) AS n, sum(valor_venda) AS v, min(id_data) AS lo, max(id_data) AS hi
  FROM fact_cash_sales WHERE id_cliente IS NOT NULL GROUP BY 1
), inst AS (
  SELECT id_cliente, count(*) AS n, sum(valor_total) AS v, min(data_primeira_parcela) AS lo,
    max(data_primeira_parcela) AS hi
  FROM fact_instalment_sales WHERE id_cliente IS NOT NULL GROUP BY 1
)
SELECT COALESCE(c.id_cliente, i.id_cliente) AS id_cliente, d.nome_cliente,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS vendas_alucar, CAST(c.v AS DECIMAL(18,2)) AS valor_alucar,
  CAST(COALESCE(i.n, 0) AS BIGINT) AS vendas_consig, CAST(i.v AS DECIMAL(18,2)) AS valor_consig,
  CASE WHEN c.lo IS NULL THEN i.lo WHEN i.lo IS NULL THEN c.lo ELSE least(c.lo, i.lo) END AS primeira_compra,
  CASE WHEN c.hi IS NULL THEN i.hi WHEN i.hi IS NULL THEN c.hi ELSE greatest(c.hi, i.hi) END AS ultima_compra
FROM cash c FULL OUTER JOIN inst i ON c.id_cliente = i.id_cliente
LEFT JOIN dim_customer d ON d.id_cliente = COALESCE(c.id_cliente, i.id_cliente)""",
)
relation(
    "weekday_sales_profile",
    """WITH sales AS (
  SELECT 'Alucar' AS unidade, id_data, valor_venda AS v FROM fact_cash_sales
  UNION ALL SELECT 'Consigcar', data_primeira_parcela, valor_total FROM fact_instalment_sales
)
SELECT s.unidade, c.dia_da_semana, count(*) AS vendas, CAST(sum(s.v) AS DECIMAL(18,2)) AS valor
FROM sales s JOIN dim_calendar c ON s.id_data = c.id_data GROUP BY 1, 2""",
)
relation(
    "late_file_arrivals",
    """WITH sales AS (
  SELECT *, regexp_extract(arquivo, '(\\d{6})\\.[^./]*$', 1) AS p FROM landing_log WHERE tipo = 'vendas_consig'
)
SELECT id_carga, arquivo, CASE WHEN p <> '' THEN CAST(p AS INTEGER) END AS competencia, recebido_em,
  CASE WHEN p <> '' THEN CAST(floor(epoch(recebido_em - CAST(strptime(p || '01', '%Y%m%d') + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400) AS INTEGER) END
    AS dias_atraso,
  CAST(row_number() OVER (PARTITION BY arquivo ORDER BY recebido_em, id_carga) AS INTEGER) AS vez
FROM sales""",
)

assert gold_sql.MONTHLY_PNL_CASH_SQL
SELLER_SALES_BY_QUARTER_SQL = compose("seller_sales_by_quarter")
RECEIVABLES_AGING_BY_SELLER_SQL = compose("receivables_aging_by_seller")
EXPENSE_CATEGORY_MONTHLY_SQL = compose("expense_category_monthly")
ACTUAL_VS_FORECAST_CASH_MONTHLY_SQL = compose("actual_vs_forecast_cash_monthly")
PROCESSOR_VS_RECEIVABLES_RECONCILIATION_SQL = compose("processor_vs_receivables_reconciliation")
PRODUCT_TYPE_MONTHLY_MIX_SQL = compose("product_type_monthly_mix")
SELLER_MONTHLY_SHARE_SQL = compose("seller_monthly_share")
MONTH_END_SALES_SHARE_SQL = compose("month_end_sales_share")
REPEAT_CUSTOMERS_MONTHLY_SQL = compose("repeat_customers_monthly")
CUSTOMER_VALUE_BOTH_UNITS_SQL = compose("customer_value_both_units")
WEEKDAY_SALES_PROFILE_SQL = compose("weekday_sales_profile")
LATE_FILE_ARRIVALS_SQL = compose("late_file_arrivals")
