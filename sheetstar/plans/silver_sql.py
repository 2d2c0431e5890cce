"""Reference SQL of the silver star schema, over the landed tables."""

from __future__ import annotations

from sheetstar.plans import bronze_sql
from sheetstar.plans.sql_parts import category, compose, key, key_date, money, month_number, relation

relation(
    "dim_customer",
    """WITH names AS (
  SELECT nome, whatsapp, 1 AS inst FROM bronze_instalment_sales
  UNION ALL SELECT nome, NULL, 0 FROM bronze_cash_sales
), grouped AS (
  SELECT nome, max(inst) AS inst, min(CASE WHEN inst = 1 THEN whatsapp END) AS whatsapp FROM names GROUP BY nome
)
SELECT CAST(row_number() OVER (ORDER BY nome ASC NULLS FIRST) - 1 AS INTEGER) AS id_cliente, nome AS nome_cliente,
  whatsapp, CASE WHEN inst = 1 THEN 'Consigcar' ELSE 'Alucar' END AS empresa
FROM grouped""",
)
relation(
    "dim_seller",
    """SELECT CAST(row_number() OVER (ORDER BY nome_vendedor ASC NULLS FIRST) - 1 AS BIGINT) AS id_vendedor, nome_vendedor
FROM (SELECT DISTINCT vendedor AS nome_vendedor FROM bronze_instalment_sales)""",
)
relation(
    "dim_calendar",
    """SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS id_data, CAST(d AS DATE) AS data,
  day(d) AS dia, month(d) AS mes, year(d) AS ano, monthname(d) AS nome_mes, dayname(d) AS dia_da_semana,
  quarter(d) AS trimestre
FROM (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)""",
)
relation(
    "fact_expenses",
    f"""WITH rows AS (
  SELECT arquivo, linha, coluna, unidade AS origem, {category('despesa')} AS categoria, despesa AS nome_despesa,
    {money('valor')} AS valor,
    CAST(2025 * 10000 + {month_number('mes')} * 100 + 1 AS INTEGER) AS id_data
  FROM bronze_expenses
)
SELECT CAST(row_number() OVER (ORDER BY nome_despesa NULLS FIRST, origem NULLS FIRST, id_data NULLS FIRST,
    valor NULLS FIRST, arquivo, linha, coluna) - 1 AS INTEGER) AS id_despesa,
  origem, categoria, nome_despesa, valor, id_data
FROM rows""",
)
relation(
    "fact_processor_revenue",
    f"""WITH rows AS (
  SELECT arquivo, linha, data, {money('valor')} AS valor_faturado FROM bronze_processor_revenue
)
SELECT CAST(row_number() OVER (ORDER BY data NULLS FIRST, valor_faturado NULLS FIRST, arquivo, linha) - 1 AS INTEGER)
    AS id_faturamento,
  CAST({key('data')} // 100 * 100 + 1 AS INTEGER) AS id_data, valor_faturado
FROM rows""",
)
relation(
    "fact_cash_sales",
    f"""SELECT CAST(row_number() OVER (ORDER BY c.data NULLS FIRST, c.nome NULLS FIRST, c.arquivo, c.linha) AS INTEGER)
    AS id_venda_alucar,
  d.id_cliente, {key('c.data')} AS id_data, {money('c.valor_receita')} AS valor_venda
FROM bronze_cash_sales c LEFT JOIN dim_customer d ON c.nome = d.nome_cliente""",
)
relation(
    "fact_instalment_sales",
    f"""SELECT CAST(row_number() OVER (ORDER BY b.nome NULLS FIRST, b.arquivo, b.linha) AS INTEGER) AS id_venda_consigcar,
  dc.id_cliente, b.tipo_produto, ds.id_vendedor, b.quantidade_de_vezes AS num_parcelas, b.valor_parcela,
  TRY_CAST(b.quantidade_de_vezes * b.valor_parcela AS DECIMAL(18,2)) AS valor_total,
  {key('b.data_do_pagamento')} AS data_primeira_parcela,
  CASE WHEN b.data_do_pagamento IS NOT NULL AND b.quantidade_de_vezes IS NOT NULL THEN
    {key('CAST(b.data_do_pagamento + to_months(CAST(b.quantidade_de_vezes - 1 AS INTEGER)) AS DATE)')} END
    AS data_ultima_parcela
FROM bronze_instalment_sales b
LEFT JOIN dim_customer dc ON b.nome = dc.nome_cliente
LEFT JOIN dim_seller ds ON b.vendedor = ds.nome_vendedor""",
)
relation(
    "fact_seller_daily",
    """SELECT id_vendedor, CAST(data_primeira_parcela AS BIGINT) AS id_data, valor_parcela,
  count(*) AS total_vendas, CAST(sum(valor_total) AS DECIMAL(18,2)) AS valor_total
FROM fact_instalment_sales
WHERE data_primeira_parcela BETWEEN 20180101 AND 20301231
GROUP BY id_vendedor, data_primeira_parcela, valor_parcela""",
)
relation(
    "payment_schedule",
    f"""SELECT f.id_venda_consigcar, f.valor_parcela AS valor,
  {key(f"CAST({key_date('f.data_primeira_parcela')} + to_months(CAST(i.i AS INTEGER)) AS DATE)")} AS id_data
FROM fact_instalment_sales f, LATERAL (SELECT unnest(range(0, f.num_parcelas)) AS i) i
WHERE f.num_parcelas >= 1 AND f.data_primeira_parcela IS NOT NULL""",
)
relation(
    "fact_targets",
    f"""WITH units AS (
  SELECT 'Alucar' AS unidade, {key('data')} AS id_data, meta_1_alucar AS c1, meta_2_alucar AS c2 FROM bronze_targets
  UNION ALL
  SELECT 'Consigcar', {key('data')}, meta_1_consigcar, meta_2_consigcar FROM bronze_targets
)
SELECT unidade, id_data, c1 AS meta_vendas_1_cum, c2 AS meta_vendas_2_cum,
  CASE WHEN id_data IS NULL OR lag(c1) OVER w IS NULL THEN c1 ELSE c1 - lag(c1) OVER w END AS meta_vendas_1_mes,
  CASE WHEN id_data IS NULL OR lag(c2) OVER w IS NULL THEN c2 ELSE c2 - lag(c2) OVER w END AS meta_vendas_2_mes
FROM units
WINDOW w AS (PARTITION BY unidade, id_data // 10000 ORDER BY id_data)""",
)
relation(
    "fact_cash_forecast",
    f"""SELECT {key('data')} AS id_data, nome, {money('valor_receita')} AS valor_receita_estimativa
FROM bronze_cash_forecast""",
)
relation(
    "fact_processor_forecast",
    f"SELECT {key('data')} AS id_data, {money('valor')} AS valor_receita_estimativa FROM bronze_processor_forecast",
)

# The silver relations build on the bronze ones.
assert bronze_sql.CASH_SALES_SQL
DIM_CUSTOMER_SQL = compose("dim_customer")
DIM_SELLER_SQL = compose("dim_seller")
FACT_EXPENSES_SQL = compose("fact_expenses")
FACT_PROCESSOR_REVENUE_SQL = compose("fact_processor_revenue")
FACT_CASH_SALES_SQL = compose("fact_cash_sales")
FACT_INSTALMENT_SALES_SQL = compose("fact_instalment_sales")
FACT_SELLER_DAILY_SQL = compose("fact_seller_daily")
PAYMENT_SCHEDULE_SQL = compose("payment_schedule")
FACT_TARGETS_SQL = compose("fact_targets")
FACT_CASH_FORECAST_SQL = compose("fact_cash_forecast")
FACT_PROCESSOR_FORECAST_SQL = compose("fact_processor_forecast")
