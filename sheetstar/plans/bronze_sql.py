"""Reference SQL of the bronze tables, over the landed tables."""

from __future__ import annotations

from sheetstar.plans.sql_parts import compose, date_text, integer, money, relation


def _cash_lines(include_forecast: bool) -> str:
    forecast = "" if include_forecast else " AND c0 IS DISTINCT FROM 'Estimativa'"
    return f"""SELECT arquivo, linha, c0 AS nome, {date_text('c1')} AS data, {integer('c2')} AS mes,
  {integer('c3')} AS ano, c4 AS valor_receita
FROM revenue_sheet_cells
WHERE linha >= 1 AND c1 IS NOT NULL AND c2 IS NOT NULL{forecast}"""


relation("bronze_cash_sales", _cash_lines(False))
relation("bronze_cash_forecast", _cash_lines(True))
relation(
    "bronze_processor_revenue",
    f"""SELECT arquivo, linha, {date_text('c1')} AS data, c7 AS valor
FROM revenue_sheet_cells
WHERE linha >= 1 AND c1 IS NOT NULL AND c2 IS NOT NULL AND c7 IS NOT NULL""",
)
# The date repair is stated as the sequential rule it is: each blank date is
# the previous line's repaired date plus one month (a copy on line 1).
relation(
    "bronze_processor_forecast",
    f"""WITH RECURSIVE lines AS (
  SELECT arquivo, linha, {date_text('c1')} AS parsed, c7 AS valor,
    row_number() OVER (PARTITION BY arquivo ORDER BY linha) - 1 AS pos
  FROM revenue_sheet_cells WHERE linha >= 1 AND c6 = 'Pagseguro'
), repaired AS (
  SELECT arquivo, linha, valor, pos, parsed AS data FROM lines WHERE pos = 0
  UNION ALL
  SELECT l.arquivo, l.linha, l.valor, l.pos,
    COALESCE(l.parsed, CASE WHEN l.pos = 1 THEN r.data ELSE CAST(r.data + INTERVAL 1 MONTH AS DATE) END)
  FROM repaired r JOIN lines l ON l.arquivo = r.arquivo AND l.pos = r.pos + 1
)
SELECT arquivo, linha, CAST(data AS DATE) AS data, valor FROM repaired""",
)
_MONTH_LABEL = " ".join(f"WHEN {k} THEN h.c{k}" for k in range(1, 13))
_MONTH_CELL = " ".join(f"WHEN {k} THEN b.c{k}" for k in range(1, 13))
relation(
    "bronze_expenses",
    f"""WITH marker AS (
  SELECT arquivo, min(linha) AS t FROM expense_sheet_cells
  WHERE linha > 1 AND contains(c0, 'TOTAL') GROUP BY arquivo
), last_line AS (
  SELECT arquivo, max(linha) AS last FROM expense_sheet_cells GROUP BY arquivo
), blocks AS (
  SELECT e.*, CASE WHEN e.linha >= 2 AND e.linha < m.t THEN 1
                   WHEN e.linha >= m.t + 4 AND e.linha < l.last THEN 2 END AS bloco
  FROM expense_sheet_cells e JOIN marker m USING (arquivo) JOIN last_line l USING (arquivo)
)
SELECT b.arquivo, b.linha, CAST(k.coluna AS INTEGER) AS coluna,
  CASE WHEN b.bloco = 1 THEN 'Alucar' ELSE 'Consigcar' END AS unidade, b.c0 AS despesa,
  CASE k.coluna {_MONTH_LABEL} END AS mes, CASE k.coluna {_MONTH_CELL} END AS valor
FROM blocks b
LEFT JOIN (SELECT * FROM expense_sheet_cells WHERE linha = 1) h ON h.arquivo = b.arquivo
CROSS JOIN (SELECT unnest(range(1, 13)) AS coluna) k
WHERE b.bloco IS NOT NULL""",
)


def _count(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 0 ELSE {integer(c)} END"


relation(
    "bronze_targets",
    f"""WITH data_lines AS (
  SELECT * FROM target_sheet_cells WHERE linha >= 3
), bounds AS (
  SELECT arquivo, min(linha) AS first, max(linha) AS last FROM data_lines GROUP BY arquivo
), years AS (
  SELECT d.arquivo, {integer('d.c0')} AS ano FROM data_lines d JOIN bounds b ON d.arquivo = b.arquivo AND d.linha = b.first
), typed AS (
  SELECT d.arquivo, d.linha, y.ano, {integer('d.c1')} AS mes,
    {_count('d.c2')} AS meta_1_alucar, {_count('d.c3')} AS meta_2_alucar,
    {_count('d.c5')} AS meta_1_consigcar, {_count('d.c6')} AS meta_2_consigcar
  FROM data_lines d JOIN bounds b USING (arquivo) LEFT JOIN years y USING (arquivo)
  WHERE d.linha < b.last
)
SELECT *, CASE WHEN mes BETWEEN 1 AND 12 AND ano IS NOT NULL THEN make_date(ano, mes, 1) END AS data FROM typed""",
)
relation(
    "bronze_instalment_sales",
    f"""SELECT arquivo, linha,
  COALESCE(data_do_pagamento, {date_text('data_do_pagamento_texto')}) AS data_do_pagamento,
  tipo_produto, nome, whatsapp, quantidade_de_vezes,
  CASE WHEN valor_parcela_num IS NOT NULL THEN CAST(round(valor_parcela_num, 2) AS DECIMAL(18,2))
       ELSE {money('valor_parcela_texto')} END AS valor_parcela,
  vendedor, comentarios
FROM (SELECT DISTINCT ON (arquivo, linha) * FROM instalment_sales_rows)""",
)
relation(
    "bronze_budget",
    "SELECT cod_grupo, grupo, conta, competencia, valor_orcado, observacao FROM budget_rows",
)

CASH_SALES_SQL = compose("bronze_cash_sales")
CASH_FORECAST_SQL = compose("bronze_cash_forecast")
PROCESSOR_REVENUE_SQL = compose("bronze_processor_revenue")
PROCESSOR_FORECAST_SQL = compose("bronze_processor_forecast")
EXPENSES_SQL = compose("bronze_expenses")
TARGETS_SQL = compose("bronze_targets")
INSTALMENT_SALES_SQL = compose("bronze_instalment_sales")
BUDGET_SQL = compose("bronze_budget")
