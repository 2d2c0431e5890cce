"""Reference SQL of the data-quality checks, over the landed tables."""

from __future__ import annotations

from sheetstar.functions.categories import known_items
from sheetstar.plans import silver_sql
from sheetstar.plans.quality import FOREIGN_KEYS, PRIMARY_KEYS
from sheetstar.plans.sql_parts import compose, date_text, money, month_number, relation

_EXPENSE_CELLS = ", ".join(f"c{k}" for k in range(1, 13))

relation(
    "money_text_parse",
    f"""WITH texts AS (
  SELECT unnest([c4, c7]) AS texto FROM revenue_sheet_cells WHERE linha >= 1
  UNION SELECT unnest([{_EXPENSE_CELLS}]) FROM expense_sheet_cells WHERE linha >= 2
  UNION SELECT valor_parcela_texto FROM instalment_sales_rows
)
SELECT texto, {money('texto')} AS valor FROM texts WHERE texto IS NOT NULL""",
)
relation(
    "date_text_parse",
    f"""WITH texts AS (
  SELECT c1 AS texto FROM revenue_sheet_cells WHERE linha >= 1
  UNION SELECT data_do_pagamento_texto FROM instalment_sales_rows
)
SELECT texto, {date_text('texto')} AS data FROM texts WHERE texto IS NOT NULL""",
)
relation(
    "month_name_parse",
    f"""WITH labels AS (
  SELECT DISTINCT unnest([{_EXPENSE_CELLS}]) AS rotulo FROM expense_sheet_cells WHERE linha = 1
)
SELECT rotulo, CAST({month_number('rotulo')} AS INTEGER) AS mes,
  CASE WHEN {month_number('rotulo')} IS NOT NULL THEN make_date(2025, {month_number('rotulo')}, 1) END AS data
FROM labels WHERE rotulo IS NOT NULL""",
)


def _header(table: str, line: int, cells: int) -> str:
    return (
        f"SELECT arquivo, CAST(k.k AS INTEGER) AS posicao, "
        f"list_extract([{', '.join(f'c{i}' for i in range(cells))}], k.k + 1) AS rotulo "
        f"FROM {table} CROSS JOIN (SELECT unnest(range(0, {cells})) AS k) k WHERE linha = {line}"
    )


relation(
    "clean_sheet_headers",
    f"""WITH headers AS (
  {_header('revenue_sheet_cells', 0, 8)}
  UNION ALL {_header('expense_sheet_cells', 1, 13)}
  UNION ALL {_header('target_sheet_cells', 2, 7)}
), named AS (
  SELECT arquivo, posicao, regexp_replace(rotulo, '[\\n \\t,;{{}}()=]', '_', 'g') AS nome
  FROM headers WHERE rotulo IS NOT NULL AND trim(rotulo) <> ''
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY arquivo, nome ORDER BY posicao) - 1 AS n FROM named
)
SELECT arquivo, posicao, CASE WHEN n = 0 THEN nome ELSE nome || '.' || CAST(n AS VARCHAR) END AS nome_coluna
FROM numbered""",
)
_KNOWN = ", ".join(f"({item!r}, {cat!r})" for item, cat in known_items())
relation(
    "expense_item_spelling_issues",
    f"""WITH known AS (
  SELECT item AS item_conhecido, cat AS categoria_esperada, strip_accents(lower(trim(item))) AS f
  FROM (VALUES {_KNOWN}) v(item, cat)
), unique_fold AS (
  SELECT f, min(item_conhecido) AS item_conhecido, min(categoria_esperada) AS categoria_esperada
  FROM known GROUP BY f HAVING count(*) = 1
), items AS (
  SELECT despesa, count(*) AS ocorrencias FROM bronze_expenses WHERE despesa IS NOT NULL GROUP BY 1
)
SELECT i.despesa, u.item_conhecido, u.categoria_esperada, i.ocorrencias
FROM items i JOIN unique_fold u ON strip_accents(lower(trim(i.despesa))) = u.f
WHERE i.despesa NOT IN (SELECT item_conhecido FROM known)""",
)
relation(
    "duplicate_sale_rows_report",
    """WITH rows AS (SELECT DISTINCT ON (arquivo, linha) * FROM instalment_sales_rows),
sets AS (
  SELECT arquivo, list(linha ORDER BY linha) AS linhas FROM rows
  GROUP BY arquivo, data_do_pagamento, data_do_pagamento_texto, tipo_produto, nome, whatsapp, quantidade_de_vezes,
    valor_parcela_texto, valor_parcela_num, vendedor, comentarios
)
SELECT arquivo, linhas, CAST(len(linhas) AS BIGINT) AS copias FROM sets WHERE len(linhas) >= 2""",
)
_DIGITS = "regexp_replace(whatsapp, '[^0-9]', '', 'g')"
relation(
    "customer_phone_conflicts",
    f"""WITH phones AS (
  SELECT DISTINCT nome,
    CASE WHEN length({_DIGITS}) IN (12, 13) AND starts_with({_DIGITS}, '55') THEN substr({_DIGITS}, 3) ELSE {_DIGITS} END AS p
  FROM bronze_instalment_sales WHERE nome IS NOT NULL AND whatsapp IS NOT NULL
)
SELECT nome, list(p ORDER BY p) AS telefones, CAST(count(*) AS BIGINT) AS quantidade
FROM phones WHERE p <> '' GROUP BY nome HAVING count(*) >= 2""",
)
relation(
    "unparseable_values_quarantine",
    """SELECT arquivo, linha,
  CASE WHEN data_do_pagamento IS NULL THEN 'data' WHEN valor_parcela IS NULL THEN 'valor'
       WHEN quantidade_de_vezes IS NULL OR quantidade_de_vezes < 1 THEN 'parcelas' END AS motivo
FROM bronze_instalment_sales
WHERE data_do_pagamento IS NULL OR valor_parcela IS NULL OR quantidade_de_vezes IS NULL OR quantidade_de_vezes < 1""",
)
relation(
    "seller_name_variants",
    """WITH spellings AS (
  SELECT vendedor, regexp_replace(trim(lower(vendedor)), ' +', ' ', 'g') AS chave, count(*) AS n
  FROM bronze_instalment_sales WHERE vendedor IS NOT NULL GROUP BY 1
)
SELECT chave, list(vendedor ORDER BY vendedor) AS grafias, CAST(sum(n) AS BIGINT) AS vendas
FROM spellings GROUP BY chave HAVING count(*) >= 2""",
)


def _check_keys() -> str:
    parts = []
    for table, col in PRIMARY_KEYS:
        parts.append(
            f"SELECT '{table}' AS tabela, '{col}' AS coluna, 'pk' AS regra, CAST(NULL AS VARCHAR) AS referencia, "
            f"(SELECT count(*) FROM {table} WHERE {col} IS NULL) AS nulos, "
            f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) "
            f"AS duplicados, CAST(NULL AS BIGINT) AS orfaos"
        )
    for table, col, ref, ref_col in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{table}', '{col}', 'fk', '{ref}.{ref_col}', "
            f"(SELECT count(*) FROM {table} WHERE {col} IS NULL), CAST(NULL AS BIGINT), "
            f"(SELECT count(*) FROM {table} t WHERE t.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_col} = t.{col}))"
        )
    return "\nUNION ALL ".join(parts)


relation("check_keys", _check_keys())

assert silver_sql.DIM_CUSTOMER_SQL
MONEY_TEXT_PARSE_SQL = compose("money_text_parse")
DATE_TEXT_PARSE_SQL = compose("date_text_parse")
MONTH_NAME_PARSE_SQL = compose("month_name_parse")
CLEAN_SHEET_HEADERS_SQL = compose("clean_sheet_headers")
EXPENSE_ITEM_SPELLING_ISSUES_SQL = compose("expense_item_spelling_issues")
DUPLICATE_SALE_ROWS_REPORT_SQL = compose("duplicate_sale_rows_report")
CUSTOMER_PHONE_CONFLICTS_SQL = compose("customer_phone_conflicts")
UNPARSEABLE_VALUES_QUARANTINE_SQL = compose("unparseable_values_quarantine")
SELLER_NAME_VARIANTS_SQL = compose("seller_name_variants")
CHECK_KEYS_SQL = compose("check_keys")
