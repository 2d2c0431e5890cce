"""Data-quality checks and value inventories of the landed sheets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.functions.categories import known_items
from sheetstar.functions.dates import month_number_from_label, parse_date_text
from sheetstar.functions.money import parse_money
from sheetstar.functions.text import fold_accents, fold_spaces, normalize_phone
from sheetstar.operators.graph import connected_components
from sheetstar.operators.sheets import FILE, LINE, cells_by_header, clean_header_names, header_cells, unpivot_cells
from sheetstar.plans.bronze import BLOCK_END, typed_sales


# Header cells each sheet kind must carry, by line and cell.
REVENUE_HEADER = {"c1": "Data", "c2": "Mes", "c3": "Ano", "c6": "Faturamento ConsigCar", "c7": "Valor"}
TARGET_HEADER = {"c0": "Ano", "c1": "Mês"}
EXPENSE_TITLE = "DESPESAS"


def _first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """Reason of the first failed check, null when all pass (null fails)."""
    reason = F.lit(None).cast("string")
    for ok, why in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(why)).otherwise(reason)
    return reason


def _line_cell(line: int, cell: str) -> Column:
    return F.max(F.when(F.col(LINE) == line, F.col(cell)))


def sheet_layout_validation(revenue_cells: DataFrame, expense_cells: DataFrame, target_cells: DataFrame) -> DataFrame:
    """One row per landed sheet file: whether it has the layout its bronze
    job expects, and the first failed check. One aggregation per sheet kind,
    grouped by file."""
    rev = revenue_cells.groupBy(FILE).agg(*[_line_cell(0, c).alias(c) for c in REVENUE_HEADER])
    rev_checks = [(F.col(c).eqNullSafe(v), f"linha 0: {c} deveria ser '{v}'") for c, v in REVENUE_HEADER.items()]
    rev = rev.select(FILE, F.lit("receita").alias("tipo"), _first_failure(rev_checks).alias("motivo"))

    month_ok = [month_number_from_label(f"c{k}").isNotNull() for k in range(1, 13)]
    exp = expense_cells.groupBy(FILE).agg(
        _line_cell(1, "c0").alias("c0"),
        F.max((F.col(LINE) > 1) & F.coalesce(F.col("c0").contains(BLOCK_END), F.lit(False))).alias("__total"),
        *[F.max(F.when(F.col(LINE) == 1, ok)).alias(f"__m{k}") for k, ok in enumerate(month_ok, start=1)],
    )
    exp_checks = [(F.col("c0").eqNullSafe(EXPENSE_TITLE), f"linha 1: c0 deveria ser '{EXPENSE_TITLE}'")]
    exp_checks.append((F.col("__total"), f"sem linha {BLOCK_END}"))
    exp_checks += [(F.col(f"__m{k}"), f"linha 1: c{k} nao e um mes") for k in range(1, 13)]
    exp = exp.select(FILE, F.lit("despesas").alias("tipo"), _first_failure(exp_checks).alias("motivo"))

    tgt = target_cells.groupBy(FILE).agg(*[_line_cell(2, c).alias(c) for c in TARGET_HEADER])
    tgt_checks = [(F.col(c).eqNullSafe(v), f"linha 2: {c} deveria ser '{v}'") for c, v in TARGET_HEADER.items()]
    tgt = tgt.select(FILE, F.lit("metas").alias("tipo"), _first_failure(tgt_checks).alias("motivo"))

    return (
        rev.unionByName(exp)
        .unionByName(tgt)
        .select(FILE, "tipo", F.col("motivo").isNull().alias("valido"), "motivo")
    )


def clean_sheet_headers(revenue_cells: DataFrame, expense_cells: DataFrame, target_cells: DataFrame) -> DataFrame:
    """Column names of every sheet file from its header line (0 for revenue,
    1 for expense and 2 for target files)."""
    headers = (
        header_cells(revenue_cells, 0)
        .unionByName(header_cells(expense_cells, 1))
        .unionByName(header_cells(target_cells, 2))
    )
    return clean_header_names(headers)


def sheet_cells_by_header(revenue_cells: DataFrame, expense_cells: DataFrame, target_cells: DataFrame) -> DataFrame:
    """Every cell below the header line of every sheet file, with its column's name."""
    return (
        cells_by_header(revenue_cells, 0)
        .unionByName(cells_by_header(expense_cells, 1))
        .unionByName(cells_by_header(target_cells, 2))
    )


def _distinct_texts(*columns: DataFrame) -> DataFrame:
    out = columns[0]
    for c in columns[1:]:
        out = out.unionByName(c)
    return out.filter(F.col("texto").isNotNull()).distinct()


def money_text_parse(revenue_cells: DataFrame, expense_cells: DataFrame, instalment_rows: DataFrame) -> DataFrame:
    """Every distinct money text of the sheets and workbooks, parsed."""
    rev = unpivot_cells(revenue_cells.filter(F.col(LINE) >= 1), ["c4", "c7"], [], "__k", "texto").select("texto")
    exp = unpivot_cells(
        expense_cells.filter(F.col(LINE) >= 2), [f"c{k}" for k in range(1, 13)], [], "__k", "texto"
    ).select("texto")
    inst = instalment_rows.select(F.col("valor_parcela_texto").alias("texto"))
    texts = _distinct_texts(rev, exp, inst)
    return texts.select("texto", parse_money("texto").alias("valor"))


def date_text_parse(revenue_cells: DataFrame, instalment_rows: DataFrame) -> DataFrame:
    """Every distinct date text of the sheets and workbooks, parsed."""
    rev = revenue_cells.filter(F.col(LINE) >= 1).select(F.col("c1").alias("texto"))
    inst = instalment_rows.select(F.col("data_do_pagamento_texto").alias("texto"))
    return _distinct_texts(rev, inst).select("texto", parse_date_text("texto").alias("data"))


def month_name_parse(expense_cells: DataFrame, year: int = 2025) -> DataFrame:
    """Every distinct month label of the expense headers, mapped to its month."""
    labels = unpivot_cells(
        expense_cells.filter(F.col(LINE) == 1), [f"c{k}" for k in range(1, 13)], [], "__k", "rotulo"
    ).select("rotulo")
    labels = labels.filter(F.col("rotulo").isNotNull()).distinct()
    mes = month_number_from_label("rotulo")
    return labels.select(
        "rotulo", mes.alias("mes"), F.when(mes.isNotNull(), F.make_date(F.lit(year), mes, F.lit(1))).alias("data")
    )


def expense_item_spelling_issues(spark: SparkSession, bronze_expenses: DataFrame) -> DataFrame:
    """Expense items that differ from exactly one known cost line only by
    case, outer spaces or accents, and so fall to the administrative
    category. The 15 known lines are a fixed table, broadcast to the
    per-item counts."""
    known = spark.createDataFrame(known_items(), "item_conhecido string, categoria_esperada string")
    known = known.withColumn("__fold", fold_accents("item_conhecido"))
    unique_fold = known.groupBy("__fold").agg(
        F.count(F.lit(1)).alias("__c"),
        F.first("item_conhecido").alias("item_conhecido"),
        F.first("categoria_esperada").alias("categoria_esperada"),
    ).filter(F.col("__c") == 1)
    items = (
        bronze_expenses.filter(F.col("despesa").isNotNull())
        .groupBy("despesa")
        .agg(F.count(F.lit(1)).alias("ocorrencias"))
        .join(F.broadcast(known.select(F.col("item_conhecido").alias("despesa"))), "despesa", "left_anti")
        .withColumn("__fold", fold_accents("despesa"))
    )
    return items.join(F.broadcast(unique_fold), "__fold").select(
        "despesa", "item_conhecido", "categoria_esperada", "ocorrencias"
    )


def duplicate_sale_rows_report(instalment_rows: DataFrame) -> DataFrame:
    """Sets of rows of one workbook that agree on every cell but the row
    number; repeated (file, row) copies count once. Rows are compared by the first
    128 bits of a SHA-256 digest of their cells, so no comment or name goes through
    the shuffle."""
    # Adding zero makes -0.0 equal to 0.0, as in a comparison of the numbers.
    cells = [
        (F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c)
        for c, kind in instalment_rows.dtypes
        if c not in (FILE, LINE)
    ]
    digest = F.unhex(F.substring(F.sha2(F.to_json(F.struct(*cells), {"ignoreNullFields": "false"}), 256), 1, 32))
    sets = instalment_rows.groupBy(FILE, digest.alias("__cells")).agg(F.array_sort(F.collect_set(LINE)).alias("linhas"))
    return sets.select(FILE, "linhas", F.size("linhas").cast("bigint").alias("copias")).filter(F.col("copias") >= 2)


def customer_phone_conflicts(bronze_instalment_sales: DataFrame) -> DataFrame:
    """Customer names seen with more than one distinct normalised phone.
    Distinct (name, phone) pairs are formed first, so a frequent customer
    adds one row per phone, not per sale."""
    pairs = (
        bronze_instalment_sales.filter(F.col("nome").isNotNull() & F.col("whatsapp").isNotNull())
        .select("nome", normalize_phone("whatsapp").alias("__p"))
        .filter(F.col("__p").isNotNull())
        .distinct()
    )
    grouped = pairs.groupBy("nome").agg(F.array_sort(F.collect_list("__p")).alias("telefones"))
    return grouped.select("nome", "telefones", F.size("telefones").cast("bigint").alias("quantidade")).filter(
        F.col("quantidade") >= 2
    )


def unparseable_values_quarantine(instalment_rows: DataFrame) -> DataFrame:
    """Workbook rows whose date, amount or instalment count cannot be used,
    with the first failing reason."""
    typed = typed_sales(instalment_rows)
    reason = (
        F.when(F.col("data_do_pagamento").isNull(), F.lit("data"))
        .when(F.col("valor_parcela").isNull(), F.lit("valor"))
        .when(F.col("quantidade_de_vezes").isNull() | (F.col("quantidade_de_vezes") < 1), F.lit("parcelas"))
    )
    # Workbooks that landed twice repeat their rows; few rows are left by then.
    return typed.filter(reason.isNotNull()).withColumn("motivo", reason).distinct().select(FILE, LINE, "motivo")


def seller_name_variants(bronze_instalment_sales: DataFrame) -> DataFrame:
    """Folded seller names (case and spaces ignored) with several exact
    spellings. Rows are counted per spelling first."""
    per_spelling = (
        bronze_instalment_sales.filter(F.col("vendedor").isNotNull())
        .groupBy("vendedor")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("chave", fold_spaces("vendedor"))
    )
    grouped = per_spelling.groupBy("chave").agg(
        F.array_sort(F.collect_list("vendedor")).alias("grafias"), F.sum("__n").alias("vendas")
    )
    return grouped.filter(F.size("grafias") >= 2).select("chave", "grafias", "vendas")


def customer_identity_resolution(bronze_instalment_sales: DataFrame, bronze_cash_sales: DataFrame) -> DataFrame:
    """Group customer name keys (lower-cased, trimmed, inner spaces folded)
    that share a normalised phone on instalment rows into components.

    Each phone links its keys to the smallest key seen with it (a star, not
    all pairs), and components are then found by label propagation, so a
    phone shared by very many names costs one edge per name.
    """
    inst = bronze_instalment_sales.select(fold_spaces("nome").alias("node"), normalize_phone("whatsapp").alias("__p"))
    cash = bronze_cash_sales.select(fold_spaces("nome").alias("node"))
    nodes = inst.select("node").unionByName(cash).filter(F.col("node").isNotNull()).distinct()
    pairs = inst.filter(F.col("node").isNotNull() & F.col("__p").isNotNull()).distinct()
    hub = pairs.groupBy("__p").agg(F.min("node").alias("dst"))
    edges = pairs.join(hub, "__p").select(F.col("node").alias("src"), "dst")
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return components.join(sizes, "component").select(
        F.col("node").alias("chave"), F.col("component").alias("componente"), "tamanho"
    )


# Primary keys of the star schema: (table, key column).
PRIMARY_KEYS = (
    ("dim_customer", "id_cliente"),
    ("dim_seller", "id_vendedor"),
    ("dim_calendar", "id_data"),
    ("fact_expenses", "id_despesa"),
    ("fact_processor_revenue", "id_faturamento"),
    ("fact_cash_sales", "id_venda_alucar"),
    ("fact_instalment_sales", "id_venda_consigcar"),
)
# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("fact_cash_sales", "id_cliente", "dim_customer", "id_cliente"),
    ("fact_instalment_sales", "id_cliente", "dim_customer", "id_cliente"),
    ("fact_instalment_sales", "id_vendedor", "dim_seller", "id_vendedor"),
    ("payment_schedule", "id_venda_consigcar", "fact_instalment_sales", "id_venda_consigcar"),
    ("fact_cash_sales", "id_data", "dim_calendar", "id_data"),
    ("fact_instalment_sales", "data_primeira_parcela", "dim_calendar", "id_data"),
    ("payment_schedule", "id_data", "dim_calendar", "id_data"),
)


def check_keys(
    tables: dict[str, DataFrame],
    primary: Sequence[tuple[str, str]] = PRIMARY_KEYS,
    foreign: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """One row per key check: null and duplicate primary keys, null and orphan
    foreign keys. Each key column is read once and reduced to one count per key
    value, from which all numbers of its check follow."""

    def per_value(table: str, col: str) -> DataFrame:
        return tables[table].groupBy(F.col(col).alias("key")).agg(F.count(F.lit(1)).alias("n"))

    def check(counts: DataFrame, table: str, col: str, rule: str, ref: str | None, **found: Column) -> DataFrame:
        nulls = F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0))
        none = F.lit(None)
        return counts.agg(
            nulls.cast("bigint").alias("nulos"),
            *[found.get(name, none).cast("bigint").alias(name) for name in ("duplicados", "orfaos")],
        ).select(
            F.lit(table).alias("tabela"),
            F.lit(col).alias("coluna"),
            F.lit(rule).alias("regra"),
            F.lit(ref).cast("string").alias("referencia"),
            "nulos",
            "duplicados",
            "orfaos",
        )

    repeated = F.count_if(F.col("key").isNotNull() & (F.col("n") > 1))
    checks = [check(per_value(table, col), table, col, "pk", None, duplicados=repeated) for table, col in primary]
    missing = F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0))
    for table, col, ref_table, ref_col in foreign:
        known = per_value(ref_table, ref_col).select("key", F.lit(True).alias("known"))
        counts = per_value(table, col).join(known, "key", "left")
        checks.append(check(counts, table, col, "fk", f"{ref_table}.{ref_col}", orfaos=missing))
    return reduce(DataFrame.unionByName, checks)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Column type, row count and non-null count of every column of every
    table; one aggregation per table, unpivoted to one row per column."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)],
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("coluna"),
                    F.lit(f.dataType.simpleString()).alias("tipo"),
                    F.col(f"__c{i}").alias("preenchidos"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(
            counts.select(F.lit(name).alias("tabela"), F.col("__rows").alias("linhas"), F.inline(rows)).select(
                "tabela", "coluna", "tipo", F.col("linhas").cast("bigint"), F.col("preenchidos").cast("bigint")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_reconciliation(landing_log: DataFrame, landed: dict[str, DataFrame], used: dict[str, list[DataFrame]]) -> DataFrame:
    """Lines received against lines used of every landed file.

    ``landed`` holds the landed rows by kind of file and ``used`` the bronze
    tables made from them; all have ``arquivo`` and ``linha``. A file is of the
    first kind, in the order given, that has lines of it, else of the kind
    that its first landing names.
    """
    lines = None
    for rank, kind in enumerate(landed):
        for table, is_used in [(landed[kind], False), *((table, True) for table in used[kind])]:
            rows = table.select(
                "arquivo", F.col("linha").cast("long").alias("linha"), F.lit(rank).alias("rank"), F.lit(is_used).alias("used")
            )
            lines = rows if lines is None else lines.unionByName(rows)
    lines = lines.groupBy("arquivo", "rank", "linha").agg(F.max("used").alias("used"))
    files = lines.groupBy("arquivo", "rank").agg(F.count(F.lit(1)).alias("received"), F.count_if("used").alias("used"))
    files = files.groupBy("arquivo").agg(F.min(F.struct("rank", "received", "used")).alias("of"))
    landings = landing_log.groupBy("arquivo").agg(F.count(F.lit(1)).alias("cargas"), F.min_by("tipo", "id_carga").alias("logged"))
    kinds = F.array(*map(F.lit, landed))
    both = files.join(landings, "arquivo", "full").select(
        "arquivo",
        F.coalesce(F.get(kinds, F.col("of.rank")), F.col("logged")).alias("tipo"),
        *[
            F.coalesce(column, F.lit(0)).cast("bigint").alias(name)
            for column, name in (("cargas", "cargas"), ("of.received", "linhas_recebidas"), ("of.used", "linhas_usadas"))
        ],
    )
    state = (
        F.when(F.col("cargas") == 0, "sem registro")
        .when(F.col("linhas_recebidas") == 0, "sem linhas")
        .when(F.col("linhas_usadas") == 0, "sem uso")
        .otherwise("ok")
    )
    return both.withColumn("situacao", state)
