"""Reports over small rows with the expected result worked out by hand."""

import datetime as dt
from decimal import Decimal

from sheetstar.plans import quality, reports, silver
from sheetstar.plans.layers import Layers
from sheetstar.sources.scratch import written
from sheetstar.sources.sinks import Lake
from sheetstar.sources.tables import Sources


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cohorts_count_each_customer_once_a_month(spark):
    cash = spark.createDataFrame(
        [(1, 20241205), (1, 20241220), (2, 20241231), (3, 20250110), (None, 20250110), (4, None)],
        "id_cliente int, id_data int",
    )
    instalments = spark.createDataFrame([(1, 20250201), (3, 20250228)], "id_cliente int, data_primeira_parcela int")
    assert _rows(reports.customer_cohort_retention(cash, instalments).select("coorte", "meses", "clientes", "retencao")) == [
        (20241201, 0, 2, 1.0),
        (20241201, 2, 1, 0.5),
        (20250101, 0, 1, 1.0),
        (20250101, 1, 1, 1.0),
    ]


def test_completeness_rises_to_one(spark):
    day, amount = dt.date(2024, 12, 15), Decimal("10.00")
    sales = spark.createDataFrame(
        [("a", day, 2, amount), ("a", day, 3, amount), ("b", day, 1, None), ("b", None, 1, amount), ("c", day, 1, amount)],
        "arquivo string, data_do_pagamento date, quantidade_de_vezes int, valor_parcela decimal(18,2)",
    )
    log = spark.createDataFrame(
        [("a", dt.datetime(2025, 3, 2, 12)), ("a", dt.datetime(2025, 1, 2, 12)), ("b", dt.datetime(2025, 2, 2, 12))],
        "arquivo string, recebido_em timestamp",
    )
    assert _rows(reports.monthly_sales_completeness(sales, log)) == [
        (20241201, 1, 2, Decimal("50.00"), 2 / 3),
        (20241201, 2, 1, None, 1.0),
    ]


def test_budget_meets_revenue_and_expenses(spark):
    budget = spark.createDataFrame(
        [("sales", "2025-01", 100.004), ("rent", "2025-01", 30.0), ("other", "2025-01", 5.0), ("rent", "2025-02", None)],
        "conta string, competencia string, valor_orcado double",
    )
    accounts = spark.createDataFrame(
        [("sales", "Alucar", "Receita"), ("rent", "Alucar", "Aluguel")], "conta string, unidade string, categoria string"
    )
    pnl = "id_data int, receita_total decimal(18,2)"
    cash = spark.createDataFrame([(20250101, Decimal(90)), (20240101, Decimal(1))], pnl)
    expenses = spark.createDataFrame(
        [("Alucar", "Aluguel", 20250101, Decimal(31)), ("Consigcar", "Aluguel", 20250201, Decimal(7))],
        "origem string, categoria string, id_data int, total decimal(18,2)",
    )
    found = reports.budget_vs_actual_monthly(budget, accounts, cash, spark.createDataFrame([], pnl), expenses)
    assert _rows(found) == [
        ("Alucar", "Aluguel", 20250101, Decimal(30), Decimal(31), Decimal(1)),
        ("Alucar", "Aluguel", 20250201, None, None, None),
        ("Alucar", "Receita", 20250101, Decimal(100), Decimal(90), Decimal(-10)),
        ("Consigcar", "Aluguel", 20250201, None, Decimal(7), None),
        (None, None, 20250101, Decimal(5), None, None),
    ]


def test_every_landed_file_is_accounted_for(spark):
    def lines(*rows):
        return spark.createDataFrame(list(rows), "arquivo string, linha int")

    log = spark.createDataFrame(
        [(2, "a", "receita"), (1, "a", "receita"), (3, "lost", "metas"), (4, "unused", "x")],
        "id_carga int, arquivo string, tipo string",
    )
    landed = {"receita": lines(("a", 1), ("a", 1), ("a", 2)), "metas": lines(("new", 1), ("unused", 1))}
    used = {"receita": [lines(("a", 2)), lines(("a", 2))], "metas": [lines(("new", 1))]}
    assert _rows(quality.landing_reconciliation(log, landed, used)) == [
        ("a", "receita", 2, 2, 1, "ok"),
        ("lost", "metas", 1, 0, 0, "sem linhas"),
        ("new", "metas", 0, 1, 1, "sem registro"),
        ("unused", "metas", 1, 1, 0, "sem uso"),
    ]


def test_sales_typed_twice_are_found_without_moving_their_comments(spark, capsys):
    # The sales are made up for the test.
    rows = [
        ("a", 2, "Ana", 1.0, "paid late"), ("a", 5, "Ana", 1.0, "paid late"), ("a", 5, "Ana", 1.0, "paid late"),
        ("a", 6, None, -0.0, ""), ("a", 7, None, 0.0, ""), ("a", 8, None, 0.0, None), ("a", 9, "", 0.0, None),
        ("b", 2, "Ana", 1.0, "paid late"), ("b", 2, "Ana", 1.0, "paid late"),
    ]
    sales = spark.createDataFrame(rows, "arquivo string, linha int, nome string, valor double, comentarios string")
    found = quality.duplicate_sale_rows_report(sales)
    assert sorted(map(tuple, found.collect())) == [("a", [2, 5], 2), ("a", [6, 7], 2)]
    found.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("comentarios" in line for line in moved)


def test_tables_are_stored_compactly(spark, tmp_path):
    rows = spark.range(10)
    for stored in (written(rows, "rows"), Lake(spark, str(tmp_path)).write("bronze", "b_linhas", rows)):
        assert stored.count() == 10
        assert all(file.endswith(".zstd.parquet") for file in stored.inputFiles())


def _made_up_sales(spark):
    # The sales are made up for the tests.
    rows = [("a", 2, "Eva", 5, "10.00"), ("a", 3, "Eva", 5, "10.00"), ("a", 4, None, 6, "1.50"), ("b", 2, "Rui", 5, "10.00")]
    return spark.createDataFrame(
        [(file, line, "Ana", who, "Chip", dt.date(2025, 1, day), 2, Decimal(value)) for file, line, who, day, value in rows],
        "arquivo string, linha int, nome string, vendedor string, tipo_produto string, data_do_pagamento date, "
        "quantidade_de_vezes bigint, valor_parcela decimal(18,2)",
    )


def test_reports_without_sellers_join_none(spark):
    sellers = spark.createDataFrame([(0, None), (1, "Eva"), (2, "Rui")], "id_vendedor bigint, nome_vendedor string")
    terms = silver.instalment_terms(_made_up_sales(spark), sellers)
    assert sorted(str(row.id_vendedor) for row in terms.collect()) == ["1", "1", "2", "None"]
    mix = reports.product_type_monthly_mix(terms)
    assert "Join" not in mix._jdf.queryExecution().optimizedPlan().toString()
    assert _rows(mix) == [("Chip", 20250101, 4, Decimal("63.00"), 1.0)]


def test_sales_are_summed_before_sellers_are_looked_up(spark):
    sellers = spark.createDataFrame([(0, None), (1, "Eva"), (2, "Rui")], "id_vendedor bigint, nome_vendedor string")
    tables = {"bronze_instalment_sales": _made_up_sales(spark), "dim_seller": sellers}
    layers = Layers(Sources(spark, "unused"), frames=tables)
    aging = layers.per_seller(lambda sales: reports.receivables_aging_by_seller(sales, dt.date(2025, 1, 31)))
    plan = aging._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("Aggregate"), "the join is above the sum"
    assert _rows(aging) == [
        (1, "0-3", 2, Decimal("20.00")),
        (2, "0-3", 1, Decimal("10.00")),
        (None, "0-3", 1, Decimal("1.50")),
    ]


def test_unusable_rows_are_found_in_one_pass(spark):
    rows = [("a", 2, "x", "1,00", 1), ("a", 2, "x", "1,00", 1), ("a", 3, "1/2/2025", "x", 1), ("a", 4, "1/2/2025", "1,00", 0)]
    # The sales are made up for the test.
    sales = spark.createDataFrame(
        [(*row, None, None, "", "", "", "") for row in [*rows, ("a", 5, "1/2/2025", "1,00", 1)]],
        "arquivo string, linha int, data_do_pagamento_texto string, valor_parcela_texto string, quantidade_de_vezes bigint, "
        "data_do_pagamento date, valor_parcela_num double, tipo_produto string, nome string, whatsapp string, vendedor string",
    )
    found = quality.unparseable_values_quarantine(written(sales, "test-sales"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert _rows(found) == [("a", 2, "data"), ("a", 3, "valor"), ("a", 4, "parcelas")]
