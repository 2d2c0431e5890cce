"""Hand-worked cases and laws of the outlook reports and of the declared layer tables."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

from compare import data_dir
import pytest
from pyspark.sql import functions as F

from sheetstar import jobs
from sheetstar.plans import catalog
from sheetstar.plans.layers import Layers
from sheetstar.sources.sinks import Lake
from sheetstar.sources.tables import Sources

TERMS = "data_primeira_parcela int, num_parcelas bigint, valor_parcela decimal(18,2)"


def test_active_customers_are_close_to_exact_counts(spark):
    source = data_dir("sf0.001")
    L = Layers.open(spark, source)
    sales = L.bronze_cash_sales.select("nome", "data").unionByName(
        L.sales_rows.select("nome", F.col("data_do_pagamento").alias("data"))
    )
    by_day = {}
    for row in sales.dropna().distinct().collect():
        by_day.setdefault(row.data, set()).add(row.nome)
    found = {row.id_data: row for row in jobs.active_customers_any_period(spark, source).collect()}
    assert len(found) == len(by_day)
    for day in by_day:
        row = found[int(day.strftime("%Y%m%d"))]
        for days in (7, 30, 365):
            names = set().union(*[by_day.get(day - dt.timedelta(k), set()) for k in range(days)])
            assert abs(row[f"ativos_{days}"] - len(names)) <= 0.05 * len(names)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_only_changed_tables_are_recreated(spark):
    root = tempfile.mkdtemp(prefix="sheetstar-declared-")
    source, now = Sources(spark, data_dir("sf0.001")), dt.datetime(2026, 1, 5)

    def run(lake):
        return {r.tabela: (r.acao, r.linhas) for r in catalog.upgrade(lake, Layers(source), now).collect()}

    first = run(Lake(spark, root))
    assert {action for action, _ in first.values()} == {catalog.CREATED} and len(first) == 36
    assert {name: n for name, (_, n) in first.items()} == {
        name: getattr(Layers(source), table.source).filter("true" if table.unit is None else f"unidade = '{table.unit}'").count()
        for name, table in catalog.TABLES.items()
    }

    lake = Lake(spark, root)
    changed = lake.read("silver", "s_dim_vendedor").withColumn("id_vendedor", F.col("id_vendedor").cast("string"))
    lake.write("silver", "s_dim_vendedor", changed)
    lake.publish()
    lake = Lake(spark, root)
    assert lake.has("gold", "g_metas_alucar")
    del lake._published["gold", "g_metas_alucar"]
    second = run(lake)
    assert {name: n for name, (_, n) in second.items()} == {name: n for name, (_, n) in first.items()}
    assert {name: action for name, (action, _) in second.items() if action != catalog.KEPT} == {
        "s_dim_vendedor": catalog.RECREATED,
        "g_metas_alucar": catalog.CREATED,
    }


def test_first_and_last_rows(spark):
    table = catalog.LayerTable("x", "x", "nome string, n int", ("n",))
    rows = spark.createDataFrame([("b", 2), ("a", 2), (None, None), ("c", 9), ("z", -1)], "nome string, n int").repartition(3)

    def shown(part, count):
        found = catalog.first_and_last("t", table, rows, part, count).collect()
        assert {(r.tabela, r.parte) for r in found} == {("t", part)}
        return sorted((r.posicao, r.coluna, r.texto, r.numero) for r in found)

    assert shown(catalog.FIRST, 2) == [(1, "n", None, None), (1, "nome", None, None), (2, "n", None, -1.0), (2, "nome", "z", None)]
    assert shown(catalog.LAST, 2) == [(1, "n", None, 2.0), (1, "nome", "b", None), (2, "n", None, 9.0), (2, "nome", "c", None)]
    assert shown(catalog.FIRST, 20) == shown(catalog.LAST, 20) and len(shown(catalog.LAST, 20)) == 10
