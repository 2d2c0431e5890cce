"""Jobs without reference SQL: refreshes, components, estimates, merges."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from sheetstar import jobs
from sheetstar.operators.graph import connected_components
from sheetstar.plans import refresh
from sheetstar.plans import silver
from sheetstar.plans.layers import Layers
from sheetstar.settings import Settings
from sheetstar.sources.sinks import Lake
from sheetstar.session import lake_root
from sheetstar.streaming.upsert import merge_workbooks, upsert_landed_workbooks


def test_daily_refresh_counts_and_rerun(spark):
    source = data_dir("sf0.001")
    lake = tempfile.mkdtemp(prefix="lake-")
    stamp = dt.datetime(2026, 1, 1, 6, 0)
    first = {(r.camada, r.tabela): r.linhas for r in refresh.run_daily(spark, source, lake, loaded_at=stamp).collect()}
    assert len(first) == 36
    L = Layers.open(spark, source)
    assert first[("bronze", "b_vendas_clientes_consigcar")] == L.bronze_instalment_sales.count()
    assert first[("silver", "s_fato_vendas_consigcar")] == L.fact_instalment_sales.count()
    assert first[("gold", "g_fato_financas_mensal")] == L.monthly_pnl_consolidated.count()
    expenses = L.bronze_expenses
    assert first[("bronze", "b_despesas_alucar")] == expenses.filter(F.col("unidade") == "Alucar").count()
    again = {(r.camada, r.tabela): r.linhas for r in refresh.run_daily(spark, source, lake, loaded_at=stamp).collect()}
    assert again == first
    stored = Lake(spark, lake).read("gold", "g_fato_financas_mensal_alucar")
    assert stored.exceptAll(L.monthly_pnl_cash).count() == 0
    assert Lake(spark, lake).read("bronze", "b_metas_plr").select("carregado_em").distinct().count() == 1


def test_profile_is_consistent(spark):
    from sheetstar.plans.quality import profile_tables

    L = Layers.open(spark, data_dir("sf0.001"))
    prof = profile_tables({"dim_seller": L.dim_seller, "fact_expenses": L.fact_expenses}).collect()
    assert {r.tabela for r in prof} == {"dim_seller", "fact_expenses"}
    assert all(r.preenchidos <= r.linhas for r in prof)
    types = {(r.tabela, r.coluna): r.tipo for r in prof}
    assert types[("fact_expenses", "valor")] == "decimal(18,2)"


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    # a long chain, a star, a cycle, self loops and isolated nodes
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 25)]
    edges += [(nodes[30], nodes[i]) for i in range(31, 40)]
    edges += [(nodes[41], nodes[42]), (nodes[42], nodes[43]), (nodes[43], nodes[41]), (nodes[50], nodes[50])]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == _union_find(nodes, edges)


def test_identity_resolution_matches_union_find(spark):
    from sheetstar.functions.text import fold_spaces, normalize_phone

    source = data_dir("odd")
    L = Layers.open(spark, source)
    got = {r.chave: (r.componente, r.tamanho) for r in jobs.customer_identity_resolution(spark, source).collect()}
    inst = L.bronze_instalment_sales.select(fold_spaces("nome").alias("k"), normalize_phone("whatsapp").alias("p"))
    cash = L.bronze_cash_sales.select(fold_spaces("nome").alias("k"))
    nodes = {r.k for r in inst.select("k").union(cash).collect() if r.k is not None}
    by_phone = {}
    for r in inst.collect():
        if r.k is not None and r.p is not None:
            by_phone.setdefault(r.p, []).append(r.k)
    edges = [(ks[0], k) for ks in by_phone.values() for k in ks[1:]]
    want = _union_find(sorted(nodes), edges)
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {k: (c, sizes[c]) for k, c in want.items()}


def test_approx_distinct_within_five_percent(spark):
    from sheetstar.functions.dates import date_key, month_key

    source = data_dir("sf0.01")
    est = {r.id_data: r.clientes for r in jobs.approx_distinct_customers_monthly(spark, source).collect()}
    rows = Layers.open(spark, source).bronze_instalment_sales.filter("nome is not null and data_do_pagamento is not null")
    exact = rows.groupBy(month_key(date_key("data_do_pagamento")).alias("m")).agg(F.countDistinct("nome").alias("n"))
    exact = {r.m: r.n for r in exact.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_two_percent(spark):
    source = data_dir("sf0.01")
    est = {r.tipo_produto: r for r in jobs.approx_instalment_value_quantiles(spark, source).collect()}
    rows = Layers.open(spark, source).bronze_instalment_sales.filter("valor_parcela is not null")
    values = {}
    for r in rows.select("tipo_produto", "valor_parcela").collect():
        values.setdefault(r.tipo_produto, []).append(float(r.valor_parcela))
    for group, vs in values.items():
        vs.sort()
        assert est[group].n == len(vs)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = next(v for i, v in enumerate(vs, 1) if i >= q * len(vs))
            assert abs(getattr(est[group], name) - exact) <= 0.02 * abs(exact) + 1e-9


def test_upsert_in_steps_equals_one_pass_and_is_idempotent(spark):
    source = data_dir("sf0.001")
    log = spark.read.parquet(f"{source}/landing_log.parquet")
    rows = spark.read.parquet(f"{source}/instalment_sales_rows.parquet")
    cut = log.filter("tipo = 'vendas_consig'").approxQuantile("id_carga", [0.5], 0)[0]
    stepped = tempfile.mkdtemp(prefix="upsert-") + "/t"
    upsert_landed_workbooks(spark, log.filter(F.col("id_carga") <= cut), rows, stepped).count()
    final = upsert_landed_workbooks(spark, log, rows, stepped)
    whole = upsert_landed_workbooks(spark, log, rows, tempfile.mkdtemp(prefix="upsert-") + "/t")
    assert final.exceptAll(whole).count() == 0 and whole.exceptAll(final).count() == 0
    again = upsert_landed_workbooks(spark, log, rows, stepped)
    assert again.count() == final.count()
    assert final.count() == Layers.open(spark, source).bronze_instalment_sales.count()
    latest = log.filter("tipo = 'vendas_consig'").groupBy("arquivo").agg(F.max("recebido_em").alias("r"))
    assert final.select("arquivo", "recebido_em").distinct().join(latest, "arquivo").filter("recebido_em != r").count() == 0


@pytest.mark.parametrize("job", [jobs.sheet_layout_validation, jobs.clean_sheet_headers])
def test_sheet_checks_cover_every_file(spark, job):
    source = data_dir("odd")
    files = set()
    for t in ("revenue_sheet_cells", "expense_sheet_cells", "target_sheet_cells"):
        files |= {r.arquivo for r in spark.read.parquet(f"{source}/{t}.parquet").select("arquivo").distinct().collect()}
    assert {r.arquivo for r in job(spark, source).select("arquivo").distinct().collect()} == files


def test_long_chains_close_in_few_rounds(spark, monkeypatch):
    from sheetstar.operators import graph

    rounds = []
    step = graph._hook_and_jump
    monkeypatch.setattr(graph, "_hook_and_jump", lambda *a: rounds.append(1) or step(*a))
    chain = [*range(1, 300), 0]
    nodes = spark.createDataFrame([(n,) for n in chain], "node long")
    edges = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "src long, dst long")
    assert connected_components(nodes, edges).filter("component <> 0").isEmpty()
    assert len(rounds) < 20


def test_upsert_clears_a_file_that_lands_again_empty(spark):
    source = data_dir("sf0.001")
    log = spark.read.parquet(f"{source}/landing_log.parquet")
    rows = spark.read.parquet(f"{source}/instalment_sales_rows.parquet")
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    first = upsert_landed_workbooks(spark, log, rows, target)
    file = first.first().arquivo
    again = log.filter(F.col("arquivo") == file).limit(1).withColumn("id_carga", F.lit(10**9).cast("bigint"))
    later = F.lit("2030-01-01 00:00:00").cast(log.schema["recebido_em"].dataType)
    again = again.withColumn("recebido_em", later)
    second = upsert_landed_workbooks(spark, log.unionByName(again), rows.filter(F.col("arquivo") != file), target)
    assert second.filter(F.col("arquivo") == file).isEmpty() and not second.isEmpty()


def test_silver_refresh_follows_the_landed_rows(spark):
    source = tempfile.mkdtemp(prefix="landed-")
    for table in ("revenue_sheet_cells", "expense_sheet_cells", "target_sheet_cells", "budget_rows", "landing_log"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{source}/{table}.parquet")
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/instalment_sales_rows.parquet")
    counts = []
    for landed in (rows, rows.filter("linha < 10")):
        landed.write.mode("overwrite").parquet(f"{source}/instalment_sales_rows.parquet")
        written = {r.tabela: r.linhas for r in jobs.silver_layer_refresh(spark, source).collect()}
        counts.append(written[silver.INSTALMENT_SALES_TABLE])
        assert counts[-1] == landed.distinct().count()
    assert counts[1] < counts[0]


def test_readers_keep_the_last_finished_run(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    finished = Lake(spark, root)
    finished.write("gold", "a", spark.range(3))
    finished.write("gold", "b", spark.range(4))
    finished.publish()
    stopped = Lake(spark, root)
    assert stopped.write("gold", "a", spark.range(7)).count() == 7
    reader = Lake(spark, root)
    assert (reader.read("gold", "a").count(), reader.read("gold", "b").count()) == (3, 4)
    stopped.publish()
    assert reader.read("gold", "a").count() == 3
    assert (Lake(spark, root).read("gold", "a").count(), Lake(spark, root).read("gold", "b").count()) == (7, 4)


def test_daily_refresh_writes_the_quality_tables(spark):
    source, root = data_dir("odd"), tempfile.mkdtemp(prefix="lake-")
    refresh.run_daily(spark, source, root).count()
    lake, L = Lake(spark, root), Layers.open(spark, source)
    for table, build in refresh.QUALITY_PLAN.items():
        stored, expected = lake.read(refresh.QUALITY, table), build(L)
        assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count()


def test_key_checks_count_nulls_repeats_and_orphans(spark):
    from sheetstar.plans.quality import check_keys

    tables = {
        "items": spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long"),
        "sales": spark.createDataFrame([(1,), (1,), (3,), (3,), (4,), (None,)], "item long"),
        "none": spark.createDataFrame([], "id long"),
    }
    found = check_keys(tables, [("items", "id"), ("none", "id")], [("sales", "item", "items", "id"), ("none", "id", "items", "id")])
    assert [tuple(row) for row in found.collect()] == [
        ("items", "id", "pk", None, 2, 1, None),
        ("none", "id", "pk", None, 0, 0, None),
        ("sales", "item", "fk", "items.id", 1, None, 3),
        ("none", "id", "fk", "items.id", 0, None, 0),
    ]


def test_calendar_speaks_portuguese(spark):
    days = silver.dim_calendar(spark, Settings(calendar_language="pt")).filter("id_data IN (20250301, 20250303)")
    assert [(r.nome_mes, r.dia_da_semana) for r in days.orderBy("id_data").collect()] == [
        ("março", "sábado"),
        ("março", "segunda-feira"),
    ]


def test_merged_workbooks_reach_the_silver_fact(spark):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="lake-")
    log = spark.read.parquet(f"{source}/landing_log.parquet")
    rows = spark.read.parquet(f"{source}/instalment_sales_rows.parquet")
    refresh.run_bronze(spark, source, root)
    file = log.filter("tipo = 'vendas_consig'").first().arquivo
    # Made up for the test: one file lands again with a single row.
    corrected = rows.filter((F.col("arquivo") != file) | (F.col("linha") == 2))
    merged = merge_workbooks(Lake(spark, root), log, corrected)
    refresh.run_silver(spark, source, root)
    fact = Lake(spark, root).read("silver", "s_fato_vendas_consigcar")
    assert fact.count() == merged.count() == corrected.select("arquivo", "linha").distinct().count()


def test_invalid_layouts_are_quarantined(spark):
    source = data_dir("odd")
    found = jobs.sheet_layout_validation(spark, source).filter("NOT valido").collect()
    stored = Lake(spark, lake_root(spark, source)).read("qualidade", "q_arquivos_invalidos").collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, found))
