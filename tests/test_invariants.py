"""Laws of the star schema and the marts on the landed test tables."""

from pyspark.sql import functions as F

from sheetstar.operators.keys import dense_ids
from sheetstar.plans.layers import Layers


def test_ids_are_gap_free_and_independent_of_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/instalment_sales_rows.parquet").select("nome", "arquivo", "linha").distinct()
    a = dense_ids(df, ["nome", "arquivo", "linha"], "id", num_partitions=7)
    b = dense_ids(df.repartition(3), ["nome", "arquivo", "linha"], "id", num_partitions=5)
    n = df.count()
    stats = a.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert tuple(stats) == (0, n - 1, n)
    joined = a.join(b, ["nome", "arquivo", "linha"]).filter(a["id"] != b["id"])
    assert joined.count() == 0


def test_schedule_sums_to_contract_total(spark, sf001):
    L = Layers.open(spark, sf001)
    sched = L.payment_schedule.groupBy("id_venda_consigcar").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"), F.min("id_data").alias("lo"), F.max("id_data").alias("hi")
    )
    facts = L.fact_instalment_sales.join(sched, "id_venda_consigcar")
    assert facts.filter(F.col("n") != F.col("num_parcelas")).count() == 0
    assert facts.filter(F.col("lo") != F.col("data_primeira_parcela")).count() == 0
    assert facts.filter(F.col("hi") != F.col("data_ultima_parcela")).count() == 0
    assert facts.filter(F.col("valor_parcela").isNotNull() & (F.col("s") != F.col("valor_total"))).count() == 0


def test_annual_sums_equal_monthly_sums(spark, sf001):
    L = Layers.open(spark, sf001)
    for monthly, annual in [
        (L.monthly_pnl_cash, L.annual_pnl_cash),
        (L.monthly_pnl_instalment, L.annual_pnl_instalment),
        (L.monthly_pnl_consolidated, L.annual_pnl_consolidated),
    ]:
        cols = ["receita_total", "despesas_total", "lucro"]
        m = monthly.agg(*[F.sum(c) for c in cols]).first()
        a = annual.agg(*[F.sum(c) for c in cols]).first()
        assert tuple(m) == tuple(a)


def test_monthly_targets_add_up_to_cumulative(spark, sf001):
    from pyspark.sql import Window

    L = Layers.open(spark, sf001)
    w = Window.partitionBy("unidade", (F.col("id_data") / 10000).cast("int")).orderBy("id_data")
    t = L.fact_targets.filter(F.col("id_data").isNotNull()).withColumn("r", F.sum("meta_vendas_1_mes").over(w))
    assert t.filter(F.col("r") != F.col("meta_vendas_1_cum")).count() == 0


def test_expense_categories_add_up_to_the_statement(spark, sf001):
    from sheetstar.plans.reports import expense_category_monthly

    L = Layers.open(spark, sf001)
    cats = expense_category_monthly(L.fact_expenses).filter(F.col("origem") == "Alucar")
    per_month = cats.groupBy("id_data").agg(F.sum("total").alias("t"))
    pnl = L.monthly_pnl_cash.join(per_month, "id_data")
    assert pnl.filter(F.coalesce("t", F.lit(0)) != F.col("despesas_total")).count() == 0


def test_quarantine_law(spark, sf001):
    from sheetstar.plans.quality import unparseable_values_quarantine

    L = Layers.open(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/instalment_sales_rows.parquet")
    listed = unparseable_values_quarantine(rows).count()
    usable = L.payment_schedule.filter(F.col("valor").isNotNull()).select("id_venda_consigcar").distinct().count()
    assert listed + usable == L.fact_instalment_sales.count()


def test_filters_reach_the_scan(spark, sf001):
    L = Layers.open(spark, sf001)
    plan = L.bronze_cash_sales._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "IsNotNull(c1)" in plan
    assert "ReadSchema: struct<arquivo:string,linha:int,c0:string,c1:string,c2:string,c3:string,c4:string>" in plan
