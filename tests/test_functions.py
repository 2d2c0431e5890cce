"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from sheetstar.functions import (
    date_key,
    expense_category,
    in_month_end,
    month_from_label,
    month_key,
    normalize_phone,
    parse_date_text,
    parse_money,
    year_key,
)
from sheetstar.operators.sheets import fill_monthly_dates
from sheetstar.operators.generators import expand_instalments
from sheetstar.operators.windows import decumulate, growth_ratio, rank_within
from sheetstar.plans.gold import attainment_tier


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money(spark):
    got = one_col(spark, ["R$ 1.234.567,89", "-R$ 10,00", "R$ -", "", None, " R$ 731,16 ", "a conferir", "R$  5,5"], parse_money)
    assert got == [
        decimal.Decimal("1234567.89"),
        decimal.Decimal("-10.00"),
        None,
        None,
        None,
        decimal.Decimal("731.16"),
        None,
        decimal.Decimal("5.50"),
    ]


def test_dates(spark):
    got = one_col(
        spark,
        ["5/3/2025", "05/03/2025", "2025-03-05", "31/02/2025", "19/01/2025 00:00:00", "a combinar", "2025-3-5", None],
        parse_date_text,
    )
    d = dt.date(2025, 3, 5)
    assert got == [d, d, d, None, dt.date(2025, 1, 19), None, None, None]


def test_keys(spark):
    assert one_col(spark, [20251231], month_key, "int") == [20251201]
    assert one_col(spark, [20251231], year_key, "int") == [20250101]
    assert one_col(spark, [dt.date(2025, 3, 5)], date_key, "date") == [20250305]


def test_month_labels(spark):
    got = one_col(spark, [" Março 25", "marco", "jan", None, "DEZEMBRO", "Fev"], lambda c: month_from_label(c, 2025))
    assert got == [dt.date(2025, 3, 1), None, None, None, dt.date(2025, 12, 1), None]


def test_categories(spark):
    got = one_col(spark, ["CRM", "crm", None, "Mecanicos", "Treinamento"], expense_category)
    assert got == [
        "Despesas Comerciais",
        "Despesas Administrativas",
        "Despesas Administrativas",
        "Custos Variáveis (CPV)",
        "Desenvolvimento Pessoal",
    ]


def test_month_end(spark):
    days = [dt.date(2025, 2, 18), dt.date(2025, 2, 19), dt.date(2024, 2, 19), dt.date(2025, 1, 22)]
    assert one_col(spark, days, lambda c: in_month_end(c, 10), "date") == [False, True, False, True]


def test_phones(spark):
    # made-up phone numbers for the test
    got = one_col(spark, ["+55 (11) 98765-4321", "(11) 98765-4321", "11987654321", "sem", None], normalize_phone)
    assert got == ["11987654321"] * 3 + [None, None]


def test_tiers(spark):
    df = spark.createDataFrame([(9,), (10,), (15,)], "a int")
    got = [r[0] for r in df.select(attainment_tier(F.col("a"), F.lit(10), F.lit(15))).collect()]
    assert got == [0, 1, 2]
    df = spark.createDataFrame([(20,)], "a int")
    assert df.select(attainment_tier(F.col("a"), F.lit(10), F.lit(None).cast("int"))).first()[0] == 0


def _filled(spark, dates):
    rows = [("f", i, d) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, "arquivo string, linha int, data date")
    return [r.data for r in fill_monthly_dates(df, "data").orderBy("linha").collect()]


def test_fill_monthly_dates(spark):
    d = dt.date
    assert _filled(spark, [d(2025, 1, 15), None, None]) == [d(2025, 1, 15), d(2025, 1, 15), d(2025, 2, 15)]
    assert _filled(spark, [d(2024, 12, 31), d(2025, 1, 31), None, None]) == [
        d(2024, 12, 31),
        d(2025, 1, 31),
        d(2025, 2, 28),
        d(2025, 3, 28),
    ]
    assert _filled(spark, [None, None, d(2025, 5, 1), None]) == [None, None, d(2025, 5, 1), d(2025, 6, 1)]


def test_fill_monthly_dates_matches_the_sequential_rule(spark):
    import random

    rnd = random.Random(7)
    for _ in range(5):
        dates = [dt.date(2025, rnd.randint(1, 12), rnd.randint(1, 28)) if rnd.random() < 0.4 else None for _ in range(15)]
        expected = []
        for i, v in enumerate(dates):
            if v is not None:
                expected.append(v)
            elif i == 0 or expected[-1] is None:
                expected.append(None)
            elif i == 1:
                expected.append(expected[0])
            else:
                p = expected[-1]
                y, m = divmod(p.year * 12 + p.month, 12)
                nxt = dt.date(y, m + 1, 1)
                last = (dt.date(nxt.year + (nxt.month == 12), nxt.month % 12 + 1, 1) - dt.timedelta(days=1)).day
                expected.append(dt.date(nxt.year, nxt.month, min(p.day, last)))
        assert _filled(spark, dates) == expected


def test_instalments(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 31), 3), (2, dt.date(2025, 1, 31), 0), (3, None, None)], "id int, d date, n int")
    got = expand_instalments(df, F.col("d"), F.col("n"), ["id"]).orderBy("id", "parcela").collect()
    assert [(r.id, r.vencimento) for r in got] == [
        (1, dt.date(2025, 1, 31)),
        (1, dt.date(2025, 2, 28)),
        (1, dt.date(2025, 3, 31)),
    ]


def test_decumulate(spark):
    df = spark.createDataFrame([("A", 20241101, 100), ("A", 20241201, 120), ("A", 20250101, 8)], "u string, id_data int, x_cum int")
    out = decumulate(df, ["x_cum"], ["u", (F.col("id_data") / 10000).cast("int")], "id_data", "_cum", "_mes")
    assert [r.x_mes for r in out.orderBy("id_data").collect()] == [100, 20, 8]


def test_growth_and_rank(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 150.0), (3, 0.0), (4, 50.0)], "id_data int, lucro double")
    got = [r[0] for r in df.select(growth_ratio("lucro", "id_data")).collect()]
    assert got == [0.0, 0.5, -1.0, None]
    df = spark.createDataFrame([(1, 100.90), (2, 100.90), (3, 100.10)], "s int, total double")
    ranks = {r.s: r.r for r in df.select("s", rank_within([], "total").alias("r")).collect()}
    assert ranks == {1: 1, 2: 1, 3: 2}


def test_first_due_date_is_worked_out_once_per_sale(spark):
    sales = spark.createDataFrame([("20250131", 3)], "d string, n int")
    got = expand_instalments(sales, F.try_to_date("d", "yyyyMMdd"), F.col("n"), ["n"])
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("yyyyMMdd"), "the date is read below the explosion"
    assert sorted(str(row.vencimento) for row in got.collect()) == ["2025-01-31", "2025-02-28", "2025-03-31"]
