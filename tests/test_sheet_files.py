"""CSV sheet exports read into grids, then through the bronze jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from sheetstar.plans import bronze
from sheetstar.sources.sheets import read_sheet_grid

# Made-up revenue sheet for the test: a header with a quoted newline, sales, a
# forecast line and an undated processor line.
REVENUE = '''"Nome
(Alucar)",Data,Mes,Ano,Valor Receita,,Faturamento ConsigCar,Valor
Ana,05/01/2025,1,2025,"R$ 1.200,50",,Pagseguro,"R$ 9.000,00"
Bruno,20/01/2025,1,2025,"R$ 800,00",,,
Ana,03/02/2025,2,2025,"R$ 500,00",,Pagseguro,"R$ 9.500,00"
Estimativa,01/06/2025,6,2025,"R$ 3.000,00",,,
,,,,,,Pagseguro,"R$ 10.000,00"
'''

# Made-up expense sheet for the test: two blocks split by TOTAL, a footer.
EXPENSES = '''Alucar,,
DESPESAS,Janeiro,Fevereiro
Mecanicos,"R$ 300,00","R$ 100,00"
Aluguel,"R$ 700,00",
TOTAL,"R$ 1.000,00","R$ 100,00"
,,
ConsigCar,,
DESPESAS,Janeiro,Fevereiro
CRM,"R$ 50,00","R$ 60,00"
TOTAL,"R$ 50,00","R$ 60,00"
'''


def _folder(files):
    root = tempfile.mkdtemp(prefix="sheets-")
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(text)
    return root


def test_revenue_sheets(spark):
    root = _folder({"receita/a.csv": REVENUE, "receita/b.csv": REVENUE})
    grid = read_sheet_grid(spark, f"{root}/receita", 8, base=root)
    assert grid.filter("linha = 0").select("c0").first()[0] == "Nome\n(Alucar)"
    assert sorted(r.arquivo for r in grid.select("arquivo").distinct().collect()) == ["receita/a.csv", "receita/b.csv"]
    assert bronze.cash_sales(grid).count() == 2 * 3
    assert bronze.cash_forecast(grid).count() == 2 * 4
    assert bronze.processor_revenue(grid).count() == 2 * 2
    forecast = bronze.processor_forecast(grid).filter("arquivo = 'receita/a.csv'").orderBy("linha").collect()
    assert [str(r.data) for r in forecast] == ["2025-01-05", "2025-02-03", "2025-03-03"]


def test_expense_sheet(spark):
    root = _folder({"despesas/a.csv": EXPENSES})
    grid = read_sheet_grid(spark, f"{root}/despesas", 3, base=root)
    for k in range(3, 13):
        grid = grid.withColumn(f"c{k}", F.lit(None).cast("string"))
    rows = bronze.expenses(grid).filter("coluna <= 2").collect()
    cash = [r for r in rows if r.unidade == "Alucar"]
    inst = [r for r in rows if r.unidade == "Consigcar"]
    assert len(cash) == 4 and sum(r.valor is None for r in cash) == 1
    assert len(inst) == 2
