"""Expense categories of the income statement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known cost lines by category, spelt exactly as in the expense sheets
# (including "Mecanicos" and "Landin page"). Matching is exact and
# case-sensitive; every other item, null included, is administrative.
EXPENSE_CATEGORIES: dict[str, tuple[str, ...]] = {
    "Custos Variáveis (CPV)": (
        "Despesas com matéria-prima",
        "Despesas de transporte e logística",
        "Mecanicos",
        "Manutenção de equipamentos",
    ),
    "Despesas Comerciais": (
        "Despesas com marketing e publicidade",
        "Despesas com viagens e deslocamentos",
        "Despesas com telefonia móvel e fixa",
        "Trafego",
        "Google Ads",
        "Meta Ads",
        "LinkedIn Ads",
        "CRM",
        "Landin page",
    ),
    "Impostos": ("Impostos e taxas",),
    "Desenvolvimento Pessoal": ("Treinamento",),
}
DEFAULT_CATEGORY = "Despesas Administrativas"


def known_items() -> list[tuple[str, str]]:
    """(item, category) pairs of the known cost lines."""
    return [(item, cat) for cat, items in EXPENSE_CATEGORIES.items() for item in items]


def expense_category(item: Column | str) -> Column:
    """Category of an expense item by exact name."""
    c = F.col(item) if isinstance(item, str) else item
    result = F.lit(DEFAULT_CATEGORY)
    for category, items in reversed(list(EXPENSE_CATEGORIES.items())):
        result = F.when(c.isin(*items), F.lit(category)).otherwise(result)
    return result
