"""Column expressions used by every layer.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and give the same result with ANSI mode on or off.
"""

from sheetstar.functions.dates import (
    date_key,
    in_month_end,
    key_to_date,
    month_from_label,
    month_key,
    parse_date_text,
    year_key,
)
from sheetstar.functions.money import parse_money
from sheetstar.functions.text import (
    fold_accents,
    fold_spaces,
    normalize_phone,
    parse_int,
    sanitize_name,
)
from sheetstar.functions.categories import EXPENSE_CATEGORIES, expense_category

__all__ = [
    "EXPENSE_CATEGORIES",
    "date_key",
    "expense_category",
    "fold_accents",
    "fold_spaces",
    "in_month_end",
    "key_to_date",
    "month_from_label",
    "month_key",
    "normalize_phone",
    "parse_date_text",
    "parse_int",
    "parse_money",
    "sanitize_name",
    "year_key",
]
