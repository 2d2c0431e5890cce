"""Money text such as ``R$ 1.234,56`` to decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Characters removed before the amount is read: the currency sign, ordinary
# and non-breaking spaces, and the thousands separator.
_NOISE = ("R$", " ", "\u00a0", ".")
_AMOUNT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_money(text: Column | str) -> Column:
    """Parse Brazilian money text into ``decimal(18,2)``.

    The text is trimmed; ``R$``, spaces, non-breaking spaces and every ``.``
    are removed and ``,`` becomes the decimal point. What remains must be an
    optional leading ``-`` and digits with at most one decimal point,
    otherwise the result is null (``R$ -``, ``a conferir``, empty text).
    """
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.trim(c)
    for noise in _NOISE:
        cleaned = F.replace(cleaned, F.lit(noise), F.lit(""))
    cleaned = F.replace(cleaned, F.lit(","), F.lit("."))
    return F.regexp_extract(cleaned, _AMOUNT, 0).try_cast(MONEY_TYPE)


def money_from_number(value: Column | str) -> Column:
    """A numeric cell rounded to cents, as ``decimal(18,2)``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c, 2).try_cast(MONEY_TYPE)
