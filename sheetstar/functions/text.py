"""Text folding, header names, phones and integer cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case letters of Portuguese and their plain forms, in the same
# order; used to compare names that differ only by accents.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_spaces(text: Column | str) -> Column:
    """Lower-case, trim and turn inner runs of spaces into one space."""
    return F.regexp_replace(F.trim(F.lower(_col(text))), " +", " ")


def fold_accents(text: Column | str) -> Column:
    """Lower-case, trim and remove accents (``Mecânicos`` gives ``mecanicos``)."""
    return F.translate(F.trim(F.lower(_col(text))), _ACCENTED, _PLAIN)


def sanitize_name(text: Column | str) -> Column:
    """Make a header safe as a column name: newline, space, tab and each of
    ``, ; { } ( ) =`` become ``_``."""
    return F.regexp_replace(_col(text), "[\n \t,;{}()=]", "_")


def normalize_phone(text: Column | str) -> Column:
    """Digits of a phone; a 12- or 13-digit number starting with the country
    code 55 loses it. Text without digits gives null."""
    digits = F.regexp_replace(_col(text), "[^0-9]", "")
    national = F.when(
        (F.length(digits).isin(12, 13)) & digits.startswith("55"),
        F.substring(digits, 3, 20),
    ).otherwise(digits)
    return F.when(F.length(national) > 0, national)


def parse_int(text: Column | str) -> Column:
    """Integer cell text to bigint; blank or non-numeric text gives null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))
