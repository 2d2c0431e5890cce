"""Date text, integer date keys and Portuguese month labels.

Date keys are integers: a day is ``yyyyMMdd``, a month ``yyyyMM01`` and a year
``yyyy0101``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day first with one- or two-digit day and month, or ISO; either may carry a
# time of day, which is ignored.
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})( \d{2}:\d{2}:\d{2})?$"
# ISO text, or day-first text once turned around, which a space at its end marks.
_YEAR_FIRST = r"^\d{4}-(\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?|\d{1,2}-\d{1,2} )$"

# Portuguese month names, January to December, as written in the sheets.
MONTH_NAMES_PT = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)

# Portuguese weekday names, Monday to Sunday.
WEEKDAY_NAMES_PT = (
    "segunda-feira",
    "terça-feira",
    "quarta-feira",
    "quinta-feira",
    "sexta-feira",
    "sábado",
    "domingo",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(text: Column | str) -> Column:
    """Parse ``d/M/yyyy`` or ``yyyy-MM-dd`` text, with an optional time part.

    Returns null for any other text and for days that do not exist, such as
    ``31/02/2025``. The text stands in the expression once, as Spark would
    work out each further mention again.
    """
    year_first = F.regexp_replace(F.trim(_col(text)), _DAY_FIRST, "$3-$2-$1 ")
    return F.regexp_extract(year_first, _YEAR_FIRST, 0).try_cast("date")


def date_key(d: Column | str) -> Column:
    """Date to the integer key ``yyyyMMdd``; null stays null."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """Integer key ``yyyyMMdd`` to a date; keys that name no day give null."""
    return F.try_to_date(_col(key).cast("string"), "yyyyMMdd")


def month_key(key: Column | str) -> Column:
    """Floor a day key to its month: 20251231 gives 20251201."""
    return (_col(key) / 100).cast("int") * 100 + 1


def year_key(key: Column | str) -> Column:
    """Floor a day or month key to its year: 20251231 gives 20250101."""
    return (_col(key) / 10000).cast("int") * 10000 + 101


def month_number_from_label(label: Column | str) -> Column:
    """Month 1..12 whose full Portuguese name starts the lower-cased, trimmed
    label (``' Março 25'`` gives 3); null when none does. Accents matter."""
    t = F.lower(F.trim(_col(label)))
    result = F.lit(None).cast("int")
    for k in range(len(MONTH_NAMES_PT), 0, -1):
        result = F.when(t.startswith(MONTH_NAMES_PT[k - 1]), F.lit(k)).otherwise(result)
    return result


def month_from_label(label: Column | str, year: int) -> Column:
    """First day of the labelled month of ``year``, or null."""
    m = month_number_from_label(label)
    return F.when(m.isNotNull(), F.make_date(F.lit(year), m, F.lit(1)))


def in_month_end(d: Column | str, days: int = 10) -> Column:
    """True when the date lies in the last ``days`` calendar days of its month."""
    c = _col(d)
    return c >= F.date_sub(F.last_day(c), days - 1)


def month_name(d: Column | str, language: str = "en") -> Column:
    """Name of the date's month in English (``en``) or Portuguese (``pt``)."""
    names = {"en": F.date_format(_col(d), "MMMM"), "pt": F.get(F.array(*map(F.lit, MONTH_NAMES_PT)), F.month(_col(d)) - 1)}
    return names[language]


def weekday_name(d: Column | str, language: str = "en") -> Column:
    """Name of the date's weekday in English (``en``) or Portuguese (``pt``)."""
    names = {"en": F.date_format(_col(d), "EEEE"), "pt": F.get(F.array(*map(F.lit, WEEKDAY_NAMES_PT)), F.weekday(_col(d)))}
    return names[language]
