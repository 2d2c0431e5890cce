"""Building blocks of the reference SQL (DuckDB dialect).

The reference SQL states what each job returns in plain SQL over the landed
tables, as an independent check of the DataFrame code. Each relation is a
SELECT that may name other relations; ``compose`` turns a relation into one
self-contained query by adding the relations it needs as CTEs, in
dependency order.
"""

from __future__ import annotations

import re

from sheetstar.functions.categories import DEFAULT_CATEGORY, EXPENSE_CATEGORIES
from sheetstar.functions.dates import MONTH_NAMES_PT

RELATIONS: dict[str, str] = {}

_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})( \d{2}:\d{2}:\d{2})?$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})( \d{2}:\d{2}:\d{2})?$"


def relation(name: str, sql: str) -> str:
    RELATIONS[name] = sql
    return sql


def _needs(sql: str) -> list[str]:
    words = set(re.findall(r"\b[a-z_][a-z0-9_]*\b", sql))
    return [n for n in RELATIONS if n in words]


def compose(name: str) -> str:
    """One query for relation ``name`` with every relation it uses as a CTE."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        for dep in _needs(RELATIONS[n]):
            if dep != n and dep not in path:
                visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    deps = [n for n in order if n != name]
    if not deps:
        return RELATIONS[name]
    ctes = ",\n".join(f"{n} AS (\n{RELATIONS[n]}\n)" for n in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{RELATIONS[name]}\n) AS result"


def money(x: str) -> str:
    """Money text to DECIMAL(18,2), null when it is no amount."""
    cleaned = f"replace(regexp_replace(trim({x}), 'R\\$|[ \u00a0.]', '', 'g'), ',', '.')"
    return (
        f"(CASE WHEN regexp_matches({cleaned}, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
        f"THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END)"
    )


def date_text(x: str) -> str:
    """Day-first or ISO text (optional time) to DATE, null when no real day."""
    t = f"trim({x})"
    dmy = (
        f"regexp_extract({t}, '{_DAY_FIRST}', 3) || '-' || lpad(regexp_extract({t}, '{_DAY_FIRST}', 2), 2, '0')"
        f" || '-' || lpad(regexp_extract({t}, '{_DAY_FIRST}', 1), 2, '0')"
    )
    return (
        f"(CASE WHEN regexp_matches({t}, '{_DAY_FIRST}') THEN TRY_CAST({dmy} AS DATE) "
        f"WHEN regexp_matches({t}, '{_ISO}') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)"
    )


def integer(x: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({x}), '^-?[0-9]+$') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def key(d: str) -> str:
    """DATE to the integer key yyyyMMdd."""
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def key_date(k: str) -> str:
    """Integer key yyyyMMdd to DATE."""
    return f"CAST(strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE)"


def month_of(k: str) -> str:
    return f"CAST(({k}) // 100 * 100 + 1 AS INTEGER)"


def month_number(label: str) -> str:
    """Month whose Portuguese name starts the lower-cased, trimmed label."""
    whens = " ".join(
        f"WHEN starts_with(lower(trim({label})), '{name}') THEN {k}" for k, name in enumerate(MONTH_NAMES_PT, 1)
    )
    return f"(CASE {whens} END)"


def category(item: str) -> str:
    whens = " ".join(
        f"WHEN {item} IN ({', '.join(repr(i) for i in items)}) THEN '{cat}'" for cat, items in EXPENSE_CATEGORIES.items()
    )
    return f"(CASE {whens} ELSE '{DEFAULT_CATEGORY}' END)"


def ratio(n: str, d: str) -> str:
    return f"(CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0))"


def calendar_months(start: str = "2018-01-01", end: str = "2030-12-01") -> str:
    return (
        "SELECT CAST(year(m) * 10000 + month(m) * 100 + 1 AS INTEGER) AS id_data FROM "
        f"(SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH)) AS m)"
    )
