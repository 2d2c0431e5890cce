"""Run parameters shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Business parameters of a run.

    calendar_start, calendar_end: range of the calendar dimension; facts dated
        outside it are left out of the marts.
    calendar_language: language of the calendar's month and weekday names,
        ``en`` or ``pt``.
    expense_year: year of the monthly columns of the expense sheets.
    forecast_cutoff: last month (yyyyMM) whose processor billing is actual.
    aging_as_of: as-of day of the receivables aging report.
    closing: time at which the books were closed; files that landed later adjust them.
    month_end_days: length of the month-end window of the rankings.
    """

    calendar_start: dt.date = dt.date(2018, 1, 1)
    calendar_end: dt.date = dt.date(2030, 12, 31)
    calendar_language: str = "en"
    expense_year: int = 2025
    forecast_cutoff: int = 202505
    aging_as_of: dt.date = dt.date(2025, 12, 31)
    closing: dt.datetime = dt.datetime(2026, 1, 1)
    month_end_days: int = 10

    @property
    def calendar_start_key(self) -> int:
        d = self.calendar_start
        return d.year * 10000 + d.month * 100 + d.day

    @property
    def calendar_end_key(self) -> int:
        d = self.calendar_end
        return d.year * 10000 + d.month * 100 + d.day


DEFAULT = Settings()
