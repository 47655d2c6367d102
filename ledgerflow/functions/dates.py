"""Date parsing, formatting and calendar helpers.

All expressions work on ``DateType`` or text only, so results never depend on
the session time zone. Every parse is guarded by a regular expression first:
Spark's datetime parser is lenient about letter case and digit counts, while
the layouts here are exact.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_outer

# English three-letter month abbreviations, as written on bank statements.
MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# English full month names, as used in budget keys such as 2024_March.
MONTH_NAMES = (
    "January|February|March|April|May|June|July|August|September|October|November|December"
)

# Statement date layouts, tried in this order: (guard regex, Spark pattern).
STATEMENT_DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", None),
    (rf"^[0-9]{{1,2}} ({MONTH_ABBREVIATIONS}) [0-9]{{4}}$", "d MMM yyyy"),
    (rf"^[0-9]{{1,2}}-({MONTH_ABBREVIATIONS})-[0-9]{{4}}$", "d-MMM-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)

# Two-digit years at or above this value belong to the 1900s (69 -> 1969).
CENTURY_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_statement_date(c: Column | str) -> Column:
    """Statement date text to a date: the first layout that matches and names a real day."""
    text = strip_outer(_col(c))
    parsed = []
    for guard, pattern in STATEMENT_DATE_LAYOUTS:
        if pattern is None:
            # Date and time: the time has been checked by the guard and is dropped.
            value = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
        else:
            value = F.try_to_date(text, pattern)
        parsed.append(F.when(text.rlike(guard), value))
    return F.coalesce(*parsed)


def parse_ledger_date(c: Column | str) -> Column:
    """Stored ledger date text 'd-M-yy' to a date; years 69-99 are 19xx, 00-68 are 20xx."""
    text = _col(c)
    raw = F.when(
        text.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$"), F.try_to_date(text, "d-M-yy")
    )
    # Spark reads 'yy' into 2000-2099; move the pivot years back a century.
    return F.when(F.year(raw) >= 2000 + CENTURY_PIVOT, F.add_months(raw, -1200)).otherwise(raw)


def format_ledger_date(c: Column | str) -> Column:
    """Date to the stored 'dd-MM-yy' text (the inverse of parse_ledger_date)."""
    return F.date_format(_col(c), "dd-MM-yy")


def parse_period_key(c: Column | str) -> Column:
    """Budget key '2024_March' to the first day of that month; anything else is null."""
    text = _col(c)
    return F.when(
        text.rlike(rf"^[0-9]{{4}}_({MONTH_NAMES})$"), F.try_to_date(text, "yyyy_MMMM")
    )


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_name(c: Column | str) -> Column:
    return F.date_format(_col(c), "MMMM")


def month_label(c: Column | str) -> Column:
    """'Mar 2024'."""
    return F.date_format(_col(c), "MMM yyyy")


def period_key(c: Column | str) -> Column:
    """'2024_March', the key budgets are stored under."""
    return F.date_format(_col(c), "yyyy_MMMM")


def iso_date(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def date_parts(c: Column | str) -> list[Column]:
    """The calendar labels every report uses, as named columns."""
    d = _col(c)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        month_name(d).alias("month_name"),
        month_label(d).alias("month_label"),
        iso_date(d).alias("iso_date"),
        period_key(d).alias("period_key"),
    ]


def classify_budget_period(period: Column | str, as_of: _dt.date) -> Column:
    """'current' for as_of's month (editable), 'previous' before it (locked), 'future' after."""
    p = month_start(_col(period))
    current = F.lit(as_of.replace(day=1))
    return (
        F.when(p == current, F.lit("current"))
        .when(p < current, F.lit("previous"))
        .when(p > current, F.lit("future"))
    )


@dataclass(frozen=True)
class MonthRange:
    position: int
    label: str
    start: _dt.date
    end: _dt.date


def _label(first: _dt.date) -> str:
    """'Mar 2024' without depending on the process locale."""
    return f"{MONTH_ABBREVIATIONS.split('|')[first.month - 1]} {first.year}"


def _add_months(d: _dt.date, months: int) -> _dt.date:
    index = d.year * 12 + (d.month - 1) + months
    return _dt.date(index // 12, index % 12 + 1, 1)


def _month_end(first: _dt.date) -> _dt.date:
    return _add_months(first, 1) - _dt.timedelta(days=1)


def trailing_month_ranges(as_of: _dt.date, months: int = 3) -> list[MonthRange]:
    """The previous ``months`` whole months, oldest first, then as_of's month up to as_of.

    These are a handful of constants per job, so they are computed once here
    and folded into the plan as literals.
    """
    first = as_of.replace(day=1)
    ranges = []
    for back in range(months, 0, -1):
        start = _add_months(first, -back)
        ranges.append(
            MonthRange(months - back + 1, _label(start), start, _month_end(start))
        )
    ranges.append(MonthRange(months + 1, _label(first), first, as_of))
    return ranges


def month_bounds(year: int, month: int | None = None) -> tuple[_dt.date, _dt.date]:
    """Half-open [start, end) bounds of a calendar year or month, for scan pushdown."""
    if month is None:
        return _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    start = _dt.date(year, month, 1)
    return start, _add_months(start, 1)
