"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(branches: list[tuple[Column, object]], default: object = None) -> Column:
    """First true condition wins; ``default`` when none holds."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def blank_to_null(c: Column) -> Column:
    """Null for null, empty or all-blank text; the text otherwise."""
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def parse_date_text(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse date text; null, empty or blank text gives null, malformed text fails the job."""
    return F.to_date(blank_to_null(F.trim(c)), fmt)


def month_start(c: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(c, "month")


def loan_duration_days(start: Column, due: Column) -> Column:
    """Whole days from ``start`` to ``due``; negative when due precedes start."""
    return F.datediff(due, start)


def annual_rate(interest: Column, principal: Column, days: Column) -> Column:
    """Yearly interest as a fraction of principal.

    0 for a zero-day loan whatever the principal; null when the duration or
    principal is missing or the principal is 0.
    """
    years = days.cast("double") / F.lit(365.0)
    return (
        F.when(days == 0, F.lit(0.0))
        .when(days.isNull() | principal.isNull() | (principal == 0), F.lit(None).cast("double"))
        .otherwise(interest.cast("double") / (principal.cast("double") * years))
    )


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` as a double, null when the denominator is 0 or null."""
    return F.lit(100.0) * ratio(num, den)


def normalize_label(c: Column) -> Column:
    """Lower-case label with spaces turned into underscores."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def first_word(c: Column) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(c, " ", 1)


def round_report(c: Column, digits: int = 2) -> Column:
    """Display rounding, half to even."""
    return F.bround(c, digits)
