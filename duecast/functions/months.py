"""Calendar-month arithmetic. Days of the month never matter here."""

_MEAN_DAYS_PER_MONTH = 365.2425 / 12


def month_start(day: str) -> str:
    """First day of the month."""
    return f"trunc({day}, 'month')"


def months_apart(start: str, end: str) -> str:
    """Signed number of month boundaries crossed, so that 31 January to 1 February is 1.

    Month starts never drift more than a few days from their mean spacing, so rounding is exact.
    This compiles to far less code than year and month arithmetic does.
    """
    return f"int(rint(datediff({month_start(end)}, {month_start(start)}) / {_MEAN_DAYS_PER_MONTH}D))"


def month_number(start: str, end: str) -> str:
    """Which month ``end`` falls in, when the month of ``start`` is number 1."""
    return f"({months_apart(start, end)} + 1)"
