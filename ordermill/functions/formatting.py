"""Display formats used by the reports: amounts, dates and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the fixed console layout of an amount, and its overflow filler.
AMOUNT_WIDTH = 15
AMOUNT_OVERFLOW = "#" * AMOUNT_WIDTH
# From this rounded absolute value on, the fixed layout has no room.
AMOUNT_OVERFLOW_FROM = 1_000_000_000

# Date display styles by name.
DAY_MON_YEAR = "DD-MON-YYYY"
YEAR_MONTH = "YYYY-MM"
DATE_STYLES = (DAY_MON_YEAR, YEAR_MONTH)

# Width the full month name is padded to in the fixed layout (September).
MONTH_NAME_WIDTH = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(c: str | Column) -> Column:
    """``10,000.00``: rounded half away from zero, grouped, two decimals."""
    return F.format_number(F.round(_col(c), 2), 2)


def amount_fixed(c: str | Column) -> Column:
    """The amount right-aligned to 15 characters, or fifteen ``#`` from one billion."""
    rounded = F.round(_col(c), 2)
    return (
        F.when(rounded.isNull(), F.lit(None).cast("string"))
        .when(F.abs(rounded) >= F.lit(AMOUNT_OVERFLOW_FROM), F.lit(AMOUNT_OVERFLOW))
        .otherwise(F.lpad(F.format_number(rounded, 2), AMOUNT_WIDTH, " "))
    )


def date_text(c: str | Column, style: str) -> Column:
    """A date in a named style; an unknown style gives NULL."""
    d = _col(c)
    if style == DAY_MON_YEAR:
        return F.upper(F.date_format(d, "dd-MMM-yyyy"))
    if style == YEAR_MONTH:
        return F.date_format(d, "yyyy-MM")
    return F.lit(None).cast("string")


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def month_label(c: str | Column) -> Column:
    """``July 2024``."""
    return F.date_format(_col(c), "MMMM yyyy")


def month_label_fixed(c: str | Column) -> Column:
    """``May      2024``: month name padded on the right to nine characters."""
    d = _col(c)
    return F.concat(F.rpad(F.date_format(d, "MMMM"), MONTH_NAME_WIDTH, " "), F.lit(" "), F.date_format(d, "yyyy"))
