"""Column expressions that turn landed purchase-order text into typed values.

Every rule is written once, as a Spark SQL expression template with an ``{x}``
placeholder for the input (filled by plain replacement, so regular expression
braces need no escaping).  The same template backs the DataFrame helpers
below and the SQL functions registered by :mod:`ordermill.functions.sql`, so a
user's SQL and the load always agree.  All of it is native Spark SQL: it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order reference: delete every character that is not an ASCII digit and read
# the rest as a BIGINT.  Nothing left, or a value beyond BIGINT, gives NULL.
ORDER_REFERENCE_SQL = "try_cast(regexp_replace({x}, '[^0-9]', '') AS BIGINT)"

# Digits that do not fit a BIGINT: the only order reference a load reports.
ORDER_REFERENCE_OVERFLOW_SQL = (
    "(regexp_replace({x}, '[^0-9]', '') <> ''"
    " AND try_cast(regexp_replace({x}, '[^0-9]', '') AS BIGINT) IS NULL)"
)

# Amounts keep ASCII digits and dots only, so signs, currency words and
# thousands separators vanish ('Rs. 500' keeps its dot and reads 0.5).
KEPT_AMOUNT_SQL = "regexp_replace({x}, '[^0-9.]', '')"

# Kept text that is a lone dot or has two or more dots cannot be a number.
AMOUNT_MALFORMED_SQL = (
    "coalesce(regexp_like(regexp_replace({x}, '[^0-9.]', ''), '^[.]$|[.][0-9]*[.]'), false)"
)

# The kept amount read exactly as DECIMAL(28,6).  The cast itself refuses kept
# text that is empty, a lone dot or has two dots, rounds half away from zero
# and gives NULL on overflow.
AMOUNT_SQL = "try_cast(regexp_replace({x}, '[^0-9.]', '') AS DECIMAL(28,6))"

# English month names and their three-letter abbreviations, lower case.
MONTH_NUMBERS_SQL = (
    "map('jan', '1', 'feb', '2', 'mar', '3', 'apr', '4', 'may', '5', 'jun', '6',"
    " 'jul', '7', 'aug', '8', 'sep', '9', 'oct', '10', 'nov', '11', 'dec', '12',"
    " 'january', '1', 'february', '2', 'march', '3', 'april', '4', 'june', '6',"
    " 'july', '7', 'august', '8', 'september', '9', 'october', '10', 'november', '11', 'december', '12')"
)

# Field separators of a date: '-', '/', '.' or a single space, all read as '-'.
# Three replacements cost less than one translate, which looks up every character.
_DASHED = "replace(replace(replace(trim({x}), '/', '-'), '.', '-'), ' ', '-')"

# The accepted shapes once separators are dashes: day-month-year with a
# numeric or named month, or year-month-day.  Day and month have one or two
# digits and the year exactly four.
DAY_FIRST = "^[0-9]{1,2}-([0-9]{1,2}|[A-Za-z]+)-[0-9]{4}$"
YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z"


# Day and month of day-first text, cut out of the bytes without splitting the text into a list.
_DAY = f"substring_index({_DASHED}, '-', 1)"
_MONTH = f"substring_index(substring_index({_DASHED}, '-', 2), '-', -1)"

# Day before month: the parts are reordered and a month name becomes its
# number.  Year-first text is already year-month-day.  The cast refuses
# impossible calendar dates (31-02-2024).  Every part is cut out as few times
# as possible, since Java no longer compiles the code of a very large step.
PARSE_DATE_SQL = (
    f"CASE WHEN regexp_like({_DASHED}, '{DAY_FIRST}') THEN try_cast(concat("
    f"right(trim({{x}}), 4), '-',"
    f" coalesce(try_element_at({MONTH_NUMBERS_SQL}, lower({_MONTH})), {_MONTH}),"
    f" '-', {_DAY}) AS DATE)"
    f" WHEN regexp_like({_DASHED}, '{YEAR_FIRST}') THEN try_cast({_DASHED} AS DATE) END"
)

# Street address: only when the text starts with three non-empty comma parts;
# those parts are trimmed as a whole and then stripped of '-' and ','.
ADDRESS_SQL = (
    "nullif(translate(trim(regexp_extract({x}, '^([^,]+,[^,]+,[^,]+)', 1)), '-,', ''), '')"
)
# Town and country: the 4th and 5th non-empty comma parts, trimmed.
TOWN_SQL = "nullif(trim(regexp_extract({x}, '^,*(?:[^,]+,+){3}([^,]+)', 1)), '')"
COUNTRY_SQL = "nullif(trim(regexp_extract({x}, '^,*(?:[^,]+,+){4}([^,]+)', 1)), '')"

# Phone numbers: leftmost 3-4 and 4-4 digit patterns, unanchored.
PHONE_3_4_SQL = "regexp_substr({x}, '[0-9]{3}-[0-9]{4}')"
PHONE_4_4_SQL = "regexp_substr({x}, '[0-9]{4}-[0-9]{4}')"


def fill(template: str, value: str) -> str:
    """Put a SQL expression in place of a template's ``{x}``."""
    return template.replace("{x}", value)


def sql_of(template: str, column: str) -> str:
    """Fill a template with a quoted column name."""
    return fill(template, f"`{column}`")


def expr(template: str, column: str) -> Column:
    return F.expr(sql_of(template, column))


def blank_as_null(column: str | Column) -> Column:
    """Empty text is NULL; white space alone is kept."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nullif(c, F.lit(""))


def order_reference(column: str) -> Column:
    return expr(ORDER_REFERENCE_SQL, column)


def order_reference_overflows(column: str) -> Column:
    return F.coalesce(expr(ORDER_REFERENCE_OVERFLOW_SQL, column), F.lit(False))


def amount(column: str) -> Column:
    return expr(AMOUNT_SQL, column)


def amount_malformed(column: str) -> Column:
    return expr(AMOUNT_MALFORMED_SQL, column)


def parse_date(column: str) -> Column:
    return expr(PARSE_DATE_SQL, column)


def date_unparsable(column: str) -> Column:
    """Non-empty text that none of the accepted forms reads."""
    return F.coalesce((F.col(column) != "") & parse_date(column).isNull(), F.lit(False))


def street_address(column: str) -> Column:
    return expr(ADDRESS_SQL, column)


def town(column: str) -> Column:
    return expr(TOWN_SQL, column)


def country(column: str) -> Column:
    return expr(COUNTRY_SQL, column)


def phone_3_4(column: str) -> Column:
    return expr(PHONE_3_4_SQL, column)


def phone_4_4(column: str) -> Column:
    return expr(PHONE_4_4_SQL, column)


def title_case(column: str | Column) -> Column:
    """Capitalise each run of letters and digits of any script.

    Unlike ``initcap`` a word starts after any character that is not a letter
    or digit, so ``ACME-TOOLS co.ltd`` becomes ``Acme-Tools Co.Ltd``.  The text
    is cut into alternating runs and separators, each run is rewritten, and
    the pieces are joined again.  Capital sigma is lowered on its own, since
    ``lower`` would choose its form by the letters around it.
    """
    c = F.col(column) if isinstance(column, str) else column
    pieces = F.regexp_extract_all(c, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(
                p.rlike(r"^[\p{L}\p{N}]"),
                F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(F.replace(p.substr(F.lit(2), F.length(p)), F.lit("Σ"), F.lit("σ")))),
            ).otherwise(p),
        ),
        "",
    )
