"""Parse untrusted text into typed columns. Malformed input yields null, with ANSI mode on or off.

Spark's casts alone are too lenient: they accept ``2024-03`` as a date and ``NaN``, ``1f`` or
``0x1p3`` as numbers. Every cast is therefore guarded by a format check.
Each parsing function takes the name of a string column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_LENGTH = len("yyyy-mm-dd")
_LEADING_DAY_PATTERN = r"^ *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
_REQUEST_DAY_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_QUOTED_FIELD_PATTERN = r'(?<![^;])"([^;]*)"(?![^;])'

# A sensor file's name ends in the aircraft's registration and an extension such as ".csv".
REGISTRATION_LENGTH = 6
EXTENSION_LENGTH = 4


def leading_day(text: str) -> Column:
    """Parse a valid leading yyyy-mm-dd date followed by a space, ``T`` or the end of the string."""
    return F.expr(
        f"if({text} RLIKE r'{_LEADING_DAY_PATTERN}', try_cast({text} AS date), NULL)"
    )


def without_time(text: str) -> Column:
    """Extract the date prefix that ``leading_day`` parses. Each date has exactly one such prefix."""
    has_date_boundary = f"substr(ltrim({text}), {_DAY_LENGTH + 1}, 1) IN (' ', 'T', '')"
    return F.expr(f"if({has_date_boundary}, left(ltrim({text}), {_DAY_LENGTH}), NULL)")


def request_day(text: str) -> Column:
    """Parse the whole string as a year-month-day date; month and day need not be zero-padded."""
    return F.expr(
        f"if({text} RLIKE r'{_REQUEST_DAY_PATTERN}', try_cast({text} AS date), NULL)"
    )


def finite_number(text: str) -> Column:
    """Parse a finite decimal number, allowing a sign, point, exponent and surrounding spaces.

    This runs on every sensor reading, where a regex would cost more than the cast. The only
    non-decimal strings the cast accepts start with a control character, end in something other
    than a digit or decimal point, or are hexadecimal, so rejecting those is sufficient.
    """
    is_decimal = (
        f"ltrim({text}) >= '+' AND substr(rtrim({text}), -1) BETWEEN '.' AND '9' "
        f"AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )
    number = f"if({is_decimal}, try_cast({text} AS double), NULL)"
    return F.expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def aircraft_of_file(file_name: str) -> Column:
    """Extract the aircraft registration that precedes the extension in a sensor file name."""
    stem = f"left({file_name}, length({file_name}) - {EXTENSION_LENGTH})"
    return F.expr(f"substring({stem}, -{REGISTRATION_LENGTH})")


def semicolon_fields(line: str) -> Column:
    """Split a semicolon-delimited line into fields, stripping enclosing double quotes."""
    unquoted = f"regexp_replace({line}, r'{_QUOTED_FIELD_PATTERN}', '$1')"
    return F.expr(f"""split(if(contains({line}, '"'), {unquoted}, {line}), ';')""")


def evaluate_once(**columns: Column) -> Column:
    """Select the named expressions so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter on it, including the null
    checks inferred for joins, which repeats the parsing. Wrapping the expressions in a single-row
    generator prevents this. Filters on other columns are still pushed down to the scan.
    """
    return F.stack(F.lit(1), *columns.values()).alias(*columns)
