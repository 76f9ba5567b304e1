"""Shared parsers for raw string columns. Invalid values become null instead of failing the job.

Spark's casts are too permissive (``12d``, ``NaN``, ``2018-6-4``), so each cast is guarded by a
regex. Typed values may have leading or trailing ASCII whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from permitscape.functions.sql_text import quoted

WHITE_SPACE = " \t\n\x0b\f\r"

# Dates outside these years are sentinel values such as 9999-12-31. The range also bounds the size
# of any table with one row per year, month or day.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# A number with no exponent and fewer characters than this cannot overflow a double.
_MAX_FINITE_LENGTH = 309

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"\A\s*\d+(?:\.0*)?\s*\z"
_DATE_PATTERN = r"\A\s*\d{4}-\d\d-\d\d(?:[T ]|\s*\z)"


def read_text(column: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    text = quoted(column)
    return expr(f"CASE WHEN {text} != '' THEN {text} END")


def read_number(column: str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent.

    Only values that could overflow are cast a second time to check that they are finite.
    """
    text = quoted(column)
    value = f"try_cast({text} AS DOUBLE)"
    has_exponent = f"contains({text}, 'e') OR contains({text}, 'E')"
    cannot_overflow = (
        f"octet_length({text}) < {_MAX_FINITE_LENGTH} AND NOT ({has_exponent})"
    )
    is_finite = f"{cannot_overflow} OR abs({value}) < double('inf')"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND ({is_finite}) THEN {value} END"
    )


def read_whole(column: str) -> Column:
    """Parse an unsigned bigint, allowing zero padding (``00303``) or a zero fraction (``303.0``)."""
    text = quoted(column)
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' "
        f"THEN try_cast(substring_index({text}, '.', 1) AS BIGINT) END"
    )


def read_date(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any suffix that starts with ``T`` or a space.

    Values that start with the year are range-checked lexicographically, which avoids the trim and
    substring.
    """
    text = quoted(column)
    year = f"substring(trim(LEADING '{WHITE_SPACE}' FROM {text}), 1, 4)"
    in_range = (
        f"{text} >= '{FIRST_YEAR}' AND {text} < '{LAST_YEAR + 1}' "
        f"OR {year} >= '{FIRST_YEAR}' AND {year} <= '{LAST_YEAR}'"
    )
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' AND ({in_range}) THEN try_cast({text} AS DATE) END"
    )


PARSERS = {
    "text": read_text,
    "number": read_number,
    "whole": read_whole,
    "date": read_date,
}
