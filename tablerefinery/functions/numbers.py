"""Strict parsing of numeric strings.

A number is an optional sign followed by ASCII digits with an optional decimal point and exponent,
or by `inf` or `infinity`. Parsing ignores case and surrounding ASCII whitespace. A plain cast is too
permissive: it also accepts `NaN`, `1d` and `0x1p3`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Possessive quantifiers prevent backtracking, keeping matching linear on long free-text values.
_NUMBER_PATTERN = r"r'(?i)\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)\s*+\z'"
_SHORT_INTEGER_PATTERN = r"r'\A\s*+[+-]?+\d{1,18}+\s*+\z'"
_ZERO_PATTERN = r"r'\A[\s+-]*+[0.]++(?!\d)'"
_UP_TO_19_SIGNIFICANT_DIGITS_PATTERN = (
    r"r'\A[\s+-]*+[0.]*+(?:\d\.?+){1,19}+[0.]*+(?!\d)'"
)


def _to_double_sql(text: str) -> str:
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN CAST({text} AS DOUBLE) END"


def _to_exact_bigint_sql(number: str) -> str:
    """Build SQL that casts a numeric string, such as `2023.0` or `2.023e3`, to BIGINT, or to null if inexact.

    Casting via a double would lose precision above 2^53. A nonzero 64-bit integer has magnitude at
    least 1 and at most 19 significant digits, so DECIMAL(38, 19) represents it exactly.

    Keep the expression short: it is inlined for every integer column, and the JVM does not
    JIT-compile generated methods larger than 8000 bytes.
    """
    decimal_sql = f"string(try_cast({number} AS DECIMAL(38, 19)))"
    return f"""CASE
        WHEN {number} RLIKE {_ZERO_PATTERN} THEN 0L
        WHEN {number} RLIKE {_UP_TO_19_SIGNIFICANT_DIGITS_PATTERN} AND abs(double({number})) >= 1
        THEN try_cast(replace({decimal_sql}, '.{"0" * 19}') AS BIGINT) END"""


def _case_by_number_format_sql(
    text: str, short_integer_sql: str, other_number_sql: str
) -> str:
    return f"""CASE
        WHEN {text} RLIKE {_SHORT_INTEGER_PATTERN} THEN {short_integer_sql}
        WHEN {text} RLIKE {_NUMBER_PATTERN} THEN {other_number_sql} END"""


def is_number(text: str) -> Column:
    """Check whether a string is numeric. Returns null for null input."""
    return expr(f"{text} RLIKE {_NUMBER_PATTERN}")


def is_finite(value: str) -> Column:
    """Check whether a double is neither infinite nor NaN. Returns null for null input."""
    return expr(f"abs({value}) < double('infinity')")


def snap_to_zero(value: str) -> Column:
    """Replace doubles within 1e-9 of zero with exactly 0 to remove floating-point error."""
    return expr(f"if(abs({value}) <= 1e-9, 0, {value})")


def to_number(text: str) -> Column:
    """Parse a string as a double, returning null if it is not numeric. The result is never NaN."""
    return expr(_to_double_sql(text))


def to_finite_number(text: str) -> Column:
    """Like `to_number`, but infinities become null too."""
    return expr(
        f"nullif(nullif({_to_double_sql(text)}, double('infinity')), double('-infinity'))"
    )


def to_integer(text: str) -> Column:
    """Parse a string as an exact 64-bit integer, returning null for any other value."""
    return expr(
        _case_by_number_format_sql(text, f"bigint({text})", _to_exact_bigint_sql(text))
    )


def to_integer_or_fail(text: str) -> Column:
    """Like `to_integer`, but a fractional, infinite or out-of-range number fails the job."""
    raise_error_sql = f"raise_error(concat('Not a 64-bit integer: ', {text}))"
    return expr(
        _case_by_number_format_sql(
            text,
            f"bigint({text})",
            f"coalesce({_to_exact_bigint_sql(text)}, {raise_error_sql})",
        )
    )


def is_invalid_integer(text: str) -> Column:
    """Check whether `to_integer_or_fail` would fail on this string. Never returns null."""
    cast_fails_sql = f"{_to_exact_bigint_sql(text)} IS NULL"
    return expr(f"{_case_by_number_format_sql(text, 'false', cast_fails_sql)} IS TRUE")
