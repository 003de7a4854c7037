"""Text normalisation for keys, headers and place names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf, regexp_replace

# All Unicode whitespace plus the separators U+001C to U+001F. Spark's trim only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace_sql(text: str) -> str:
    """Return the SQL for `stripped`, for use inside a larger expression."""
    return f"btrim({text}, '{WHITESPACE}')"


def stripped(text: str) -> Column:
    """Strip leading and trailing whitespace. Blank strings become '' and nulls are preserved."""
    return expr(strip_whitespace_sql(text))


def stripped_or_null(text: str) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return expr(f"nullif({strip_whitespace_sql(text)}, '')")


def ascii_lower_sql(text: str) -> str:
    """Build SQL that lowercases only A-Z, so that accented letters never map to ASCII ones."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalize_text(text: str) -> Column:
    """Strip, lowercase and remove accents from text for name matching.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF.
    """
    normalize_udf = pandas_udf(
        lambda names: names.str.normalize("NFD").str.lower(), "string"
    )
    return regexp_replace(normalize_udf(stripped(text)), r"\p{M}", "")
