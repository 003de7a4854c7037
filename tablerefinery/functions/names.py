"""Helpers for column names, file names and archive member paths."""

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Quote column names and join them into a comma-separated SQL list."""
    return ", ".join(map(quoted, names))


def normalize_column_names(
    headers: Iterable[str], used_names: Iterable[str]
) -> dict[str, str]:
    """Map each header to a lowercase column name, adding a numeric suffix on collision.

    Headers that differ only in case are distinct columns, but would collide in a case-insensitive catalog.
    """
    column_names, used_names = {}, {"", *used_names}
    for header in dict.fromkeys(headers):
        candidates = chain(
            [header.lower()], (f"{header.lower()}_{suffix}" for suffix in count(2))
        )
        column_names[header] = next(
            name for name in candidates if name not in used_names
        )
        used_names.add(column_names[header])
    return column_names


def text_literal(text: str) -> str:
    """Escape text as a SQL string literal. `$` is also escaped to prevent Spark's `${...}` substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matches_pattern(name: str, *patterns: str) -> Column:
    """Check whether a file name matches any of the case-sensitive patterns, with `*` as a wildcard."""
    alternation = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return expr(name).rlike(rf"(?s)\A(?:{alternation})\z")


def has_suffix(name: str, ending: str) -> Column:
    """Check whether a file name ends with the given suffix, ignoring case."""
    return expr(name).rlike(rf"(?i){re.escape(ending)}\z")


def is_archive(name: str) -> Column:
    """Check whether a file name has a `.zip` extension."""
    return has_suffix(name, ".zip")


def archive_folder(name: str) -> Column:
    """Return an archive's extraction directory: its name without `.zip`."""
    return expr(f"left({name}, length({name}) - length('.zip'))")


def is_unsafe_path(path: str) -> Column:
    """Check whether a member path is absolute or has a `..` segment, which would allow path traversal."""
    return expr(f"startswith({path}, '/') OR array_contains(split({path}, '/'), '..')")
