"""Load the DuckDB reference queries that are stored alongside the jobs and reproduce their results.

Queries refer to the raw tables by name. `$name` expands to the query in `name.sql` as a subquery,
`$SPACE` to the whitespace characters and `$NUMBER` to a regular expression that matches
a number.
"""

from pathlib import Path
from string import Template

from tablerefinery.functions.text import WHITESPACE

_CONSTANTS = {
    "SPACE": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    + ")",
    "NUMBER": r"'(?i)[[:space:]]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)[[:space:]]*'",
}

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the query in `<name>.sql`, recursively expanding its placeholders."""
    template = Template(SQL_FILES[name].read_text(encoding="utf-8"))
    substitutions = {
        key: _CONSTANTS.get(key) or f"(\n{load_sql(key)})"
        for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
