"""Infer the type of a spreadsheet column from the kinds of its cells, and cast the cells to it.

A cell's kind is `int`, `float`, `text`, `bool` or `datetime`. Inference uses only the kind, never the
cell's content, so the text `0012` keeps its leading zeros.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablerefinery.functions.names import text_literal
from tablerefinery.functions.numbers import to_integer, to_number

_TIMESTAMP_PATTERN = r"r'\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'"

_STORED_TYPE_SQL = """CASE
    WHEN kinds = array('int') THEN 'bigint'
    WHEN kinds IN (array('float'), array('float', 'int')) THEN 'double'
    WHEN kinds = array('bool') THEN 'boolean'
    WHEN kinds = array('datetime') THEN 'timestamp'
    ELSE 'string' END"""


def profile_cell_types(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per `header` with its `cells` count, sorted `kinds`, `is_mixed` flag and `stored_type`.

    Integers and floats count as one kind. Mixed and empty columns are stored as strings.
    Rows with a null `kind` contribute only their header. Extra `aggregates` are computed in the same pass.
    """
    return (
        cells.groupBy("header")
        .agg(
            expr("count(kind) AS cells"),
            expr("sort_array(collect_set(kind)) AS kinds"),
            *aggregates,
        )
        .selectExpr(
            "*",
            "size(kinds) > 1 AND kinds != array('float', 'int') AS is_mixed",
            f"{_STORED_TYPE_SQL} AS stored_type",
        )
    )


def align_cells(cells: str, headers: Sequence[str]) -> Column:
    """Convert (`header`, `cell`) structs to an array that starts with the value, or null, for each of `headers`.

    All cells are aligned in one expression. A lookup per column would be quadratic in the number
    of columns, and would make the generated code too large to compile.
    """
    positions_sql = ", ".join(
        f"{text_literal(header)}, {position}" for position, header in enumerate(headers)
    )
    return expr(f"""sort_array(map_values(map_zip_with(
        CAST(map({positions_sql}) AS map<string, int>),
        map_from_arrays({cells}.header, {cells}.cell),
        (header, place, text) -> struct(coalesce(place, {len(headers)}), text)
    ))).text""")


def cast_cell(cell: str, stored_type: str) -> Column:
    """Cast a cell's text to `stored_type`, returning null if it is invalid. Timestamps are parsed as UTC."""
    match stored_type:
        case "bigint":
            return to_integer(cell)
        case "double":
            return to_number(cell)
        case "boolean":
            return expr(
                f"CASE {cell} WHEN 'True' THEN true WHEN 'False' THEN false END"
            )
        case "timestamp":
            return expr(
                f"CASE WHEN {cell} RLIKE {_TIMESTAMP_PATTERN} THEN try_cast({cell} || 'Z' AS TIMESTAMP) END"
            )
        case "string":
            return expr(cell)
    raise ValueError(f"Unknown stored type: {stored_type}")
