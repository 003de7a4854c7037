"""Compare results ignoring row order, with a floating-point tolerance."""

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if type(value) is not float
    ]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" for value in row if type(value) is float
    ]


def _values_equal(left: object, right: object) -> bool:
    if type(left) is float and type(right) is float:
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    expected_rows = (
        collect_tuples(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else list(expected)
    )
    actual_rows = collect_tuples(actual)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_columns(actual: pa.Table, expected: pa.Table) -> None:
    def normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
        return [
            (field.name, re.sub(r"\[.*|(?<=list<)\w+", "", str(field.type)))
            for field in schema
        ]

    assert normalize_schema(actual.schema) == normalize_schema(expected.schema)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()
