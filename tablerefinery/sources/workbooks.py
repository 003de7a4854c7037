"""Read Excel workbooks with differing columns into a single table.

Each sheet row becomes a row with an array of cells tagged with their headers. This fixed schema
handles schema drift: any number of files are read in one scan, with no union or shuffle to align them.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablerefinery.functions.names import text_literal
from tablerefinery.operators.cell_types import profile_cell_types
from tablerefinery.sources.files import decode_files, expecting_damage
from tablerefinery.sources.xlsx import Cell, FirstSheet

HEADER_ROW = 2

# Strings treated as missing values, in addition to the empty string.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_ROWS_PER_BATCH = 4096
_CELL_TYPE = pa.struct(
    {"column_no": pa.int32(), "kind": pa.string(), "cell": pa.string()}
)
_NAMED_CELL_TYPE = pa.struct([*_CELL_TYPE, ("header", pa.string())])
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "sheet_row": pa.int64(),
        "is_header": pa.bool_(),
        "cells": pa.list_(_NAMED_CELL_TYPE),
        "error": pa.string(),
    }
)


def _normalise_headers(header_cells: list[Cell], num_columns: int) -> list[str]:
    """Trim headers and make them unique: blanks become `Unnamed: N`, and duplicates of X become X.1, X.2."""
    headers = {
        column_no: text.strip()
        for column_no, kind, text in header_cells
        if kind != "error"
    }
    base_names = [
        headers.get(column_no) or f"Unnamed: {column_no}"
        for column_no in range(num_columns)
    ]
    reserved = set(base_names)
    suffixes = Counter()
    names = []
    for name in base_names:
        while suffixes[name] and f"{name}.{suffixes[name]}" in reserved:
            suffixes[name] += 1
        names.append(f"{name}.{suffixes[name]}" if suffixes[name] else name)
        suffixes[name] += 1
    return names


def _pack_rows(
    rows: list[tuple[int, list[Cell]]],
) -> tuple[pa.Array, pa.Array, pa.StructArray]:
    offsets = accumulate((len(cells) for _, cells in rows), initial=0)
    flat_cells = [cell for _, cells in rows for cell in cells]
    return (
        pa.array([row_no for row_no, _ in rows]),
        pa.array(offsets, pa.int32()),
        pa.array(flat_cells, _CELL_TYPE),
    )


def _decode_sheet_rows(stream: BinaryIO, header_row: int) -> Iterator[pa.RecordBatch]:
    """Yield a workbook's rows, buffered as compact Arrow arrays until the whole sheet parses successfully."""
    header_cells, num_columns = [], 0

    def iter_data_rows() -> Iterator[tuple[int, list[Cell]]]:
        nonlocal header_cells, num_columns
        next_row_no = header_row + 1
        for row_no, cells in FirstSheet(stream).rows():
            num_columns = max(num_columns, cells[-1][0] + 1)
            if row_no == header_row:
                header_cells = cells
            elif row_no > header_row:
                yield from (
                    (blank_row_no, []) for blank_row_no in range(next_row_no, row_no)
                )
                yield row_no, cells
                next_row_no = row_no + 1

    with expecting_damage():
        data_batches = [
            _pack_rows(rows) for rows in batched(iter_data_rows(), _ROWS_PER_BATCH)
        ]
    names = pa.array(_normalise_headers(header_cells, num_columns), pa.string())
    header_batch = _pack_rows(
        [(header_row, [(column_no, None, None) for column_no in range(num_columns)])]
    )
    for batch in (header_batch, *data_batches):
        row_numbers, offsets, flat_cells = batch
        named_cells = pa.StructArray.from_arrays(
            [*flat_cells.flatten(), names.take(flat_cells.field(0))],
            type=_NAMED_CELL_TYPE,
        )
        cells = pa.ListArray.from_arrays(offsets, named_cells)
        is_header, null_errors = pa.repeat(batch is header_batch, len(cells)), pa.nulls(
            len(cells), pa.string()
        )
        yield pa.record_batch(
            [row_numbers, is_header, cells, null_errors], schema=_SHEET_ROW_SCHEMA
        )


def read_workbooks(files: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Decode the first sheet of each file into `sheet_row`, `is_header`, `cells` and `error`.

    A readable workbook yields its header row, whose cells only name the columns, and then every row
    up to the last non-empty one, including blank rows. Cells contain `column_no`, `header`, `kind`
    and their text as `cell`. Formulas yield their cached result; error cells and missing-value
    markers are dropped. An unreadable workbook yields a single row with its `error`.
    """
    markers = ", ".join(map(text_literal, MISSING_MARKERS))
    cell_filter = f"c.kind IS NULL OR (c.kind != 'error' AND c.cell NOT IN ({markers}))"
    decoded = decode_files(
        files, partial(_decode_sheet_rows, header_row=header_row), _SHEET_ROW_SCHEMA
    )
    return decoded.withColumn("cells", expr(f"filter(cells, c -> {cell_filter})"))


def find_unreadable_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return the `nome` and `error` of each file that could not be decoded."""
    return sheet_rows.filter("error IS NOT NULL").select("nome", "error")


def profile_headers(sheet_rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Run `profile_cell_types` on ranked workbooks, adding each header's `files_with` count and `first_seen` position."""
    return profile_cell_types(
        sheet_rows.selectExpr(
            "file_no", "nome", "sheet_row", "is_header", "inline(cells)"
        ),
        expr("count_if(is_header) AS files_with"),
        expr(
            "min(struct(file_no, column_no, nome)) FILTER (WHERE is_header) AS first_seen"
        ),
        *aggregates,
    )
