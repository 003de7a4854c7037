"""Workbook families: files that share a name pattern and load into the same table."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, struct

from tablerefinery.errors import InputError
from tablerefinery.functions.names import normalize_column_names
from tablerefinery.operators.cell_types import cast_cell, align_cells
from tablerefinery.plans.specs import (
    MUNICIPAL,
    METADATA_COLUMNS,
    SHEET_ORDER,
    SOCIO,
    STATE,
    TableSpec,
)
from tablerefinery.sinks.reports import fail_on_faulty_files
from tablerefinery.sinks.staging import Stage
from tablerefinery.sources.bronze import Bronze
from tablerefinery.sources.workbooks import (
    HEADER_ROW,
    profile_headers,
    read_workbooks,
    find_unreadable_workbooks,
)

# Groups of compatible cell types. A column that spans more than one group is stored as text.
_KIND_GROUPS = ("'int', 'float'", "'text'", "'bool'", "'datetime'")


@dataclass(frozen=True)
class WorkbookFamily:
    """The listed workbooks whose names match `pattern`. `layout` refers to columns by their exact headers.

    A build fails if there are more than `max_columns` distinct headers, because a wrong header row
    would otherwise turn data values into an unbounded number of columns.
    """

    pattern: str
    layout: TableSpec
    header_row: int = HEADER_ROW
    max_columns: int = 16_384

    @property
    def declared_headers(self) -> list[str]:
        """The headers declared in the layout."""
        return list(
            dict.fromkeys(
                (*self.layout.columns, *self.layout.key, *self.layout.partition_by)
            )
        )

    @property
    def required_headers(self) -> list[str]:
        """The headers required to build the table. Non-key measures are optional."""
        optional = set(self.layout.measures) - set(self.layout.key)
        return [header for header in self.declared_headers if header not in optional]

    @property
    def spec(self) -> TableSpec:
        """The layout with normalized column names."""
        return self.layout.renamed(self.column_names(()).get)

    def column_names(self, headers: Iterable[str]) -> dict[str, str]:
        """Map each header to its normalized column name. Declared headers take precedence on collisions."""
        return normalize_column_names(
            [*self.declared_headers, *headers], METADATA_COLUMNS
        )


MUNICIPAL_WORKBOOKS = WorkbookFamily(
    "resultados_municipios_*.xlsx", MUNICIPAL.renamed(str.upper)
)
STATE_WORKBOOKS = WorkbookFamily("resultados_ufs_*.xlsx", STATE.renamed(str.upper))
SOCIO_WORKBOOKS = WorkbookFamily(
    "nivel_socio_*",
    replace(SOCIO, table="silver.nivel_socio_localizacao").renamed(str.upper),
)


class UnionColumn(NamedTuple):
    """A header, its stored type and, for a mixed-type column, the location of the first type mismatch."""

    header: str
    stored_type: str
    turned_to_text: bool
    odd_file: str | None = None
    odd_row: int | None = None


class WorkbookUnion(NamedTuple):
    """The unioned rows of a set of workbooks and the columns found in them."""

    rows: DataFrame
    columns: list[UnionColumn]


def require_inputs(bronze: Bronze, family: WorkbookFamily) -> None:
    """Raise an error naming the missing files if any of the family's listed workbooks have not landed."""
    fail_on_faulty_files(bronze.missing(family.pattern))


def read_family(bronze: Bronze, family: WorkbookFamily) -> DataFrame:
    """Read the sheet rows of the listed workbooks that have landed, with the manifest position as `file_no`.

    The position is joined after parsing to keep binary file content out of the join.
    """
    listed_df = bronze.listed(family.pattern)
    files_df = bronze.files_among(listed_df, family.pattern).drop("modified_at")
    return read_workbooks(files_df, family.header_row).join(listed_df, "nome")


def extract_declared_columns(sheet_df: DataFrame, family: WorkbookFamily) -> DataFrame:
    """Move the string values of the layout's typed columns from `cells` into the `declared` struct.

    Once staged, this allows column pruning: key checks read only the key, and type profiling only the other cells.
    """
    headers = family.layout.columns
    fields = (
        get("texts", index).alias(name)
        for index, name in enumerate(family.spec.columns)
    )
    remaining_cells = F.filter(
        "cells", lambda cell: col("is_header") | ~cell.header.isin(*headers)
    )
    aligned_df = sheet_df.withColumn("texts", align_cells("cells", headers))
    return aligned_df.withColumns(
        {"declared": struct("sheet_row", *fields), "cells": remaining_cells}
    ).drop("texts")


def stage_family(bronze: Bronze, family: WorkbookFamily, stage: Stage) -> DataFrame:
    """Parse the workbooks once and stage the `extract_declared_columns` output. Fail on missing or unreadable files."""
    require_inputs(bronze, family)
    sheet_df = stage(extract_declared_columns(read_family(bronze, family), family))
    fail_on_faulty_files(find_unreadable_workbooks(sheet_df))
    return sheet_df


def _resolve_union_columns(
    sheet_df: DataFrame, family: WorkbookFamily
) -> list[UnionColumn]:
    first_cell_exprs = (
        f"min(struct(file_no, nome, sheet_row)) FILTER (WHERE kind IN ({kinds}))"
        for kinds in _KIND_GROUPS
    )
    first_mismatch = F.expr(
        f"get(sort_array(array_compact(array({', '.join(first_cell_exprs)}))), 1) AS odd"
    )
    profile = (
        profile_headers(sheet_df, first_mismatch)
        .orderBy("first_seen")
        .limit(family.max_columns + 1)
        .collect()
    )
    if len(profile) > family.max_columns:
        raise InputError(
            f"{family.pattern} has over {family.max_columns} distinct headers; is the header row right?"
        )
    return [
        UnionColumn(
            column.header,
            family.layout.types.get(column.header, column.stored_type),
            column.is_mixed,
            *((column.odd.nome, column.odd.sheet_row) if column.is_mixed else ()),
        )
        for column in profile
    ]


def union_family(sheet_df: DataFrame, family: WorkbookFamily) -> WorkbookUnion:
    """Union the staged output of `extract_declared_columns`, with columns in order of first appearance.

    The layout's typed columns are returned as strings for the spec to cast. The types of all other
    columns are inferred from their cells. A column is null wherever a row or a whole file lacks its
    header. Only the headers are collected to the driver, since they define the schema.
    """
    resolved_columns = _resolve_union_columns(sheet_df, family)
    names = family.column_names(column.header for column in resolved_columns)
    undeclared = [
        column
        for column in resolved_columns
        if column.header not in family.layout.columns
    ]
    exprs = dict.fromkeys(
        [*(column.header for column in resolved_columns), *names],
        lit(None).cast("string"),
    )
    exprs |= {
        header: col("declared")[names[header]] for header in family.layout.columns
    }
    for index, column in enumerate(undeclared):
        exprs[column.header] = cast_cell(f"get(texts, {index})", column.stored_type)
        if column.turned_to_text and family.layout.null_text is not None:
            exprs[column.header] = coalesce(
                exprs[column.header], lit(family.layout.null_text)
            )
    aligned_df = sheet_df.filter("NOT is_header").withColumn(
        "texts", align_cells("cells", [c.header for c in undeclared])
    )
    columns = (expr.alias(names[header]) for header, expr in exprs.items())
    return WorkbookUnion(
        aligned_df.select(*columns, col("nome").alias("_source_file"), *SHEET_ORDER),
        resolved_columns,
    )


def require_headers(unioned: WorkbookUnion, family: WorkbookFamily) -> None:
    """Raise `InputError` if a required header is missing from every workbook."""
    found_headers = {column.header for column in unioned.columns}
    if missing_headers := [
        header for header in family.required_headers if header not in found_headers
    ]:
        raise InputError(
            f"No workbook of {family.pattern} has the column(s) {', '.join(missing_headers)}"
        )
