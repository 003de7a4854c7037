"""Standalone jobs for the early steps of the workbook build, used to inspect intermediate output."""

from pyspark.sql import DataFrame, SparkSession

from tablerefinery.operators.summary import preview
from tablerefinery.plans.specs import SHEET_ORDER
from tablerefinery.plans.workbooks.families import (
    MUNICIPAL_WORKBOOKS,
    read_family,
    require_headers,
    require_inputs,
    stage_family,
    union_family,
)
from tablerefinery.session import checkpoint
from tablerefinery.sinks.reports import fail_on_faulty_files
from tablerefinery.sources.bronze import BronzeTables
from tablerefinery.sources.workbooks import profile_headers, find_unreadable_workbooks


def _load_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = BronzeTables(spark, data_dir)
    require_inputs(bronze, MUNICIPAL_WORKBOOKS)
    sheet_df = checkpoint(read_family(bronze, MUNICIPAL_WORKBOOKS))
    fail_on_faulty_files(find_unreadable_workbooks(sheet_df))
    return sheet_df


def checked_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipal workbooks with their manifest position, or raise an error naming any missing files."""
    bronze = BronzeTables(spark, data_dir)
    require_inputs(bronze, MUNICIPAL_WORKBOOKS)
    return bronze.listed(MUNICIPAL_WORKBOOKS.pattern)


def trimmed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, unique header of each column in each listed workbook."""
    headers_df = (
        _load_sheet_rows(spark, data_dir)
        .filter("is_header")
        .selectExpr("nome", "inline(cells)")
    )
    return headers_df.selectExpr("nome AS _source_file", "column_no", "header")


def header_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell types in each column of the listed workbooks, flagging mixed-type columns."""
    profile_df = profile_headers(_load_sheet_rows(spark, data_dir))
    return profile_df.selectExpr(
        "header", "cells", "array_join(kinds, ',') AS kinds", "is_mixed"
    )


def united_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the listed workbooks before cleaning, with mixed-type columns as text."""
    sheet_df = stage_family(
        BronzeTables(spark, data_dir), MUNICIPAL_WORKBOOKS, checkpoint
    )
    unioned = union_family(sheet_df, MUNICIPAL_WORKBOOKS)
    require_headers(unioned, MUNICIPAL_WORKBOOKS)
    return unioned.rows


def build_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows that a build of the listed workbooks would publish, without writing the table."""
    spec = MUNICIPAL_WORKBOOKS.spec
    return preview(
        spec.first_rows(spec.typed(united_workbooks(spark, data_dir))), SHEET_ORDER
    )
