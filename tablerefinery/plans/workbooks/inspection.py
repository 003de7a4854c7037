"""Inspect landed workbooks without building a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    when,
)

from tablerefinery.functions.names import has_suffix, matches_pattern
from tablerefinery.functions.numbers import is_invalid_integer
from tablerefinery.operators.ordered import cumulative_sum
from tablerefinery.plans.workbooks.families import (
    MUNICIPAL_WORKBOOKS,
    WorkbookFamily,
    read_family,
)
from tablerefinery.session import checkpoint
from tablerefinery.sinks.reports import report_faulty_files
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.workbooks import (
    profile_headers,
    read_workbooks,
    find_unreadable_workbooks,
)

UNREADABLE_WORKBOOKS = "monitoring.unreadable_workbooks"


def workbook_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse every landed workbook into one row per non-empty cell and report unreadable workbooks."""
    workbooks_df = BronzeTables(spark, data_dir).files.filter(
        has_suffix("nome", ".xlsx")
    )
    sheet_df = checkpoint(read_workbooks(workbooks_df.drop("modified_at")))
    warehouse = warehouse or Warehouse.scratch(spark)
    report_faulty_files(
        find_unreadable_workbooks(sheet_df), warehouse, UNREADABLE_WORKBOOKS
    )
    cells_df = sheet_df.filter("NOT is_header").selectExpr(
        "nome", "sheet_row", "inline(cells)"
    )
    return cells_df.selectExpr(
        "nome AS _source_file",
        "sheet_row",
        "column_no",
        "header",
        "kind",
        "CASE WHEN kind IN ('int', 'float') THEN double(cell) END AS number_value",
        "CASE WHEN kind NOT IN ('int', 'float') THEN cell END AS text_value",
    )


def workbook_union_schema(
    spark: SparkSession, data_dir: str, family: WorkbookFamily = MUNICIPAL_WORKBOOKS
) -> DataFrame:
    """Return the merged schema of the listed workbooks and the schema drift between files.

    Missing and unreadable workbooks are excluded from all counts.
    """
    sheet_df = checkpoint(read_family(BronzeTables(spark, data_dir), family))
    profile_df = profile_headers(sheet_df).withColumn(
        "inputs", lit(sheet_df.filter("is_header").count())
    )
    header, layout = col("header"), family.layout
    stored_type = (
        when(header.isin(*layout.integers), "bigint")
        .when(header.isin(*layout.texts), "string")
        .when(header.isin(*layout.measures), "double")
        .otherwise(col("stored_type"))
    )
    return cumulative_sum(
        profile_df.withColumn("stored_type", stored_type), ["inputs"], ["first_seen"]
    ).selectExpr(
        "header",
        "int(running) AS column_order",
        "first_seen.nome AS first_file",
        "files_with",
        "inputs - files_with AS files_without",
        "cells AS filled_cells",
        "stored_type",
    )


def run_preflight_checks(
    bronze: Bronze, family: WorkbookFamily = MUNICIPAL_WORKBOOKS
) -> DataFrame:
    """Return a pre-build validation result for each landed workbook in a family, including unlisted ones."""
    workbooks_df = bronze.files.filter(matches_pattern("nome", family.pattern)).drop(
        "modified_at"
    )
    cells_df = (
        read_workbooks(workbooks_df, family.header_row)
        .selectExpr(
            "nome", "is_header", "error", "posexplode_outer(cells) AS (position, entry)"
        )
        .selectExpr(
            "nome", "is_header", "error", "position", "entry.header", "entry.cell"
        )
    )
    header = col("header")
    required = family.required_headers
    checks_df = cells_df.groupBy("nome").agg(
        expr("count(error) = 0 AS readable"),
        expr("count_if(NOT is_header AND position = 0) AS filled_rows"),
        array_except(
            lit(required), collect_set(when(header.isin(required), header))
        ).alias("absent"),
        count_if(
            header.isin(*family.layout.integers) & is_invalid_integer("cell")
        ).alias("bad_integers"),
    )
    verdict_expr = """CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN size(absent) > 0 THEN 'missing_headers'
        WHEN bad_integers > 0 THEN 'bad_integers'
        WHEN filled_rows = 0 THEN 'empty'
        ELSE 'ok' END"""
    return checks_df.join(bronze.listed(family.pattern), "nome", "left").selectExpr(
        "nome",
        "file_no IS NOT NULL AS listed",
        "if(readable, filled_rows, NULL) AS filled_rows",
        "if(readable, array_join(absent, ','), NULL) AS missing_headers",
        "if(readable, bad_integers, NULL) AS bad_integers",
        f"{verdict_expr} AS verdict",
    )


def workbook_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed municipal workbook to identify files that would break a build."""
    return run_preflight_checks(BronzeTables(spark, data_dir))
