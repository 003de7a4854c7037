"""Build a typed, deduplicated silver table and its quality results from the listed workbooks."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablerefinery.operators.quality import evaluate_rules
from tablerefinery.operators.summary import group_count, sort_by_key, with_totals
from tablerefinery.plans.publish import Mode, SilverBuild, publish_silver
from tablerefinery.plans.silver.maintenance import DELIVERY_CUTOFF
from tablerefinery.plans.specs import MUNICIPAL
from tablerefinery.plans.workbooks.build_log import (
    read_build_log,
    record_build,
    record_skipped_build,
)
from tablerefinery.plans.workbooks.families import (
    MUNICIPAL_WORKBOOKS,
    SOCIO_WORKBOOKS,
    STATE_WORKBOOKS,
    WorkbookFamily,
    read_family,
    require_headers,
    require_inputs,
    extract_declared_columns,
    stage_family,
    union_family,
)
from tablerefinery.session import checkpoint
from tablerefinery.sinks.reports import report_faulty_files
from tablerefinery.sinks.staging import staging
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.tables import create_local_df
from tablerefinery.sources.workbooks import find_unreadable_workbooks

log = logging.getLogger(__name__)

# Quality rule that fails when a build skips any listed workbook.
FILE_COMPLETENESS_RULE = "completude_arquivos"


def _report_skipped(
    bronze: Bronze, family: WorkbookFamily, sheet_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Record the names of missing and unreadable workbooks and return the FILE_COMPLETENESS_RULE result."""
    faulty_df = bronze.missing(family.pattern).unionByName(
        find_unreadable_workbooks(sheet_df)
    )
    skipped_df = report_faulty_files(
        faulty_df, warehouse, f"monitoring.skipped_{family.layout.table.split('.')[-1]}"
    )
    counts = [(bronze.listed(family.pattern).count(), skipped_df.count())]
    counts_df = create_local_df(
        warehouse.spark, counts, "listed bigint, skipped bigint"
    )
    return evaluate_rules(counts_df, {FILE_COMPLETENESS_RULE: ("listed", "skipped")})


def build_silver(
    bronze: Bronze,
    warehouse: Warehouse,
    family: WorkbookFamily = MUNICIPAL_WORKBOOKS,
    mode: Mode = Mode.CATALOG,
    skip_faulty: bool = False,
    run_at: datetime | None = None,
    with_preview: bool = False,
) -> SilverBuild:
    """Parse and union a family of workbooks, publish the result with `publish_silver`, and log the build.

    Fails before any write if a required column is absent from all workbooks, or if a workbook is
    missing or unreadable. With `skip_faulty`, missing and unreadable workbooks are instead skipped,
    reported, and counted as failures in the quality results.
    """
    with staging(warehouse.spark) as stage:
        if skip_faulty:
            sheet_df = stage(
                extract_declared_columns(read_family(bronze, family), family)
            )
        else:
            sheet_df = stage_family(bronze, family, stage)
        unioned = union_family(sheet_df, family)
        require_headers(unioned, family)
        file_check_df = (
            _report_skipped(bronze, family, sheet_df, warehouse)
            if skip_faulty
            else None
        )
        build = publish_silver(
            unioned.rows,
            family.spec,
            warehouse,
            mode,
            run_at=run_at,
            further_rules=file_check_df,
            with_preview=with_preview,
        )
    record_build(warehouse, family.spec.table, unioned.columns, build)
    return build


def log_year_summary(df: DataFrame) -> None:
    """Log the row count per non-null year, then the total row count and the number of years."""
    total_rows = year_count = 0
    for year, row_count in sort_by_key(
        group_count(df, "ano", keep_null=True), "ano"
    ).toLocalIterator():
        total_rows = total_rows + row_count
        year_count = year_count + (year is not None)
        if year is not None:
            log.info("%d: %d rows", year, row_count)
    log.info("%d rows, %d years loaded", total_rows, year_count)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the municipal silver table in the catalog and return it with all workbook columns."""
    return build_silver(
        BronzeTables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    ).table


def silver_catalog_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the municipal silver table in the catalog and return its declared, lineage and audit columns."""
    silver_df = bronze_to_silver(spark, data_dir, warehouse)
    return silver_df.select(
        *MUNICIPAL.columns, "_source_file", "ingested_at", "source", "version"
    )


def silver_snapshot_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the municipal silver table as Parquet snapshots and return the quality snapshot."""
    build = build_silver(
        BronzeTables(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        mode=Mode.FILE,
    )
    log_year_summary(build.table)
    return build.quality


def silver_notebook_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the municipal silver table with a 20-row preview and return its row counts per year.

    Unlike `silver_year_summary`, this counts null as a distinct year.
    """
    build = build_silver(
        BronzeTables(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        with_preview=True,
    )
    counts_df = checkpoint(group_count(build.table, "ano", keep_null=True))
    return sort_by_key(
        with_totals(counts_df, total_rows="sum(count)", years_loaded="count(*)"), "ano"
    )


def silver_build_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Build silver and return the build log, showing schema changes from workbooks landed since `cutoff`.

    If the log is empty, a baseline is first built from the workbooks landed before the cutoff.
    """
    bronze = BronzeTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    require_inputs(bronze, MUNICIPAL_WORKBOOKS)
    baseline = bronze.limited_to(bronze.files.filter(col("modified_at") < cutoff))
    baseline.manifest = bronze.manifest.join(
        baseline.files.select("nome"), "nome", "left_semi"
    )
    if read_build_log(warehouse, MUNICIPAL.table).isEmpty():
        if baseline.listed(MUNICIPAL_WORKBOOKS.pattern).isEmpty():
            record_skipped_build(warehouse, MUNICIPAL.table)
        else:
            build_silver(baseline, warehouse)
    build_silver(bronze, warehouse)
    return read_build_log(warehouse, MUNICIPAL.table)


def workbook_family_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    family: WorkbookFamily = STATE_WORKBOOKS,
    skip_faulty: bool = False,
) -> DataFrame:
    """Run the full silver build for a workbook family, defaulting to the state results.

    Returns the full table. Fails if a listed workbook is missing or unreadable, unless `skip_faulty` is set.
    """
    bronze = BronzeTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return build_silver(bronze, warehouse, family, skip_faulty=skip_faulty).table


def socio_workbook_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the socio-economic workbooks into one row per municipality, network and location.

    These workbooks arrive over several months, so the job skips missing ones and logs a failed quality rule.
    """
    return workbook_family_build(
        spark, data_dir, warehouse, SOCIO_WORKBOOKS, skip_faulty=True
    )
