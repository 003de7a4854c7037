"""Persistent log of the row counts and schema changes of each workbook build."""

import logging

from pyspark.sql import DataFrame

from tablerefinery.plans.publish import SilverBuild
from tablerefinery.plans.workbooks.families import UnionColumn
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.tables import create_local_df

log = logging.getLogger(__name__)

_LOG_ENTRY_SCHEMA = """header string, stored_type string, previous_type string, turned_to_text boolean, odd_file string,
    odd_row bigint, rows_read bigint, rows_written bigint"""


def _entries(warehouse: Warehouse, table_name: str) -> BatchTable:
    return BatchTable(
        warehouse.location("monitoring.build_log") / table_name, _LOG_ENTRY_SCHEMA
    )


def record_build(
    warehouse: Warehouse,
    table_name: str,
    columns: list[UnionColumn],
    build: SilverBuild,
) -> None:
    """Append one row per header to a table's build log, and log columns that fell back to text or changed type."""
    log_table = _entries(warehouse, table_name)
    batch_no = log_table.next_batch_no()
    previous_types = dict(
        log_table.batch(batch_no - 1).select("header", "stored_type").collect()
    )
    log.info(
        "%s: %d rows read, %d written", table_name, build.rows_read, build.rows_written
    )
    for header, stored_type, is_mixed, mismatch_file, mismatch_row in columns:
        if is_mixed:
            log.info(
                "%s mixes kinds of cells, first in row %d of %s, and is stored as text",
                header,
                mismatch_row,
                mismatch_file,
            )
        if previous_types.get(header, stored_type) != stored_type:
            log.warning(
                "%s was stored as %s and is now stored as %s",
                header,
                previous_types[header],
                stored_type,
            )
    rows = [
        (
            header,
            stored_type,
            previous_types.get(header),
            *mismatch_fields,
            build.rows_read,
            build.rows_written,
        )
        for header, stored_type, *mismatch_fields in columns
    ]
    log_table.write(batch_no, create_local_df(warehouse.spark, rows, _LOG_ENTRY_SCHEMA))


def record_skipped_build(warehouse: Warehouse, table_name: str) -> None:
    """Write an empty batch for a build with no input, so that later build numbers stay stable."""
    log_table = _entries(warehouse, table_name)
    log_table.write(
        log_table.next_batch_no(),
        create_local_df(warehouse.spark, [], _LOG_ENTRY_SCHEMA),
    )


def read_build_log(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the log entries for all builds of a table, with `build_no` starting at 1."""
    return (
        _entries(warehouse, table_name)
        .read()
        .selectExpr("int(batch_no + 1) AS build_no", "* EXCEPT (batch_no)")
    )
