"""Process workbooks and archives as they land, opening each file once."""

from pyspark.sql import DataFrame, SparkSession

from tablerefinery.functions.names import is_archive, matches_pattern
from tablerefinery.plans.landing.extraction import extract_archives
from tablerefinery.plans.specs import SHEET_ORDER
from tablerefinery.plans.workbooks.families import (
    MUNICIPAL_WORKBOOKS,
    read_family,
    extract_declared_columns,
)
from tablerefinery.session import checkpoint
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.keyed import KeyedTable, supersedes_stored
from tablerefinery.sinks.members import LEDGER_TABLE, MemberStore
from tablerefinery.sinks.reports import warn_of_faulty_files
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.workbooks import find_unreadable_workbooks
from tablerefinery.streaming.runner import Pace, watch_files

INGESTED_TABLE = "silver.indicador_municipio_ingested"
SKIPPED_WORKBOOKS = "monitoring.skipped_stream_workbooks"


def watch_workbooks(
    bronze: Bronze, warehouse: Warehouse, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the manifest's municipal workbooks and return the table, with undeclared cells in `extras`.

    Duplicate keys are resolved by manifest order, not arrival order, so the result matches a full
    rebuild from the same files. A workbook must be in the manifest before it lands. Unreadable
    workbooks are reported and skipped.
    """
    family = MUNICIPAL_WORKBOOKS
    spec = MUNICIPAL_WORKBOOKS.spec
    schema = f"""{spec.schema}, extras array<struct<header: string, kind: string, cell: string>>,
        _source_file string, file_no bigint, sheet_row bigint"""
    table = KeyedTable(
        warehouse.location(INGESTED_TABLE), schema, spec.key, spec.partition_by
    )
    skipped_table = BatchTable(
        warehouse.location(SKIPPED_WORKBOOKS), "nome string, error string"
    )

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        sheet_rows = checkpoint(
            extract_declared_columns(
                read_family(bronze.limited_to(files), family), family
            )
        )
        warn_of_faulty_files(
            skipped_table.write(batch_id, find_unreadable_workbooks(sheet_rows)),
            SKIPPED_WORKBOOKS,
        )
        extras_expr = "transform(cells, c -> struct(c.header AS header, c.kind AS kind, c.cell AS cell)) AS extras"
        rows = sheet_rows.filter("NOT is_header").selectExpr(
            "declared.*", extras_expr, "nome AS _source_file", "file_no"
        )
        table.merge(
            spec.first_rows(spec.typed(rows)),
            lambda paired: paired.filter(supersedes_stored(SHEET_ORDER, "<")),
        )

    watch_files(
        bronze,
        matches_pattern("nome", family.pattern),
        ingest_batch,
        warehouse,
        INGESTED_TABLE,
        pace,
    )
    return table.read().drop(*SHEET_ORDER)


def watch_archives(
    bronze: Bronze, warehouse: Warehouse, pace: Pace = Pace()
) -> DataFrame:
    """Extract pending archives into the member store and return the latest extraction result per archive.

    Archives already recorded in the ledger are skipped, so replaying a batch writes no duplicates.
    """
    store = MemberStore(warehouse)

    def extract_batch(files: DataFrame, _batch_id: int) -> None:
        bronze_batch = bronze.limited_to(files)
        extract_archives(bronze_batch, bronze_batch.pending_archives(), store)

    watch_files(
        bronze, is_archive("nome"), extract_batch, warehouse, LEDGER_TABLE, pace
    )
    return store.extractions().drop("error", "batch_no")


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the municipal silver table as workbooks land, avoiding a full rebuild."""
    return watch_workbooks(
        BronzeTables(spark, data_dir), warehouse or Warehouse.scratch(spark), pace
    ).drop("extras")


def stream_archive_expand(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Extract archives as they land and record each result in the ledger."""
    return watch_archives(
        BronzeTables(spark, data_dir), warehouse or Warehouse.scratch(spark), pace
    )
