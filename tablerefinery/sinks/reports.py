"""Report input files that a job could not process."""

import logging

from pyspark.sql import DataFrame

from tablerefinery.errors import FaultyFilesError
from tablerefinery.operators.summary import PREVIEW_ROWS, preview
from tablerefinery.session import checkpoint
from tablerefinery.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def _summarise_faulty_files(faulty_files: DataFrame) -> str:
    """Return the file count with the `nome` and `error` of the first few files, or '' if there are none."""
    examples = [
        f"{row.nome} ({row.error})" for row in preview(faulty_files, ["nome"]).collect()
    ]
    count = faulty_files.count() if len(examples) == PREVIEW_ROWS else len(examples)
    suffix = [f"and {count - len(examples)} more"] if count > len(examples) else []
    return f"{count} file(s): {'; '.join(examples + suffix)}" if examples else ""


def fail_on_faulty_files(faulty_files: DataFrame) -> None:
    """Raise `FaultyFilesError` with the count and full list of faulty files, if there are any."""
    if summary := _summarise_faulty_files(faulty_files):
        raise FaultyFilesError(
            f"Cannot use {summary}", checkpoint(faulty_files.select("nome", "error"))
        )


def warn_of_faulty_files(faulty_files: DataFrame, report_table: str) -> None:
    """Log the number of faulty files, the first few, and the table that lists them all."""
    if summary := _summarise_faulty_files(faulty_files):
        log.warning("Skipped %s. All are listed in %s.", summary, report_table)


def report_faulty_files(
    faulty_files: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Overwrite and return the snapshot of faulty files and their errors, logging a warning if there are any."""
    report = warehouse.snapshot(table, faulty_files.select("nome", "error"))
    warn_of_faulty_files(report, table)
    return report
