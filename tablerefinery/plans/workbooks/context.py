"""Load all landed context workbooks, whether or not they are in the manifest. Unreadable files are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablerefinery.functions.names import has_suffix, is_archive, matches_pattern
from tablerefinery.operators.quality import filter_complete_keys
from tablerefinery.plans.silver.context import NETWORK_KEY
from tablerefinery.plans.specs import SCHOOL_INDEX, SHEET_ORDER, utc_now
from tablerefinery.plans.workbooks.families import (
    SOCIO_WORKBOOKS,
    WorkbookFamily,
    extract_declared_columns,
    union_family,
)
from tablerefinery.session import checkpoint
from tablerefinery.sinks.reports import report_faulty_files
from tablerefinery.sinks.staging import Stage, staging
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.archives import read_archive_files
from tablerefinery.sources.files import split_corrupt_files
from tablerefinery.sources.tables import read_table
from tablerefinery.sources.workbooks import read_workbooks, find_unreadable_workbooks

INDEX_WORKBOOKS = WorkbookFamily("indice_escolar_*", SCHOOL_INDEX.renamed(str.upper))
UNREADABLE_INDEX_FILES = "monitoring.unreadable_school_index_files"
UNREADABLE_SOCIO_FILES = "monitoring.unreadable_socio_files"

_MEMBER_KEY = ("archive", "member_path")


def _read_deduplicated_rows(
    files_df: DataFrame, family: WorkbookFamily, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the first typed row per key and the unreadable workbooks. `files_df` must have a `file_no` column."""
    sheet_df = stage(
        extract_declared_columns(read_workbooks(files_df, family.header_row), family)
    )
    typed_df = family.spec.typed(union_family(sheet_df, family).rows)
    return family.spec.first_rows(typed_df), find_unreadable_workbooks(sheet_df)


def load_school_index(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the school index table from the workbooks in the index archives and return it.

    Deduplicates by municipality and network, keeping all columns of the first row ordered by archive,
    member and sheet row. Rows without a code or network are dropped.
    """
    archives_df = files_df.filter(
        matches_pattern("nome", INDEX_WORKBOOKS.pattern) & is_archive("nome")
    )
    members_df, corrupt_df = split_corrupt_files(
        checkpoint(read_archive_files(archives_df, ".xlsx"))
    )
    workbooks_df = members_df.selectExpr(
        "struct(nome AS archive, member_path) AS file_no",
        "nome || '/' || member_path AS nome",
        "size_bytes",
        "content",
    )
    with staging(warehouse.spark) as stage:
        deduped_df, unreadable_df = _read_deduplicated_rows(
            workbooks_df, INDEX_WORKBOOKS, stage
        )
        report_faulty_files(
            corrupt_df.unionByName(unreadable_df), warehouse, UNREADABLE_INDEX_FILES
        )
        with_lineage_df = deduped_df.selectExpr(
            "* EXCEPT (_source_file, file_no, sheet_row)", "file_no.*", "sheet_row"
        )
        return warehouse.replace(
            SCHOOL_INDEX.table, filter_complete_keys(with_lineage_df, NETWORK_KEY)
        )


def load_socio_workbooks(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the table of socio-economic levels by location, deduplicating in file name order."""
    spec = SOCIO_WORKBOOKS.spec
    workbooks_df = files_df.filter(
        matches_pattern("nome", SOCIO_WORKBOOKS.pattern) & has_suffix("nome", ".xlsx")
    )
    with staging(warehouse.spark) as stage:
        deduped_df, unreadable_df = _read_deduplicated_rows(
            workbooks_df.withColumn("file_no", col("nome")), SOCIO_WORKBOOKS, stage
        )
        report_faulty_files(unreadable_df, warehouse, UNREADABLE_SOCIO_FILES)
        return warehouse.replace(
            spec.table, spec.stamped(deduped_df.drop(*SHEET_ORDER), utc_now())
        )


def school_index_archive_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the school index from its landed archives into one typed row per municipality and network."""
    index_df = load_school_index(
        read_table(spark, data_dir, "context_files"),
        warehouse or Warehouse.scratch(spark),
    )
    return index_df.select(*SCHOOL_INDEX.columns, *_MEMBER_KEY, "sheet_row")
