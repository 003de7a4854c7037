"""Audit reports on the bronze directory that do not require parsing any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablerefinery.functions.names import matches_pattern
from tablerefinery.operators.joins import salted_join
from tablerefinery.plans.workbooks.families import MUNICIPAL_WORKBOOKS
from tablerefinery.session import checkpoint
from tablerefinery.sinks.members import MemberStore
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.files import with_content


def _find_pending_archives(bronze: Bronze, warehouse: Warehouse | None) -> DataFrame:
    """Return archives that have not been extracted to a sibling directory or to the warehouse."""
    if warehouse is None:
        return bronze.pending_archives()
    extracted_archives = (
        MemberStore(warehouse)
        .ledger()
        .filter("outcome != 'unreadable'")
        .select("archive")
    )
    return bronze.pending_archives().join(
        extracted_archives, expr("nome = archive"), "left_anti"
    )


def audit_bronze(bronze: Bronze, warehouse: Warehouse | None = None) -> DataFrame:
    """Return one row per file name in the manifest or bronze, with its status for the landing and silver jobs."""
    manifest_files = bronze.manifest.groupBy("nome").agg(
        expr("count(*) AS entries"), expr("min_by(url, entry_no) AS url")
    )
    landed_files = bronze.files.selectExpr("nome", "size_bytes", "true AS landed")
    pending_df = _find_pending_archives(bronze, warehouse).selectExpr(
        "nome", "true AS pending"
    )
    return (
        manifest_files.join(
            landed_files.join(pending_df, "nome", "left"), "nome", "full"
        )
        .withColumn(
            "feeds_silver", matches_pattern("nome", MUNICIPAL_WORKBOOKS.pattern)
        )
        .selectExpr(
            "nome",
            "CASE WHEN landed IS NULL THEN 'missing' WHEN entries IS NULL THEN 'unlisted' "
            "ELSE 'landed' END AS status",
            "coalesce(entries, 0) AS entries",
            "url",
            "size_bytes",
            "entries IS NOT NULL AND feeds_silver AS silver_input",
            "pending IS NOT NULL AS pending_archive",
        )
    )


def landing_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the manifest with the bronze listing to find missing files, unlisted files and pending archives."""
    return audit_bronze(BronzeTables(spark, data_dir), warehouse)


def pending_archives(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List landed archives that have not yet been extracted to a sibling directory or to the warehouse."""
    return _find_pending_archives(BronzeTables(spark, data_dir), warehouse)


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty files that landed more than once under different names.

    The earliest file in each duplicate group is its `original`. Contents are reduced to a length
    and SHA-256 hash during the scan, so file bytes are never shuffled.
    """
    fingerprint_cols = ["content_bytes", "sha256"]
    files = checkpoint(
        with_content(BronzeTables(spark, data_dir).files)
        .selectExpr(
            "nome",
            "modified_at",
            "bigint(length(content)) AS content_bytes",
            "sha2(content, 256) AS sha256",
        )
        .filter("content_bytes > 0")
    )
    duplicate_groups = (
        files.groupBy(*fingerprint_cols)
        .agg(
            expr("min(struct(modified_at, nome)).nome AS original"),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    return salted_join(files, duplicate_groups, fingerprint_cols).select(
        "nome", "original", "copies", "content_bytes"
    )
