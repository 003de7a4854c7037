"""Idempotently extract landed archives into the member store and repair earlier extractions."""

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablerefinery.functions.names import is_archive, text_literal
from tablerefinery.operators.dedup import keep_last
from tablerefinery.operators.joins import (
    MAX_LISTED_VALUES,
    choose_join_strategy,
    null_safe_join,
)
from tablerefinery.session import Setting, checkpoint
from tablerefinery.sinks.members import LEDGER_TABLE, MemberStore
from tablerefinery.sinks.reports import warn_of_faulty_files
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.archives import expand_archives
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.files import split_corrupt_files

# Archives are written in groups of about this many bytes per core, so an interrupted run loses at most one group.
GROUP_BYTES_PER_CORE = Setting("spark.tablerefinery.archiveGroupBytesPerCore", 1024**3)

_MEMBER_KEY = ("archive", "member_path")


def iter_archive_groups(bronze: Bronze, archives: DataFrame) -> Iterator[DataFrame]:
    """Yield the bronze files for `archives` (columns `nome` and `size_bytes`) in groups of bounded size.

    Each group is a file name filter pushed down to the scan, so archive contents never pass through a join.
    """
    spark = archives.sparkSession
    max_group_bytes = (
        GROUP_BYTES_PER_CORE.read(spark) * spark.sparkContext.defaultParallelism
    )
    remaining_df = archives = archives.select("nome", "size_bytes")
    while page := remaining_df.orderBy("nome").limit(MAX_LISTED_VALUES).collect():
        group = page[
            : max(
                1,
                sum(
                    total <= max_group_bytes
                    for total in accumulate(size for _, size in page)
                ),
            )
        ]
        yield bronze.files.filter(
            f"nome IN ({', '.join(text_literal(name) for name, _ in group)})"
        )
        if len(group) == len(page) < MAX_LISTED_VALUES:
            return
        remaining_df = archives.filter(col("nome") > group[-1].nome)


def extract_archives(bronze: Bronze, candidates: DataFrame, store: MemberStore) -> int:
    """Extract candidate archives not processed by an earlier run, and return this run's first batch number."""
    first_batch_no = store.next_batch_no()
    for group in iter_archive_groups(bronze, store.not_yet_opened(candidates)):
        store.add(expand_archives(group))
    unreadable_archives = store.ledger().filter(
        f"batch_no >= {first_batch_no} AND outcome = 'unreadable'"
    )
    warn_of_faulty_files(
        unreadable_archives.selectExpr("archive AS nome", "error"), LEDGER_TABLE
    )
    return first_batch_no


def land_sources(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Extract the manifest's pending archives and return an outcome for each file name in the manifest."""
    store = MemberStore(warehouse)
    manifest_files = bronze.manifest.select("nome").distinct()
    pending_df = bronze.pending_archives().join(manifest_files, "nome", "left_semi")
    first_batch_no = extract_archives(bronze, pending_df, store)

    latest_entries = keep_last(
        store.ledger().withColumnRenamed("archive", "nome"), ["nome"], ["batch_no"]
    )
    landed_files = bronze.files.select("nome", is_archive("nome").alias("is_archive"))
    outcome_sql = f"""CASE
        WHEN is_archive IS NULL THEN 'missing'
        WHEN NOT is_archive THEN 'present'
        WHEN outcome = 'unreadable' OR batch_no >= {first_batch_no} THEN outcome
        ELSE 'already_extracted' END"""
    return (
        manifest_files.join(landed_files, "nome", "left")
        .join(latest_entries.join(pending_df, "nome", "left_semi"), "nome", "left")
        .selectExpr(
            "nome",
            f"{outcome_sql} AS outcome",
            f"if(batch_no >= {first_batch_no}, files_written, 0) AS files_written",
            f"if(batch_no >= {first_batch_no}, bytes_written, 0) AS bytes_written",
        )
    )


def compare_extractions(bronze: Bronze, store: MemberStore) -> DataFrame:
    """Reconcile readable archives with their extraction directories, returning one finding per expected or actual file.

    Files in the member store count as part of the directory and override extracted files at the same path.
    """
    extracted_files = bronze.extracted.selectExpr(
        "folder", "member_path", "size_bytes", "-1 AS batch_no"
    )
    file_versions = extracted_files.unionByName(
        store.listing().select(*extracted_files.columns)
    )
    archive_folders = bronze.landed_archives().select("nome", "folder")
    latest_files = keep_last(
        file_versions, ["folder", "member_path"], ["batch_no"]
    ).join(archive_folders, "folder")

    member_listing = expand_archives(
        bronze.files_among(latest_files).filter(is_archive("nome")), keep_content=False
    )
    candidate_members = member_listing.join(
        latest_files.selectExpr("nome AS archive").distinct(), "archive", "left_semi"
    )
    readable_members, _ = split_corrupt_files(
        checkpoint(
            candidate_members.select(*_MEMBER_KEY, "refused", "size_bytes", "error")
        ),
        "archive",
    )
    expected_members = readable_members.filter("NOT refused").selectExpr(
        *_MEMBER_KEY, "size_bytes AS expected_bytes"
    )
    actual_members = (
        latest_files.filter("member_path IS NOT NULL")
        .selectExpr(
            "nome AS archive",
            "member_path",
            "size_bytes AS found_bytes",
            "true AS is_there",
        )
        .join(
            readable_members.filter("member_path IS NULL").select("archive"),
            "archive",
            "left_semi",
        )
    )
    finding_sql = """CASE
        WHEN is_there IS NULL THEN 'absent'
        WHEN expected_bytes IS NULL THEN 'leftover'
        WHEN expected_bytes = found_bytes THEN 'ok'
        ELSE 'size_differs' END"""
    joined_df = expected_members.join(actual_members, list(_MEMBER_KEY), "full")
    return joined_df.selectExpr(
        *_MEMBER_KEY, "expected_bytes", "found_bytes", f"{finding_sql} AS finding"
    )


def repair_extractions(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Re-extract members that are missing or differ in size, and return the pre-repair findings."""
    store = MemberStore(warehouse)
    findings = checkpoint(compare_extractions(bronze, store))
    members_to_repair = findings.filter("finding IN ('absent', 'size_differs')").select(
        *_MEMBER_KEY
    )
    join_fn = choose_join_strategy(members_to_repair, otherwise=null_safe_join)
    for group in iter_archive_groups(
        bronze,
        bronze.landed_archives().join(
            members_to_repair, expr("nome = archive"), "left_semi"
        ),
    ):
        store.add(
            join_fn(
                expand_archives(group), members_to_repair, _MEMBER_KEY, "left_semi"
            ),
            outcome="repaired",
        )
    return findings


def bronze_landing_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the landing status of each file in the manifest and extract each listed archive once.

    Outcomes are `missing`, `present` (not an archive), `already_extracted`, `unreadable` and
    `extracted`. Missing or unreadable files do not fail the run.
    """
    return land_sources(
        BronzeTables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def archive_expand(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract all pending archives, including those not in the manifest, and return this run's member metadata."""
    bronze = BronzeTables(spark, data_dir)
    store = MemberStore(warehouse or Warehouse.scratch(spark))
    first_batch_no = extract_archives(bronze, bronze.pending_archives(), store)
    members = store.members().filter(f"batch_no >= {first_batch_no}")
    return members.select(
        "archive", "member_path", "refused", "target_path", "size_bytes", "sha256"
    )


def extraction_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect and repair incomplete or stale extractions. Leftover files are not deleted."""
    return repair_extractions(
        BronzeTables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
