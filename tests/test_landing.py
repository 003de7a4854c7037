"""Tests for archive extraction: idempotency, safety and recovery from interrupted runs."""

from collections import defaultdict
from random import Random
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_STORED

import pytest

from tablerefinery.plans.landing import extraction
from tablerefinery.plans.silver.pupils import microdata_archive_load
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.loose_files import export_members
from tablerefinery.sinks.members import MemberStore
from tablerefinery.sources.archives import ARCHIVE_BYTES_PER_TASK, expand_archives
from tablerefinery.sources.bronze import BronzeFolder
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.faults import stopping_at
from tests.support.files import build_zip
from tests.support.tables import (
    create_dataframe,
    make_landed_file_rows,
    manifest,
    read_raw_rows,
    utc,
)


def read_stored_members(warehouse):
    files = defaultdict(bytes)
    for _, path, _, chunk in sorted(collect_tuples(MemberStore(warehouse).contents())):
        files[path] += chunk
    return files


def get_accepted_members(archives):
    return {
        f"{name[:-4]}/{path}": content
        for name, members in archives.items()
        for path, content in (members or {}).items()
        if not brute_force.is_refused(path)
    }


def compute_expected_landing(data_dir):
    """Return the expected outcome rows of an initial run and the archives it opens."""
    files = brute_force.read_landed_files(data_dir)
    pending = brute_force.read_archives(data_dir, extracted=False)
    rows, opened_archives = [], {}
    for name in brute_force.read_manifest_names(data_dir):
        if name in pending:
            outcome, written_count, _, size = brute_force.ledger_entry(
                opened_archives.setdefault(name, pending[name])
            )
            rows.append((name, outcome, written_count, size))
        elif name in files:
            rows.append(
                (
                    name,
                    "already_extracted" if name.lower().endswith(".zip") else "present",
                    0,
                    0,
                )
            )
        else:
            rows.append((name, "missing", 0, 0))
    return rows, opened_archives


def test_landing_stores_only_accepted_members_of_manifest_archives(
    spark, data_dir, warehouse
):
    outcomes, opened_archives = compute_expected_landing(data_dir)
    assert_same_rows(
        extraction.bronze_landing_run(spark, data_dir, warehouse), outcomes
    )
    assert read_stored_members(warehouse) == get_accepted_members(opened_archives)


def test_landing_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    outcomes, opened_archives = compute_expected_landing(awkward_dir)
    with stopping_at(BatchTable, "write", call_no=2):
        extraction.bronze_landing_run(spark, awkward_dir, warehouse)
    assert not read_stored_members(warehouse)

    assert_same_rows(
        extraction.bronze_landing_run(spark, awkward_dir, warehouse), outcomes
    )
    rerun_outcomes = [
        (name, {"extracted": "already_extracted"}.get(outcome, outcome), 0, 0)
        for name, outcome, *_ in outcomes
    ]
    assert_same_rows(
        extraction.bronze_landing_run(spark, awkward_dir, warehouse), rerun_outcomes
    )
    assert read_stored_members(warehouse) == get_accepted_members(opened_archives)


def test_archive_expand_reports_each_member_once_and_logs_unreadable_archives(
    spark, data_dir, warehouse, caplog
):
    pending = brute_force.read_archives(data_dir, extracted=False)
    assert_same_rows(
        extraction.archive_expand(spark, data_dir, warehouse),
        brute_force.member_rows(data_dir),
    )
    assert all(
        name in caplog.text for name, members in pending.items() if members is None
    )
    assert extraction.archive_expand(spark, data_dir, warehouse).isEmpty()
    assert read_stored_members(warehouse) == get_accepted_members(pending)


def test_unreadable_archive_is_retried_after_redelivery(spark, tables, warehouse):
    valid_zip = build_zip([("x", "abc")])
    for day, content, outcome in (
        (1, valid_zip[:20], ("unreadable", 0, 0)),
        (2, valid_zip, ("extracted", 1, 3)),
    ):
        data_dir = tables(
            source_manifest=manifest("a.zip"),
            bronze_files=make_landed_file_rows({"a.zip": content}, utc(2025, 1, day)),
        )
        assert collect_tuples(
            extraction.bronze_landing_run(spark, data_dir, warehouse)
        ) == [("a.zip", *outcome)]


def test_repair_replaces_stale_stored_member(spark, tables, warehouse):
    old_files, new_files = (
        make_landed_file_rows({"a.zip": build_zip([("same", "1"), ("x", text)])})
        for text in ("old", "newer")
    )
    extraction.archive_expand(spark, tables(bronze_files=old_files), warehouse)
    extraction.extraction_repair(spark, tables(bronze_files=new_files), warehouse)
    assert read_stored_members(warehouse) == {"a/same": b"1", "a/x": b"newer"}


def compute_expected_findings(data_dir):
    rows = []
    for name, members in brute_force.read_archives(data_dir, extracted=True).items():
        if members is None:
            continue
        expected_sizes = {
            path: len(content)
            for path, content in members.items()
            if not brute_force.is_refused(path)
        }
        folder_rows = [
            row
            for row in read_raw_rows(data_dir, "extracted_files")
            if row["folder"] == name[:-4]
        ]
        actual_sizes = {
            row["member_path"]: row["size_bytes"]
            for row in folder_rows
            if row["member_path"] is not None
        }
        for path in expected_sizes | actual_sizes:
            if path in expected_sizes and path in actual_sizes:
                finding = (
                    "ok"
                    if expected_sizes[path] == actual_sizes[path]
                    else "size_differs"
                )
            else:
                finding = "absent" if path in expected_sizes else "leftover"
            rows.append(
                (name, path, expected_sizes.get(path), actual_sizes.get(path), finding)
            )
    return rows


def test_repair_stores_only_missing_or_size_mismatched_members(
    spark, data_dir, warehouse
):
    findings = compute_expected_findings(data_dir)
    assert_same_rows(extraction.extraction_repair(spark, data_dir, warehouse), findings)

    members = get_accepted_members(brute_force.read_archives(data_dir, extracted=True))
    repair_paths = [
        f"{name[:-4]}/{path}"
        for name, path, *_, finding in findings
        if finding in ("absent", "size_differs")
    ]
    assert read_stored_members(warehouse) == {
        path: members[path] for path in repair_paths
    }


def test_repair_is_idempotent(spark, awkward_dir, warehouse):
    extraction.extraction_repair(spark, awkward_dir, warehouse)
    findings_df = extraction.extraction_repair(spark, awkward_dir, warehouse)
    assert set(collect_tuples(findings_df.select("finding"))) == {
        ("ok",),
        ("leftover",),
    }
    assert MemberStore(warehouse).members().filter("batch_no > 0").isEmpty()


def test_large_member_is_split_into_ordered_chunks(spark):
    content = Random(1).randbytes(2500)
    files_df = create_dataframe(
        spark, "nome string, content binary", [("a.zip", build_zip([("big", content)]))]
    )
    chunks = sorted(
        collect_tuples(
            expand_archives(files_df, chunk_bytes=1000)
            .select("chunk_no", "content")
            .dropna()
        )
    )
    assert chunks == [(0, content[:1000]), (1, content[1000:2000]), (2, content[2000:])]


@pytest.mark.parametrize("compression", [ZIP_STORED, ZIP_DEFLATED, ZIP_BZIP2])
def test_corrupt_later_member_makes_entire_archive_unreadable(
    spark, tables, warehouse, compression
):
    # Synthetic test data: the second member's bytes are intentionally corrupted.
    corrupt_zip = bytearray(
        build_zip(
            [("good.csv", "ANO\n2023"), ("bad", Random(1).randbytes(2000))], compression
        )
    )
    corrupt_zip[200:220] = bytes(20)
    data_dir = tables(
        source_manifest=manifest("microdados_1.zip"),
        bronze_files=make_landed_file_rows({"microdados_1.zip": bytes(corrupt_zip)}),
    )

    assert collect_tuples(
        extraction.bronze_landing_run(spark, data_dir, warehouse)
    ) == [("microdados_1.zip", "unreadable", 0, 0)]
    assert (
        not read_stored_members(warehouse)
        and MemberStore(warehouse).members().isEmpty()
    )
    assert microdata_archive_load(spark, data_dir, warehouse).isEmpty()


def test_interrupted_run_keeps_completed_archives(spark, tables, warehouse, settings):
    settings({extraction.GROUP_BYTES_PER_CORE.key: 1})
    files = {f"{name}.zip": build_zip([("x", name)]) for name in "abc"}
    data_dir = tables(
        source_manifest=manifest(*files), bronze_files=make_landed_file_rows(files)
    )
    with stopping_at(MemberStore, "add", call_no=2):
        extraction.bronze_landing_run(spark, data_dir, warehouse)
    assert read_stored_members(warehouse) == {"a/x": b"a"}

    outcomes_df = extraction.bronze_landing_run(spark, data_dir, warehouse)
    assert_same_rows(
        outcomes_df,
        [
            ("a.zip", "already_extracted", 0, 0),
            ("b.zip", "extracted", 1, 1),
            ("c.zip", "extracted", 1, 1),
        ],
    )


def test_single_archive_file_is_decompressed_by_multiple_tasks(
    spark, tmp_path, settings
):
    settings({ARCHIVE_BYTES_PER_TASK.key: 1000})
    members = {f"m{i}": Random(i).randbytes(500) for i in range(20)}
    (tmp_path / "a.zip").write_bytes(build_zip(members.items()))

    expanded_df = expand_archives(BronzeFolder(spark, "", str(tmp_path)).files)
    actual = collect_tuples(
        expanded_df.selectExpr("member_path", "content", "spark_partition_id()")
    )

    assert (
        sorted(row[:2] for row in actual if row[0]) == sorted(members.items())
        and len(actual) == 21
    )
    assert len({partition_id for *_, partition_id in actual}) >= 4


def test_export_concatenates_chunks_in_order_and_blocks_path_traversal(spark, tmp_path):
    chunks = [
        ("a.zip", "a/x", 1, b"second"),
        ("a.zip", "a/x", 0, b"first "),
        ("...zip", "../x", 0, b"outside"),
    ]
    contents_df = create_dataframe(
        spark,
        "archive string, target_path string, chunk_no int, content binary",
        chunks,
    )

    assert collect_tuples(export_members(contents_df, str(tmp_path / "into"))) == [
        ("a/x", 12)
    ]
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"first second"
    ]
