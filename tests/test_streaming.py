"""Tests that streaming results match batch results regardless of arrival order or failure point."""

import shutil
from random import Random

import pyarrow.parquet as pq
import pytest

from tablerefinery.plans.workbooks import families
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.keyed import ROWS_PER_FILE, KeyedTable
from tablerefinery.sinks.members import MemberStore
from tablerefinery.sinks.storage import Location
from tablerefinery.sources.bronze import BronzeTables
from tablerefinery.sources.tables import table_path
from tablerefinery.sql_files import load_sql
from tablerefinery.streaming import landed_files
from tablerefinery.streaming.pupil_rates import COUNTED_PUPILS_TABLE, stream_pupil_rates
from tablerefinery.streaming.runner import Pace
from tablerefinery.streaming.sheet_rows import (
    stream_quality_daily,
    stream_silver_keep_first,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.faults import stopping_at
from tests.support.files import build_workbook
from tests.support.tables import (
    append_raw_file,
    make_landed_file_rows,
    get_local_table_path,
    manifest,
    query,
    read_raw_rows,
)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, warehouse, tmp_path):
    """Return a runner that streams a table in three randomized batches, failing in the second and restarting."""

    def run(job, table, failure_context):
        input_dir = tmp_path / "arriving [1]"
        shutil.copytree(
            awkward_dir,
            input_dir,
            ignore=shutil.ignore_patterns(table_path("", table)[1:]),
        )
        rows = read_raw_rows(awkward_dir, table)
        Random(3).shuffle(rows)
        append_raw_file(input_dir, table, rows[0::3])
        append_raw_file(input_dir, table, rows[1::3])
        with failure_context:
            job(spark, str(input_dir), warehouse, Pace(files_per_batch=1))
        append_raw_file(input_dir, table, rows[2::3])
        return job(spark, str(input_dir), warehouse, Pace(files_per_batch=1))

    return run


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_silver_keep_first, "municipal_results"),
        (stream_quality_daily, "municipal_results"),
        (stream_pupil_rates, "pupil_results"),
    ],
)
def test_batch_written_but_not_checkpointed_is_applied_exactly_once(
    run_with_a_stop, awkward_dir, job, table
):
    result_df = run_with_a_stop(
        job, table, stopping_at(KeyedTable, "merge", call_no=2, after=True)
    )
    assert_same_rows(result_df, query(awkward_dir, load_sql(job.__name__)))


@pytest.mark.parametrize(
    ("job", "table", "commit_no"),
    [
        (stream_silver_keep_first, "municipal_results", 2),
        (stream_pupil_rates, "pupil_results", 4),
    ],
)
def test_partially_written_batch_is_applied_exactly_once(
    run_with_a_stop, awkward_dir, job, table, commit_no
):
    result_df = run_with_a_stop(
        job, table, stopping_at(Location, "touch", call_no=commit_no)
    )
    assert_same_rows(result_df, query(awkward_dir, load_sql(job.__name__)))


def make_student_record(record_no, student_id, weight, literate):
    assessment = {
        "in_presenca": 1,
        "vl_peso": weight,
        "vl_proficiencia": 700.0,
        "in_alfabetizado": literate,
    }
    return {
        "record_no": record_no,
        "ano": 2025,
        "id_aluno": student_id,
        "co_municipio": "a",
    } | assessment


@pytest.mark.parametrize(("gross", "usual"), [(1e17, 1.0), (1.7e308, 5e-324)])
def test_correcting_extreme_weight_does_not_lose_precision(
    spark, tmp_path, warehouse, gross, usual
):
    append_raw_file(
        tmp_path,
        "pupil_results",
        [make_student_record(9, 1, gross, 1), make_student_record(8, 2, usual, 0)],
    )
    assert collect_tuples(stream_pupil_rates(spark, str(tmp_path), warehouse)) == [
        (2025, "a", 2, 2, 100.0)
    ]
    append_raw_file(tmp_path, "pupil_results", [make_student_record(1, 1, usual, 1)])
    assert collect_tuples(stream_pupil_rates(spark, str(tmp_path), warehouse)) == [
        (2025, "a", 2, 2, 50.0)
    ]


def test_small_late_batch_prunes_unrelated_state_files(
    spark, tmp_path, warehouse, settings
):
    settings({ROWS_PER_FILE.key: 10})
    append_raw_file(
        tmp_path,
        "pupil_results",
        [make_student_record(1000 + i, i, 1.0, 0) for i in range(200)],
    )
    stream_pupil_rates(spark, str(tmp_path), warehouse)
    # Corrupt all state files that do not contain the updated student, so reading any of them fails the batch.
    state_files = list(
        get_local_table_path(warehouse, COUNTED_PUPILS_TABLE).glob("rows/**/*.parquet")
    )
    for path in state_files:
        if 77 not in pq.ParquetFile(path).read()["id_aluno"].to_pylist():
            path.write_bytes(b"damaged")

    append_raw_file(tmp_path, "pupil_results", [make_student_record(1, 77, 1.0, 1)])

    assert collect_tuples(stream_pupil_rates(spark, str(tmp_path), warehouse)) == [
        (2025, "a", 200, 200, 0.5)
    ]
    assert len(state_files) >= 20


def test_reassigning_last_student_removes_empty_municipality(
    spark, tmp_path, warehouse
):
    student = {
        "ano": 2025,
        "id_aluno": 1,
        "in_presenca": 1,
        "vl_peso": 1.3,
        "vl_proficiencia": 700.0,
    }
    append_raw_file(
        tmp_path,
        "pupil_results",
        [student | {"record_no": 9, "co_municipio": "a", "in_alfabetizado": 1}],
    )
    assert collect_tuples(stream_pupil_rates(spark, str(tmp_path), warehouse)) == [
        (2025, "a", 1, 1, 100.0)
    ]
    append_raw_file(
        tmp_path,
        "pupil_results",
        [student | {"record_no": 2, "co_municipio": "b", "in_alfabetizado": 0}],
    )
    assert collect_tuples(stream_pupil_rates(spark, str(tmp_path), warehouse)) == [
        (2025, "b", 1, 1, 0.0)
    ]


def test_out_of_order_workbooks_match_batch_build(
    run_with_a_stop, awkward_dir, monkeypatch
):
    decoded_batches = []
    read_workbooks = families.read_workbooks

    def spy_read_workbooks(files_df, header_row):
        decoded_batches.append({name for (name,) in files_df.select("nome").collect()})
        return read_workbooks(files_df, header_row)

    monkeypatch.setattr(families, "read_workbooks", spy_read_workbooks)
    failure_context = stopping_at(KeyedTable, "apply", call_no=2)
    result_df = run_with_a_stop(
        landed_files.stream_workbook_ingest, "bronze_files", failure_context
    )

    assert_same_rows(
        result_df,
        brute_force.deduplicate_by_key(brute_force.municipal_sheet_rows(awkward_dir)),
    )
    first, failed, retried, last = decoded_batches
    assert failed == retried and len(first) + len(retried) + len(last) == 3


def test_late_workbook_with_higher_manifest_priority_replaces_stored_rows(
    spark, tmp_path, warehouse
):
    first = "resultados_municipios_b.xlsx"
    second = "resultados_municipios_a.xlsx"
    append_raw_file(tmp_path, "source_manifest", manifest(first, second))
    for name, state_code in ((second, 12), (first, 11)):
        append_raw_file(
            tmp_path,
            "bronze_files",
            make_landed_file_rows(
                {name: build_workbook(["ANO", "CO_UF"], [2023, state_code])}
            ),
        )
        result_df = landed_files.stream_workbook_ingest(spark, str(tmp_path), warehouse)
        assert collect_tuples(result_df.select("co_uf", "_source_file")) == [
            (state_code, name)
        ]


def test_workbook_stream_stores_undeclared_columns_in_extras(spark, tables, warehouse):
    files = {
        "resultados_municipios_a.xlsx": build_workbook(["ANO", "LEVEL"], [2023, 4])
    }
    bronze = BronzeTables(
        spark,
        tables(
            source_manifest=manifest(*files), bronze_files=make_landed_file_rows(files)
        ),
    )
    stored_df = landed_files.watch_workbooks(bronze, warehouse).selectExpr(
        "ano", "inline(extras)"
    )
    assert collect_tuples(stored_df) == [(2023, "LEVEL", "int", "4")]


def test_unreadable_manifest_workbook_is_logged_and_skipped(spark, tables, caplog):
    files = {
        "resultados_municipios_bad.xlsx": b"junk",
        "resultados_municipios_ok.xlsx": build_workbook(["ANO"], [2023]),
    }
    data_dir = tables(
        source_manifest=manifest(*files, "resultados_municipios_late.xlsx"),
        bronze_files=make_landed_file_rows(files),
    )
    result_df = landed_files.stream_workbook_ingest(spark, data_dir)
    assert collect_tuples(result_df) == [
        (2023, *[None] * 12, "resultados_municipios_ok.xlsx")
    ]
    assert "resultados_municipios_bad.xlsx" in caplog.text


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the ledger", "after the ledger"]
)
def test_archive_members_and_ledger_rows_are_written_exactly_once(
    run_with_a_stop, awkward_dir, warehouse, after
):
    failure_context = stopping_at(BatchTable, "write", call_no=4, after=after)
    ledger_df = run_with_a_stop(
        landed_files.stream_archive_expand, "bronze_files", failure_context
    )

    landing_times = {
        row["nome"]: row["modified_at"]
        for row in read_raw_rows(awkward_dir, "bronze_files")
    }
    pending = brute_force.read_archives(awkward_dir, extracted=False)
    expected = [
        (name, landing_times[name], *brute_force.ledger_entry(members))
        for name, members in pending.items()
    ]
    assert_same_rows(ledger_df, expected)
    members = MemberStore(warehouse).members().drop("modified_at", "batch_no")
    assert_same_rows(members, brute_force.member_rows(awkward_dir))
