"""Tests for the work folder, the warehouse and merges into stored tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tablerefinery.errors import SetupError
from tablerefinery.plans.quality import monitoring, values
from tablerefinery.plans.silver import context, maintenance, pupils, results
from tablerefinery.plans.specs import MUNICIPAL
from tablerefinery.session import CHECKPOINT_SETTING, get_work_folder
from tablerefinery.sinks import keyed
from tablerefinery.sinks.keyed import ROWS_PER_FILE, KeyedTable
from tablerefinery.sinks.storage import Location
from tablerefinery.sinks.warehouse import Warehouse
from tests.support.awkward import LARGE_DATA_SETTINGS
from tests.support.compare import assert_same_rows, physical_plan, collect_tuples
from tests.support.faults import stopping_at
from tests.support.shuffles import (
    computed_frames,
    count_shuffled_rows,
    count_shuffles_with_column,
)
from tests.support.tables import (
    make_extra_cells,
    create_dataframe,
    sheet_row,
    list_data_files,
    utc,
)

SCHEMA = "ano bigint, code string, rate double"
NEW_LANDING_METADATA = {"landed_at": utc(2026, 1, 1)}


def make_fake_session(master, settings):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=settings), checkpoint_dirs


def test_work_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_work_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_is_required_except_in_local_mode():
    session, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [get_work_folder(session)] == checkpoint_dirs
    with pytest.raises(SetupError, match=CHECKPOINT_SETTING):
        get_work_folder(make_fake_session("yarn", {})[0])


def test_replace_rejects_table_owned_by_another_warehouse(spark, tmp_path):
    df = create_dataframe(spark, SCHEMA, [(2023, "a", 1.0)])
    first_warehouse = Warehouse(spark, str(tmp_path / "first one é"), prefix="owned_")
    first_warehouse.append("db.t", df)
    first_warehouse.append("db.t", df.select("rate", "code", "ano"))

    with pytest.raises(SetupError, match="already points to"):
        Warehouse(spark, str(tmp_path / "second"), prefix="owned_").replace("db.t", df)
    assert collect_tuples(first_warehouse.read("db.t")) == [(2023, "a", 1.0)] * 2


ROWS = [
    (year, code, 1.0)
    for year in (2023, None)
    for code in (None, *(f"{number:03}" for number in range(199)))
]


@pytest.fixture
def many_files(spark, tmp_path, settings):
    settings({ROWS_PER_FILE.key: 10})
    table = KeyedTable(
        Location(spark, str(tmp_path / "é [1] 100%+")),
        SCHEMA,
        ("ano", "code"),
        ("ano",),
    )
    table.upsert(create_dataframe(spark, SCHEMA, ROWS))
    return table


def list_active_files(table):
    return set(table.files()["file"].to_pylist())


@pytest.mark.parametrize("large", [False, True])
def test_merge_rewrites_only_files_with_changed_rows_once(
    spark, many_files, settings, large
):
    settings(LARGE_DATA_SETTINGS if large else {})
    files_before = list_active_files(many_files)
    changed = [(None, None, 2.0), (2023, "050", 2.0), (2023, "150", 2.0)]
    unchanged = [(2023, "100", 1.0)]

    many_files.merge(
        create_dataframe(spark, SCHEMA, changed + unchanged),
        lambda df: df.filter("rate != stored.rate"),
    )

    assert (
        len(files_before) >= 40
        and len(files_before - list_active_files(many_files)) == 3
    )
    written_files = [
        path
        for path in Path(many_files.location.uri).glob("rows/**/*.parquet")
        if "write_no=0" not in path.parts
    ]
    assert sum(pq.read_metadata(path).num_rows for path in written_files) <= 30
    assert_same_rows(
        many_files.read(), {row[:2]: row for row in ROWS + changed}.values()
    )


def test_large_merge_scans_and_shuffles_stored_values_once(
    spark, many_files, as_if_large
):
    upserted = [(None, None), (2023, "050"), (2023, "")]
    deleted = [(2023, None), (None, "007"), (2024, "absent")]
    changes = [(*key, key in deleted) for key in upserted + deleted]

    with computed_frames(spark) as computed_dfs:
        many_files.merge(
            create_dataframe(
                spark, "ano bigint, code string, deleted boolean", changes
            ),
            lambda joined_df: joined_df.selectExpr("*", "double(ano) AS rate"),
        )

    unchanged = [row for row in ROWS if row[:2] not in upserted + deleted]
    assert_same_rows(
        many_files.read(),
        [*unchanged, (None, None, None), (2023, "050", 2023.0), (2023, "", 2023.0)],
    )
    assert count_shuffles_with_column("rate", computed_dfs) == 1
    assert sum(physical_plan(df).count("rate:double") for df in computed_dfs) == 1


def test_small_merge_avoids_window_functions(spark, many_files):
    with computed_frames(spark) as computed_dfs:
        many_files.upsert(create_dataframe(spark, SCHEMA, [(None, None, 2.0)]))
    assert computed_dfs and not any(
        "Window" in physical_plan(df) for df in computed_dfs
    )


def test_merge_prunes_files_by_key_range(spark, many_files, monkeypatch):
    def count_scanned_files(*codes):
        joined_df = many_files.pair(
            create_dataframe(spark, SCHEMA, [(2023, code, 2.0) for code in codes])
        )
        assert joined_df.filter("stored.rate = 1").count() == len(set(codes) - {"zzz"})
        return len(joined_df.inputFiles())

    assert (count_scanned_files("050", "150", "zzz"), count_scanned_files("zzz")) == (
        2,
        0,
    )
    monkeypatch.setattr(keyed, "MAX_LISTED_VALUES", 1)
    assert 10 <= count_scanned_files("050", "150") <= 14


def test_merge_does_not_collect_full_file_list(spark, many_files, monkeypatch):
    dataframe_class = type(many_files.read())
    collected_tables = []
    to_arrow = dataframe_class.toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    with monkeypatch.context() as patch:
        patch.setattr(dataframe_class, "toArrow", spy_to_arrow)
        many_files.upsert(create_dataframe(spark, SCHEMA, [(2023, "050", 2.0)]))

    assert max(map(len, collected_tables)) == 1
    assert_same_rows(
        many_files.read(),
        {row[:2]: row for row in [*ROWS, (2023, "050", 2.0)]}.values(),
    )


def test_upsert_inserts_new_keys_without_rewriting_files(spark, many_files):
    files_before = list_active_files(many_files)
    new_rows = [(2023, "050x", 2.0), (2024, "050", 2.0)]
    many_files.upsert(create_dataframe(spark, SCHEMA, new_rows))
    assert files_before < list_active_files(many_files)
    assert_same_rows(many_files.read(), ROWS + new_rows)


def test_pair_does_not_shuffle_rows_in_new_partitions(spark, many_files, as_if_large):
    new_rows = [(2024, code, 2.0) for year, code, _ in ROWS if year]
    joined_df = many_files.pair(
        create_dataframe(spark, SCHEMA, [*new_rows, (None, None, 2.0), (2023, "", 2.0)])
    )
    result_df = joined_df.select("ano", "code", "stored.rate")

    assert 0 < count_shuffled_rows(result_df) < len(new_rows) / 4
    assert_same_rows(
        result_df,
        [
            *((year, code, None) for year, code, _ in new_rows),
            (None, None, 1.0),
            (2023, "", None),
        ],
    )


def test_merge_reports_outcomes_without_shuffling_existing_rows_or_new_years(
    spark, tables, warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [sheet_row(2, 3 + i, "2023", str(i), "1") for i in range(50)]
    rows += [
        sheet_row(3, 3 + i, "2024", str(i), "1", **NEW_LANDING_METADATA)
        for i in range(50)
    ]
    rows += [
        sheet_row(4, 3, None, None, None),
        sheet_row(1, 3, None, None, None, **NEW_LANDING_METADATA),
    ]
    rows += [
        sheet_row(5, 3, "2023", "7", "2", **NEW_LANDING_METADATA),
        sheet_row(5, 4, "2023", " ", "2", **NEW_LANDING_METADATA),
    ]
    data_dir = tables(municipal_results=rows * 2)

    merged_df = maintenance.silver_incremental_merge(spark, data_dir, warehouse)

    assert 0 < count_shuffled_rows(merged_df) < 25
    assert_same_rows(
        merged_df.groupBy("ano", "outcome").count(),
        [
            (2023, "kept", 50),
            (2023, "inserted", 1),
            (2024, "inserted", 50),
            (None, "replaced", 1),
        ],
    )
    rerun_df = maintenance.silver_incremental_merge(spark, data_dir, warehouse)
    assert collect_tuples(rerun_df.groupBy("outcome").count()) == [("kept", 102)]


def test_interrupted_merge_leaves_table_unchanged(spark, many_files):
    with stopping_at(Location, "touch"):
        many_files.upsert(
            create_dataframe(spark, SCHEMA, [(2023, "050", 2.0), (2025, "a", 2.0)])
        )
    assert_same_rows(many_files.read(), ROWS)

    many_files.upsert(create_dataframe(spark, SCHEMA, [(2024, "a", 3.0)]))
    assert_same_rows(many_files.read(), [*ROWS, (2024, "a", 3.0)])


def test_upsert_excludes_uncommitted_files_from_killed_write(spark, many_files):
    # A completed task's output is staged under _temporary until its job commits.
    rows_dir = Path(many_files.location.uri, "rows")
    shutil.copytree(
        rows_dir / "write_no=0",
        rows_dir / "write_no=1/_temporary/0/task_202601010000_0001_m_000000",
    )

    many_files.upsert(create_dataframe(spark, SCHEMA, [(2023, "b", 2.0)]))

    assert_same_rows(many_files.read(), [*ROWS, (2023, "b", 2.0)])


@pytest.mark.parametrize(
    ("job", "apply", "open_table"),
    [
        (
            maintenance.silver_incremental_merge,
            maintenance.merge_delivery,
            maintenance.merged_table,
        ),
        (
            maintenance.silver_correction_upsert,
            maintenance.upsert_corrections,
            maintenance.current_table,
        ),
    ],
)
def test_reapplying_same_or_older_rows_is_a_noop(
    spark, awkward_dir, warehouse, job, apply, open_table
):
    job(spark, awkward_dir, warehouse)
    files_before = list_active_files(open_table(warehouse))
    assert open_table(warehouse).read().filter("size(extras) > 0").count()

    assert apply(
        open_table(warehouse), results.read_typed_results(spark, awkward_dir)
    ).isEmpty()
    assert files_before and list_active_files(open_table(warehouse)) == files_before


def test_year_refresh_overwrites_only_affected_partitions(spark, tables, warehouse):
    old_rows = [
        sheet_row(2, 3, "2023", "a", "1"),
        sheet_row(2, 4, "2024", "a", "2"),
        sheet_row(2, 5, None, "a", "3"),
    ]
    new_rows = [
        sheet_row(1, 3, "2024", "a", "4", **NEW_LANDING_METADATA),
        sheet_row(3, 3, "note", "b", "5", **NEW_LANDING_METADATA),
    ]
    maintenance.silver_year_refresh(
        spark, tables(municipal_results=old_rows), warehouse
    )
    files_before = list_data_files(warehouse, maintenance.YEARLY_TABLE)

    report_df = maintenance.silver_year_refresh(
        spark, tables(municipal_results=old_rows + new_rows), warehouse
    )

    assert_same_rows(
        report_df,
        [(2023, False, 1, 1, 0), (2024, True, 1, 1, 1), (None, True, 1, 2, 1)],
    )
    retained_files = files_before & list_data_files(warehouse, maintenance.YEARLY_TABLE)
    assert (
        retained_files
        == {path for path in files_before if path.startswith("ano=2023")}
        != set()
    )


def test_every_row_is_routed_to_silver_or_quarantine(spark, tables, warehouse):
    rows = [
        sheet_row(1, 3, "2023", "a", "1", co_uf="11.5"),
        sheet_row(1, 4, "2023", "a", "2", **make_extra_cells(("N", "int", "7"))),
        sheet_row(1, 5, "2023.0", " a", "3"),
        sheet_row(1, 6, "1e30", None, "4", no_tp_rede=None),
        sheet_row(1, 7, "note", " ", "5", no_tp_rede=None),
        sheet_row(1, 8, "2023", "", "6"),
    ]
    results.silver_quarantine_build(
        spark, tables(municipal_results=rows * 2), warehouse
    )

    silver_df = warehouse.read(MUNICIPAL.table).select(
        "sheet_row", "pc_aluno_alfabetizado", "extras.cell"
    )
    assert collect_tuples(silver_df) == [(4, 2.0, ["7"])]
    assert_same_rows(
        warehouse.read(results.QUARANTINE_TABLE).select(
            "pc_aluno_alfabetizado", "reason"
        ),
        zip(
            "13456",
            ["bad_integer", "duplicate_key", "bad_integer", "no_key", "incomplete_key"],
        ),
    )


def test_builds_append_to_shared_quality_log_and_preserve_history(
    spark, tables, warehouse
):
    records = [
        {"record_no": 1, "ano": 2023, "id_aluno": 1},
        {"record_no": 2, "ano": 2023, "id_aluno": 1},
    ]
    data_dir = tables(
        state_results=[sheet_row(1, 3, "2023", None, "1")],
        pupil_results=[*records, {"record_no": 3}],
        socio_levels=[{"line_no": 1, "co_municipio": "a", "no_tp_rede": ""}],
        dq_history=[
            {
                "table_name": "old",
                "rule": "r",
                "status": "PASS",
                "records_checked": 9,
                "failures": 0,
            }
        ],
    )
    for job in (
        results.state_silver_build,
        pupils.pupil_silver_build,
        context.socio_silver_build,
    ):
        job(spark, data_dir, warehouse)
    rule_results_df = values.quality_value_rules(spark, data_dir, warehouse)

    assert_same_rows(
        monitoring.quality_log_append(spark, data_dir, warehouse).drop("run_at"),
        [
            ("old", "r", "PASS", 9, 0),
            ("silver.indicador_municipio", "completude_chaves", "PASS", 0, 0),
            ("silver.indicador_municipio", "unicidade_chave", "PASS", 0, 0),
            ("silver.indicador_uf", "completude_chaves", "PASS", 1, 0),
            ("silver.indicador_uf", "unicidade_chave", "PASS", 1, 0),
            ("silver.alunos", "completude_chaves", "FAIL", 2, 2),
            ("silver.alunos", "unicidade_chave", "FAIL", 2, 1),
            ("silver.nivel_socioeconomico", "completude_chaves", "FAIL", 1, 1),
            ("silver.nivel_socioeconomico", "unicidade_chave", "PASS", 1, 0),
            *collect_tuples(rule_results_df.drop("run_at")),
        ],
    )
    assert collect_tuples(
        warehouse.read(pupils.PUPIL_QUARANTINE).select("record_no")
    ) == [(3,)]
