"""Tests for workbook withdrawal and schema evolution on stored tables."""

from tablerefinery.plans.silver import maintenance
from tablerefinery.plans.silver.evolution import EvolvingSilver, silver_schema_evolution
from tablerefinery.plans.silver.maintenance import merge_delivery, merged_table
from tablerefinery.plans.silver.results import read_typed_results
from tablerefinery.plans.silver.withdrawal import silver_file_withdrawal
from tablerefinery.sinks.keyed import KeyedTable
from tablerefinery.sinks.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.faults import stopping_at
from tests.support.shuffles import (
    computed_frames,
    count_shuffled_rows,
    count_shuffles_with_column,
)
from tests.support.tables import make_extra_cells, sheet_row, utc

NEW_LANDING_METADATA = {"landed_at": utc(2026, 1, 1)}


def test_withdrawal_replaces_or_deletes_rows_without_reusing_withdrawn_files(
    spark, tables, warehouse
):
    names = ["x.xlsx", "x_v2.xlsx", "y.xlsx"]
    records = [
        (0, "2023", "a", "1"),
        (0, "2022", "a", "2"),
        (0, None, None, "3"),
        (1, "2023", "a", "4"),
    ]
    records += [(2, "2023", "a", "5"), (2, None, None, "3"), (2, "2023", "b", "6")]
    rows = [
        sheet_row(file_no, i, *values, source_file=names[file_no])
        for i, (file_no, *values) in enumerate(records)
    ]
    data_dir = tables(municipal_results=rows * 2)

    def withdraw(files=None):
        result_df = silver_file_withdrawal(spark, data_dir, warehouse, files)
        return result_df.select(
            "ano", "co_municipio", "outcome", "withdrawn_file", "pc_aluno_alfabetizado"
        )

    unchanged = (2023, "b", "kept", None, 6.0)
    assert_same_rows(
        withdraw(),
        [
            (2023, "a", "replaced", "x.xlsx", 4.0),
            (2022, "a", "deleted", "x.xlsx", None),
            (None, None, "replaced", "x.xlsx", 3.0),
            unchanged,
        ],
    )
    files_before = merged_table(warehouse).files()
    assert set(collect_tuples(withdraw().select("outcome"))) == {("kept",)}
    assert_same_rows(merged_table(warehouse).files(), files_before)
    assert_same_rows(
        withdraw(["x_v2.xlsx"]),
        [
            (2023, "a", "replaced", "x_v2.xlsx", 5.0),
            (None, None, "kept", None, 3.0),
            unchanged,
        ],
    )
    withdraw(["y.xlsx"])
    assert collect_tuples(merged_table(warehouse).read()) == []


def test_replacement_rows_are_shuffled_only_for_deduplication_join_and_write(
    spark, tables, warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        sheet_row(1, 3, None, None, "1"),
        sheet_row(1, 4, "2023", "a", "2"),
        sheet_row(2, 3, None, None, None),
    ]
    data_dir = tables(municipal_results=rows * 2)
    merge_delivery(merged_table(warehouse), read_typed_results(spark, data_dir))

    with computed_frames(spark) as computed_dfs:
        result_df = silver_file_withdrawal(spark, data_dir, warehouse, ["file_1.xlsx"])

    assert_same_rows(
        result_df.select("ano", "outcome", "_source_file"),
        [(None, "replaced", "file_2.xlsx"), (2023, "deleted", None)],
    )
    assert count_shuffles_with_column("extras", computed_dfs) == 3


REVISED_ROWS = [
    sheet_row(1, 3 + number, "2023", str(number), "1") for number in range(50)
]
REVISED_ROWS += [
    sheet_row(2, 3, None, None, "2"),
    sheet_row(3, 3, None, None, "3", source_file="file_2_v2.xlsx"),
]


def test_unchanged_rows_are_reported_without_a_shuffle(spark, tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = silver_file_withdrawal(spark, tables(municipal_results=REVISED_ROWS))
    assert 0 < count_shuffled_rows(result_df) < 25
    assert_same_rows(
        result_df.groupBy("outcome").count(), [("kept", 50), ("replaced", 1)]
    )


def test_withdrawal_outcomes_are_correct_when_clock_moves_backward(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(
        maintenance, "utc_now", iter([utc(2026, 1, 2), utc(2026, 1, 1)]).__next__
    )
    result_df = silver_file_withdrawal(spark, tables(municipal_results=REVISED_ROWS))
    assert_same_rows(
        result_df.groupBy("outcome").count(), [("kept", 50), ("replaced", 1)]
    )


INITIAL_ROWS = [
    sheet_row(
        2,
        3,
        "2023",
        "a",
        "1",
        **make_extra_cells(
            ("N", "int", "03"), ("Old", "bool", "True"), ("ANO", "int", "7")
        )
    ),
    sheet_row(
        2,
        4,
        "2024",
        "a",
        "1",
        **make_extra_cells(("N", "int", "4"), ("Old", "bool", "False"))
    ),
]


def test_discarded_duplicate_still_widens_existing_column_type(
    spark, tables, warehouse
):
    replacement_row = sheet_row(
        1,
        3,
        "2024",
        "a",
        "1",
        **NEW_LANDING_METADATA,
        **make_extra_cells(("n", "float", "1.5"), (" ", "text", "blank"))
    )
    discarded_row = sheet_row(
        3,
        3,
        "2023",
        "a",
        "1",
        **NEW_LANDING_METADATA,
        **make_extra_cells((" N", "text", "x"))
    )
    data_dir = tables(municipal_results=[*INITIAL_ROWS, replacement_row, discarded_row])

    assert_same_rows(
        silver_schema_evolution(spark, data_dir, warehouse).drop(
            "co_municipio", "no_tp_rede", "time_value"
        ),
        [
            (2023, "N", "bigint", "string", None, None, None, "03"),
            (2023, "Old", "boolean", "boolean", None, None, True, None),
            (2023, "ANO", "bigint", "bigint", 7, None, None, None),
            (2024, "n", None, "double", None, 1.5, None, None),
            (2024, "", None, "string", None, None, None, "blank"),
        ],
    )
    reopened_table = EvolvingSilver(Warehouse(spark.newSession(), warehouse.root))
    snapshot = reopened_table.read().toArrow()
    silver_schema_evolution(spark, data_dir, warehouse)
    assert reopened_table.read().toArrow().schema == snapshot.schema
    assert_same_rows(reopened_table.read(), snapshot)


def test_initial_load_and_type_widening_each_shuffle_once(spark, tables, warehouse):
    def merge(*rows):
        typed_df = read_typed_results(spark, tables(municipal_results=list(rows)))
        with computed_frames(spark) as computed_dfs:
            table.merge(typed_df)
        assert count_shuffles_with_column("extras", computed_dfs) == 1
        return max(collect_tuples(table.read().select("ingested_at")))

    table = EvolvingSilver(warehouse)
    null_key_row = sheet_row(2, 5, None, None, None, no_tp_rede=None)
    loaded_at = merge(*INITIAL_ROWS, null_key_row, null_key_row)
    widened_at = merge(
        null_key_row | {"file_no": 1} | make_extra_cells(("N", "text", "x")),
        sheet_row(3, 3, "2023", "a", "1"),
    )

    assert loaded_at < widened_at
    assert_same_rows(
        table.read().select("ano", "file_no", "n", "ingested_at"),
        [
            (2023, 2, "03", *loaded_at),
            (2024, 2, "4", *loaded_at),
            (None, 1, "x", *widened_at),
        ],
    )


def test_interrupted_type_widening_has_no_effect_and_new_column_rewrites_no_files(
    spark, tables, warehouse
):
    table = EvolvingSilver(warehouse)

    def merge(*rows):
        table.merge(read_typed_results(spark, tables(municipal_results=list(rows))))

    merge(*INITIAL_ROWS)
    files_before = set(table.read().inputFiles())
    with stopping_at(KeyedTable, "overwrite"):
        merge(sheet_row(3, 3, "2025", "a", "1", **make_extra_cells(("N", "text", "x"))))
    merge(sheet_row(4, 3, "2025", "a", "1", **make_extra_cells(("New", "int", "5"))))

    assert_same_rows(
        table.read().select("ano", "n", "new"),
        [(2023, 3, None), (2024, 4, None), (2025, None, 5)],
    )
    assert files_before < set(table.read().inputFiles())
