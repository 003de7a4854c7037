"""Test each job against hand-computed results on small tables, covering ties, nulls and boundary values."""

from math import sqrt
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablerefinery.jobs import JOBS
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import (
    append_raw_file,
    make_extra_cells,
    make_landed_file_rows,
    sheet_row,
    utc,
)

M = "Municipal"
STATES = [
    {
        "id": 11,
        "sigla": "AA",
        "nome": "Alfa",
        "regiao": {"id": 1, "sigla": "N", "nome": "Norte"},
    }
]


@pytest.fixture
def run(spark, tables):
    return lambda job, **table_rows: JOBS[job](spark, tables(**table_rows))


def make_result_rows(*rows):
    """Build raw rows for one file from (year, code, rate) tuples, each with an optional dict of additional columns."""
    return [
        sheet_row(1, row_number, *row[:3], **dict(*row[3:]))
        for row_number, row in enumerate(rows, start=3)
    ]


def add_row_numbers(column, *rows):
    return [{column: row_number} | row for row_number, row in enumerate(rows, start=1)]


def make_student_row(student_id, weight=1.0, score=700.0, literate=1, **overrides):
    dimensions = {
        "ano": 2024,
        "co_uf": 11,
        "co_municipio": "a",
        "id_escola": 5,
        "no_tp_rede": M,
    }
    measures = {
        "in_presenca": 1,
        "vl_peso": weight,
        "vl_proficiencia": score,
        "in_alfabetizado": literate,
    }
    return {"id_aluno": student_id} | dimensions | measures | overrides


def socio(code, level, pupils="10", place="Urbana"):
    return {
        "co_municipio": code,
        "no_tp_rede": M,
        "localizacao": place,
        "qt_alunos": pupils,
        "media_nivel": level,
    }


def make_indicator_row(code, period, variable, value):
    return {"d1c": code, "d3c": period, "d2c": variable, "v": value}


def january_timestamp(day):
    return utc(2025, 1, day)


def make_quality_log_rows(*runs, rule="r"):
    """Build quality log rows on consecutive days from (status, records_checked, failures) tuples."""
    fields = ("status", "records_checked", "failures")
    return [
        {"table_name": "t", "rule": rule, "run_at": january_timestamp(day)}
        | dict(zip(fields, run_result))
        for day, run_result in enumerate(runs, start=1)
    ]


MIXED = make_result_rows(
    (
        "2023",
        "a",
        "1",
        make_extra_cells(
            (" N ", "int", "3"),
            ("T", "int", "3"),
            ("B", "bool", "True"),
            ("N", "int", "4"),
        ),
    ),
    (
        "2023",
        "b",
        "1",
        make_extra_cells(
            ("N", "float", "1.5"),
            ("T", "text", "0012"),
            ("n", "int", "x"),
            ("B", None, "?"),
        ),
    ),
    (
        "2023",
        "c",
        "1",
        make_extra_cells(("W", "datetime", "2025-01-02 00:00:00"), ("T", "bool", None)),
    ),
)


def test_mixed_type_profile(run):
    assert_same_rows(
        run("mixed_type_profile", municipal_results=[*MIXED, MIXED[2]]),
        [
            ("N", 3, "float,int", False, "double"),
            ("n", 1, "int", False, "bigint"),
            ("T", 2, "int,text", True, "string"),
            ("B", 1, "bool", False, "boolean"),
            ("W", 2, "datetime", False, "timestamp"),
        ],
    )


def test_mixed_columns_to_text(run):
    assert_same_rows(
        run("mixed_columns_to_text", municipal_results=MIXED * 2).drop("file_no"),
        [
            (3, "N", "double", None, 3.0, None, None, None),
            (3, "T", "string", None, None, None, None, "3"),
            (3, "B", "boolean", None, None, True, None, None),
            (4, "N", "double", None, 1.5, None, None, None),
            (4, "T", "string", None, None, None, None, "0012"),
            (4, "n", "bigint", None, None, None, None, None),
            (5, "W", "timestamp", None, None, None, january_timestamp(2), None),
        ],
    )


def test_stacked_results_preserve_extra_cells(run):
    stacked_df = run(
        "stacked_results",
        municipal_results=MIXED[:1],
        state_results=make_result_rows(("2024", None, "9")),
    )
    expected = [(1, "2023", "a", MIXED[0]["extras"]), (2, "2024", None, None)]
    assert_same_rows(
        stacked_df.select("input_no", "ano", "co_municipio", "extras"), expected
    )


@pytest.mark.parametrize("job", ["partitioned_silver", "snapshot_silver"])
def test_silver_jobs_preserve_extra_cells(run, job):
    assert collect_tuples(run(job, municipal_results=MIXED[:1]).select("extras")) == [
        (MIXED[0]["extras"],)
    ]


def test_records_are_tagged_with_source_file(spark, tmp_path):
    for record_no in (1, 2):
        append_raw_file(tmp_path, "pupil_results", [{"record_no": record_no}])
    table_dir = Path(tmp_path, "pupil_results.parquet")
    (table_dir / "part-001.parquet").rename(table_dir / "é 1+1.parquet")
    tagged_df = JOBS["pupil_record_files"](spark, str(tmp_path)).drop("received_at")
    assert_same_rows(tagged_df, [(1, "part-000.parquet"), (2, "é 1+1.parquet")])


def test_year_summary(run):
    rows = make_result_rows(
        ("2024", "a", "1"),
        ("2023", "a", "1"),
        ("2023.0", " a", "2"),
        ("2023", None, "1"),
        ("x", "a", "1"),
    )
    assert collect_tuples(
        run("silver_year_summary", municipal_results=[*rows, rows[0]])
    ) == [(2023, 2, 6, 4, 2), (2024, 1, 6, 4, 2)]


def test_preview_deduplicates_before_limit(run):
    rows = make_result_rows(
        (None, None, "1"),
        (None, None, "2"),
        *(("2023", str(code), "3") for code in range(25)),
    )
    preview_df = run("silver_preview", municipal_results=rows[::-1] * 2)
    assert collect_tuples(preview_df.select("sheet_row")) == [(3,), *zip(range(5, 24))]


def test_duplicate_files(run):
    files = make_landed_file_rows(
        {"b": b"xy", "B": b"xy", "c": b"xz", "e1": b"", "e2": b""}, january_timestamp(1)
    ) + make_landed_file_rows({"A": b"xy"}, january_timestamp(2))
    assert_same_rows(
        run("duplicate_landed_files", bronze_files=files),
        [(name, "B", 3, 2) for name in "bBA"],
    )


def test_revision_history(run):
    loads = [(1, "50"), (1, "99"), (2, "50.0"), (3, "-"), (4, None), (5, "50")]
    rows = [
        sheet_row(file_no, 3, "2023", "a", rate, landed_at=january_timestamp(day))
        for file_no, (day, rate) in enumerate(loads)
    ]
    history_df = run(
        "result_revision_history",
        municipal_results=[*rows, sheet_row(9, 3, "2023", "", "1")],
    )
    assert_same_rows(
        history_df.drop("ano", "co_municipio", "no_tp_rede"),
        [
            (1, 50.0, "file_0.xlsx", january_timestamp(1), january_timestamp(3)),
            (2, None, "file_3.xlsx", january_timestamp(3), january_timestamp(5)),
            (3, 50.0, "file_5.xlsx", january_timestamp(5), None),
        ],
    )


def test_municipality_dimension(run):
    microregion = {"id": 7, "nome": " Micro", "mesorregiao": {"id": 8, "nome": "Meso"}}
    municipalities = [
        {"co_municipio": "1", "nome": " Sé ", "co_uf": 11, "microrregiao": microregion},
        {"co_municipio": "2", "nome": "Sé", "co_uf": 99},
    ]
    assert_same_rows(
        run(
            "municipality_dimension",
            municipalities=municipalities,
            federal_states=STATES,
        ),
        [
            ("1", "Sé", 7, " Micro", 8, "Meso", 11, "AA", "Alfa", 1, "N", "Norte"),
            ("2", "Sé", *[None] * 4, 99, *[None] * 5),
        ],
    )


def test_school_index_long(run):
    key = {"co_municipio": " a", "no_tp_rede": M}
    first_row = key | {
        "vl_2017": "11.5",
        "vl_2019": "5,4",
        "vl_2021": "inf",
        "vl_2023": "5.4*",
    }
    rows = add_row_numbers(
        "line_no", first_row, key | {"vl_2025": "6"}, first_row | {"no_tp_rede": " "}
    )
    assert collect_tuples(run("school_index_long", school_index=rows)) == [
        ("a", M, 2017, 11.5)
    ]


def test_duplicate_conflicts(run):
    retained_row = sheet_row(
        1, 9, "2023", "a", "80", meta_final_2024="1", meta_final_2025="2"
    )
    duplicate_row = sheet_row(
        2, 3, "2023", "a", "80.0", meta_final_2024="5", meta_final_2026="7"
    )
    missing_key_rows = make_result_rows(("2023", "", "1"), ("2023", "", "2"))
    key_and_files = 2023, "a", M, "file_1.xlsx", "file_2.xlsx"
    assert_same_rows(
        run(
            "duplicate_conflicts",
            municipal_results=[
                duplicate_row,
                duplicate_row,
                retained_row,
                *missing_key_rows,
            ],
        ),
        [
            (2, 3, "meta_final_2024", *key_and_files, 1.0, 5.0),
            (2, 3, "meta_final_2026", *key_and_files, None, 7.0),
        ],
    )


def test_quality_by_file(run):
    first_file_rows = make_result_rows(
        ("2023", "a", "1"), ("2023", "a", "2"), (None, None, "3")
    )
    second_file_rows = [
        sheet_row(2, 3, "2023", "a", "1"),
        sheet_row(2, 4, "2023", "", "1"),
        sheet_row(2, 5, "x", None, "1"),
    ]
    assert_same_rows(
        run("quality_by_file", municipal_results=first_file_rows + second_file_rows),
        [("file_1.xlsx", 3, 2, 1, 2, 0), ("file_2.xlsx", 3, 2, 0, 1, 2)],
    )


def test_coercion_losses(run):
    raw_values = [
        "7",
        None,
        " ",
        " - ",
        "-",
        ">80%",
        "80%",
        "-5,5",
        "5,5",
        "5,5",
        "1,2,3",
        "NaN",
    ]
    report_df = run(
        "coercion_loss_report",
        municipal_results=make_result_rows(
            *(("2023", "a", value) for value in raw_values)
        ),
    )
    causes = [
        ("blank", 1, 1, " "),
        ("dash", 2, 2, " - "),
        ("bound", 1, 1, ">80%"),
        ("percent", 1, 1, "80%"),
    ]
    causes += [("decimal_comma", 3, 2, "5,5"), ("other", 2, 2, "1,2,3")]
    assert_same_rows(report_df, [("pc_aluno_alfabetizado", *cause) for cause in causes])


def test_measure_profile(run):
    rates = ["0", "2", "4", "110", "inf", "-"]
    rows = make_result_rows(
        *(("2023", str(code), rate) for code, rate in enumerate(rates)),
        (None, "a", "5"),
        ("2023", "0", "9"),
    )
    profile_df = run("measure_profile", municipal_results=rows).filter(
        "measure LIKE 'pc%'"
    )
    assert_same_rows(
        profile_df,
        [
            (
                2023,
                "pc_aluno_alfabetizado",
                6,
                1,
                0.0,
                110.0,
                29.0,
                3.0,
                sqrt((29**2 + 27**2 + 25**2 + 81**2) / 3),
            ),
            (None, "pc_aluno_alfabetizado", 1, 0, 5.0, 5.0, 5.0, 5.0, None),
            (2023, "pc_avaliados_lp", 6, 6, *[None] * 5),
            (None, "pc_avaliados_lp", 1, 1, *[None] * 5),
        ],
    )


def test_coverage_gaps(run):
    rows = make_result_rows(
        ("2023", "a", "100", {"no_tp_rede": None}),
        ("2024", "a", "100.1"),
        ("2024", "b", "0"),
        ("2024", "c", "1"),
    )
    municipalities = [{"co_municipio": "a", "co_uf": 11}, {"co_municipio": "b"}]
    assert_same_rows(
        run("coverage_gaps", municipal_results=rows, municipalities=municipalities),
        [
            ("a", 2024, 11, "no_rate", 2023),
            ("a", 2025, 11, "no_row", 2023),
            ("b", 2023, None, "no_row", None),
            ("b", 2025, None, "no_row", 2024),
        ],
    )


def test_missing_code_repair(run):
    municipalities = [
        {"co_municipio": str(code), "nome": name, "co_uf": 11}
        for code, name in enumerate(["São Zé", "Lago", "Lagoa"])
    ]
    names = [" SAO ZE", "lago", "Lagos", "Lgoa", "Sao", " "]
    rows = make_result_rows(
        *(("2023", " ", "1", {"no_municipio": name}) for name in names),
        ("2023", None, "1", {"no_municipio": "Lago", "co_uf": None}),
    )
    assert_same_rows(
        run(
            "missing_code_repair",
            municipal_results=rows * 2,
            municipalities=municipalities,
        ).drop("file_no"),
        [
            (3, "repaired", "0", 0, 1),
            (4, "repaired", "1", 0, 1),
            (5, "ambiguous", None, 1, 2),
            (6, "repaired", "2", 1, 1),
            (7, "unmatched", None, None, 0),
            (9, "unmatched", None, None, 0),
        ],
    )


QUALITY_LOG_ROWS = (
    make_quality_log_rows(
        ("FAIL", 100, 2),
        ("FAIL", 80, 5),
        ("PASS", 63, 0),
        ("fail", 70, 1),
        ("FAIL", 0, 3),
    )
    * 2
)
QUALITY_LOG_ROWS += make_quality_log_rows(("FAIL", 9, 1), rule="s")


def test_failure_streaks(run):
    assert_same_rows(
        run("quality_failure_streaks", dq_history=QUALITY_LOG_ROWS),
        [
            (
                "t",
                "r",
                january_timestamp(1),
                january_timestamp(2),
                2,
                5,
                january_timestamp(3),
            ),
            ("t", "r", january_timestamp(5), january_timestamp(5), 1, 3, None),
            ("t", "s", january_timestamp(1), january_timestamp(1), 1, 1, None),
        ],
    )


def test_latest_status(run):
    assert_same_rows(
        run("quality_latest_status", dq_history=QUALITY_LOG_ROWS),
        [
            (
                "t",
                "r",
                "FAIL",
                0,
                3,
                january_timestamp(5),
                -70,
                2,
                5,
                0.2,
                january_timestamp(3),
            ),
            ("t", "s", "FAIL", 9, 1, january_timestamp(1), None, None, 1, 0.0, None),
        ],
    )


def test_volume_drop_to_exactly_80_percent_is_not_flagged(run):
    drops_df = run("quality_volume_drops", dq_history=QUALITY_LOG_ROWS)
    assert_same_rows(
        drops_df,
        [
            ("t", "r", january_timestamp(3), "PASS", 63, 80),
            ("t", "r", january_timestamp(5), "FAIL", 0, 70),
        ],
    )


def test_network_variants(run):
    names = ["Pública", " Pública", "PUBLICA", "estadual", "Estadual", M, None]
    rows = make_result_rows(
        *(("2023", "a", "1", {"no_tp_rede": name}) for name in names)
    )
    variants_df = run("network_name_variants", municipal_results=rows)
    assert_same_rows(
        variants_df, [("PUBLICA", "Pública", 1), ("estadual", "Estadual", 1)]
    )


STUDENT_ROWS = add_row_numbers(
    "record_no",
    make_student_row(1, 3.0, 800.0, 1),
    make_student_row(2, 1.0, 600.0, 0),
    make_student_row(3, None, None, None, in_presenca=0),
    make_student_row(4, 0.0, co_uf=99, co_municipio="b", id_escola=6),
    make_student_row(2, 1.0, 750.0, 1),
    make_student_row(None),
)


def test_resend_impact(run):
    impact_df = run("pupil_resend_impact", pupil_results=STUDENT_ROWS * 2)
    assert_same_rows(impact_df, [(2024, 11, 3, 1, 1, 1, 0), (2024, 99, 1, 0, 0, 0, 0)])


def test_municipal_reconciliation(run):
    published_rows = make_result_rows(
        ("2024", "a", "120", {"pc_avaliados_lp": "90"}), ("2024", "c", "1")
    )
    assert_same_rows(
        run(
            "municipal_rate_reconciliation",
            pupil_results=STUDENT_ROWS,
            municipal_results=published_rows,
        ),
        [
            (2024, "a", M, 3, 200 / 3, 75.0, True, 120.0, 90.0, 45.0),
            (2024, "b", M, 1, 0.0, None, False, None, None, None),
        ],
    )


def test_state_reconciliation(run):
    municipal_rows = make_result_rows(
        ("2023", "a", "40"),
        ("2023", "b", "60"),
        ("2023", "", "99"),
        ("2024", "a", "50"),
        ("2025", "a", "1"),
    )
    state_rows = make_result_rows(
        ("2023", None, "60"),
        ("2024", None, "50.5"),
        ("2025", None, "101"),
        ("2026", None, "0"),
    )
    assert_same_rows(
        run(
            "state_rate_reconciliation",
            municipal_results=municipal_rows,
            state_results=state_rows,
        ).drop("co_uf", "no_tp_rede"),
        [
            (2023, 60.0, 2, 40.0, 60.0, 50.0, "inside"),
            (2024, 50.5, 1, 50.0, 50.0, 50.0, "outside"),
            (2025, None, 1, 1.0, 1.0, 1.0, "no_state_row"),
            (2026, 0.0, 0, None, None, None, "no_municipal_rows"),
        ],
    )


def test_literacy_rollup(run):
    known_state_metrics = (3, 2, 75.0, 750.0)
    unknown_state_metrics = (1, 0, None, None)
    assert_same_rows(
        run("literacy_rollup", pupil_results=STUDENT_ROWS, federal_states=STATES).drop(
            "ano"
        ),
        [
            ("country", None, None, None, 4, 2, 75.0, 750.0),
            ("region", 1, None, None, *known_state_metrics),
            ("region", None, None, None, *unknown_state_metrics),
            ("state", 1, 11, None, *known_state_metrics),
            ("state", None, 99, None, *unknown_state_metrics),
            ("municipality", 1, 11, "a", *known_state_metrics),
            ("municipality", None, 99, "b", *unknown_state_metrics),
        ],
    )


def test_school_rates(run):
    # Weights 3 and 1 give an effective sample size of 4 * 4 / 10 = 1.6.
    center = 0.75 * 1.6 + 1.96**2 / 2
    margin = 1.96 * sqrt(1.6 * 0.75 * 0.25 + 1.96**2 / 4)
    wilson_interval = (
        100 * (center + sign * margin) / (1.6 + 1.96**2) for sign in (-1, 1)
    )
    assert_same_rows(
        run("school_literacy_rates", pupil_results=STUDENT_ROWS),
        [
            (2024, 5, 3, 2, 1.6, 75.0, *wilson_interval),
            (2024, 6, 1, 0, None, None, None, None),
        ],
    )


def test_score_spread_at_percentile_boundaries_and_with_large_weights(run):
    boundary_rows = [
        make_student_row(1, 0.1, 100.0),
        make_student_row(2, 0.4, 200.0),
        make_student_row(3, 0.4, 300.0, id_escola=None),
        make_student_row(4, 0.10004, 400.0),
    ]
    large_weight_rows = [
        make_student_row(student_id, *weight_and_score, co_municipio="b")
        for student_id, weight_and_score in enumerate(
            [(1e24, 1.0), (0.0001, 2.0), (1e24, 3.0)], 5
        )
    ]
    assert_same_rows(
        run(
            "score_spread_by_municipality",
            pupil_results=add_row_numbers(
                "record_no", *boundary_rows, *large_weight_rows
            ),
        ),
        [(2024, "a", 4, 1, 100.0, 200.0, 300.0), (2024, "b", 3, 1, 1.0, 2.0, 3.0)],
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="record 2 is too large"
    ):
        run(
            "score_spread_by_municipality",
            pupil_results=add_row_numbers(
                "record_no", make_student_row(1), make_student_row(2, 1e40)
            ),
        ).collect()


def test_gold_features(run):
    rows = make_result_rows(
        ("2023", "a", "50"),
        ("2024", "a", "60", {"meta_final_2024": "65"}),
        ("2026", "a", "0", {"meta_final_2026": "101"}),
        ("2024", "b", "100"),
        ("2024", "c", "-1"),
    )
    indicator_rows = [
        make_indicator_row("a ", "2022", "93", "200"),
        make_indicator_row("a", "2021", "37", "3"),
        make_indicator_row("a", "2010", "614", "9"),
        make_indicator_row("b", "2022", "93", "X"),
        make_indicator_row("b", "2022", "93", "5"),
    ]
    school_index_row = {
        "co_municipio": "a",
        "no_tp_rede": M,
        "vl_2019": "4",
        "vl_2021": "-",
        "vl_2023": "6",
    }
    gold_df = run(
        "gold_municipal_features",
        municipal_results=rows,
        municipal_stats=add_row_numbers("line_no", *indicator_rows),
        socio_levels=add_row_numbers(
            "line_no",
            socio("a", "4", "30"),
            socio("a", "8", "10", "Rural"),
            socio("a", "1"),
        ),
        school_index=add_row_numbers("line_no", school_index_row),
    )
    context_features = 200.0, None, 15.0, None, 5.0
    assert_same_rows(
        gold_df.drop("no_tp_rede", "co_uf"),
        [
            (2023, "a", 50.0, None, None, *context_features, 4.0),
            (2024, "a", 60.0, 65.0, 50.0, *context_features, 6.0),
            (2026, "a", 0.0, None, None, *context_features, 6.0),
            (2024, "b", 100.0, *[None] * 8),
        ],
    )


def test_target_attainment(run):
    rates_and_targets = [
        ("1", "60", "60"),
        ("9", "50", "60"),
        ("10", "40.1", "50.1"),
        ("2", "49", "53"),
        ("3", "1", ">80"),
    ]
    rows = make_result_rows(
        *(
            ("2024", code, rate, {"meta_final_2024": target})
            for code, rate, target in rates_and_targets
        ),
        ("2023", "1", "5", {"co_uf": None}),
    )
    assert_same_rows(
        run("target_attainment", municipal_results=rows),
        [
            (2024, 11, M, 5, 4, 1, 0.25, 8.0, "10"),
            (2023, None, M, 1, 0, 0, None, None, None),
        ],
    )


def test_target_projection(run):
    rising_rates = ("2023", "a", "50", {"meta_final_2030": "80"}), (
        "2025",
        "a",
        "70",
        {"meta_final_2030": "101"},
    )
    falling_rates = (
        ("2028", "b", "30"),
        ("2029", "b", "26"),
        ("2030", "b", "28", {"meta_final_2030": "80"}),
    )
    assert_same_rows(
        run(
            "target_projection_2030",
            municipal_results=make_result_rows(
                *rising_rates, *falling_rates, ("2023", "c", "1")
            ),
        ),
        [
            ("a", M, 2, 2025, 70.0, 10.0, 100.0, 80.0, 2.0),
            ("b", M, 3, 2030, 28.0, -1.0, 27.0, 80.0, None),
        ],
    )


def test_state_ranks(run):
    rows = make_result_rows(
        *(("2023", code, rate) for code, rate in zip("abc", ["70", "70", "60"])),
        ("2024", "c", "65", {"co_uf": "12"}),
        ("2024", "a", "99", {"co_uf": None}),
        ("2025", "a", "10"),
    )
    assert_same_rows(
        run("state_rank_changes", municipal_results=rows).drop("no_tp_rede"),
        [
            (2023, "a", 11, 70.0, 3, 1, None, None),
            (2023, "b", 11, 70.0, 3, 1, None, None),
            (2023, "c", 11, 60.0, 3, 3, None, None),
            (2024, "c", 12, 65.0, 1, 1, 5.0, 2),
            (2025, "a", 11, 10.0, 1, 1, None, None),
        ],
    )


LEVEL_TABLES = {
    "municipal_results": make_result_rows(
        *(
            ("2024", code, rate)
            for code, rate in zip("abcde", ["10", "30", "20", "60", "99"])
        )
    ),
    "socio_levels": add_row_numbers(
        "line_no", *map(socio, "abcd", ["1", "1.0000001", "2", "4"])
    ),
}


def test_socio_quintiles(run):
    assert_same_rows(
        run("socio_quintile_gap", **LEVEL_TABLES),
        [
            (2024, 1, 2, 1.0, 1.0, 20.0, 40.0),
            (2024, 3, 1, 2.0, 2.0, 20.0, 40.0),
            (2024, 4, 1, 4.0, 4.0, 60.0, 0.0),
        ],
    )


def test_context_correlations(run):
    # Levels 1, 1, 2, 4 against rates 10, 30, 20, 60; their ranks are 1.5, 1.5, 3, 4 and 1, 3, 2, 4.
    missing_features = [
        "population",
        "density",
        "gdp_per_head",
        "farming_share",
        "prior_index",
    ]
    assert_same_rows(
        run("context_correlations", **LEVEL_TABLES),
        [
            (2024, "socio_level", 4, 80 / sqrt(6 * 1400), 3 / sqrt(4.5 * 5)),
            *((2024, feature, 0, None, None) for feature in missing_features),
        ],
    )
