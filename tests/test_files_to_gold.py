"""Tests for the directory and school index loaders and the end-to-end bronze-to-gold pipeline."""

import json

import pytest

from tablerefinery.errors import InputError
from tablerefinery.plans.gold import from_files
from tablerefinery.plans.landing.audit import landing_audit
from tablerefinery.plans.silver import directories
from tablerefinery.plans.specs import SCHOOL_INDEX
from tablerefinery.plans.workbooks import context
from tablerefinery.sinks.warehouse import QUALITY_LOG
from tablerefinery.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.files import build_zip, build_workbook
from tests.support.tables import make_landed_file_rows, manifest, read_snapshot

M = "Municipal"
NETWORK_HEADER = ["CO_MUNICIPIO", "NO_TP_REDE"]


def encode_json_array(*elements):
    return json.dumps(elements).encode()


def read_snapshot_names(warehouse, table):
    return {name for name, _ in collect_tuples(read_snapshot(warehouse, table))}


def test_sample_directories_and_school_index_match_reference(spark, sample_dir):
    assert_same_rows(
        directories.directory_json_load(spark, sample_dir),
        brute_force.directory_rows(sample_dir),
    )
    assert_same_rows(
        context.school_index_archive_load(spark, sample_dir),
        brute_force.school_index_rows(sample_dir),
    )


def test_sample_gold_table_matches_reference(spark, sample_dir):
    gold_df = from_files.bronze_to_gold(spark, sample_dir)
    assert_same_rows(gold_df, brute_force.gold_rows(sample_dir))
    assert not gold_df.dropna().isEmpty()


def test_loaders_return_empty_tables_without_input_files(spark, empty_dir):
    assert collect_tuples(directories.directory_json_load(spark, empty_dir)) == []
    assert collect_tuples(context.school_index_archive_load(spark, empty_dir)) == []


def test_directory_load_parses_ids_applies_fallbacks_and_deduplicates(
    spark, tables, warehouse
):
    microregion = {
        "id": " 07",
        "nome": " Micro ",
        "mesorregiao": {"id": 8.0, "nome": "Meso", "UF": {"id": "-1"}},
    }
    immediate_region = {"regiao-imediata": {"regiao-intermediaria": {"UF": {"id": 12}}}}
    files = {
        "municipios_b.json": encode_json_array(
            {"id": 1, "nome": "Later"},
            {"id": 2, "nome": "", "microrregiao": "no object"},
        ),
        "municipios_a.json": encode_json_array(
            {"id": 1},
            {"id": "001", "nome": " Sé", "microrregiao": microregion}
            | immediate_region,
            {"id": 3.5, "nome": "x"},
        ),
        "estados_a.json": encode_json_array(
            {"id": 1, "nome": "Alfa", "sigla": "AA", "regiao": {"id": -4, "sigla": "N"}}
        ),
        "municipios_0.json": encode_json_array({"id": 1, "nome": "Invalid"}) + b" junk",
        "estados_b.json": b'[{"id":2,"nome":"B","regiao":{"id":5,"id":6}},{"id":99999999999999999999,"nome":"C"}]',
        "estados_c.json": b'[{"id":1e2,"nome":"D"},{"id":true,"nome":"E"},{"id":7,"nome":null}]',
        "Municipios_c.json": encode_json_array({"id": 9, "nome": "Other case"}),
    }
    data_dir = tables(context_files=make_landed_file_rows(files))

    assert_same_rows(
        directories.directory_json_load(spark, data_dir, warehouse),
        [
            (
                "municipality",
                1,
                "Sé",
                12,
                7,
                "Micro",
                None,
                "Meso",
                *[None] * 4,
                "municipios_a.json",
            ),
            ("municipality", 2, "", *[None] * 9, "municipios_b.json"),
            ("state", 1, "Alfa", *[None] * 5, "AA", -4, "N", None, "estados_a.json"),
            ("state", 2, "B", *[None] * 6, 6, None, None, "estados_b.json"),
        ],
    )
    assert read_snapshot_names(warehouse, directories.INVALID_DIRECTORY_FILES) == {
        "municipios_0.json"
    }
    for table, raw_table in (
        (directories.MUNICIPALITY_DIRECTORY, "municipalities"),
        (directories.STATE_DIRECTORY, "federal_states"),
    ):
        assert (
            warehouse.read(table).drop("_source_file").dtypes
            == read_table(spark, data_dir, raw_table).dtypes
        )


def test_school_index_deduplicates_by_archive_then_member_order_and_keeps_extra_columns(
    spark, tables, warehouse
):
    header = [*NETWORK_HEADER, "VL_2019", "NOTE"]
    members = [
        (
            "b.XLSX",
            build_workbook(
                header, [1, M, 9], ["01", M, "5,4", 3], [None, M, 1], [2, " ", 1]
            ),
        ),
        ("a.xlsx", build_workbook(header, [1, M, 0])),
        ("a.xlsx", build_workbook([*NETWORK_HEADER, "VL_2025"], [1, f" {M}", "inf"])),
        ("../up.xlsx", build_workbook(header, [3, M, 1])),
        ("junk.xlsx", b"junk"),
        ("inner.zip", build_zip([("c.xlsx", build_workbook(header, [4, M, 1]))])),
    ]
    files = {
        "indice_escolar_2.zip": build_zip(
            [("0.xlsx", build_workbook(header, [1, M, 7], [5, M, 12.5, "x"]))]
        ),
        "indice_escolar_1.ZIP": build_zip(members),
        "indice_escolar_0.zip": b"",
    }
    assert_same_rows(
        context.school_index_archive_load(
            spark, tables(context_files=make_landed_file_rows(files)), warehouse
        ),
        [
            (
                "1",
                M,
                None,
                None,
                None,
                None,
                float("inf"),
                "indice_escolar_1.ZIP",
                "a.xlsx",
                3,
            ),
            ("01", M, *[None] * 5, "indice_escolar_1.ZIP", "b.XLSX", 4),
            ("5", M, None, 12.5, None, None, None, "indice_escolar_2.zip", "0.xlsx", 4),
        ],
    )
    assert_same_rows(
        warehouse.read(SCHOOL_INDEX.table).select("note"), zip([None, "3", "x"])
    )
    assert read_snapshot_names(warehouse, context.UNREADABLE_INDEX_FILES) == {
        "indice_escolar_0.zip",
        "indice_escolar_1.ZIP/junk.xlsx",
    }


def test_bronze_to_gold_is_rerunnable_and_preserves_output_on_failure(
    spark, tables, warehouse
):
    def encode_stats(*rows):
        return encode_json_array(
            {}, *(dict(zip(["D1C", "D2C", "D3C", "V"], row)) for row in rows)
        )

    csv_header = "ANO;ID_ALUNO;CO_MUNICIPIO;NO_TP_REDE;IN_PRESENCA;VL_PESO;VL_PROFICIENCIA;IN_ALFABETIZADO\n"
    socio_header = [*NETWORK_HEADER, "LOCALIZACAO", "QT_ALUNOS", "MEDIA_NIVEL"]
    files = {
        "resultados_municipios_1.xlsx": build_workbook(
            [
                "ANO",
                "CO_UF",
                *NETWORK_HEADER,
                "PC_ALUNO_ALFABETIZADO",
                "META_FINAL_2024",
            ],
            *(
                [2024, 11, 1, M, 60, 65],
                [2023, 11, 1, M, 50],
                [2024, 11, 2, M, 0, 101],
                [2024, 11, 3, M, "-"],
            ),
        ),
        "microdados_1.zip": build_zip(
            [
                ("b.csv", f"{csv_header}2024;1;1;{M};1;9;1;0\n2024;2;1;{M};1;1;1;0"),
                ("a.csv", f"{csv_header}2024;1;1;{M};1;3;1;1"),
            ]
        ),
        "censo_b.json": encode_stats(
            ("1", "93", "2022", "999"),
            ("2", "93", "2010", "5"),
            ("2", "93", "2022", "X"),
        ),
        "censo_a.json": encode_stats(
            ("1", "93", "2010", "7"),
            ("1 ", "93", "2022", "200"),
            ("1", "93", None, "8"),
        ),
        "pib_municipal_a.json": encode_stats(
            ("1", "37", "2019", "3"), ("2", "37", "2021", "3")
        ),
        "nivel_socio_b.XLSX": build_workbook(
            socio_header, [1, M, "Urbana", 99, 1], [1, M, "Rural", 10, 8]
        ),
        "nivel_socio_a.xlsx": build_workbook(socio_header, [1, M, "Urbana", 30, 4]),
        "nivel_socio_c.xlsx": b"junk",
    }
    context_files = {
        "municipios_a.json": encode_json_array(
            {"id": 1, "nome": "Sé", "microrregiao": {"mesorregiao": {"nome": "Meso"}}}
        ),
        "indice_escolar_1.zip": build_zip(
            [
                (
                    "a.xlsx",
                    build_workbook(
                        [*NETWORK_HEADER, "VL_2019", "VL_2021", "VL_2023"],
                        [1, M, 4, "inf", 6],
                    ),
                )
            ]
        ),
    }
    manifest_names = [*list(files)[:2], "censo_late.json"]
    expected = [
        (2024, "1", M, 11, 60.0, 65.0, 2, 75.0, 200.0, 15.0, 5.0, 6.0, "Sé", "Meso"),
        (2023, "1", M, 11, 50.0, None, 0, None, 200.0, 15.0, 5.0, 4.0, "Sé", "Meso"),
        (2024, "2", M, 11, 0.0, None, 0, *[None] * 7),
    ]

    def write_inputs(*names):
        return tables(
            source_manifest=manifest(*names),
            bronze_files=make_landed_file_rows(files),
            context_files=make_landed_file_rows(context_files),
        )

    for run_count in (1, 2):
        gold_df = from_files.bronze_to_gold(
            spark, write_inputs(*manifest_names), warehouse
        )
        assert_same_rows(gold_df, expected)
        assert warehouse.read(QUALITY_LOG).count() == 2 * run_count
    assert (
        landing_audit(spark, write_inputs(*manifest_names), warehouse)
        .filter("pending_archive")
        .isEmpty()
    )
    assert read_snapshot_names(warehouse, from_files.MISSING_FILES_TABLE) == {
        "censo_late.json"
    }
    assert read_snapshot_names(warehouse, context.UNREADABLE_SOCIO_FILES) == {
        "nivel_socio_c.xlsx"
    }

    with pytest.raises(InputError, match="resultados_municipios_2.xlsx"):
        from_files.bronze_to_gold(
            spark,
            write_inputs(*manifest_names, "resultados_municipios_2.xlsx"),
            warehouse,
        )
    assert_same_rows(
        warehouse.read(from_files.RESULTS_TABLE).select(gold_df.columns), expected
    )
