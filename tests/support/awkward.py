"""Small raw test tables with far more dirty data and skew than production inputs.

All values are synthetic, and much of the text is deliberately malformed.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tablerefinery.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tablerefinery.sources.tables import INDEX_EDITIONS, MEASURES
from tests.support.files import RawXmlCell, build_zip, build_workbook
from tests.support.tables import make_landed_file_rows, manifest, utc

# Simulate large inputs: lower the hot key threshold to a few rows and disable broadcast joins.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS.key: 3,
    BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

YEARS = ["2023", "2024", "2025"] * 5 + [
    "2023.0",
    " 2.024e3\t",
    "2027",
    "2031",
    "nota",
    "",
    None,
    "\x1c2025",
]
STATES = ["11", "12", "13"] * 4 + ["11.0", "99", "-", None]
CODES = [f"1{number:02}" for number in range(24)] + [
    " 100",
    "101\xa0",
    "\x1f102",
    "0100",
    "",
    " ",
    None,
]
NETWORKS = ["Municipal", "Estadual"] * 6 + [
    "MUNICIPAL",
    " Municipal\n",
    "Pública",
    "Pu\N{COMBINING ACUTE ACCENT}blica",
]
NETWORKS += ["", None]
NAMES = [
    "São Bento",
    "SAO BENTO ",
    "Sao Bent",
    "Sao Pento",
    "Xão Bento",
    "Itá",
    "Ita",
    "Itu",
    "It",
    "I",
    "",
    " ",
    None,
]
NAMES += [
    "Nova Esperança do Sul",
    "Nova Esperanca do Sol",
    "Nova Esperanca do Suul",
    "Nova Espreanca do Sul",
]
INVALID_NUMBERS = [
    "-",
    " - ",
    ">80",
    "<5",
    "80%",
    "55,3",
    "-1,5 ",
    "NaN",
    "1d",
    "0x1p3",
    "1_000",
    "",
    "\xa0",
    "５",
    "7\x85",
    None,
]
EDGE_CASE_NUMBERS = [
    "inf",
    "-Infinity",
    "1e3",
    "-4",
    "7.",
    ".5",
    "+80",
    "80.0",
    "0",
    "100",
    "6543.2",
]
CELLS = {
    "WHOLE": [("int", "3"), ("int", "-12"), ("int", "x")],
    "PARTS": [("int", "3"), ("float", "2.5"), ("float", "1d")],
    "FLAG": [("bool", "True"), ("bool", "False"), ("bool", "yes")],
    "WHEN": [
        ("datetime", "2026-01-30 18:00:00"),
        ("datetime", "2026-02-30 00:00:00"),
        ("datetime", "soon"),
    ],
    "MIXED": [("int", "3"), ("text", "0012"), ("text", None), (None, "4")],
    "mixed": [("bool", "True"), ("int", "1")],
}


def _random_number(rng: Random, high: float = 100) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
    return str(round(rng.triangular(0, high), rng.choice([0, 1])))


def _skewed_choice(rng: Random, choices: list) -> object:
    """Pick a random value, returning the first choice over a third of the time to simulate skew."""
    return choices[0] if rng.random() < 0.35 else rng.choice(choices)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _make_extras(rng: Random) -> list[dict | None] | None:
    entries = [None, {"header": None, "kind": "int", "cell": "1"}]
    for header in rng.choices(list(CELLS), k=3):
        kind, cell = rng.choice(CELLS[header])
        entries.append(
            {"header": header + rng.choice(["", "", "\t"]), "kind": kind, "cell": cell}
        )
    return rng.choice([None, [], entries, entries[2:]])


def _make_sheet_rows(rng: Random, files: int, rows_per_file: int) -> list[dict]:
    rows = []
    for file_no in range(1, files + 1):
        landed_at = utc(2026, 1, 1) + timedelta(
            hours=rng.choice([-9000, -25, -1, 0, 1, 2, 26, 4000])
        )
        for row_no in range(3, 3 + rows_per_file):
            lineage = {
                "file_no": file_no,
                "sheet_row": row_no,
                "source_file": f"f{-file_no % 7}.xlsx",
            }
            cells = {
                "ano": rng.choice(YEARS),
                "co_uf": _skewed_choice(rng, STATES),
                "sg_uf": rng.choice(["AA ", None]),
                "co_municipio": _skewed_choice(rng, CODES),
                "no_municipio": rng.choice(NAMES),
                "no_tp_rede": rng.choice(NETWORKS),
                "extras": _make_extras(rng),
            } | {measure: _random_number(rng) for measure in MEASURES}
            rows.append(
                lineage
                | {"landed_at": landed_at}
                | (cells if rng.random() < 0.95 else {})
            )
    return _with_duplicates(rng, rows)


def _make_pupil_records(rng: Random) -> list[dict]:
    rows = [
        {
            "record_no": record_no,
            "received_at": utc(2025, 1, 1) + timedelta(days=rng.randrange(90)),
            "ano": rng.choice([2023, 2024, 2025] * 5 + [None]),
            "id_aluno": _skewed_choice(rng, [*range(400), None]),
            "co_uf": rng.choice([11, 11, 12, 13, 99, None]),
            "co_municipio": _skewed_choice(rng, CODES),
            "id_escola": rng.choice([*range(12), None]),
            "no_tp_rede": rng.choice(NETWORKS),
            "in_presenca": rng.choice([1] * 12 + [0, 2, None]),
            "vl_peso": rng.choice(
                [1.0, 1.25, 0.1, 2.34567] * 6
                + [0.0, -1.0, 2e-5, math.inf, math.nan, None]
            ),
            "vl_proficiencia": rng.choice(
                [*map(float, range(600, 800, 5)), -math.inf, math.nan, None]
            ),
            "in_alfabetizado": rng.choice([0, 1] * 8 + [9, None]),
        }
        for record_no in range(1500)
    ]
    return _with_duplicates(rng, rows)


def _make_numbered_rows(count: int, make_row) -> list[dict]:
    return [{"line_no": count - index} | make_row() for index in range(count)]


def _make_context_tables(rng: Random) -> dict[str, list[dict]]:
    def make_network_key() -> dict:
        return {
            "co_municipio": _skewed_choice(rng, CODES),
            "no_tp_rede": rng.choice(NETWORKS),
        }

    def make_stats_row() -> dict:
        variable = rng.choice(
            ["37", "516", "520", "528", "6574", "93", "6318", "614", " 37", None]
        )
        period = rng.choice(["2021", "2022"] * 4 + ["2019", None])
        return {
            "d1c": _skewed_choice(rng, CODES),
            "d2c": variable,
            "d3c": period,
            "v": _random_number(rng),
        }

    def make_socio_level_row() -> dict:
        location = rng.choice(["Urbana", " Urbana", "Rural", "", None])
        return make_network_key() | {
            "localizacao": location,
            "qt_alunos": _random_number(rng),
            "media_nivel": _random_number(rng, 9),
        }

    def make_school_index_row() -> dict:
        return make_network_key() | {
            f"vl_{edition}": _random_number(rng, 10) for edition in INDEX_EDITIONS
        }

    microregion = {"id": 1, "nome": " Vale", "mesorregiao": {"id": 2, "nome": "Serra"}}
    return {
        "municipal_stats": _make_numbered_rows(1500, make_stats_row),
        "socio_levels": _make_numbered_rows(300, make_socio_level_row),
        "school_index": _make_numbered_rows(120, make_school_index_row),
        "federal_states": [
            {
                "id": state,
                "sigla": f"S{state}",
                "nome": f"State {state}",
                "regiao": {"id": state // 13, "nome": "R"},
            }
            for state in (11, 12, 13)
        ],
        "municipalities": [
            {
                "co_municipio": f"1{number:02}",
                "nome": rng.choice([name for name in NAMES if name is not None]),
                "co_uf": rng.choice([11, 11, 12, 99, None]),
                "microrregiao": rng.choice(
                    [microregion, microregion | {"mesorregiao": None}, None]
                ),
            }
            for number in range(2, 30)
        ],
    }


def _make_quality_history(rng: Random) -> list[dict]:
    rows = [
        {
            "table_name": (
                _skewed_choice(rng, ["big", "Big", "big ", "small"]) if hour else "new"
            ),
            "rule": rng.choice(["completude_chaves", "unicidade_chave"]),
            "status": rng.choice(["FAIL"] * 6 + ["PASS", "PASS", "fail"]),
            "records_checked": rng.randrange(1000),
            "failures": rng.randrange(50),
            "run_at": utc(2025, 1, 1) + timedelta(hours=hour),
        }
        for hour in range(300)
    ]
    return _with_duplicates(rng, rows)


def _make_result_workbook(rng: Random) -> bytes:
    columns = {
        "ANO": [2023, 2024, 2025.0, "2024 ", "nota", True, None],
        " CO_UF\n": [11, "12", "-", None],
        "CO_MUNICIPIO": [100, 101.0, "0100", " 101", "NA", " ", 1.5, None],
        "NO_TP_REDE": ["Municipal", "Estadual\xa0", "null", None],
        "PC_ALUNO_ALFABETIZADO": [
            64.5,
            80,
            "55,3",
            "7.",
            RawXmlCell('t="e"><v>#DIV/0!</v>'),
            datetime(2024, 5, 1),
        ],
        "META_FINAL_2030": [80, ">80"],
        "LEVEL": [3, 2.5, "-"],
        "SEEN": [datetime(2026, 1, 30, 18, 0, 1), None],
    }
    header = rng.sample(list(columns), k=rng.choice([7, 8]))
    rows = (
        [rng.choice(columns[name]) for name in header] if rng.random() < 0.9 else []
        for _ in range(30)
    )
    return build_workbook(header, *rows)


def _make_microdata(rng: Random) -> bytes:
    columns = {
        "ANO": ["2023", "2024.0", "2024.5", ""],
        " id_aluno": ["7", "9007199254740993", "9" * 20],
        "Co_Municipio\xa0": ["100", "\x85101 ", " ", ""],
        "NO_TP_REDE": ["Pública", '"Municipal'],
        "IN_PRESENCA": ["1", "0", "3000000000", "sim"],
        "VL_PESO": ["1.5", "1,5", "inf", "NaN"],
        "CADERNO": ["8"],
    }
    header = rng.sample(list(columns), k=6)
    lines = [header] + [
        [rng.choice(columns[name]) for name in header] for _ in range(12)
    ]
    lines[3:3] = [[], ["2023"], ["1"] * 9]
    return rng.choice(["\n", "\r\n"]).join(map(";".join, lines)).encode(
        "latin-1"
    ) + rng.choice([b"", b"\n"])


def _make_bronze_tables(rng: Random) -> dict[str, list[dict]]:
    workbooks = {
        f"resultados_municipios_{name}.xlsx": _make_result_workbook(rng)
        for name in ("b", "a", "c (2)")
    }
    stats_records = [
        {"D1C": "label"},
        {"D1C": " 100", "D2C": "37 ", "V": "1e3"},
        {"V": "...", "X": "1"},
        {},
    ]
    unsafe_members = [
        ("a/", ""),
        ("a/x", "old"),
        ("../up", "1"),
        ("/root", "22"),
        ("a/v1..2", ""),
        ("a/x", "newer"),
    ]
    files = workbooks | {
        "resultados_municipios_draft.xlsx": build_workbook(
            ["ANO", "CO_UF"], [2024.5, "inf"], [], ["NA"]
        ),
        "resultados_municipios_cut.xlsx": _make_result_workbook(rng)[:300],
        "Resultados_municipios_d.XLSX": _make_result_workbook(rng),
        "microdados_1.zip": build_zip(
            [
                ("a.csv", "old"),
                ("b.CSV", _make_microdata(rng)),
                ("a.csv", _make_microdata(rng)),
            ]
        ),
        "microdados_2.ZIP": build_zip(
            [
                ("d/c.csv", _make_microdata(rng)),
                ("empty.csv", ""),
                ("notes.txt", "a\nb"),
            ]
        ),
        "microdados_3.zip": b"not an archive",
        "anexos é.v1.Zip": build_zip(
            [*unsafe_members, ("inner.zip", build_zip([("inside", "1")]))]
        ),
        "anexos_done.zip": build_zip([*unsafe_members, ("b", "bb"), ("c", "ccc")]),
        "anexos_cut.zip": build_zip(unsafe_members)[:-30],
        "_empty.zip": build_zip([]),
        "censo_1.json": json.dumps(stats_records).encode(),
        "copy of censo_1.json": json.dumps(stats_records).encode(),
        "pib_municipal_1.json": json.dumps(stats_records, indent=1).encode(),
        "pib_municipal_2.json": json.dumps(stats_records).encode()[:-1],
        "censo_2.json": b"",
        "blank.txt": b"",
    }
    extracted_files = [
        ("anexos_done", "a/x", 3),
        ("anexos_done", "b", 2),
        ("anexos_done", "c", None),
        ("anexos_done", "z", 1),
    ]
    extracted_files += [
        ("microdados_2", None, None),
        ("anexos_cut", "a/x", 5),
        ("orphan", "a", 1),
    ]
    manifest_names = [
        *workbooks,
        "anexos é.v1.Zip",
        "microdados_2.ZIP",
        "microdados_3.zip",
        "_empty.zip",
        "blank.txt",
    ]
    return {
        "source_manifest": manifest(*manifest_names, "never.zip", *reversed(workbooks)),
        "bronze_files": make_landed_file_rows(files),
        "extracted_files": [
            {
                "folder": folder,
                "member_path": path,
                "size_bytes": size,
                "written_at": utc(2025, 2, 1),
            }
            for folder, path, size in extracted_files
        ],
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    rng = Random(seed)
    return {
        "municipal_results": _make_sheet_rows(rng, files=12, rows_per_file=90),
        "state_results": _make_sheet_rows(rng, files=3, rows_per_file=20),
        "pupil_results": _make_pupil_records(rng),
        "dq_history": _make_quality_history(rng),
        **_make_context_tables(rng),
        **_make_bronze_tables(rng),
    }
