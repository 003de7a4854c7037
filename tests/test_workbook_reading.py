"""Tests for workbook decoding and inspection."""

from collections import Counter, defaultdict
from datetime import datetime
from fnmatch import fnmatchcase

import pytest

from tablerefinery.plans.workbooks import inspection, steps
from tablerefinery.sources.tables import MEASURES
from tablerefinery.sources.workbooks import read_workbooks
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.files import (
    RawXmlCell,
    build_zip,
    build_workbook,
    build_workbook_from_xml,
)
from tests.support.tables import create_dataframe, read_snapshot


def decode(spark, content):
    return read_workbooks(
        create_dataframe(spark, "nome string, content binary", [("a.xlsx", content)])
    ).collect()


def test_decodes_all_cell_types(spark):
    expected_by_input = {
        " shared é ": ("text", " shared é "),
        RawXmlCell(
            't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></is>'
        ): ("text", "rich"),
        RawXmlCell('t="str"><f>A1</f><v>0012</v>'): ("text", "0012"),
        RawXmlCell("><f>1/8</f><v>1.25E-1</v>"): ("float", "0.125"),
        80.0: ("int", "80"),
        9007199254740993: ("int", "9007199254740993"),
        False: ("bool", "False"),
        datetime(2026, 1, 30, 18, 0, 1): ("datetime", "2026-01-30 18:00:01"),
        RawXmlCell('s="2"><v>59</v>'): ("datetime", "1900-02-28 00:00:00"),
        RawXmlCell('t="d"><v>2024-02-29T08:30:00Z</v>'): (
            "datetime",
            "2024-02-29 08:30:00",
        ),
        RawXmlCell('s="3"><v>2.5</v>'): ("float", "2.5"),
        "-": ("text", "-"),
        " ": ("text", " "),
        "na": ("text", "na"),
    }
    null_inputs = [
        "",
        "NA",
        "null",
        RawXmlCell('t="e"><v>#REF!</v>'),
        RawXmlCell("><f>A1</f>"),
        RawXmlCell('s="1"><v>1e12</v>'),
    ]
    _, row = decode(spark, build_workbook(["A"], [*expected_by_input, *null_inputs]))
    assert [(cell.kind, cell.cell) for cell in row.cells] == list(
        expected_by_input.values()
    )


def test_supports_1904_date_system(spark):
    _, row = decode(
        spark,
        build_workbook(
            ["A"],
            [RawXmlCell('s="1"><v>1.5</v>')],
            properties='<workbookPr date1904="1"/>',
        ),
    )
    assert row.cells[0].cell == "1904-01-02 12:00:00"


def test_headers_are_normalized_to_unique_names(spark):
    header_row, _ = decode(
        spark,
        build_workbook(
            [" X\t", None, "X", " ", "X.1", "X", 2024, "NA"], [None] * 9 + [1]
        ),
    )
    expected = [
        "X",
        "Unnamed: 1",
        "X.2",
        "Unnamed: 3",
        "X.1",
        "X.3",
        "2024",
        "NA",
        "Unnamed: 8",
        "Unnamed: 9",
    ]
    assert [cell.header for cell in header_row.cells] == expected


def test_drops_only_trailing_blank_rows(spark):
    rows = decode(
        spark,
        build_workbook(
            ["A"],
            [],
            [1],
            [],
            [RawXmlCell('s="3">')],
            [2],
            [""],
            [RawXmlCell('s="3">')],
        ),
    )
    assert [(row.sheet_row, len(row.cells)) for row in rows[1:]] == [
        (3, 0),
        (4, 1),
        (5, 0),
        (6, 0),
        (7, 1),
    ]


def test_rows_and_cells_without_references_are_numbered_sequentially(spark):
    sheet_xml = (
        '<row/><row/><row><c><v>1</v></c><c r="AA3"><v>2</v></c><c><v>3</v></c></row>'
    )
    _, row = decode(spark, build_workbook_from_xml(sheet_xml))
    assert (row.sheet_row, [cell.column_no for cell in row.cells]) == (3, [0, 26, 27])


def test_reads_all_rows_when_sheet_exceeds_batch_size(spark):
    rows = decode(spark, build_workbook(["N"], *([number] for number in range(10_000))))
    assert [row.cells[0].cell for row in rows[1:]] == [
        str(number) for number in range(10_000)
    ]


# Synthetic, deliberately corrupt inputs. The last two fail only after valid rows have been parsed.
@pytest.mark.parametrize(
    "content",
    [
        b"",
        build_zip([("notes.txt", "no workbook")]),
        build_workbook_from_xml('<row r="3"><c><v>1</v></c></row><row'),
        build_workbook(["A"], [1], [RawXmlCell('t="s"><v>99</v>')]),
    ],
    ids=["empty", "other archive", "broken xml", "unknown string"],
)
def test_unreadable_workbook_returns_single_error_row(spark, content):
    (row,) = decode(spark, content)
    assert row.error and row.cells is None


def test_scan_returns_all_cells_and_reports_unreadable_workbooks(
    spark, data_dir, warehouse
):
    files = brute_force.read_landed_files(data_dir)
    sheets = {
        name: brute_force.read_first_sheet(files[name])
        for name in files
        if name.lower().endswith(".xlsx")
    }
    expected = [
        (name, row_no, sheet.headers.index(header), header, kind)
        + ((float(text), None) if kind in ("int", "float") else (None, text))
        for name, sheet in sheets.items()
        if sheet
        for row_no, cells in sheet.rows.items()
        for header, (kind, text) in cells.items()
    ]
    assert_same_rows(inspection.workbook_scan(spark, data_dir, warehouse), expected)
    unreadable_df = read_snapshot(warehouse, inspection.UNREADABLE_WORKBOOKS).select(
        "nome"
    )
    assert_same_rows(
        unreadable_df, [(name,) for name, sheet in sheets.items() if not sheet]
    )


def get_cell_kinds_by_header(sheets):
    kind_counts = defaultdict(Counter)
    for sheet in sheets.values():
        for header in sheet.headers:
            kind_counts[header].update(
                cells[header][0] for cells in sheet.rows.values() if header in cells
            )
    return kind_counts


def test_union_schema(spark, data_dir):
    sheets = brute_force.read_listed_sheets(data_dir)
    declared_types = {
        "ANO": "bigint",
        "CO_UF": "bigint",
        "CO_MUNICIPIO": "string",
        "NO_TP_REDE": "string",
    }
    declared_types |= {measure.upper(): "double" for measure in MEASURES}
    inferred_types = {
        "int": "bigint",
        "float": "double",
        "float int": "double",
        "bool": "boolean",
        "datetime": "timestamp",
    }
    expected = []
    for position, (header, kinds) in enumerate(
        get_cell_kinds_by_header(sheets).items(), start=1
    ):
        source_files = [
            name for name, sheet in sheets.items() if header in sheet.headers
        ]
        stored_type = declared_types.get(header) or inferred_types.get(
            " ".join(sorted(kinds)), "string"
        )
        expected.append(
            (
                header,
                position,
                source_files[0],
                len(source_files),
                len(sheets) - len(source_files),
                kinds.total(),
                stored_type,
            )
        )
    assert_same_rows(inspection.workbook_union_schema(spark, data_dir), expected)


def compute_preflight_metrics(sheet):
    if sheet is None:
        return None, None, None, "unreadable"
    row_count = sum(map(bool, sheet.rows.values()))
    missing_headers = ",".join(
        name
        for name in ("ANO", "CO_UF", "CO_MUNICIPIO", "NO_TP_REDE")
        if name not in sheet.headers
    )
    raw_values = [
        cells[name][1]
        for cells in sheet.rows.values()
        for name in ("ANO", "CO_UF")
        if name in cells
    ]
    invalid_count = sum(
        brute_force.number(text) is not None and brute_force.integer(text) is None
        for text in raw_values
    )
    statuses = {
        "missing_headers": missing_headers,
        "bad_integers": invalid_count,
        "empty": not row_count,
        "ok": True,
    }
    return (
        row_count,
        missing_headers,
        invalid_count,
        next(status for status, applies in statuses.items() if applies),
    )


def test_preflight(spark, data_dir):
    manifest_names = brute_force.read_manifest_names(data_dir)
    expected = [
        (
            name,
            name in manifest_names,
            *compute_preflight_metrics(brute_force.read_first_sheet(content)),
        )
        for name, content in brute_force.read_landed_files(data_dir).items()
        if fnmatchcase(name, brute_force.MUNICIPAL_PATTERN)
    ]
    assert_same_rows(inspection.workbook_preflight(spark, data_dir), expected)


def test_header_steps(spark, awkward_dir):
    sheets = brute_force.read_listed_sheets(awkward_dir)
    expected_headers = [
        (name, *column)
        for name, sheet in sheets.items()
        for column in enumerate(sheet.headers)
    ]
    assert_same_rows(steps.trimmed_headers(spark, awkward_dir), expected_headers)
    expected_profile = [
        (
            header,
            kinds.total(),
            ",".join(sorted(kinds)),
            len({kind.replace("int", "float") for kind in kinds}) > 1,
        )
        for header, kinds in get_cell_kinds_by_header(sheets).items()
    ]
    assert_same_rows(steps.header_kinds(spark, awkward_dir), expected_profile)


def test_row_steps(spark, awkward_dir):
    parsers = dict.fromkeys(["ANO", "LEVEL"], lambda text: text)
    union_df = steps.united_workbooks(spark, awkward_dir).select(
        "ano", "level", "_source_file"
    )
    assert_same_rows(
        union_df,
        brute_force.typed_sheet_rows(
            awkward_dir, brute_force.MUNICIPAL_PATTERN, parsers
        ),
    )
    expected_rows = brute_force.deduplicate_by_key(
        brute_force.municipal_sheet_rows(awkward_dir)
    )[:20]
    preview_df = steps.build_preview(spark, awkward_dir).select(
        "ano", "co_uf", "co_municipio", "no_tp_rede"
    )
    assert collect_tuples(preview_df) == [row[:4] for row in expected_rows]
