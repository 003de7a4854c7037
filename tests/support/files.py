"""Build small archives and workbooks in memory."""

import io
import warnings
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell styles 0 to 3: general, a built-in date, a custom date, and a number whose unit contains date format characters.
_STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


class RawXmlCell(str):
    """A cell given as its attributes and content, for example `t="e"><v>#REF!</v>`."""


def build_zip(
    members: Iterable[tuple[str, bytes | str]], compression: int = ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with the members in the given order. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with (
        warnings.catch_warnings(action="ignore"),
        ZipFile(buffer, "w", compression) as archive,
    ):
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="link{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def _build_cell_xml(value: object, shared_strings: list[str]) -> str:
    match value:
        case RawXmlCell():
            return value
        case bool():
            return f't="b"><v>{int(value)}</v>'
        case datetime():
            return (
                f's="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>'
            )
        case str():
            shared_strings.append(value)
            return f't="s"><v>{len(shared_strings) - 1}</v>'
    return f"><v>{value}</v>"


def build_workbook_from_xml(
    sheet_data: str, shared_strings: Sequence[str] = (), properties: str = ""
) -> bytes:
    """Build a workbook with `sheet_data` in its first sheet. A decoy sheet sorts first by file name and ID."""
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="link1"/><sheet name="Notes" sheetId="1" r:id="link0"/>'
    workbook_xml = f"{properties}<sheets>{sheets_xml}</sheets>"
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    decoy_sheet_data = '<row r="3"><c r="A3"><v>1999</v></c></row>'
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{workbook_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{decoy_sheet_data}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NS}">{_STYLES_XML}</styleSheet>',
    }
    return build_zip(parts.items())


def build_workbook(header: Sequence, *rows: Sequence, properties: str = "") -> bytes:
    """Build a workbook with a title row, a header row and data rows. Cells set to None are omitted."""
    shared_strings, sheet_data = [], ""
    for row_no, values in enumerate([["Title"], header, *rows], start=1):
        non_null_cells = [
            (chr(ord("A") + index), value)
            for index, value in enumerate(values)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{letter}{row_no}" {_build_cell_xml(value, shared_strings)}</c>'
            for letter, value in non_null_cells
        )
        sheet_data += f'<row r="{row_no}">{cells_xml}</row>' if cells_xml else ""
    return build_workbook_from_xml(sheet_data, shared_strings, properties)
