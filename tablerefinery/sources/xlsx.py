"""Stream cell values from an XLSX workbook's XML. Spark has no built-in reader for this format."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache, reduce
from string import ascii_uppercase, digits
from typing import BinaryIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {str(format_id) for format_id in (*range(14, 23), *range(45, 48))}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

Cell = tuple[int, str, str]


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _iter_elements(package: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield each element with the given tag, clearing it after use to free memory."""
    with package.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    format_ids = _DATE_FORMAT_IDS | {
        custom_format.get("numFmtId")
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[dmyhs]", _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in format_ids
    }


def _column_no(letters: str) -> int:
    return (
        reduce(
            lambda acc, letter: 26 * acc + ascii_uppercase.index(letter) + 1,
            letters.upper(),
            0,
        )
        - 1
    )


class FirstSheet:
    """Reader for the first sheet in tab order that resolves shared strings and cell styles."""

    def __init__(self, stream: BinaryIO):
        self._package = package = ZipFile(stream)
        workbook_part = _read_relationships(package, "")["officeDocument"]
        workbook = fromstring(package.read(workbook_part))
        parts = _read_relationships(package, workbook_part)
        self._namespace = workbook.tag.removesuffix("workbook")
        self._value_tag = f"{self._namespace}v"
        self._column_no = cache(_column_no)
        sheet = workbook.find("{*}sheets/{*}sheet")
        self._part = parts[
            {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
        ]
        self._strings, self._date_styles = [], set()
        if "sharedStrings" in parts:
            items = _iter_elements(
                package, parts["sharedStrings"], f"{self._namespace}si"
            )
            self._strings = [self._joined_runs(item) for item in items]
        if "styles" in parts:
            self._date_styles = _date_styles(fromstring(package.read(parts["styles"])))
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, list[Cell]]]:
        """Yield each non-empty row's number and its non-empty cells as (column_no, kind, text)."""
        row_no = 0
        for row in _iter_elements(self._package, self._part, f"{self._namespace}row"):
            previous_no = row_no
            row_no = int(row.get("r", row_no + 1))
            if not previous_no < row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} is out of place")
            if cells := list(self._cells(row)):
                yield row_no, cells

    def _cells(self, row: Element) -> Iterator[Cell]:
        column_no = -1
        for cell in row:
            letters = cell.get("r", "").rstrip(digits)
            previous_no = column_no
            column_no = self._column_no(letters) if letters else column_no + 1
            if not previous_no < column_no < MAX_COLUMNS:
                raise ValueError(f"column {letters} is out of place")
            kind, text = self._interpret(cell)
            if text:
                yield column_no, kind, text

    def _joined_runs(self, item: Element) -> str:
        runs = [item, *item.findall(f"{self._namespace}r")]
        return "".join(run.findtext(f"{self._namespace}t", "") for run in runs)

    def _interpret(self, cell: Element) -> tuple[str, str]:
        raw_value = cell.findtext(self._value_tag)
        match cell.get("t", "n"):
            case "inlineStr":
                return "text", "".join(
                    map(self._joined_runs, cell.findall(f"{self._namespace}is"))
                )
            case _ if not raw_value:
                return "text", ""
            case "n" if cell.get("s", "0") in self._date_styles:
                return self._serial_date(float(raw_value))
            case "n" if raw_value.lstrip("-").isdigit():
                return "int", str(int(raw_value))
            case "n":
                number = float(raw_value)
                return (
                    ("int", str(int(number)))
                    if number.is_integer()
                    else ("float", repr(number))
                )
            case "s":
                return "text", self._strings[int(raw_value)]
            case "b":
                return "bool", str(raw_value in ("1", "true"))
            case "d":
                return "datetime", datetime.fromisoformat(raw_value).replace(
                    tzinfo=None
                ).isoformat(" ", "seconds")
            case "e":
                return "error", raw_value
        return "text", raw_value

    def _serial_date(self, days: float) -> tuple[str, str]:
        # Excel's 1900 date system treats 1900 as a leap year, so dates before March 1900 are off by one.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        try:
            return "datetime", (
                epoch + timedelta(seconds=round(days * 86_400))
            ).isoformat(" ")
        except OverflowError:
            return "error", "#VALUE!"
