"""Naive single-process reference implementations of the jobs that cannot be expressed in SQL."""

import hashlib
import io
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from fnmatch import fnmatchcase
from xml.etree.ElementTree import fromstring
from zipfile import BadZipFile, ZipFile

from tablerefinery.sources.tables import MEASURES
from tablerefinery.sources.workbooks import MISSING_MARKERS
from tests.support.tables import read_raw_rows

MUNICIPAL_PATTERN = "resultados_municipios_*.xlsx"

_NUMBER_PATTERN = re.compile(
    r"\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*",
    re.ASCII | re.IGNORECASE,
)


def number(text: str | None) -> float | None:
    return float(text) if text is not None and _NUMBER_PATTERN.fullmatch(text) else None


def integer(text: str | None, bits: int = 64) -> int | None:
    if number(text) is None:
        return None
    decimal_value = Decimal(text)
    return (
        int(decimal_value)
        if -(2 ** (bits - 1)) <= decimal_value < 2 ** (bits - 1)
        and decimal_value == int(decimal_value)
        else None
    )


def strip(text: str | None) -> str | None:
    return text and text.strip()


def read_landed_files(data_dir: str, table: str = "bronze_files") -> dict[str, bytes]:
    return {row["nome"]: row["content"] for row in read_raw_rows(data_dir, table)}


def read_manifest_names(data_dir: str, pattern: str = "*") -> list[str]:
    entries = sorted(
        read_raw_rows(data_dir, "source_manifest"), key=lambda entry: entry["entry_no"]
    )
    return list(
        dict.fromkeys(
            entry["nome"] for entry in entries if fnmatchcase(entry["nome"], pattern)
        )
    )


def read_archive_members(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = ZipFile(io.BytesIO(content))
        return {
            info.filename: archive.read(info)
            for info in archive.infolist()
            if not info.is_dir()
        }
    except BadZipFile:
        return None


def is_refused(path: str) -> bool:
    return path.startswith("/") or ".." in path.split("/")


def read_archives(data_dir: str, extracted: bool) -> dict[str, dict[str, bytes] | None]:
    """Return the members of each archive with an extraction folder, or without one if `extracted` is false."""
    folders = {row["folder"] for row in read_raw_rows(data_dir, "extracted_files")}
    return {
        name: read_archive_members(content)
        for name, content in read_landed_files(data_dir).items()
        if name.lower().endswith(".zip") and (name[:-4] in folders) == extracted
    }


def member_rows(data_dir: str) -> list[tuple]:
    rows = []
    for name, members in read_archives(data_dir, extracted=False).items():
        for path, content in (members or {}).items():
            target = None if is_refused(path) else f"{name[:-4]}/{path}"
            rows.append(
                (
                    name,
                    path,
                    is_refused(path),
                    target,
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
            )
    return rows


def ledger_entry(members: dict[str, bytes] | None) -> tuple[str, int, int, int]:
    """Return (status, files written, files rejected, bytes written) for an archive."""
    if members is None:
        return "unreadable", 0, 0, 0
    sizes = [len(content) for path, content in members.items() if not is_refused(path)]
    return "extracted", len(sizes), len(members) - len(sizes), sum(sizes)


@dataclass
class Sheet:
    """A parsed worksheet. `rows` maps each data row number to {header: (kind, text)}."""

    headers: list[str]
    rows: dict[int, dict[str, tuple[str, str]]]


def _parse_cell(
    cell, shared_strings: list[str], format_ids: list[str]
) -> tuple[str, str]:
    raw_value = cell.findtext("{*}v") or "".join(
        node.text for node in cell.iterfind(".//{*}t")
    )
    if cell.get("t") == "s":
        return "text", shared_strings[int(raw_value)]
    if cell.get("t") == "b":
        return "bool", str(raw_value == "1")
    if cell.get("t") or not raw_value:
        return "text", "#N/A" if cell.get("t") == "e" else raw_value
    if format_ids[int(cell.get("s", 0))] in ("22", "164"):
        return (
            "datetime",
            f"{datetime(1899, 12, 30) + timedelta(days=float(raw_value), seconds=0.5):%F %T}",
        )
    return (
        ("int", str(int(float(raw_value))))
        if float(raw_value) % 1 == 0
        else ("float", str(float(raw_value)))
    )


def read_first_sheet(content: bytes) -> Sheet | None:
    parts = read_archive_members(content)
    if parts is None:
        return None
    parts = {name: fromstring(xml) for name, xml in parts.items()}
    sheet_attrs = parts["xl/workbook.xml"].find(".//{*}sheet").attrib.values()
    (target,) = (
        rel.get("Target")
        for rel in parts["xl/_rels/workbook.xml.rels"]
        if rel.get("Id") in sheet_attrs
    )
    shared_strings = [
        "".join(item.itertext()) for item in parts["xl/sharedStrings.xml"]
    ]
    format_ids = [
        style.get("numFmtId") for style in parts["xl/styles.xml"].find("{*}cellXfs")
    ]
    grid = {}
    for cell in parts["xl/" + target.removeprefix("/xl/")].iterfind(".//{*}c"):
        letters, row_no = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
        column_no = (
            sum(
                26**power * (ord(letter) - 64)
                for power, letter in enumerate(reversed(letters))
            )
            - 1
        )
        grid[int(row_no), column_no] = _parse_cell(cell, shared_strings, format_ids)
    grid = {position: cell for position, cell in grid.items() if cell[1]}

    headers, header_counts = [], Counter()
    for column_no in range(max(column for _, column in grid) + 1):
        name = grid.get((2, column_no), ("", ""))[1].strip() or f"Unnamed: {column_no}"
        headers.append(f"{name}.{header_counts[name]}" if header_counts[name] else name)
        header_counts[name] += 1
    rows = {row_no: {} for row_no in range(3, max(grid)[0] + 1)}
    for (row_no, column_no), cell in grid.items():
        if row_no > 2 and cell[1] not in MISSING_MARKERS:
            rows[row_no][headers[column_no]] = cell
    return Sheet(headers, rows)


def read_listed_sheets(
    data_dir: str, pattern: str = MUNICIPAL_PATTERN
) -> dict[str, Sheet]:
    files = read_landed_files(data_dir)
    sheets = {
        name: read_first_sheet(files[name])
        for name in read_manifest_names(data_dir, pattern)
        if name in files
    }
    return {name: sheet for name, sheet in sheets.items() if sheet}


def typed_sheet_rows(data_dir: str, pattern: str, parsers: dict) -> list[tuple]:
    """Parse the `parsers` columns of each matching manifest workbook, appending the file name to each row."""
    return [
        (
            *(
                parse(cells.get(header, (None, None))[1])
                for header, parse in parsers.items()
            ),
            name,
        )
        for name, sheet in read_listed_sheets(data_dir, pattern).items()
        for cells in sheet.rows.values()
    ]


def municipal_sheet_rows(data_dir: str) -> list[tuple]:
    parsers = {
        "ANO": integer,
        "CO_UF": integer,
        "CO_MUNICIPIO": strip,
        "NO_TP_REDE": strip,
    }
    return typed_sheet_rows(
        data_dir,
        MUNICIPAL_PATTERN,
        parsers | {name.upper(): number for name in MEASURES},
    )


def deduplicate_by_key(
    rows: list[tuple], key: tuple[int, ...] = (0, 2, 3)
) -> list[tuple]:
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(tuple(row[index] for index in key), row)
    return list(first_by_key.values())


def microdata_rows(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Parse the microdata CSVs and return (accepted rows, rejected lines)."""

    def parse_flag(text: str | None) -> int | None:
        return integer(text, bits=32)

    parsers = {
        "ano": integer,
        "id_aluno": integer,
        "co_uf": integer,
        "co_municipio": strip,
        "id_escola": integer,
    }
    parsers |= {
        "no_tp_rede": strip,
        "in_presenca": parse_flag,
        "vl_peso": number,
        "vl_proficiencia": number,
    }
    parsers |= {"in_alfabetizado": parse_flag}
    csv_texts = {
        (name, path): member.decode("latin-1")
        for name, content in read_landed_files(data_dir).items()
        if fnmatchcase(name, "microdados_*.[zZ][iI][pP]")
        for path, member in (read_archive_members(content) or {}).items()
        if path.lower().endswith(".csv")
    }
    accepted, rejected = [], []
    for source, text in csv_texts.items():
        header_line, *lines = re.split("\r?\n", text)
        headers = [header.strip().lower() for header in header_line.split(";")]
        for line_no, line in enumerate(lines, start=2):
            if line and line.count(";") + 1 == len(headers):
                fields = dict(zip(headers, line.split(";")))
                accepted.append(
                    (
                        *source,
                        line_no,
                        *(
                            parse(fields.get(key) or None)
                            for key, parse in parsers.items()
                        ),
                    )
                )
            elif line:
                rejected.append((*source, line_no, line))
    return accepted, rejected


def figure_rows(data_dir: str) -> tuple[list[tuple], list[str]]:
    """Parse the municipal statistics JSON files and return (rows, invalid file names)."""
    rows, invalid_files = [], []
    for name, content in read_landed_files(data_dir).items():
        if not re.fullmatch(r"(pib_municipal|censo)_.*\.json", name):
            continue
        try:
            elements = json.loads(content)
        except ValueError:
            invalid_files.append(name)
            continue
        for element_no, element in enumerate(elements[1:], start=1):
            code, variable, period, unit, text = (
                element.get(key) for key in ("D1C", "D2C", "D3C", "MN", "V")
            )
            value = number(text)
            rows.append(
                (
                    name,
                    element_no,
                    strip(code),
                    variable,
                    period,
                    unit,
                    value,
                    text if value is None else None,
                )
            )
    return rows, invalid_files


def directory_rows(data_dir: str) -> list[tuple]:
    def extract_field(element: dict, path: str) -> str | int | None:
        for segment in path.split("."):
            element = (element or {}).get(segment)
        if not path.endswith("id"):
            return strip(element)
        return (
            int(element)
            if type(element) is int or re.fullmatch("[0-9]+", str(element).strip())
            else None
        )

    rows = []
    for name, content in sorted(read_landed_files(data_dir, "context_files").items()):
        try:
            elements = (
                json.loads(content)
                if re.fullmatch(r"(municipios|estados)_.*\.json", name)
                else []
            )
        except ValueError:
            continue
        for element in elements if isinstance(elements, list) else []:
            state = extract_field(element, "microrregiao.mesorregiao.UF.id")
            state = state or extract_field(
                element, "regiao-imediata.regiao-intermediaria.UF.id"
            )
            paths = [
                f"microrregiao.{prefix}{field}"
                for prefix in ("", "mesorregiao.")
                for field in ("id", "nome")
            ]
            attributes = [
                extract_field(element, path)
                for path in (
                    *paths,
                    "sigla",
                    "regiao.id",
                    "regiao.sigla",
                    "regiao.nome",
                )
            ]
            level = "state" if name.startswith("estados") else "municipality"
            rows.append(
                (
                    level,
                    extract_field(element, "id"),
                    extract_field(element, "nome"),
                    state,
                    *attributes,
                    name,
                )
            )
    return deduplicate_by_key([row for row in rows if None not in row[:3]], key=(0, 1))


def school_index_rows(data_dir: str) -> list[tuple]:
    parsers = {"CO_MUNICIPIO": strip, "NO_TP_REDE": strip} | {
        f"VL_{year}": number for year in range(2017, 2026, 2)
    }
    rows = [
        (
            *(
                parse(cells.get(header, (None, None))[1])
                for header, parse in parsers.items()
            ),
            name,
            path,
            row_no,
        )
        for name, content in sorted(
            read_landed_files(data_dir, "context_files").items()
        )
        if re.fullmatch(r"indice_escolar_.*(?i:\.zip)", name)
        for path, member in sorted((read_archive_members(content) or {}).items())
        if path.lower().endswith(".xlsx")
        and not is_refused(path)
        and (sheet := read_first_sheet(member))
        for row_no, cells in sheet.rows.items()
    ]
    return deduplicate_by_key([row for row in rows if row[0] and row[1]], key=(0, 1))


def gold_rows(data_dir: str) -> list[tuple]:
    def all_finite(*values: float | None) -> bool:
        return all(value is not None and math.isfinite(value) for value in values)

    def weighted_mean(pairs: list[tuple[float, float]]) -> float | None:
        return statistics.fmean(*zip(*pairs)) if pairs else None

    enrolled_counts = Counter()
    literacy_outcomes = defaultdict(list)
    socio_levels = defaultdict(list)
    latest_stats = {}
    pupil_records = [
        line[3:]
        for line in sorted(microdata_rows(data_dir)[0], key=lambda line: line[:3])
    ]
    for (
        year,
        pupil_id,
        _,
        code,
        _,
        network,
        present,
        weight,
        score,
        literate,
    ) in deduplicate_by_key(pupil_records, key=(0, 1)):
        enrolled_counts[year, code, network] += pupil_id is not None
        if (
            pupil_id is not None
            and present == 1
            and literate in (0, 1)
            and all_finite(weight, score)
            and weight > 0
        ):
            literacy_outcomes[year, code, network].append((100 * literate, weight))

    parsers = {"CO_MUNICIPIO": strip, "NO_TP_REDE": strip, "LOCALIZACAO": strip}
    parsers |= {"MEDIA_NIVEL": number, "QT_ALUNOS": number}
    socio_rows = [
        tuple(
            parse(cells.get(header, (None, None))[1])
            for header, parse in parsers.items()
        )
        for name, content in sorted(read_landed_files(data_dir).items())
        if re.fullmatch(r"nivel_socio_.*(?i:\.xlsx)", name)
        and (sheet := read_first_sheet(content))
        for cells in sheet.rows.values()
    ]
    for code, network, _, level, pupil_count in deduplicate_by_key(
        socio_rows, key=(0, 1, 2)
    ):
        if all_finite(level, pupil_count) and pupil_count > 0:
            socio_levels[code, network].append((level, pupil_count))

    stats_with_period = sorted(
        (row for row in figure_rows(data_dir)[0] if row[4] is not None),
        key=lambda row: row[:2],
    )
    for row in sorted(stats_with_period, key=lambda row: row[4], reverse=True):
        latest_stats.setdefault(row[2:4], row[6] if all_finite(row[6]) else None)
    school_index = {row[:2]: row[2:7] for row in school_index_rows(data_dir)}
    municipalities = {
        str(row[1]): (row[2], row[7])
        for row in directory_rows(data_dir)
        if row[0] == "municipality"
    }

    rows = []
    for year, state, code, network, rate, *targets in deduplicate_by_key(
        municipal_sheet_rows(data_dir)
    ):
        if year is None or not (
            code and network and all_finite(rate) and 0 <= rate <= 100
        ):
            continue
        target = dict(zip(range(2024, 2031), targets)).get(year)
        population = latest_stats.get((code, "93"))
        gdp = latest_stats.get((code, "37"))
        editions = zip(range(2017, 2026, 2), school_index.get((code, network), ()))
        prior_index_values = [
            None,
            *(
                value
                for edition, value in editions
                if edition < year and all_finite(value)
            ),
        ]
        rows.append(
            (
                year,
                code,
                network,
                state,
                rate,
                target if all_finite(target) and 0 <= target <= 100 else None,
            )
            + (
                enrolled_counts[year, code, network],
                weighted_mean(literacy_outcomes[year, code, network]),
                population,
            )
            + (
                (
                    1000 * gdp / population
                    if all_finite(gdp, population) and population > 0
                    else None
                ),
            )
            + (
                weighted_mean(socio_levels[code, network]),
                prior_index_values[-1],
                *municipalities.get(code, (None, None)),
            )
        )
    return rows


def find_trimmed_outliers(
    rows: list[tuple], group: tuple[int, ...], value: int
) -> list[tuple]:
    """Return rows removed by iterative three-sigma clipping, with their pass number, mean and standard deviation."""
    groups, removed = defaultdict(list), []
    for row in rows:
        groups[tuple(row[index] for index in group)].append(row)
    for remaining in groups.values():
        for pass_no in range(1, len(remaining)):
            values = [row[value] for row in remaining]
            mean, stddev = statistics.mean(values), statistics.stdev(values)
            outliers = [row for row in remaining if abs(row[value] - mean) > 3 * stddev]
            if not outliers:
                break
            removed += [(*row, pass_no, mean, stddev) for row in outliers]
            remaining = [row for row in remaining if row not in outliers]
    return removed


def compute_raking_factors(cells: list[tuple], sweeps: int) -> list[tuple]:
    """Append the raking factor to each (year, state, municipality, network, enrolled, weight) cell."""
    factors = [1.0] * len(cells)
    for margin in [(0, 2), (0, 1, 3)] * sweeps:
        groups = [tuple(cell[index] for index in margin) for cell in cells]
        target_totals, weighted_totals = Counter(), Counter()
        for group, cell, factor in zip(groups, cells, factors):
            target_totals[group] += cell[4]
            weighted_totals[group] += cell[5] * factor
        factors = [
            factor * target_totals[group] / weighted_totals[group]
            for group, factor in zip(groups, factors)
        ]
    return [(*cell, factor) for cell, factor in zip(cells, factors)]
