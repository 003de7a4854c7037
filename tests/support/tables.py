"""Write and read raw tables without going through the code under test."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.tables import SCHEMAS, table_path


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so later actions do not need a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def write_raw_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write each raw table as one Parquet file. Omitted tables are empty and missing fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def append_raw_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append a part file to a raw table stored as a directory."""
    table_dir = Path(table_path(folder, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def read_raw_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_snapshot(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.spark.read.parquet(f"{warehouse.location(table).uri}.parquet")


def get_local_table_path(warehouse: Warehouse, table: str) -> Path:
    return Path(warehouse.location(table).qualified().removeprefix("file:"))


def list_data_files(warehouse: Warehouse, table: str) -> set[str]:
    """Return a table's data file paths, relative to its directory. Every write generates new file names."""
    folder = get_local_table_path(warehouse, table)
    return {str(path.relative_to(folder)) for path in folder.rglob("*.parquet")}


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def manifest(*names: str) -> list[dict]:
    return [
        {"entry_no": entry_no, "nome": name, "url": f"https://example.org/{entry_no}"}
        for entry_no, name in enumerate(names, start=1)
    ]


def make_landed_file_rows(
    files: dict[str, bytes], modified_at: datetime = utc(2025, 1, 1)
) -> list[dict]:
    return [
        {
            "nome": name,
            "modified_at": modified_at,
            "size_bytes": len(content),
            "content": content,
        }
        for name, content in files.items()
    ]


def sheet_row(
    file_no: int,
    row_no: int,
    ano: str | None,
    code: str | None,
    rate: str | None,
    **overrides,
) -> dict:
    """Build a raw municipal results row, defaulting to the municipal network in state 11."""
    return {
        "file_no": file_no,
        "sheet_row": row_no,
        "source_file": f"file_{file_no}.xlsx",
        "landed_at": utc(2025, 1, 1),
        "ano": ano,
        "co_uf": "11",
        "co_municipio": code,
        "no_tp_rede": "Municipal",
        "pc_aluno_alfabetizado": rate,
    } | overrides


def make_extra_cells(*cells: tuple) -> dict:
    """Build the pass-through `extras` field of a raw municipal row from (header, kind, cell) tuples."""
    return {"extras": [dict(zip(("header", "kind", "cell"), cell)) for cell in cells]}
