"""Silver table specifications: keys, column types and lineage."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tablerefinery.errors import SetupError
from tablerefinery.functions.names import quoted
from tablerefinery.operators.conform import (
    add_audit_columns,
    coerce_integers,
    coerce_measures,
    normalize_text,
)
from tablerefinery.operators.dedup import keep_first, keep_first_sorted
from tablerefinery.operators.quality import key_quality
from tablerefinery.sources.tables import INDEX_EDITIONS, MEASURES

# Input order of sheet rows: the workbook's position in the manifest, then the row number.
SHEET_ORDER = ("file_no", "sheet_row")

# Column names reserved by the builds. Workbook headers must not be stored under these names.
METADATA_COLUMNS = (
    *SHEET_ORDER,
    "_source_file",
    "archive",
    "member_path",
    "ingested_at",
    "source",
    "version",
)
METADATA_COLUMNS += ("_place", "_bad_integer")

# The `TableSpec` fields that hold column names.
COLUMN_ROLES = ("key", "integers", "texts", "measures", "partition_by")


def utc_now() -> datetime:
    """Return a UTC timestamp to use for all rows of a run, since `current_timestamp` changes between actions."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class TableSpec:
    """Specification of a silver table. Undeclared columns pass through unchanged.

    `null_text` replaces nulls in text and mixed-type columns with a placeholder, such as `nan`, for
    consumers that expect one. Replaced values no longer count as nulls in the key checks.
    """

    table: str
    source: str
    key: tuple[str, ...]
    integers: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    version: str = "1.0"
    null_text: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+\.\w+", self.table, re.ASCII):
            raise SetupError(f"A table is named database.name, not {self.table!r}.")
        if not self.key:
            raise SetupError(f"{self.table} needs a key.")
        if len(set(self.columns)) < len(self.columns):
            raise SetupError(f"{self.table} gives a column more than one type.")

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that have a declared type."""
        return (*self.integers, *self.texts, *self.measures)

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each typed column."""
        columns_by_type = {
            "bigint": self.integers,
            "string": self.texts,
            "double": self.measures,
        }
        return {
            name: sql_type
            for sql_type, names in columns_by_type.items()
            for name in names
        }

    @property
    def schema(self) -> str:
        """The schema of the typed columns as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.types.items()
        )

    @property
    def sort_key(self) -> tuple[str, ...]:
        """The key with partition columns last. Sorting is fastest with the highest-cardinality column first."""
        return tuple(sorted(self.key, key=lambda column: column in self.partition_by))

    def renamed(self, rename: Callable[[str], str]) -> "TableSpec":
        """Return a copy of the spec with `rename` applied to every column name."""
        return replace(
            self,
            **{role: tuple(map(rename, getattr(self, role))) for role in COLUMN_ROLES},
        )

    def typed(self, raw_df: DataFrame, strict: bool = True) -> DataFrame:
        """Coerce the declared columns to integers, trimmed strings and doubles."""
        df = normalize_text(
            coerce_integers(raw_df, self.integers, strict), self.texts, self.null_text
        )
        return coerce_measures(df, self.measures)

    def first_rows(
        self,
        df: DataFrame,
        order_by: Sequence[str] = SHEET_ORDER,
        to_sort: bool = False,
    ) -> DataFrame:
        """Deduplicate by key, keeping the entire first row in input order regardless of its data quality.

        Set `to_sort` if the result will be sorted by `key` next, to avoid an extra shuffle.
        """
        return (
            keep_first_sorted(df, self.key, order_by)
            if to_sort
            else keep_first(df, self.sort_key, order_by)
        )

    def stamped(self, df: DataFrame, run_at: datetime) -> DataFrame:
        """Add this table's audit columns."""
        return add_audit_columns(df, self.source, self.version, run_at)

    def key_quality(self, typed_df: DataFrame, run_at: datetime) -> DataFrame:
        """Return the two quality log rows for this table's key, measured before deduplication."""
        return key_quality(typed_df, self.key, self.table, run_at)


MUNICIPAL = TableSpec(
    table="silver.indicador_municipio",
    source="bronze/resultados_municipios",
    key=("ano", "co_municipio", "no_tp_rede"),
    integers=("ano", "co_uf"),
    texts=("co_municipio", "no_tp_rede"),
    measures=MEASURES,
    partition_by=("ano",),
)

STATE = TableSpec(
    table="silver.indicador_uf",
    source="bronze/resultados_ufs",
    key=("ano", "co_uf", "no_tp_rede"),
    integers=("ano", "co_uf"),
    texts=("no_tp_rede",),
    measures=MEASURES,
    partition_by=("ano",),
)

SOCIO = TableSpec(
    table="silver.nivel_socioeconomico",
    source="bronze/nivel_socio",
    key=("co_municipio", "no_tp_rede", "localizacao"),
    texts=("co_municipio", "no_tp_rede", "localizacao"),
    measures=("qt_alunos", "media_nivel"),
)

SCHOOL_INDEX = TableSpec(
    table="silver.indice_escolar_planilhas",
    source="bronze/indice_escolar",
    key=("co_municipio", "no_tp_rede"),
    texts=("co_municipio", "no_tp_rede"),
    measures=tuple(f"vl_{edition}" for edition in INDEX_EDITIONS),
)
