"""Schema evolution for a silver table: add, retain and retype pass-through columns as batches arrive."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import StructType

from tablerefinery.errors import InputError
from tablerefinery.functions.names import quoted, normalize_column_names
from tablerefinery.functions.text import strip_whitespace_sql
from tablerefinery.operators.cell_types import (
    cast_cell,
    align_cells,
    profile_cell_types,
)
from tablerefinery.plans.silver.extras import VALUE_COLUMNS, explode_extras
from tablerefinery.plans.silver.maintenance import (
    DELIVERY_CUTOFF,
    SILVER_SCHEMA,
    split_at_cutoff,
    prepare_silver_rows,
)
from tablerefinery.plans.silver.results import read_typed_results
from tablerefinery.plans.specs import MUNICIPAL, METADATA_COLUMNS, SHEET_ORDER
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.keyed import MERGE_COLUMNS, KeyedTable, supersedes_stored
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.tables import create_local_df

EVOLVING_TABLE = "silver.indicador_municipio_wide"

_EXTRA_COLUMN_SCHEMA = (
    "place int, header string, name string, kinds array<string>, stored_type string"
)


class ExtraColumn(NamedTuple):
    """Metadata for a pass-through column, including its source header, stored name and all observed cell types."""

    place: int
    header: str
    name: str
    kinds: list[str]
    stored_type: str


def _with_extra_columns(df: DataFrame, columns: list[ExtraColumn]) -> DataFrame:
    """Derive typed columns from `extras`, keeping the first cell when a row has duplicate headers."""
    non_null_cells_sql = "filter(nvl(extras, array()), c -> c.header IS NOT NULL AND c.kind IS NOT NULL AND c.cell IS NOT NULL)"
    cells_sql = f"transform({non_null_cells_sql}, c -> struct({strip_whitespace_sql('c.header')} AS header, c.cell AS cell))"
    deduplicated_cells_sql = "filter(cells, (c, place) -> array_position(cells.header, c.header) = place + 1)"
    return (
        df.withColumn("cells", expr(cells_sql))
        .withColumn("cells", expr(deduplicated_cells_sql))
        .withColumn(
            "texts", align_cells("cells", [column.header for column in columns])
        )
        .select(
            *df.columns,
            *(
                cast_cell(f"get(texts, {c.place})", c.stored_type).alias(c.name)
                for c in columns
            ),
        )
    )


class EvolvingSilver:
    """A silver table with one typed column per pass-through header, matching a full rebuild after every merge.

    Each row also retains its raw cells, so widening a column to string preserves leading zeros.
    Adding a column needs no rewrite because it reads as null from older files; a type change rewrites
    the table. More than `max_columns` distinct headers raises `InputError`.
    """

    def __init__(self, warehouse: Warehouse, max_columns: int = 16_384):
        self._location = warehouse.location(EVOLVING_TABLE)
        self._max_columns = max_columns
        # Column metadata is written just before the data, under the same write number, so both commit together.
        self._column_lists = BatchTable(
            self._location / "columns", _EXTRA_COLUMN_SCHEMA
        )

    def columns(self) -> list[ExtraColumn]:
        """Return the pass-through columns of the stored table."""
        return sorted(
            ExtraColumn(*row)
            for row in self._column_lists.batch(self._table([]).writes() - 1).collect()
        )

    def exists(self) -> bool:
        """Return whether at least one batch has been merged."""
        return self._table([]).exists()

    def read(self) -> DataFrame:
        """Read all year partitions using the current schema."""
        return self._table(self.columns()).read()

    def merge(self, typed_df: DataFrame) -> None:
        """Merge typed rows, keeping the first per key. Discarded duplicates still affect type inference."""
        old_columns = self.columns()
        new_columns = self._evolved(old_columns, typed_df)
        table = self._table(new_columns)
        self._column_lists.write(
            table.writes(),
            create_local_df(typed_df.sparkSession, new_columns, _EXTRA_COLUMN_SCHEMA),
        )
        if any(
            old.stored_type != new.stored_type
            for old, new in zip(old_columns, new_columns)
        ):
            deduplicated_df = prepare_silver_rows(
                typed_df, to_sort=True, stored=self._table([]).read()
            )
            table.overwrite(_with_extra_columns(deduplicated_df, new_columns))
        else:
            batch_df = prepare_silver_rows(typed_df, to_sort=not table.exists())
            table.merge(
                _with_extra_columns(batch_df, new_columns),
                lambda df: df.filter(supersedes_stored(SHEET_ORDER, "<")),
            )

    def _table(self, columns: list[ExtraColumn]) -> KeyedTable:
        schema = ", ".join(
            [
                SILVER_SCHEMA,
                *(f"{quoted(column.name)} {column.stored_type}" for column in columns),
            ]
        )
        return KeyedTable(self._location, schema, MUNICIPAL.key, MUNICIPAL.partition_by)

    def _evolved(
        self, old_columns: list[ExtraColumn], typed_df: DataFrame
    ) -> list[ExtraColumn]:
        """Return the evolved columns, preserving existing names and positions and appending new columns."""
        known_types = create_local_df(
            typed_df.sparkSession, old_columns, _EXTRA_COLUMN_SCHEMA
        ).selectExpr("header", "explode(kinds) AS kind")
        profile = profile_cell_types(
            known_types.union(explode_extras(typed_df).select("header", "kind"))
        )
        profile_by_header = {
            row.header: row for row in profile.limit(self._max_columns + 1).collect()
        }
        if len(profile_by_header) > self._max_columns:
            raise InputError(
                f"The deliveries have over {self._max_columns} distinct headers."
            )
        name_by_header = {column.header: column.name for column in old_columns}
        reserved_names = [
            *METADATA_COLUMNS,
            *MERGE_COLUMNS,
            *StructType.fromDDL(SILVER_SCHEMA).names,
            *name_by_header.values(),
        ]
        name_by_header |= normalize_column_names(
            sorted(profile_by_header.keys() - name_by_header.keys()), reserved_names
        )
        return [
            ExtraColumn(
                position,
                header,
                name,
                profile_by_header[header].kinds,
                profile_by_header[header].stored_type,
            )
            for position, (header, name) in enumerate(name_by_header.items())
        ]


def silver_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Merge the rows landed since `cutoff` into a table that has a typed column for every pass-through header.

    Returns the stored non-null values of those columns, each with its column type before and after the merge.
    """
    table = EvolvingSilver(warehouse or Warehouse.scratch(spark))
    initial_df, incremental_df = split_at_cutoff(
        read_typed_results(spark, data_dir), cutoff
    )
    if not table.exists():
        table.merge(initial_df)
    types_before = {column.header: column.stored_type for column in table.columns()}
    table.merge(incremental_df)

    cells = [
        struct(
            *map(
                lit,
                (column.header, types_before.get(column.header), column.stored_type),
            ),
            *(
                (
                    col(quoted(column.name))
                    if data_type == column.stored_type
                    else lit(None)
                )
                for data_type in VALUE_COLUMNS
            ),
        )
        for column in table.columns()
    ]
    value_fields = ", ".join(
        f"{name}: {stored_type}" for stored_type, name in VALUE_COLUMNS.items()
    )
    cell_type = f"struct<header: string, type_before: string, stored_type: string, {value_fields}>"
    cell_array = array(*(cell.cast(cell_type) for cell in cells)).cast(
        f"array<{cell_type}>"
    )
    return (
        table.read()
        .select(*MUNICIPAL.key, inline(cell_array))
        .dropna(how="all", subset=list(VALUE_COLUMNS.values()))
    )
