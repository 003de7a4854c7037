"""Catalog tables and Parquet snapshots under one root folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablerefinery.errors import SetupError
from tablerefinery.functions.names import quoted, quoted_list, text_literal
from tablerefinery.session import SCRATCH_PREFIX, overridden, new_scratch_path
from tablerefinery.sinks.storage import Location

QUALITY_LOG = "monitoring.dq_results"

_SNAPSHOT_SLOTS = ("even", "odd")
_LAYOUT = "_LAYOUT"
_GENERATION = "_GENERATION_"


@dataclass(frozen=True)
class Warehouse:
    """Stores the table `database.name` in the folder `<root>/database/name`.

    Tables are external, so a session with a fresh catalog can still find their files. `prefix` is
    prepended to database names so that several warehouses can share one catalog.

    Full overwrites alternate between two subfolders. The catalog switches to the new one only
    after the write completes, so a failed rebuild leaves the published table unchanged.
    """

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared work folder, for trial runs."""
        return cls(spark, new_scratch_path(spark))

    def location(self, table: str) -> Location:
        """Return a table's storage location."""
        return Location(self.spark, self.root) / table.replace(".", "/", 1)

    def published(self, table: str) -> Location:
        """Return the subfolder with the current generation of a table written by `replace`."""
        return self.location(table) / _SNAPSHOT_SLOTS[self._generation(table) % 2]

    def read(self, table: str) -> DataFrame:
        """Read a table, first registering its latest generation in the catalog if needed."""
        self._point_to_latest(table)
        return self.spark.table(self.prefix + table)

    def ensure_table(self, table: str, schema: StructType) -> None:
        """Create a table and its database if they do not exist, preserving any existing data."""
        if not self._claim(table):
            location = self.location(table)
            location.make_folder()
            self.spark.catalog.createTable(
                self.prefix + table, location.qualified(), self.table_format, schema
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name, without rewriting existing data."""
        self.ensure_table(table, df.schema)
        df.write.format(self.table_format).mode("append").saveAsTable(
            self.prefix + table
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and read it back."""
        self._claim(table)
        generation = self._point_to_latest(table) + 1
        folder = self.location(table) / _SNAPSHOT_SLOTS[generation % 2]
        # Without rebalancing, every task would write a file into every partition.
        rebalanced = (
            df.hint("rebalance", *(col(quoted(name)) for name in partition_by))
            if partition_by
            else df
        )
        writer = rebalanced.write.options(
            overwriteSchema="true", partitionOverwriteMode="static"
        )
        writer.save(folder.uri, self.table_format, "overwrite", list(partition_by))
        partition_clause = (
            f" PARTITIONED BY ({quoted_list(partition_by)})" if partition_by else ""
        )
        (folder / _LAYOUT).write_text(
            f"({df.schema.toNullable().toDDL()}) USING {self.table_format}{partition_clause}"
        )
        (folder / f"{_GENERATION}{generation}").touch()
        self._register(table, folder)
        return self.spark.table(self.prefix + table).select(*map(quoted, df.columns))

    def snapshot(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite and read back the unpartitioned `<root>/database/name.parquet`, bypassing the catalog."""
        location = self.location(f"{table}.parquet")
        df.write.mode("overwrite").parquet(location.uri)
        return location.read_parquet(df.schema)

    def _generation(self, table: str) -> int:
        """Return the number of times a table has been replaced."""
        names = (
            name
            for slot in _SNAPSHOT_SLOTS
            for name in (self.location(table) / slot).matching(f"{_GENERATION}*")
        )
        return max((int(name.removeprefix(_GENERATION)) for name in names), default=0)

    def _point_to_latest(self, table: str) -> int:
        """Point the catalog at a table's latest generation and return its number.

        The catalog can be stale after an interrupted run or a rebuild by another session.
        """
        generation = self._generation(table)
        if generation and self._claim(table) != self.published(table).qualified():
            self._register(table, self.published(table))
        return generation

    def _register(self, table: str, folder: Location) -> None:
        name = self.prefix + table
        ddl = (folder / _LAYOUT).read_text()
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        # Disable variable substitution: column names come from input files and may contain `${...}`.
        with overridden(self.spark, "spark.sql.variable.substitute", "false"):
            self.spark.sql(
                f"CREATE TABLE {name} {ddl} LOCATION {text_literal(folder.qualified())}"
            )
        # Delta tracks its own partitions.
        if ddl.endswith(")") and self.table_format != "delta":
            self.spark.catalog.recoverPartitions(name)

    def _claim(self, table: str) -> str | None:
        """Make a table's catalog name available, and return its location if it is registered to this warehouse.

        An entry left by a scratch warehouse is dropped without deleting its files. An entry that
        belongs to any other warehouse raises `SetupError`.
        """
        name = self.prefix + table
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name.split('.')[0])}")
        if not self.spark.catalog.tableExists(name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        registered_location = {row.col_name: row.data_type for row in details}.get(
            "Location", "a view"
        )
        if f"{registered_location}/".startswith(f"{self.location(table).qualified()}/"):
            return registered_location
        if f"/{SCRATCH_PREFIX}" not in registered_location:
            raise SetupError(
                f"{name} already points to {registered_location}; use that warehouse or another prefix."
            )
        self.spark.sql(f"DROP TABLE {name}")
        return None
