"""Merge rows into a partitioned Parquet table at a cost that scales with the incoming batch, not the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    broadcast,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablerefinery.functions.names import escape_glob_path, quoted, quoted_list
from tablerefinery.operators.dedup import keep_first
from tablerefinery.operators.joins import (
    MAX_LISTED_VALUES,
    choose_join_strategy,
    null_safe_join,
)
from tablerefinery.session import Setting, checkpoint
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.storage import Location

# Output files are split at this row count, as well as at Spark's advisory partition size in bytes.
ROWS_PER_FILE = Setting("spark.tablerefinery.rowsPerFile", 1_000_000)
# Column names reserved for merges, which must not appear in a table's schema.
MERGE_COLUMNS = ("stored", "deleted", "_file", "_place")


def supersedes_stored(order_by: Sequence[str], comparison: Literal["<", ">"]) -> Column:
    """Build a merge condition: the key is new, or the `order_by` values are lower (<) or higher (>) than stored."""
    stored_order = ", ".join(f"stored.{column}" for column in order_by)
    # A null check on the whole struct would make the merge read and shuffle every stored column.
    return expr(
        f"stored._file IS NULL OR struct({quoted_list(order_by)}) {comparison} struct({stored_order})"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table with one row per key, partitioned by some key columns and clustered by key range.

    A merge reads only the files whose key range overlaps the incoming batch, and rewrites only those
    with changed rows, once, into a new folder under `rows`. It commits by writing a new file list
    under `files`, so an interrupted merge leaves the table unchanged. Superseded files are not
    cleaned up here; any file missing from the current list can be deleted.
    """

    location: Location
    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._file_lists.next_batch_no()

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self.writes() > 0

    def files(self) -> pa.Table:
        """List each active data `file`, relative to the `rows` folder, with its partition hash and key range."""
        return self._file_list().toArrow()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(self.files()["file"].to_pylist()).drop("_file")

    def may_be_stored(self) -> Column:
        """Build a predicate that is false only for keys whose partition has no stored rows yet."""
        partitions = (
            self._file_list()
            .select("partition")
            .distinct()
            .limit(MAX_LISTED_VALUES + 1)
            .collect()
        )
        if len(partitions) > MAX_LISTED_VALUES:
            return lit(True)
        # Avoid an IN list: Spark treats it as a selective filter and would build Bloom filters for downstream joins.
        return array_contains(
            lit([row.partition for row in partitions]).cast("array<bigint>"),
            self._partition,
        )

    def pair(self, incoming: DataFrame) -> DataFrame:
        """Add a `stored` struct with the existing row for each key, or null. Incoming keys must be unique.

        Rows in new partitions cannot have a match, so they skip the join and its shuffle.
        """
        if not self.exists():
            return self._with_stored(incoming, self._scan([]))
        incoming = checkpoint(incoming)
        may_match = self.may_be_stored()
        candidates = incoming.filter(may_match)
        stored = self._join_keys(
            self._scan(self._files_in_reach(candidates)), candidates, "left_semi"
        )
        return self._with_stored(candidates, stored).unionByName(
            incoming.filter(~may_match), allowMissingColumns=True
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply checkpointed rows from `pair` as upserts, or as deletes where `deleted` is true."""
        changes = (
            changes
            if "deleted" in changes.columns
            else changes.withColumn("deleted", lit(False))
        )
        output_df = changes.filter("NOT deleted")
        if not self.exists():
            return self.overwrite(output_df)
        matched = changes.filter("stored._file IS NOT NULL")
        paths = (
            matched.select("stored._file")
            .distinct()
            .selectExpr(self._relative_path)
            .toArrow()
        )
        retained_files = self._file_list()
        if len(paths):
            stored = self._scan(paths["file"].to_pylist())
            keys = matched.select(*self.key)
            join = choose_join_strategy(keys, otherwise=null_safe_join)
            if join is null_safe_join:
                # Too many keys to broadcast, so drop replaced rows in the shuffle that the write needs anyway.
                output_df = self._overlay(stored, changes)
            else:
                unchanged = join(stored, keys, self.key, "left_anti")
                output_df = output_df.select(*self._columns).union(
                    unchanged.select(*self._columns)
                )
            retained_files = retained_files.join(
                self.location.spark.createDataFrame(paths), "file", "left_anti"
            )
        self._commit(output_df, retained_files)

    def merge(
        self, incoming: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Match rows with `pair`, filter and transform them with `resolve`, then `apply` and return the changes.

        `resolve` must be idempotent: a retry may pass it rows that are already merged. Columns
        outside the table's schema are returned but not written.
        """
        changes = resolve(self.pair(incoming))
        if self.exists():
            # `apply` needs only the file path, so Spark can prune the stored columns that `resolve` does not use.
            changes = checkpoint(changes.withColumn("stored", struct("stored._file")))
        self.apply(changes)
        return changes.drop("stored")

    def upsert(self, incoming: DataFrame) -> None:
        """Insert or replace rows by key. Incoming keys must be unique."""
        self.merge(incoming, lambda df: df)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may itself be read from this table."""
        self._commit(df, None)

    @property
    def _columns(self) -> list[str]:
        return [quoted(name) for name in StructType.fromDDL(self.schema).names]

    @property
    def _clustered_by(self) -> list[str]:
        return [column for column in self.key if column not in self.partition_by]

    @property
    def _file_order(self) -> list[str]:
        return [*self.partition_by, *self._clustered_by]

    @property
    def _file_lists(self) -> BatchTable:
        bound_type = StructType.fromDDL(self.schema)[
            self._clustered_by[0]
        ].dataType.simpleString()
        schema = f"file string, partition bigint, low {bound_type}, high {bound_type}, has_null boolean"
        return BatchTable(self.location / "files", schema)

    @property
    def _partition(self) -> Column:
        return xxhash64(lit(0), *self.partition_by)

    @property
    def _relative_path(self) -> str:
        return f"substring_index(url_decode(replace(_file, '+', '%2B')), '/', -{len(self.partition_by) + 2}) AS file"

    def _file_list(self) -> DataFrame:
        return self._file_lists.batch(self.writes() - 1)

    def _join_keys(self, stored: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
        """Join `stored` to the incoming keys, without shuffling `stored` when there are few keys."""
        keys = incoming.select(*self.key)
        return choose_join_strategy(keys, otherwise=null_safe_join)(
            stored, keys, self.key, how
        )

    def _with_stored(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        return null_safe_join(
            incoming,
            stored.selectExpr(*self.key, "struct(*) AS stored"),
            self.key,
            "left",
        )

    def _overlay(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Return `stored` with `changes` applied, in file sort order. Shuffles at most two rows per key."""
        versions = changes.selectExpr(
            *self._columns, "deleted", "false AS stored"
        ).union(stored.selectExpr(*self._columns, "false AS deleted", "true AS stored"))
        range_partitioned = versions.repartitionByRange(*self._file_order)
        return keep_first(range_partitioned, self._file_order, ["stored"]).filter(
            "NOT deleted"
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        root = self.location / "rows"
        if not paths:
            return spark.createDataFrame([], f"{self.schema}, _file string").limit(0)
        reader = spark.read.schema(self.schema).option("basePath", root.uri)
        df = reader.parquet(*(escape_glob_path((root / path).uri) for path in paths))
        return df.select(
            *self._columns, df.metadataColumn("_metadata").file_path.alias("_file")
        )

    def _ranges(self, df: DataFrame, *by: str) -> DataFrame:
        """Compute min, max and null statistics for the first clustering column, grouped by partition and `by`."""
        column = self._clustered_by[0]
        return df.groupBy(*by, self._partition.alias("partition")).agg(
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            bool_or(isnull(column)).alias("has_null"),
        )

    def _files_in_reach(self, incoming: DataFrame) -> list[str]:
        """List the files whose range contains an incoming key. With many keys, prune by range overlap instead."""
        key_ranges = self._ranges(incoming, self._clustered_by[0])
        if key_ranges.limit(MAX_LISTED_VALUES + 1).count() > MAX_LISTED_VALUES:
            key_ranges = self._ranges(incoming)
        overlaps = expr(
            "listed.partition = wanted.partition"
            " AND (listed.has_null AND wanted.has_null OR listed.low <= wanted.high AND wanted.low <= listed.high)"
        )
        matched = (
            self._file_list()
            .alias("listed")
            .join(broadcast(key_ranges.alias("wanted")), overlaps, "left_semi")
        )
        return matched.select("file").toArrow()["file"].to_pylist()

    def _commit(self, df: DataFrame, retained_files: DataFrame | None) -> None:
        spark = self.location.spark
        write_no = self.writes()
        folder = f"write_no={write_no}"
        # Unlike repartition, orderBy adds no shuffle or sort if the rows are already in this order.
        clustered = df.select(*self._columns).orderBy(*self._file_order)
        writer = clustered.write.options(
            maxRecordsPerFile=ROWS_PER_FILE.read(spark), partitionOverwriteMode="static"
        )
        writer.parquet(
            (self.location / "rows" / folder).uri, "overwrite", list(self.partition_by)
        )
        files = self._ranges(self._scan([folder]), "_file").selectExpr(
            self._relative_path, "* EXCEPT (_file)"
        )
        if retained_files is not None:
            files = files.unionByName(retained_files)
        self._file_lists.write(write_no, files.hint("rebalance"))
