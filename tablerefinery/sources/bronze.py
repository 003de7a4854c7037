"""The bronze layer: the source manifest, landed files and previously extracted files."""

from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from tablerefinery.functions.names import (
    archive_folder,
    is_archive,
    escape_glob_path,
    matches_pattern,
)
from tablerefinery.operators.joins import prefilter_by_values
from tablerefinery.session import checkpoint
from tablerefinery.sources.files import list_folders
from tablerefinery.sources.tables import SCHEMAS, read_table, stream_table


class Bronze:
    """Provides the manifest of expected files, the landed files and the output of earlier extractions.

    Each DataFrame is loaded lazily on first access.
    """

    manifest: DataFrame
    files: DataFrame
    extracted: DataFrame

    def limited_to(self, files: DataFrame) -> Self:
        """Return a copy restricted to the given landed files. The copy loads uncached properties independently."""
        subset = copy(self)
        subset.files = files
        return subset

    def listed(self, pattern: str) -> DataFrame:
        """Return the manifest's distinct file names matching `pattern`, with their lowest `entry_no` as `file_no`."""
        matching = self.manifest.filter(matches_pattern("nome", pattern))
        return matching.groupBy("nome").agg(expr("min(entry_no) AS file_no"))

    def files_among(self, names: DataFrame, pattern: str = "*") -> DataFrame:
        """Return files matching `pattern` whose `nome` is in `names`, with some false positives for very many names.

        This only applies a filter, so file contents are not shuffled. Join the decoded rows
        to `names` for an exact match.
        """
        return prefilter_by_values(
            self.files.filter(matches_pattern("nome", pattern)), "nome", names
        )

    def missing(self, pattern: str) -> DataFrame:
        """Return the file names from `listed` that have not landed, with an `error` message."""
        missing_files = self.listed(pattern).join(
            self.files.select("nome"), "nome", "left_anti"
        )
        return missing_files.selectExpr("nome", "'has not landed' AS error")

    def folders(self) -> DataFrame:
        """Return each `folder` created by an earlier extraction, including empty ones."""
        return self.extracted.select("folder").distinct()

    def landed_archives(self) -> DataFrame:
        """List all landed archives with their extraction `folder`, whether or not they are in the manifest."""
        archives = self.files.filter(is_archive("nome"))
        return archives.select(
            archive_folder("nome").alias("folder"), "nome", "modified_at", "size_bytes"
        )

    def pending_archives(self) -> DataFrame:
        """List the landed archives whose extraction folder does not exist."""
        return self.landed_archives().join(self.folders(), "folder", "left_anti")


class BronzeTables(Bronze):
    """A bronze layer backed by raw tables, with one row per landed file holding its binary content."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def manifest(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "source_manifest")

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "bronze_files")

    @cached_property
    def extracted(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "extracted_files")

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Read `files` as a streaming DataFrame."""
        return stream_table(
            self._spark, self._data_dir, "bronze_files", files_per_batch
        )


class BronzeFolder(Bronze):
    """A bronze layer backed by a folder of files, whose subfolders are treated as earlier extractions.

    Rows hold paths rather than content. Each file is opened by the task that decodes it, so it can be any size.
    The manifest is Parquet, a JSON array, or CSV with the header `entry_no,nome,url`.
    """

    def __init__(self, spark: SparkSession, manifest_path: str, folder: str):
        self._spark = spark
        self._manifest_path = manifest_path
        self._root = folder.rstrip("/")

    @cached_property
    def _entries(self) -> DataFrame:
        """The root folder listing, computed once so that every step of a job sees the same landed files."""
        root = self._spark.createDataFrame([("",)], "folder string").coalesce(1)
        return checkpoint(list_folders(root, self._root, recursive=False))

    @cached_property
    def manifest(self) -> DataFrame:
        path = escape_glob_path(self._manifest_path)
        reader = self._spark.read.schema(SCHEMAS["source_manifest"]).option(
            "mode", "FAILFAST"
        )
        if path.lower().endswith(".csv"):
            return reader.csv(path, header=True, enforceSchema=False, escape='"')
        if path.lower().endswith(".json"):
            return reader.json(path, multiLine=True)
        return reader.parquet(path)

    @cached_property
    def files(self) -> DataFrame:
        path = concat(lit(f"{self._root}/"), "name").alias("path")
        return self._entries.filter("is_file").select(
            col("name").alias("nome"), "modified_at", "size_bytes", path
        )

    @cached_property
    def extracted(self) -> DataFrame:
        subfolders = self._entries.filter("NOT is_file").selectExpr("name AS folder")
        num_partitions = self._spark.sparkContext.defaultParallelism
        members = (
            list_folders(
                subfolders.repartition(num_partitions), self._root, recursive=True
            )
            .filter("is_file")
            .selectExpr(
                "folder",
                "name AS member_path",
                "size_bytes",
                "modified_at AS written_at",
            )
        )
        return subfolders.join(members, "folder", "left")

    def listed_afresh(self) -> Self:
        """Return a new instance with no cached manifest or file listings."""
        return type(self)(self._spark, self._manifest_path, self._root)
