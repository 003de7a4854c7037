"""File system operations that DataFrame writers lack, for any storage Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablerefinery.functions.names import escape_glob_path, quoted


@dataclass(frozen=True)
class Location:
    """A path on shared storage, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    def _path(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    def _resolve(self) -> tuple[Any, Any]:
        path = self._path()
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._resolve()
        fs.create(path, True).close()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(
            path, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        fs, path = self._resolve()
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small text file."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_parquet(self, schema: str | StructType) -> DataFrame:
        """Read a Parquet folder with columns in schema order, or return an empty DataFrame if it does not exist."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.exists():
            return self.spark.createDataFrame([], struct).limit(0)
        return (
            self.spark.read.schema(struct)
            .parquet(escape_glob_path(self.uri))
            .select(*map(quoted, struct.names))
        )

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Yield a uniquely named subfolder that is deleted if the block succeeds and kept if it fails."""
        child = self / uuid.uuid4().hex
        yield child
        fs, path = child._resolve()
        fs.delete(path, True)
